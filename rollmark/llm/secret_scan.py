"""Credential detection and redaction with a combined automaton.

All rules are reversed and compiled into one automaton. A single backward pass over a block's bytes finds every
offset where a match can start. A forward automaton then runs only at those few offsets to find the match bounds.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rollmark.llm.automaton import SEPARATOR, compile_patterns
from rollmark.llm.blocks import apply_to_texts, list_array, to_utf8_buffer


class Rule(NamedTuple):
    """A rule matching `secret` directly after `context`. Secrets shorter than `min_length` bytes are discarded."""

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 24, r"Bearer "),
)
RULES = BASE_RULES + FORMAT_RULES

SPANS_TYPE = "array<struct<kind string, start long, end long, secret_start long>>"
PLACEHOLDER = "[REDACTED]"


class SecretScanner:
    """Scans text for secrets using a compiled set of rules.

    Matches of each kind are leftmost-longest and non-overlapping. A discarded match still consumes its input.
    Both column functions run row by row without a shuffle, so ids, duplicate rows and other columns have no effect.
    """

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        full_patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self.starts = compile_patterns(full_patterns, anywhere=True, backwards=True)
        if self.starts.accepts[0]:
            raise ValueError("A rule must not match the empty text")
        forward = compile_patterns(full_patterns + [rule.context for rule in rules])
        self._classes, self._transitions, self._accepts = (
            table.tolist() for table in forward
        )
        self._live = forward.live_rules().tolist()

    def spans(self, text: Column) -> Column:
        """Return the match spans in a text, sorted by `start` and then by rule order. Null text has no matches.

        Offsets are in code points and `end` is exclusive. The secret begins at `secret_start`, after its context.
        """
        return apply_to_texts(self.scan_block, text, SPANS_TYPE)

    def redacted(self, text: Column, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each secret with `placeholder`, merging overlapping secrets. Context and nulls are preserved."""

        def redact_block(texts: pa.Array) -> pa.Array:
            pairs = zip(
                texts.to_pylist(), self.scan_block(texts).to_pylist(), strict=True
            )
            return pa.array(
                [_replace(text, spans, placeholder) for text, spans in pairs],
                pa.string(),
            )

        return when(text.isNotNull(), apply_to_texts(redact_block, text, "string"))

    def scan_block(self, texts: pa.Array) -> pa.Array:
        """Return the match spans for each text in a block."""
        data, offsets = to_utf8_buffer(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(list(self._matches(data)), np.int64).reshape(-1, 4)
        rule_indices = matches[:, 0]
        positions = matches[:, 1:]

        text_starts = offsets[
            np.searchsorted(offsets, positions[:, :1], side="right") - 1
        ]
        continuations = np.flatnonzero((data & 0xC0) == 0x80)
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        fields = [
            kinds,
            *(
                pa.array(column)
                for column in (positions - text_starts - n_continuations).T
            ),
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["kind", "start", "end", "secret_start"]
        )
        return list_array(np.searchsorted(positions[:, 0], offsets), spans)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (rule index, start, end, secret start) for each match, using byte offsets."""
        states = self.starts.run(data[::-1])[::-1]
        positions = np.flatnonzero((self.starts.accepts != 0)[states])
        content = data.tobytes()
        match_ends = [0] * len(self.rules)
        for start, rule_mask in zip(
            positions.tolist(),
            self.starts.accepts[states[positions]].tolist(),
            strict=True,
        ):
            for rule_idx, rule in enumerate(self.rules):
                if rule_mask >> rule_idx & 1 and start >= match_ends[rule_idx]:
                    secret_start, match_ends[rule_idx] = self._measure(
                        content, start, rule_idx
                    )
                    if match_ends[rule_idx] - secret_start >= rule.min_length:
                        yield rule_idx, start, match_ends[rule_idx], secret_start

    def _measure(self, content: bytes, start: int, rule_idx: int) -> tuple[int, int]:
        """Return the secret's start and end offsets in a rule's longest match, matching the context greedily."""
        match_bit = 1 << rule_idx
        context_bit = 1 << rule_idx + len(self.rules)
        state = 0
        position = start
        context_end = start
        secret_span = (start, start)
        while self._live[state] & match_bit:
            if self._accepts[state] & match_bit:
                secret_span = context_end, position
            if self._accepts[state] & context_bit:
                context_end = position
            state = self._transitions[state][self._classes[content[position]]]
            position += 1
        return secret_span


def _replace(text: str, spans: list[dict], placeholder: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span["secret_start"], span["end"]) for span in spans):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Redact secrets in the `text` column, preserving all rows and other columns."""
    return docs.withColumn("text", SecretScanner(rules).redacted(col("text")))
