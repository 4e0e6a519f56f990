"""Test the secret scanner's combined DFA against Python's regex engine. All credentials in this file are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, inline

from rollmark.llm.automaton import compile_patterns
from rollmark.llm.secret_scan import BASE_RULES, Rule, SecretScanner, redact_secrets
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def one_rule_at_a_time(text: str) -> list[tuple]:
    spans = [
        (kind, match.start(), match.end(), match.start(match.lastindex))
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_per_rule_regex_scan():
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKeN=",
        "api_key:",
        "passwd",
        "AKIA",
        "Q7Q7Q7Q7",
        "0f3a9c",
        "abcdef012345",
    ]
    fragments += "=: '\"éx\n\U0001f511"
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        "token=token:abcdefg",
        "f" * 23,
        "f" * 24,
        "é" + "0" * 5000,
        "secret" + " " * 3000 + "=" + "Z" * 3000,
    ]
    actual = SecretScanner(BASE_RULES).scan_block(pa.array(texts)).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in actual] == list(
        map(one_rule_at_a_time, texts)
    )
    assert {span["kind"] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_automaton_agrees_with_regex_fullmatch():
    patterns = [
        "(a|b)*abb",
        "a{2,3}c?",
        "(?i:ab)+",
        "[^a]b{2,}",
        r"(a?b|c)\d*.",
        "(|a)(b|)c",
    ]
    automaton = compile_patterns(patterns)
    rng = random.Random(2)
    for text in (
        "".join(rng.choices("aabbcB1\n", k=rng.randrange(7))) for _ in range(5000)
    ):
        state = 0
        for byte in text.encode():
            state = automaton.transitions[state, automaton.byte_classes[byte]]
        expected_mask = sum(
            bool(re.fullmatch(pattern, text)) << i for i, pattern in enumerate(patterns)
        )
        assert automaton.accepts[state] == expected_mask


def test_automaton_is_minimal_and_carries_state_across_chunks():
    assert len(compile_patterns(["abb|(a|b)*abb"], anywhere=True).transitions) == 4
    mod3_automaton = compile_patterns(["(aaa)*"])
    assert (
        mod3_automaton.accepts[
            mod3_automaton.run(np.full(3000, ord("a"), np.uint8))
        ].tolist()
        == [0, 0, 1] * 1000
    )


@pytest.mark.parametrize("pattern", [r"(a)\1", r"a(?=b)", r"\ba", "a*?b", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([Rule("bad", pattern)])


def test_detects_github_tokens_jwts_and_private_keys(spark):
    key = "-----BEGIN PRIVATE KEY-----\nZZ\n-----END PRIVATE KEY-----"
    texts = ["ghp_" + "Z" * 36, "eyJzz.eyJ" + "z" * 30 + ".zz", key]
    spans_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", inline(SecretScanner().spans(col("text")))
    )
    kinds = ["github", "jwt", "private_key"]
    assert_rows(
        spans_df,
        [(doc_id, kinds[doc_id], 0, len(text), 0) for doc_id, text in enumerate(texts)],
    )


def test_redaction_replaces_only_secrets(spark):
    docs = make_documents_df(
        spark,
        [
            (1, f'é token = "{"ab" * 20}", AKIA{"Z" * 16} and token=short'),
            *make_edge_case_rows(),
        ],
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (1, 'é token = "[REDACTED]", [REDACTED] and token=short'),
        *make_edge_case_rows(),
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
