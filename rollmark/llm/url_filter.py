"""URL filtering by a curated list, falling back to association rules for URLs that the list does not cover.

Pattern growth finds itemsets of URL tokens associated with blocked pages. As in parallel FP-growth, each token's
conditional pattern base is mined independently. Itemsets below the support or confidence threshold, and supersets of
other rules, are pruned. The remaining rules are matched through an inverted index.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollmark.llm.expressions import ascii_lower
from rollmark.llm.steps import broadcast_if_small, store
from rollmark.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.002
MIN_BLOCKED_URLS = 5
MIN_CONFIDENCE = 0.9
MAX_BROADCAST_RULES = 200_000

_ITEMSET_SCHEMA = pa.schema(
    {
        "index_token": pa.string(),
        "others": pa.list_(pa.string()),
        "n_blocked": pa.int64(),
        "n": pa.int64(),
    }
)


class ListEntry(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the sorted, distinct host, path and query tokens, such as `host:example`. Numeric tokens are dropped."""

    def tokenize_part(name: str, group: int) -> Column:
        words = F.filter(
            split(lower(_extract_url_part(url, group)), r"[^\p{L}\p{N}]+"),
            lambda word: word.rlike(r"\D"),
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def match_url_list(host: Column, path: Column, entries: Sequence[ListEntry]) -> Column:
    """Return the `rule` and `verdict` of the longest matching entry, or null. Ties go to the first entry listed."""
    matches = [
        when(
            ((host == entry.host) | host.endswith(f".{entry.host}"))
            & path.startswith(entry.path),
            struct(
                lit(entry.host + entry.path).alias("rule"),
                lit(entry.verdict).alias("verdict"),
            ),
        )
        for entry in sorted(entries, key=lambda entry: -len(entry.host + entry.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _matches(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket's `tokens` to the rules it satisfies. Each rule is indexed only by its rarest token."""
    postings = baskets.select("tokens", explode("tokens").alias("index_token"))
    candidates = postings.join(
        broadcast_if_small(rules, MAX_BROADCAST_RULES), "index_token"
    )
    return candidates.where(size(array_except("condition", "tokens")) == 0)


def _token_array_literal(tokens: list[str]) -> Column:
    return from_json(lit(json.dumps(tokens)), "array<string>")


def _to_bitset(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


class _ConditionalPatternBase:
    """The distinct baskets containing one token, with their more frequent tokens (`others`), `n_blocked` and `n`.

    An itemset's *cover* is a bitset of the baskets that contain it.
    """

    def __init__(self, baskets: pa.Table, min_count: float, min_confidence: float):
        self.baskets = baskets
        self.min_count = min_count
        self.min_confidence = min_confidence
        n_blocked = baskets["n_blocked"].to_numpy()
        n = baskets["n"].to_numpy()
        self.digits = [
            [
                _to_bitset(counts >> bit & 1)
                for bit in range(int(counts.max()).bit_length())
            ]
            for counts in (n_blocked, n)
        ]
        self.clean = _to_bitset(n_blocked < n)
        self.confident = _to_bitset(n_blocked / n >= min_confidence)

    def combinations(self) -> Iterator[tuple[tuple[str, ...], int, int]]:
        """Yield extensions of the base token that reach `min_confidence`, with counts. Includes all minimal ones."""
        others = self.baskets["others"].combine_chunks()
        postings = pa.table(
            {"token": others.flatten(), "basket": pc.list_parent_indices(others)}
        )
        postings = postings.group_by("token").aggregate([("basket", "list")])
        candidates = []
        for token, basket_ids in zip(
            postings["token"].to_pylist(), postings["basket_list"], strict=True
        ):
            has_token = np.zeros(len(others), bool)
            has_token[basket_ids.values.to_numpy()] = True
            candidates.append((_to_bitset(has_token), [token]))
        return self._grow([], (1 << len(others)) - 1, candidates)

    def _counts(self, cover: int) -> list[int]:
        return [
            sum((cover & plane).bit_count() << bit for bit, plane in enumerate(planes))
            for planes in self.digits
        ]

    def _grow(
        self,
        prefix: list[list[str]],
        cover: int,
        candidates: list[tuple[int, list[str]]],
    ) -> Iterator[tuple]:
        n_blocked, n = self._counts(cover)
        if n_blocked / n >= self.min_confidence:
            yield from ((others, n_blocked, n) for others in product(*prefix))
            return
        # Tokens with the same cover are searched together. Pruning is safe: a token that excludes no clean URL cannot
        # be in a minimal rule, and an itemset's confidence cannot exceed that of the best basket it covers.
        tokens_by_cover = defaultdict(list)
        for token_cover, tokens in candidates:
            new_cover = cover & token_cover
            if new_cover & self.confident and (cover ^ new_cover) & self.clean:
                tokens_by_cover[new_cover] += tokens
        frequent = [
            group
            for group in tokens_by_cover.items()
            if self._counts(group[0])[0] >= self.min_count
        ]
        frequent.sort(key=lambda group: group[0].bit_count())
        for i, (new_cover, tokens) in enumerate(frequent):
            yield from self._grow([*prefix, tokens], new_cover, frequent[i + 1 :])


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine blocking rules (`condition`, `confidence`, `support`) from all rows of `labelled` (`url`, `blocked`).

    The blocked rows matching a rule must make up at least `min_support` of all rows and number at least
    `MIN_BLOCKED_URLS`. Rows with a null label are ignored, and duplicates are counted. Every token of a URL is used. A
    frequent URL of n tokens has 2^n frequent subsets, so only itemsets that can still become a minimal rule are grown.
    """
    examples = store(
        labelled.dropna(subset=["blocked"]).select(
            tokenize_url(col("url")).alias("tokens"), "blocked"
        )
    )
    n_examples = max(examples.count(), 1)
    min_count = max(min_support * n_examples, MIN_BLOCKED_URLS)

    # At most (tokens per URL) / min_support tokens are frequent, regardless of the number of URLs.
    token_counts = examples.select(explode("tokens").alias("token"), "blocked").groupBy(
        "token"
    )
    token_counts = token_counts.agg(
        count("*").alias("n"), count_if("blocked").alias("n_blocked")
    )
    frequent = token_counts.where(col("n_blocked") >= min_count).collect()
    tokens_by_frequency = [
        row.token for row in sorted(frequent, key=lambda row: (row.n, row.token))
    ]

    def mine_pattern_base(key: tuple[pa.Scalar, ...], baskets: pa.Table) -> pa.Table:
        itemsets = _ConditionalPatternBase(
            baskets, min_count, min_confidence
        ).combinations()
        rows = [
            dict(zip(_ITEMSET_SCHEMA.names, (key[0].as_py(), *itemset), strict=True))
            for itemset in itemsets
        ]
        return pa.Table.from_pylist(rows, _ITEMSET_SCHEMA)

    # Grow each itemset from its rarest token, whose pattern base covers every URL that contains the itemset.
    baskets = examples.groupBy(
        array_intersect(_token_array_literal(tokens_by_frequency), "tokens").alias(
            "items"
        )
    )
    baskets = baskets.agg(count_if("blocked").alias("n_blocked"), count("*").alias("n"))
    bases = baskets.select("*", posexplode("items").alias("place", "index_token"))
    bases = bases.groupBy(
        "index_token", F.slice("items", col("place") + 2, size("items")).alias("others")
    )
    bases = bases.agg(F.sum("n_blocked").alias("n_blocked"), F.sum("n").alias("n"))
    rules = bases.groupBy("index_token").applyInArrow(
        mine_pattern_base, from_arrow_schema(_ITEMSET_SCHEMA)
    )
    rules = rules.select(
        sort_array(array_append("others", col("index_token"))).alias("condition"),
        (col("n_blocked") / col("n")).alias("confidence"),
        (col("n_blocked") / n_examples).alias("support"),
        "index_token",
    )

    rules = store(rules)
    supersets = _matches(rules.select(col("condition").alias("tokens")), rules)
    supersets = supersets.where(size("tokens") > size("condition")).select(
        col("tokens").alias("condition")
    )
    return store(rules.join(supersets.distinct(), "condition", "left_anti"))


def classify_urls(
    pages: DataFrame, entries: Sequence[ListEntry], rules: DataFrame
) -> DataFrame:
    """Return `host`, `path`, the list's `rule`, `verdict` and `mined_rule` for each row of `pages` (`page_id`, `url`).

    A matching list entry takes precedence. Otherwise a URL is blocked if it satisfies a mined rule; the rule with the
    highest confidence is reported, with ties broken alphabetically. A null or malformed URL has an empty host and path
    and is allowed. `page_id` is only passed through.
    """
    url = col("url")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "url",
    )
    parsed = parsed.withColumn(
        "listed", match_url_list(col("host"), col("path"), entries)
    )
    parsed = store(
        parsed.withColumn(
            "tokens", when(col("listed").isNull(), tokenize_url(url))
        ).drop("url")
    )
    listed = parsed.where(col("listed").isNotNull())
    unlisted = parsed.where(col("listed").isNull())

    best_rule = F.min(
        struct(-col("confidence"), array_join("condition", " & ").alias("name"))
    )["name"]
    matched = (
        _matches(unlisted.select("tokens").distinct(), rules)
        .groupBy("tokens")
        .agg(best_rule.alias("mined_rule"))
    )
    classified = join_lookup(unlisted, matched, ["tokens"]).unionByName(
        listed, allowMissingColumns=True
    )
    verdict = coalesce(
        "listed.verdict", when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    return classified.select(
        "page_id", "host", "path", "listed.rule", verdict.alias("verdict"), "mined_rule"
    )
