"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from rollmark.llm import decontamination
from rollmark.llm.decontamination import measure_contamination, drop_contaminated
from rollmark.session import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def brute_force_window_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    items_by_ngram = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 9, bool(tokens))):
            items_by_ngram.setdefault(tokens[start : start + 10], set()).add(item_id)
    expected = []
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (start, start + n)
            for n in range(1, 11)
            for start in range(len(tokens) - n + 1)
        ]
        spans = [
            (start, end) for start, end in spans if tokens[start:end] in items_by_ngram
        ]
        matched_items = {
            str(item)
            for start, end in spans
            for item in items_by_ngram[tokens[start:end]]
            if item is not None
        }
        matched_positions = {pos for span in spans for pos in range(*span)}
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                ",".join(sorted(matched_items)),
            )
        )
    return expected


@pytest.mark.parametrize("max_broadcast", [10**6, 0], ids=["broadcast", "shuffled"])
def test_contamination_matches_brute_force(
    spark, monkeypatch, many_partitions, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", max_broadcast)
    rng = random.Random(1)

    def make_repetitive_text(n: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "é", "É"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n)
        )

    quoted_words = words(rng, 30)
    items = [
        (item_id, make_repetitive_text(n))
        for item_id, n in enumerate([6, 7, 9, 10, 11, 200], start=8)
    ]
    items += [
        (1, " ".join(quoted_words)),
        (1, "lone"),
        (2, "two words"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "again " * 12), items[0]]
    texts = [make_repetitive_text(rng.randrange(300)) for _ in range(40)] + [
        "Lone",
        "alone",
        "TWO-words two",
    ]
    texts += [
        f"{random_text(rng, offset)} {' '.join(quoted_words[offset : offset + n])}"
        for offset in range(8)
        for n in (9, 10, 17)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]

    result_df = measure_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "array_join(items, ',')"),
        brute_force_window_matches(rows, items),
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    docs = make_documents_df(
        spark,
        [(1, "say two words"), (1, "say nothing"), (None, "Two words."), (None, None)],
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "two words")]))
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, "say nothing"), (None, None)])


def test_empty_benchmark_yields_no_matches(spark):
    assert measure_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 2, 0, [])]
