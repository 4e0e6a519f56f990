"""Test bottom-k sketches against the exact shingle sets they approximate."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollmark.llm.sketches import BottomK, from_hex, to_hex
from rollmark.session import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words

SCHEME = BottomK()


def collect_sketch_metrics(spark, pairs) -> list:
    texts_df = create_local_df(spark, pairs, "first string, second string")
    sketches_df = texts_df.select(
        *(SCHEME.sketch(col(name)).alias(name) for name in texts_df.columns)
    )
    first, second = col("first"), col("second")
    metrics = (
        SCHEME.resemblance(first, second),
        SCHEME.containment(first, second),
        SCHEME.distinct_shingles(first),
    )
    return sketches_df.select(*metrics).collect()


@pytest.mark.parametrize(
    ("n_words", "tolerance"), [(60, 1e-12), (3000, 0.05)], ids=["held whole", "sampled"]
)
def test_estimates_match_exact_metrics_within_tolerance(spark, n_words, tolerance):
    rng, pairs, expected = random.Random(1), [], []
    for step in range(41):
        first = words(rng, n_words)
        second = first[: n_words * step // 40] + words(rng, n_words // 2)
        shingle_sets = [
            set(zip(*(text[shift:] for shift in range(5)), strict=False))
            for text in (first, second)
        ]
        n_shared = len(shingle_sets[0] & shingle_sets[1])
        pairs.append((" ".join(first), "\n".join(second).upper()))
        expected.append(
            (
                n_shared / len(shingle_sets[0] | shingle_sets[1]),
                n_shared / len(shingle_sets[0]),
                len(shingle_sets[0]),
            )
        )
    errors = (np.array(collect_sketch_metrics(spark, pairs)) - expected) / [
        1,
        1,
        2.5 * n_words,
    ]
    assert (np.sqrt((errors**2).mean(axis=0)) < tolerance).all()


def test_metrics_are_defined_for_empty_and_short_texts(spark):
    pairs = [(None, " "), ("", "a b"), ("a b", None), ("a b", "A  b"), ("a b", "a c")]
    assert collect_sketch_metrics(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    text = words(random.Random(2), 2004)
    rows = [(1, " ".join(text[start : start + 104])) for start in range(0, 2000, 100)]
    chunks_df = make_documents_df(
        spark, [*rows, rows[0], (1, None), (None, "")]
    ).withColumn("sketch", SCHEME.sketch(col("text")))
    full_sketch, *half_sketches = (
        SCHEME.sketch(lit(" ".join(tokens)))
        for tokens in (text, text[:1004], text[1000:])
    )
    expected, merged_halves = (
        spark.range(1).select(full_sketch, SCHEME.merge(*half_sketches)).first()
    )

    merged_df = SCHEME.merge_groups(chunks_df, ["doc_id"])
    assert (
        dict(merged_df.collect()) == {1: expected, None: []}
        and merged_halves == expected
    )
    assert (
        "WindowGroupLimit" in merged_df._jdf.queryExecution().executedPlan().toString()
    )
    assert SCHEME.merge_groups(chunks_df.filter("false"), ["doc_id"]).isEmpty()


def test_sketch_round_trips_through_hex(spark):
    sketches_df = make_documents_df(spark, make_edge_case_rows()).select(
        SCHEME.sketch(col("text")).alias("sketch")
    )
    for sketch, decoded in sketches_df.select(
        "sketch", from_hex(to_hex(col("sketch")))
    ).collect():
        assert decoded == sketch == sorted(set(sketch)) and len(sketch) <= SCHEME.k
