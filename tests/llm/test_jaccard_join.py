"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollmark.llm import jaccard_join
from rollmark.llm.components import connected_components
from rollmark.llm.jaccard_join import drop_near_duplicates, similarity_components
from rollmark.llm.partenum import PartEnum
from rollmark.session import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    words,
)


def brute_force_components(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    memberships = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, rows, strict=True)
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(memberships, reverse=True))
    return [
        (doc_id, len(shingles), min_id_by_group.get(group))
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True)
    ]


def make_near_threshold_corpus() -> list[tuple]:
    """Build clusters of texts derived from one another by random edits, plus texts that share a long passage."""
    rng = random.Random(1)
    texts = []
    for size in (1, 2, 4, 9, 17, 33, 60, 66, 125, 135, 260):
        cluster = [words(rng, size)]
        for _ in range(14):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 1 + size // 35)
                )
            )
        texts += cluster
    passage = words(rng, 90)
    texts += [passage + words(rng, rng.randrange(40)) for _ in range(40)]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([str.lower, str.title])("\n ".join(text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, width, percent):
    rows = make_near_threshold_corpus() + make_edge_case_rows()
    result_df = similarity_components(make_documents_df(spark, rows), width, percent)
    assert_rows(result_df, brute_force_components(rows, width, percent))


def test_finds_cross_component_edges_missed_by_pivots(spark, monkeypatch):
    original_pivot_pairs = jaccard_join._pivot_pairs
    original_compare = jaccard_join._compared
    edge_counts = []

    def pair_with_worst_pivots(sets_df):
        return original_pivot_pairs(
            sets_df.withColumn("n_unshared", -sets_df.n_unshared)
        )

    def compare_spy(*args):
        compared_df = original_compare(*args)
        edge_counts.append(compared_df.filter("is_link").count())
        return compared_df

    monkeypatch.setattr(jaccard_join, "_pivot_pairs", pair_with_worst_pivots)
    monkeypatch.setattr(jaccard_join, "_compared", compare_spy)
    rows = make_near_threshold_corpus()
    assert_rows(
        similarity_components(make_documents_df(spark, rows)),
        brute_force_components(rows, 5, 80),
    )
    assert edge_counts[1] > 0


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    scheme = PartEnum(percent=percent)
    for n_union in [*range(1, 330)] * 5:
        elements = rng.integers(0, 2**64, n_union, np.uint64)
        n_different = n_union * (100 - percent) // 100
        n_first_only = rng.choice([0, rng.integers(0, n_different + 1)])
        first = elements[: n_union - n_different + n_first_only]
        second = elements[n_first_only:]
        assert np.intersect1d(scheme.signatures(first), scheme.signatures(second)).size


def test_comparison_count_is_bounded_for_large_cluster_and_common_passage(
    spark, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    original_compare = jaccard_join._compared
    base, passage = words(rng, 200), words(rng, 120)
    texts = [apply_random_edits(rng, base, 1) for _ in range(400)] + [
        passage + words(rng, 50) for _ in range(400)
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]

    def compare_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_compared", compare_spy)
    docs = make_documents_df(spark, [*rows, rows[0], (900, None), (901, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, *range(400, 800), 900, 901)],
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_chain_exceeding_task_edge_limit_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr("rollmark.llm.components.LINKS_PER_TASK", 12)
    nodes = random.Random(3).sample(range(10**9), 60)
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:], strict=False), (-1, -2)], "a long, b long"
    )
    assert_rows(
        connected_components(edges_df),
        [*((node, min(nodes)) for node in nodes), (-1, -2), (-2, -2)],
    )
