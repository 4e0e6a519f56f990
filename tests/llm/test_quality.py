"""Test k-NN voting against a sort-based reference, and the quality classifier on unseen synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rollmark.llm.quality import QualityModel, drop_low_quality, fit_quality
from rollmark.session import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words

STYLES = [
    *[" ".join] * 3,
    " | ".join,
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " ".join(tokens[:3] * len(tokens)),
]


def make_corpus(seed: int, n_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (doc_id, STYLES[doc_id % 6](words(rng, rng.randint(20, 300))))
        for doc_id in range(n_docs)
    ]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 6 < 3)) for doc_id in range(300)]
    label_rows += [(9000, 1), (9020, 1), (None, 1), (1, 0), (2, None)]
    return fit_quality(
        make_documents_df(spark, make_corpus(1, 300) + make_edge_case_rows()),
        labels(spark, label_rows),
        max_examples=250,
    )


def test_drops_only_low_quality_and_blank_texts(spark, model):
    docs = make_documents_df(spark, [*make_corpus(2, 120), (500, None), (501, " ")])
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and len(model.labels) <= 250
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(120) if doc_id % 6 < 3],
    )


def test_score_is_independent_of_other_texts_in_batch(spark, model):
    scored_rows = (
        make_documents_df(spark, make_corpus(3, 30) + make_edge_case_rows())
        .select("text", model.score(col("text")))
        .collect()
    )
    for text, score in scored_rows:
        unbatched_score = model.score_block(pa.array([text or ""]))[0].as_py()
        assert 0 <= score <= 1 and score == pytest.approx(unbatched_score, abs=1e-4)


def test_knn_vote_is_weighted_by_cosine_similarity():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 8))
    example_labels = rng.integers(0, 2, 400)
    examples, queries = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [400]
    )
    expected = []
    for similarities in queries @ examples.T:
        neighbors = np.argsort(similarities)[-5:]
        expected.append(
            np.average(example_labels[neighbors], weights=similarities[neighbors])
        )
    assert np.allclose(
        QualityModel(np.eye(8), examples, example_labels, 5).vote(queries), expected
    )


def test_knn_vote_includes_all_tied_neighbors():
    identical_vectors = np.tile([1.0, 0.0], (4, 1))
    assert QualityModel(np.eye(2), identical_vectors, np.array([1, 0, 0, 0]), 2).vote(
        identical_vectors[:1]
    ).tolist() == [0.25]


def test_empty_training_set_gives_non_blank_text_a_neutral_score(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_quality(docs, labels(spark, []))
    assert_rows(docs.select("doc_id", model.score(col("text"))), [(1, 0.5), (2, 0.0)])
