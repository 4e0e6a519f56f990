"""Tests for the string kernel and the toxicity classifier on unseen text. The insults are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from rollmark.llm.string_kernel import DECAY, MAX_SKIPPED, fit_svm, kernel_matrix
from rollmark.llm.toxicity import (
    fit_on_documents,
    fit_toxicity,
    label_sentences,
    sample_training_documents,
)
from rollmark.session import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text, words

INSULTS = ("grobnik", "zwurbler", "snarfhead")


def labels(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, label int")


def score_texts(spark, model, texts) -> np.ndarray:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def sentences(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        doc_sentences = [random_text(rng, 8) for _ in range(6)]
        if doc_id % 5 == 0:
            doc_sentences[
                rng.randrange(6)
            ] += f" {rng.choice(INSULTS)} {random_text(rng, 2)}"
        rows.append((doc_id, ". ".join(doc_sentences)))
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    label_rows += [
        *((doc_id, 0) for doc_id, _ in make_edge_case_rows()),
        label_rows[0],
        (1, 1),
        (2, None),
        (3, 7),
        (777, 1),
    ]
    return label_sentences(
        sample_training_documents(
            make_documents_df(spark, rows + make_edge_case_rows()),
            labels(spark, label_rows),
        )
    )


@pytest.fixture(scope="module")
def model(sentences):
    return fit_toxicity(sentences)


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for first, middle, last in combinations(range(len(padded)), 3):
            if last - first - 2 <= MAX_SKIPPED:
                weights[padded[first] + padded[middle] + padded[last]] += DECAY ** (
                    last - first - 2
                )
        return weights

    vocab = [
        "a",
        "aaaa",
        "banana",
        "bandana",
        "grobnik",
        "groobnik",
        "éèé",
        "averyveryverylongword",
    ]
    vectors = [extract_features(word) for word in vocab]
    gram_matrix = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    assert np.allclose(
        kernel_matrix(vocab, vocab),
        gram_matrix / np.sqrt(np.outer(*[np.diag(gram_matrix)] * 2)),
    )


def test_svm_is_exact_when_all_words_are_landmarks():
    vocab = list(dict.fromkeys([*INSULTS, *words(random.Random(2), 60)]))
    targets = np.where(np.isin(vocab, INSULTS), 1.0, -1.0)
    costs = np.full(len(vocab), 5.0)
    margins = fit_svm(vocab, targets, costs, vocab).margins(vocab)
    dual_coefs = costs * targets * np.maximum(1 - targets * margins, 0)
    assert np.allclose(
        (kernel_matrix(vocab, vocab) + 1) @ dual_coefs, margins, atol=1e-3
    )


def test_only_sentences_with_insults_are_labelled_toxic(sentences):
    toxic_texts = [row.text for row in sentences.filter("label = 1").collect()]
    assert len(toxic_texts) == 60 and all(
        any(insult in text for insult in INSULTS) for text in toxic_texts
    )


def test_detects_obfuscated_insults_in_short_and_long_texts(spark, model):
    rng = random.Random(3)
    obfuscated = [
        "GROBNIK!!",
        "g.r.o.b.n.i.k",
        "z w u r b l e r",
        "snarf-head",
        "zwuurbler",
        "snarxfhead",
        "grob7nik",
    ]
    texts = [
        f"{random_text(rng, 20)} {insult} {random_text(rng, 20)}"
        for insult in obfuscated
    ]
    assert (
        score_texts(spark, model, [*texts, f"{random_text(rng, 20_000)} grobnik"])
        >= 0.5
    ).all()
    assert (
        score_texts(spark, model, [random_text(rng, 50) for _ in range(200)]) < 0.5
    ).mean() > 0.97


def test_edge_case_texts_have_low_scores(spark, model):
    scores = score_texts(spark, model, [text for _, text in make_edge_case_rows()[:7]])
    assert (scores[:4] == 0).all() and (scores < 0.5).all()


@pytest.mark.parametrize("known", [[], [(1, 0)]], ids=["no labels", "nothing toxic"])
def test_scores_are_zero_without_toxic_training_examples(spark, known):
    model = fit_on_documents(
        make_documents_df(spark, [(1, "plain words")]), labels(spark, known)
    )
    assert score_texts(spark, model, ["grobnik", None]).tolist() == [0, 0]
