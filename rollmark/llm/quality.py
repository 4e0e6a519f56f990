"""A k-nearest-neighbour quality classifier based on latent semantic analysis.

Each document is a bag of hashed terms: words, word shapes, shape bigrams and repetition features. A truncated SVD
of the labelled documents defines the latent space. Their vectors are broadcast, and documents are compared against
all of them in batches.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollmark.llm.blocks import (
    Words,
    apply_model,
    apply_to_texts,
    list_array,
    mix64,
    shingle_hashes,
    split_words,
    to_utf8_buffer,
)
from rollmark.llm.steps import labelled_sample, repartition_across_cores

MAX_EXAMPLES = 6_000
DIMENSIONS = 48
NEIGHBOURS = 7
THRESHOLD = 0.3

WORD_TERMS = 256
SHAPE_TERMS = 256
PAIR_TERMS = 256
REPEAT_WIDTHS = (1, 3, 8)
N_TERMS = WORD_TERMS + SHAPE_TERMS + PAIR_TERMS + 2 * (len(REPEAT_WIDTHS) + 1)
# Down-weight word features because topic is a weaker quality signal than style.
WORD_WEIGHT = 0.5
DOCUMENTS_PER_BATCH = 256
TIE_TOLERANCE = 1e-6


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's shape as an integer: its case, whether it is short, and any trailing non-letter."""
    data, offsets = to_utf8_buffer(vocabulary)
    suffix_codes = np.array(
        [0 if byte > 127 or chr(byte).isalpha() else byte for byte in range(256)],
        np.uint64,
    )
    suffix_codes[ord("0") : ord("9") + 1] = ord("0")
    flags = (
        pc.utf8_is_lower(vocabulary),
        pc.utf8_is_upper(vocabulary),
        pc.less(pc.utf8_length(vocabulary), 5),
    )
    shapes = suffix_codes[np.append(data, np.uint8(0))[offsets[1:] - 1]]
    for flag in flags:
        shapes = shapes * 2 + flag.to_numpy(zero_copy_only=False)
    return shapes


def _count_repeated_ngrams(words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
    """Count, for each text, the n-grams of `width` words that already occurred earlier in that text."""
    keys = np.sort(
        words.owners().astype(np.uint64) << 48
        | shingle_hashes(words, hashes, width) >> 16
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 48).view(np.int64),
        minlength=len(words.offsets) - 1,
    )


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return a term frequency vector per text, square-root scaled so that common terms do not dominate."""
    words = split_words(texts)
    doc_idx = words.owners()
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    shapes = mix64(_word_shapes(words.vocabulary) + 1)[words.ids]

    def count_terms(terms: np.ndarray, n_terms: int) -> np.ndarray:
        flat_idx = doc_idx * n_terms + (terms % np.uint64(n_terms)).view(np.int64)
        return np.bincount(flat_idx, minlength=len(texts) * n_terms).reshape(
            len(texts), n_terms
        )

    adjacent = np.bincount(
        doc_idx[1:][(np.diff(words.ids) == 0) & (np.diff(doc_idx) == 0)],
        minlength=len(texts),
    )
    repeats = np.column_stack(
        [
            adjacent,
            *(_count_repeated_ngrams(words, hashes, width) for width in REPEAT_WIDTHS),
        ]
    )
    counts = [
        count_terms(hashes, WORD_TERMS) * WORD_WEIGHT**2,
        count_terms(shapes, SHAPE_TERMS),
        count_terms(shingle_hashes(words, shapes, 2), PAIR_TERMS),
        repeats,
        n_words[:, None] - repeats,
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(n_words, 1)[:, None]).astype(
        np.float32
    )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    ).astype(np.float32)


class QualityModel(NamedTuple):
    """A fitted k-NN model: the latent `basis`, and the unit `vectors` and `labels` of the training examples."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalised embedding of each text, or a zero vector if it has no words."""
        return _normalise_rows(term_vectors(texts) @ self.basis)

    def vote(self, queries: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each query's k nearest neighbours, including ties at rank k."""
        similarities = queries @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - TIE_TOLERANCE,
            TIE_TOLERANCE,
        )
        query_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
        )
        weights = similarities[query_idx, neighbour_idx].astype(np.float64)
        positive_weights = np.bincount(
            query_idx, weights * self.labels[neighbour_idx], len(queries)
        )
        return positive_weights / np.maximum(
            np.bincount(query_idx, weights, len(queries)), TIE_TOLERANCE
        )

    def score_block(self, texts: pa.Array) -> pa.Array:
        """Score each text in a block."""
        if not len(self.labels):
            return pa.array(np.where(np.diff(split_words(texts).offsets) > 0, 0.5, 0.0))
        batches = np.split(
            self.embed(texts),
            range(DOCUMENTS_PER_BATCH, len(texts), DOCUMENTS_PER_BATCH),
        )
        return pa.array(
            np.concatenate([self.vote(batch) for batch in batches]).round(6)
        )

    def score(self, text: Column) -> Column:
        """Estimate the probability that the full text has label 1, independently of other columns.

        Null or blank text scores 0. A model with no training examples scores all other text 0.5.
        """
        return apply_model(self.score_block, text, "double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit the classifier on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    At most `max_examples * N_TERMS` feature values are collected to the driver, and the broadcast example vectors
    hold at most `max_examples * dimensions` values.
    """

    def vectorize(texts: pa.Array) -> pa.Array:
        return list_array(
            np.arange(len(texts) + 1) * N_TERMS, term_vectors(texts).ravel()
        )

    sample = repartition_across_cores(labelled_sample(docs, labels, max_examples))
    terms = apply_to_texts(vectorize, col("text"), "array<float>")
    examples = (
        sample.select("doc_id", "label", terms.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        pc.list_flatten(examples["terms"])
        .to_numpy()
        .reshape(-1, N_TERMS)
        .astype(np.float64)
    )
    has_words = matrix.any(axis=1)

    basis = np.ascontiguousarray(
        np.linalg.eigh(matrix.T @ matrix).eigenvectors[:, -dimensions:]
    )
    vectors = _normalise_rows(matrix[has_words] @ basis)
    return QualityModel(
        basis, vectors, examples["label"].to_numpy()[has_words], neighbours
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that score at least `threshold`, preserving all columns."""
    return docs.filter(model.score(col("text")) >= threshold)
