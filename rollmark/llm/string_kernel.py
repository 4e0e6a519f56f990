"""A word-level support vector machine with a gap-weighted subsequence kernel (Lodhi et al., 2002).

Word similarity is based on shared three-character subsequences, which need not be contiguous; each skipped character
multiplies an occurrence's weight by `DECAY`. Word boundaries count as characters. The Nystroem method maps kernel
values against a set of landmark words to a feature space in which the SVM is linear. The solution is a sum over the
landmarks and reduces to one weight per subsequence, so scoring cost is independent of the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from rollmark.llm.blocks import concatenated_ranges, mix64, batch_slices

DECAY = 0.6
MAX_SKIPPED = 4
FEATURE_BITS = 20
CHARACTERS_PER_BATCH = 1 << 15
NEWTON_STEPS = 25


class SparseFeatures(NamedTuple):
    """Unit vectors over hashed subsequences in COO format: word `rows[i]` has `values[i]` for feature `columns[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def subsequence_features(words: Sequence[str]) -> SparseFeatures:
    """Return the feature vectors whose inner products give the normalised kernel."""
    delimited = "".join([f"\2{word}\3" for word in words])
    char_hashes = mix64(
        np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(np.uint64)
    )
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
    )
    second = mix64(char_hashes + 1)
    third = mix64(char_hashes + 2)

    # Pack each occurrence into one integer: word index, subsequence hash, and skip count in the lowest three bits.
    occurrences = []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        starts = np.flatnonzero(word_ids[last:] == word_ids[:-last])
        hashes = (
            char_hashes[starts] + second[starts + middle] + third[starts + last]
        ) >> (64 - FEATURE_BITS)
        occurrences.append(
            (word_ids[starts] << FEATURE_BITS | hashes) << 3 | (last - 2)
        )
    occurrences = np.sort(np.concatenate(occurrences).view(np.int64))

    offsets = np.flatnonzero(np.diff(occurrences >> 3, prepend=-1))
    values = np.add.reduceat((DECAY ** np.arange(8))[occurrences & 7], offsets)
    rows = occurrences[offsets] >> FEATURE_BITS + 3
    columns = occurrences[offsets] >> 3 & (1 << FEATURE_BITS) - 1
    return SparseFeatures(
        rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]
    )


def _iter_feature_batches(
    words: Sequence[str], max_words: int
) -> Iterator[tuple[slice, SparseFeatures]]:
    for batch in batch_slices(
        np.fromiter(map(len, words), np.int64, len(words)),
        CHARACTERS_PER_BATCH,
        max_words,
    ):
        yield batch, subsequence_features(words[batch])


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel for every word-landmark pair, using an inverted index of the landmarks' subsequences."""
    index = subsequence_features(landmarks)
    index = SparseFeatures(
        *(field[np.argsort(index.columns, kind="stable")] for field in index)
    )
    matrix = np.zeros((len(words), len(landmarks)))
    for batch, features in _iter_feature_batches(words, 256):
        starts = np.searchsorted(index.columns, features.columns)
        sizes = np.searchsorted(index.columns, features.columns, side="right") - starts
        postings = concatenated_ranges(starts, sizes)
        flat_indices = (
            np.repeat(features.rows * len(landmarks), sizes) + index.rows[postings]
        )
        products = np.repeat(features.values, sizes) * index.values[postings]
        matrix[batch] = np.bincount(flat_indices, products, matrix[batch].size).reshape(
            -1, len(landmarks)
        )
    return matrix


class WordSVM(NamedTuple):
    """A fitted SVM with one weight per hashed subsequence and a bias."""

    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value. Values above zero indicate the positive class."""
        margins = np.full(len(words), self.bias)
        for batch, features in _iter_feature_batches(words, CHARACTERS_PER_BATCH):
            margins[batch] += np.bincount(
                features.rows,
                features.values * self.weights[features.columns],
                batch.stop - batch.start,
            )
        return margins


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise |w|^2 + sum(cost * max(0, 1 - label * w.x)^2) using Newton's method with backtracking line search."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        is_active = labels * (features @ weights) < 1
        scaled = features[is_active] * np.sqrt(costs[is_active])[:, None]
        hessian = np.eye(len(weights)) + scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, (costs * labels)[is_active] @ features[is_active])
            - weights
        )
        while objective(weights + step) > objective(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def fit_svm(
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> WordSVM:
    """Fit an SVM in the span of the landmarks, given a label (1 or -1) and a misclassification cost per word."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = np.column_stack(
        [kernel_matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )
    solution = _minimise_squared_hinge(features, labels, costs)

    basis = subsequence_features(landmarks)
    coefficients = whitening @ solution[:-1]
    weights = np.bincount(
        basis.columns, basis.values * coefficients[basis.rows], 1 << FEATURE_BITS
    )
    return WordSVM(weights.astype(np.float32), float(solution[-1]))
