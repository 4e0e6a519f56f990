"""Sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends only on the sequence capacity, not on the number of pieces in the histogram.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# Maps a packing pattern (the piece lengths in one sequence, longest first) to its number of sequences.
Plan = dict[tuple[int, ...], int]

TOLERANCE = 1e-7
STEPS_PER_LENGTH = 6


def exact_fit_patterns(counts: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed lengths that fill a sequence exactly, as zero-padded rows."""
    capacity = len(counts) - 1
    usable = np.concatenate([[True], counts[1:] > 0])
    rows = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(counts):
        second = np.arange(
            (capacity - first + 1) // 2, min(first, capacity - first) + 1
        )
        second = second[usable[second] & usable[capacity - first - second]]
        rows.append(
            np.column_stack(
                [np.full_like(second, first), second, capacity - first - second]
            )
        )
    return np.concatenate(rows)


def fit_pattern_counts(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts to the histogram with the Lawson-Hanson active set method.

    The active set holds at most one pattern per length. Its inverse Gram matrix is updated incrementally as
    patterns are added or removed.
    """
    n_lengths = len(counts)
    scale = max(counts.max(), 1)
    target = counts / scale
    columns = np.ascontiguousarray(patterns.T)
    rhs = target[columns].sum(axis=0)
    active = np.empty(0, np.int64)
    weights = np.empty(0)
    gram_inverse = np.zeros((n_lengths, n_lengths))

    def build_histogram(
        pattern_indices: np.ndarray, pattern_counts: np.ndarray
    ) -> np.ndarray:
        hist = np.bincount(
            patterns[pattern_indices].ravel(), np.repeat(pattern_counts, 3), n_lengths
        ).astype(float)
        hist[0] = 0
        return hist

    for _ in range(STEPS_PER_LENGTH * n_lengths if len(patterns) else 0):
        gains = (target - build_histogram(active, weights)).take(columns).sum(axis=0)
        best, n = gains.argmax(), len(active)
        candidate = build_histogram(np.array([best]), np.ones(1))
        overlaps = candidate[patterns[active]].sum(axis=1)
        projection = overlaps[overlaps > 0] @ gram_inverse[:n, :n][overlaps > 0]
        schur_complement = candidate @ candidate - overlaps @ projection
        if gains[best] < TOLERANCE or schur_complement < TOLERANCE:
            break
        update_vector = np.append(projection, -1)
        gram_inverse[: n + 1, : n + 1] += np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, best)
        weights = np.append(weights, 0)

        # Step towards the unconstrained optimum, removing each pattern whose weight reaches zero.
        while (optimum := gram_inverse[: len(active), : len(active)] @ rhs[active]).min(
            initial=0
        ) < 0:
            infeasible = np.flatnonzero(optimum < 0)
            step_sizes = weights[infeasible] / (
                weights[infeasible] - optimum[infeasible]
            )
            weights = weights + step_sizes.min() * (optimum - weights)
            leaving = infeasible[step_sizes.argmin()]
            last = len(active) - 1
            block = gram_inverse[: last + 1, : last + 1]
            block -= np.outer(block[leaving], block[leaving] / block[leaving, leaving])
            block[leaving], block[last] = block[last], 0
            block[:, leaving], block[:, last] = block[:, last], 0
            active[leaving], weights[leaving] = active[last], weights[last]
            active, weights = active[:last], weights[:last]
        weights = optimum

    pattern_counts = np.zeros(len(patterns))
    pattern_counts[active] = weights * scale
    return pattern_counts


def best_fit_decreasing(counts: np.ndarray) -> Plan:
    """Pack a histogram with best-fit decreasing, updating sequences that share a pattern in bulk."""
    capacity = len(counts) - 1
    bins_by_space: dict[int, list] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if bins_by_space[space]),
                capacity,
            )
            pattern, n_open = (
                bins_by_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_open, remaining // per_sequence)
            if pattern and n_filled < n_open:
                bins_by_space[free_space].append((pattern, n_open - n_filled))
            bins_by_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            remaining -= n_filled * per_sequence

    plan = Counter()
    for pattern, n_sequences in (
        entry for entries in bins_by_space.values() for entry in entries
    ):
        plan[pattern] += n_sequences
    return plan


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Build a packing plan that covers the histogram exactly.

    Fitted pattern counts are rounded down, and the remaining pieces are packed with best-fit decreasing.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    patterns = exact_fit_patterns(remaining)
    pattern_counts = np.floor(fit_pattern_counts(patterns, remaining) + 1e-6).astype(
        np.int64
    )

    plan = Counter()
    for i in np.flatnonzero(pattern_counts):
        pattern = tuple(length for length in patterns[i].tolist() if length)
        plan[pattern] = int(
            min(
                pattern_counts[i],
                *(remaining[length] // pattern.count(length) for length in pattern),
            )
        )
        np.subtract.at(remaining, list(pattern), plan[pattern])
    return dict(sorted((plan + best_fit_decreasing(remaining)).items(), reverse=True))
