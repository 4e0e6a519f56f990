"""Seed-chain-extend alignment of the passages two documents share. Positions and lengths are in words.

Seeds on the same diagonal are merged into exact runs, collinear runs are chained, and each chain is aligned by
extending its ends and computing the edit distance across each gap.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollmark.llm.blocks import concatenated_ranges
from rollmark.llm.seeds import seed_hashes

# Chaining penalty per skipped word in either document; a matched word scores 1.
GAP_COST = 0.1
# Extension scoring, in matched words: the penalty per edit, and how far below the best score a path is pruned (X-drop).
EDIT_COST = 4
DROP_OFF = 16
# With that scoring, any path without a matching word within this many words is pruned.
LOOK_AHEAD = DROP_OFF // (EDIT_COST - 1) + 2


class Match(NamedTuple):
    """An alignment of document words [`start`, `end`) to source words [`source_start`, `source_end`)."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        """One minus the edit count divided by the length of the longer span."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class PrefixMaximum:
    """A Fenwick tree that returns the maximum value at or before a position in logarithmic time."""

    def __init__(self, size: int, min_value):
        self.nodes = [min_value] * (size + 1)

    def enter(self, place: int, value) -> None:
        nodes = self.nodes
        node = place + 1
        size = len(self.nodes)
        while node < size and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def up_to(self, place: int):
        nodes = self.nodes
        node = place + 1
        best = self.nodes[0]
        while node:
            if nodes[node] > best:
                best = nodes[node]
            node &= node - 1
        return best


def merge_seeds(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent seeds (start, source start, length) on the same diagonal into exact runs."""
    starts, source_starts, lengths = np.reshape(
        seeds if isinstance(seeds, np.ndarray) else list(seeds), (-1, 3)
    ).T
    if not len(starts):
        return []
    # Pack the diagonal into the high 32 bits so that seeds on different diagonals never merge.
    keys = (source_starts - starts) << 32 | starts
    order = keys.argsort()
    keys, max_ends = keys[order], np.maximum.accumulate((keys + lengths)[order])
    breaks = np.flatnonzero(keys[1:] > max_ends[:-1])
    run_keys = keys[np.append(0, breaks + 1)]
    ends = max_ends[np.append(breaks, -1)].astype(np.int32)
    starts = run_keys.astype(np.int32)
    diagonals = run_keys >> 32
    runs = np.array([starts, ends, starts + diagonals, ends + diagonals])[
        :, np.lexsort((ends, starts))
    ]
    return list(map(Match, *runs.tolist()))


def _edges(
    seeds: np.ndarray, source_seeds: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the diagonals and positions of matching seeds whose previous (`step` -1) or next (1) seeds differ.

    Source seed ids start at 2. Id 1 marks a seed missing from the source, and 0 pads both ends of the source.
    """
    width = len(source_seeds) + 2
    source_keys = (
        source_seeds * width
        + np.concatenate([[0], source_seeds, [0]])[1 + step : width - 1 + step]
    )
    order = source_keys.argsort()
    positions = np.flatnonzero(seeds > 1)
    base_keys = seeds[positions] * width
    keys = base_keys + np.concatenate([[1], seeds, [1]])[positions + 1 + step]
    starts, ends = (
        source_keys[order]
        .searchsorted([base_keys, keys + 1, keys, base_keys + width])
        .reshape(2, -1)
    )
    positions = np.concatenate([positions, positions]).repeat(ends - starts)
    diagonals = order[concatenated_ranges(starts, ends - starts)] - positions
    diagonal_order = np.lexsort((positions, diagonals))
    return diagonals[diagonal_order], positions[diagonal_order]


def find_exact_matches(
    words: Sequence, source: Sequence, seed_words: int
) -> list[Match]:
    """Find all exact runs of at least `seed_words` words.

    Only run boundaries are paired, so a word repeated n times costs n rather than n^2.
    """
    hashes = (
        np.fromiter(map(hash, side), np.int64, len(side)).view(np.uint64)
        for side in (source, words)
    )
    source_hashes, doc_hashes = (seed_hashes(side, seed_words) for side in hashes)
    ids = (
        pa.array(np.concatenate([source_hashes, doc_hashes]))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        + 2
    )
    source_seeds = ids[: len(source_hashes)]
    seeds = ids[len(source_hashes) :]
    seeds[seeds > source_seeds.max(initial=0)] = 1
    (diagonals, starts), (_, last_starts) = _edges(seeds, source_seeds, -1), _edges(
        seeds, source_seeds, 1
    )
    return merge_seeds(
        np.column_stack([starts, starts + diagonals, last_starts - starts + seed_words])
    )


def chain_matches(runs: Sequence[Match]) -> list[list[Match]]:
    """Group runs, sorted by start, into collinear chains, with the highest-scoring chain first.

    The gap penalty separates into one term for the preceding run and one for the following run. A sweep over the
    document can therefore index completed runs by source end in a Fenwick tree and query it for the best predecessor.
    """
    if not runs:
        return []
    starts, ends, source_starts, source_ends, _ = zip(*runs, strict=True)
    positions = sorted(set(source_ends))
    tree = PrefixMaximum(len(positions), (float("-inf"), -1))
    pending = sorted(range(len(runs)), key=ends.__getitem__, reverse=True)
    scores, predecessors = [], []
    for start, end, source_start in zip(starts, ends, source_starts, strict=True):
        while ends[pending[-1]] <= start:
            run_idx = pending.pop()
            adjusted_score = scores[run_idx] + GAP_COST * (
                ends[run_idx] + source_ends[run_idx]
            )
            tree.enter(
                bisect(positions, source_ends[run_idx]) - 1, (adjusted_score, run_idx)
            )
        adjusted_score, run_idx = tree.up_to(bisect(positions, source_start) - 1)
        prefix_score = adjusted_score - GAP_COST * (start + source_start)
        scores.append(end - start + prefix_score if prefix_score > 0 else end - start)
        predecessors.append(run_idx if prefix_score > 0 else -1)

    chains, visited = [], {-1}
    for run_idx in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while run_idx not in visited:
            visited.add(run_idx)
            chain.append(runs[run_idx])
            run_idx = predecessors[run_idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Compute the Levenshtein distance using Myers's bit-parallel algorithm."""
    word_masks: dict = {}
    for pos, word in enumerate(first):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(first)) - 1
    v_plus, v_minus = full_mask, 0
    for word in second:
        match_mask = word_masks.get(word, 0) | v_minus
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (diag_zero & v_plus) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & full_mask
        v_minus = diag_zero & h_plus & full_mask
    return len(second) + v_plus.bit_count() - v_minus.bit_count()


def _bounded_edit_distance(first: Sequence, second: Sequence, limit: int) -> int:
    """Return the edit distance, or a lower bound on it if that bound already exceeds `limit`."""
    shorter, longer = (first, second) if len(first) < len(second) else (second, first)
    n_shared = min(sum(map(set(shorter).__contains__, longer)), len(shorter))
    lower_bound = len(longer) - n_shared
    return (
        edit_distance(first, second)
        if n_shared and lower_bound <= limit
        else lower_bound
    )


def _may_extend(
    words: Sequence, source: Sequence, place: int, source_place: int, step: int
) -> bool:
    if step > 0:
        if place == len(words) or source_place == len(source):
            return False
        return not set(words[place : place + LOOK_AHEAD]).isdisjoint(
            source[source_place : source_place + LOOK_AHEAD]
        )
    if not place or not source_place:
        return False
    preceding_words = words[max(place - LOOK_AHEAD, 0) : place]
    return not set(preceding_words).isdisjoint(
        source[max(source_place - LOOK_AHEAD, 0) : source_place]
    )


def may_reach_length(
    runs: Sequence[Match], words: Sequence, source: Sequence, min_words: int
) -> bool:
    """Return False for an empty chain, or for a single run shorter than `min_words` that cannot be extended."""
    if len(runs) != 1:
        return bool(runs)
    start, end, source_start, source_end, _ = runs[0]
    return (
        end - start >= min_words
        or _may_extend(words, source, end, source_end, 1)
        or _may_extend(words, source, start, source_start, -1)
    )


def extend(
    words: Sequence, source: Sequence, place: int, source_place: int, step: int
) -> tuple[int, int, int]:
    """Find the best forward (`step` 1) or backward (-1) extension from the given positions.

    Uses a greedy X-drop search, which tracks the furthest point on each diagonal for each edit count.
    Returns (document words consumed, source words consumed, edits).
    """
    if not _may_extend(words, source, place, source_place, step):
        return 0, 0, 0
    max_len, source_max_len = (
        (len(words) - place, len(source) - source_place)
        if step > 0
        else (place, source_place)
    )
    start = place + min(step, 0)
    source_start = source_place + min(step, 0)
    best = (0, 0, 0)
    best_score = 0
    frontier = {0: 0}
    edits = 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diag, length in frontier.items():
            limit = (
                max_len if max_len < source_max_len - diag else source_max_len - diag
            )
            while (
                length < limit
                and words[start + step * length]
                == source[source_start + step * (length + diag)]
            ):
                length += 1
            score = length + diag / 2 - EDIT_COST * edits
            if length > limit or score < best_score - DROP_OFF:
                continue
            if score > best_score:
                best = (length, length + diag, edits)
                best_score = score
            for next_diag, next_length in (
                (diag, length + 1),
                (diag - 1, length + 1),
                (diag + 1, length),
            ):
                if (
                    next_diag not in next_frontier
                    or next_frontier[next_diag] < next_length
                ):
                    next_frontier[next_diag] = next_length
        frontier, edits = next_frontier, edits + 1
    return best


def align(
    runs: Sequence[Match],
    words: Sequence,
    source: Sequence,
    min_identity: float,
    max_gap_edits: int,
) -> Iterator[Match]:
    """Yield the aligned passages of a chain.

    The chain is split at the gap with the most edits until every segment satisfies `min_identity` and `max_gap_edits`.
    """
    gap_edits = [
        _bounded_edit_distance(
            words[before.end : after.start],
            source[before.source_end : after.source_start],
            max_gap_edits,
        )
        for before, after in pairwise(runs)
    ]
    segments = [(0, len(runs) - 1)]
    while segments:
        low, high = segments.pop()
        first = runs[low]
        last = runs[high]
        segment_edits = gap_edits[low:high]
        core = Match(
            first.start,
            last.end,
            first.source_start,
            last.source_end,
            sum(segment_edits),
        )
        if segment_edits and (
            max(segment_edits) > max_gap_edits or core.identity < min_identity
        ):
            split_idx = low + segment_edits.index(max(segment_edits))
            segments += [(split_idx + 1, high), (low, split_idx)]
            continue
        n_left, n_source_left, left_edits = extend(
            words, source, core.start, core.source_start, -1
        )
        n_right, n_source_right, right_edits = extend(
            words, source, core.end, core.source_end, 1
        )
        if not (n_left or n_right):
            yield core
            continue
        edits = core.edits + left_edits + right_edits
        source_span = (
            core.source_start - n_source_left,
            core.source_end + n_source_right,
        )
        extended = Match(core.start - n_left, core.end + n_right, *source_span, edits)
        yield (
            extended
            if extended.identity >= min_identity
            else _extend_exact_match(core, words, source)
        )


def _extend_exact_match(match: Match, words: Sequence, source: Sequence) -> Match:
    start, end, source_start, source_end, edits = match
    while start and source_start and words[start - 1] == source[source_start - 1]:
        start, source_start = start - 1, source_start - 1
    while (
        end < len(words)
        and source_end < len(source)
        and words[end] == source[source_end]
    ):
        end, source_end = end + 1, source_end + 1
    return Match(start, end, source_start, source_end, edits)
