"""Find and remove exact or near-duplicate passages across documents using collinear chaining.

A *seed* is a word n-gram. One starts at every word, and n is small enough that no passage has enough edits to break
all of its seeds. Each occurrence of a seed is joined to its first occurrence in the corpus, so a passage in k documents
costs about k alignments. Each candidate pair of documents is chained and aligned on all the seeds they share.

A passage's seeds may first occur in documents that contain only part of it. The remaining text is therefore looked up
by *bridges*: pairs of seeds (head and tail) that span the minimum passage length, which a short quotation or a common
line cannot contain. A bridge not covered by the passages found so far is *open*. It is paired with the first document
that contains it (a candidate source, or *holder*), then with increasingly many of the others, until it is covered or
all have been tried. Only seeds that are dense enough for a passage form bridges.

Seeds that always occur consecutively are merged into one endpoint, so two common lines produce one bridge instead of
a hundred. Many documents contain such a bridge without sharing a passage. Additional sources are therefore joined only
on the outermost shared bridge, and aligned only if the outlines (fingerprints) of the words it spans are similar.

A repeated phrase produces the same seed pair at dozens of distances. To look up their first source, these bridges are
aggregated into one *bundle* that stores only their length range. They are expanded into individual rows only if they
are still uncovered afterwards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    mode,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rollmark.llm.blocks import (
    apply_to_texts,
    concatenated_ranges,
    list_array,
    sanitize_utf8,
    batch_slices,
)
from rollmark.llm.chaining import (
    align,
    chain_matches,
    may_reach_length,
    find_exact_matches,
)
from rollmark.llm.outlines import (
    letter_bitmask,
    outlines,
    may_share_inner_seed,
    strip_repeated_ends,
)
from rollmark.llm.seeds import (
    hash_words,
    seed_hashes,
    find_shared_seeds,
    rebatch_by_text_size,
    unpacked,
)
from rollmark.llm.steps import hint_shuffle_hash, deduplicate_by_id, row_key, store
from rollmark.llm.stretches import (
    STRETCH_SCHEMA,
    BloomFilter,
    JoinSide,
    build_seen_earlier_filter,
    id_type,
    build_merged_stretches,
)
from rollmark.operators.joins import join_lookup, split_by_bloom_filter

BRIDGES_PER_BATCH = 1 << 18
# An uncovered bridge is first compared with about this many sources. The count grows by this factor each round.
HOLDER_GROWTH = 16
# To limit skew, the sources of a frequent bridge are distributed across tasks in shards of about this size.
HOLDERS_PER_SHARD = 256

_IS_SPACE = bytes(bytes([code]).isspace() for code in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PAIR_KEYS = ["doc_id", "source_doc_id"]
_END_KEYS = ["head", "tail"]
# The words adjacent to a bridge, or `_NO_WORD` if no longer bridge is guaranteed to include that word.
_NEIGHBOUR_KEYS = ["before", "after"]
_NO_WORD = 0
_GROUP_KEYS = [*_END_KEYS, *_NEIGHBOUR_KEYS]
_BRIDGE_SCHEMA = "head long, tail long, shortest int, longest int, before long, after long, inner_words int, inner_starts array<int>"
_BUNDLE_SCHEMA = "head long, tail long, shortest int, longest int"
_BUNDLE_COLUMNS = ["doc_id", *_END_KEYS, "shortest", "longest"]
_RANGES_TYPE = "array<struct<start int, end int>>"
_OPEN_END_SCHEMA = "first_open int, last_open int, nearest int, furthest int, behind float, ahead float"
_POSITION_FIELDS = ("first", "last", "first_open", "last_open", "nearest", "furthest")
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(
            ("start", "end", "source_start", "source_end", "first_word", "n_words"),
            pa.int32(),
        )
        | {"identity": pa.float64()}
    )
)


@dataclass(frozen=True)
class PassageSearch:
    """Matching criteria for repeated passages. Text is split on ASCII whitespace, and only A to Z are lowercased.

    A passage has at least `min_words` words, begins and ends with a seed, matches its source with at least
    `min_identity`, and has at most `max_gap_edits` edits between consecutive seeds.
    """

    min_words: int = 40
    min_identity: float = 0.8
    max_gap_edits: int = 12

    @cached_property
    def seed_words(self) -> int:
        """The longest exact match guaranteed in every passage, wherever its edits fall (4 words by default)."""
        lengths = range(self.min_words, 2 * self.min_words + 1)
        max_edits = {n: int(n * (1 - self.min_identity) + 1e-9) for n in lengths}
        return max(
            min(math.ceil((n - edits) / (edits + 1)) for n, edits in max_edits.items()),
            1,
        )

    @property
    def max_step(self) -> int:
        """The maximum offset between consecutive seeds of a passage. An edit breaks at most `seed_words` seeds."""
        return self.max_gap_edits * self.seed_words + 1

    @property
    def distances(self) -> tuple[int, int]:
        """The minimum and maximum distance between a bridge's seeds, such that bridges span every word of a passage."""
        min_dist = self.min_words - self.seed_words
        return min_dist, min_dist + self.max_step - 1

    @property
    def drift(self) -> float:
        """The maximum number of extra words in a source, per word of the passage."""
        return 1 / self.min_identity - 1

    @property
    def source_distances(self) -> tuple[int, int]:
        """The `distances` on the source side, widened to allow for inserted or deleted words."""
        min_dist, max_dist = self.distances
        tolerance = max(
            self.max_gap_edits, math.ceil(self.drift * (max_dist + self.seed_words))
        )
        return max(min_dist - tolerance, 0), max_dist + tolerance

    def _spare_edits(self, places: np.ndarray) -> np.ndarray:
        """Return the cumulative edit budget over sorted seed positions.

        The budget is the edits allowed by `min_identity` minus those required. Each missing seed between two positions
        costs a fraction of an edit.
        """
        # A word present only on the other side breaks one seed fewer and lengthens the alignment.
        missing_seed_cost = min(
            1 / self.seed_words, self.min_identity / max(self.seed_words - 1, 1)
        )
        steps = np.diff(places)
        deltas = (1 - self.min_identity) * steps - missing_seed_cost * (steps - 1)
        # Penalize a step over `max_step` by more than the seeds on both sides of it can offset.
        breaks = np.flatnonzero(steps > self.max_step)
        spans = (
            places[np.append(breaks, -1)]
            - places[np.append(0, breaks + 1)]
            + self.seed_words
        )
        deltas[breaks] = -(spans[:-1] + spans[1:])
        return np.append(0, np.cumsum(deltas))

    def dense(self, places: np.ndarray, min_words: int) -> np.ndarray:
        """Filter sorted seed positions to those that could be part of an alignment of at least `min_words` words."""
        if not len(places):
            return places
        edit_rate = 1 - self.min_identity
        budget = self._spare_edits(places)
        suffix_max = np.maximum.accumulate(budget[::-1])[::-1]
        last_idx = (
            np.searchsorted(
                -suffix_max, edit_rate * self.seed_words + 1e-2 - budget, side="right"
            )
            - 1
        )
        last_idx[places[last_idx] - places + self.seed_words < min_words] = -1
        return places[np.maximum.accumulate(last_idx) >= np.arange(len(places))]

    def candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition of shared seeds into one row per document that may contain a passage or be its source.

        `later_seeds` holds the ranges of dense seeds that also occur in an earlier document, and `seeds` the ranges of
        all dense seeds. `sources` lists the documents with the first occurrence of enough seeds for a whole passage.
        Other sources are found through bridges.
        """
        if not (tables := list(map(unpacked, batches))):
            return
        seeds = pa.concat_tables(tables)
        ids = seeds["doc_id"].combine_chunks().dictionary_encode()
        positions = (
            ids.indices.to_numpy().astype(np.int64) << 32 | seeds["place"].to_numpy()
        )
        is_later = pc.not_equal(seeds["first_doc_id"], seeds["doc_id"]).to_numpy()
        pairs = pa.table(
            {"owner": ids.indices, "source": seeds["first_doc_id"]}
        ).filter(is_later)
        pairs = pairs.group_by(["owner", "source"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        pairs = pairs.filter(
            pc.greater(pairs["count_all"], self.min_words - self.seed_words)
        ).sort_by("owner")
        doc_indices = np.arange(len(ids.dictionary) + 1)
        min_source_words = int(self.min_words * self.min_identity)
        columns = {
            "doc_id": ids.dictionary,
            "later_seeds": _positions_to_ranges(
                self.dense(np.sort(positions[is_later]), self.min_words), doc_indices
            ),
            "seeds": _positions_to_ranges(
                self.dense(np.sort(positions), min_source_words), doc_indices
            ),
            "sources": list_array(
                np.searchsorted(pairs["owner"], doc_indices),
                pairs["source"].combine_chunks(),
            ),
        }
        yield pa.record_batch(columns).filter(
            pc.greater(pc.list_value_length(columns["seeds"]), 0)
        )

    def open_ends(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's bridge endpoints in `later_seeds` that could belong to a passage not yet `covered`.

        When an endpoint in `ends` is a head, its tails lie between `nearest` and `furthest`. `behind` and `ahead` are
        the edit budgets of the preceding and following seeds. `seeds` holds the endpoint hashes.
        """
        min_dist, max_dist = self.distances
        for batch in rebatch_by_text_size(batches):
            runs = _SeedStretches(batch["text"], batch["later_seeds"], self.seed_words)
            starts, ends = (
                np.append(-1, _to_batch_positions(batch["covered"], field))
                for field in ("start", "end")
            )
            nearest = np.maximum(
                runs.first + min_dist,
                _merged_range_ends(starts, ends, runs.first) - self.seed_words + 1,
            )
            furthest = np.minimum(
                runs.last + max_dist,
                _merged_range_ends(runs.first, runs.last + self.max_step, runs.first),
            )
            budget = self._spare_edits(runs.places)
            prefix_min = np.minimum.accumulate(budget)
            suffix_max = np.maximum.accumulate(budget[::-1])[::-1]
            first_idx, last_idx = np.searchsorted(runs.places, [runs.first, runs.last])
            budget_behind = (budget - prefix_min)[first_idx]
            budget_ahead = (suffix_max - budget)[last_idx]
            threshold = (
                (1 - self.min_identity) * self.seed_words + 1e-2 - prefix_min[first_idx]
            )
            furthest = np.minimum(
                furthest,
                runs.places[np.searchsorted(-suffix_max, threshold, side="right") - 1],
            )
            is_head = nearest <= furthest
            tail_starts = np.searchsorted(runs.last, nearest[is_head])
            tail_stops = np.searchsorted(runs.first, furthest[is_head], side="right")
            n_starts, n_stops = (
                np.bincount(idx, minlength=len(is_head) + 1)[:-1]
                for idx in (tail_starts, tail_stops)
            )
            is_endpoint = is_head | (np.cumsum(n_starts - n_stops) > 0)
            ends = {
                "first_open": runs.first,
                "last_open": runs.last,
                "nearest": np.where(is_head, nearest, np.iinfo(np.int32).max),
                "furthest": np.where(is_head, furthest, 0),
                "behind": budget_behind.astype(np.float32),
                "ahead": budget_ahead.astype(np.float32),
            }
            grouped = _group_ends_by_document(
                batch, {name: values[is_endpoint] for name, values in ends.items()}
            )
            yield grouped.append_column(
                "seeds",
                list_array(grouped["ends"].offsets, runs.columns["seed"][is_endpoint]),
            )

    def open_spans(
        self, ends: dict[str, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the head and tail indices of the uncovered bridges between merged endpoints."""
        return _pair_stretches(
            ends["first_open"], ends["last_open"], ends["nearest"], ends["furthest"]
        )

    def source_spans(
        self, ends: dict[str, np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the head and tail indices of all bridges between stretches."""
        min_dist, max_dist = self.source_distances
        return _pair_stretches(
            ends["first"],
            ends["last"],
            ends["first"] + min_dist,
            ends["last"] + max_dist,
        )

    def open_bridges(
        self, batches: Iterator[pa.RecordBatch], shared: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        """Yield the uncovered bridges between each document's merged `ends` that pass the `shared` Bloom filter.

        `most_edits` is an upper bound on a passage's edits within the bridge, including the edit budget of the seeds
        on both sides.
        """
        for batch in batches:
            ends = _flatten_fields(batch["ends"])
            for heads, tails in _prefilter_spans(
                self.open_spans(ends), ends["seed"], shared
            ):
                start = ends["first_open"][heads]
                end = ends["last_open"][tails] + self.seed_words
                allowed_edits = (1 - self.min_identity) * (end - start)
                max_edits = (
                    allowed_edits + ends["behind"][heads] + ends["ahead"][tails] + 1e-2
                ) / self.min_identity
                yield pa.record_batch(
                    _build_bridges(
                        batch, ends, heads, tails, self.distances, self.seed_words
                    )
                    | {
                        "inner_starts": list_array(
                            np.arange(len(heads) + 1),
                            ends["last"][heads].astype(np.int32),
                        ),
                        "start": start.astype(np.int32),
                        "end": end.astype(np.int32),
                        "n_merged": ends["n_merged"][heads] + ends["n_merged"][tails],
                        "most_edits": max_edits.astype(np.int32),
                    }
                )

    def source_seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield the occurrences of `seeds` for `build_merged_stretches`, flagged to prevent merging across ranges."""
        for batch in rebatch_by_text_size(batches):
            runs = _SeedStretches(batch["text"], batch["seeds"], self.seed_words)
            positions = {
                "place": runs.first.astype(np.int32),
                "last": runs.last.astype(np.int32),
            }
            after_gap = runs.first != np.roll(runs.last, 1) + 1
            boundaries = {
                "opens": after_gap | (runs.columns["before"] == _NO_WORD),
                "closes": np.roll(after_gap, -1) | (runs.columns["after"] == _NO_WORD),
            }
            yield pa.table(
                {"doc_id": batch["doc_id"].take(runs.first >> 32)}
                | positions
                | runs.columns
                | boundaries
            )

    def source_bridges(
        self, batches: Iterator[pa.RecordBatch], shared: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's distinct bridges that pass the `shared` Bloom filter, with all their `inner_starts`."""
        for batch in batches:
            ends = _flatten_fields(batch["ends"])
            for heads, tails in _prefilter_spans(
                self.source_spans(ends), ends["seed"], shared
            ):
                key_columns = _build_bridges(
                    batch, ends, heads, tails, self.source_distances, self.seed_words
                )
                bridges = pa.table(
                    key_columns | {"start": ends["last"][heads].astype(np.int32)}
                )
                bridges = bridges.group_by(
                    list(key_columns), use_threads=False
                ).aggregate([("start", "list")])
                yield from bridges.rename_columns(
                    [*key_columns, "inner_starts"]
                ).to_batches()

    def bundled(self, bridges: pa.RecordBatch) -> pa.RecordBatch:
        """Merge a document's bridges that have the same seed pair, unless a large gap separates their lengths.

        A source may be `max_gap_edits` longer or shorter than a bridge, so merging across a smaller gap adds no false
        matches. Two bundles are therefore compatible if and only if two of their bridges are.
        """
        bridges = bridges.sort_by([(name, "ascending") for name in _BUNDLE_COLUMNS])
        is_new_key = np.any(
            [
                pc.not_equal(bridges[name][:-1], bridges[name][1:])
                for name in ("doc_id", *_END_KEYS)
            ],
            axis=0,
        )
        group_offsets = np.append(0, np.cumsum(is_new_key)) << 32
        shortest, longest = (
            group_offsets + bridges[name].to_numpy() for name in ("shortest", "longest")
        )
        gaps = shortest[1:] - np.maximum.accumulate(longest)[:-1] - 1
        first_idx = np.flatnonzero(np.append(True, gaps > 2 * self.max_gap_edits))
        columns = dict(
            zip(bridges.column_names, bridges.take(first_idx).columns, strict=True)
        )
        aggs = {
            "shortest": np.minimum,
            "longest": np.maximum,
            "start": np.minimum,
            "end": np.maximum,
        }
        ranges = {
            name: aggs[name].reduceat(bridges[name].to_numpy(), first_idx)
            for name in columns
            if name in aggs
        }
        return pa.record_batch(columns | ranges)

    def open_bundles(
        self, batches: Iterator[pa.RecordBatch], shared: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate `open_bridges` into bundles, each with the minimum `start` and maximum `end` of its bridges."""
        for bridges in self.open_bridges(batches, shared):
            yield self.bundled(
                bridges.select([*_BUNDLE_COLUMNS, "start", "end", "n_merged"])
            )

    def source_bundles(
        self, batches: Iterator[pa.RecordBatch], shared: BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate `source_bridges` into bundles."""
        for bridges in self.source_bridges(batches, shared):
            yield self.bundled(bridges.select(_BUNDLE_COLUMNS))

    def passages(self, texts: pa.Array, sources: pa.Array) -> pa.Array:
        """Align each document pair along its match chains and return the passages, with offsets in code points."""
        results, source = [], None
        for text, source_text in zip(texts, sources, strict=True):
            if source is None or source.text != source_text:
                source = _Text(source_text)
            results.append(list(self._align(_Text(text), source)))
        return pa.array(results, _PASSAGES_TYPE)

    def _align(self, text: "_Text", source: "_Text") -> Iterator[tuple]:
        if (
            text.words == source.words
            and (n_words := len(text.words)) >= self.min_words
        ):
            yield *text.span(0, n_words), *source.span(0, n_words), 0, n_words, 1.0
            return
        covered = bytearray(len(text.words))
        for chain in chain_matches(
            find_exact_matches(text.words, source.words, self.seed_words)
        ):
            runs = [run for run in chain if covered.find(0, run.start, run.end) >= 0]
            if not may_reach_length(runs, text.words, source.words, self.min_words):
                continue
            for match in align(
                runs, text.words, source.words, self.min_identity, self.max_gap_edits
            ):
                n_words = match.end - match.start
                if (
                    n_words >= self.min_words
                    and covered.find(0, match.start, match.end) >= 0
                ):
                    covered[match.start : match.end] = b"\1" * n_words
                    spans = text.span(match.start, match.end) + source.span(
                        match.source_start, match.source_end
                    )
                    yield *spans, match.start, n_words, match.identity


class _Text:
    """A tokenized text with lazily computed word offsets in code points."""

    def __init__(self, text: pa.Scalar):
        self.text = text
        self.words = text.as_buffer().to_pybytes().lower().split()
        self._edges = None

    def span(self, first_word: int, end_word: int) -> tuple[int, int]:
        if self._edges is None:
            is_space = (b" " + self.text.as_buffer().to_pybytes() + b" ").translate(
                _IS_SPACE, _CONTINUATION_BYTES
            )
            self._edges = np.flatnonzero(np.diff(np.frombuffer(is_space, bool)))
        return self._edges.item(2 * first_word), self._edges.item(2 * end_word - 1)


class _SeedStretches:
    """Run-length encoded seeds in the given ranges of a batch of texts, with positions as in `_to_batch_positions`.

    A repeated word produces the same `seed` at every position from `first` to `last`. The run is stored as one
    stretch, so it forms a few bridges instead of dozens per word. Every other seed is its own stretch.
    """

    def __init__(self, texts: pa.Array, ranges: pa.Array, seed_words: int):
        hashes, offsets = hash_words(texts)
        starts = _to_batch_positions(ranges, "start")
        self.places = concatenated_ranges(
            starts, _to_batch_positions(ranges, "end") - starts
        )
        word_idx = offsets[self.places >> 32] + self.places.astype(np.int32)
        seeds = seed_hashes(hashes, seed_words).view(np.int64)[word_idx]
        is_run_start = np.ones(len(seeds), bool)
        is_run_start[1:] = (np.diff(self.places) > 1) | (seeds[1:] != seeds[:-1])
        self.first, self.last = (
            self.places[is_run_start],
            self.places[np.roll(is_run_start, -1)],
        )
        self.columns = {"seed": seeds[is_run_start]}
        padded_hashes = np.insert(hashes.view(np.int64), offsets, _NO_WORD)
        before_idx = word_idx[is_run_start] + (self.first >> 32)
        for name, neighbour_idx in zip(
            _NEIGHBOUR_KEYS, (before_idx, before_idx + seed_words + 1), strict=True
        ):
            self.columns[name] = np.where(
                self.first == self.last, padded_hashes[neighbour_idx], _NO_WORD
            )


def _positions_to_ranges(places: np.ndarray, doc_indices: np.ndarray) -> pa.Array:
    """Convert sorted batch positions to a list of ranges per document. `doc_indices` runs one past the last index."""
    is_range_start = np.diff(places, prepend=-2) > 1
    starts = places[is_range_start]
    ends = places[np.roll(is_range_start, -1)] + 1
    ranges = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(np.searchsorted(starts >> 32, doc_indices), ranges)


def _to_batch_positions(lists: pa.Array, field: str) -> np.ndarray:
    """Flatten per-document positions into one array, packing the document index into the upper 32 bits."""
    doc_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return doc_indices << 32 | lists.flatten().field(field).to_numpy()


def _flatten_fields(lists: pa.Array) -> dict[str, np.ndarray]:
    """Flatten per-document lists of structs into one array per field, encoding positions with `_to_batch_positions`."""
    items = pa.RecordBatch.from_struct_array(lists.flatten())
    return {
        name: (
            _to_batch_positions(lists, name)
            if name in _POSITION_FIELDS
            else items[name].to_numpy(zero_copy_only=False)
        )
        for name in items.column_names
    }


def _group_ends_by_document(
    batch: pa.RecordBatch, ends: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Group a batch's sorted uncovered endpoints into one list per document, omitting documents that have none."""
    doc_indices, offsets = np.unique(ends["first_open"] >> 32, return_index=True)
    fields = {
        name: values.astype(np.int32) if name in _POSITION_FIELDS else values
        for name, values in ends.items()
    }
    items = pa.record_batch(fields).to_struct_array()
    ends_by_doc = list_array(np.append(offsets, len(items)), items)
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(doc_indices), "ends": ends_by_doc}
    )


def _read_probe_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        doc_indices = np.arange(len(batch)).repeat(
            pc.list_value_length(batch["seeds"]).to_numpy()
        )
        yield pa.table(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "seed": batch["seeds"].flatten(),
            }
        )


def _merge_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the `ends` within each of the `stretches` that occurs in an earlier document, and drop the other `ends`."""
    for batch in batches:
        ends, stretches = _flatten_fields(batch["ends"]), _flatten_fields(
            batch["stretches"]
        )
        idx = np.searchsorted(stretches["first"], ends["first_open"], side="right") - 1
        has_source = (
            (idx >= 0)
            & (ends["first_open"] <= stretches["last"][idx])
            & stretches["is_later"][idx]
        )
        matched_idx, first_idx = np.unique(idx[has_source], return_index=True)
        ends, last_idx = {
            name: values[has_source] for name, values in ends.items()
        }, np.roll(first_idx, -1) - 1
        merged = {
            "first_open": ends["first_open"][first_idx],
            "last_open": ends["last_open"][last_idx],
            "nearest": np.minimum.reduceat(ends["nearest"], first_idx),
            "furthest": np.maximum.reduceat(ends["furthest"], first_idx),
            "behind": ends["behind"][first_idx],
            "ahead": ends["ahead"][last_idx],
        }
        yield _group_ends_by_document(
            batch,
            {name: values[matched_idx] for name, values in stretches.items()} | merged,
        )


def _merged_range_ends(
    starts: np.ndarray, ends: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent sorted ranges, and return the end of the last one started by each position."""
    ends = np.maximum.accumulate(ends)
    breaks = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(ends[breaks], ends[-1:])[
        np.searchsorted(starts[breaks + 1], places, side="right")
    ]


def _pair_stretches(
    first: np.ndarray, last: np.ndarray, nearest: np.ndarray, furthest: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each stretch with those that have a seed between `nearest` and `furthest`, and yield the indices of both."""
    starts = np.searchsorted(last, nearest)
    sizes = np.where(
        nearest <= furthest, np.searchsorted(first, furthest, side="right") - starts, 0
    )
    for rows in batch_slices(sizes, BRIDGES_PER_BATCH, BRIDGES_PER_BATCH):
        yield np.repeat(
            np.arange(rows.start, rows.stop), sizes[rows]
        ), concatenated_ranges(starts[rows], sizes[rows])


def _build_bridges(
    batch: pa.RecordBatch,
    stretches: dict[str, np.ndarray],
    heads: np.ndarray,
    tails: np.ndarray,
    distances: tuple[int, int],
    seed_words: int,
) -> dict:
    """Build the bridge columns for pairs of stretches. Each row represents all distances from `shortest` to `longest`.

    Distances exclude the merged seeds of both endpoints, which are identical in every source. `inner_words` counts the
    words from the last seed of the head through the first seed of the tail.
    """
    first = stretches["first"]
    last = stretches["last"]
    seeds = stretches["seed"]
    (min_dist, max_dist), n_merged = (
        distances,
        stretches["n_merged"][heads] + stretches["n_merged"][tails],
    )
    return {
        "doc_id": batch["doc_id"].take(first[heads] >> 32),
        "head": seeds[heads],
        "tail": seeds[tails],
        "shortest": np.maximum(first[tails] - last[heads], min_dist - n_merged).astype(
            np.int32
        ),
        "longest": np.minimum(last[tails] - first[heads] - n_merged, max_dist).astype(
            np.int32
        ),
        "before": stretches["before"][heads],
        "after": stretches["after"][tails],
        "inner_words": ((first[tails] - last[heads]).clip(0) + seed_words).astype(
            np.int32
        ),
    }


def _bridge_hashes(head_seeds: np.ndarray, tail_seeds: np.ndarray) -> np.ndarray:
    return head_seeds + 2 * tail_seeds


def _hash_bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        yield pa.table(
            {"seed": _bridge_hashes(batch["head"].to_numpy(), batch["tail"].to_numpy())}
        )


def _hash_bridge_batches(
    batches: Iterator[pa.RecordBatch], spans: Callable
) -> Iterator[pa.Table]:
    for batch in batches:
        ends = _flatten_fields(batch["ends"])
        for heads, tails in spans(ends):
            ids = batch["doc_id"].take(ends["first"][heads] >> 32)
            yield pa.table(
                {
                    "doc_id": ids,
                    "seed": _bridge_hashes(ends["seed"][heads], ends["seed"][tails]),
                }
            )


def _prefilter_spans(
    spans: Iterator, seeds: np.ndarray, shared: BloomFilter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for heads, tails in spans:
        may_match = shared.may_have(_bridge_hashes(seeds[heads], seeds[tails]))
        if may_match.any():
            yield heads[may_match], tails[may_match]


def _repartition_by_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by `keys` with an explicit partition count.

    Repetitive texts compress best but are slowest to compare, so size-based partitioning would create too few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _aligned(keyed: DataFrame, pairs: DataFrame, search: PassageSearch) -> DataFrame:
    @arrow_udf(from_arrow_type(_PASSAGES_TYPE))
    def align_texts(texts: pa.Array, sources: pa.Array) -> pa.Array:
        return search.passages(texts, sources)

    paired_ids = pairs.select(explode(array(_PAIR_KEYS)).alias("doc_id"))
    paired_docs, _ = split_by_bloom_filter(
        keyed.select("doc_id", "text", "row_key"), paired_ids, ["doc_id"]
    )
    # Both sides share the same plan up to the join, so the texts are read and shuffled only once.
    pairs = (
        hint_shuffle_hash(pairs)
        .alias("pair")
        .join(paired_docs.alias("own"), expr("pair.doc_id = own.doc_id"))
    )
    pairs = pairs.join(
        paired_docs.alias("source"), expr("source_doc_id = source.doc_id")
    )
    pairs = pairs.selectExpr(
        "own.*",
        "source_doc_id",
        "source.text AS source_text",
        "source.row_key AS source_key",
    )
    pairs = _repartition_by_keys(pairs, _PAIR_KEYS)
    return store(
        pairs.select(
            "row_key",
            "source_key",
            *_PAIR_KEYS,
            inline(align_texts("text", "source_text")),
        )
    )


def _find_candidates(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Return `PassageSearch.candidates` with their `text` and `row_key`. Later search steps read only these rows."""
    doc_id_type = id_type(texts)
    schema = f"doc_id {doc_id_type}, later_seeds {_RANGES_TYPE}, seeds {_RANGES_TYPE}, sources array<{doc_id_type}>"
    candidates = store(
        find_shared_seeds(texts, search.seed_words).mapInArrow(
            search.candidates, schema
        )
    )
    candidate_docs = texts.join(hint_shuffle_hash(candidates), "doc_id").withColumn(
        "row_key", row_key()
    )
    return store(candidate_docs.withColumn("text", sanitize_utf8(col("text"))))


def _with_covered(rows: DataFrame, passages: DataFrame) -> DataFrame:
    word_range = struct(
        col("first_word").alias("start"),
        (col("first_word") + col("n_words")).alias("end"),
    )
    covered = passages.groupBy("doc_id").agg(
        sort_array(collect_set(word_range)).alias("covered")
    )
    return rows.join(hint_shuffle_hash(covered), "doc_id", "left")


def _find_uncovered_ends(
    candidates: DataFrame, passages: DataFrame, search: PassageSearch
) -> DataFrame:
    targets = candidates.where(size("later_seeds") > 0).select(
        "doc_id", "text", "later_seeds"
    )
    bounds = {
        "start": get("later_seeds", 0).start,
        "end": try_element_at("later_seeds", lit(-1)).end,
    }
    targets = targets.withColumns(bounds).withColumn(
        "end", col("end") + search.seed_words - 1
    )
    schema = f"doc_id {id_type(targets)}, ends array<struct<{_OPEN_END_SCHEMA}>>, seeds array<long>"
    return store(
        _with_covered(targets, passages)
        .where(_has_uncovered_words())
        .mapInArrow(search.open_ends, schema)
    )


def _find_probed_stretches(
    candidates: DataFrame, ends: DataFrame, search: PassageSearch
) -> DataFrame:
    n_seeds = candidates.agg(
        F.sum(aggregate("seeds", lit(0), lambda n, run: n + run.end - run.start))
    ).first()[0]
    sources = JoinSide(
        candidates.select("doc_id", "text", "seeds"), search.source_seeds
    )
    return store(
        build_merged_stretches(
            sources,
            JoinSide(ends.select("doc_id", "seeds"), _read_probe_seeds),
            n_seeds or 0,
        )
    )


def _has_uncovered_words() -> Column:
    """Check whether any word from `start` to `end` falls outside the sorted `covered` ranges."""

    def extend_coverage(covered_end: Column, word_range: Column) -> Column:
        return when(
            word_range.start <= covered_end, greatest(covered_end, word_range.end)
        ).otherwise(covered_end)

    return coalesce(aggregate("covered", col("start"), extend_coverage), "start") < col(
        "end"
    )


def _merged_ends(ends: DataFrame, stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the per-document `ends` of uncovered bridges, and of source bridges that later documents can match."""
    schema = f"doc_id {id_type(ends)}, ends array<struct<{STRETCH_SCHEMA}, {_OPEN_END_SCHEMA}>>"
    ends = ends.drop("seeds").join(hint_shuffle_hash(stretches), "doc_id")
    return store(ends.mapInArrow(_merge_ends, schema)), stretches.withColumnRenamed(
        "stretches", "ends"
    )


def _find_bundles_and_sources(
    ends: DataFrame, stretches: DataFrame, search: PassageSearch
) -> tuple[DataFrame, DataFrame]:
    """Return the bundles of uncovered bridges that may have a source, and all source bundles that precede one of them.

    Most bridges connect seeds that are shared by chance and have no source. For these, only the hashes are shuffled.
    """
    id_field, (min_dist, max_dist) = f"doc_id {id_type(ends)}", search.source_distances
    bloom = build_seen_earlier_filter(
        JoinSide(stretches, partial(_hash_bridge_batches, spans=search.source_spans)),
        JoinSide(ends, partial(_hash_bridge_batches, spans=search.open_spans)),
        (stretches.agg(F.sum(size("ends.first"))).first()[0] or 0)
        * (max_dist - min_dist + 1),
    )
    schema = f"{id_field}, {_BUNDLE_SCHEMA}, start int, end int, n_merged int"
    bundles = store(ends.mapInArrow(partial(search.open_bundles, shared=bloom), schema))
    sources = stretches.mapInArrow(
        partial(search.source_bundles, shared=bloom), f"{id_field}, {_BUNDLE_SCHEMA}"
    )
    max_ids = store(
        bundles.groupBy(_END_KEYS).agg(F.max("doc_id").alias("last_doc_id"))
    )
    return bundles, store(
        sources.join(hint_shuffle_hash(max_ids), _END_KEYS)
        .where("doc_id < last_doc_id")
        .drop("last_doc_id")
    )


def _expand_bundles(
    bundles: DataFrame, ends: DataFrame, stretches: DataFrame, search: PassageSearch
) -> tuple[DataFrame, DataFrame]:
    """Expand bundles into individual bridges and all their occurrences. May include Bloom filter false positives."""
    id_field = f"doc_id {id_type(ends)}"
    bloom = BloomFilter(bundles.select(_END_KEYS), _hash_bundle_batches)
    ends, _ = split_by_bloom_filter(ends, bundles, ["doc_id"])
    schema = f"{id_field}, {_BRIDGE_SCHEMA}, start int, end int, n_merged int, most_edits int"
    bridges = ends.mapInArrow(partial(search.open_bridges, shared=bloom), schema)
    return bridges, stretches.mapInArrow(
        partial(search.source_bridges, shared=bloom), f"{id_field}, {_BRIDGE_SCHEMA}"
    )


def _is_compatible_source(source: Column, search: PassageSearch) -> Column:
    """Check whether a source is in an earlier document than the bridge and matches its length within tolerance."""

    def get_tolerance(distance_col: str) -> Column:
        max_dist = least(col(distance_col) + col("n_merged"), lit(search.distances[1]))
        return greatest(
            lit(search.max_gap_edits),
            ceil(search.drift * (max_dist + search.seed_words)),
        )

    return (
        (source.doc_id < col("doc_id"))
        & (source.shortest <= col("longest") + get_tolerance("longest"))
        & (source.longest >= col("shortest") - get_tolerance("shortest"))
    )


def _join_sources(bridges: DataFrame, holders: DataFrame) -> DataFrame:
    """Join bridges or bundles to their first source per length (`firsts`) and last source overall (`last_holder`)."""
    id_bounds = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_holder")
    by_length = holders.groupBy(*_END_KEYS, "shortest", "longest").agg(*id_bounds)
    first_sources = collect_list(struct("doc_id", "shortest", "longest")).alias(
        "firsts"
    )
    by_seed_pair = by_length.groupBy(_END_KEYS).agg(
        first_sources, F.max("last_holder").alias("last_holder")
    )
    return join_lookup(bridges, hint_shuffle_hash(by_seed_pair), _END_KEYS, "inner")


def _with_first_holder(
    bundles: DataFrame, holders: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return one row per bundle that has a compatible source, with the earliest such source as `source_doc_id`."""
    first_source_id = array_min(
        F.filter("firsts", lambda source: _is_compatible_source(source, search))[
            "doc_id"
        ]
    )
    joined = _join_sources(bundles, holders).withColumn(
        "source_doc_id", first_source_id
    )
    return store(joined.drop("firsts", "last_holder")).dropna(subset=["source_doc_id"])


def _filter_with_source(
    bridges: DataFrame, holders: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the bridges that have a compatible source, with their `last_holder`."""
    matched = _join_sources(bridges, holders).where(
        exists("firsts", lambda source: _is_compatible_source(source, search))
    )
    return store(matched.drop("firsts"))


def _gap_bitmasks(outline: Column, search: PassageSearch) -> dict[str, Column]:
    """Build the `after_head` and `before_tail` bitmasks used to prefilter sources.

    A source must contain at least one word of any window longer than `max_gap_edits`. Each mask encodes one such
    window within the bridge, or has all bits set if the bridge is too short.
    """
    width = search.max_gap_edits + 1
    window_fits = length(outline) >= width + search.seed_words
    starts = {
        "after_head": search.seed_words + 1,
        "before_tail": -width - search.seed_words,
    }
    return {
        name: when(
            window_fits, letter_bitmask(substring(outline, start, width))
        ).otherwise(-1)
        for name, start in starts.items()
    }


def _find_outermost_bridges(
    candidates: DataFrame, bridges: DataFrame, holders: DataFrame, search: PassageSearch
) -> tuple[DataFrame, DataFrame]:
    """Return bridges and their sources, keyed by `_GROUP_KEYS` and with their outlines.

    Each source is assigned a hash bucket (`lot`) below `n_holders`.

    A source with the same word adjacent to a bridge also contains a longer bridge, and is matched on that one instead.
    Bridges with the most common neighbour therefore form a group that excludes such sources. As a result, a source
    belongs to at most four groups.
    """
    can_extend = col("longest") + col("n_merged") < search.distances[1]
    modes = bridges.groupBy(_END_KEYS).agg(
        *(mode(name, True).alias(f"usual_{name}") for name in _NEIGHBOUR_KEYS)
    )
    bridges = join_lookup(bridges, hint_shuffle_hash(modes), _END_KEYS, "inner")
    for name in _NEIGHBOUR_KEYS:
        is_mode = can_extend & (col(name) == col(f"usual_{name}"))
        bridges = bridges.withColumn(
            name, when(is_mode, col(name)).otherwise(_NO_WORD)
        ).drop(f"usual_{name}")
    bridges = store(bridges)

    holders = holders.withColumnsRenamed(
        {name: f"held_{name}" for name in _NEIGHBOUR_KEYS}
    )
    groups = bridges.select(*_GROUP_KEYS, "last_holder").distinct()
    holders = join_lookup(holders, hint_shuffle_hash(groups), _END_KEYS, "inner").where(
        "doc_id <= last_holder"
    )
    for name in _NEIGHBOUR_KEYS:
        holders = holders.where(
            f"`{name}` = {_NO_WORD} OR `{name}` != held_{name}"
        ).drop(f"held_{name}")
    combined = store(
        holders.unionByName(bridges, allowMissingColumns=True).drop("last_holder")
    )

    texts, _ = split_by_bloom_filter(candidates, combined, ["doc_id"])
    texts = texts.select(
        "doc_id", apply_to_texts(outlines, col("text"), "string").alias("outline")
    )
    doc_outline = col("outline").cast("binary")
    spans = transform(
        "inner_starts",
        lambda start: substring(doc_outline, start + 1, "inner_words").cast("string"),
    )
    # Deduplicate, since a repetitive text contains the same bridge over the same words many times.
    combined = combined.join(hint_shuffle_hash(texts), "doc_id").withColumn(
        "outline", explode(array_distinct(spans))
    )
    combined = combined.drop("inner_starts", "inner_words").distinct()
    is_source = col("most_edits").isNull()
    core = strip_repeated_ends(col("outline"), search.seed_words)
    masks = {
        name: when(~is_source, mask)
        for name, mask in _gap_bitmasks(col("outline"), search).items()
    }
    combined = store(
        combined.withColumns(
            {"core": core, "words": when(is_source, letter_bitmask(col("outline")))}
            | masks
        )
    )

    source_counts = (
        combined.where(is_source)
        .groupBy(_GROUP_KEYS)
        .agg(count("*").alias("n_holders"))
    )
    combined = store(
        join_lookup(combined, hint_shuffle_hash(source_counts), _GROUP_KEYS, "inner")
    )
    source = struct("doc_id", "shortest", "longest", "outline", "core", "words").alias(
        "holder"
    )
    bucket = pmod(xxhash64("doc_id"), "n_holders").alias("lot")
    return combined.where(~is_source), combined.where(is_source).select(
        *_GROUP_KEYS, bucket, source
    )


def _find_candidate_pairs(
    bridges: DataFrame, holders: DataFrame, buckets: range, search: PassageSearch
) -> DataFrame:
    """Pair bridges with the sources in `buckets` whose outlines could match as a passage. Cheap filters run first."""
    source = col("holder")
    max_edits = col("most_edits")
    join_keys = [*_GROUP_KEYS, "shard"]
    sampled = holders.where(col("lot").between(buckets[0], buckets[-1]))
    sampled = sampled.withColumn("shard", floor(col("lot") / HOLDERS_PER_SHARD))
    group_cols = bridges.drop("start", "end", "most_edits").columns
    bridges = bridges.groupBy(group_cols).agg(F.max(max_edits).alias("most_edits"))
    last_shard = floor(
        least(col("n_holders") - 1, lit(buckets[-1])) / HOLDERS_PER_SHARD
    )
    bridges = bridges.withColumn(
        "shard", explode(sequence(lit(buckets[0] // HOLDERS_PER_SHARD), last_shard))
    )

    def is_within_edit_distance(threshold: Column) -> Column:
        return call_function("levenshtein", col("core"), source.core, threshold) >= 0

    max_words = search.source_distances[1] + search.seed_words
    may_share_seed = may_share_inner_seed(
        col("outline"), source.outline, search.seed_words, max_words
    )
    single_gap_match = is_within_edit_distance(
        least(max_edits, lit(search.max_gap_edits))
    )
    multi_gap_match = (
        (max_edits > search.max_gap_edits)
        & may_share_seed
        & is_within_edit_distance(max_edits)
    )
    masks_overlap = expr(
        "(holder.words & after_head) != 0 AND (holder.words & before_tail) != 0"
    )
    pairs = _repartition_by_keys(bridges, join_keys).join(
        hint_shuffle_hash(_repartition_by_keys(sampled, join_keys)), join_keys
    )
    pairs = pairs.where(
        masks_overlap
        & _is_compatible_source(source, search)
        & (single_gap_match | multi_gap_match)
    )
    return pairs.select("doc_id", source.doc_id.alias("source_doc_id"))


def _filter_uncovered(bridges: DataFrame, passages: DataFrame) -> DataFrame:
    return (
        _with_covered(bridges, passages).where(_has_uncovered_words()).drop("covered")
    )


def _search_passages(docs: DataFrame, search: PassageSearch) -> DataFrame:
    candidates = _find_candidates(deduplicate_by_id(docs), search)
    seen_pairs = candidates.select("doc_id", explode("sources").alias("source_doc_id"))
    passages = _aligned(candidates, seen_pairs, search)

    def align_new_pairs(pairs: DataFrame) -> bool:
        nonlocal passages, seen_pairs
        pairs = store(
            pairs.select(_PAIR_KEYS)
            .distinct()
            .join(seen_pairs, _PAIR_KEYS, "left_anti")
        )
        if has_new_pairs := not pairs.isEmpty():
            passages, seen_pairs = passages.union(
                _aligned(candidates, pairs, search)
            ), seen_pairs.union(pairs)
        return has_new_pairs

    ends = _find_uncovered_ends(candidates, passages, search)
    ends, stretches = _merged_ends(
        ends, _find_probed_stretches(candidates, ends, search)
    )
    bundles, source_bundles = _find_bundles_and_sources(ends, stretches, search)
    bundles = _with_first_holder(bundles, source_bundles, search)
    align_new_pairs(
        bundles.groupBy("doc_id", *_END_KEYS).agg(
            F.min("source_doc_id").alias("source_doc_id")
        )
    )

    bundles = store(_filter_uncovered(bundles, passages).select("doc_id", *_END_KEYS))
    bridges, source_bridges = _expand_bundles(bundles, ends, stretches, search)
    bridges = _filter_with_source(
        _filter_uncovered(bridges, passages), source_bundles, search
    )
    bridges, source_bridges = _find_outermost_bridges(
        candidates, bridges, source_bridges, search
    )
    buckets = range(HOLDER_GROWTH)
    while not bridges.isEmpty():
        has_new_pairs = align_new_pairs(
            _find_candidate_pairs(bridges, source_bridges, buckets, search)
        )
        bridges, buckets = bridges.where(col("n_holders") > buckets.stop), range(
            buckets.stop, buckets.stop * HOLDER_GROWTH
        )
        if has_new_pairs and not bridges.isEmpty():
            # Drop copies of a frequent passage once they have a source, to avoid pairing them with each other.
            bridges = store(_filter_uncovered(bridges, passages))

    # Seeds can match the same words to multiple sources, so drop passages that are already fully covered.
    window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), "source_doc_id", "source_start"
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    adds_words = col("end") > coalesce(prev_max_end, lit(0))
    return store(
        passages.withColumn("adds_words", adds_words)
        .where("adds_words")
        .drop("adds_words", "first_word")
    )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch | None = None
) -> DataFrame:
    """Return one row per passage of `doc_id` that also occurs in a document with a smaller id, `source_doc_id`.

    `start`, `end`, `source_start` and `source_end` are code point offsets, with exclusive ends. `n_words` and
    `identity` describe the alignment. No passage is contained in another, and ties go to the earliest source tried.
    Rows with a null text or id have no passages. For duplicate ids, only the row with the greatest text is searched.
    """
    return _search_passages(docs, search or PassageSearch()).drop(
        "row_key", "source_key"
    )


def _strip_passages(text: Column, passages: Column) -> Column:
    """Remove `passages` from `text`. The passages must be sorted by start and may overlap."""

    def skip_passage(acc: Column, passage: Column) -> Column:
        preceding_text = substring(text, acc.done + 1, passage.start - acc.done)
        next_offset = greatest(acc.done, passage.end)
        return struct(
            concat(acc.kept, preceding_text).alias("kept"), next_offset.alias("done")
        )

    initial = struct(lit("").alias("kept"), lit(0).alias("done"))
    return aggregate(
        passages,
        initial,
        skip_passage,
        lambda acc: concat(acc.kept, substr(text, acc.done + 1)),
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch | None = None
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from each row's `text`, keeping first occurrences.

    `shares_passage` is true for both the duplicate and its source. `n_removed_chars`, `source_doc_ids` and `passages`
    describe what was removed. Rows that were not searched are returned unchanged, and null texts stay null.
    """
    matches = _search_passages(docs, search or PassageSearch())
    passage = struct(
        "start",
        "end",
        "source_doc_id",
        "source_start",
        "source_end",
        "n_words",
        "identity",
    )
    combined = matches.select("row_key", passage.alias("passage"))
    combined = combined.unionByName(
        matches.select(col("source_key").alias("row_key")), allowMissingColumns=True
    )
    passages_by_row = combined.groupBy("row_key").agg(
        sort_array(collect_list("passage")).alias("passages")
    )

    df = join_lookup(
        docs.select(row_key().alias("row_key"), "text"),
        hint_shuffle_hash(passages_by_row),
        ["row_key"],
    )
    df = df.withColumn(
        "kept", coalesce(_strip_passages(col("text"), col("passages")), "text")
    )
    passages = coalesce("passages", array())
    return df.select(
        "row_key.doc_id",
        col("passages").isNotNull().alias("shares_passage"),
        coalesce(length("text") - length("kept"), lit(0))
        .cast("long")
        .alias("n_removed_chars"),
        sort_array(array_distinct(passages["source_doc_id"])).alias("source_doc_ids"),
        passages.alias("passages"),
        col("kept").alias("text"),
    )
