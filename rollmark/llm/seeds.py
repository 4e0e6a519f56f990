"""Find seeds (short word n-grams) that occur in multiple documents.

There is one seed per word in the corpus, so Spark's per-row overhead would far exceed the seed data. Seeds are instead
shuffled as arrays, one row per buffer and partition: first by seed hash, then by document for the shared seeds.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from rollmark.llm.blocks import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    concatenated_ranges,
    list_array,
    mix64,
    sizes_to_offsets,
    sanitize_utf8,
    batch_slices,
    to_utf8_buffer,
)
from rollmark.llm.steps import store

# Seed data is several times larger than the text, so it is shuffled in this many sequential passes.
SEED_PARTS = 3
TEXT_BYTES_PER_PARTITION = 12 << 20
SEEDS_PER_BUFFER = 1 << 19
# A seed is treated as a hot key if it occurs more than this many times in a buffer.
HOT_SEED_THRESHOLD = 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the amount of `text` in each."""
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES, BLOCK_ROWS
        ):
            yield batch[row_slice]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, ignoring ASCII case, and each text's offset into the hash array.

    Words are read in place, eight bytes at a time, to avoid per-word copies and lookups.
    """
    padding = pa.scalar(" " * 8, texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(pc.ascii_lower(texts), padding, separator)
    )
    boundaries = np.flatnonzero(np.diff((data != 32) & (data - 9 > 4), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = (ends - starts).view(np.uint64)
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = (
        uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8))
    ) + lengths * _MULTIPLIER
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words].view(np.int64) - 1) >> 3
    chunk_idx = concatenated_ranges(np.ones_like(n_extra), n_extra)
    chunks = (
        uint64_view[ends[long_words].repeat(n_extra) - 8 * chunk_idx]
        + chunk_idx.view(np.uint64) * _MULTIPLIER
    )
    np.add.at(hashes, long_words.repeat(n_extra), mix64(chunks))
    return mix64(hashes), np.searchsorted(boundaries, offsets) // 2


def seed_hashes(word_hashes: np.ndarray, seed_words: int) -> np.ndarray:
    """Hash every n-gram of `seed_words` words, indexed by start position."""
    hashes = word_hashes[: max(len(word_hashes) - seed_words + 1, 0)].copy()
    for offset in range(1, seed_words):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def unpacked(batch: pa.RecordBatch) -> pa.Table:
    """Flatten the array columns of a batch into one row per element."""
    return pa.table(
        {
            field.name: batch[field.name].flatten()
            for field in batch.schema
            if field.type.num_fields
        }
    )


def _pack_by_partition(
    table: pa.Table, hashes: np.ndarray, n_partitions: int, **constants
) -> pa.RecordBatch:
    """Hash-partition a table into one row per non-empty `partition`, with an array for each column."""
    partition_ids = ((hashes.view(np.uint64) >> 32) % n_partitions).astype(
        np.min_scalar_type(n_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    sizes = np.bincount(partition_ids)
    non_empty = np.flatnonzero(sizes).astype(np.int32)
    offsets = sizes_to_offsets(sizes[non_empty])
    arrays = {
        name: list_array(offsets, table[name].combine_chunks().take(order))
        for name in table.column_names
    }
    constant_columns = {
        name: pa.repeat(value, len(non_empty)) for name, value in constants.items()
    }
    return pa.record_batch({"partition": non_empty, **arrays, **constant_columns})


def pack_by_document(table: pa.Table, n_partitions: int) -> pa.RecordBatch:
    """Pack rows into arrays, assigning `partition` by the hash of `doc_id`."""
    return _pack_by_partition(
        table, pd.util.hash_array(table["doc_id"].to_numpy()), n_partitions
    )


def buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables into buffers of about `SEEDS_PER_BUFFER` rows."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= SEEDS_PER_BUFFER:
            yield pa.concat_tables(buffer)
            buffer = []
    if buffer:
        yield pa.concat_tables(buffer)


def _seeds_in_part(
    batches: Iterable[pa.RecordBatch], seed_words: int, part: int
) -> Iterator[pa.Table]:
    """Yield the `doc_id`, word position (`place`) and hash (`seed`) of the seeds in one of the `SEED_PARTS` passes."""
    for block in rebatch_by_text_size(batches):
        word_hashes, offsets = hash_words(block["text"])
        hashes = seed_hashes(word_hashes, seed_words)
        in_part = (
            hashes.astype(np.uint16).astype(np.uint32) * SEED_PARTS
        ) >> 16 == part
        cross_doc_idx = (offsets[:, None] - np.arange(1, seed_words)).ravel()
        in_part[cross_doc_idx[(cross_doc_idx >= 0) & (cross_doc_idx < len(hashes))]] = (
            False
        )
        seed_idx = np.flatnonzero(in_part)
        doc_idx = np.arange(len(block)).repeat(
            np.diff(np.searchsorted(seed_idx, offsets))
        )
        doc_ids = block["doc_id"].take(doc_idx)
        positions = (seed_idx - offsets[doc_idx]).astype(np.int32)
        yield pa.table(
            {
                "doc_id": doc_ids,
                "place": positions,
                "seed": hashes[seed_idx].view(np.int64),
            }
        )


def _occurs_more_than(seeds: pa.Table, n: int) -> pa.ChunkedArray:
    sorted_hashes = np.sort(seeds["seed"].to_numpy())
    return pc.is_in(
        seeds["seed"],
        pa.array(sorted_hashes[n:][sorted_hashes[n:] == sorted_hashes[:-n]]),
    )


def min_max_by_seed(seeds: pa.Table) -> pa.Table:
    """Group by `seed` and compute the min and max of every other column except `place`."""
    value_columns = [
        name for name in seeds.column_names if name not in ("seed", "place")
    ]
    aggregations = [(name, agg) for name in value_columns for agg in ("min", "max")]
    return seeds.group_by("seed", use_threads=False).aggregate(aggregations)


def pack_by_seed(seeds: pa.Table, n_partitions: int) -> Iterator[pa.RecordBatch]:
    """Pack seeds by hash. Each hot seed is flagged `streamed` and gets min and max summary rows with a null `place`."""
    is_hot = _occurs_more_than(seeds, HOT_SEED_THRESHOLD)
    hot_seeds = seeds.filter(is_hot)
    buffered = [seeds.filter(pc.invert(is_hot))]
    bounds = min_max_by_seed(hot_seeds)
    keys = {"seed": bounds["seed"], "place": pa.nulls(len(bounds), pa.int32())}
    for agg in ("min", "max"):
        columns = [
            keys[name] if name in keys else bounds[f"{name}_{agg}"]
            for name in seeds.column_names
        ]
        buffered.append(pa.table(columns, schema=seeds.schema))
    for streamed, rows in ((False, pa.concat_tables(buffered)), (True, hot_seeds)):
        if len(rows):
            yield _pack_by_partition(
                rows, rows["seed"].to_numpy(), n_partitions, streamed=streamed
            )


def unpack_seed_partition(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table | None, Iterable[pa.Table]]:
    """Unpack a partition of seeds. Its `streamed` rows must come last and are read lazily to bound memory use."""
    buffered, streamed = [], []
    for batch in batches:
        buffered.append(unpacked(batch[: batch["streamed"].false_count]))
        if batch["streamed"].true_count:
            streamed = chain([batch[batch["streamed"].false_count :]], batches)
            break
    return pa.concat_tables(buffered) if buffered else None, map(unpacked, streamed)


def _partition_seeds(
    batches: Iterable[pa.RecordBatch], seed_words: int, part: int, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    for seeds in buffer_tables(_seeds_in_part(batches, seed_words, part)):
        yield from pack_by_seed(seeds, n_partitions)


def _match_seeds(
    batches: Iterator[pa.RecordBatch], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Find the seeds in a partition that occur in multiple documents, and pack them by document."""
    candidates, streamed = unpack_seed_partition(batches)
    if candidates is None:
        return
    candidates = candidates.filter(_occurs_more_than(candidates, 1))
    shared = min_max_by_seed(candidates)
    shared = shared.filter(pc.not_equal(shared["doc_id_min"], shared["doc_id_max"]))
    index = pd.Index(shared["seed"].to_numpy())
    for seeds in chain([candidates.drop_null()], streamed):
        match_idx = index.get_indexer(seeds["seed"].to_numpy())
        rows = seeds.select(["doc_id", "place"]).filter(match_idx >= 0)
        if len(rows):
            rows = rows.append_column(
                "first_doc_id", shared["doc_id_min"].take(match_idx[match_idx >= 0])
            )
            yield pack_by_document(rows, n_partitions)


def find_shared_seeds(docs: DataFrame, seed_words: int) -> DataFrame:
    """Return the seeds shared by multiple documents as arrays of `doc_id`, `place` and `first_doc_id`.

    `first_doc_id` is the smallest id among the documents containing the seed. All of a document's seeds are in the
    same partition, and the partition count scales with corpus size.
    """
    docs = docs.select("doc_id", sanitize_utf8(col("text")).alias("text"))
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = n_bytes // TEXT_BYTES_PER_PARTITION + 1
    ids_type = f"array<{docs.schema['doc_id'].dataType.simpleString()}>"
    schema = f"partition int, doc_id {ids_type}, place array<int>"
    parts = []
    for part in range(SEED_PARTS):
        pack_seeds = partial(
            _partition_seeds,
            seed_words=seed_words,
            part=part,
            n_partitions=n_partitions,
        )
        packed = docs.mapInArrow(
            pack_seeds, f"{schema}, seed array<long>, streamed boolean"
        )
        shuffled = packed.repartitionById(
            n_partitions, "partition"
        ).sortWithinPartitions("streamed")
        matched = shuffled.mapInArrow(
            partial(_match_seeds, n_partitions=n_partitions),
            f"{schema}, first_doc_id {ids_type}",
        )
        parts.append(store(matched))
    return reduce(DataFrame.unionByName, parts).repartitionById(
        n_partitions, "partition"
    )
