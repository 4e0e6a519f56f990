"""Merge consecutive seeds into stretches, and find hashes that also occur in an earlier document.

Seeds that always occur next to each other are merged, so a line or passage duplicated verbatim across documents
becomes a single stretch regardless of its length. Merging depends only on the seeds, so every document that contains
one seed of a stretch contains the same stretch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollmark.llm.blocks import list_array
from rollmark.llm.seeds import (
    buffer_tables,
    min_max_by_seed,
    unpack_seed_partition,
    pack_by_document,
    pack_by_seed,
    unpacked,
)
from rollmark.llm.steps import store
from rollmark.operators.joins import FILTER_WORDS

SEEDS_PER_PARTITION = 1 << 20
# Each task's Bloom filter is split into this many blocks of words for merging.
FILTER_BLOCKS = 256
# A stretch spans positions `first` to `last` and is either one repeated seed, or one seed plus `n_merged` others.
STRETCH_SCHEMA = "first int, last int, seed long, before long, after long, n_merged int, is_later boolean"

_OCCURRENCE_TYPES = {
    "place": pa.int32(),
    "last": pa.int32(),
    "seed": pa.int64(),
    "before": pa.int64(),
    "after": pa.int64(),
    "opens": pa.bool_(),
    "closes": pa.bool_(),
}
_RETAINED_COLUMNS = ["doc_id", "place", "last", "seed", "before", "after"]
_SQL_TYPES = {pa.int32(): "int", pa.int64(): "long", pa.bool_(): "boolean"}

Reader = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.Table]]


def id_type(df: DataFrame) -> str:
    """Return the SQL type of the `doc_id` column."""
    return df.schema["doc_id"].dataType.simpleString()


def _bloom_word_and_mask(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = (
        1 << (hashes >> 40 & 63) | 1 << (hashes >> 46 & 63) | 1 << (hashes >> 52 & 63)
    )
    return (hashes >> 16 & FILTER_WORDS - 1).astype(np.int32), mask


def _merge_filter_bits(parts: pa.Table) -> pa.Table:
    bits = reduce(
        np.bitwise_or, (np.frombuffer(part.as_py(), np.int64) for part in parts["bits"])
    )
    return pa.table(
        {"block": parts["block"][:1], "bits": [bits.tobytes()]}, parts.schema
    )


class BloomFilter:
    """A fixed-size Bloom filter over the `seed` hashes read from a DataFrame. Tasks probe it before emitting rows."""

    def __init__(self, df: DataFrame, read: Reader = iter):
        def build_partial_filter(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_words = np.zeros(FILTER_WORDS, np.int64)
            for table in read(batches):
                np.bitwise_or.at(
                    local_words, *_bloom_word_and_mask(table["seed"].to_numpy())
                )
            blocks = local_words.reshape(FILTER_BLOCKS, -1)
            used = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": used,
                    "bits": pa.array([blocks[i].tobytes() for i in used], pa.binary()),
                }
            )

        parts = df.mapInArrow(build_partial_filter, "block int, bits binary")
        words = np.zeros(FILTER_WORDS, np.int64)
        for block, bits in (
            parts.groupBy("block")
            .applyInArrow(_merge_filter_bits, parts.schema)
            .collect()
        ):
            words.reshape(FILTER_BLOCKS, -1)[block] = np.frombuffer(bits, np.int64)
        self._words = df.sparkSession.sparkContext.broadcast(words)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are rare, and there are no false negatives."""
        word_index, mask = _bloom_word_and_mask(hashes)
        return self._words.value[word_index] & mask == mask


class JoinSide(NamedTuple):
    """One side of a join: `rows` with a `doc_id`, and a function to `read` their batches as `doc_id`/`seed` tables."""

    rows: DataFrame
    read: Reader


def _array_columns_ddl(names: Iterable[str], ids: str) -> str:
    return ", ".join(
        f"{name} array<{_SQL_TYPES.get(_OCCURRENCE_TYPES.get(name), ids)}>"
        for name in names
    )


def _partition_join_sides(
    build: JoinSide, probe: JoinSide, names: Sequence[str], n_partitions: int
) -> DataFrame:
    """Pack both join sides by seed, pruning the build side with a Bloom filter of the probe hashes.

    Probe rows carry the id of the last probing document in `wanted_by`. Each side has nulls in the other's columns.
    """
    probe_filter = BloomFilter(*probe)

    def pack(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        for table in buffer_tables(tables):
            types = dict.fromkeys(("doc_id", "wanted_by"), table[0].type) | {
                name: _OCCURRENCE_TYPES[name] for name in names
            }
            null_columns = {
                name: pa.nulls(len(table), dtype) for name, dtype in types.items()
            }
            columns = null_columns | dict(
                zip(table.column_names, table.columns, strict=True)
            )
            yield from pack_by_seed(pa.table(columns), n_partitions)

    def pack_build_side(
        batches: Iterable[pa.RecordBatch], read: Reader
    ) -> Iterator[pa.RecordBatch]:
        return pack(
            table.filter(probe_filter.may_have(table["seed"].to_numpy()))
            for table in read(batches)
        )

    def pack_probe_side(
        batches: Iterable[pa.RecordBatch], read: Reader
    ) -> Iterator[pa.RecordBatch]:
        last_probes = (
            min_max_by_seed(table).select(["doc_id_max", "seed"])
            for table in read(batches)
        )
        return pack(
            table.rename_columns(["wanted_by", "seed"]) for table in last_probes
        )

    schema = f"partition int, {_array_columns_ddl(['doc_id', 'wanted_by', *names], id_type(build.rows))}, streamed boolean"
    probe_df = probe.rows.mapInArrow(partial(pack_probe_side, read=probe.read), schema)
    return build.rows.mapInArrow(
        partial(pack_build_side, read=build.read), schema
    ).unionByName(probe_df)


def _mark_branches(
    batches: Iterator[pa.RecordBatch], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's probed seeds by document, setting `opens` or `closes` where a seed's neighbours vary."""
    buffered, streamed = unpack_seed_partition(batches)
    if buffered is None:
        return
    stats = min_max_by_seed(buffered)
    stats = stats.filter(pc.less(stats["doc_id_min"], stats["wanted_by_max"]))
    seed_index = pd.Index(stats["seed"].to_numpy())
    seed_attrs = {"wanted_by": stats["wanted_by_max"]}
    for flag, side in (("opens", "before"), ("closes", "after")):
        seed_attrs[flag] = pc.or_(
            stats[f"{flag}_max"],
            pc.not_equal(stats[f"{side}_min"], stats[f"{side}_max"]),
        )
    for rows in chain([buffered], streamed):
        indices = seed_index.get_indexer(rows["seed"].to_numpy())
        rows = rows.select(_RETAINED_COLUMNS).filter(indices >= 0)
        indices = indices[indices >= 0]
        for name, values in seed_attrs.items():
            rows = rows.append_column(name, values.take(indices))
        rows = rows.append_column(
            "is_later", pc.not_equal(rows["doc_id"], stats["doc_id_min"].take(indices))
        )
        rows = rows.filter(
            pc.and_(
                rows["place"].is_valid(),
                pc.less_equal(rows["doc_id"], rows["wanted_by"]),
            )
        )
        if len(rows):
            yield pack_by_document(rows, n_partitions)


def _merge_stretch_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (tables := list(map(unpacked, batches))):
        return
    rows = pa.concat_tables(tables)
    ids = rows["doc_id"].combine_chunks().dictionary_encode()
    sort_keys = ids.indices.to_numpy().astype(np.int64) << 32 | rows["place"].to_numpy()
    order = sort_keys.argsort()
    rows = rows.take(order).combine_chunks().to_batches()[0]
    sort_keys = sort_keys[order]
    # Seeds with different `wanted_by` values are retained in different sets of documents, so they must not merge.
    is_separate = pc.or_(
        pc.not_equal(rows["wanted_by"][:-1], rows["wanted_by"][1:]),
        np.diff(sort_keys) != 1,
    )
    breaks = np.flatnonzero(
        pc.or_(is_separate, pc.or_(rows["closes"][:-1], rows["opens"][1:]))
    )
    starts = np.append(0, breaks + 1)
    ends = np.append(breaks, len(rows) - 1)
    first_rows = rows.take(starts)
    last_rows = rows.take(ends)
    stretches = {
        "first": first_rows["place"],
        "last": last_rows["last"],
        "seed": first_rows["seed"],
        "before": first_rows["before"],
        "after": last_rows["after"],
        "n_merged": (ends - starts).astype(np.int32),
        "is_later": first_rows["is_later"],
    }
    offsets = np.searchsorted(
        sort_keys[starts] >> 32, np.arange(len(ids.dictionary) + 1)
    )
    stretches_by_doc = list_array(offsets, pa.record_batch(stretches).to_struct_array())
    yield pa.record_batch({"doc_id": ids.dictionary, "stretches": stretches_by_doc})


def build_merged_stretches(build: JoinSide, probe: JoinSide, n_seeds: int) -> DataFrame:
    """Return, per `doc_id`, the sorted `stretches` of shared seeds probed by that document or a later one.

    `n_seeds` is an upper bound on the number of build-side seeds. Each also carries its first and last position
    (`place`, `last`), its neighbouring words (`before`, `after`), and flags (`opens`, `closes`) that force a stretch
    boundary regardless of those neighbours.
    """
    doc_id_type = id_type(build.rows)
    n_partitions = n_seeds // SEEDS_PER_PARTITION + 1
    packed = _partition_join_sides(build, probe, list(_OCCURRENCE_TYPES), n_partitions)
    by_seed = packed.repartitionById(n_partitions, "partition").sortWithinPartitions(
        "streamed"
    )
    schema = f"partition int, {_array_columns_ddl([*_RETAINED_COLUMNS, 'wanted_by', 'opens', 'closes'], doc_id_type)}, is_later array<boolean>"
    marked = by_seed.mapInArrow(
        partial(_mark_branches, n_partitions=n_partitions), schema
    )
    by_document = marked.repartitionById(n_partitions, "partition")
    return by_document.mapInArrow(
        _merge_stretch_batches,
        f"doc_id {doc_id_type}, stretches array<struct<{STRETCH_SCHEMA}>>",
    )


def _seeds_probed_later(packed: pa.Table) -> pa.Table:
    stats = min_max_by_seed(pa.concat_tables(map(unpacked, packed.to_batches())))
    return stats.filter(pc.less(stats["doc_id_min"], stats["wanted_by_max"])).select(
        ["seed"]
    )


def build_seen_earlier_filter(
    build: JoinSide, probe: JoinSide, n_hashes: int
) -> BloomFilter:
    """Return a Bloom filter of the build-side hashes probed by a later document. `build` has at most `n_hashes`."""
    packed = _partition_join_sides(
        build, probe, ["seed"], n_hashes // SEEDS_PER_PARTITION + 1
    ).where("NOT streamed")
    return BloomFilter(
        store(
            packed.groupBy("partition").applyInArrow(_seeds_probed_later, "seed long")
        )
    )
