"""A deterministic, sharded WARC writer and the matching reader.

Pages are range-partitioned into shards and sorted by id, and each shard rolls over to a new file by compressed size.
The same pages and settings produce identical bytes, regardless of input order or partitioning. Each file is written
under a temporary name and renamed once complete, so task retries are idempotent. Writing the manifest commits the
archive, and readers only read the files it lists.
"""

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    length,
    lit,
    sha1,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollmark.llm import warc_format
from rollmark.llm.blocks import sanitize_utf8
from rollmark.llm.ranges import range_index, compute_range_bounds
from rollmark.llm.steps import store
from rollmark.operators.joins import join_lookup
from rollmark.sources import paths

MANIFEST_FOLDER = "manifest"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)
RECORDS_PER_BATCH = 128


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings.

    A file stays within `file_bytes` unless a single record exceeds that limit. There is one shard (id range) per
    `shard_bytes` of payload, and at least `min_shards`. Payloads smaller than `min_revisit_bytes` are not deduplicated.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 10**9
    shard_bytes: int = 4 * 10**9
    min_shards: int = 64
    min_revisit_bytes: int = 0
    compression_level: int = 4


def _shard_and_sort_records(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Partition records by shard and sort within each. A revisit's `original` is the `key` of its response.

    Payloads are shuffled once, by id. Duplicates are detected from digests alone and unioned into that shuffle as
    marker rows, which avoids both a second payload shuffle and skew from a hot digest.
    """
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        "page_id", sanitize_utf8(col("url")).alias("url"), payload.alias("payload")
    )
    records = records.select(
        coalesce("page_id", xxhash64("url", "payload")).alias("position"),
        struct("page_id", "url", unhex(sha1("payload")).alias("digest")).alias("page"),
        "payload",
    )
    metadata = store(
        records.select(
            "position", "page", "page.digest", length("payload").alias("n_bytes")
        )
    )

    by_digest = metadata.where(col("n_bytes") >= settings.min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.max("page").alias("response"), count("*").alias("n")
    ).where(col("n") > 1)
    duplicate_markers = join_lookup(metadata, duplicates, ["digest"], "inner").select(
        "position", "page", "response"
    )

    total_bytes = metadata.agg(F.sum("n_bytes")).first()[0] or 0
    n_shards = max(settings.min_shards, math.ceil(total_bytes / settings.shard_bytes))
    shard = range_index(
        col("position"), compute_range_bounds(metadata, "position", n_shards)
    )
    n_partitions = min(
        n_shards, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = records.unionByName(
        duplicate_markers, allowMissingColumns=True
    ).withColumn("shard", shard)

    page_window = Window.partitionBy("shard", "position", "page").orderBy("is_record")
    page_window = page_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    annotated = sharded.withColumn(
        "is_record", col("payload").isNotNull()
    ).repartitionById(n_partitions, "shard")
    annotated = annotated.withColumns(
        {
            "response": first("response").over(page_window),
            "copy": count_if("is_record").over(page_window),
        }
    )
    key = to_json(struct("page", "copy")).cast("binary")
    original = to_json(
        struct(col("response").alias("page"), lit(1).alias("copy"))
    ).cast("binary")
    is_revisit = col("response").isNotNull() & (
        (col("response") != col("page")) | (col("copy") > 1)
    )
    sorted_records = annotated.where("is_record").sortWithinPartitions(
        "shard", "position", "page", "copy"
    )
    return sorted_records.select(
        "shard",
        key.alias("key"),
        "page.page_id",
        "page.url",
        "payload",
        when(is_revisit, original).alias("original"),
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _write_shard(
    folder: str, shard: int, members: Iterator[bytes], settings: ArchiveSettings
) -> Iterator[dict]:
    """Write a shard's gzip members, rolling over by file size, and yield a manifest entry per file."""
    file_system, path = _resolve_filesystem(folder)
    member, n_files = next(members), 0
    while member:
        name = f"shard-{shard:06d}-{n_files:05d}.warc.gz"
        temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.open"
        warcinfo = warc_format.build_info_record(name, settings.date).compressed(
            settings.compression_level
        )
        checksum = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_records = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member and (
                not n_records or n_bytes + len(member) <= settings.file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                n_bytes, n_records, member = (
                    n_bytes + len(member),
                    n_records + 1,
                    next(members, None),
                )
        file_system.move(temp_path, f"{path}/{name}")
        n_files += 1
        yield {
            "file": name,
            "n_records": n_records,
            "n_bytes": n_bytes,
            "sha256": checksum.hexdigest(),
        }


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, RECORDS_PER_BATCH):
            yield from zip(
                *batch.slice(start, RECORDS_PER_BATCH).to_pydict().values(), strict=True
            )


def _rows_to_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _success_marker_path(folder: str) -> str:
    return paths.child(folder, MANIFEST_FOLDER, "_SUCCESS")


def write_archive(
    pages: DataFrame, folder: str, settings: ArchiveSettings | None = None
) -> DataFrame:
    """Write a record per row of `pages` (`page_id`, `url`, `html`) and return the manifest.

    Among pages with identical payloads, the one with the largest id becomes the response record and the rest become
    revisits. Ties go to the greatest URL, null ids sort lowest, and a duplicate row is a revisit of its first copy.
    Null html is written as an empty payload, and empty input produces an empty manifest. An interrupted run can be
    retried, but a committed archive is never overwritten. The folder must be accessible to both Spark and PyArrow.
    """
    spark, settings = pages.sparkSession, settings or ArchiveSettings()
    folder = paths.qualify_path(spark, folder)
    if paths.exists(spark, _success_marker_path(folder)):
        raise FileExistsError(f"There is an archive in {folder} already")

    def write_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            records = (
                warc_format.build_page_record(settings.date, *row[1:])
                for row in shard_rows
            )
            members = (
                record.compressed(settings.compression_level) for record in records
            )
            yield from _write_shard(folder, shard, members, settings)

    paths.make_folder(spark, folder)
    manifest = _shard_and_sort_records(pages, settings).mapInArrow(
        lambda batches: _rows_to_batches(
            write_partition(_batches_to_rows(batches)), MANIFEST_SCHEMA
        ),
        from_arrow_schema(MANIFEST_SCHEMA),
    )
    manifest.write.mode("append").parquet(paths.child(folder, MANIFEST_FOLDER))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: `file`, `n_records` (page records only), `n_bytes` and `sha256`."""
    paths.require_exists(spark, _success_marker_path(folder))
    reader = spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA))
    # Deduplicate: a run interrupted during the manifest commit leaves rows that the retry appends again.
    return reader.parquet(
        paths.literal(paths.child(folder, MANIFEST_FOLDER))
    ).distinct()


def _read_file(folder: str, name: str, n_records: int) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    n_read = 0
    try:
        with file_system.open_input_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for offset, record in islice(warc_format.read_records(stream), 1, None):
                fields, n_read = record.fields, n_read + 1
                page_id = fields.get(warc_format.PAGE_ID_FIELD)
                yield {
                    "file": name,
                    "offset": offset,
                    "record_id": fields["WARC-Record-ID"],
                    "record_type": fields["WARC-Type"],
                    "page_id": page_id and int(page_id),
                    "url": fields["WARC-Target-URI"],
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix(
                        "sha1:"
                    ),
                    "original_id": fields.get("WARC-Refers-To"),
                    "payload": (
                        record.payload
                        if fields["WARC-Type"] == warc_format.RESPONSE
                        else None
                    ),
                }
        if n_read != n_records:
            raise ValueError(f"it holds {n_read} records instead of {n_records}")
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"{name} is damaged: {error}") from error


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page record, with its `file` and `offset`. A corrupt file raises an error with its name.

    A revisit has a null `payload`, and its `original_id` is the `record_id` of its response.
    """
    folder = paths.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, n_records in _batches_to_rows(batches):
            yield from _rows_to_batches(
                _read_file(folder, name, n_records), RECORD_SCHEMA
            )

    files = read_manifest(spark, folder).select("file", "n_records")
    n_partitions = min(
        max(files.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return files.repartition(n_partitions).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, inherited_col: str = "payload") -> DataFrame:
    """Fill each revisit's `inherited_col` from its response, and add the response's page id as `refers_to`."""
    records = store(records)
    responses = records.where(col("original_id").isNull())
    originals = responses.select("record_id", "page_id", inherited_col).toDF(
        "original_id", "refers_to", inherited_col
    )
    revisits = records.drop(inherited_col).join(originals, "original_id")
    return responses.unionByName(revisits, allowMissingColumns=True)
