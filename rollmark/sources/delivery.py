"""Read a folder of delivered files as (file_name, content) rows.

Files are either stored individually (*loose*) or *bundled* in a Parquet table, where each row has a `file_name` and
its `file_text` or `file_bytes`. Bundling avoids the overhead of listing and opening millions of small files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from rollmark.session import create_local_df
from rollmark.sources import paths
from rollmark.sources.tables import read_parquet_stream

BUNDLE_SCHEMA = "file_name string, file_text string, file_bytes binary"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Delivery(NamedTuple):
    """The readable `files` of a delivery, plus the names of hidden loose files (`.` or `_` prefix) that Spark skips."""

    files: DataFrame
    hidden_names: tuple[str, ...] = ()

    def hidden(self) -> DataFrame:
        """Return the `file_name` of each hidden file."""
        return create_local_df(
            self.files.sparkSession,
            [(name,) for name in self.hidden_names],
            "file_name string",
        )


def is_bundle(folder: str) -> bool:
    """Return whether the path is a bundle, identified by its `.parquet` suffix."""
    return str(folder).rstrip("/").endswith(".parquet")


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read the files currently in a folder. Raise `FileNotFoundError` with the path if the folder is missing."""
    paths.require_exists(spark, folder := str(folder))
    if is_bundle(folder):
        scan_df = spark.read.schema(BUNDLE_SCHEMA).parquet(paths.literal(folder))
        files_df = _select_bundled_files(scan_df)
        parallelism = spark.sparkContext.defaultParallelism
        return Delivery(
            files_df.repartition(parallelism, "file_name")
            if scan_df.rdd.getNumPartitions() < parallelism
            else files_df
        )
    scan_df = _scan_folder(spark, folder)
    return Delivery(
        _select_loose_files(scan_df).union(_list_empty_files(scan_df)),
        tuple(paths.list_hidden_files(spark, folder)),
    )


def stream_delivery(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream files as they arrive. Spark duplicates a micro-batch's files if a name has a wildcard, like `a[1].csv`."""
    if is_bundle(folder):
        return _select_bundled_files(read_parquet_stream(reader, folder, BUNDLE_SCHEMA))
    return _select_loose_files(
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(paths.to_glob_pattern(folder))
    )


def find_skipped_files(spark: SparkSession, folder: str) -> Delivery:
    """Find the empty and hidden loose files, which `stream_delivery` never emits."""
    return Delivery(
        _list_empty_files(_scan_folder(spark, folder)),
        tuple(paths.list_hidden_files(spark, folder)),
    )


def _select_bundled_files(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(
        "file_name",
        coalesce("file_bytes", col("file_text").cast("binary")).alias("content"),
    )


def _scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(paths.literal(folder))
    )


def _select_loose_files(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(
        substring_index("path", "/", -1).alias("file_name"), "content"
    )


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but returns no rows for. The file listing stays in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    file_name = url_decode(
        replace(substring_index("value", "/", -1), lit("+"), lit("%2B"))
    )
    listed_files_df = DataFrame(uri_dataset.toDF(), spark).select(
        file_name.alias("file_name"), lit(b"").alias("content")
    )
    return listed_files_df.join(
        _select_loose_files(scan_df).select("file_name"), "file_name", "left_anti"
    )
