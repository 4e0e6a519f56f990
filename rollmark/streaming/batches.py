"""Read folders as streams and write their micro-batches exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from rollmark.sources import paths
from rollmark.sources.tables import read_parquet_stream
from rollmark.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Pace:
    """The trigger and micro-batch size limit of a file stream.

    `every` is a processing-time interval, such as "5 minutes". Without it, the stream processes the available files
    and stops. A micro-batch is limited to `max_files` files if set, and otherwise to about `max_bytes`.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 16 * 2**30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the micro-batch size limit applied."""
        limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        return spark.readStream.options(**limit)

    def trigger(self) -> dict:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = Pace()


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Stream a Parquet file or folder with an explicit schema. Files must be added to the folder atomically."""
    paths.require_exists(spark, path)
    return read_parquet_stream(trigger_config.reader(spark), path, schema)


def write_rows(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    trigger_config: Pace,
    write_batch: BatchWriter,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and a label to use as its idempotency key."""
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.checkpoint(name)
    )
    return (
        writer.foreachBatch(
            lambda batch, batch_id: write_batch(batch, f"{name}-{batch_id}")
        )
        .trigger(**trigger_config.trigger())
        .start()
    )


def write_updates(
    agg_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    trigger_config: Pace,
    write_batch: BatchWriter,
) -> StreamingQuery:
    """Start a query that passes the updated rows of a streaming aggregation to `write_batch`.

    Spark commits state as a batch is consumed, so each batch is fully materialized, whatever `write_batch` reads.
    """

    def write_cached_batch(batch: DataFrame, label: str) -> None:
        with held(batch) as cached_df:
            write_batch(cached_df, label)

    return write_rows(agg_df, warehouse, name, trigger_config, write_cached_batch)


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch within the context. Lineage is kept, so partitions of a lost executor are recomputed."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
