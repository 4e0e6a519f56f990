"""Ingest result CSV files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from rollmark.plans.jobs.load import REJECTED_RECORDS, SEEN_FILES
from rollmark.plans.models.layers import RAW_ASSESSMENTS
from rollmark.plans.models.scope import MART_SCOPE
from rollmark.plans.models.staging import staged_result_columns
from rollmark.session import run_concurrently
from rollmark.sources import paths
from rollmark.sources.delivery import (
    Delivery,
    is_bundle,
    find_skipped_files,
    stream_delivery,
)
from rollmark.sources.results_csv import decode_results
from rollmark.sources.warehouse import Warehouse
from rollmark.streaming.batches import AVAILABLE_NOW, Pace, write_rows


def ingest_result_files(
    warehouse: Warehouse, folder: str, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each new file's rows to the raw results, quarantine its invalid records, and mark it as seen.

    Files are deduplicated by name, so those ingested by a load job or an earlier micro-batch are skipped. Spark's
    file source ignores empty and hidden files, so unbundled ones are quarantined each time the stream starts.
    """
    paths.require_exists(warehouse.spark, folder)
    if not is_bundle(folder):
        _quarantine_skipped_files(warehouse, folder)

    def ingest_batch(batch: DataFrame, label: str) -> None:
        decoded = decode_results(
            Delivery(
                _filter_unseen_files(
                    warehouse, batch.dropDuplicates(["file_name"]), label
                )
            )
        ).once()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.add(RAW_ASSESSMENTS, decoded.rows(), label),
            lambda: warehouse.add(REJECTED_RECORDS, decoded.rejects(), label),
            lambda: _mark_seen(warehouse, decoded.file_names(), label),
        )

    return write_rows(
        stream_delivery(trigger_config.reader(warehouse.spark), folder),
        warehouse,
        "result_files",
        trigger_config,
        ingest_batch,
    )


def _filter_unseen_files(
    warehouse: Warehouse, files_df: DataFrame, label: str
) -> DataFrame:
    """Drop files already seen, except those recorded under `label`, so that a retried batch keeps all its files."""
    if not warehouse.exists(SEEN_FILES):
        return files_df
    return files_df.join(
        warehouse.read(SEEN_FILES).filter(col("taken_by") != label),
        "file_name",
        "left_anti",
    )


def _mark_seen(warehouse: Warehouse, files_df: DataFrame, label: str) -> None:
    warehouse.add(
        SEEN_FILES, files_df.select("file_name", lit(label).alias("taken_by")), label
    )


def _quarantine_skipped_files(warehouse: Warehouse, folder: str) -> None:
    label = f"unannounced-{len(warehouse.superseded(SEEN_FILES) + warehouse.folders(SEEN_FILES))}"
    rejects_df = decode_results(find_skipped_files(warehouse.spark, folder)).rejects()
    new_rejects_df = _filter_unseen_files(warehouse, rejects_df, label).select(
        *rejects_df.columns
    )
    if not new_rejects_df.isEmpty():
        _mark_seen(
            warehouse, warehouse.add(REJECTED_RECORDS, new_rejects_df, label), label
        )


def count_rows_per_file(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows, rows in the mart's scope and distinct in-scope schools for each file seen."""
    results_df = warehouse.read(RAW_ASSESSMENTS).select(
        "file_name", *staged_result_columns()
    )
    counts_df = results_df.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_if(MART_SCOPE.holds()).alias("n_in_scope"),
        count_distinct(when(MART_SCOPE.holds(), col("school_code"))).alias("n_schools"),
    )
    return (
        warehouse.read(SEEN_FILES)
        .select("file_name")
        .join(counts_df, "file_name", "left")
        .fillna(0)
    )
