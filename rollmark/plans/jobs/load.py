"""Load a delivery of result files and enrollment workbooks into the raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from rollmark.operators.reconcile import row_count_subquery
from rollmark.operators.reshape import union_with_label
from rollmark.plans.jobs.revisions import clear_revisions
from rollmark.plans.models.layers import RAW_ASSESSMENTS, RAW_ENROLLMENT, Layers
from rollmark.session import run_concurrently
from rollmark.sources import layout
from rollmark.sources.delivery import open_delivery
from rollmark.sources.results_csv import decode_results
from rollmark.sources.warehouse import Table, Warehouse
from rollmark.sources.workbooks import decode_enrollment

REJECTED_RECORDS = Table("quarantine/delivered_records")
REJECTED_FILES = Table("rejected_files")
# Tracks every result file processed for the raw table. `taken_by` identifies the load or batch that ingested it.
SEEN_FILES = Table("seen_result_files")


@dataclass(frozen=True, eq=False)
class LoadResult:
    """Result of a load: layers backed by the stored raw tables, the rejected files, and per-table counts."""

    layers: Layers
    rejected_files: DataFrame
    summary: DataFrame


def quarantine_rejects(warehouse: Warehouse, *decoded: layout.Decoded) -> DataFrame:
    """Write each rejected record with its source file name, then write and return the list of those files."""
    rejects = warehouse.replace(REJECTED_RECORDS, layout.union_rejects(*decoded))
    return warehouse.replace(REJECTED_FILES, layout.rejected_files(rejects))


def load_delivery(
    warehouse: Warehouse,
    results_folder: str,
    workbooks_folder: str,
    strict: bool = False,
) -> LoadResult:
    """Overwrite both raw tables with a delivery. Invalid files are quarantined without blocking the others.

    A missing folder, or a missing sheet when `strict` is set, raises an error before any table is written.
    """
    result_files = open_delivery(warehouse.spark, results_folder)
    workbooks = open_delivery(warehouse.spark, workbooks_folder)
    results, enrollment = run_concurrently(
        warehouse.spark,
        lambda: decode_results(result_files).once(),
        lambda: decode_enrollment(workbooks, strict=strict).once(),
    )

    clear_revisions(warehouse)
    raw_assessments, raw_enrollment, seen_files, rejected_files = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(RAW_ASSESSMENTS, results.rows()),
        lambda: warehouse.replace(RAW_ENROLLMENT, enrollment.rows()),
        lambda: warehouse.replace(
            SEEN_FILES, results.file_names().withColumn("taken_by", lit("load"))
        ),
        lambda: quarantine_rejects(warehouse, results, enrollment),
    )

    def summarize_table(
        raw_df: DataFrame, file_names: DataFrame, file_kind: str
    ) -> DataFrame:
        is_fully_rejected = (col("file_kind") == file_kind) & (
            col("reason") != layout.BAD_RECORDS
        )
        n_rejected = rejected_files.agg(
            count_if(is_fully_rejected).alias("n_files_rejected")
        )
        return n_rejected.select(
            row_count_subquery(raw_df).alias("n"),
            row_count_subquery(file_names).alias("n_files"),
            "n_files_rejected",
        )

    summary = {
        RAW_ASSESSMENTS.name: summarize_table(
            raw_assessments, seen_files, results.file_kind
        ),
        RAW_ENROLLMENT.name: summarize_table(
            raw_enrollment, enrollment.file_names(), enrollment.file_kind
        ),
    }
    return LoadResult(
        Layers(raw_assessments, raw_enrollment),
        rejected_files,
        union_with_label(summary, "table_name"),
    )
