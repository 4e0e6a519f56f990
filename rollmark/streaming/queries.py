"""Streaming queries over a data folder. Each processes the available input, stops, and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.models.build import store_raw
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import MART
from rollmark.sources.tables import (
    ASSESSMENT_FILES,
    ASSESSMENT_REVISIONS,
    RAW_ASSESSMENTS,
    RAW_ENROLLMENT,
    read_table,
    table_path,
)
from rollmark.sources.warehouse import Warehouse
from rollmark.streaming import files, mart, monitors
from rollmark.streaming.batches import await_all


def stream_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the result CSV files as a stream, each exactly once, and return counts per file."""
    warehouse = Warehouse.temporary(spark)
    await_all(
        files.ingest_result_files(warehouse, table_path(data_dir, ASSESSMENT_FILES))
    )
    return files.count_rows_per_file(warehouse)


def stream_school_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart incrementally from streaming results and static enrollment data."""
    warehouse = Warehouse.temporary(spark)
    enrollment_df = read_table(spark, data_dir, RAW_ENROLLMENT)
    await_all(
        mart.start_results_stream(
            warehouse, table_path(data_dir, RAW_ASSESSMENTS), enrollment_df
        )
    )
    return warehouse.read(MART)


def stream_revised_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after applying the revisions stream, including late and replayed revisions."""
    warehouse = Warehouse.temporary(spark)
    store_raw(warehouse, Layers.current(spark, data_dir))
    await_all(
        mart.start_revisions_stream(
            warehouse, table_path(data_dir, ASSESSMENT_REVISIONS)
        )
    )
    return warehouse.read(MART)


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated revisions and late arrivals by issue date and district."""
    warehouse = Warehouse.temporary(spark)
    await_all(
        monitors.count_activity(warehouse, table_path(data_dir, ASSESSMENT_REVISIONS))
    )
    return warehouse.read(monitors.DAILY_ACTIVITY)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions by received date and outcome (the first failed validation rule, or 'ok')."""
    warehouse = Warehouse.temporary(spark)
    enrollment_df = read_table(spark, data_dir, RAW_ENROLLMENT)
    await_all(
        monitors.monitor_quality(
            warehouse, table_path(data_dir, ASSESSMENT_REVISIONS), enrollment_df
        )
    )
    return warehouse.read(monitors.DAILY_OUTCOMES)
