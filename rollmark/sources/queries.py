"""Queries that read the delivered files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.sources.csv_types import infer_column_types
from rollmark.sources.delivery import open_delivery
from rollmark.sources.results_csv import decode_results
from rollmark.sources.tables import ASSESSMENT_FILES, ENROLLMENT_WORKBOOKS, table_path
from rollmark.sources.workbooks import decode_enrollment


def scan_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all result CSV files as typed rows, keeping codes and grades as strings."""
    return decode_results(
        open_delivery(spark, table_path(data_dir, ASSESSMENT_FILES))
    ).rows()


def scan_workbooks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read each workbook's enrollment sheet as typed rows. With `strict`, a missing sheet raises an error."""
    workbooks = open_delivery(spark, table_path(data_dir, ENROLLMENT_WORKBOOKS))
    return decode_enrollment(workbooks, strict=strict).rows()


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in every CSV file to reveal schema drift."""
    return infer_column_types(
        open_delivery(spark, table_path(data_dir, ASSESSMENT_FILES))
    )
