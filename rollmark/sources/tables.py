"""Input table schemas and readers."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rollmark.functions.labels import any_of
from rollmark.sources import paths

RAW_ASSESSMENTS = "raw_assessments"
RAW_ENROLLMENT = "raw_enrollment"
PRIOR_ASSESSMENTS = "prior_assessments"
PRIOR_ENROLLMENT = "prior_enrollment"
ASSESSMENT_REVISIONS = "assessment_revisions"
ASSESSMENT_FILES = "assessment_files"
ENROLLMENT_WORKBOOKS = "enrollment_workbooks"


def _build_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


RESULT_LABELS = (
    "full_code",
    "school_name",
    "district_name",
    "education_agency_type",
    "indicator_subtype",
    "grade_level",
    "report_subgroup",
)
RESULT_SCORES = ("below_basic", "basic", "proficient", "advanced", "indicator_value")
HEAD_COUNTS = (
    "gr_03",
    "gr_04",
    "gr_05",
    "gr_06",
    "gr_07",
    "gr_08",
    "gr_09",
    "gr_10",
    "as_gr_11",
    "gr_12",
)

RESULTS_SCHEMA = StructType(
    _build_fields(StringType(), *RESULT_LABELS)
    + _build_fields(DoubleType(), *RESULT_SCORES)
)
ENROLLMENT_SCHEMA = StructType(
    _build_fields(StringType(), "district_code")
    + _build_fields(DoubleType(), "site_code", *HEAD_COUNTS)
)
REVISIONS_SCHEMA = StructType(
    _build_fields(LongType(), "revision_id")
    + _build_fields(TimestampType(), "issued_at", "received_at")
    + _build_fields(StringType(), "change_type")
    + RESULTS_SCHEMA.fields
)

SCHEMAS = {
    RAW_ASSESSMENTS: RESULTS_SCHEMA,
    RAW_ENROLLMENT: ENROLLMENT_SCHEMA,
    PRIOR_ASSESSMENTS: RESULTS_SCHEMA,
    PRIOR_ENROLLMENT: ENROLLMENT_SCHEMA,
    ASSESSMENT_REVISIONS: REVISIONS_SCHEMA,
    ASSESSMENT_FILES: StructType(_build_fields(StringType(), "file_name", "file_text")),
    ENROLLMENT_WORKBOOKS: StructType(
        _build_fields(StringType(), "file_name")
        + _build_fields(BinaryType(), "file_bytes")
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory, either a single Parquet file or a folder of them."""
    return paths.child(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    paths.require_exists(spark, path)
    return spark.read.schema(schema).parquet(paths.literal(path))


def read_parquet_stream(
    reader: DataStreamReader, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files. Fail if a file path contains a wildcard, since Spark would duplicate its micro-batch."""
    file_path = col("_metadata.file_path")
    has_wildcard = any_of(
        file_path.contains(quote(character, safe="*")) for character in paths.WILDCARDS
    )
    wildcard_error = raise_error(
        concat(lit("A stream cannot read a path with wildcard characters: "), file_path)
    )
    return (
        reader.schema(schema)
        .parquet(paths.to_glob_pattern(path))
        .filter(~has_wildcard | wildcard_error.cast("boolean"))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
