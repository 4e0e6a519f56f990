"""Infer CSV column types from all values, without sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, get, posexplode, when

from rollmark.functions.labels import first_match, recode
from rollmark.sources import paths
from rollmark.sources.csv_text import parse_csv_records
from rollmark.sources.delivery import Delivery

# Ordered from narrowest to widest. A column takes the widest type among its values.
TYPES = ("empty", "bigint", "double", "string")
# Values with a leading zero or an exponent are treated as codes, not numbers.
INTEGER_PATTERN = "-?(0|[1-9][0-9]{0,17})"


def infer_type_index(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that can represent the value."""
    rules = [
        (value.isNull() | (value == ""), TYPES.index("empty")),
        (value.rlike(rf"^{INTEGER_PATTERN}\z"), TYPES.index("bigint")),
        (value.rlike(rf"^{INTEGER_PATTERN}\.[0-9]+\z"), TYPES.index("double")),
    ]
    return first_match(rules, TYPES.index("string"))


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Return one row per file and column with its inferred type. Records with the wrong field count are ignored."""
    has_valid_field_count = col("n_fields") == array_size("header")
    records_df = parse_csv_records(
        delivery.files, lambda header: [header.alias("header")]
    )
    cells_df = records_df.select(
        "file_name",
        when(has_valid_field_count, col("fields")).alias("fields"),
        posexplode("header"),
    )
    value = get("fields", col("pos"))
    return cells_df.groupBy(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        col("col").alias("column_name"),
    ).agg(
        recode(F.max(infer_type_index(value)), dict(enumerate(TYPES))).alias(
            "inferred_type"
        ),
        count_if(value != "").alias("n_values"),
        count_if(value == "").alias("n_empty"),
    )


def read_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files with a common header using Spark's reader, and infer types with `infer_type_index`.

    Spark's schema inference would turn grade `03` into 3 and code `01E001105` into infinity. Disabling `multiline`
    drops support for quoted line breaks but lets Spark split a single file across tasks.
    """
    paths.require_exists(spark, path)
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    columns = {name: col(f"`{name.replace('`', '``')}`") for name in raw_df.columns}
    type_indexes = raw_df.agg(
        *(F.max(infer_type_index(column)) for column in columns.values())
    ).first()
    data_types = [
        TYPES[type_index] if type_index else "string" for type_index in type_indexes
    ]
    return raw_df.select(
        *(
            column.cast(data_type).alias(name)
            for (name, column), data_type in zip(
                columns.items(), data_types, strict=True
            )
        )
    )
