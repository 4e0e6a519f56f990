"""Deduplicate and validate rows, then split them into valid and rejected sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from rollmark.functions.labels import all_of
from rollmark.operators.checks import ROW_COUNT_COLUMN, find_duplicate_combinations
from rollmark.operators.joins import join_lookup

CONFLICT_REASON = "conflicting_rows"


def deduplicate_and_validate(
    df: DataFrame, keys: Sequence[str], rejection_reason: Column
) -> DataFrame:
    """Deduplicate rows, adding the count `n_copies` and a rejection `reason` that is null for valid rows.

    A row's own `rejection_reason` takes precedence. Otherwise it is rejected as a conflict if another distinct,
    otherwise valid row has the same key. Keys that contain a null never conflict.
    """
    deduplicated_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("n_copies"))
        .withColumn("reason", rejection_reason)
    )
    # Both join sides read the deduplicated rows unfiltered, so they share one shuffle and `df` is computed once.
    is_valid = col("reason").isNull() & all_of(col(key).isNotNull() for key in keys)
    duplicate_keys_df = find_duplicate_combinations(
        deduplicated_df.withColumn(ROW_COUNT_COLUMN, when(is_valid, col("n_copies"))),
        keys,
    )
    joined_df = join_lookup(
        deduplicated_df,
        duplicate_keys_df.withColumnRenamed("n", "_n_sound"),
        keys,
        nulls_match=True,
    )
    conflict_reason = when(col("_n_sound") > col("n_copies"), CONFLICT_REASON)
    return joined_df.withColumn("reason", coalesce("reason", conflict_reason)).drop(
        "_n_sound"
    )


def kept(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with their original columns."""
    return validated_df.filter(col("reason").isNull()).drop("reason", "n_copies")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(col("reason").isNotNull())
