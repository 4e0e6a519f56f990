"""Reconciliation checks for row counts and keys across tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from rollmark.functions.numbers import percent
from rollmark.operators.checks import count_rows
from rollmark.operators.joins import join_lookup, count_rows_per_side
from rollmark.operators.reshape import union_with_label


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery."""
    return df.agg(count_rows(df)).scalar()


def count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count `n` of each named `layer`."""
    return union_with_label(
        {name: df.agg(count_rows(df).alias("n")) for name, df in layers.items()},
        "layer",
    )


def check_cardinality(before: DataFrame, after: DataFrame, factor: int) -> DataFrame:
    """Check that a step multiplied the row count by exactly `factor`, returning one summary row."""
    counts = after.agg(count_rows(after).alias("after_n")).select(
        lit(factor).cast("long").alias("factor"),
        row_count_subquery(before).alias("before_n"),
        "after_n",
    )
    return counts.withColumn(
        "passed", col("after_n") == col("factor") * col("before_n")
    )


def check_dropped_rows(
    before: DataFrame, after: DataFrame, is_dropped: Column
) -> DataFrame:
    """Check that a step dropped exactly as many rows as match `is_dropped`, returning one summary row."""
    counts = before.agg(
        count_rows(before).alias("before_n"),
        count_rows(before, is_dropped).alias("dropped_n"),
    )
    counts = counts.withColumn("after_n", row_count_subquery(after))
    return counts.withColumn(
        "passed", col("before_n") - col("dropped_n") == col("after_n")
    )


def check_match_rate(
    left: DataFrame, right: DataFrame, key: str, least_pct: float
) -> DataFrame:
    """Count distinct left keys and their matches in `right`, passing if the unrounded rate is at least `least_pct`."""
    left_keys = count_rows_per_side({"left": left, "right": right}, [key]).filter(
        col("left") > 0
    )
    n_keys = count("*")
    n_matched = count_if(col("right") > 0)
    return left_keys.agg(
        n_keys.alias("n_keys"),
        n_matched.alias("matched"),
        coalesce(percent(n_matched, n_keys), lit(0.0)).alias("match_pct"),
        (100 * n_matched >= least_pct * greatest(n_keys, lit(1))).alias("passed"),
    )


def find_orphan_keys(
    left: DataFrame, right: DataFrame, key: str, details: DataFrame
) -> DataFrame:
    """Return the key of each `left` row with no match in `right`, along with its row count in `details`."""
    counts = count_rows_per_side({"n_matches": right, "n_details": details}, [key])
    joined = join_lookup(left.select(key), counts, [key]).fillna(
        0, ["n_matches", "n_details"]
    )
    return joined.filter(col("n_matches") == 0).select(key, "n_details")
