"""Exact ranks and quantiles for groups of any size.

Window functions and Spark's exact `percentile` both process an entire group in one task. This module range-partitions
the rows instead, spreading a large group over many tasks. Running counts are computed within each partition and then
offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from rollmark.operators.joins import join_lookup
from rollmark.sources.scratch import materialize


def with_running_count(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add `n_before`, the number of preceding rows in the group, and `n_group`, the group's total row count.

    `order_by` must have no ties within a group. If `weight_col` is given, each row counts as that many rows.
    """
    weight = col(weight_col) if weight_col else lit(1)
    # Range bounds are sampled, so materialize to give both consumers below the same partition ids.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )

    partition_counts = partitioned.groupBy(*by, "_slice").agg(F.sum(weight).alias("_n"))
    offset_window = Window.partitionBy(*by).orderBy("_slice")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_counts.select(
        *by,
        "_slice",
        (F.sum("_n").over(offset_window) - col("_n")).alias("_offset"),
        F.sum("_n").over(group_window).alias("n_group"),
    )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_counts = partitioned.withColumn(
        "_within", F.sum(weight).over(running_window) - weight
    )
    joined = join_lookup(local_counts, offsets, [*by, "_slice"], nulls_match=True)
    return joined.select(
        *df.columns, (col("_offset") + col("_within")).alias("n_before"), "n_group"
    )


def build_frequency_table(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct non-null `value`.

    `n` counts rows with that value, `n_before` rows with a lower value and `n_group` rows with any non-null value.
    Equal values are aggregated before the shuffle.
    """
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*by, value.alias("value"))
        .agg(count("*").alias("n"))
    )
    return with_running_count(counts, by, ["value"], "n")


def quantile(level: float) -> Column:
    """Build an aggregate for the exact quantile of a group's frequency table, using linear interpolation."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("n_before") <= position, col("value")))

    position = level * (col("n_group") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def frequency_table_mean() -> Column:
    """Build an aggregate for the arithmetic mean of the values counted in a group's frequency table."""
    return F.sum(col("value") * col("n")) / F.sum("n")


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows in ascending order of `order_by`, numbered from 1 in `rank_col`.

    Each task keeps a heap of `k` rows, which avoids a full sort.
    """
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    top_k = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_k.select(posexplode("entries.row")).select(
        "col.*", (col("pos") + 1).alias(rank_col)
    )
