"""Summary statistics over low-cardinality categories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct, when

from rollmark.functions.aggregates import weighted_mean
from rollmark.functions.numbers import percent, round_half_up
from rollmark.operators.ranking import (
    frequency_table_mean,
    quantile,
    build_frequency_table,
)


def compute_category_shares(
    df: DataFrame, category: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each category's row count `n`, total `weight` and rounded `pct` of the weight of its `by` group.

    Each group's counts are collected into a single row, so `category` should have low cardinality.
    """
    weight_sum = F.sum(weight) if weight else count("*")
    counts_df = df.groupBy(category, *by).agg(
        count("*").alias("n"), weight_sum.alias("weight")
    )
    totals_df = counts_df.groupBy(*by).agg(
        F.sum("weight").alias("whole"),
        collect_list(struct(category, "n", "weight")).alias("categories"),
    )
    exploded_df = totals_df.select(*by, "whole", inline("categories"))
    return exploded_df.select(
        *counts_df.columns, percent(col("weight"), col("whole")).alias("pct")
    )


def compute_cohort_delta(
    df: DataFrame, by: Sequence[str], value: str, weight: str, in_cohort: Column
) -> DataFrame:
    """Return the `overall` and `cohort` weighted means and their `delta` for each group that has a cohort mean."""
    means_df = df.groupBy(*by).agg(
        weighted_mean(col(value), col(weight)).alias("overall"),
        weighted_mean(when(in_cohort, col(value)), col(weight)).alias("cohort"),
    )
    return means_df.filter(col("cohort").isNotNull()).withColumn(
        "delta", col("cohort") - col("overall")
    )


def summarize_distribution(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    places: int,
) -> DataFrame:
    """Return each group's non-null count `n`, `min`, named exact quantiles, `max` and `mean`, rounded at the end."""
    statistics = {
        "min": F.min("value"),
        **{name: quantile(probability) for name, probability in quantiles.items()},
        "max": F.max("value"),
        "mean": frequency_table_mean(),
    }
    grouped = build_frequency_table(df, by, col(value)).groupBy(*by)
    return grouped.agg(
        F.sum("n").alias("n"),
        *(
            round_half_up(statistic, places).alias(name)
            for name, statistic in statistics.items()
        )
    )
