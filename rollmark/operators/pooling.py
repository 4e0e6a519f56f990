"""Small area estimation with the Fay-Herriot (1979) area-level model, fitted by the method of moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    try_divide,
    var_samp,
    when,
)

from rollmark.functions.aggregates import weighted_mean
from rollmark.operators.joins import join_lookup
from rollmark.sources.scratch import materialize


def summarize_areas(
    df: DataFrame, area_keys: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Compute summary statistics for each area's non-null values.

    Returns the count `n`, total `weight`, weighted mean `direct` and weighted sum of squared deviations `scatter`.
    """
    direct_mean = weighted_mean(value, weight)
    summaries = df.groupBy(*area_keys).agg(
        count(value).alias("n"),
        F.sum(when(value.isNotNull(), weight)).alias("weight"),
        direct_mean.alias("direct"),
        greatest(
            F.sum(weight * value * value) - direct_mean * F.sum(weight * value),
            lit(0.0),
        ).alias("scatter"),
    )
    return materialize(summaries)


def shrink_to_group_mean(
    summaries: DataFrame, by: Sequence[str] = (), training_df: DataFrame | None = None
) -> DataFrame:
    """Shrink each area's direct estimate toward its group mean, with more shrinkage for areas with less data.

    Within-area variance is estimated from `scatter`, and between-area variance from the variation left unexplained.
    Adds `reliability`, the `estimate`, its `variance`, and `noise`, the sampling variance at unit weight. An area with
    no data gets the group mean and the full between-area variance. `variance` is null for groups with data in fewer
    than two areas. Pass `training_df` to fit the group mean and variance components on other summaries.
    """
    within_var = coalesce(
        try_divide(F.sum("scatter"), F.sum("n") - count("direct")), lit(0.0)
    )
    group_stats = (
        (summaries if training_df is None else training_df)
        .groupBy(*by)
        .agg(
            struct(
                avg("direct").alias("mean"),
                (var_samp("direct") / greatest(count("direct"), lit(1))).alias(
                    "mean_variance"
                ),
                within_var.alias("noise"),
                greatest(
                    var_samp("direct") - within_var * avg(1 / col("weight")), lit(0.0)
                ).alias("spread"),
            ).alias("_group")
        )
    )
    areas = (
        join_lookup(summaries, group_stats, by)
        if by
        else summaries.withColumn("_group", group_stats.scalar())
    )

    mean = col("_group.mean")
    between_var = col("_group.spread")
    direct_weight = col("reliability")
    reliability = coalesce(
        try_divide(between_var, between_var + col("_group.noise") / col("weight")),
        lit(0.0),
    )
    estimates = {
        "estimate": mean + direct_weight * (coalesce("direct", mean) - mean),
        "variance": (1 - direct_weight) * between_var
        + (1 - direct_weight) ** 2 * col("_group.mean_variance"),
        "noise": col("_group.noise"),
    }
    return (
        areas.withColumn("reliability", reliability)
        .withColumns(estimates)
        .drop("_group")
    )
