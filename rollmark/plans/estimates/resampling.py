"""Random sampling from the mart: a bootstrap confidence interval for suppression bias, and a manual audit sample."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    stddev,
    try_divide,
    when,
)

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.numbers import Z_SCORE_95, round_for_comparison, round_half_up
from rollmark.operators.sampling import poisson_draw, stratified_sample, uniform_draw
from rollmark.plans.models.mart import is_complete
from rollmark.schools import MART_KEY

SEED = 1
NUM_RESAMPLES = 500
NUM_RANDOM_GROUPS = 2048


def estimate_bias_interval(
    mart: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return the Complete-only state rate minus the all-schools rate, with a bootstrap standard error and 95% interval.

    Schools are first aggregated into a fixed number of random groups, which are resampled with Poisson weights
    (Chamandy et al., 2012), so the resampling cost is independent of mart size. Each resample is evaluated against
    the full sample's means and weights (Hu and Kalbfleisch, 2000), so it is defined even without a Complete school.
    """
    weight = col("enrollment_with_data")
    weighted_rate = col("pct_proficient") * weight
    group = floor(uniform_draw(seed, "school_code") * NUM_RANDOM_GROUPS).alias("group")
    group_totals = (
        mart.filter(weighted_rate.isNotNull())
        .groupBy("subject", group)
        .agg(
            count("*").alias("n"),
            F.sum(weight).alias("all_weight"),
            F.sum(weighted_rate).alias("all_points"),
            sum_or_zero(when(is_complete(), weight)).alias("complete_weight"),
            sum_or_zero(when(is_complete(), weighted_rate)).alias("complete_points"),
        )
    )

    def sum_by_subject(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("subject"))

    def compute_mean(subset: str) -> Column:
        return try_divide(
            sum_by_subject(f"{subset}_points"), sum_by_subject(f"{subset}_weight")
        )

    def compute_influence(subset: str) -> Column:
        residual = col(f"{subset}_points") - compute_mean(subset) * col(
            f"{subset}_weight"
        )
        return try_divide(residual, sum_by_subject(f"{subset}_weight"))

    influences = group_totals.select(
        "subject",
        "group",
        sum_by_subject("n").alias("n_schools"),
        round_half_up(compute_mean("complete") - compute_mean("all"), 6).alias(
            "delta_pp"
        ),
        (compute_influence("complete") - compute_influence("all")).alias("influence"),
    ).dropna()
    resamples = influences.withColumn(
        "resample", explode(sequence(lit(1), lit(num_resamples)))
    )
    poisson_weight = poisson_draw(uniform_draw(seed, "group", "resample"))
    group_cols = ["subject", "n_schools", "delta_pp"]
    shifts = resamples.groupBy(*group_cols, "resample").agg(
        F.sum(poisson_weight * col("influence")).alias("shift")
    )
    std_errors = shifts.groupBy(*group_cols).agg(
        round_for_comparison(stddev("shift")).alias("std_error")
    )
    margin = Z_SCORE_95 * col("std_error")
    return std_errors.withColumns(
        {"ci_low": col("delta_pp") - margin, "ci_high": col("delta_pp") + margin}
    )


def draw_audit_sample(
    mart: DataFrame, pct: int = 1, min_per_stratum: int = 5, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of schools, stratified by subject and suppression tier."""
    schools = mart.filter(col("school_code").isNotNull()).select(
        *MART_KEY, "suppression_flag", "pct_proficient"
    )
    return stratified_sample(
        schools,
        ["subject", "suppression_flag"],
        "school_code",
        pct,
        min_per_stratum,
        seed,
    )
