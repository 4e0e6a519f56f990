"""Sensitivity of the results to the tier threshold, the weighting and the publisher's suppression rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.labels import bucketize, explode_values, explode_rows
from rollmark.functions.numbers import percent, round_half_up
from rollmark.functions.tiers import coverage_tier
from rollmark.operators.tallies import reported_mean
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import coverage_bases
from rollmark.schools import CELL_KEY, MART_KEY

THRESHOLDS_PCT = (25, 50, 75)
# Cell sizes below the first boundary are reported individually; the rest are bucketed into these bands.
CELL_SIZE_BANDS = (20, 50, 100)


def compute_alternative_tiers(
    mart_df: DataFrame, thresholds_pct: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Recompute tiers at each threshold, by grade and by student coverage, and count the schools that change tier."""
    bases = explode_rows(
        {"basis": basis, "reported": reported, "expected": expected}
        for basis, (reported, expected) in coverage_bases().items()
    )
    variants_df = mart_df.withColumnRenamed("suppression_flag", "own_flag").select(
        "*", bases
    )
    variants_df = variants_df.withColumn(
        "threshold_pct", explode_values(thresholds_pct)
    ).withColumn(
        "suppression_flag",
        coverage_tier(col("reported"), col("expected"), col("threshold_pct")),
    )
    return variants_df.groupBy(
        "basis", "threshold_pct", "subject", "suppression_flag"
    ).agg(
        count("*").alias("n_schools"),
        count_if(col("suppression_flag") != col("own_flag")).alias("n_changed"),
        F.sum("enrollment_in_universe").alias("total_enrollment"),
    )


def compute_weighting_effect(layers: Layers) -> DataFrame:
    """Compare the unweighted and enrollment-weighted means of grade-level rates for each school and subject."""
    schools_df = layers.school_sums().filter(col("cells_with_data") > 0)
    unweighted_mean = col("value_sum") / col("cells_with_data")
    return schools_df.select(
        *MART_KEY,
        col("cells_with_data").alias("n_grades"),
        reported_mean().alias("weighted_rate"),
        unweighted_mean.alias("simple_rate"),
        round_half_up(unweighted_mean - reported_mean(), 2).alias("difference_pp"),
    )


def summarize_suppression_by_cell_size(layers: Layers) -> DataFrame:
    """Compute the share of missing or blank cells by cell size.

    The size at which that share drops indicates the publisher's suppression threshold.
    """
    cell_size = col("enrollment")
    size_from = (
        bucketize(cell_size, CELL_SIZE_BANDS, [cell_size, *CELL_SIZE_BANDS])
        .cast("int")
        .alias("size_from")
    )
    expected_df = layers.universe.groupBy(*CELL_KEY, size_from).agg(
        count("*").alias("n_expected")
    )
    observed_df = layers.results.groupBy(*CELL_KEY).agg(
        count("*").alias("n_observed"),
        count_if("is_explicitly_suppressed").alias("n_blank"),
    )

    n_expected = col("n_expected")
    n_observed = col("n_observed")
    grouped = expected_df.join(observed_df, list(CELL_KEY), "left").groupBy(
        "subject", "grade", "size_from"
    )
    return grouped.agg(
        sum_or_zero(n_expected * coalesce(n_observed, lit(1))).alias("n_cells"),
        sum_or_zero(when(n_observed.isNull(), n_expected)).alias("n_structural"),
        sum_or_zero(n_expected * col("n_blank")).alias("n_explicit"),
    ).withColumn(
        "pct_suppressed",
        percent(col("n_structural") + col("n_explicit"), col("n_cells")),
    )
