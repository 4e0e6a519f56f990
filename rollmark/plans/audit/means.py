"""Reconciliation of the mart's rates against the underlying cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from rollmark.functions.aggregates import weighted_mean
from rollmark.functions.numbers import round_half_up
from rollmark.operators.joins import join_lookup
from rollmark.plans.models.layers import Layers
from rollmark.schools import CELL_KEY, MART_KEY


def contributions(layers: Layers) -> DataFrame:
    """Compute each cell's contribution to its school's rate, in percentage points."""
    weights_df = layers.mart.select(*MART_KEY, "enrollment_with_data")
    weighted_rate = col("pct_proficient") * col("enrollment")
    return join_lookup(layers.cells, weights_df, MART_KEY).select(
        *CELL_KEY,
        "enrollment",
        "pct_proficient",
        weighted_rate.alias("pct_x_enroll"),
        try_divide(weighted_rate, "enrollment_with_data").alias("contribution_pp"),
    )


def recomputed_rates(layers: Layers) -> DataFrame:
    """Recompute each school's rate from its joined cells as an independent check of the mart's tally-based rate."""
    rate = col("pct_proficient")
    reported_df = layers.rated_cells.filter(~col("is_suppressed"))
    recomputed_df = reported_df.groupBy(*MART_KEY).agg(
        weighted_mean(rate, col("enrollment")).alias("recomputed")
    )
    comparison_df = layers.mart.filter(col("school_code").isNotNull()).join(
        recomputed_df, list(MART_KEY), "left"
    )
    return comparison_df.select(
        *MART_KEY,
        round_half_up(col("recomputed"), 4).alias("manual_calc"),
        round_half_up(rate, 4).alias("mart_value"),
        round_half_up(col("recomputed") - rate, 6).alias("difference"),
    )
