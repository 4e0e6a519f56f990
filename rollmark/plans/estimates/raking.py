"""Adjust the state rate by raking (iterative proportional fitting) reported cells to the total enrollment margins.

Cells with the same county, grade and school size share a raking factor, so they are scanned once and aggregated to that
grain. The factor is the product of a county factor and a slot factor, where a slot is a (grade, size bucket) pair.
County factors are derived from the slot factors, so the only state kept between iterations is the 30 slot factors.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.codes import extract_county_code
from rollmark.functions.labels import bucketize, custom_sort_key, recode
from rollmark.operators.tallies import rollup
from rollmark.plans.models.layers import Layers
from rollmark.schools import GRADES, MART_KEY, SIZE_BOUNDS, SIZE_LABELS, SUBJECTS
from rollmark.sources.scratch import materialize

NUM_ITERATIONS = 20
SLOT_SHAPE = (len(GRADES), len(SIZE_LABELS))
SLOTS = range(len(GRADES) * len(SIZE_LABELS))


def compute_raked_rate(
    layers: Layers, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Compute each subject's mean rate over donors (cells with a credible rate), before and after raking."""
    county_slots_df = materialize(_aggregate_county_slots(layers))
    history = _fit_slot_factors(county_slots_df, num_iterations)

    def get_slot_factor(iteration: int) -> Column:
        return _lookup_subject_factors(history[iteration])[col("slot")]

    # Counties are adjusted before slots, so the final county factors use the previous iteration's slot factors.
    county_window = Window.partitionBy("subject", "county")
    donor_weight = col("weight_with_data")
    county_factor = try_divide(
        F.sum("weight").over(county_window),
        F.sum(donor_weight * get_slot_factor(num_iterations - 1)).over(county_window),
    )
    raked_df = county_slots_df.withColumn(
        "factor", county_factor * get_slot_factor(num_iterations)
    ).filter(donor_weight > 0)
    factor = col("factor")
    return raked_df.groupBy("subject").agg(
        F.sum("cells_with_data").alias("n_donors"),
        (F.sum("weighted_sum") / F.sum(donor_weight)).alias("observed_rate"),
        (F.sum(factor * col("weighted_sum")) / F.sum(factor * donor_weight)).alias(
            "raked_rate"
        ),
        F.sum(factor * donor_weight).alias("total_weight"),
        F.max(factor).alias("max_factor"),
    )


def _aggregate_county_slots(layers: Layers) -> DataFrame:
    school_size = F.sum("weight").over(Window.partitionBy(*MART_KEY))
    cells_df = (
        layers.grade_sums(credible_only=True)
        .filter(col("school_code").isNotNull())
        .withColumn("school_size", school_size)
    )
    size_bucket = bucketize(col("school_size"), SIZE_BOUNDS, range(len(SIZE_LABELS)))
    slot = custom_sort_key(col("grade"), GRADES) * len(SIZE_LABELS) + size_bucket
    return rollup(
        cells_df,
        [
            "subject",
            extract_county_code("school_code").alias("county"),
            slot.alias("slot"),
        ],
    )


def _lookup_subject_factors(factors_by_subject: Mapping[str, np.ndarray]) -> Column:
    return recode(
        col("subject"),
        {
            subject: lit(factors.ravel())
            for subject, factors in factors_by_subject.items()
        },
    )


def _sum_slots(
    counties_df: DataFrame, array_column: str, scale: Column
) -> dict[str, np.ndarray]:
    """Multiply each county's slot array by its scale, then sum the arrays element-wise per subject."""
    exploded_df = counties_df.select(
        "subject", scale.alias("scale"), array_column
    ).select("subject", "scale", posexplode(array_column))
    sums = {subject: np.zeros(SLOT_SHAPE) for subject in SUBJECTS}
    for subject, slot, value in (
        exploded_df.groupBy("subject", "pos")
        .agg(F.sum(col("col") * col("scale")))
        .collect()
    ):
        sums[subject].flat[slot] = value or 0
    return sums


def _fit_slot_factors(
    county_slots_df: DataFrame, num_iterations: int
) -> list[dict[str, np.ndarray]]:
    """Return each subject's slot factors at the start and after each iteration (one aggregation over the counties)."""

    def build_slot_array(column: str) -> Column:
        return array(
            *(sum_or_zero(when(col("slot") == slot, col(column))) for slot in SLOTS)
        )

    counties_df = county_slots_df.groupBy("subject", "county").agg(
        build_slot_array("weight").alias("all"),
        build_slot_array("weight_with_data").alias("donors"),
        F.sum("weight").alias("enrollment"),
    )
    counties_df = materialize(counties_df)
    target_weights = _sum_slots(counties_df, "all", lit(1))
    history = [{subject: np.ones(SLOT_SHAPE) for subject in SUBJECTS}]
    for _ in range(num_iterations):
        adjusted_weights = zip_with(
            "donors",
            _lookup_subject_factors(history[-1]),
            lambda weight, factor: weight * factor,
        )
        county_factor = try_divide(
            "enrollment", aggregate(adjusted_weights, lit(0.0), lambda acc, x: acc + x)
        )
        donor_weights = _sum_slots(counties_df, "donors", county_factor)
        history.append(
            {
                subject: _adjust_to_margins(
                    history[-1][subject],
                    donor_weights[subject],
                    target_weights[subject],
                )
                for subject in SUBJECTS
            }
        )
    return history


def _adjust_to_margins(
    factors: np.ndarray, donor_weights: np.ndarray, target_weights: np.ndarray
) -> np.ndarray:
    """Rescale the slot factors to match the enrollment margins, first by grade and then by size bucket."""
    for axis in (1, 0):
        current_margin = (donor_weights * factors).sum(axis, keepdims=True)
        target_margin = target_weights.sum(axis, keepdims=True)
        factors = factors * np.divide(
            target_margin,
            current_margin,
            out=np.ones_like(current_margin),
            where=current_margin > 0,
        )
    return factors
