"""Data quality rules for the mart's suppression tiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.codes import extract_county_code
from rollmark.functions.tiers import (
    COMPLETE,
    NO_DATA,
    PARTIAL,
    PARTIAL_MIN_PCT,
    SEVERELY_SUPPRESSED,
    TIER_HEADINGS,
    tier_counts,
)
from rollmark.operators import profiles
from rollmark.operators.reshape import union_with_label
from rollmark.plans.models.mart import coverage_bases
from rollmark.sources.scratch import materialize


def tier_rule_counts(mart: DataFrame) -> DataFrame:
    """Count rows whose coverage is inconsistent with their suppression tier.

    Coverage is measured by grades, which is how tiers are defined, and by enrollment for comparison.
    """
    threshold = PARTIAL_MIN_PCT / 100
    rules = []
    for basis, (reported, expected) in coverage_bases().items():
        ratio = try_divide(reported, expected)
        conditions_by_tier = {
            COMPLETE: ratio == 1,
            PARTIAL: (ratio >= threshold) & (ratio < 1),
            SEVERELY_SUPPRESSED: ratio < threshold,
            NO_DATA: ratio == 0,
        }
        rules += [
            profiles.Implication(
                {"suppression_flag": tier, "basis": basis},
                col("suppression_flag") == tier,
                condition,
            )
            for tier, condition in conditions_by_tier.items()
        ]
    return profiles.count_implication_violations(mart, rules)


def tier_order_conditions() -> dict[str, Column]:
    """Return predicates on tier counts: Complete is the most frequent, and Severely Suppressed < Partial < Complete."""
    counts = {tier: col(column) for tier, column in TIER_HEADINGS.items()}
    return {
        "complete_is_largest": profiles.is_most_frequent(
            counts[COMPLETE], list(counts.values())
        ),
        "tiers_ascend": profiles.is_strictly_increasing(
            [counts[SEVERELY_SUPPRESSED], counts[PARTIAL], counts[COMPLETE]]
        ),
    }


def check_tier_order(mart: DataFrame) -> DataFrame:
    """Return tier counts and the results of `tier_order_conditions`, statewide and per county."""
    county_df = mart.groupBy(extract_county_code("school_code").alias("area_code")).agg(
        *tier_counts(col("suppression_flag"))
    )
    county_df = materialize(county_df)
    state_df = county_df.agg(
        *(sum_or_zero(column).alias(column) for column in TIER_HEADINGS.values())
    )
    areas_df = union_with_label(
        {"county": county_df.filter(col("area_code").isNotNull()), "state": state_df},
        "area_level",
    )
    return areas_df.withColumns(tier_order_conditions())
