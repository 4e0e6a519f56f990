"""Audits of the school code that joins enrollment to results. A broken join key would look like suppression."""

from pyspark.sql import DataFrame

from rollmark.operators import profiles, reconcile
from rollmark.operators.reshape import union_with_label
from rollmark.plans.models.layers import Layers

MIN_MATCH_PCT = 95


def school_match_rate(
    enrollment_df: DataFrame,
    school_results_df: DataFrame,
    least_pct: float = MIN_MATCH_PCT,
) -> DataFrame:
    """Compute the percentage of enrollment schools with at least one result."""
    match_rate_df = reconcile.check_match_rate(
        enrollment_df, school_results_df, "school_code", least_pct
    )
    return match_rate_df.withColumnRenamed("n_keys", "enrollment_schools")


def code_lengths(layers: Layers) -> DataFrame:
    """Profile school code lengths on each side of the join."""
    sides = {
        "enrollment": layers.stg_enrollment,
        "assessments (school-level only)": layers.result_codes,
    }
    return union_with_label(
        {
            side: profiles.length_profile(df, "school_code")
            for side, df in sides.items()
        },
        "side",
    )


def schools_without_results(layers: Layers) -> DataFrame:
    """Find enrollment rows with no result. Those with no grade in the universe, such as high schools, are harmless."""
    unmatched_df = reconcile.find_orphan_keys(
        layers.stg_enrollment, layers.result_codes, "school_code", layers.served_grades
    )
    return unmatched_df.withColumnRenamed("n_details", "grades_3_to_8_in_universe")
