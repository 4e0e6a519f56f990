"""Audits for dropped rows, fan-out and out-of-range values between the raw tables and the mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from rollmark.operators import profiles, reconcile
from rollmark.operators.reshape import union_with_label, unpivot
from rollmark.plans.models.layers import (
    CELLS,
    LAYER_NAMES,
    SERVED_GRADES,
    STG_ENROLLMENT,
    Layers,
)
from rollmark.plans.models.staging import GRADE_COLUMNS, site_number
from rollmark.plans.quality.summaries import PERCENTAGE_COLUMNS, summary
from rollmark.schools import SUBJECTS


def rows_per_layer(layers: Layers) -> DataFrame:
    """Count the rows in each of the seven layers."""
    return reconcile.count_layer_rows(
        {name: layers.countable(name) for name in LAYER_NAMES}
    )


def step_factors(layers: Layers) -> DataFrame:
    """Check that staging preserves the row count and each served grade yields exactly one cell per subject."""
    checks = {
        "staging": reconcile.check_cardinality(
            layers.raw_assessments, layers.stg_assessments, 1
        ),
        "subject_expansion": reconcile.check_cardinality(
            layers.served_grades, layers.countable(CELLS), len(SUBJECTS)
        ),
    }
    return union_with_label(checks, "step_name")


def total_lines(layers: Layers) -> DataFrame:
    """Check that staging drops exactly the enrollment rows with a null site number."""
    counts_df = reconcile.check_dropped_rows(
        layers.raw_enrollment, layers.stg_enrollment, site_number().isNull()
    )
    return counts_df.withColumnsRenamed(
        {"before_n": "raw_n", "dropped_n": "raw_null_school_code", "after_n": "stg_n"}
    )


def usable_weights(layers: Layers) -> DataFrame:
    """Count entries with and without positive enrollment, before and after the universe is built."""
    model_dfs = {
        STG_ENROLLMENT: unpivot(
            layers.stg_enrollment, [], GRADE_COLUMNS, "grade", "enrollment"
        ),
        SERVED_GRADES: layers.served_grades,
    }
    counts = {
        model: profiles.predicate_profile(df, col("enrollment") > 0)
        for model, df in model_dfs.items()
    }
    return union_with_label(counts, "model").withColumnRenamed(
        "good_rows", "positive_enrollment"
    )


def coverage_extremes(mart: DataFrame) -> DataFrame:
    """Return the minimum and maximum coverage for each tier."""
    profile_df = profiles.ratio_profile(
        mart, ["suppression_flag"], "grades_with_data", "grades_in_universe"
    )
    return profile_df.orderBy("suppression_flag")


def percentage_extremes(layers: Layers) -> DataFrame:
    """Return each percentage column's minimum, maximum and count of rows outside 0 to 100."""
    return union_with_label(
        {
            model: summary(layers, model).select(inline("ranges"))
            for model in PERCENTAGE_COLUMNS
        },
        "model",
    )
