"""Results excluded from the mart, with their exclusion reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    lit,
    when,
)

from rollmark.functions.labels import first_match
from rollmark.operators.joins import join_lookup
from rollmark.operators.summaries import compute_category_shares
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.scope import MART_SCOPE, proficiency_rate
from rollmark.plans.models.staging import GRADE_COLUMNS
from rollmark.schools import CELL_KEY


def build_exclusion_funnel(layers: Layers) -> DataFrame:
    """Count each raw result once, under the first rule that excludes it from the mart or otherwise as 'used'."""
    out_of_scope_reason = first_match(
        (~rule.eqNullSafe(True), f"other_{name}")
        for name, rule in MART_SCOPE.rules().items()
    )
    # Null the join keys of out-of-scope rows so they aggregate to a few counts before the shuffle and the join.
    join_keys = ["school_code", "grade"]
    grouped = layers.stg_assessments.withColumn(
        "out_of_scope", out_of_scope_reason
    ).groupBy(
        "out_of_scope",
        *(
            when(col("out_of_scope").isNull(), col(column)).alias(column)
            for column in join_keys
        ),
        proficiency_rate().isNull().alias("is_blank"),
    )
    expected_df = layers.served_grades.select(
        *join_keys, lit(True).alias("is_expected")
    ).distinct()
    in_scope_outcome = first_match(
        [
            (col("is_expected").isNull(), "not_expected"),
            (col("is_blank"), "missing_score"),
        ],
        "used",
    )
    outcomes_df = (
        grouped.count()
        .join(expected_df, join_keys, "left")
        .withColumn("outcome", coalesce("out_of_scope", in_scope_outcome))
    )
    return (
        compute_category_shares(outcomes_df, "outcome", weight="count")
        .drop("n")
        .withColumnsRenamed({"weight": "n_rows", "pct": "pct_of_rows"})
    )


def find_unexpected_results(layers: Layers) -> DataFrame:
    """Find in-scope results that the mart silently drops because they have no matching enrollment."""
    served_grades = array_compact(
        array(
            *(when(F.max(column) > 0, grade) for column, grade in GRADE_COLUMNS.items())
        )
    )
    schools_df = layers.stg_enrollment.groupBy("school_code").agg(
        served_grades.alias("served")
    )
    reason = first_match(
        [
            (col("school_code").isNull(), "null_code"),
            (col("served").isNull(), "unknown_school"),
            (~array_contains("served", col("grade")), "unserved_grade"),
        ]
    )
    classified_df = join_lookup(layers.results, schools_df, ["school_code"]).select(
        *CELL_KEY, "pct_proficient", reason.alias("reason")
    )
    return classified_df.filter(col("reason").isNotNull())
