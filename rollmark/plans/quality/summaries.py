"""Single-row model summaries shared by the row count, null and percentage range checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollmark.functions.tiers import NO_DATA
from rollmark.operators import profiles
from rollmark.operators.checks import ROW_COUNT_COLUMN, count_rows
from rollmark.plans.models.layers import CELLS, STG_ASSESSMENTS, Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.models.staging import STAGED_SCORES
from rollmark.schools import SCHOOL

PERCENTAGE_COLUMNS = {
    MART.name: ("pct_proficient",),
    CELLS: ("pct_proficient",),
    STG_ASSESSMENTS: tuple(STAGED_SCORES.values()),
}


def null_rules() -> dict[str, dict[str, tuple[str, Column]]]:
    """Return (column, condition) pairs by model and rule. The column must be null exactly when the condition holds."""
    return {
        MART.name: {
            "mart_rate": ("pct_proficient", col("suppression_flag") == NO_DATA)
        },
        CELLS: {"cell_rate": ("pct_proficient", col("is_suppressed"))},
        STG_ASSESSMENTS: {
            "score_pair": ("pct_advanced", col("pct_proficient_only").isNull()),
            "total_name": ("school_name", col("agency_type") != SCHOOL),
        },
    }


def get_model_with_percentages(layers: Layers, model: str) -> DataFrame:
    """Return the cheapest form of a model that includes its percentage columns."""
    return layers.countable(model, PERCENTAGE_COLUMNS[model])


def summary(layers: Layers, model: str) -> DataFrame:
    """Compute a model's `ROW_COUNT_COLUMN`, `null_rules` and `ranges` in one scan, or reuse a precomputed summary.

    Column pruning skips any aggregates that the caller does not select.
    """
    if model in layers.summaries:
        return layers.summaries[model]
    df = get_model_with_percentages(layers, model)
    return df.agg(
        count_rows(df).alias(ROW_COUNT_COLUMN),
        profiles.count_null_iff_violations(df, null_rules()[model]).alias("null_rules"),
        profiles.range_profile(df, PERCENTAGE_COLUMNS[model]).alias("ranges"),
    )
