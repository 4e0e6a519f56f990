"""Distribution of schools and students across suppression tiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from rollmark.functions.labels import bucketize, custom_sort_key
from rollmark.functions.numbers import percent
from rollmark.functions.tiers import TIERS, tier_counts
from rollmark.operators.summaries import compute_category_shares
from rollmark.plans.models.mart import is_complete
from rollmark.schools import ELA, SIZE_BOUNDS, SIZE_LABELS


def schools_per_tier(mart: DataFrame) -> DataFrame:
    """Count schools by tier and subject, with each tier's share of the subject total."""
    shares_df = compute_category_shares(mart, "suppression_flag", ["subject"]).drop(
        "weight"
    )
    renamed_df = shares_df.withColumnsRenamed(
        {"n": "n_schools", "pct": "pct_of_subject"}
    )
    return renamed_df.orderBy("subject", "suppression_flag")


def rows_per_tier(mart: DataFrame) -> DataFrame:
    """Count mart rows by tier across both subjects, ordered from best to worst coverage."""
    shares_df = (
        compute_category_shares(mart, "suppression_flag")
        .drop("weight")
        .withColumnsRenamed({"n": "n_rows", "pct": "pct_of_total"})
    )
    return shares_df.orderBy(custom_sort_key(col("suppression_flag"), TIERS))


def students_per_tier(mart: DataFrame) -> DataFrame:
    """Compute each tier's share of enrollment in grades 3 to 8, per subject."""
    renames = {
        "n": "n_schools",
        "weight": "total_enrollment",
        "pct": "pct_of_state_enrollment",
    }
    shares_df = compute_category_shares(
        mart, "suppression_flag", ["subject"], "enrollment_in_universe"
    )
    return shares_df.withColumnsRenamed(renames).orderBy("subject", "suppression_flag")


def tiers_per_size(mart: DataFrame, subject: str = ELA) -> DataFrame:
    """Count schools in each tier by size bucket. Filtering to one subject counts each school once."""
    size_bucket = bucketize(
        col("enrollment_in_universe"), SIZE_BOUNDS, SIZE_LABELS
    ).alias("size_bucket")
    by_size = mart.filter(col("subject") == subject).groupBy(size_bucket)
    return by_size.agg(
        count("*").alias("n_schools"),
        *tier_counts(col("suppression_flag")),
        percent(count_if(~is_complete()), count("*")).alias("pct_not_complete"),
    ).orderBy("size_bucket")
