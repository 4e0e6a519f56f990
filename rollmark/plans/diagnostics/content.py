"""Value profiling and year-over-year drift detection for the result columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from rollmark.functions.aggregates import safe_corr, sum_or_zero
from rollmark.functions.labels import all_of, first_match
from rollmark.functions.numbers import round_half_up
from rollmark.operators.reshape import union_all
from rollmark.plans.models.scope import proficiency_rate
from rollmark.plans.models.staging import STAGED_SCORES
from rollmark.schools import ALL_STUDENTS

LABEL_COLUMNS = ("agency_type", "subject_raw", "grade")
# Scores are published to one decimal place, so values within this tolerance are treated as equal.
SCORE_TOLERANCE = 1e-6


def compare_indicator_to_rate(staged_df: DataFrame) -> DataFrame:
    """Compare the publisher's indicator value with percent proficient. They are easily confused but rarely equal."""
    rate = proficiency_rate()
    indicator = col("indicator_value_raw")
    in_range_df = staged_df.filter(
        all_of(col(score).between(0, 100) for score in STAGED_SCORES.values())
    )
    return in_range_df.groupBy("subject_raw", "grade").agg(
        count("*").alias("n"),
        count_if(F.abs(rate - indicator) < SCORE_TOLERANCE).alias("n_equal"),
        avg(rate).alias("mean_rate"),
        avg(indicator).alias("mean_indicator"),
        round_half_up(safe_corr(rate, indicator, SCORE_TOLERANCE), 4).alias(
            "correlation"
        ),
    )


def detect_label_drift(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count rows and null scores per label and year in staged all-students results; flag added and removed labels."""

    def count_by_labels(staged_df: DataFrame, year: str) -> DataFrame:
        grouped = staged_df.filter(col("subgroup") == ALL_STUDENTS).groupBy(
            *LABEL_COLUMNS
        )
        return grouped.agg(
            count("*").alias(f"{year}_n"),
            count_if(proficiency_rate().isNull()).alias(f"{year}_missing"),
        )

    measures = ["prior_n", "current_n", "prior_missing", "current_missing"]
    yearly_counts_df = union_all(
        [count_by_labels(prior_df, "prior"), count_by_labels(current_df, "current")]
    )
    by_label = yearly_counts_df.unpivot(
        measures, list(LABEL_COLUMNS), "column_name", "category"
    ).groupBy("column_name", "category")
    status = first_match(
        [(col("prior_n") == 0, "new"), (col("current_n") == 0, "gone")], "kept"
    )
    counts_df = by_label.agg(
        *(sum_or_zero(measure).alias(measure) for measure in measures)
    )
    return counts_df.select(
        "column_name", "category", status.alias("status"), *measures
    )
