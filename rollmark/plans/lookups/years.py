"""Year-over-year comparison queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.codes import extract_district_code
from rollmark.functions.tiers import tier_counts
from rollmark.operators.joins import anti_join
from rollmark.operators.reshape import union_with_label
from rollmark.operators.tallies import reported_mean, rollup
from rollmark.plans.analysis.comparisons import compute_yearly_change
from rollmark.plans.models.layers import RAW_ENROLLMENT, Layers
from rollmark.schools import CELL_KEY
from rollmark.sources.warehouse import Warehouse


def _get_layers_by_year(spark: SparkSession, data_dir: str) -> dict[str, Layers]:
    return {
        "prior": Layers.prior(spark, data_dir),
        "current": Layers.current(spark, data_dir),
    }


def served_grades_of_both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the served grades of the prior and current years, labeled by year."""
    return union_with_label(
        {
            year: layers.served_grades
            for year, layers in _get_layers_by_year(spark, data_dir).items()
        },
        "year",
    )


def replaced_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write last year's enrollment, then overwrite it with this year's, which is released months before the results."""
    warehouse = Warehouse.temporary(spark)
    for layers in _get_layers_by_year(spark, data_dir).values():
        warehouse.replace(RAW_ENROLLMENT, layers.raw_enrollment)
    return warehouse.read(RAW_ENROLLMENT)


def opened_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-year enrollment rows whose school code is absent from the prior year."""
    prior, current = _get_layers_by_year(spark, data_dir).values()
    return anti_join(current.stg_enrollment, prior.stg_enrollment, ["school_code"])


def statewide_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the served grade count and total enrollment for the prior and current years."""
    prior, current = (
        layers.served_grades.agg(
            count("*").alias(f"{year}_classes"),
            sum_or_zero("enrollment").alias(f"{year}_students"),
        )
        for year, layers in _get_layers_by_year(spark, data_dir).items()
    )
    return prior.withColumn("current", current.select(struct("*")).scalar()).select(
        *prior.columns, "current.*"
    )


def district_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prior and current enrollment for each district that has students in both years."""
    district_code = extract_district_code("school_code").alias("district_code")
    prior, current = (
        layers.served_grades.groupBy(district_code).agg(
            F.sum("enrollment").alias(f"{year}_students")
        )
        for year, layers in _get_layers_by_year(spark, data_dir).items()
    )
    return prior.join(current, "district_code")


def grade_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statewide weighted rate by year, subject and grade, or null where no rates are published."""
    cells = union_with_label(
        {
            year: layers.grade_sums()
            for year, layers in _get_layers_by_year(spark, data_dir).items()
        },
        "year",
    )
    group_columns = ["year", "subject", "grade"]
    return rollup(cells, group_columns).select(
        *group_columns, reported_mean().alias("pct_proficient")
    )


def history_of_withheld_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell key that has no current rate, with its prior-year rate and whether it was expected that year."""
    prior, current = _get_layers_by_year(spark, data_dir).values()
    prior_cells = prior.grade_sums().select(
        *CELL_KEY, lit(True).alias("was_expected"), reported_mean().alias("prior_rate")
    )
    withheld_cells = (
        current.grade_sums().filter(col("cells_with_data") == 0).select(*CELL_KEY)
    )
    return withheld_cells.join(prior_cells, list(CELL_KEY), "left").fillna(False)


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate prior-year tiers (null for new schools) against current-year tiers for each subject."""
    changes = compute_yearly_change(
        *(layers.mart for layers in _get_layers_by_year(spark, data_dir).values())
    )
    removed_count = count_if(col("current_flag").isNull()).alias("gone")
    return changes.groupBy("subject", "prior_flag").agg(
        *tier_counts(col("current_flag")), removed_count
    )
