"""Queries on the published assessment results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    try_divide,
    when,
)

from rollmark.functions.codes import extract_district_code
from rollmark.functions.labels import recode
from rollmark.functions.numbers import finite
from rollmark.operators.joins import join_lookup
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.scope import MART_SCOPE, proficiency_rate
from rollmark.schools import ALL_STUDENTS, CELL_KEY, DISTRICT, STATE, SUBJECT_NAMES
from rollmark.sources.tables import ASSESSMENT_REVISIONS, RAW_ASSESSMENTS, read_table

PERFORMANCE_LEVELS = ("below_basic", "basic", "proficient", "advanced")
# The sum of four percentages, each rounded to one decimal place, may differ from 100 by this much.
ROUNDING_TOLERANCE = 0.25


def results_per_agency_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results by agency type, separating school-level rows from aggregate totals."""
    return (
        Layers.current(spark, data_dir)
        .stg_assessments.groupBy("agency_type")
        .agg(count("*").alias("n_rows"))
    )


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct published combinations of agency type, subject, grade and subgroup."""
    staged = Layers.current(spark, data_dir).stg_assessments
    return staged.select("agency_type", "subject_raw", "grade", "subgroup").distinct()


def subject_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw subject label with its row count and normalized subject, if any."""
    label_counts = (
        Layers.current(spark, data_dir)
        .stg_assessments.groupBy("subject_raw")
        .agg(count("*").alias("n_rows"))
    )
    return label_counts.withColumn("subject", recode(col("subject_raw"), SUBJECT_NAMES))


def publishers_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of schools, their districts and schools with a usable score per subject label."""
    school_code = col("school_code")
    return (
        Layers.current(spark, data_dir)
        .school_results.groupBy("subject_raw")
        .agg(
            count_distinct(school_code).alias("n_schools"),
            count_distinct(extract_district_code(school_code)).alias("n_districts"),
            count_distinct(when(proficiency_rate().isNotNull(), school_code)).alias(
                "n_scored_schools"
            ),
        )
    )


def district_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per district code, taking the minimum so the result is deterministic."""
    district_totals = Layers.current(spark, data_dir).stg_assessments.filter(
        col("agency_type") == DISTRICT
    )
    return district_totals.groupBy(col("school_code").alias("district_code")).agg(
        F.min("district_name").alias("district_name")
    )


def statewide_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published state totals with all four performance levels. The models use only two of them."""
    state_totals = read_table(spark, data_dir, RAW_ASSESSMENTS).filter(
        col("education_agency_type") == STATE
    )
    column_mapping = {
        "indicator_subtype": "subject_raw",
        "grade_level": "grade",
        "report_subgroup": "subgroup",
    }
    column_mapping |= {level: f"pct_{level}" for level in PERFORMANCE_LEVELS}
    return state_totals.select(*column_mapping).withColumnsRenamed(column_mapping)


def science_and_history_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school-level all-students rates for Science and History, which the mart excludes."""
    condition = col("subject_raw").isin("Science", "History") & (
        col("subgroup") == ALL_STUDENTS
    )
    results = Layers.current(spark, data_dir).school_results.filter(condition)
    return results.select(
        "school_code",
        "subject_raw",
        "grade",
        proficiency_rate().alias("pct_proficient"),
    )


def half_scored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results missing exactly one of the two rate components, a sign of corruption, not privacy suppression."""
    staged = Layers.current(spark, data_dir).stg_assessments
    return staged.filter(
        col("pct_advanced").isNull() == col("pct_proficient_only").isNotNull()
    )


def unbalanced_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose four performance levels do not sum to 100, with the rate normalized to a total of 100."""
    level_sum = finite(sum(map(col, PERFORMANCE_LEVELS)))
    scaled_rate = try_divide(100 * (col("proficient") + col("advanced")), level_sum)
    unbalanced = read_table(spark, data_dir, RAW_ASSESSMENTS).filter(
        F.abs(level_sum - 100) > ROUNDING_TOLERANCE
    )
    key_columns = ["full_code", "indicator_subtype", "grade_level", "report_subgroup"]
    return unbalanced.select(
        *key_columns, level_sum.alias("level_sum"), scaled_rate.alias("scaled_rate")
    )


def advanced_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of proficient students who are advanced per in-scope result, or null if none are proficient."""
    share = col("pct_advanced") / nullif(col("pct_proficient"), lit(0.0))
    return MART_SCOPE.results(Layers.current(spark, data_dir).stg_assessments).select(
        *CELL_KEY, share.alias("advanced_share")
    )


def results_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count school-level results for each school in the enrollment table, including schools with none."""
    layers = Layers.current(spark, data_dir)
    counts = layers.school_results.groupBy("school_code").agg(
        count("*").alias("n_results")
    )
    return (
        layers.stg_enrollment.select("school_code")
        .distinct()
        .join(counts, "school_code", "left")
        .fillna(0)
    )


def revisions_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions received for each enrollment row's school code, including codes with none."""
    feed = read_table(spark, data_dir, ASSESSMENT_REVISIONS)
    counts = feed.groupBy(col("full_code").alias("school_code")).agg(
        count("*").alias("n_revisions")
    )
    school_codes = Layers.current(spark, data_dir).stg_enrollment.select("school_code")
    return join_lookup(school_codes, counts, ["school_code"]).fillna(0)


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results by school name length, to help choose the column width for exports."""
    named_results = Layers.current(spark, data_dir).stg_assessments.filter(
        col("school_name").isNotNull()
    )
    return named_results.groupBy(
        length("school_name").cast("long").alias("name_length")
    ).agg(count("*").alias("n_rows"))
