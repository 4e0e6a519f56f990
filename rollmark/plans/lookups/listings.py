"""School listings derived from the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    desc,
    lit,
    when,
)

from rollmark.functions.labels import bucketize, custom_sort_key
from rollmark.functions.numbers import round_half_up
from rollmark.functions.tiers import TIERS
from rollmark.operators.coverage import universe
from rollmark.operators.joins import join_lookup
from rollmark.operators.ranking import get_top_k_rows
from rollmark.plans.audit.keys import schools_without_results
from rollmark.plans.models.build import with_stored_mart
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import coverage_bases, is_complete
from rollmark.schools import (
    CELL_KEY,
    ELA,
    MART_KEY,
    MATH,
    SIZE_BOUNDS,
    SIZE_LABELS,
    SUBJECTS,
)

# Schools with at least this many students rarely have a grade small enough to be suppressed.
LARGE_SCHOOL_THRESHOLD = 300


def _classes(layers: Layers) -> DataFrame:
    """Deduplicate served grades by school and grade, keeping the highest enrollment as `students`.

    Rows with a null school code represent different schools, so their enrollment is summed instead.
    """
    students = when(col("school_code").isNull(), F.sum("enrollment")).otherwise(
        F.max("enrollment")
    )
    return layers.served_grades.groupBy("school_code", "grade").agg(
        students.alias("students")
    )


def coverage_ratios_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart with coverage ratios so users can apply their own thresholds."""
    ratios = {
        f"{basis}_coverage": reported / expected
        for basis, (reported, expected) in coverage_bases().items()
    }
    return Layers.current(spark, data_dir).mart.withColumns(ratios)


def withheld_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students in grades with no rate, per school and subject. All students count in a No Data school."""
    layers = Layers.current(spark, data_dir)
    rate_counts = layers.results.groupBy(*CELL_KEY).agg(
        count("pct_proficient").alias("n_rates")
    )
    cells = universe(_classes(layers), {"subject": SUBJECTS}).join(
        rate_counts, list(CELL_KEY), "left"
    )
    withheld_count = when(col("n_rates") > 0, 0).otherwise(col("students"))
    return cells.groupBy(*MART_KEY).agg(
        F.sum(withheld_count).alias("students_withheld")
    )


def rates_for_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round school rates according to coverage: one decimal place if Complete, otherwise whole percentage points."""
    rate = col("pct_proficient")
    rounded_rate = (
        when(is_complete(), round_half_up(rate, 1))
        .otherwise(round_half_up(rate, 0))
        .alias("pct_proficient")
    )
    return Layers.current(spark, data_dir).mart.select(
        *MART_KEY, "suppression_flag", rounded_rate
    )


def school_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart captions that distinguish schools with the same name. The caption is null if a name is missing."""
    caption = concat(
        "school_name", lit(" ("), "district_name", lit(", "), "school_code", lit(")")
    )
    return Layers.current(spark, data_dir).mart.select(
        *MART_KEY, caption.alias("caption")
    )


def school_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's student count in grades 3 to 8 and its size bucket, using only enrollment data."""
    schools = (
        _classes(Layers.current(spark, data_dir))
        .groupBy("school_code")
        .agg(F.sum("students").alias("students"))
    )
    return schools.withColumn(
        "size_bucket", bucketize(col("students"), SIZE_BOUNDS, SIZE_LABELS)
    )


def surprising_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large schools that are not Complete or have a rate <= 0 or >= 100. Both suggest data quality issues."""
    rate = col("pct_proficient")
    is_anomalous = ~is_complete() | (rate <= 0) | (rate >= 100)
    return Layers.current(spark, data_dir).mart.filter(
        (col("enrollment_in_universe") >= LARGE_SCHOOL_THRESHOLD) & is_anomalous
    )


def subject_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference between ELA and Math rates for schools that are Complete in both subjects."""
    ela_rate, math_rate = (
        F.max(when(col("subject") == subject, col("pct_proficient")))
        for subject in (ELA, MATH)
    )
    schools = (
        Layers.current(spark, data_dir)
        .mart.filter(is_complete())
        .groupBy("school_code")
    )
    return schools.agg(F.abs(ela_rate - math_rate).alias("distance_pp")).dropna()


def district_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart sorted by district name and school name, with nulls last."""
    return Layers.current(spark, data_dir).mart.orderBy(
        *map(asc_nulls_last, ["district_name", "school_name", *MART_KEY])
    )


def follow_up_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete mart rows to raise with the publisher, sorted by worst tier, then most students withheld."""
    incomplete = (
        Layers.current(spark, data_dir)
        .mart.filter(~is_complete())
        .select(*MART_KEY, "suppression_flag")
    )
    follow_ups = join_lookup(
        incomplete, withheld_students(spark, data_dir), MART_KEY, nulls_match=True
    )
    return follow_ups.orderBy(
        custom_sort_key(col("suppression_flag"), TIERS[::-1]),
        desc("students_withheld"),
        *MART_KEY,
    )


def typically_sized_schools(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` Complete ELA schools closest to that group's mean enrollment, breaking ties by lowest code."""
    schools = with_stored_mart(Layers.current(spark, data_dir)).mart.filter(
        is_complete() & (col("subject") == ELA)
    )
    enrollment = col("enrollment_in_universe")
    deviations = schools.select(
        "school_code",
        "school_name",
        enrollment,
        F.abs(enrollment - schools.agg(avg(enrollment)).scalar()).alias("gap"),
    )
    return get_top_k_rows(deviations, [col("gap"), col("school_code")], k, "place")


def unmatched_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return a deterministic preview of up to `n` schools that have enrollment records but no results."""
    return (
        schools_without_results(Layers.current(spark, data_dir))
        .orderBy(asc_nulls_last("school_code"))
        .limit(n)
    )
