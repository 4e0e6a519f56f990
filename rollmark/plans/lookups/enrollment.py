"""Enrollment queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, when

from rollmark.functions.codes import (
    extract_county_code,
    extract_district_code,
    zero_pad,
)
from rollmark.functions.numbers import whole_number
from rollmark.operators.coverage import universe
from rollmark.operators.ranking import get_top_k_rows
from rollmark.operators.reshape import union_with_label, unpivot
from rollmark.operators.summaries import summarize_distribution, compute_category_shares
from rollmark.plans.models.layers import SERVED_GRADES, Layers
from rollmark.plans.models.staging import site_number
from rollmark.plans.reports.rates import QUANTILE_LEVELS
from rollmark.schools import MIN_PUBLISHED_GROUP_SIZE, SUBGROUPS
from rollmark.sources.scratch import materialize
from rollmark.sources.tables import HEAD_COUNTS, RAW_ENROLLMENT, read_table

SCHOOL_STAGES_SQL = """
    VALUES ('03', 'elementary'), ('04', 'elementary'), ('05', 'elementary'),
           ('06', 'middle'), ('07', 'middle'), ('08', 'middle') AS stages(grade, stage)
"""


def loaded_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw enrollment table, including total rows and high school grades."""
    return read_table(spark, data_dir, RAW_ENROLLMENT)


def head_counts_of_all_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot raw enrollment to one row per source row and grade (3 to 12), keeping null counts."""
    enrollment = read_table(spark, data_dir, RAW_ENROLLMENT).withColumn(
        "site", site_number()
    )
    unpivoted = unpivot(
        enrollment,
        ["district_code", "site"],
        {column: column[-2:] for column in HEAD_COUNTS},
        "grade",
        "students",
    )
    return unpivoted.withColumn("students", whole_number(col("students")))


def site_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw site code with its parsed integer as a string and whether parsing rounded the value."""
    sites = (
        read_table(spark, data_dir, RAW_ENROLLMENT)
        .filter(site_number().isNotNull())
        .groupBy("site_code")
    )
    return sites.agg(count("*").alias("n_rows")).withColumns(
        {
            "site_text": site_number().cast("string"),
            "was_rounded": site_number() != col("site_code"),
        }
    )


def padded_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct site numbers per zero-padded site code. More than one indicates a truncation collision."""
    numbers = (
        read_table(spark, data_dir, RAW_ENROLLMENT)
        .select(site_number().alias("number"))
        .dropna()
        .distinct()
    )
    sites = numbers.groupBy(zero_pad(col("number")).alias("site"))
    return sites.agg(
        count("*").alias("n_numbers"),
        F.min("number").alias("least"),
        F.max("number").alias("greatest"),
    )


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, minimum, maximum and mean school enrollment for each grade."""
    return (
        Layers.current(spark, data_dir)
        .served_grades.groupBy("grade")
        .agg(
            F.sum("enrollment").alias("students"),
            F.min("enrollment").alias("smallest"),
            F.max("enrollment").alias("largest"),
            avg("enrollment").alias("mean"),
        )
    )


def class_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of school enrollment for each grade."""
    summary = summarize_distribution(
        Layers.current(spark, data_dir).served_grades,
        ["grade"],
        "enrollment",
        QUANTILE_LEVELS,
        places=2,
    )
    return summary.select("grade", "n", *QUANTILE_LEVELS)


def small_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's served grades below the publication threshold and sum their enrollment (null if none)."""
    is_small = col("enrollment") < MIN_PUBLISHED_GROUP_SIZE
    return (
        Layers.current(spark, data_dir)
        .served_grades.groupBy(extract_county_code("school_code").alias("county_code"))
        .agg(
            count("*").alias("n_classes"),
            count_if(is_small).alias("n_small"),
            F.sum(when(is_small, col("enrollment"))).alias("students_in_small"),
        )
    )


def above_average_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served grades whose enrollment exceeds the statewide mean, with the difference."""
    served_grades = Layers.current(spark, data_dir).served_grades
    diff_from_mean = col("enrollment") - served_grades.agg(avg("enrollment")).scalar()
    return served_grades.withColumn("surplus", diff_from_mean).filter(
        col("surplus") > 0
    )


def grade_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's share of total enrollment in grades 3 to 8."""
    shares = compute_category_shares(
        Layers.current(spark, data_dir).served_grades, "grade", weight="enrollment"
    )
    return shares.withColumnsRenamed({"n": "n_classes", "weight": "students"})


def county_grade_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's share of enrollment within each county."""
    served_grades = Layers.current(spark, data_dir).served_grades.withColumn(
        "county_code", extract_county_code("school_code")
    )
    return compute_category_shares(
        served_grades, "grade", ["county_code"], "enrollment"
    ).withColumnsRenamed({"n": "n_classes", "weight": "students"})


def students_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elementary and middle school enrollment for each district."""
    served_grades = Layers.current(spark, data_dir).served_grades.join(
        broadcast(spark.sql(SCHOOL_STAGES_SQL)), "grade"
    )
    return served_grades.groupBy(
        extract_district_code("school_code").alias("district_code"), "stage"
    ).agg(F.sum("enrollment").alias("students"))


def grade_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools per grade span by querying the served grades view with Spark SQL."""
    Layers.current(spark, data_dir).expose(SERVED_GRADES)
    return spark.sql(f"""
        SELECT first_grade, last_grade, count(*) AS n_schools
        FROM (SELECT min(grade) AS first_grade, max(grade) AS last_grade FROM {SERVED_GRADES} GROUP BY school_code)
        GROUP BY first_grade, last_grade
        """)


def largest_and_smallest_districts(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` largest and `k` smallest districts by enrollment, breaking ties by lowest district code."""
    served_grades = Layers.current(spark, data_dir).served_grades.dropna()
    district_code = col("district_code")
    students = col("students")
    districts = served_grades.groupBy(
        extract_district_code("school_code").alias("district_code")
    ).agg(F.sum("enrollment").alias("students"))
    districts = materialize(districts)
    sort_orders = {
        "largest": [-students, district_code],
        "smallest": [students, district_code],
    }
    return union_with_label(
        {
            label: get_top_k_rows(districts, order, k, "place")
            for label, order in sort_orders.items()
        },
        "extreme",
    )


def expected_subgroup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of served grade and subgroup, i.e. the subgroup results expected for one subject."""
    return universe(
        Layers.current(spark, data_dir).served_grades, {"subgroup": SUBGROUPS}
    )
