"""Approximate profiling of a new data drop. Each estimate takes one scan and shuffles only fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from rollmark.functions.codes import extract_county_code, extract_district_code
from rollmark.operators.reshape import union_with_label
from rollmark.plans.models.scope import proficiency_rate
from rollmark.plans.reports.rates import QUANTILE_LEVELS

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A theta sketch keeps 2 ** 14 hashes: it is exact up to that many values, and has a standard error of 0.8% beyond.
HLL_LG_CONFIG_K = 14


def _hll_sketch(column: Column, condition: Column | None = None) -> Column:
    """Build a theta sketch of a string column. Values are hashed first because the sketch ignores empty strings."""
    hashed = xxhash64(column)
    return theta_sketch_agg(
        hashed if condition is None else when(condition, hashed), HLL_LG_CONFIG_K
    )


def estimate_rate_quantiles(school_results_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the published rates per subject, grade and subgroup."""
    group_columns = ["subject_raw", "grade", "subgroup"]
    rate = proficiency_rate()
    grouped = school_results_df.filter(rate.isNotNull()).groupBy(*group_columns)
    quantiles_df = grouped.agg(
        count("*").alias("n"),
        percentile_approx(
            rate, list(QUANTILE_LEVELS.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return quantiles_df.select(
        *group_columns,
        "n",
        *(
            col("quantiles")[index].alias(name)
            for index, name in enumerate(QUANTILE_LEVELS)
        )
    )


def estimate_distinct_schools(school_results_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct schools and districts with a non-null rate, per subject and subgroup."""
    code = col("school_code")
    grouped = school_results_df.filter(
        code.isNotNull() & proficiency_rate().isNotNull()
    ).groupBy("subject_raw", "subgroup")
    return grouped.agg(
        count("*").alias("n_rows"),
        theta_sketch_estimate(_hll_sketch(code)).alias("approx_schools"),
        theta_sketch_estimate(_hll_sketch(extract_district_code(code))).alias(
            "approx_districts"
        ),
    )


def estimate_code_overlap(
    enrollment_df: DataFrame, school_results_df: DataFrame
) -> DataFrame:
    """Estimate distinct school codes in enrollment, in the results and in both, for each county with enrollment."""
    code = col("school_code")
    sides = {
        "enrolled": enrollment_df.select(code),
        "published": school_results_df.select(code),
    }
    by_county = (
        union_with_label(sides, "side")
        .dropna()
        .groupBy(extract_county_code(code).alias("county_code"))
    )
    sketches_df = by_county.agg(
        *(_hll_sketch(code, col("side") == side).alias(side) for side in sides)
    )
    estimates_df = sketches_df.select(
        "county_code",
        theta_sketch_estimate("enrolled").alias("enrollment_schools"),
        theta_sketch_estimate("published").alias("result_schools"),
        theta_sketch_estimate(theta_intersection(*sides)).alias("matched"),
    ).filter(col("enrollment_schools") > 0)
    matched = least("matched", "enrollment_schools", "result_schools")
    return estimates_df.withColumns(
        {"matched": matched, "match_pct": 100.0 * matched / col("enrollment_schools")}
    )
