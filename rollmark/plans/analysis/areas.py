"""Proficiency rates aggregated to the district, county and state levels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from rollmark.functions.codes import extract_county_code, extract_district_code
from rollmark.functions.labels import explode_rows
from rollmark.functions.numbers import round_half_up
from rollmark.operators.tallies import reported_mean, reported_weight, rollup, tier
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.scope import Scope
from rollmark.schools import DISTRICT


def compute_area_coverage(layers: Layers) -> DataFrame:
    """Compute each area's weighted rate and coverage tier. Cells without a school code count only for the state."""
    area_codes = {
        "district": extract_district_code("school_code"),
        "county": extract_county_code("school_code"),
        "state": None,
    }
    areas = explode_rows(
        {"area_level": level, "area_code": code} for level, code in area_codes.items()
    )
    school_areas_df = (
        layers.school_sums()
        .select("*", areas)
        .filter(col("area_code").isNotNull() | (col("area_level") == "state"))
    )
    keys = ["area_level", "area_code", "subject"]
    return rollup(school_areas_df, keys).select(
        *keys,
        "cells_with_data",
        col("cells").alias("cells_in_universe"),
        reported_mean().alias("pct_proficient"),
        reported_weight().alias("enrollment_with_data"),
        col("weight").alias("enrollment_in_universe"),
        tier().alias("suppression_flag"),
    )


def compute_district_bounds(layers: Layers) -> DataFrame:
    """Bound each district's rate by assuming none, or all, of the students without a credible result are proficient."""
    schools_df = layers.school_sums(credible_only=True).filter(
        col("school_code").isNotNull()
    )
    districts_df = rollup(
        schools_df,
        [extract_district_code("school_code").alias("district_code"), "subject"],
    )
    unknown_enrollment = col("weight") - col("weight_with_data")
    known_sum = col("weighted_sum")
    return districts_df.select(
        "district_code",
        "subject",
        col("weight").alias("enrollment_total"),
        unknown_enrollment.alias("enrollment_unknown"),
        (known_sum / col("weight")).alias("lower_pp"),
        reported_mean().alias("observed_pp"),
        ((known_sum + 100.0 * unknown_enrollment) / col("weight")).alias("upper_pp"),
    )


def compare_published_to_rebuilt(layers: Layers) -> DataFrame:
    """Reconcile published district totals, which include suppressed students, with rates rebuilt from school cells."""
    keys = ["district_code", "subject", "grade"]
    totals_df = (
        Scope(agency_type=DISTRICT)
        .results(layers.stg_assessments)
        .dropna(subset=["school_code", "pct_proficient"])
    )
    published_df = totals_df.groupBy(
        col("school_code").alias("district_code"), "subject", "grade"
    ).agg(
        count("*").alias("n_published"), avg("pct_proficient").alias("published_rate")
    )
    reported_df = (
        layers.grade_sums()
        .filter(col("cells_with_data") > 0)
        .withColumn("district_code", extract_district_code("school_code"))
    )
    rebuilt_df = rollup(reported_df, keys).select(
        *keys,
        col("cells_with_data").alias("n_cells"),
        reported_mean().alias("rebuilt_rate"),
    )
    joined_df = published_df.join(rebuilt_df, keys, "full").fillna(
        0, ["n_published", "n_cells"]
    )
    difference = round_half_up(col("rebuilt_rate") - col("published_rate"), 2).alias(
        "difference_pp"
    )
    return joined_df.select(
        *keys, "n_published", "n_cells", "published_rate", "rebuilt_rate", difference
    )
