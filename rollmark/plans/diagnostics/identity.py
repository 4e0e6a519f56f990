"""School identifier diagnostics: site code collisions, malformed composite keys and conflicting names."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    struct,
    substr,
    translate,
    trim,
    when,
)

from rollmark.functions.codes import extract_site_code
from rollmark.functions.labels import explode_rows
from rollmark.operators.joins import join_lookup, count_rows_per_side
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import NAME_COLUMNS
from rollmark.sources.scratch import materialize


def count_rows_per_code(layers: Layers) -> DataFrame:
    """Return the `enrollment_rows` and `result_rows` counts for each school code."""
    return count_rows_per_side(
        {
            "enrollment_rows": layers.stg_enrollment,
            "result_rows": layers.school_results,
        },
        ["school_code"],
    )


def count_site_collisions(layers: Layers) -> DataFrame:
    """Compare join cardinality on the site code alone and on the full code, without materializing the joined rows."""
    enrollment_rows = col("enrollment_rows")
    result_rows = col("result_rows")
    by_site = count_rows_per_code(layers).groupBy(
        extract_site_code("school_code").alias("site")
    )
    return by_site.agg(
        count_if(enrollment_rows > 0).alias("n_schools"),
        F.sum(enrollment_rows).alias("enrollment_rows"),
        F.sum(result_rows).alias("result_rows"),
        (F.sum(enrollment_rows) * F.sum(result_rows)).alias("pairs_by_site"),
        F.sum(enrollment_rows * result_rows).alias("pairs_by_full_key"),
    ).filter(col("n_schools") > 0)


def normalize_code(code: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)


def find_repair_candidates(layers: Layers) -> DataFrame:
    """Pair unmatched enrollment and result codes that differ by case, surrounding spaces or a missing first character.

    Each result code is exploded into the variants a malformed code would normalize to, so the search is an equi-join.
    """
    code = col("school_code")
    unmatched_df = materialize(
        count_rows_per_code(layers).filter(least("enrollment_rows", "result_rows") == 0)
    )
    enrollment_codes_df = unmatched_df.filter(col("result_rows") == 0).select(
        code.alias("enrollment_code"), normalize_code(code).alias("form")
    )

    normalized = normalize_code(code)
    variants = {
        "case_or_space": normalized,
        "lost_first_character": when(normalized != "", substr(normalized, lit(2))),
    }
    candidates_df = unmatched_df.filter(col("enrollment_rows") == 0).select(
        code.alias("result_code"),
        explode_rows(
            {"repair": repair, "form": variant} for repair, variant in variants.items()
        ),
    )
    counts_df = candidates_df.groupBy("form").agg(count("*").alias("n_candidates"))
    pairs_df = join_lookup(enrollment_codes_df, counts_df, ["form"], "inner").join(
        candidates_df, "form"
    )
    return pairs_df.select("enrollment_code", "result_code", "repair", "n_candidates")


def find_conflicting_names(school_results_df: DataFrame) -> DataFrame:
    """Find schools with multiple school or district names and report the most frequent (first by name on ties)."""
    non_null_df = school_results_df.filter(col("school_code").isNotNull())
    names_df = non_null_df.unpivot(
        "school_code", list(NAME_COLUMNS), "column_name", "name"
    ).dropna()
    counts_df = names_df.groupBy("school_code", "column_name", "name").count()
    schools_df = counts_df.groupBy("school_code", "column_name").agg(
        count("*").alias("n_names"),
        min_by("name", struct(-col("count"), "name")).alias("usual_name"),
        F.max("count").alias("usual_rows"),
        (F.sum("count") - F.max("count")).alias("other_rows"),
    )
    return schools_df.filter(col("n_names") > 1)
