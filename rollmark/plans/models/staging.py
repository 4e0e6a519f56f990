"""Staging models: rename and cast raw columns for downstream use. Strings are never trimmed or case-normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollmark.functions.codes import compound_key
from rollmark.functions.numbers import finite, whole_number
from rollmark.schools import GRADES

# Maps raw assessment columns to their staging names.
STAGED_LABELS = {
    "full_code": "school_code",
    "school_name": "school_name",
    "district_name": "district_name",
    "education_agency_type": "agency_type",
    "indicator_subtype": "subject_raw",
    "grade_level": "grade",
    "report_subgroup": "subgroup",
}
STAGED_SCORES = {
    "advanced": "pct_advanced",
    "proficient": "pct_proficient_only",
    "indicator_value": "indicator_value_raw",
}

# Maps staged enrollment columns to their grades.
GRADE_COLUMNS = {f"grade_{grade}": grade for grade in GRADES}


def staged_result_columns() -> list[Column]:
    """Return the ten staged result columns. Finite scores are preserved, even if out of range; others become null."""
    labels = [
        col(raw_name).alias(staged_name)
        for raw_name, staged_name in STAGED_LABELS.items()
    ]
    return labels + [
        finite(col(raw_name)).alias(staged_name)
        for raw_name, staged_name in STAGED_SCORES.items()
    ]


def stage_assessments(raw_df: DataFrame) -> DataFrame:
    """Stage all raw results, including total rows and duplicates."""
    return raw_df.select(*staged_result_columns())


def site_number() -> Column:
    """Parse the site code of a raw enrollment row as an integer; null for total rows."""
    return whole_number(col("site_code"))


def enrollment_code() -> Column:
    """Build the school code of a raw enrollment row from its district code and site number."""
    return compound_key(col("district_code"), site_number())


def stage_enrollment(raw_df: DataFrame) -> DataFrame:
    """Stage enrollment for grades 3 to 8 with `school_code` as the join key to results, excluding total rows.

    Site numbers are not unique across districts, so the key combines district and site.
    """
    return raw_df.filter(site_number().isNotNull()).select(
        enrollment_code().alias("school_code"),
        *(
            whole_number(col(f"gr_{grade}")).alias(column)
            for column, grade in GRADE_COLUMNS.items()
        ),
    )
