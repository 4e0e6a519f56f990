"""Validation rules for rejecting rows in a screened build. Each rule evaluates schools independently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from rollmark.functions.labels import first_match
from rollmark.functions.numbers import within
from rollmark.operators import screening
from rollmark.schools import CELL_KEY, SCHOOL_CODE_LENGTH


def validate_enrollment(staged_df: DataFrame) -> DataFrame:
    """Validate staged enrollment: each school must have a well-formed code and one set of enrollment counts."""
    code = col("school_code")
    rejection_reason = first_match(
        [
            (code.isNull(), "null_code"),
            (length(code) != SCHOOL_CODE_LENGTH, "bad_key_length"),
        ]
    )
    return screening.deduplicate_and_validate(
        staged_df, ["school_code"], rejection_reason
    )


def validate_results(results_df: DataFrame) -> DataFrame:
    """Validate in-scope results: each cell must have a school code and one result, with a rate of 0 to 100 or null."""
    rejection_reason = first_match(
        [
            (col("school_code").isNull(), "null_code"),
            (~within(col("pct_proficient")), "out_of_range"),
        ]
    )
    return screening.deduplicate_and_validate(results_df, CELL_KEY, rejection_reason)
