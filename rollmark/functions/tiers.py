"""The four coverage tiers, which classify how much of the expected data was published."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if

from rollmark.functions.labels import first_match

COMPLETE = "Complete"
PARTIAL = "Partial"
SEVERELY_SUPPRESSED = "Severely Suppressed"
NO_DATA = "No Data"
TIERS = (COMPLETE, PARTIAL, SEVERELY_SUPPRESSED, NO_DATA)

# Column names for reports pivoted by tier.
TIER_HEADINGS = {
    COMPLETE: "complete",
    PARTIAL: "partial",
    SEVERELY_SUPPRESSED: "severely",
    NO_DATA: "no_data",
}

PARTIAL_MIN_PCT = 50


def coverage_tier(
    reported: Column, expected: Column, partial_from_pct: Column | int = PARTIAL_MIN_PCT
) -> Column:
    """Return the coverage tier for `reported` out of `expected` units.

    Integer arithmetic ensures that coverage exactly at the threshold is classified as Partial.
    """
    return first_match(
        [
            (reported == 0, NO_DATA),
            (reported >= expected, COMPLETE),
            (reported * 100 >= expected * partial_from_pct, PARTIAL),
        ],
        SEVERELY_SUPPRESSED,
    )


def tier_counts(tier: Column) -> list[Column]:
    """Return one row count aggregate per tier. Tiers with no rows count as zero."""
    return [
        count_if(tier == label).alias(col_name)
        for label, col_name in TIER_HEADINGS.items()
    ]
