"""Mart models: enrollment-weighted proficiency rates and suppression tiers per school."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rollmark.functions.tiers import COMPLETE
from rollmark.operators import coverage, tallies
from rollmark.plans.models.scope import Scope
from rollmark.plans.models.staging import GRADE_COLUMNS
from rollmark.schools import GRADES, MART_KEY, SUBGROUPS
from rollmark.sources.warehouse import Table

MART = Table(
    "school_subject_proficiency",
    key=MART_KEY,
    bucketed_by="school_code",
    comments={
        "school_code": "Nine characters that identify the school: those of its district, then its site number.",
        "subject": "ELA or Math.",
        "school_name": "The least spelling of the name among the matched results; null if none matched.",
        "district_name": "The operator of the school's district, chosen like the school's name.",
        "grades_with_data": "How many of the expected cells have a rate.",
        "grades_in_universe": "How many cells are expected: one per served grade from 3 to 8, unless keys repeat.",
        "pct_proficient": "Percent proficient or better over the cells with a rate, weighted by their head counts.",
        "enrollment_with_data": "The head count of the cells with a rate; null, not zero, if there are none.",
        "enrollment_in_universe": "The head count of all expected cells, published or withheld.",
        "suppression_flag": (
            "Complete if every cell has a rate, Partial if at least half do, Severely Suppressed if fewer do, "
            "and No Data if none does."
        ),
    },
)
SUBGROUP_MART = Table("subgroup_proficiency")

NAME_COLUMNS = ("school_name", "district_name")

SCHOOL_GRID = tallies.Grid(
    MART_KEY, slot="grade", labels=GRADES, value="pct_proficient", carry=NAME_COLUMNS
)
SUBGROUP_GRID = replace(SCHOOL_GRID, key=(*MART_KEY, "subgroup"), carry=())


def is_complete() -> Column:
    """Return a predicate for mart rows with a published rate for every expected grade."""
    return col("suppression_flag") == COMPLETE


def coverage_bases() -> dict[str, tuple[Column, Column]]:
    """Return the (reported, expected) columns for measuring a mart row's coverage by grades and by enrollment."""
    return {
        "grades": (col("grades_with_data"), col("grades_in_universe")),
        "enrollment": (
            coalesce("enrollment_with_data", lit(0)),
            col("enrollment_in_universe"),
        ),
    }


def build_expected_tallies(
    enrollment_df: DataFrame, grid: tallies.Grid = SCHOOL_GRID
) -> DataFrame:
    """Aggregate staged enrollment rows that have already been expanded by subject."""
    return grid.expected(enrollment_df, list(GRADE_COLUMNS))


def build_school_mart(
    enrollment_df: DataFrame, observed_df: DataFrame, grid: tallies.Grid = SCHOOL_GRID
) -> DataFrame:
    """Build one row per expected school and subject. Enrollment weighting avoids overrepresenting small grades."""
    return grid.group_sums(
        build_expected_tallies(enrollment_df, grid), observed_df
    ).select(
        *grid.key,
        *grid.carry,
        col("cells_with_data").alias("grades_with_data"),
        col("cells").alias("grades_in_universe"),
        tallies.reported_mean().alias("pct_proficient"),
        tallies.reported_weight().alias("enrollment_with_data"),
        col("weight").alias("enrollment_in_universe"),
        tallies.tier().alias("suppression_flag"),
    )


def build_subgroup_mart(
    enrollment_df: DataFrame,
    assessments_df: DataFrame,
    subgroups: Sequence[str] = SUBGROUPS,
) -> DataFrame:
    """Build the mart for each subgroup.

    Subgroup enrollment is unavailable, so total grade enrollment determines the expected cells and their weights.
    """
    observed_df = SUBGROUP_GRID.observed(
        Scope(subgroups=subgroups).results(assessments_df)
    )
    return build_school_mart(
        coverage.universe(enrollment_df, {"subgroup": subgroups}),
        observed_df,
        SUBGROUP_GRID,
    )
