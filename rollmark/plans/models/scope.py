"""Scope filters and the proficiency rate calculation for staged results.

The source mixes school rows with district and state totals, and all-students rows with overlapping subgroups.
Use one agency level and one subgroup at a time to avoid double-counting students.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollmark.functions.labels import all_of, recode
from rollmark.schools import ALL_STUDENTS, GRADES, SCHOOL, SUBJECT_NAMES


def proficiency_rate() -> Column:
    """Sum the advanced and proficient percentages; null if either is null. The indicator value is a separate metric."""
    return col("pct_advanced") + col("pct_proficient_only")


def filter_school_level(staged_df: DataFrame) -> DataFrame:
    """Filter staged results to school-level rows, keeping all subjects, grades and subgroups."""
    return staged_df.filter(col("agency_type") == SCHOOL)


@dataclass(frozen=True)
class Scope:
    """Filter criteria for ELA and Math results. Labels must match exactly. Defaults to the mart's scope.

    Setting `subgroups` to None selects every subgroup other than all students, regardless of label.
    """

    agency_type: str = SCHOOL
    grades: Sequence[str] = GRADES
    subgroups: Sequence[str] | None = (ALL_STUDENTS,)

    def rules(self) -> dict[str, Column]:
        """Return the filter predicates for staged rows, keyed by dimension."""
        subgroup = col("subgroup")
        return {
            "agency": col("agency_type") == self.agency_type,
            "subject": col("subject_raw").isin(*SUBJECT_NAMES),
            "grade": col("grade").isin(*self.grades),
            "subgroup": (
                subgroup != ALL_STUDENTS
                if self.subgroups is None
                else subgroup.isin(*self.subgroups)
            ),
        }

    def holds(self) -> Column:
        """Return a predicate for staged rows that satisfy all rules."""
        return all_of(self.rules().values())

    def results(self, staged_df: DataFrame) -> DataFrame:
        """Filter staged rows to this scope and add `subject` and `pct_proficient`."""
        return staged_df.filter(self.holds()).withColumns(
            {
                "subject": recode(col("subject_raw"), SUBJECT_NAMES),
                "pct_proficient": proficiency_rate(),
            }
        )


MART_SCOPE = Scope()
SUBGROUP_SCOPE = Scope(subgroups=None)
