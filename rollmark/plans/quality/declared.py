"""Data tests declared on the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmark.functions.tiers import NO_DATA, TIERS
from rollmark.operators import suites
from rollmark.plans.models.layers import CELLS, STG_ENROLLMENT, Layers
from rollmark.plans.models.mart import MART
from rollmark.schools import CELL_KEY, MART_KEY, SUBJECTS


def declared_tests() -> list[suites.DataTest]:
    """The eleven tests. The grain of the cells matters most: a repeated result leaves no trace in the mart's."""
    mart = MART.name
    return [
        suites.not_null(STG_ENROLLMENT, "school_code"),
        suites.unique(STG_ENROLLMENT, "school_code"),
        suites.unique_combination(CELLS, CELL_KEY),
        suites.not_null(mart, "school_code"),
        suites.not_null(mart, "subject"),
        suites.not_null(mart, "suppression_flag"),
        suites.accepted_values(mart, "subject", SUBJECTS),
        suites.accepted_values(mart, "suppression_flag", TIERS),
        suites.accepted_range(mart, "pct_proficient", 0, 100),
        suites.null_iff(
            mart,
            "pct_proficient",
            col("suppression_flag") == NO_DATA,
            name="null_iff_no_data",
        ),
        suites.unique_combination(mart, MART_KEY),
    ]


def run_tests(
    layers: Layers, tests: Sequence[suites.DataTest] | None = None
) -> DataFrame:
    """Run `tests` (the declared tests by default) and return one row per test with its failure count."""
    return suites.evaluate(
        declared_tests() if tests is None else tests, layers.countable
    )
