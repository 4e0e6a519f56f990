"""Declarative data quality tests, evaluated together without stopping at the first failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from rollmark.functions.labels import explode_rows
from rollmark.functions.numbers import within
from rollmark.operators import checks
from rollmark.operators.reshape import union_all


class DataQualityError(Exception):
    """Raised when data fails tests that a job depends on."""


@dataclass(frozen=True, eq=False)
class DataTest:
    """A data quality test on one or more columns of a model.

    `offenders` is a condition that is true for failing rows, or a function that takes the model's DataFrame and
    returns one row per failure.
    """

    model: str
    name: str
    columns: Sequence[str]
    offenders: Column | Callable[[DataFrame], DataFrame]


def not_null(model: str, column: str) -> DataTest:
    """Build a test that reports one failure per row where the column is null."""
    return DataTest(model, "not_null", [column], col(column).isNull())


def unique(model: str, column: str) -> DataTest:
    """Build a test that reports one failure per duplicated non-null value."""
    return DataTest(
        model, "unique", [column], lambda df: checks.find_duplicate_values(df, column)
    )


def unique_combination(model: str, columns: Sequence[str]) -> DataTest:
    """Build a test that reports one failure per duplicated combination of values."""
    return DataTest(
        model,
        "unique_combination",
        columns,
        lambda df: checks.find_duplicate_combinations(df, columns),
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> DataTest:
    """Build a test that reports one failure per distinct value not in `values`."""
    return DataTest(
        model,
        "accepted_values",
        [column],
        lambda df: checks.find_unaccepted_values(df, {column: values}),
    )


def accepted_range(model: str, column: str, low: float, high: float) -> DataTest:
    """Build a test that reports one failure per row outside the inclusive bounds."""
    return DataTest(model, "accepted_range", [column], ~within(col(column), low, high))


def null_iff(
    model: str, column: str, condition: Column, name: str = "null_iff"
) -> DataTest:
    """Build a test that the column is null if and only if `condition` holds, with one failure per violating row."""
    return DataTest(
        model,
        name,
        [column],
        checks.classify_null_iff_violation(column, condition).isNotNull(),
    )


def evaluate(
    tests: Sequence[DataTest], load_model: Callable[[str, set[str]], DataFrame]
) -> DataFrame:
    """Return one row per test with its number of `failures`. All row-level tests on a model share a single scan.

    `load_model` takes a model name and the columns under test, and returns the model's DataFrame.
    """
    results = []
    for model in dict.fromkeys(test.model for test in tests):
        model_tests = [test for test in tests if test.model == model]
        df = load_model(
            model, {column for test in model_tests for column in test.columns}
        )
        row_tests = [test for test in model_tests if isinstance(test.offenders, Column)]
        if row_tests:
            results.append(
                df.agg(
                    explode_rows(
                        _build_test_result(test, checks.count_rows(df, test.offenders))
                        for test in row_tests
                    )
                )
            )
        results += [
            test.offenders(df).agg(explode_rows([_build_test_result(test, count("*"))]))
            for test in model_tests
            if test not in row_tests
        ]
    return union_all(results)


def _build_test_result(test: DataTest, failures: Column) -> dict:
    return {
        "model": test.model,
        "test_name": test.name,
        "column_names": ",".join(test.columns),
        "failures": failures,
        "passed": failures == 0,
    }
