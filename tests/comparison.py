"""Helpers for comparing Spark results with DuckDB results and with each other."""

import operator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollmark.definitions import load_definition, expand_references
from rollmark.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir`. The query may reference SQL definitions with `$`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(expand_references(sql)).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows of a result as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _get_comparable_columns(result: DataFrame | pa.Table | list, ordered: bool) -> list:
    if isinstance(result, list):
        columns = [pa.array(values) for values in zip(*result, strict=True)]
    else:
        columns = (
            result.toArrow() if isinstance(result, DataFrame) else result
        ).columns
    if ordered or not columns:
        return columns
    exact_columns = [
        column for column in columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 6) for column in columns if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + rounded_columns)
        }
    )
    sort_indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return [column.take(sort_indices) for column in columns]


def _compare_values(left, right) -> np.ndarray:
    if pa.types.is_floating(left.type) and pa.types.is_floating(right.type):
        is_close = np.isclose(
            np.array(left), np.array(right), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        return is_close & (np.array(left.is_null()) == np.array(right.is_null()))
    return np.array(
        list(map(operator.eq, left.to_pylist(), right.to_pylist())), dtype=bool
    )


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two results or row lists have the same rows, including duplicates, within float tolerance."""
    results = [
        _get_comparable_columns(result, ordered) for result in (actual, expected)
    ]
    n_actual, n_expected = (len(columns[0]) if columns else 0 for columns in results)
    assert n_actual == n_expected, f"got {n_actual} rows, expected {n_expected}"
    if n_actual:
        row_matches = np.all(
            [_compare_values(*pair) for pair in zip(*results, strict=True)], axis=0
        )
        actual_row, expected_row = (
            [column[row_matches.argmin()].as_py() for column in columns]
            for columns in results
        )
        assert row_matches.all(), f"got {actual_row}, expected {expected_row}"


def assert_matches_definition(
    result: DataFrame, data_dir: str, name: str, ordered: bool = False
) -> None:
    """Assert that a result matches the column names, types and rows of its SQL definition."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_definition(name))
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_rows(actual, expected, ordered)
