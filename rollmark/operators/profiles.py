"""Data quality checks that return summary metrics. Each scans its table once, for any number of rules or columns."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, try_divide

from rollmark.functions.labels import all_of, struct_array, explode_rows
from rollmark.functions.numbers import round_half_up, within
from rollmark.operators.checks import (
    UNEXPECTED_NULL,
    UNEXPECTED_VALUE,
    count_rows,
    classify_null_iff_violation,
)


class Implication(NamedTuple):
    """A rule that rows matching `premise` must also satisfy `conclusion`. `labels` identify it in the result."""

    labels: Mapping[str, Any]
    premise: Column
    conclusion: Column


def row_count(
    df: DataFrame, equals: Column | int | None = None, above: int | None = None
) -> DataFrame:
    """Return the row count `n` and whether it `passed` an exact match, an exclusive lower bound, or both."""
    n = count_rows(df)
    conditions = ([] if equals is None else [n == equals]) + (
        [] if above is None else [n > above]
    )
    return df.agg(n.alias("n"), all_of(conditions).alias("passed"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each column. A column passes if it has no nulls."""
    null_counts = {column: count_rows(df, col(column).isNull()) for column in columns}
    rows = [
        {"column_name": name, "n_rows": count_rows(df), "n_null": n, "passed": n == 0}
        for name, n in null_counts.items()
    ]
    return df.agg(explode_rows(rows))


def count_null_iff_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, Column]]
) -> Column:
    """Build an aggregate counting "null if and only if" violations, with an entry per (column, condition) rule."""
    rows = [
        {
            "check_name": name,
            "n_rows": count_rows(df),
            "unexpected_values": count_rows(
                df, classify_null_iff_violation(*rule) == UNEXPECTED_VALUE
            ),
            "unexpected_nulls": count_rows(
                df, classify_null_iff_violation(*rule) == UNEXPECTED_NULL
            ),
        }
        for name, rule in rules.items()
    ]
    return struct_array(rows)


def count_implication_violations(
    df: DataFrame, rules: Sequence[Implication]
) -> DataFrame:
    """Count the rows each rule applies to and the rows that violate it."""
    rows = [
        {
            **labels,
            "n_rows": count_rows(df, premise),
            "violations": count_rows(df, premise & ~conclusion),
        }
        for labels, premise, conclusion in rules
    ]
    return df.agg(explode_rows(rows))


def predicate_profile(df: DataFrame, condition: Column) -> DataFrame:
    """Return the total, passing and failing row counts. In this check, a null condition counts as a failure."""
    n_total = count_rows(df)
    n_valid = count_rows(df, condition)
    return df.agg(
        n_total.alias("total_rows"),
        n_valid.alias("good_rows"),
        (n_total - n_valid).alias("bad_rows"),
    )


def range_profile(
    df: DataFrame, columns: Sequence[str], low: float = 0.0, high: float = 100.0
) -> Column:
    """Build an aggregate with each column's minimum, maximum and out-of-range row count."""
    rows = [
        {
            "column_name": column,
            "min_pp": F.min(column),
            "max_pp": F.max(column),
            "out_of_range": count_rows(df, ~within(col(column), low, high)),
        }
        for column in columns
    ]
    return struct_array(rows)


def length_profile(df: DataFrame, column: str) -> DataFrame:
    """Return a string column's minimum length, maximum length and number of distinct lengths."""
    lengths = (
        df.filter(col(column).isNotNull())
        .select(length(column).cast("long").alias("length"))
        .distinct()
    )
    return lengths.agg(
        F.min("length").alias("min_len"),
        F.max("length").alias("max_len"),
        F.count("*").alias("n_distinct_lens"),
    )


def ratio_profile(
    df: DataFrame, by: Sequence[str], part: str, total: str, decimals: int = 2
) -> DataFrame:
    """Return the minimum and maximum of `part`, `total` and their ratio for each group."""
    ratio = try_divide(part, total)
    return df.groupBy(*by).agg(
        F.min(part).alias("min_with"),
        F.max(part).alias("max_with"),
        F.min(total).alias("min_universe"),
        F.max(total).alias("max_universe"),
        round_half_up(F.min(ratio), decimals).alias("min_ratio"),
        round_half_up(F.max(ratio), decimals).alias("max_ratio"),
    )


def check_group_row_counts(
    df: DataFrame, by: Sequence[str], n: int, condition: Column
) -> DataFrame:
    """Check that each group has exactly `n` rows and that none of them fails `condition`."""
    n_rows = count_rows(df)
    return df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        (n_rows == n).alias("count_ok"),
        (count_rows(df, ~condition) == 0).alias("all_match"),
    )


def is_most_frequent(count: Column, all_counts: Sequence[Column]) -> Column:
    """Return whether `count` is at least the maximum of `all_counts`. Ties pass."""
    return count >= greatest(*all_counts)


def is_strictly_increasing(counts: Sequence[Column]) -> Column:
    """Return whether each count is less than the next."""
    return all_of(lower < higher for lower, higher in pairwise(counts))
