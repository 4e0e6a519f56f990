"""Data quality checks that return the failing rows, values or key combinations. An empty result is a pass.

Nulls pass every check that does not explicitly cover them, and string comparisons are exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_except,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    row_number,
    when,
)

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.labels import any_of, first_match, explode_rows
from rollmark.functions.numbers import within
from rollmark.operators.reshape import union_with_label

# Optional frequency weight: if a table has this column, each row counts as that many rows.
ROW_COUNT_COLUMN = "_copies"
MAX_HASH_BUCKETS = 1 << 15
# A hash bucket is skewed if its row count exceeds this multiple of the average.
HOT_FACTOR = 8
# A sort buffers every row and a hash aggregate every key, so sorting uses less memory only if duplicates are rare.
MAX_ROWS_PER_KEY = 1.25

UNEXPECTED_VALUE = "unexpected_value"
UNEXPECTED_NULL = "unexpected_null"


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate counting all rows, or those matching `condition`, weighted by any `ROW_COUNT_COLUMN`."""
    weight = col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else lit(1)
    return sum_or_zero(weight if condition is None else when(condition, weight))


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null column, identified by `column_name`. Empty strings are not null."""
    null_checks = {column: col(column).isNull() for column in columns}
    null_columns = array_compact(
        array(*(when(is_null, column) for column, is_null in null_checks.items()))
    )
    return df.filter(any_of(null_checks.values())).withColumn(
        "column_name", explode(null_columns)
    )


def find_duplicate_combinations(
    df: DataFrame, columns: Sequence[str], *, is_stored: bool = False
) -> DataFrame:
    """Return duplicate combinations of `columns` with their row count `n`. Comparison is per column and null-safe.

    Nearly all combinations are unique, so map-side aggregation would hold a task's entire input, uncompressed.
    Rows are instead rebalanced by hash bucket first, which lets Spark split a hot key.

    Merging the counts of split keys needs a second shuffle. If the table `is_stored`, and therefore cheap to rescan,
    an initial scan finds the skewed buckets, and all other rows are shuffled only once.
    """
    if is_stored:
        skewed, unskewed = _split_skewed_buckets(df, columns)
        return _find_duplicates_by_sorting(unskewed, columns).unionByName(
            find_duplicate_combinations(skewed, columns)
        )
    bucketed = df.withColumn("_piece", F.hash(*columns) % MAX_HASH_BUCKETS).hint(
        "rebalance", "_piece"
    )
    return (
        bucketed.groupBy(*columns).agg(count_rows(df).alias("n")).filter(col("n") > 1)
    )


def _split_skewed_buckets(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into skewed hash buckets and the rest. If the rest has many duplicates, all buckets count as skewed.

    The unpartitioned window and the broadcast handle at most `MAX_HASH_BUCKETS` rows. The approximate distinct count
    only selects the execution strategy and does not affect the results.
    """
    key_hash = F.hash(*columns)
    global_window = Window.partitionBy()
    bucketed = df.withColumn("_piece", key_hash.bitwiseAND(MAX_HASH_BUCKETS - 1))
    stats = bucketed.groupBy("_piece").agg(
        count("*").alias("n"), approx_count_distinct(key_hash, 0.3).alias("keys")
    )
    stats = stats.withColumn(
        "is_large",
        col("n") > HOT_FACTOR * F.sum("n").over(global_window) / MAX_HASH_BUCKETS,
    )
    excess = F.sum(
        when(~col("is_large"), col("n") - MAX_ROWS_PER_KEY * col("keys"))
    ).over(global_window)
    skewed = broadcast(
        stats.withColumn("is_hot", col("is_large") | (excess > 0))
        .filter("is_hot")
        .select("_piece")
    )
    return bucketed.join(skewed, "_piece", "left_semi"), bucketed.join(
        skewed, "_piece", "left_anti"
    )


def _find_duplicates_by_sorting(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count duplicates with a window after the shuffle, where an aggregate would hold every key in two hash tables."""
    key_window = Window.partitionBy(*columns).orderBy(*columns)
    weight = col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else lit(1)
    n = F.sum(weight).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    counts = df.select(
        *columns, n.alias("n"), row_number().over(key_window).alias("_place")
    )
    return counts.filter((col("n") > 1) & (col("_place") == 1)).drop("_place")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row count `n`."""
    return find_duplicate_combinations(df.filter(col(column).isNotNull()), [column])


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence]
) -> DataFrame:
    """Return (column_name, bad_value, n) for each value not in its column's accepted list, in a single scan."""
    invalid_exprs = [
        when(~col(name).isin(*values), col(name).cast("string")).alias(name)
        for name, values in accepted.items()
    ]
    weight_cols = [ROW_COUNT_COLUMN] if ROW_COUNT_COLUMN in df.columns else []
    values = df.select(*weight_cols, *invalid_exprs).dropna(
        "all", subset=list(accepted)
    )
    unpivoted = values.unpivot(
        weight_cols, list(accepted), "column_name", "bad_value"
    ).dropna()
    return unpivoted.groupBy("column_name", "bad_value").agg(count_rows(df).alias("n"))


def find_out_of_range_rows(
    df: DataFrame, column: str, low: float = 0.0, high: float = 100.0
) -> DataFrame:
    """Return rows whose value is outside the inclusive bounds, allowing for floating-point error."""
    return df.filter(~within(col(column), low, high))


def find_wrong_length_rows(df: DataFrame, column: str, length: int) -> DataFrame:
    """Return rows whose string is not `length` code points long, with the actual length as `key_length`."""
    return df.withColumn("key_length", F.length(column).cast("long")).filter(
        col("key_length") != length
    )


def classify_null_iff_violation(column: str, condition: Column) -> Column:
    """Classify a violation of "null if and only if `condition`". Null if the row passes or the condition is null."""
    is_null = col(column).isNull()
    return first_match(
        [
            (condition & ~is_null, UNEXPECTED_VALUE),
            (~condition & is_null, UNEXPECTED_NULL),
        ]
    )


def find_null_iff_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return each row once per (column, condition) rule it violates, with `check_name` and `direction`."""
    violations = {
        name: classify_null_iff_violation(*rule) for name, rule in rules.items()
    }
    invalid_df = df.filter(
        any_of(violation.isNotNull() for violation in violations.values())
    )
    classified = invalid_df.select(
        "*",
        explode_rows(
            {"check_name": name, "direction": direction}
            for name, direction in violations.items()
        ),
    )
    return classified.filter(col("direction").isNotNull())


def find_domain_differences(
    df: DataFrame, column: str, expected: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each `domain_value` that is 'missing' or 'extra' relative to `expected`, overall or per group.

    An observed null counts as an extra value. Only expected values are collected per group, so a group can safely
    have any number of extra values.
    """
    observed = df.select(*by, col(column).alias("domain_value")).distinct()
    is_expected = col("domain_value").isin(*expected).eqNullSafe(True)
    found = observed.groupBy(*by).agg(
        collect_set(when(is_expected, col("domain_value"))).alias("found")
    )
    missing = found.select(
        *by, explode(array_except(lit(list(expected)), "found")).alias("domain_value")
    )
    differences = union_with_label(
        {"missing": missing, "extra": observed.filter(~is_expected)}, "problem"
    )
    return differences.select(*by, "domain_value", "problem")
