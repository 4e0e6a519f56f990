"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if their total weight is zero or null."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_corr(x: Column, y: Column, min_range: float) -> Column:
    """Return the Pearson correlation, or null if either column's range is below `min_range`.

    Unlike `corr`, this does not raise on constant input.
    """
    has_variance = least(F.max(x) - F.min(x), F.max(y) - F.min(y)) >= min_range
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
