"""Expressions for cleaning, rounding and comparing numbers. All behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when

# Smaller differences are treated as floating-point error, since summation order depends on partitioning.
TOLERANCE = 1e-9
COMPARISON_DECIMALS = 9
MAX_COUNT = 2_000_000_000
# Critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise rank NaN above every number."""
    return when(F.abs(value) < math.inf, value)


def whole_number(value: Column) -> Column:
    """Round half to even and cast to long. Non-finite values and magnitudes above `MAX_COUNT` become null."""
    rounded = rint(value)
    return when(F.abs(rounded) <= MAX_COUNT, rounded).cast("long")


def plain_decimal(text: Column) -> Column:
    """Parse a decimal string such as `-12.5`. Placeholders, percent signs, exponents and whitespace yield null."""
    return when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text).cast("double")


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero for reporting. Values within `TOLERANCE` of a midpoint count as ties."""
    return F.round(value + signum(value) * TOLERANCE, places)


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that mathematically equal rates compare equal."""
    return F.round(value, COMPARISON_DECIMALS)


def within(value: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Check whether the value is within the inclusive bounds, allowing for `TOLERANCE`. Nulls stay null."""
    return value.between(low - TOLERANCE, high + TOLERANCE)


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """Return `part` as a rounded percentage of `whole`, or null if `whole` is zero."""
    return round_half_up(try_divide(100.0 * part, whole), places)


def clip(value: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Clamp the value to `[low, high]`. Nulls stay null."""
    return when(value < low, low).when(value > high, high).otherwise(value)
