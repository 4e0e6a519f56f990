"""Column expression helpers for operators that run entirely in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    sequence,
    size,
    transform,
    translate,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged. Null is treated as an empty string."""
    return translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlining it in a lambda would re-evaluate it for every element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply `func(start, elements)` to each sliding window of `width` elements. Shorter arrays yield an empty array."""

    def map_windows(array: Column) -> Column:
        starts = when(size(array) >= width, sequence(lit(0), size(array) - width))
        return transform(
            starts.otherwise(F.array().cast("array<int>")),
            lambda start: func(
                start,
                [array[start], *(array[start + offset] for offset in range(1, width))],
            ),
        )

    return let(items, map_windows)
