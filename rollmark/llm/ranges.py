"""Deterministic range partitioning.

`repartitionByRange` resamples on every run, so its partition ids cannot be used for file names or later lookups.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, when, xxhash64

SAMPLES_PER_RANGE = 32


def compute_range_bounds(df: DataFrame, key: str, n_ranges: int) -> list[int]:
    """Return up to `n_ranges - 1` ascending bounds that split an integer key's distinct values into balanced ranges.

    The sample is the keys with the smallest hashes, so the bounds are independent of row order and partitioning.
    """
    keys = df.select(key).dropna().distinct()
    sample = sorted(
        row[key]
        for row in keys.orderBy(xxhash64(key)).take(n_ranges * SAMPLES_PER_RANGE)
    )
    bound_indices = sorted({i * len(sample) // n_ranges for i in range(n_ranges)} - {0})
    return [sample[i] for i in bound_indices]


def range_index(key: Column, bounds: list[int]) -> Column:
    """Count the ascending `bounds` less than or equal to `key` using binary search. A null key returns 0."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<long>")
    strides = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
