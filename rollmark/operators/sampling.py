"""Deterministic sampling based only on a seed and row keys, so reruns and task retries give the same results."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, least, lit, xxhash64

from rollmark.functions.labels import bucketize
from rollmark.operators.ranking import with_running_count

# A Poisson variable with mean 1 exceeds this about once in a hundred million draws.
MAX_POISSON_DRAW = 10


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value between 0 and 1."""
    return xxhash64(lit(seed), *keys) / float(2**64) + 0.5


def poisson_draw(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count of how often a unit is resampled with replacement."""
    probabilities = [math.exp(-1) / math.factorial(k) for k in range(MAX_POISSON_DRAW)]
    return bucketize(
        uniform, list(accumulate(probabilities)), range(MAX_POISSON_DRAW + 1)
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_column: str,
    pct: int,
    min_rows: int,
    seed: int,
) -> DataFrame:
    """Sample exactly `pct` percent of each stratum, rounded up, and at least `min_rows` rows where available.

    Adds `stratum_size` and `sample_size`. `id_column` must be unique within a stratum.
    """
    draws_df = df.withColumn("_draw", uniform_draw(seed, *strata, id_column))
    ranked_df = with_running_count(draws_df, strata, ["_draw", id_column])
    sample_size = least(
        "n_group", greatest(lit(min_rows), ceil(col("n_group") * pct / 100))
    )
    sampled_df = ranked_df.filter(col("n_before") < sample_size)
    return sampled_df.select(
        *df.columns,
        col("n_group").alias("stratum_size"),
        sample_size.alias("sample_size")
    )
