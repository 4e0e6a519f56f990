"""Joins that tolerate skewed keys.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle, and
never on the right side of a left join. These joins are designed around both constraints. None of them forces a
broadcast of input rows: Spark decides that from runtime size statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    xxhash64,
)

from rollmark.operators.reshape import union_with_label

# Maximum Bloom filter size, in 64-bit words.
FILTER_WORDS = 1 << 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table, which must have unique keys except in an inner join.

    The lookup is usually an aggregate on the join keys. A plain equi-join would reuse the aggregate's partitioning,
    which prevents skew splitting on the other side; a null-safe join gives the lookup its own shuffle.
    """
    if not nulls_match:
        lookup = lookup.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` with a matching key in `right`. Null keys never match."""
    return join_lookup(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`. Null keys never match."""
    return join_lookup(left, right.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `left`, without shuffling it, into rows that may match a key in `right` and rows that definitely do not.

    Only a Bloom filter of bounded size is broadcast. Its false positive rate is about 10% at 14 million keys and
    rises beyond that. Key types must be the same on both sides, and matching is null-safe.
    """
    key_hash = xxhash64(*keys)

    def bit_mask(shift: int) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).bitwiseAND(63)
        )

    word_index = key_hash.bitwiseAND(FILTER_WORDS - 1)
    mask = bit_mask(40).bitwiseOR(bit_mask(46)).bitwiseOR(bit_mask(52))
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = left.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def count_rows_per_side(
    sides: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key on any side, with a row count column for each side.

    This profiles a join without running it, using a single shuffle regardless of duplicate keys.
    """
    all_keys = union_with_label(
        {side: df.select(*keys).dropna() for side, df in sides.items()}, "_side"
    )
    return all_keys.groupBy(*keys).agg(
        *(count_if(col("_side") == side).alias(side) for side in sides)
    )
