"""Deduplicate change records and upsert them into keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from rollmark.operators.joins import join_lookup, split_by_bloom_filter


def get_latest_per_key(
    changes: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Return the row with the highest version for each key.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    """
    value_cols = [column for column in changes.columns if column not in keys]
    latest = changes.groupBy(*keys).agg(
        max_by(struct(*value_cols), version).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*changes.columns)


def upsert(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column | None = None,
) -> DataFrame:
    """Upsert `changes` into `rows`, replacing all rows for each changed key, or deleting them if `is_delete` is true.

    `changes` must have one row per key. Key matching is null-safe.
    """
    unchanged = join_lookup(
        rows, changes.select(*keys), keys, "left_anti", nulls_match=True
    )
    upserts = changes if is_delete is None else changes.filter(~is_delete)
    return unchanged.unionByName(upserts.select(*rows.columns))


def upsert_stored(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    is_delete: Column | None = None,
) -> DataFrame:
    """Upsert into a large stored table, scanning it twice so that only rows that may change are shuffled."""
    candidates, unchanged = split_by_bloom_filter(rows, changes, keys)
    return unchanged.unionByName(upsert(candidates, changes, keys, is_delete))
