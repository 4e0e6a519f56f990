"""K-nearest neighbours on a single integer column, without a pairwise self-join within each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    posexplode,
    sort_array,
    struct,
    transform,
)

from rollmark.operators.joins import join_lookup


def find_nearest_by_size(
    df: DataFrame,
    by: Sequence[str],
    size_col: str,
    id_col: str,
    peer_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Pair each row with its `k` nearest neighbours by size within its group, breaking ties by lowest id.

    Adds the 1-based `peer_no` and a `peer` struct with the size difference `gap` and the peer's id and `peer_cols`.

    Rows of equal size share a candidate list, drawn from the first k + 1 rows of that size and of the k adjacent sizes
    on each side. Spark applies that limit before the shuffle, so a common size causes no skew. The group window then
    sees one row per distinct size, and n distinct positive sizes require a group total of at least n * n / 2.
    """
    size_keys = [*by, size_col]
    row_number = F.row_number().over(Window.partitionBy(*size_keys).orderBy(id_col))
    top_rows = df.withColumn("_place", row_number).filter(col("_place") <= k + 1)
    size_groups = top_rows.groupBy(*size_keys).agg(
        collect_list(struct(size_col, id_col, *peer_cols)).alias("_leaders")
    )

    def to_peer_struct(candidate: Column) -> Column:
        distance = F.abs(candidate[size_col] - col(size_col)).alias("gap")
        return struct(
            distance,
            *(candidate[column].alias(column) for column in (id_col, *peer_cols))
        )

    nearby = flatten(
        collect_list("_leaders").over(
            Window.partitionBy(*by).orderBy(size_col).rowsBetween(-k, k)
        )
    )
    candidates = F.slice(
        sort_array(transform("_nearby", to_peer_struct)), 1, k + 1
    ).alias("_shortlist")
    candidates_df = size_groups.withColumn("_nearby", nearby).select(
        *size_keys, candidates
    )

    peers = F.filter("_shortlist", lambda peer: peer[id_col] != col(id_col))
    pairs = join_lookup(df, candidates_df, size_keys).select(
        *df.columns, posexplode(F.slice(peers, 1, k))
    )
    return pairs.select(
        *df.columns, (col("pos") + 1).alias("peer_no"), col("col").alias("peer")
    )
