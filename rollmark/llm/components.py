"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from rollmark.llm.steps import store
from rollmark.operators.joins import join_lookup

LINKS_PER_TASK = 250_000


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label. Nodes without a component are unchanged."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        join_lookup(df, lookup, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges and map each node to the smallest node in its local component."""
    parents, schema = {}, None

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        schema = batch.schema
        for edge in zip(*batch.to_pydict().values(), strict=True):
            low, high = sorted(map(find_root, edge))
            parents[high] = low
    if parents:
        yield pa.record_batch([list(parents), list(map(find_root, parents))], schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (its smallest reachable node) for every endpoint of the edges (`a`, `b`).

    Each iteration repartitions the edges evenly, merges every node into the smallest root any partition finds for it,
    and materializes the result. A star of any size takes two iterations. Node ids should be hashes: their random order
    makes a long path shrink by a fraction of its length in every iteration.
    """
    edges = edges.select(col("a").alias("node"), col("b").alias("component"))
    mappings = []
    while True:
        n_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
        stars = store(
            edges.repartition(n_partitions).mapInArrow(_contract_to_stars, edges.schema)
        )
        if n_partitions == 1:
            break
        mappings.append(
            store(stars.groupBy("node").agg(F.min("component").alias("component")))
        )
        contracted = relabel(
            relabel(stars, "node", mappings[-1]), "component", mappings[-1]
        )
        edges = store(contracted.filter(col("node") != col("component")).distinct())

    for mapping in reversed(mappings):
        stars = store(relabel(mapping, "component", stars))
    return stars
