"""An exact n-gram Jaccard self-join that clusters similar documents into connected components.

1. Identical texts are deduplicated into one *node*. Nodes that share no PartEnum signature need no comparison.
2. Nodes with the same signature form a *bucket*. Each is compared only with the bucket's *pivot*, its most typical
   member, which connects a near-duplicate cluster of any size with one or a few comparisons per member.
3. If a bucket still spans multiple components, its members are compared across components, skipping pairs that
   shingle counts or parity bitmaps prove dissimilar.

This finds every edge needed to connect the components without expanding a duplicate cluster into all its pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    size,
    struct,
    when,
    xxhash64,
)

from rollmark.llm.blocks import apply_to_texts, list_array, sizes_to_offsets
from rollmark.llm.components import connected_components, relabel
from rollmark.llm.partenum import PARITY_WORDS, PartEnum, parities
from rollmark.llm.steps import hint_shuffle_hash, with_row_key, row_key, store
from rollmark.operators.joins import join_lookup


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return list_array(
        sizes_to_offsets([len(array) for array in arrays]),
        np.concatenate(arrays).view(np.int64),
    )


def _shingle_features(
    text: Column, scheme: PartEnum, **features: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Build a struct with the `size` of a text's shingle set and one array per named feature function."""

    def extract(texts: pa.Array) -> pa.Array:
        sets = scheme.shingle_sets(texts)
        arrays = [_to_list_array(list(map(func, sets))) for func in features.values()]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), *arrays], ["size", *features]
        )

    return apply_to_texts(
        extract,
        text,
        f"struct<size long, {', '.join(f'{name} array<long>' for name in features)}>",
    )


def _min_id_row_key() -> Column:
    """Return an aggregate that selects the `row_key` with the smallest id, nulls last."""
    return F.min(struct(col("row_key.doc_id").isNull(), "row_key"))["row_key"]


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether `column` has more than one distinct value in the group."""
    return F.min(xxhash64(column)) != F.max(xxhash64(column))


def _find_candidates(doc_signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `row_key` and the unshared signature count `n_unshared` for nodes that share at least one signature."""
    hashed_nodes = doc_signatures.select(xxhash64("node").alias("owner"), "signatures")
    buckets = hashed_nodes.select(
        "owner", explode("signatures").alias("signature")
    ).groupBy("signature")
    unshared = buckets.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("other")
    ).filter("owner = other")
    counts = unshared.groupBy("owner").agg(count("*").alias("n_unshared"))
    node_counts = (
        nodes.withColumn("owner", xxhash64("node"))
        .join(counts, "owner", "left")
        .fillna(0, ["n_unshared"])
    )
    return node_counts.filter(col("n_unshared") != col("n_signatures")).select(
        "row_key", "n_unshared"
    )


def _may_be_similar(percent: int) -> Column:
    """Check whether sets `x` and `y` could meet the similarity threshold, based on their parity bitmaps."""
    hamming_sql = " + ".join(
        f"bit_count(x.parities[{word}] ^ y.parities[{word}])"
        for word in range(PARITY_WORDS)
    )
    return (100 + percent) * expr(hamming_sql) <= (100 - percent) * (
        col("x.size") + col("y.size")
    )


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Materialize node pairs (`a`, `b`) with an `is_link` flag for whether they meet the Jaccard threshold.

    A shingle set is shuffled to the other node of a pair only if the pair passes the parity bitmap filter.
    """

    def join_features(
        df: DataFrame, join_key: str, alias: str, *columns: str
    ) -> DataFrame:
        return join_lookup(
            df,
            sets.select(col("node").alias(join_key), struct(*columns).alias(alias)),
            [join_key],
        )

    pairs = join_features(
        join_features(pairs, "b", "y", "size", "parities"),
        "a",
        "x",
        "size",
        "parities",
        "shingles",
    )
    pairs = pairs.select("a", "b", when(_may_be_similar(percent), col("x")).alias("x"))
    pairs = join_features(pairs, "b", "y", "shingles")
    n_shared = size(array_intersect("x.shingles", "y.shingles")).cast("long")
    is_link = (100 + percent) * n_shared >= percent * (
        col("x.size") + size("y.shingles")
    )
    return store(pairs.select("a", "b", is_link.eqNullSafe(True).alias("is_link")))


def _pivot_pairs(sets: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's pivot, the member with the fewest unshared signatures."""
    members = sets.select(
        "node", "n_unshared", explode("signatures").alias("signature")
    )
    pivots = members.groupBy("signature").agg(
        F.min(struct("n_unshared", "node"))["node"].alias("b"),
        count("*").alias("n_members"),
    )
    pairs = join_lookup(
        members,
        hint_shuffle_hash(pivots.filter(col("n_members") > 1)),
        ["signature"],
        "inner",
    )
    return (
        pairs.select(col("node").alias("a"), "b")
        .filter(col("a") != col("b"))
        .distinct()
    )


def _unresolved_members(pivot_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `component` for members that share a pivot with a member of another component.

    Every other pair in a bucket has already been compared or is already connected.
    """
    members = relabel(
        pivot_pairs.select(col("a").alias("node"), "a", "b"), "a", components
    )
    mixed_pivots = (
        members.groupBy("b")
        .agg(_has_multiple_values("a").alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        join_lookup(members, mixed_pivots, ["b"], "left_semi")
        .select("node", col("a").alias("component"))
        .distinct()
    )


def _max_match_sizes(unresolved: DataFrame, percent: int) -> DataFrame:
    """Return `node` and `reach`, the maximum size of a similar set in another component, if one is possible.

    Only shingles that occur in multiple components can be shared with such a set. This bound avoids comparing
    documents that merely quote the same popular passage.
    """
    shingles = unresolved.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shared = (
        shingles.groupBy("shingle")
        .agg(_has_multiple_values("component").alias("crosses"))
        .filter("crosses")
    )
    counts = (
        join_lookup(shingles, hint_shuffle_hash(shared), ["shingle"], "left_semi")
        .groupBy("node", "size")
        .count()
    )
    max_size = floor(col("count") * (100 + percent) / percent) - col("size")
    return counts.filter(100 * col("count") >= percent * col("size")).select(
        "node", max_size.alias("reach")
    )


def _cross_component_pairs(unresolved: DataFrame, percent: int) -> DataFrame:
    """Return the node pairs that share a bucket, belong to different components and could be similar."""
    candidates = unresolved.drop("shingles").join(
        hint_shuffle_hash(store(_max_match_sizes(unresolved, percent))), "node"
    )
    members = candidates.withColumn("signature", explode("signatures")).drop(
        "signatures"
    )
    buckets = members.groupBy("signature").agg(
        _has_multiple_values("component").alias("is_mixed"),
        F.min("size").alias("smallest"),
        F.min(struct("n_unshared", "component"))["component"].alias("main"),
    )
    members = join_lookup(
        members, hint_shuffle_hash(buckets.filter("is_mixed")), ["signature"], "inner"
    )
    members = store(members.filter(col("reach") >= col("smallest")))
    non_main_members = members.filter(col("component") != col("main"))
    pairs = non_main_members.alias("x").join(members.alias("y"), "signature")
    pairs = pairs.filter(
        "x.component != y.component AND x.size <= y.reach AND y.size <= x.reach"
    )
    pairs = pairs.filter(_may_be_similar(percent))
    return pairs.select(
        least("x.node", "y.node").alias("a"), greatest("x.node", "y.node").alias("b")
    ).distinct()


def _assign_components(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each row's `row_key`, shingle set `size` and `first`, the key of its component's representative row."""
    texts = docs.select(row_key().alias("row_key"), "text")
    node = col("row_key.text_key").alias("node")
    signatures = texts.select(
        "row_key",
        _shingle_features(col("text"), scheme, signatures=scheme.signatures).alias(
            "set"
        ),
    )
    signatures = store(signatures.select("row_key", node, "set.size", "set.signatures"))
    nodes = signatures.filter(col("size") > 0).groupBy("node")
    nodes = store(
        nodes.agg(
            _min_id_row_key().alias("row_key"),
            F.max(size("signatures")).alias("n_signatures"),
        )
    )

    sets = texts.join(
        hint_shuffle_hash(store(_find_candidates(signatures, nodes))), "row_key"
    ).dropDuplicates(["row_key"])
    features = _shingle_features(
        col("text"),
        scheme,
        signatures=scheme.signatures,
        parities=parities,
        shingles=np.asarray,
    )
    sets = store(sets.withColumn("set", features).select(node, "n_unshared", "set.*"))

    pivot_pairs = _compared(_pivot_pairs(sets), sets, scheme.percent)
    unresolved = store(
        _unresolved_members(
            pivot_pairs, connected_components(pivot_pairs.filter("is_link"))
        )
    )
    cross_pairs = _compared(
        _cross_component_pairs(
            sets.join(hint_shuffle_hash(unresolved), "node"), scheme.percent
        ),
        sets,
        scheme.percent,
    )
    components = connected_components(pivot_pairs.union(cross_pairs).filter("is_link"))

    labeled = relabel(
        nodes.select("node", "row_key", col("node").alias("component")),
        "component",
        components,
    )
    representatives = join_lookup(
        labeled,
        labeled.groupBy("component").agg(_min_id_row_key().alias("first")),
        ["component"],
    )
    assignments = join_lookup(
        signatures, representatives.select("node", "first"), ["node"]
    )
    return assignments.select(
        "row_key", "size", coalesce("first", "row_key").alias("first")
    )


def similarity_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its component) for each row of `docs`.

    Two documents are linked if the Jaccard similarity of their word shingle sets is greater than or equal to
    `percent`. Null or blank texts match nothing. Rows with a null or duplicate id are each compared on their own
    text, and `component_id` is null if every id in the component is null.
    """
    labeled = _assign_components(docs, PartEnum(shingle_words, percent))
    return labeled.select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each component, preserving all columns."""
    labeled = _assign_components(docs, PartEnum(shingle_words, percent))
    duplicates = store(
        labeled.filter(col("row_key") != col("first")).select("row_key").distinct()
    )
    return (
        with_row_key(docs)
        .dropDuplicates(["row_key"])
        .join(duplicates, "row_key", "left_anti")
        .select("row.*")
    )
