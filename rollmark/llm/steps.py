"""Processing steps shared by the corpus operators."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)

from rollmark.sources.scratch import materialize

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of texts is held off-heap twice: once by the JVM and once by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and immediately clean up its upstream shuffle files.

    Those files are never needed again, so a job's peak disk usage is that of its largest step, not the sum of all.
    """
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in STEP_SETTINGS.items():
            if (previous := conf.get(name)) != value:
                stack.callback(conf.set, name, previous)
                conf.set(name, value)
        return materialize(df)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most `max_rows` rows. Larger ones are shuffled."""
    return broadcast(df) if df.count() <= max_rows else df


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the narrow side of a join that scales with the corpus.

    Each task builds a hash table from its partition and streams the wide side without sorting it. The query plan is
    the same at any data size.
    """
    return build_side.hint("shuffle_hash")


def text_key(text: Column) -> Column:
    """Return the 128-bit MD5 digest of a text, treating null as an empty string."""
    return unhex(md5(coalesce(text, lit(""))))


def row_key() -> Column:
    """Build a compact join key from `doc_id` and the text digest. It is never null, so rows with null ids also join."""
    return struct("doc_id", text_key(col("text")).alias("text_key"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return `row_key` and a `row` struct of the input columns, avoiding name collisions with operator columns."""
    return docs.select(row_key().alias("row_key"), struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row per non-null id, keeping the maximum text for duplicate ids.

    Text is only aggregated for ids that have duplicates.
    """
    texts = docs.select("doc_id", "text").dropna(subset=["doc_id"])
    duplicate_ids = store(
        texts.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    deduplicated = (
        texts.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` labelled documents by id hash, returning `doc_id`, `label` and `text`.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_bounds.filter(col("label") == col("highest")).select(
        "doc_id", "label"
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores. Sizing by bytes would give too few tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
