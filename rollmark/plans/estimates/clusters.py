"""Cluster Complete-tier schools into peer groups by enrollment and proficiency rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from rollmark.functions.numbers import TOLERANCE, within
from rollmark.plans.models.mart import is_complete
from rollmark.schools import ELA, MATH
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Table, Warehouse

NUM_CLUSTERS = 8
SEED = 1
# K-means converges once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 100
SCHOOLS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 4

SCHOOL_CLUSTERS = Table("estimates/school_clusters")
CLUSTER_PROFILES = Table("estimates/cluster_profiles")


def get_fully_reported_schools(mart: DataFrame) -> DataFrame:
    """Return one row per school that is in the Complete tier with an in-range rate for both subjects."""

    def get_subject_value(subject: str, column: str) -> Column:
        return F.max(when(col("subject") == subject, col(column)))

    by_school = mart.filter(is_complete() & within(col("pct_proficient"))).groupBy(
        "school_code"
    )
    return by_school.agg(
        get_subject_value(ELA, "pct_proficient").alias("ela_rate"),
        get_subject_value(MATH, "pct_proficient").alias("math_rate"),
        get_subject_value(ELA, "enrollment_in_universe").alias("enrollment"),
    ).dropna()


def _feature_columns() -> dict[str, Column]:
    return {
        "ela_rate": col("ela_rate"),
        "math_rate": col("math_rate"),
        "log_enrollment": log("enrollment"),
    }


def assign_clusters(
    schools_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add `cluster_no` by running k-means on the standardized ELA rate, math rate and log enrollment."""
    features = list(_feature_columns().values())
    num_schools, *moments = schools_df.agg(
        count("*"), *(struct(avg(x), stddev_pop(x)) for x in features)
    ).first()
    if num_schools == 0:
        return schools_df.withColumn("cluster_no", lit(0))

    scaled_features = [
        (x - mean) / sd if sd > TOLERANCE else lit(0.0)
        for x, (mean, sd) in zip(features, moments, strict=True)
    ]
    features_df = schools_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    num_partitions = max(MIN_PARTITIONS, num_schools // SCHOOLS_PER_PARTITION)
    partitioned_df = features_df.repartition(
        num_partitions, "school_code"
    ).sortWithinPartitions("school_code")
    model = KMeans(
        k=num_clusters,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="cluster_no",
    ).fit(partitioned_df)
    return model.transform(features_df).drop("features")


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Compute the school count and feature means of each cluster."""
    means = [
        avg(feature).alias(f"mean_{name}")
        for name, feature in _feature_columns().items()
    ]
    return clustered_df.groupBy("cluster_no").agg(count("*").alias("n_schools"), *means)


def publish_clusters(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    """Write the cluster assignments and cluster profiles, and return the assignments."""
    clustered_df = warehouse.replace(
        SCHOOL_CLUSTERS, assign_clusters(materialize(get_fully_reported_schools(mart)))
    )
    warehouse.replace(CLUSTER_PROFILES, summarize_clusters(clustered_df))
    return clustered_df
