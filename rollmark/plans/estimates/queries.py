"""Query entry points for statistical estimates on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.estimates import (
    adjustment,
    clusters,
    imputation,
    raking,
    resampling,
    risk,
    shrinkage,
    small_areas,
)
from rollmark.plans.models.layers import Layers
from rollmark.sources.warehouse import Warehouse


def bootstrap_bias_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a bootstrap interval for the difference between the Complete-only and all-schools state rates."""
    return resampling.estimate_bias_interval(Layers.current(spark, data_dir).mart)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample of each subject and tier for manual review."""
    return resampling.draw_audit_sample(Layers.current(spark, data_dir).mart)


def raked_state_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state rate with reported cells reweighted to total enrollment by county, grade and school size."""
    return raking.compute_raked_rate(Layers.current(spark, data_dir))


def grade_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each school's rate for the difficulty of the grades it reports."""
    return adjustment.compute_grade_adjusted_rates(Layers.current(spark, data_dir))


def shrunken_school_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink school rates toward the state mean, with stronger shrinkage for smaller schools."""
    return shrinkage.compute_shrunken_rates(Layers.current(spark, data_dir).mart)


def impute_withheld_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rate for every cell, withheld or not, and write the predictions and holdout error."""
    return imputation.publish_imputation(
        Warehouse.temporary(spark), Layers.current(spark, data_dir)
    )


def suppression_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the prior year, score each current cell's suppression risk, and write the scores and model metrics."""
    return risk.publish_risks(
        Warehouse.temporary(spark),
        Layers.prior(spark, data_dir),
        Layers.current(spark, data_dir),
    )


def peer_school_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Complete-tier schools into eight peer groups, and write the assignments and cluster profiles."""
    return clusters.publish_clusters(
        Warehouse.temporary(spark), Layers.current(spark, data_dir).mart
    )


def small_area_subgroup_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate subgroup rates with intervals for each district, pooling across grades, years and districts."""
    return small_areas.estimate_subgroup_rates(
        Layers.prior(spark, data_dir), Layers.current(spark, data_dir)
    )
