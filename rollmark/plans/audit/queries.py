"""Query entry points for auditing a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.audit import counts, keys, means
from rollmark.plans.audit.reconciliation import combine_audit_metrics, publish_audits
from rollmark.plans.models.build import (
    store_mart,
    with_stored_mart,
    with_stored_results,
)
from rollmark.plans.models.layers import Layers
from rollmark.sources.warehouse import Warehouse


def key_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of enrollment schools that appear in the results."""
    layers = Layers.current(spark, data_dir)
    return keys.school_match_rate(layers.stg_enrollment, layers.result_codes)


def key_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile school code lengths in enrollment and in the results."""
    return keys.code_lengths(Layers.current(spark, data_dir))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enrollment schools without results, with the number of grades each should have reported."""
    return keys.schools_without_results(Layers.current(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer."""
    return counts.rows_per_layer(Layers.current(spark, data_dir))


def reconcile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each step multiplies its row count by the expected factor."""
    return counts.step_factors(Layers.current(spark, data_dir))


def reconcile_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the enrollment rows dropped during staging."""
    return counts.total_lines(Layers.current(spark, data_dir))


def universe_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries with and without positive enrollment."""
    return counts.usable_weights(Layers.current(spark, data_dir))


def tier_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum coverage for each tier."""
    return counts.coverage_extremes(Layers.current(spark, data_dir).mart)


def range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value range of each percentage column."""
    return counts.percentage_extremes(
        with_stored_results(Layers.current(spark, data_dir))
    )


def weighted_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's contribution to its school's rate."""
    return means.contributions(with_stored_results(Layers.current(spark, data_dir)))


def reconcile_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each school's rate from its cells and compare it with the stored mart."""
    return means.recomputed_rates(with_stored_mart(Layers.current(spark, data_dir)))


def reconciliation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and all nineteen audits, and return the audit metrics in one table."""
    warehouse = Warehouse.temporary(spark)
    return combine_audit_metrics(
        publish_audits(
            warehouse, store_mart(warehouse, Layers.current(spark, data_dir))
        )
    )
