"""Report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.bundles import combine_metrics
from rollmark.plans.models.build import store_mart, with_stored_mart
from rollmark.plans.models.layers import Layers
from rollmark.plans.reports import rates, tiers
from rollmark.plans.reports.analysis import REPORTS, publish_reports
from rollmark.sources.warehouse import Warehouse


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools by suppression tier and subject."""
    return tiers.schools_per_tier(Layers.current(spark, data_dir).mart)


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mart rows by suppression tier."""
    return tiers.rows_per_tier(Layers.current(spark, data_dir).mart)


def enrollment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of students in each suppression tier."""
    return tiers.students_per_tier(Layers.current(spark, data_dir).mart)


def suppression_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools by size bucket and tier to show how suppression concentrates in small schools."""
    return tiers.tiers_per_size(Layers.current(spark, data_dir).mart)


def state_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statewide percent proficient for each subject."""
    return rates.statewide_rate(Layers.current(spark, data_dir).mart)


def suppression_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the statewide rate for all schools with the rate for Complete schools only."""
    return rates.complete_only_bias(Layers.current(spark, data_dir).mart)


def rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of school proficiency rates."""
    return rates.spread(Layers.current(spark, data_dir).mart)


def tier_median_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median and mean rates of Complete and Partial schools."""
    return rates.complete_against_partial(Layers.current(spark, data_dir).mart)


def example_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three top, three near-median and three bottom schools in ELA."""
    return rates.examples(with_stored_mart(Layers.current(spark, data_dir)).mart)


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of school rates and flag the bin that contains the median."""
    return rates.build_histogram(Layers.current(spark, data_dir).mart)


def suppression_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and its eight reports, and return all report metrics in one DataFrame."""
    warehouse = Warehouse.temporary(spark)
    layers = store_mart(warehouse, Layers.current(spark, data_dir))
    return combine_metrics(publish_reports(warehouse, layers), REPORTS, "report")
