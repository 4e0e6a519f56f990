"""Query entry points that run the additional analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.analysis import areas, comparisons, disclosure, method, protection
from rollmark.plans.models.layers import Layers


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted rates and coverage tiers for districts, counties and the state."""
    return areas.compute_area_coverage(Layers.current(spark, data_dir))


def rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lower and upper bounds on each district's rate, accounting for suppressed results."""
    return areas.compute_district_bounds(Layers.current(spark, data_dir))


def reconcile_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published district totals with rates rebuilt from school cells."""
    return areas.compare_published_to_rebuilt(Layers.current(spark, data_dir))


def school_rank_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Complete school's rank within its district, along with the district median."""
    return comparisons.rank_within_district(Layers.current(spark, data_dir).mart)


def nearest_peer_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Complete school, find the three Complete schools in the same district with the closest enrollment."""
    return comparisons.find_size_peers(Layers.current(spark, data_dir).mart)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current year's mart with the prior year's."""
    return comparisons.compute_yearly_change(
        Layers.prior(spark, data_dir).mart, Layers.current(spark, data_dir).mart
    )


def subgroup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proficiency gap between each subgroup and all students, per district."""
    return comparisons.compute_district_gaps(Layers.current(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how tiers change under alternative thresholds or enrollment-based coverage."""
    return method.compute_alternative_tiers(Layers.current(spark, data_dir).mart)


def weighted_vs_simple_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's weighted rate with the unweighted mean of its grade-level rates."""
    return method.compute_weighting_effect(Layers.current(spark, data_dir))


def suppression_by_cell_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppression rates by grade and cell size."""
    return method.summarize_suppression_by_cell_size(Layers.current(spark, data_dir))


def disclosure_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the suppressed cells that can be recovered by subtraction from published totals."""
    return disclosure.compute_cell_exposure(Layers.current(spark, data_dir))


def complementary_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fewest additional totals to withhold so subtraction cannot recover a suppressed cell."""
    return protection.select_totals_to_withhold(Layers.current(spark, data_dir))
