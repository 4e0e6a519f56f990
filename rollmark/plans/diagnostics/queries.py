"""Query entry points for input diagnostics on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.diagnostics import content, exclusions, identity, sketches
from rollmark.plans.models.layers import Layers


def scope_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw results by outcome: used, or the rule that excluded them."""
    return exclusions.build_exclusion_funnel(Layers.current(spark, data_dir))


def results_outside_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-scope results with no matching enrollment."""
    return exclusions.find_unexpected_results(Layers.current(spark, data_dir))


def site_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out of a join on the site code alone, showing why the composite key is needed."""
    return identity.count_site_collisions(Layers.current(spark, data_dir))


def key_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely result codes for unmatched enrollment schools."""
    return identity.find_repair_candidates(Layers.current(spark, data_dir))


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools published under more than one name."""
    return identity.find_conflicting_names(
        Layers.current(spark, data_dir).school_results
    )


def indicator_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the publisher's indicator value with percent proficient."""
    return content.compare_indicator_to_rate(
        Layers.current(spark, data_dir).stg_assessments
    )


def source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added labels, removed labels and missing scores relative to the prior year."""
    return content.detect_label_drift(
        Layers.prior(spark, data_dir).stg_assessments,
        Layers.current(spark, data_dir).stg_assessments,
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of school rates for each subject, grade and subgroup."""
    return sketches.estimate_rate_quantiles(
        Layers.current(spark, data_dir).school_results
    )


def approx_distinct_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct schools and districts that publish each subject and subgroup."""
    return sketches.estimate_distinct_schools(
        Layers.current(spark, data_dir).school_results
    )


def approx_key_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between enrollment and result codes per county."""
    layers = Layers.current(spark, data_dir)
    return sketches.estimate_code_overlap(layers.stg_enrollment, layers.school_results)
