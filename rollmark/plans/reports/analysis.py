"""Suppression analysis: eight reports built from one stored mart."""

from pyspark.sql import DataFrame

from rollmark.plans.bundles import mart_output, publish_outputs
from rollmark.plans.models.layers import Layers
from rollmark.plans.reports import rates, tiers
from rollmark.sources.warehouse import Warehouse

REPORTS = {
    "tier_distribution": mart_output(
        tiers.schools_per_tier, "suppression_flag", "subject"
    ),
    "tier_totals": mart_output(tiers.rows_per_tier, "suppression_flag"),
    "enrollment_coverage": mart_output(
        tiers.students_per_tier, "suppression_flag", "subject"
    ),
    "suppression_bias": mart_output(rates.complete_only_bias, "subject"),
    "rate_distribution": mart_output(rates.spread, "subject"),
    "suppression_by_size": mart_output(tiers.tiers_per_size, "size_bucket"),
    "tier_median_comparison": mart_output(
        rates.complete_against_partial, "subject", "suppression_flag"
    ),
    "example_schools": mart_output(rates.examples, "position", "pick_no"),
}


def publish_reports(warehouse: Warehouse, layers: Layers) -> dict[str, DataFrame]:
    """Write each report to `reports/<name>` with its own schema and sort order. The mart is not modified."""
    return publish_outputs(warehouse, layers, REPORTS, "reports")
