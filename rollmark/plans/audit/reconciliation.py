"""The full audit suite for a completed build. Findings are only reported and never fail the run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from rollmark.operators.checks import ROW_COUNT_COLUMN
from rollmark.plans.audit import counts, keys, means
from rollmark.plans.bundles import Output, combine_metrics, mart_output, publish_outputs
from rollmark.plans.models.layers import CELLS, RAW_ASSESSMENTS, STG_ASSESSMENTS, Layers
from rollmark.plans.quality import nulls, rules
from rollmark.plans.quality.summaries import summary
from rollmark.plans.reports.analysis import REPORTS
from rollmark.plans.reports.rates import statewide_rate
from rollmark.schools import SCHOOL
from rollmark.session import run_concurrently
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Warehouse

HEADLINE_REPORTS = (
    "tier_totals",
    "suppression_bias",
    "rate_distribution",
    "enrollment_coverage",
    "suppression_by_size",
)

SUMMARIES = {
    **{name: REPORTS[name] for name in HEADLINE_REPORTS},
    "state_rate": mart_output(statewide_rate, "subject"),
    "layer_row_counts": Output(counts.rows_per_layer, ("layer",)),
    "reconcile_cardinality": Output(counts.step_factors, ("step_name",)),
    "reconcile_dropped_rows": Output(counts.total_lines),
    "key_length_profile": Output(keys.code_lengths, ("side",)),
    "key_match_rate": Output(
        lambda layers: keys.school_match_rate(
            layers.stg_enrollment, layers.result_codes
        )
    ),
    "universe_validity": Output(counts.usable_weights, ("model",)),
    "tier_coverage_profile": mart_output(counts.coverage_extremes, "suppression_flag"),
    "check_tier_rules": mart_output(
        rules.tier_rule_counts, "suppression_flag", "basis"
    ),
    "check_null_iff": Output(nulls.null_rule_counts, ("check_name",)),
    "range_profile": Output(counts.percentage_extremes, ("model", "column_name")),
}

# Detail audits return one row per school or per cell.
DETAILS = {
    "unmatched_keys": Output(keys.schools_without_results),
    "weighted_contributions": Output(means.contributions),
    "reconcile_weighted_mean": Output(means.recomputed_rates),
}

AUDITS = DETAILS | SUMMARIES


def _materialize_shared_layers(layers: Layers) -> Layers:
    """Materialize shared inputs once, so that no audit has to scan the raw results or join the cells itself.

    The raw results are scanned three times: for the in-scope results, for the staging summary, and for the row counts
    per school code, which also provide a total that is independent of staging.
    """
    school_code = when(col("education_agency_type") == SCHOOL, col("full_code")).alias(
        "school_code"
    )

    def materialize_cells() -> Layers:
        results_df, enrollment_df = run_concurrently(
            layers.spark,
            lambda: materialize(layers.results),
            lambda: materialize(layers.stg_enrollment),
        )
        stored_layers = layers.with_stored(
            results=results_df, stg_enrollment=enrollment_df
        )
        return stored_layers.with_stored(
            rated_cells=materialize(stored_layers.rated_cells)
        )

    shared_layers, code_counts_df, staging_summary_df = run_concurrently(
        layers.spark,
        materialize_cells,
        lambda: materialize(
            layers.raw_assessments.groupBy(school_code).agg(
                count("*").alias(ROW_COUNT_COLUMN)
            )
        ),
        lambda: _to_local_dataframe(summary(layers, STG_ASSESSMENTS)),
    )
    summaries = {
        RAW_ASSESSMENTS.name: code_counts_df,
        STG_ASSESSMENTS: staging_summary_df,
        CELLS: _to_local_dataframe(summary(shared_layers, CELLS)),
    }
    return shared_layers.with_stored(
        result_codes=code_counts_df.select("school_code"), summaries=summaries
    )


def _to_local_dataframe(single_row_df: DataFrame) -> DataFrame:
    return single_row_df.sparkSession.createDataFrame(single_row_df.toArrow())


def publish_audits(warehouse: Warehouse, layers: Layers) -> dict[str, DataFrame]:
    """Write each audit's full result to `audits/<name>` without modifying the build.

    Mart-only audits run while the shared inputs of the other audits are being materialized.
    """
    mart_audits = {
        name: audit for name, audit in AUDITS.items() if audit.needs_only_mart
    }
    layer_audits = {
        name: audit for name, audit in AUDITS.items() if name not in mart_audits
    }
    layer_results, mart_results = run_concurrently(
        warehouse.spark,
        lambda: publish_outputs(
            warehouse, _materialize_shared_layers(layers), layer_audits, "audits"
        ),
        lambda: publish_outputs(warehouse, layers, mart_audits, "audits"),
    )
    return layer_results | mart_results


def combine_audit_metrics(results: Mapping[str, DataFrame]) -> DataFrame:
    """Combine all summary audit metrics and the row count of each detail audit into one table."""
    row_counts = {
        name: results[name].agg(count("*").alias("n_rows")) for name in DETAILS
    }
    return combine_metrics({**results, **row_counts}, AUDITS, "audit_name")
