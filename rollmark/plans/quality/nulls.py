"""Nullability checks that count violations and store the failing rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from rollmark.operators import checks, profiles
from rollmark.operators.reshape import union_with_label, union_all
from rollmark.plans.models.layers import STG_ASSESSMENTS, STG_ENROLLMENT, Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.quality.summaries import (
    null_rules,
    get_model_with_percentages,
    summary,
)
from rollmark.schools import MART_KEY
from rollmark.session import run_concurrently
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Table, Warehouse

# Identifying columns that must be non-null in each model.
REQUIRED_COLUMNS = {
    STG_ENROLLMENT: ("school_code",),
    MART.name: (*MART_KEY, "suppression_flag"),
    STG_ASSESSMENTS: ("school_code", "agency_type", "subject_raw", "grade", "subgroup"),
}


def null_rule_counts(layers: Layers) -> DataFrame:
    """Count unexpected nulls and unexpected values for each null rule."""
    return union_all(
        summary(layers, model).select(inline("null_rules")) for model in null_rules()
    )


def get_failures_table(check_type: str, model: str) -> Table:
    """Return the table that stores a model's failing rows for a check type."""
    return Table(f"offenders/{check_type}/{model}")


def check_required_columns(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Count nulls in each required column and store each model's failing rows."""
    counts_by_model = {
        model: profiles.count_nulls(layers.named(model), columns)
        for model, columns in REQUIRED_COLUMNS.items()
    }
    counts_df = materialize(union_with_label(counts_by_model, "model"))
    failures_by_model = {
        model: checks.find_null_rows(layers.named(model), columns)
        for model, columns in REQUIRED_COLUMNS.items()
    }
    _store_failures(
        warehouse,
        "not_null",
        failures_by_model,
        failing={row.model for row in counts_df.collect() if not row.passed},
    )
    return counts_df


def check_null_rules(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Count violations of each null rule and store each model's failing rows with their violation type."""
    counts_df = materialize(null_rule_counts(layers))
    rules_by_model = null_rules()
    failed_rules = {
        row.check_name
        for row in counts_df.collect()
        if row.unexpected_values or row.unexpected_nulls
    }
    failures_by_model = {
        model: checks.find_null_iff_violations(
            get_model_with_percentages(layers, model), rules
        )
        for model, rules in rules_by_model.items()
    }
    _store_failures(
        warehouse,
        "null_iff",
        failures_by_model,
        failing={
            model
            for model, rules in rules_by_model.items()
            if failed_rules & rules.keys()
        },
    )
    return counts_df


def _store_failures(
    warehouse: Warehouse,
    check_type: str,
    failures_by_model: Mapping[str, DataFrame],
    failing: set[str],
) -> None:
    """Overwrite each model's failures table. Models that passed get an empty table without being rescanned."""
    writes = [
        partial(
            warehouse.replace,
            get_failures_table(check_type, model),
            df.filter(lit(model in failing)),
        )
        for model, df in failures_by_model.items()
    ]
    run_concurrently(warehouse.spark, *writes)
