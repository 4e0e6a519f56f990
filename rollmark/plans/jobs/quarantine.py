"""Quarantine invalid rows before building the mart, so that it passes its data quality tests."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmark.operators import screening
from rollmark.operators.joins import anti_join
from rollmark.operators.suites import DataQualityError
from rollmark.plans.models.build import record_models, with_stored_mart
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.models.screens import validate_enrollment, validate_results
from rollmark.plans.quality.declared import run_tests
from rollmark.schools import MART_KEY
from rollmark.session import run_concurrently
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Table, Warehouse

QUARANTINED_ENROLLMENT = Table("quarantine/enrollment")
QUARANTINED_RESULTS = Table("quarantine/results", bucketed_by="school_code")


class _ValidatedBuild(NamedTuple):
    """A mart that passed all declared tests, and the rows rejected while building it."""

    mart: DataFrame
    bad_enrollment: DataFrame
    bad_results: DataFrame


def _validate_and_test(layers: Layers) -> _ValidatedBuild:
    enrollment, results = run_concurrently(
        layers.spark,
        lambda: materialize(validate_enrollment(layers.stg_enrollment)),
        lambda: materialize(validate_results(layers.results)),
    )
    valid_layers = layers.with_stored(
        stg_enrollment=screening.kept(enrollment), results=screening.kept(results)
    )
    candidate = with_stored_mart(valid_layers)
    failed_tests = run_tests(candidate).filter(~col("passed")).collect()
    if failed_tests:
        raise DataQualityError(
            f"The mart was not published, because these tests fail after quarantine: {failed_tests}"
        )
    return _ValidatedBuild(
        candidate.mart,
        screening.get_rejected_rows(enrollment),
        screening.get_rejected_rows(results),
    )


def build_quarantined(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Quarantine invalid rows with their reasons, build the mart from valid rows, and write it if all tests pass."""
    validated = _validate_and_test(layers)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(QUARANTINED_ENROLLMENT, validated.bad_enrollment),
        lambda: warehouse.replace(QUARANTINED_RESULTS, validated.bad_results),
        lambda: record_models(warehouse, is_screened=True),
    )
    return warehouse.replace(MART, validated.mart)


def revalidate_results(
    warehouse: Warehouse,
    revised: Layers,
    affected_keys: DataFrame,
    buckets: Collection[int],
) -> DataFrame:
    """Revalidate the revised results for the affected mart keys, update the quarantine, and return the tested mart.

    Every rule and test is scoped to a single school, so the rest of the stored mart remains valid.
    """
    validated = _validate_and_test(revised)
    warehouse.rewrite(
        QUARANTINED_RESULTS,
        buckets,
        lambda existing: anti_join(existing, affected_keys, MART_KEY).unionByName(
            validated.bad_results
        ),
    )
    return validated.mart
