"""Annual pipeline that builds the mart and its related outputs from delivered files or existing tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmark.plans.jobs.load import load_delivery
from rollmark.plans.jobs.revisions import clear_revisions
from rollmark.plans.models.build import build_models, store_raw
from rollmark.plans.models.layers import Layers
from rollmark.plans.quality.declared import run_tests
from rollmark.plans.reports.analysis import publish_reports
from rollmark.session import run_concurrently
from rollmark.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

TEST_RESULTS = Table("test_results")


def replace_annual_data(warehouse: Warehouse, layers: Layers) -> Layers:
    """Overwrite the raw tables, views and mart with another year's data."""
    loaded = store_raw(warehouse, layers)
    clear_revisions(warehouse)
    return build_models(warehouse, loaded)


def record_test_results(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Run the declared tests, write their results, and log a warning for each failed test."""
    results = warehouse.replace(TEST_RESULTS, run_tests(layers))
    for test in results.filter(~col("passed")).collect():
        logger.warning(
            "%s of %s(%s) has %d failures",
            test.test_name,
            test.model,
            test.column_names,
            test.failures,
        )
    return results


def run_delivery(
    warehouse: Warehouse, results_folder: str, workbooks_folder: str
) -> Layers:
    """Load a delivery, build the models, record test results and publish reports. Failed tests only log warnings."""
    load_result = load_delivery(warehouse, results_folder, workbooks_folder)
    layers = build_models(warehouse, load_result.layers)
    run_concurrently(
        warehouse.spark,
        lambda: record_test_results(warehouse, layers),
        lambda: publish_reports(warehouse, layers),
    )
    return layers
