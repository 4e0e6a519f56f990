"""Batch job entry points. Each reads a data directory and writes only to its own temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.operators.reshape import union_with_label
from rollmark.plans.audit.counts import rows_per_layer
from rollmark.plans.jobs import revisions
from rollmark.plans.jobs.annual import replace_annual_data, run_delivery
from rollmark.plans.jobs.gated import BuildFailed, build_gated
from rollmark.plans.jobs.history import publish_history
from rollmark.plans.jobs.inventory import build_column_catalog, build_layer_inventory
from rollmark.plans.jobs.load import load_delivery, quarantine_rejects
from rollmark.plans.jobs.quarantine import build_quarantined
from rollmark.plans.models.build import build_models, link_raw, store_mart, store_raw
from rollmark.plans.models.layers import RAW_ASSESSMENTS, Layers
from rollmark.session import run_concurrently, create_local_df
from rollmark.sources import tables
from rollmark.sources.delivery import open_delivery
from rollmark.sources.results_csv import decode_results
from rollmark.sources.warehouse import Warehouse
from rollmark.sources.workbooks import decode_enrollment


def _get_delivery_folders(data_dir: str) -> list[str]:
    return [
        tables.table_path(data_dir, name)
        for name in (tables.ASSESSMENT_FILES, tables.ENROLLMENT_WORKBOOKS)
    ]


def _read_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.ASSESSMENT_REVISIONS)


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into both raw tables, and count loaded rows, input files and rejected files."""
    return load_delivery(
        Warehouse.temporary(spark), *_get_delivery_folders(data_dir)
    ).summary


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivered data that cannot be loaded, and list the affected files with their rejection reasons."""
    result_files, workbooks = (
        open_delivery(spark, folder) for folder in _get_delivery_folders(data_dir)
    )
    decoded = [decode_results(result_files), decode_enrollment(workbooks)]
    return quarantine_rejects(Warehouse.temporary(spark), *decoded)


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from delivered files to published reports, and return the stored mart."""
    return run_delivery(
        Warehouse.temporary(spark), *_get_delivery_folders(data_dir)
    ).mart


def replace_annual_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load last year, overwrite it with this year, reload this year, and count rows per layer after each load."""
    warehouse = Warehouse.temporary(spark)
    current = Layers.current(spark, data_dir)
    loads = enumerate([Layers.prior(spark, data_dir), current, current], start=1)
    return union_with_label(
        {
            load_no: rows_per_layer(replace_annual_data(warehouse, layers))
            for load_no, layers in loads
        },
        "load_no",
    )


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated build for last year and then this year in the same warehouse, and report each model's outcome."""
    warehouse = Warehouse.temporary(spark)

    def build_and_report(layers: Layers) -> DataFrame:
        try:
            return build_gated(warehouse, layers).report(spark)
        except BuildFailed as exc:
            return exc.outcome.report(spark)

    layers_by_year = {
        "prior": Layers.prior(spark, data_dir),
        "current": Layers.current(spark, data_dir),
    }
    return union_with_label(
        {year: build_and_report(layers) for year, layers in layers_by_year.items()},
        "drop_name",
    )


def quarantined_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would fail the declared tests, and publish a mart built from the valid rows."""
    return build_quarantined(
        Warehouse.temporary(spark), Layers.current(spark, data_dir)
    )


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections and withdrawals into the raw results table, and return it."""
    warehouse = Warehouse.temporary(spark)
    warehouse.link(
        RAW_ASSESSMENTS,
        tables.table_path(data_dir, RAW_ASSESSMENTS.name),
        tables.RESULTS_SCHEMA,
    )
    revisions.merge_into_results(
        warehouse,
        revisions.record_revisions(warehouse, _read_revision_feed(spark, data_dir)),
    )
    return warehouse.read(RAW_ASSESSMENTS)


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, incrementally refresh the rows affected by revisions, and report their old and new values."""
    warehouse = Warehouse.temporary(spark)
    layers = Layers.current(spark, data_dir)
    recorded_revisions, _, _ = run_concurrently(
        spark,
        lambda: revisions.record_revisions(
            warehouse, _read_revision_feed(spark, data_dir)
        ),
        lambda: store_raw(warehouse, layers),
        lambda: store_mart(warehouse, layers),
    )
    return revisions.refresh_affected_rows(warehouse, recorded_revisions)


def rescreen_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revision feed to a quarantined build, and report which results enter and leave quarantine."""
    warehouse = Warehouse.temporary(spark)
    layers = Layers.current(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store_raw(warehouse, layers),
        lambda: build_quarantined(warehouse, layers),
    )
    return revisions.apply_feed_to_quarantine(
        warehouse, _read_revision_feed(spark, data_dir)
    )


def mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each mart row as revisions arrive."""
    return publish_history(
        Warehouse.temporary(spark),
        Layers.current(spark, data_dir),
        _read_revision_feed(spark, data_dir),
    )


def durable_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build and revise a warehouse, and return the layer inventory seen by a new session after each step."""
    warehouse = Warehouse.temporary(spark)
    inventories = {}
    steps = {
        "loaded": lambda: store_raw(warehouse, Layers.current(spark, data_dir)),
        "built": lambda: build_models(warehouse, Layers.loaded(warehouse)),
        "revised": lambda: revisions.apply_feed(
            warehouse, _read_revision_feed(spark, data_dir)
        ),
    }

    def collect_inventory(session: SparkSession, root: str) -> DataFrame:
        layer_inventory = build_layer_inventory(Warehouse(session, root))
        return create_local_df(
            spark, layer_inventory.collect(), layer_inventory.schema.toNullable()
        )

    for stage, step in steps.items():
        step()
        new_session = spark.newSession()
        inventories[stage] = collect_inventory(new_session, warehouse.root)
    inventories["other"] = collect_inventory(
        new_session, Warehouse.temporary(spark).root
    )
    return union_with_label(inventories, "stage")


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five models with their descriptions, and return the column catalog of the persisted build."""
    warehouse = Warehouse.temporary(spark)
    build_models(warehouse, link_raw(warehouse, data_dir))
    return build_column_catalog(Warehouse(spark, warehouse.root))
