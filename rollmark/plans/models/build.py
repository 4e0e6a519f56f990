"""Persist table layers and record metadata for view layers.

Views are not materialized. Once built, a view is bound to its warehouse and reflects its current raw tables.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rollmark.plans.models.layers import (
    BUILT_MODELS,
    CELLS,
    LAYER_NAMES,
    MODEL_NAMES,
    RAW_ASSESSMENTS,
    RAW_ENROLLMENT,
    SERVED_GRADES,
    STG_ASSESSMENTS,
    STG_ENROLLMENT,
    VIEW_NAMES,
    Layers,
    built_models,
)
from rollmark.plans.models.mart import MART, SUBGROUP_MART, build_subgroup_mart
from rollmark.session import run_concurrently, create_local_df
from rollmark.sources import tables
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Warehouse

RAW_TABLES = (RAW_ASSESSMENTS, RAW_ENROLLMENT)

MODEL_DESCRIPTIONS = {
    STG_ASSESSMENTS: "A published result of a school, a district or the state, for a subject, grade and subgroup.",
    STG_ENROLLMENT: "A school's line of the enrollment sheet, with a head count for each grade from 3 to 8.",
    SERVED_GRADES: "A grade in which a school has students, with their number.",
    CELLS: "A result that a school should have for a subject and grade, with what was published for it, if anything.",
    MART.name: "A school's weighted rate in one subject, with a tier for how much of its data was withheld.",
}


def store_raw(warehouse: Warehouse, layers: Layers) -> Layers:
    """Open both inputs, overwrite both raw tables, and return layers backed by the stored data."""
    assessments = layers.raw_assessments
    enrollment = layers.raw_enrollment
    stored_tables = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(RAW_ASSESSMENTS, assessments),
        lambda: warehouse.replace(RAW_ENROLLMENT, enrollment),
    )
    return Layers(*stored_tables)


def link_raw(warehouse: Warehouse, data_dir: str) -> Layers:
    """Link the raw tables in a data directory into the warehouse without copying them."""
    for table in RAW_TABLES:
        warehouse.link(
            table, tables.table_path(data_dir, table.name), tables.SCHEMAS[table.name]
        )
    return Layers.loaded(warehouse)


def store_mart(warehouse: Warehouse, layers: Layers) -> Layers:
    """Overwrite the mart and return layers that use the stored table."""
    return layers.with_stored(mart=warehouse.replace(MART, layers.rebuilt_mart))


def store_subgroup_mart(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Overwrite the subgroup mart and return the stored table."""
    return warehouse.replace(
        SUBGROUP_MART, build_subgroup_mart(layers.head_counts, layers.stg_assessments)
    )


def record_models(
    warehouse: Warehouse, models: Iterable[str] = MODEL_NAMES, is_screened: bool = False
) -> None:
    """Record the given models (all by default) as built in the warehouse metadata."""
    rows = [(model, MODEL_DESCRIPTIONS[model], is_screened) for model in models]
    metadata = create_local_df(
        warehouse.spark, rows, "model string, description string, is_screened boolean"
    )
    write = warehouse.replace if len(rows) == len(MODEL_NAMES) else warehouse.add
    write(BUILT_MODELS, metadata.coalesce(1))


def build_models(warehouse: Warehouse, layers: Layers) -> Layers:
    """Overwrite the mart, record the build, and register all seven layers as SQL views."""
    built_layers, _, _ = run_concurrently(
        warehouse.spark,
        lambda: store_mart(warehouse, layers),
        lambda: record_models(warehouse),
        lambda: _register_upstream_views(layers),
    )
    built_layers.expose(MART.name)
    return built_layers


def get_existing_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the layers loaded or built in this warehouse, keyed by name. Session temp views are ignored."""
    existing_layers = {
        table.name: warehouse.read(table)
        for table in (*RAW_TABLES, MART)
        if warehouse.exists(table)
    }
    if all(table.name in existing_layers for table in RAW_TABLES):
        base_layers = Layers(*(existing_layers[table.name] for table in RAW_TABLES))
        views = [
            record
            for record in built_models(warehouse).values()
            if record.model in VIEW_NAMES
        ]
        existing_layers |= {
            view.model: (
                base_layers.screened() if view.is_screened else base_layers
            ).named(view.model)
            for view in views
        }
    return existing_layers


def register_warehouse_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the warehouse's layers as temp views and drop the views of any missing layers."""
    existing_layers = get_existing_layers(warehouse)
    for name in LAYER_NAMES:
        if name in existing_layers:
            existing_layers[name].createOrReplaceTempView(name)
        else:
            warehouse.spark.catalog.dropTempView(name)
    return existing_layers


def with_stored_mart(layers: Layers) -> Layers:
    """Materialize the mart in scratch storage for repeated reads."""
    return layers.with_stored(mart=materialize(layers.rebuilt_mart))


def with_stored_results(layers: Layers) -> Layers:
    """Materialize the in-scope results (about a tenth of the raw rows) for repeated reads."""
    return layers.with_stored(results=materialize(layers.results))


def _register_upstream_views(layers: Layers) -> None:
    for name in (RAW_ASSESSMENTS.name, RAW_ENROLLMENT.name, *VIEW_NAMES):
        layers.expose(name)
