"""What a warehouse holds, as any later session finds it there: its layers, and the columns of its models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from rollmark.operators import profiles
from rollmark.operators.reshape import union_with_label
from rollmark.plans.models.build import register_warehouse_views
from rollmark.plans.models.layers import (
    CELLS,
    LAYER_NAMES,
    VIEW_NAMES,
    Layers,
    built_models,
)
from rollmark.plans.models.mart import MART, NAME_COLUMNS, is_complete
from rollmark.plans.quality.declared import declared_tests
from rollmark.session import create_local_df
from rollmark.sources.warehouse import Warehouse

CATALOG_SCHEMA = (
    "model string, column_name string, column_no int, data_type string, n_tests bigint, "
    "model_description string, column_description string"
)


def build_layer_inventory(warehouse: Warehouse) -> DataFrame:
    """Open a warehouse in its session and read each layer by name: its kind, its rows and the mart's Complete ones."""
    spark = warehouse.spark
    found = register_warehouse_views(warehouse)

    def described(name: str) -> DataFrame:
        if name not in found:
            return create_local_df(
                spark,
                [("missing", None, None)],
                "relation_kind string, n bigint, n_complete bigint",
            )
        return spark.table(name).agg(
            lit("view" if name in VIEW_NAMES else "table").alias("relation_kind"),
            count("*").alias("n"),
            (
                count_if(is_complete()) if name == MART.name else lit(None).cast("long")
            ).alias("n_complete"),
        )

    return union_with_label({name: described(name) for name in LAYER_NAMES}, "layer")


def build_column_catalog(warehouse: Warehouse) -> DataFrame:
    """Every column of the stored build's models, with its type, its declared tests, its nulls and the descriptions."""
    layers = Layers.built(warehouse)
    records = built_models(warehouse)
    tests = declared_tests()
    columns = [
        (
            model,
            field.name,
            number,
            field.dataType.simpleString(),
            sum(test.model == model and field.name in test.columns for test in tests),
            record.description,
            field.metadata.get("comment"),
        )
        for model, record in records.items()
        for number, field in enumerate(layers.named(model).schema, start=1)
    ]

    def nulls_of(model: str) -> DataFrame:
        rows = (
            layers.folded_cells(*NAME_COLUMNS)
            if model == CELLS
            else layers.named(model)
        )
        return profiles.count_nulls(rows, layers.named(model).columns)

    catalog = create_local_df(warehouse.spark, columns, CATALOG_SCHEMA)
    counted = catalog.join(
        union_with_label({model: nulls_of(model) for model in records}, "model"),
        ["model", "column_name"],
    )
    return counted.select(*catalog.columns[:5], "n_null", *catalog.columns[5:])
