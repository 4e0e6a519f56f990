"""Groups of named outputs that are published together, such as all reports or all audits."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollmark.operators.reshape import flatten_metrics, union_with_label
from rollmark.plans.models.layers import Layers
from rollmark.session import run_concurrently
from rollmark.sources.warehouse import Table, Warehouse


class Output(NamedTuple):
    """An output definition: the function that computes it from a build, and its key columns."""

    compute: Callable[[Layers], DataFrame]
    key: tuple[str, ...] = ()
    needs_only_mart: bool = False


def mart_output(
    report_fn: Callable[[DataFrame], DataFrame], *key_columns: str
) -> Output:
    """Define an output that depends only on the mart."""
    return Output(
        lambda layers: report_fn(layers.mart), key_columns, needs_only_mart=True
    )


def publish_outputs(
    warehouse: Warehouse, layers: Layers, outputs: Mapping[str, Output], folder: str
) -> dict[str, DataFrame]:
    """Write the outputs concurrently to `<folder>/<name>` tables and return the stored results by name."""

    def write_output(name: str) -> DataFrame:
        return warehouse.replace(
            Table(f"{folder}/{name}"), outputs[name].compute(layers)
        )

    return dict(
        zip(
            outputs,
            run_concurrently(
                warehouse.spark, *(partial(write_output, name) for name in outputs)
            ),
            strict=True,
        )
    )


def combine_metrics(
    results: Mapping[str, DataFrame], outputs: Mapping[str, Output], label_column: str
) -> DataFrame:
    """Union the metrics of the given outputs into one table, with each output's name in `label_column`."""
    return union_with_label(
        {
            name: flatten_metrics(results[name], output.key)
            for name, output in outputs.items()
        },
        label_column,
    )
