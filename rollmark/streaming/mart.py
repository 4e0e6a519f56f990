"""Incrementally update the stored mart from a stream of results or revisions.

Each micro-batch reads only the buckets of the affected schools and writes only their mart rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollmark.operators.joins import semi_join
from rollmark.plans.jobs import revisions
from rollmark.plans.models.build import build_models
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import MART, SCHOOL_GRID, build_school_mart
from rollmark.plans.models.scope import MART_SCOPE
from rollmark.plans.models.staging import stage_assessments
from rollmark.schools import MART_KEY
from rollmark.session import run_concurrently, create_local_df
from rollmark.sources.tables import RESULTS_SCHEMA, REVISIONS_SCHEMA
from rollmark.sources.warehouse import Table, Warehouse
from rollmark.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    stream_parquet,
    write_rows,
    write_updates,
)

RESULTS_STREAM = "results"
REVISIONS_STREAM = "revisions"

EXPECTED_HEAD_COUNTS = Table("static/head_counts", bucketed_by="school_code")
INVALID_REVISIONS = Table("quarantine/streamed_revisions")


def start_results_stream(
    warehouse: Warehouse,
    results_folder: str,
    enrollment_df: DataFrame,
    trigger_config: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep the mart consistent with a full build over the results received so far. Every school starts as No Data.

    The state store has one fixed-size entry per mart row, with a slot for each grade. Enrollment is snapshotted on
    the first run.
    """
    results_df = stream_parquet(
        warehouse.spark, results_folder, RESULTS_SCHEMA, trigger_config
    )
    if not warehouse.has_checkpoint(RESULTS_STREAM):
        initial_layers = Layers(
            create_local_df(warehouse.spark, [], RESULTS_SCHEMA), enrollment_df
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(EXPECTED_HEAD_COUNTS, initial_layers.head_counts),
            lambda: warehouse.replace(MART, initial_layers.mart),
        )

    def upsert_mart_rows(updates_df: DataFrame, label: str) -> None:
        head_counts_df = warehouse.read(
            EXPECTED_HEAD_COUNTS, warehouse.buckets_of(updates_df, "school_code")
        )
        warehouse.add(
            MART,
            build_school_mart(
                semi_join(head_counts_df, updates_df, MART_KEY), updates_df
            ),
            label,
        )

    agg_df = SCHOOL_GRID.observed(MART_SCOPE.results(stage_assessments(results_df)))
    return write_updates(
        agg_df, warehouse, RESULTS_STREAM, trigger_config, upsert_mart_rows
    )


def start_revisions_stream(
    warehouse: Warehouse, feed_folder: str, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep a loaded warehouse's mart consistent with a full build that includes the revisions received so far.

    Invalid revisions are quarantined. The stream is stateless and shares the table of latest revisions with
    `revisions.apply_feed`, so the two can be run alternately, but it does not modify the raw results.
    """
    feed_df = stream_parquet(
        warehouse.spark, feed_folder, REVISIONS_SCHEMA, trigger_config
    )
    if not warehouse.exists(MART):
        build_models(warehouse, Layers.loaded(warehouse))

    def apply_revisions(batch: DataFrame, label: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: revisions.update_mart(
                warehouse, revisions.upsert_latest_revisions(warehouse, batch), label
            ),
            lambda: warehouse.add(
                INVALID_REVISIONS, revisions.get_invalid_revisions(batch), label
            ),
        )

    return write_rows(
        feed_df, warehouse, REVISIONS_STREAM, trigger_config, apply_revisions
    )
