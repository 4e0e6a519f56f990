"""Test the streaming jobs across multiple micro-batches, including recovery from a mid-batch failure."""

import random

import pytest

from rollmark.plans.models.build import store_raw
from rollmark.plans.models.layers import RAW_ASSESSMENTS, Layers
from rollmark.plans.models.mart import MART
from rollmark.sources.tables import RESULTS_SCHEMA, REVISIONS_SCHEMA
from rollmark.streaming import files, mart, monitors
from rollmark.streaming.batches import Pace, await_all
from tests import samples
from tests.comparison import assert_matches_definition, assert_rows, run_sql
from tests.stops import reopen_warehouse, stopped_at

ONE_FILE_PER_TRIGGER = Pace(max_files=1)
EDGE_CASE_TABLES = samples.make_edge_case_tables()


@pytest.fixture
def odd(spark, odd_dir):
    return Layers.current(spark, odd_dir)


def run_with_restart(
    warehouse, input_dir, table_name, schema, start_streams, failing_table, finished
) -> list[dict]:
    """Stream randomly ordered rows from three files, fail a write in the second batch, then restart the stream."""
    rows = random.Random(1).sample(
        EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
    )
    samples.write_parquet(input_dir / "0.parquet", rows[0::3], schema)
    await_all(*start_streams(warehouse))
    for part in (1, 2):
        samples.write_parquet(input_dir / f"{part}.parquet", rows[part::3], schema)
    with stopped_at(failing_table, finished):
        await_all(*start_streams(reopen_warehouse(warehouse)))
    await_all(*start_streams(reopen_warehouse(warehouse)))
    return rows


def test_results_stream_updates_mart_across_restart(warehouse, tmp_path, odd, odd_dir):
    def start_streams(sink):
        return [
            mart.start_results_stream(
                sink, str(tmp_path / "in"), odd.raw_enrollment, ONE_FILE_PER_TRIGGER
            )
        ]

    run_with_restart(
        warehouse,
        tmp_path / "in",
        "raw_assessments",
        RESULTS_SCHEMA,
        start_streams,
        MART,
        finished=True,
    )
    assert_matches_definition(
        reopen_warehouse(warehouse).read(MART), odd_dir, "school_subject_proficiency"
    )


def test_mart_reflects_processed_results_while_stream_is_running(
    spark, warehouse, tmp_path, worked
):
    stream = mart.start_results_stream(
        warehouse,
        samples.write_files(tmp_path / "in", {}),
        worked.raw_enrollment,
        Pace(every="1 second"),
    )
    try:
        assert_rows(
            warehouse.read(MART).groupBy("suppression_flag").count(), [("No Data", 8)]
        )
        samples.write_parquet(
            tmp_path / "0.parquet", samples.EXAMPLE_RESULTS[:5], RESULTS_SCHEMA
        )
        (tmp_path / "0.parquet").rename(tmp_path / "in" / "0.parquet")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows(
        warehouse.read(MART),
        samples.layers(
            spark, samples.EXAMPLE_RESULTS[:5], samples.EXAMPLE_ENROLLMENT
        ).mart,
    )


def test_revisions_stream_updates_mart_across_restart(
    warehouse, tmp_path, odd, odd_dir
):
    def start_streams(sink):
        return [
            mart.start_revisions_stream(
                sink, str(tmp_path / "in"), ONE_FILE_PER_TRIGGER
            )
        ]

    store_raw(warehouse, odd)
    rows = run_with_restart(
        warehouse,
        tmp_path / "in",
        "assessment_revisions",
        REVISIONS_SCHEMA,
        start_streams,
        MART,
        finished=False,
    )
    assert_matches_definition(
        reopen_warehouse(warehouse).read(MART), odd_dir, "revised_mart"
    )
    assert reopen_warehouse(warehouse).read(mart.INVALID_REVISIONS).count() == len(
        rows
    ) - len(run_sql(odd_dir, "FROM $valid_revisions"))


@pytest.mark.parametrize("finished", [False, True])
def test_replayed_revisions_are_deduplicated_across_batches(
    warehouse, tmp_path, odd_dir, finished
):
    def start_streams(sink):
        return [
            monitors.count_activity(sink, str(tmp_path / "in"), ONE_FILE_PER_TRIGGER)
        ]

    run_with_restart(
        warehouse,
        tmp_path / "in",
        "assessment_revisions",
        REVISIONS_SCHEMA,
        start_streams,
        monitors.DAILY_ACTIVITY,
        finished,
    )
    assert_matches_definition(
        reopen_warehouse(warehouse).read(monitors.DAILY_ACTIVITY),
        odd_dir,
        "stream_revision_activity",
    )


def test_quality_monitor_accepts_or_rejects_each_row_exactly_once(
    warehouse, tmp_path, odd, odd_dir
):
    def start_streams(sink):
        return [
            monitors.monitor_quality(
                sink, str(tmp_path / "in"), odd.raw_enrollment, ONE_FILE_PER_TRIGGER
            )
        ]

    rows = run_with_restart(
        warehouse,
        tmp_path / "in",
        "assessment_revisions",
        REVISIONS_SCHEMA,
        start_streams,
        monitors.REJECTED_REVISIONS,
        False,
    )
    reopened = reopen_warehouse(warehouse)
    assert_matches_definition(
        reopened.read(monitors.DAILY_OUTCOMES), odd_dir, "stream_quality_monitor"
    )
    accepted_df, rejected_df = (
        reopened.read(table).select("revision_id")
        for table in (monitors.ACCEPTED_REVISIONS, monitors.REJECTED_REVISIONS)
    )
    assert_rows(accepted_df.union(rejected_df), [(row["revision_id"],) for row in rows])


def test_incoming_files_are_tracked_and_ingested_exactly_once(
    warehouse, tmp_path, odd_dir
):
    def write_and_ingest(filenames) -> None:
        input_dir = samples.write_files(
            tmp_path / "in [1]",
            {name: samples.EDGE_CASE_CSV_FILES[name] for name in filenames},
        )
        await_all(files.ingest_result_files(reopen_warehouse(warehouse), input_dir))

    *filenames, empty_filename = samples.EDGE_CASE_CSV_FILES
    write_and_ingest(filenames[:1])
    with stopped_at(files.SEEN_FILES, finished=False):
        write_and_ingest(filenames[1:])
    write_and_ingest([empty_filename])
    assert_matches_definition(
        reopen_warehouse(warehouse).read(RAW_ASSESSMENTS), odd_dir, "scan_results_csv"
    )
    assert_matches_definition(
        files.count_rows_per_file(reopen_warehouse(warehouse)),
        odd_dir,
        "stream_load_results",
    )


def test_stream_rejects_wildcard_filename_to_prevent_duplicate_reads(
    warehouse, tmp_path
):
    for name in ("a.parquet", "b[1].parquet"):
        samples.write_parquet(
            tmp_path / "in" / name,
            EDGE_CASE_TABLES["assessment_revisions"][:3],
            REVISIONS_SCHEMA,
        )
    with pytest.raises(Exception, match="wildcard characters.*b%5B1%5D"):
        await_all(monitors.count_activity(warehouse, str(tmp_path / "in")))
