"""Integration tests for jobs run in sequence against the same warehouse."""

from datetime import date
from pathlib import Path

import pytest

from rollmark.plans.jobs import revisions
from rollmark.plans.jobs.annual import replace_annual_data
from rollmark.plans.jobs.history import read_mart_as_of, publish_history
from rollmark.plans.jobs.inventory import build_column_catalog
from rollmark.plans.jobs.load import REJECTED_RECORDS, load_delivery
from rollmark.plans.jobs.quarantine import QUARANTINED_RESULTS, build_quarantined
from rollmark.plans.models.build import store_raw
from rollmark.plans.models.layers import RAW_ASSESSMENTS, Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.quality.declared import run_tests
from rollmark.sources.tables import ASSESSMENT_REVISIONS, REVISIONS_SCHEMA, read_table
from rollmark.sources.warehouse import Warehouse
from rollmark.streaming.batches import await_all
from rollmark.streaming.files import ingest_result_files
from rollmark.streaming.mart import start_revisions_stream
from tests import samples
from tests.comparison import assert_rows, run_sql
from tests.samples import EXAMPLE_ENROLLMENT, EXAMPLE_RESULTS, result, revision, school
from tests.stops import reopen_warehouse, stopped_at


def make_revisions_df(spark, *rows):
    return samples.make_df(spark, list(rows), REVISIONS_SCHEMA)


def test_file_stream_after_batch_load_ingests_only_new_files(warehouse, tmp_path):
    results_dir = samples.write_files(
        tmp_path / "results",
        {"a.csv": samples.make_results_csv(EXAMPLE_RESULTS), "empty.csv": ""},
    )
    workbooks_dir = samples.write_files(
        tmp_path / "sheets",
        {"a.xlsx": samples.make_enrollment_workbook(EXAMPLE_ENROLLMENT)},
    )
    load_delivery(warehouse, results_dir, workbooks_dir)
    samples.write_files(
        tmp_path / "results",
        {"b.csv": samples.make_results_csv(EXAMPLE_RESULTS[:2]), "_c.csv": "unread"},
    )
    await_all(ingest_result_files(reopen_warehouse(warehouse), results_dir))

    assert_rows(
        warehouse.read(RAW_ASSESSMENTS).groupBy("file_name").count(),
        [("a.csv", 14), ("b.csv", 2)],
    )
    rejects = warehouse.read(REJECTED_RECORDS).select("file_name", "reason")
    assert_rows(rejects, [("empty.csv", "unreadable"), ("_c.csv", "hidden_name")])


def test_quarantine_build_passes_data_tests_after_batch_and_streaming_revisions(
    spark, warehouse, tmp_path
):
    code = "01I001105"
    results = [result(code), result(code, grade="04", advanced=999)]
    input_layers = samples.layers(spark, results, [school("01I001", 105, 20, 20)])
    build_quarantined(warehouse, store_raw(warehouse, input_layers))

    def assert_state(rate: float, quarantined_grade: str) -> None:
        layers = Layers.built(reopen_warehouse(warehouse))
        ela = layers.mart.filter("subject = 'ELA'")
        assert_rows(
            ela.select("pct_proficient", "suppression_flag"), [(rate, "Partial")]
        )
        quarantined = warehouse.read(QUARANTINED_RESULTS)
        assert_rows(
            quarantined.select("grade", "reason"), [(quarantined_grade, "out_of_range")]
        )
        assert_rows(run_tests(layers).groupBy("passed").count(), [(True, 11)])

    valid_feed = make_revisions_df(spark, revision(1, 5, result(code, advanced=15)))
    with stopped_at(MART, finished=False):
        revisions.apply_feed(warehouse, valid_feed)
    revisions.apply_feed(reopen_warehouse(warehouse), valid_feed)
    assert_state(35.0, "04")

    valid_and_invalid_revisions = [
        revision(2, 6, result(code, grade="04")),
        revision(3, 6, result(code, proficient=-99)),
    ]
    samples.write_parquet(
        tmp_path / "feed" / "0.parquet", valid_and_invalid_revisions, REVISIONS_SCHEMA
    )
    await_all(
        start_revisions_stream(reopen_warehouse(warehouse), str(tmp_path / "feed"))
    )
    assert_state(30.0, "03")


def test_single_school_revision_reads_and_writes_only_its_bucket(
    spark, worked, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", n_buckets=64)
    replace_annual_data(warehouse, worked)
    revisions.apply_feed(
        warehouse,
        make_revisions_df(spark, revision(1, 0, EXAMPLE_RESULTS[4], "delete")),
    )
    feed = make_revisions_df(spark, revision(2, 5, EXAMPLE_RESULTS[0], "delete"))
    target_partition = f"bucket={warehouse.buckets_of(feed, 'full_code')[0]}"

    def read_other_bucket_files() -> dict[Path, bytes]:
        files = Path(warehouse.root).rglob("bucket=*/*.parquet")
        return {
            path: path.read_bytes()
            for path in files
            if path.parent.name != target_partition
        }

    # Corrupt the other buckets' files so that any job reading them fails.
    original_files = read_other_bucket_files()
    for path in original_files:
        path.write_bytes(b"not Parquet")
    assert revisions.apply_feed(reopen_warehouse(warehouse), feed).count() == 1
    late_stale_revisions = [revision(3, 1, EXAMPLE_RESULTS[0], delay_hours=99)]
    samples.write_parquet(
        tmp_path / "feed" / "0.parquet", late_stale_revisions, REVISIONS_SCHEMA
    )
    await_all(
        start_revisions_stream(reopen_warehouse(warehouse), str(tmp_path / "feed"))
    )
    assert original_files and read_other_bucket_files().keys() == original_files.keys()

    for path, content in original_files.items():
        path.write_bytes(content)
    layers = Layers.built(reopen_warehouse(warehouse))
    assert layers.raw_assessments.count() == len(EXAMPLE_RESULTS) - 2
    assert_rows(layers.mart, layers.rebuilt_mart)


def test_catalog_descriptions_are_preserved_after_revision(spark, warehouse, worked):
    replace_annual_data(warehouse, worked)
    revisions.apply_feed(
        warehouse,
        make_revisions_df(spark, revision(1, 0, EXAMPLE_RESULTS[7], "delete")),
    )
    columns = {
        (row.model, row.column_name): row
        for row in build_column_catalog(reopen_warehouse(warehouse)).collect()
    }

    assert len(columns) == 40 and all(row.model_description for row in columns.values())
    descriptions = {
        name: row.column_description
        for (model, name), row in columns.items()
        if model == MART.name
    }
    assert descriptions == MART.comments
    assert columns[MART.name, "pct_proficient"][2:6] == (7, "double", 2, 4)
    assert columns[MART.name, "subject"][2:6] == (2, "string", 3, 0)
    assert columns["int_school_subject_grade", "school_name"][2:6] == (
        5,
        "string",
        0,
        8,
    )


def test_history_adds_version_only_on_days_when_row_changes(spark, warehouse):
    code = "01I001105"
    feed = [
        revision(1, 30, result(code, advanced=20)),
        revision(2, 2, result(code, advanced=70), delay_hours=60),
        revision(3, 80, result(code), "delete"),
        revision(4, 81, result(code, advanced=20, name="Renamed")),
        revision(5, 100, result(code), "delete"),
    ]
    layers = samples.layers(spark, [result(code)] * 2, [school("01I001", 105, 20)])
    for rows in (feed, feed[::-1] * 2):
        history = publish_history(warehouse, layers, make_revisions_df(spark, *rows))
    expected = [
        (code, "ELA", 1, None, date(2030, 8, 2), 2, 40, 30.0, "Complete"),
        (code, "ELA", 2, date(2030, 8, 2), date(2030, 8, 5), 1, 20, 40.0, "Complete"),
        (code, "ELA", 3, date(2030, 8, 5), None, 0, None, None, "No Data"),
        (code, "Math", 1, None, None, 0, None, None, "No Data"),
    ]
    assert_rows(history, expected)


def test_as_of_mart_matches_rebuild_from_revisions_received_by_that_date(
    spark, warehouse, odd_dir
):
    publish_history(
        warehouse,
        Layers.current(spark, odd_dir),
        read_table(spark, odd_dir, ASSESSMENT_REVISIONS),
    )
    columns = "school_code, subject, grades_with_data, enrollment_with_data, pct_proficient, suppression_flag"
    for day in (
        date(2030, 7, 1),
        date(2030, 8, 1),
        date(2030, 8, 3),
        date(2030, 8, 23),
        date(2031, 1, 1),
    ):
        rebuild_sql = f"""WITH known AS (FROM assessment_revisions WHERE timezone('UTC', received_at)::DATE <= '{day}')
                      FROM (WITH assessment_revisions AS (FROM known) SELECT {columns} FROM $revised_mart)"""
        assert_rows(
            read_mart_as_of(reopen_warehouse(warehouse), day).select(
                *columns.split(", ")
            ),
            run_sql(odd_dir, rebuild_sql),
        )


def test_apply_feed_requires_existing_build(spark, warehouse, worked):
    store_raw(warehouse, worked)
    with pytest.raises(FileNotFoundError):
        revisions.apply_feed(
            warehouse, make_revisions_df(spark, revision(1, 0, EXAMPLE_RESULTS[0]))
        )
    assert not warehouse.exists(revisions.LATEST_REVISIONS)
