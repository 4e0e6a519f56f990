"""Tests for batch job outputs, input validation and recovery from interrupted runs."""

from pathlib import Path

import pytest

from rollmark.plans.jobs import queries, revisions
from rollmark.plans.jobs.annual import TEST_RESULTS, replace_annual_data, run_delivery
from rollmark.plans.jobs.gated import BuildFailed, build_gated
from rollmark.plans.jobs.load import REJECTED_RECORDS, load_delivery
from rollmark.plans.jobs.quarantine import (
    QUARANTINED_ENROLLMENT,
    QUARANTINED_RESULTS,
    build_quarantined,
)
from rollmark.plans.models.layers import RAW_ASSESSMENTS, RAW_ENROLLMENT, Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.reports.analysis import REPORTS
from rollmark.sources.tables import RESULTS_SCHEMA, REVISIONS_SCHEMA
from rollmark.sources.warehouse import Table
from tests import samples
from tests.comparison import assert_rows
from tests.samples import (
    EXAMPLE_ENROLLMENT,
    EXAMPLE_MART,
    EXAMPLE_RESULTS,
    result,
    revision,
    school,
)
from tests.stops import reopen_warehouse, stopped_at


@pytest.fixture
def delivery(tmp_path):
    """Write the example dataset as individual files, along with synthetic malformed inputs."""
    results = {
        "first.csv": samples.make_results_csv(EXAMPLE_RESULTS[:6]) + "too,short\n",
        "second.csv": samples.make_results_csv(EXAMPLE_RESULTS[6:]),
        "empty.csv": "",
    }
    workbooks = {
        "first.xlsx": samples.make_enrollment_workbook(EXAMPLE_ENROLLMENT[:2]),
        "second.xlsx": samples.make_enrollment_workbook(
            EXAMPLE_ENROLLMENT[2:], shared=True
        ),
        "other.xlsx": samples.make_enrollment_workbook(
            [school("09I009", 105, 30)], sheet="Totals"
        ),
    }
    return samples.write_files(tmp_path / "results", results), samples.write_files(
        tmp_path / "workbooks", workbooks
    )


def test_load_overwrites_both_raw_tables_and_reports_rejects(
    spark, warehouse, delivery
):
    replace_annual_data(
        warehouse,
        samples.layers(spark, [result("99X999105")], [school("99X999", 105, 20)]),
    )
    load_result = load_delivery(warehouse, *delivery)
    assert_rows(
        load_result.summary,
        [("raw_assessments", 14, 3, 1), ("raw_enrollment", 6, 3, 1)],
    )
    assert_rows(Layers.loaded(reopen_warehouse(warehouse)).mart, EXAMPLE_MART)
    assert_rows(
        load_result.rejected_files.select("file_name"),
        [("first.csv",), ("empty.csv",), ("other.xlsx",)],
    )
    assert_rows(
        warehouse.read(REJECTED_RECORDS).dropna(),
        [("csv", "first.csv", "bad_records", "too,short")],
    )


def test_load_writes_nothing_when_input_validation_fails(warehouse, delivery, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run_delivery(warehouse, delivery[0], str(tmp_path / "nowhere"))
    with pytest.raises(Exception, match="other.xlsx has no sheet"):
        load_delivery(warehouse, *delivery, strict=True)
    assert not Path(warehouse.root).exists()


def test_run_delivery_recovers_from_repeated_interruptions(warehouse, delivery):
    for table in (RAW_ENROLLMENT, MART, Table("reports/tier_totals")):
        with stopped_at(table, finished=False):
            run_delivery(reopen_warehouse(warehouse), *delivery)
    run_delivery(reopen_warehouse(warehouse), *delivery)

    reopened = reopen_warehouse(warehouse)
    assert_rows(reopened.read(MART), EXAMPLE_MART)
    assert_rows(reopened.read(TEST_RESULTS).groupBy("passed").count(), [(True, 11)])
    assert all(reopened.exists(Table(f"reports/{name}")) for name in REPORTS)
    totals = [
        ("Complete", 2, 25.0),
        ("Partial", 2, 25.0),
        ("Severely Suppressed", 1, 12.5),
        ("No Data", 3, 37.5),
    ]
    assert_rows(reopened.read(Table("reports/tier_totals")), totals, ordered=True)


def test_bundled_files_load_like_individual_files_and_failed_data_tests_only_warn(
    spark, odd_dir, caplog
):
    assert_rows(
        queries.load_raw(spark, odd_dir),
        [("raw_assessments", 5, 8, 4), ("raw_enrollment", 6, 2, 1)],
    )
    assert_rows(
        queries.rejected_inputs(spark, odd_dir).groupBy("file_kind").count(),
        [("csv", 5), ("workbook", 1)],
    )

    duplicate_files = [
        {"file_name": name, "file_text": samples.make_results_csv(EXAMPLE_RESULTS[:1])}
        for name in ("a.csv", "b.csv")
    ]
    workbooks = [
        {
            "file_name": "a.xlsx",
            "file_bytes": samples.make_enrollment_workbook(EXAMPLE_ENROLLMENT[:1]),
        }
    ]
    folder = samples.write_tables(
        Path(odd_dir, "twice"),
        assessment_files=duplicate_files,
        enrollment_workbooks=workbooks,
    )
    mart = queries.files_to_reports(spark, folder).select(
        "subject", "grades_with_data", "grades_in_universe"
    )
    assert_rows(mart, [("ELA", 2, 3), ("Math", 0, 2)])
    assert "unique_combination of int_school_subject_grade" in caplog.text


def test_annual_load_with_missing_table_writes_nothing(spark, warehouse, tmp_path):
    samples.write_parquet(
        tmp_path / "drop" / "raw_assessments.parquet", EXAMPLE_RESULTS, RESULTS_SCHEMA
    )
    with pytest.raises(FileNotFoundError, match="raw_enrollment"):
        replace_annual_data(warehouse, Layers.current(spark, str(tmp_path / "drop")))
    assert not Path(warehouse.root).exists()


def test_views_reflect_latest_annual_load(spark, warehouse, worked):
    replace_annual_data(
        warehouse,
        samples.layers(spark, [result("99X999105")], [school("99X999", 105, 20)]),
    )
    with stopped_at(RAW_ASSESSMENTS, finished=False):
        replace_annual_data(warehouse, worked)
    replace_annual_data(reopen_warehouse(warehouse), worked)
    assert spark.table("int_school_subject_grade").count() == 16
    assert_rows(spark.table(MART.name), EXAMPLE_MART)


@pytest.mark.parametrize(
    ("results", "enrollment", "statuses"),
    [
        ([], [school(None, 105, 20)], "passed failed skipped skipped skipped"),
        (EXAMPLE_RESULTS[:1], [], "passed passed passed failed skipped"),
    ],
    ids=["school without a code", "repeated result"],
)
def test_failed_quality_gate_preserves_existing_mart(
    spark, warehouse, worked, results, enrollment, statuses
):
    assert build_gated(warehouse, worked).passed
    with pytest.raises(BuildFailed) as exc_info:
        build_gated(
            warehouse,
            samples.layers(
                spark, EXAMPLE_RESULTS + results, EXAMPLE_ENROLLMENT + enrollment
            ),
        )
    assert [
        outcome.status for outcome in exc_info.value.outcome.models.values()
    ] == statuses.split()
    assert_rows(reopen_warehouse(warehouse).read(MART), EXAMPLE_MART)


def test_build_fails_when_mart_data_tests_fail(spark, warehouse):
    with pytest.raises(BuildFailed, match="school_subject_proficiency failed"):
        build_gated(
            warehouse,
            samples.layers(
                spark, [result("01I001105", advanced=999)], [school("01I001", 105, 20)]
            ),
        )


def test_quarantine_records_reason_for_each_row(spark, warehouse):
    enrollment = [
        EXAMPLE_ENROLLMENT[0],
        school(None, 5, 9),
        school("1I001", 5, 9),
        *(school("07I007", 5, n) for n in (8, 9)),
    ]
    results = [
        EXAMPLE_RESULTS[0],
        result(None),
        result("01I001105", advanced=999),
        result("03E003005"),
        result("03E003005", name="Z"),
    ]
    build_quarantined(
        warehouse,
        samples.layers(
            spark, EXAMPLE_RESULTS + results, EXAMPLE_ENROLLMENT + enrollment
        ),
    )

    assert_rows(warehouse.read(MART), EXAMPLE_MART)
    assert_rows(
        warehouse.read(QUARANTINED_ENROLLMENT).select("school_code", "reason"),
        [
            (None, "null_code"),
            ("1I001005", "bad_key_length"),
            *[("07I007005", "conflicting_rows")] * 2,
        ],
    )
    assert_rows(
        warehouse.read(QUARANTINED_RESULTS).select("school_code", "reason"),
        [
            (None, "null_code"),
            ("01I001105", "out_of_range"),
            *[("03E003005", "conflicting_rows")] * 2,
        ],
    )


def test_late_arriving_stale_revision_does_not_undo_delete(spark, warehouse):
    results = samples.make_df(
        spark, [result("A"), result("A"), result("B"), result(None)], RESULTS_SCHEMA
    )
    warehouse.replace(RAW_ASSESSMENTS, results)
    feeds = [
        [
            revision(1, 5, result("A"), "delete"),
            revision(2, 5, result("C", advanced=2)),
            revision(3, 9, result("B"), "DELETE"),
        ],
        [
            revision(4, 4, result("A"), delay_hours=99),
            revision(5, 5, result("C", advanced=None)),
            revision(6, 1, result(None)),
        ],
    ]
    for feed in [*feeds, feeds[0]]:
        corrections = revisions.record_revisions(
            reopen_warehouse(warehouse), samples.make_df(spark, feed, REVISIONS_SCHEMA)
        )
        revisions.merge_into_results(warehouse, corrections)
    results = reopen_warehouse(warehouse).read(RAW_ASSESSMENTS)
    assert_rows(
        results.select("full_code", "advanced", "revision_id"),
        [("B", 10.0, None), (None, 10.0, None), ("C", None, 5)],
    )
    assert_rows(
        warehouse.read(revisions.INVALID_REVISIONS).select("revision_id", "reason"),
        [(3, "bad_change_type"), (6, "null_key")],
    )


def test_incremental_refresh_writes_only_affected_rows_and_matches_full_rebuild(
    spark, warehouse, delivery
):
    replace_annual_data(warehouse, load_delivery(warehouse, *delivery).layers)
    changes = [
        revision(1, 0, EXAMPLE_RESULTS[0], "delete"),
        revision(2, 0, result("02I002105", grade="04", name="B")),
    ]
    feed = samples.make_df(
        spark,
        [*changes, *changes, revision(3, 0, result("77I777105"))],
        REVISIONS_SCHEMA,
    )
    with stopped_at(MART, finished=False):
        revisions.apply_feed(warehouse, feed)

    affected_rows = [
        ("01I001105", "ELA", 1, "Complete", "Partial", 2600 / 112, 20.0),
        ("02I002105", "ELA", 1, "Partial", "Complete", 40.0, 34.0),
    ]
    assert_rows(revisions.apply_feed(reopen_warehouse(warehouse), feed), affected_rows)
    assert (
        spark.read.parquet(reopen_warehouse(warehouse).folders(MART)[-1]).count() == 2
    )
    assert (
        revisions.apply_feed(reopen_warehouse(warehouse), feed)
        .filter("old_rate != new_rate")
        .isEmpty()
    )
    layers = Layers.built(reopen_warehouse(warehouse))
    assert_rows(layers.mart, layers.rebuilt_mart)


def test_revisions_do_not_carry_over_to_next_annual_load(spark, warehouse, worked):
    replace_annual_data(warehouse, worked)
    revisions.apply_feed(
        warehouse,
        samples.make_df(
            spark, [revision(1, 0, EXAMPLE_RESULTS[0], "delete")], REVISIONS_SCHEMA
        ),
    )
    replace_annual_data(warehouse, worked)
    revisions.apply_feed(
        warehouse,
        samples.make_df(spark, [revision(2, 0, EXAMPLE_RESULTS[1])], REVISIONS_SCHEMA),
    )
    assert_rows(warehouse.read(MART), EXAMPLE_MART)
