"""End-to-end CLI tests, from loading source files to applying revisions to the mart."""

from rollmark.cli import main
from rollmark.plans.models.build import store_raw
from rollmark.plans.models.mart import MART
from rollmark.sources.tables import REVISIONS_SCHEMA
from rollmark.streaming.monitors import DAILY_OUTCOMES
from tests import samples
from tests.comparison import assert_rows


def test_annual_pipeline_end_to_end(spark, tmp_path, capsys):
    rows_with_duplicate = samples.EXAMPLE_RESULTS + samples.EXAMPLE_RESULTS[:1]
    results_dir = samples.write_files(
        tmp_path / "results", {"all.csv": samples.make_results_csv(rows_with_duplicate)}
    )
    workbooks_dir = samples.write_files(
        tmp_path / "sheets",
        {"all.xlsx": samples.make_enrollment_workbook(samples.EXAMPLE_ENROLLMENT)},
    )
    samples.write_parquet(
        tmp_path / "feed" / "0.parquet",
        [samples.revision(1, 0, rows_with_duplicate[0])],
        REVISIONS_SCHEMA,
    )
    warehouse = str(tmp_path / "warehouse")

    assert main(["build", warehouse]) == 2
    assert main(["load", warehouse, results_dir, workbooks_dir]) == 0
    assert (
        main(["verify", warehouse, "--assessment-rows", "15", "--enrollment-rows", "6"])
        == 1
    )
    assert "\n4 of 20 checks passed" in capsys.readouterr().out
    assert (
        main(["history", warehouse, str(tmp_path / "feed")])
        == main(["recall", warehouse, "2030-07-31"])
        == 0
    )
    assert main(["build", warehouse]) == 1
    assert main(["build", warehouse, "--bad-data", "ignore"]) == 0
    assert main(["subgroups", warehouse]) == main(["describe", warehouse]) == 0
    assert main(["test", warehouse]) == 1
    assert main(["revise", warehouse, str(tmp_path / "feed")]) == 0
    assert main(["test", warehouse]) == 0
    assert (
        main(
            [
                "verify",
                warehouse,
                "--assessment-rows",
                "14",
                "--enrollment-rows",
                "6",
                "--spot-check",
                "A",
            ]
        )
        == 1
    )
    assert "16 of 20 checks passed" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                warehouse,
                "SELECT * FROM school_subject_proficiency",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), samples.EXAMPLE_MART)


def test_follow_applies_revisions_and_records_daily_outcomes(
    warehouse, worked, tmp_path
):
    store_raw(warehouse, worked)
    delete_revision = samples.revision(1, 0, samples.EXAMPLE_RESULTS[7], "delete")
    samples.write_parquet(
        tmp_path / "feed" / "0.parquet", [delete_revision], REVISIONS_SCHEMA
    )
    assert main(["follow", warehouse.root, str(tmp_path / "feed")]) == 0
    assert warehouse.read(MART).filter("suppression_flag = 'No Data'").count() == 4
    assert_rows(warehouse.read(DAILY_OUTCOMES).drop("received_date"), [("ok", 1)])


def test_queries_are_listed_and_run_by_name(spark, worked_dir, capsys):
    assert main(["list"]) == 0
    assert "tier_totals" in capsys.readouterr().out
    assert main(["query", "tier_totals", worked_dir]) == 0
    assert "37.5" in capsys.readouterr().out
