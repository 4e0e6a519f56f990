"""Test that storing and revising results shuffles only the changed rows, not the whole table."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, format_string, lit, sequence, when

from rollmark.operators.merge import upsert, upsert_stored
from rollmark.operators.screening import CONFLICT_REASON, deduplicate_and_validate
from rollmark.plans.jobs import revisions
from rollmark.plans.jobs.quarantine import build_quarantined
from rollmark.plans.models.build import build_models, store_raw
from rollmark.plans.models.layers import RAW_ASSESSMENTS, Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.models.screens import validate_results
from rollmark.sources.tables import ASSESSMENT_REVISIONS, REVISIONS_SCHEMA, read_table
from tests import samples
from tests.comparison import assert_matches_definition, assert_rows
from tests.metrics import count_scanned_rows
from tests.samples import result, revision, school

N_SCHOOLS = 5000
SCHOOL_CODE = "01I000007"


def shuffled_rows(df) -> int:
    """Execute the query and return the row count of its largest shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack, max_rows = [execution.executedPlan()], 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max_rows


@pytest.fixture
def layers(spark, many_partitions):
    base = samples.layers(spark, [result(SCHOOL_CODE)], [school("01I000", 7, 20)])
    replicated_df = base.raw_assessments.withColumn(
        "number", explode(sequence(lit(1), lit(N_SCHOOLS)))
    )
    results_df = replicated_df.withColumn(
        "full_code", format_string("01I%06d", "number")
    ).drop("number")
    return Layers(results_df, base.raw_enrollment)


@pytest.fixture
def feed(spark):
    return samples.make_df(
        spark, [revision(1, 0, result(SCHOOL_CODE, advanced=500.0))], REVISIONS_SCHEMA
    )


def test_merge_does_not_shuffle_unchanged_results(warehouse, layers, feed, monkeypatch):
    stored_df = warehouse.replace(RAW_ASSESSMENTS, layers.raw_assessments)
    merged_dfs = []
    corrections = revisions.record_revisions(warehouse, feed)
    monkeypatch.setattr(
        warehouse,
        "rewrite",
        lambda table, buckets, transform: merged_dfs.append(transform(stored_df)),
    )
    revisions.merge_into_results(warehouse, corrections)
    assert 0 < shuffled_rows(merged_dfs[0]) < 10
    assert_rows(
        merged_dfs[0].groupBy("revision_id").count(), [(1, 1), (None, N_SCHOOLS - 1)]
    )


def test_saturated_join_filter_does_not_change_upsert_result(spark, monkeypatch):
    monkeypatch.setattr("rollmark.operators.joins.FILTER_WORDS", 4)
    target_df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS k", "id AS v")
    changes_df = spark.range(0, 600, 5).selectExpr("nullif(id, 0) AS k", "-id AS v")
    assert_rows(
        *(
            merge(target_df, changes_df, ["k"], col("v") % 2 != 0)
            for merge in (upsert_stored, upsert)
        )
    )


def test_quarantine_report_does_not_shuffle_unquarantined_results(
    warehouse, layers, feed
):
    build_quarantined(warehouse, store_raw(warehouse, layers))
    report_df = revisions.apply_feed_to_quarantine(warehouse, feed)
    assert 0 < shuffled_rows(report_df) < 10
    assert_rows(report_df.select("school_code", "status"), [(SCHOOL_CODE, "new")])


def test_bucketed_write_does_not_shuffle(warehouse, layers, monkeypatch):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    warehouse.n_buckets = 4
    warehouse.replace(RAW_ASSESSMENTS, layers.raw_assessments)
    assert list(map(shuffled_rows, written_dfs)) == [0]
    assert_rows(
        warehouse.read(RAW_ASSESSMENTS, [1]),
        layers.raw_assessments.filter("pmod(xxhash64(full_code), 4) = 1"),
    )


def test_validation_scans_input_once(spark, odd_dir, many_partitions):
    assert (
        len(
            count_scanned_rows(validate_results(Layers.current(spark, odd_dir).results))
        )
        == 1
    )


def test_exact_duplicates_invalid_rows_and_null_keys_are_not_conflicts(spark):
    expected = [
        ("copied", 1, 3, None),
        ("spoiled", 1, 1, None),
        ("spoiled", -1, 2, "negative"),
        ("disputed", 1, 2, CONFLICT_REASON),
        ("disputed", None, 1, CONFLICT_REASON),
        ("disputed", -1, 1, "negative"),
        ("", 3, 1, None),
        (None, 1, 2, None),
        (None, 2, 1, None),
    ]
    df = spark.createDataFrame(
        [(k, v) for k, v, n_copies, _ in expected for _ in range(n_copies)],
        "k string, v int",
    )
    reject_reason = when(col("v") < 0, "negative")
    assert_rows(deduplicate_and_validate(df, ["k"], reject_reason), expected)
    assert deduplicate_and_validate(df.limit(0), ["k"], reject_reason).isEmpty()


def test_quarantine_report_distinguishes_withdrawn_from_released_without_scanning_results(
    spark, warehouse
):
    results = [
        result(code, grade=grade, advanced=999.0)
        for code in (SCHOOL_CODE, None)
        for grade in ("03", "04", "05")
    ]
    build_quarantined(
        warehouse,
        store_raw(
            warehouse, samples.layers(spark, results * 2, [school("01I000", 7, 20)])
        ),
    )
    changes = [
        revision(1, 0, result(SCHOOL_CODE)),
        revision(2, 1, result(SCHOOL_CODE), "delete"),
        revision(3, 0, result(SCHOOL_CODE, grade="04"), "delete", delay_hours=99),
        revision(4, 1, result(SCHOOL_CODE, grade="04")),
        revision(
            5, 0, result(SCHOOL_CODE, grade="05", report_subgroup="ELL"), "delete"
        ),
        revision(
            6,
            2,
            result(SCHOOL_CODE, grade="04", education_agency_type="District"),
            "delete",
        ),
        revision(7, 2, result(SCHOOL_CODE, grade="04"), "DELETE"),
        revision(8, 0, result(SCHOOL_CODE, grade="06"), "delete"),
        revision(9, 0, result(None), "delete"),
    ]
    report_df = revisions.apply_feed_to_quarantine(
        warehouse, samples.make_df(spark, changes * 2, REVISIONS_SCHEMA)
    )
    assert_rows(
        report_df.select("grade", "status"),
        [("03", "withdrawn"), ("04", "released"), ("05", "held")],
    )
    assert not [path for path in report_df.inputFiles() if RAW_ASSESSMENTS.name in path]


def test_first_feed_selects_affected_mart_rows_once(
    spark, warehouse, odd_dir, many_partitions, monkeypatch
):
    build_models(warehouse, store_raw(warehouse, Layers.current(spark, odd_dir)))
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        written_dfs[path] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    revisions.apply_feed(warehouse, read_table(spark, odd_dir, ASSESSMENT_REVISIONS))
    [latest_in_scope_df] = [
        df for path, df in written_dfs.items() if warehouse.root not in path
    ]
    assert len(count_scanned_rows(latest_in_scope_df)) == 1
    # One scan each of results and enrollment, and three of the latest revisions (mart keys, cell keys and rows).
    assert len(count_scanned_rows(written_dfs[warehouse.folders(MART)[-1]])) == 5


def test_incremental_mart_matches_full_build_after_edge_case_and_empty_feeds(
    spark, warehouse, odd_dir
):
    build_models(warehouse, store_raw(warehouse, Layers.current(spark, odd_dir)))
    feed_df = read_table(spark, odd_dir, ASSESSMENT_REVISIONS)
    for predicate in ("revision_id % 2 = 0", "revision_id % 4 != 0", "false"):
        revisions.apply_feed(warehouse, feed_df.filter(predicate))
    assert_matches_definition(warehouse.read(MART), odd_dir, "revised_mart")
