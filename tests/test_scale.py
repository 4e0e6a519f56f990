"""Test the optimizations for large, skewed data: scan pruning, minimal shuffles and hot key splitting."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    spark_partition_id,
)

from rollmark.catalog import all_queries
from rollmark.operators.checks import ROW_COUNT_COLUMN, find_duplicate_combinations
from rollmark.operators.coverage import flag_missing
from rollmark.operators.joins import join_lookup
from rollmark.operators.merge import get_latest_per_key, upsert
from rollmark.operators.neighbours import find_nearest_by_size
from rollmark.operators.ranking import (
    quantile,
    build_frequency_table,
    with_running_count,
)
from rollmark.plans.analysis import disclosure
from rollmark.plans.audit.counts import step_factors
from rollmark.plans.models.layers import Layers
from rollmark.schools import GRADES
from tests import samples
from tests.comparison import assert_matches_definition, assert_rows
from tests.metrics import collect_operator_metrics
from tests.samples import result, school

# Lower the thresholds so that Spark plans a few hundred kilobytes the way it would plan gigabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 64,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_final_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


@pytest.fixture
def hot_rows(spark, settings):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(LARGE_DATA_SETTINGS):
        yield spark.range(0, 150_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS k", "double(xxhash64(id)) AS v"
        )


def test_mart_prunes_scans_and_shuffles_each_input_once(spark, given_dir, settings):
    with settings({**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": 2000}):
        plan = get_final_plan(Layers.current(spark, given_dir).mart)
    assert plan.count("Exchange") == plan.count("FileScan") == 2
    for pushed_filter in (
        "EqualTo(education_agency_type,School)",
        "EqualTo(report_subgroup,All)",
        "In(grade_level",
        "In(indicator_subtype",
    ):
        assert pushed_filter in plan
    assert not [
        column
        for column in ("below_basic", "indicator_value", "gr_09")
        if column in plan
    ]


def test_report_prunes_unused_name_column(spark, given_dir):
    assert "school_name" not in get_final_plan(
        all_queries()["state_rate"](spark, given_dir)
    )


def test_filter_on_mart_measure_keeps_optimizer_constraints_bounded(worked):
    filtered_df = worked.mart.filter("grades_with_data > 1")
    plan = filtered_df._jdf.queryExecution().optimizedPlan()
    assert (
        max(
            node.constraints().size()
            for node in (plan, plan.child(), plan.child().child())
        )
        < 20
    )


def test_hot_key_on_both_sides_is_aggregated_without_join_fan_out(spark):
    base = samples.layers(spark, [result("01I001105")], [school("01I001", 105, 20)])
    copy_id = explode(sequence(lit(1), lit(200_000)))
    layers = Layers(
        base.raw_assessments.withColumn("copy", copy_id),
        base.raw_enrollment.withColumn("copy", copy_id),
    )
    n_pairs = 200_000**2
    assert_rows(
        layers.mart.filter("subject = 'ELA'").select(
            "grades_in_universe", "pct_proficient"
        ),
        [(n_pairs, 30.0)],
    )
    assert (
        step_factors(layers).filter("factor = 2").first().after_n == n_pairs + 200_000
    )


def test_join_to_own_aggregate_splits_hot_key(hot_rows):
    assert "skew=true" in get_final_plan(
        join_lookup(hot_rows, hot_rows.groupBy("k").count(), ["k"])
    )


def test_cell_join_splits_hot_key_on_either_side(spark, hot_rows):
    unique_df = (
        spark.range(150_000)
        .groupBy(expr("id % 150000").alias("k"))
        .agg(avg("id").alias("w"))
    )
    assert "skew=true" in get_final_plan(flag_missing(unique_df, hot_rows, ["k"], "v"))
    assert (
        get_final_plan(flag_missing(hot_rows, unique_df, ["k"], "w")).count("skew=true")
        == 2
    )


def test_upsert_splits_hot_key(hot_rows):
    changes_df = get_latest_per_key(hot_rows.filter("k % 2 = 1"), ["k"], col("v"))
    assert "skew=true" in get_final_plan(upsert(hot_rows, changes_df, ["k"]))


def test_duplicate_check_splits_hot_key_across_balanced_partitions(hot_rows, settings):
    duplicates_df = find_duplicate_combinations(hot_rows, ["k"])
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        assert "skewed" in get_final_plan(duplicates_df).partition("partial_")[2]
    assert_rows(duplicates_df, [(0, 50_000)])


def test_grain_check_shuffles_results_once(spark, given_dir):
    check_df = all_queries()["check_unique_grain"](spark, given_dir)
    n_results = Layers.current(spark, given_dir).raw_assessments.count()
    assert (
        sum(
            n > n_results / 2
            for n in collect_operator_metrics(
                check_df, "Exchange", "shuffleRecordsWritten"
            )
        )
        == 1
    )


def test_duplicate_check_splits_hot_key_in_stored_table(hot_rows, settings):
    duplicates_df = find_duplicate_combinations(hot_rows, ["k"], is_stored=True)
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        assert "skewed" in get_final_plan(duplicates_df)
    assert (
        max(
            collect_operator_metrics(
                duplicates_df, "BroadcastHashJoin", "numOutputRows"
            )
        )
        <= 100_000
    )
    assert_rows(duplicates_df, [(0, 50_000)])


def test_duplicate_check_does_not_sort_fully_duplicated_stored_table(spark):
    duplicates_df = find_duplicate_combinations(
        spark.range(100_000).selectExpr("id % 50000 AS k"), ["k"], is_stored=True
    )
    assert "row_number" not in get_final_plan(duplicates_df)
    assert_rows(duplicates_df.groupBy("n").count(), [(2, 50_000)])


@pytest.mark.parametrize("hot_factor", [0, 1 << 15], ids=["all hot", "none hot"])
def test_edge_case_keys_in_stored_table_are_counted_exactly(
    spark, monkeypatch, hot_factor
):
    monkeypatch.setattr("rollmark.operators.checks.HOT_FACTOR", hot_factor)
    monkeypatch.setattr("rollmark.operators.checks.MAX_ROWS_PER_KEY", 10)
    keys = [
        (None, None),
        (None, None),
        ("", None),
        (None, ""),
        ("ab", "c"),
        ("a", "bc"),
        *[("", "")] * 3,
    ]
    df = spark.createDataFrame(
        [(*key, 1) for key in keys] + [("x", "y", 4)],
        f"a string, b string, {ROW_COUNT_COLUMN} long",
    )
    duplicates = [(None, None, 2), ("", "", 3)]
    for input_df, expected in (
        (df.drop(ROW_COUNT_COLUMN), duplicates),
        (df, [*duplicates, ("x", "y", 4)]),
        (df.limit(0), []),
    ):
        assert_rows(
            find_duplicate_combinations(input_df, ["a", "b"], is_stored=True), expected
        )


def test_group_ranking_is_exact_across_partitions(spark, many_partitions):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 3) AS g", "id div 3 AS place"
    )
    ranked_df = with_running_count(df, ["g"], ["place"]).withColumn(
        "task", spark_partition_id()
    )
    assert ranked_df.filter("n_before = place AND n_group = 10000").count() == 30_000
    assert (
        ranked_df.filter("n_before >= 0")
        .groupBy("g", "task")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


def test_distributed_quantiles_match_builtin_percentile(hot_rows):
    levels = [0.0, 0.1, 1 / 3, 0.5, 0.99, 1.0]
    df = hot_rows.withColumn("g", col("v") > 0)
    actual_df = (
        build_frequency_table(df, ["g"], col("k"))
        .groupBy("g")
        .agg(*map(quantile, levels))
    )
    assert_rows(
        actual_df, df.groupBy("g").agg(*(percentile("k", level) for level in levels))
    )


def test_nearest_by_size_limits_tied_candidates_before_shuffle(spark, settings):
    with settings(LARGE_DATA_SETTINGS):
        df = spark.range(0, 60_000, numPartitions=8).selectExpr(
            "id", "string(id div 60000) AS g", "if(id < 59990, 7, id) AS size"
        )
        peers_df = find_nearest_by_size(df, ["g"], "size", "id", [], 3)
        plan = get_final_plan(peers_df)
        assert "row_number(), 4, Partial" in plan and "skew=true" in plan
        assert_rows(
            peers_df.filter("id IN (1, 59990)").select("id", "peer_no", "peer.id"),
            [
                (1, 1, 0),
                (1, 2, 2),
                (1, 3, 3),
                *((59990, n, 59990 + n) for n in (1, 2, 3)),
            ],
        )


@pytest.mark.parametrize(
    "name",
    [
        "rate_distribution",
        "rate_histogram",
        "example_schools",
        "school_rank_in_district",
        "nearest_peer_schools",
        "disclosure_exposure",
    ],
)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, many_partitions, name):
    assert_matches_definition(all_queries()[name](spark, odd_dir), odd_dir, name)


def test_cell_exposure_resolves_long_differencing_chains(spark, tmp_path):
    rng = random.Random(2)
    suppressed = {
        ("00I000", site): GRADES[max(site - 1, 0) : site + 1]
        for site in range(len(GRADES) + 1)
    }
    suppressed |= {
        (f"01I{district:03d}", site): rng.sample(GRADES, rng.choice([1, 2, 2, 3]))
        for district in range(300)
        for site in range(rng.randrange(1, 8))
    }
    enrollment = [
        school(*key, *(5 * (grade in grades) for grade in GRADES))
        for key, grades in suppressed.items()
    ]
    totals = [
        result(f"{district}{site:03d}", grade="All")
        for district, site in suppressed
        if (district, site) != ("00I000", 6)
    ]
    totals += [
        result(code, grade=grade, education_agency_type="District")
        for code in dict(suppressed.keys())
        for grade in GRADES
    ]
    published = [
        row
        for row in totals
        if row["full_code"].startswith("00") or rng.random() < 0.85
    ]
    data_dir = samples.write_tables(
        tmp_path, raw_assessments=published, raw_enrollment=enrollment
    )

    exposure_df = disclosure.compute_cell_exposure(Layers.current(spark, data_dir))
    assert_matches_definition(exposure_df, data_dir, "disclosure_exposure")
    assert exposure_df.agg(F.max("exposed_round")).first()[0] == 2 * len(GRADES)
