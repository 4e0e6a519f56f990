"""Tests that each data quality check passes on a clean build and detects its injected fault."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from rollmark.operators import checks, profiles, reconcile
from rollmark.operators.suites import DataQualityError
from rollmark.plans.audit import means
from rollmark.plans.audit.queries import reconciliation_audit
from rollmark.plans.audit.reconciliation import DETAILS, SUMMARIES
from rollmark.plans.jobs.annual import replace_annual_data
from rollmark.plans.models.build import store_raw
from rollmark.plans.models.layers import BUILT_MODELS, Layers
from rollmark.plans.models.mart import MART
from rollmark.plans.quality import nulls, rules
from rollmark.plans.quality.declared import run_tests
from rollmark.plans.quality.queries import quality_report
from rollmark.plans.quality.verification import Expectations, verify
from rollmark.session import create_local_df
from rollmark.sources.warehouse import Warehouse
from tests import samples
from tests.comparison import assert_matches_definition, assert_rows, run_sql
from tests.samples import EXAMPLE_MART, result, school

INVALID_ROWS = [
    (None, None, "X", "DX", 1, 1, 5.0, 9, 9, None),
    ("91I001105", "Reading", "X", "DX", 1, 1, 101.0, 9, 9, "Unknown"),
    ("92I001105", "Reading", "X", "DX", 1, 1, -1.0, 9, 9, "No Data"),
    ("01I001105", "ELA", "X", "DX", 1, 2, None, 9, 18, "Complete"),
]


@pytest.fixture
def faulty(spark, worked):
    """Return the example layers with a mart that violates every rule."""
    return worked.with_stored(
        mart=create_local_df(
            spark, EXAMPLE_MART + INVALID_ROWS, worked.mart.schema.toNullable()
        )
    )


def test_declared_tests_count_failures_in_invalid_mart(faulty):
    failures_df = (
        run_tests(faulty)
        .filter("NOT passed")
        .select("test_name", "column_names", "failures")
    )
    expected = [
        *(
            ("not_null", column, 1)
            for column in ("school_code", "subject", "suppression_flag")
        ),
        *(("accepted_values", column, 1) for column in ("subject", "suppression_flag")),
        ("accepted_range", "pct_proficient", 2),
        ("null_iff_no_data", "pct_proficient", 2),
        ("unique_combination", "school_code,subject", 1),
    ]
    assert_rows(failures_df, expected)


def test_failing_rows_retain_all_columns(warehouse, faulty):
    assert (
        nulls.check_required_columns(warehouse, faulty).filter("NOT passed").count()
        == 3
    )
    assert_rows(
        nulls.check_null_rules(warehouse, faulty).filter("n_rows = 12"),
        [("mart_rate", 12, 1, 1)],
    )
    assert warehouse.read(
        nulls.get_failures_table("not_null", "stg_enrollment")
    ).isEmpty()
    assert_rows(
        warehouse.read(nulls.get_failures_table("not_null", MART.name)),
        [
            (*INVALID_ROWS[0], column)
            for column in ("school_code", "subject", "suppression_flag")
        ],
    )
    assert_rows(
        warehouse.read(nulls.get_failures_table("null_iff", MART.name)),
        [
            (*INVALID_ROWS[2], "mart_rate", "unexpected_value"),
            (*INVALID_ROWS[3], "mart_rate", "unexpected_null"),
        ],
    )
    assert_rows(
        checks.find_out_of_range_rows(faulty.mart, "pct_proficient"), INVALID_ROWS[1:3]
    )


def test_domain_check_reports_both_missing_and_extra_values(faulty):
    differences_df = checks.find_domain_differences(
        faulty.mart, "subject", ["ELA", "Math", "Science"]
    )
    assert_rows(
        differences_df, [("Science", "missing"), ("Reading", "extra"), (None, "extra")]
    )


def test_tier_rules_catch_wrong_labels(faulty):
    violations_df = rules.tier_rule_counts(faulty.mart).filter(
        "basis = 'grades' AND violations > 0"
    )
    assert_rows(
        violations_df.select("suppression_flag", "violations"),
        [("Complete", 1), ("No Data", 1)],
    )


def test_recomputation_detects_modified_rate(worked):
    modified_df = worked.mart.withColumn(
        "pct_proficient", expr("pct_proficient + if(school_name = 'C', 0.5, 0)")
    )
    mismatches_df = means.recomputed_rates(worked.with_stored(mart=modified_df)).filter(
        "difference != 0"
    )
    assert_rows(mismatches_df, [("03E003005", "ELA", 30.0, 30.5, -0.5)])


def test_detects_dropped_rows_and_invalid_weights(spark):
    weights_df = create_local_df(spark, [(5,), (0,), (None,)], "weight int")
    assert_rows(profiles.predicate_profile(weights_df, col("weight") > 0), [(3, 1, 2)])
    assert_rows(
        reconcile.check_dropped_rows(
            weights_df, weights_df.filter("weight > 0"), col("weight").isNull()
        ),
        [(3, 1, 1, False)],
    )


@pytest.mark.parametrize(("matched", "passed"), [(9500, True), (9499, False)])
def test_match_rate_is_compared_before_rounding(spark, matched, passed):
    assert_rows(
        reconcile.check_match_rate(spark.range(10_000), spark.range(matched), "id", 95),
        [(10_000, matched, 95.0, passed)],
    )


@pytest.fixture
def sound_build(spark, tmp_path):
    """Return a warehouse in an isolated Spark session, plus expectations under which all 20 checks pass."""
    reported_grade_counts = [3, 3, 3, 2, 2, 1, 0]
    results = [
        result(f"01I00110{site}", subject, grade, name=f"S{site}")
        for site, n in enumerate(reported_grade_counts)
        for subject in ("ELA", "Mathematics")
        for grade in ("All", "03", "04", "05")[: n + 1]
    ]
    warehouse = Warehouse(spark.newSession(), tmp_path)
    enrollment = [
        school("01I001", 100 + site, 20, 20, 20)
        for site in range(len(reported_grade_counts))
    ]
    replace_annual_data(warehouse, samples.layers(warehouse.spark, results, enrollment))
    return warehouse, Expectations(
        len(results), len(enrollment), "S0", mart_rows_above=13
    )


def get_failed_check_numbers(verification) -> list[int]:
    return [
        number
        for number, finding in enumerate(verification.findings.values(), start=1)
        if not finding.passed
    ]


def test_verification_passes_valid_build_and_reports_failed_checks(sound_build):
    warehouse, expectations = sound_build
    verify(warehouse, expectations).raise_if_failed()
    with pytest.raises(
        DataQualityError,
        match="17 of 20 checks passed.*has 1 rows.*exceeds 14.*S3 is Complete",
    ):
        verify(
            warehouse,
            replace(
                expectations,
                assessment_rows=1,
                mart_rows_above=14,
                spot_check_school="S3",
            ),
        ).raise_if_failed()


def test_verification_continues_after_missing_view_and_invalid_mart(
    sound_build, faulty
):
    warehouse, expectations = sound_build
    warehouse.replace(
        BUILT_MODELS, warehouse.read(BUILT_MODELS).filter("model != 'stg_enrollment'")
    )
    warehouse.replace(MART, faulty.mart)
    assert get_failed_check_numbers(verify(warehouse, expectations)) == [
        4,
        10,
        11,
        12,
        13,
        14,
        15,
        17,
        18,
        19,
    ]


def test_evaluation_error_fails_only_affected_checks(sound_build):
    warehouse, expectations = sound_build
    warehouse.replace(MART, warehouse.read(MART).drop("school_name"))
    assert get_failed_check_numbers(verify(warehouse, expectations)) == [19, 20]


def test_verification_ignores_views_from_another_warehouse(sound_build, tmp_path):
    built_warehouse, expectations = sound_build
    other_warehouse = Warehouse(built_warehouse.spark, tmp_path / "other")
    assert verify(other_warehouse, expectations).summary() == "0 of 20 checks passed"
    store_raw(other_warehouse, Layers.loaded(built_warehouse))
    assert get_failed_check_numbers(verify(other_warehouse, expectations)) == [
        *range(3, 8),
        *range(10, 21),
    ]


@pytest.mark.parametrize("folder", ["given_dir", "odd_dir", "empty_dir"])
def test_quality_report_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_definition(
        quality_report(spark, data_dir).drop("check_name", "detail"),
        data_dir,
        "quality_verdicts",
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_reconciliation_audit_includes_all_detail_and_summary_metrics(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (name, "", "n_rows", float(len(run_sql(data_dir, f"FROM ${name}"))))
        for name in DETAILS
    ]
    for name, (_, key_columns, _) in SUMMARIES.items():
        for row in run_sql(data_dir, f"FROM ${name}").to_pylist():
            row_key = "|".join(row.pop(column) for column in key_columns)
            expected += [
                (name, row_key, measure, None if value is None else float(value))
                for measure, value in row.items()
            ]
    assert_rows(reconciliation_audit(spark, data_dir), expected)
