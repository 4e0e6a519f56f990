"""Test the models against a hand-computed example and check their invariants with property-based tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollmark.functions.tiers import TIERS
from rollmark.plans.models import queries
from rollmark.plans.models.layers import LAYER_NAMES
from rollmark.plans.models.mart import build_subgroup_mart
from rollmark.schools import GRADES
from tests import samples
from tests.comparison import assert_rows, to_tuples
from tests.samples import result, school

SITES = (105, 110, 505)
head_counts = st.lists(st.integers(0, 200), min_size=6, max_size=6)
enrollments = st.dictionaries(st.sampled_from(SITES), head_counts, min_size=1)
cell_keys = st.tuples(
    st.sampled_from(SITES),
    st.sampled_from(["ELA", "Mathematics"]),
    st.sampled_from(GRADES),
)
published = st.dictionaries(cell_keys, st.floats(0, 100), min_size=8)
hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def build_mart_by_key(spark, rates: dict, enrollment: dict, extra_results=()) -> dict:
    results = [
        result(f"01I001{site}", subject, grade, rate, 0.0)
        for (site, subject, grade), rate in rates.items()
    ]
    schools = [school("01I001", site, *counts) for site, counts in enrollment.items()]
    mart_df = samples.layers(spark, [*results, *extra_results], schools).mart
    return {(row.school_code, row.subject): row for row in mart_df.collect()}


def test_mart_matches_worked_example(worked):
    assert_rows(worked.mart, samples.EXAMPLE_MART)


def test_cells_distinguish_structural_from_explicit_suppression(worked):
    counts_df = worked.cells.groupBy(
        "is_explicitly_suppressed", "is_structurally_suppressed", "is_suppressed"
    ).count()
    assert_rows(
        counts_df,
        [(False, False, False, 7), (True, False, True, 2), (False, True, True, 7)],
    )


def test_build_registers_every_layer_as_sql_view(spark, worked_dir):
    session = spark.newSession()
    queries.school_subject_proficiency(session, worked_dir)
    assert [
        session.sql(f"SELECT count(*) FROM {name}").first()[0] for name in LAYER_NAMES
    ] == [14, 6, 14, 5, 8, 16, 8]


def test_duplicate_join_keys_on_both_sides_fan_out(spark):
    results = [
        result("01I001105", advanced=10),
        result("01I001105", advanced=30),
        result("01I001105", advanced=None),
    ]
    layers = samples.layers(
        spark, results, [school("01I001", 105, 10, 7), school("01I001", 105, 30)]
    )
    assert_rows(
        layers.mart.filter("subject = 'ELA'"),
        [("01I001105", "ELA", "A", "DA", 4, 7, 40.0, 80, 127, "Partial")],
    )
    assert layers.cells.filter("subject = 'ELA'").count() == 7


def test_school_name_is_minimum_by_code_point_over_served_grades(spark):
    names = {"03": "\U0001f3eb", "04": "Ａ", "05": "A"}
    results = [
        result("01I001105", grade=grade, name=name) for grade, name in names.items()
    ]
    mart_df = samples.layers(spark, results, [school("01I001", 105, 10, 10)]).mart
    assert to_tuples(mart_df.filter("subject = 'ELA'").select("school_name")) == [
        ("Ａ",)
    ]


def test_subgroup_mart_expects_each_subgroup_in_every_served_grade(worked):
    mart_df = build_subgroup_mart(worked.head_counts, worked.stg_assessments)
    assert mart_df.count() == 7 * len(samples.EXAMPLE_MART)
    assert_rows(
        mart_df.filter("suppression_flag != 'No Data'"),
        [("04I004110", "Math", "ELL", 1, 1, 30.0, 15, 15, "Complete")],
    )


@hypothesis_settings
@given(published, enrollments)
def test_rate_is_bounded_by_cell_rates_and_invariant_to_weight_scaling(
    spark, rates, enrollment
):
    mart = build_mart_by_key(spark, rates, enrollment)
    scaled = build_mart_by_key(
        spark,
        rates,
        {site: [7 * count for count in counts] for site, counts in enrollment.items()},
    )
    for (code, subject), row in mart.items():
        cell_rates = [
            rate
            for (site, label, _), rate in rates.items()
            if code.endswith(str(site)) and label.startswith(subject)
        ]
        assert (
            row.pct_proficient is None
            or min(cell_rates) - 1e-9 <= row.pct_proficient <= max(cell_rates) + 1e-9
        )
        assert scaled[code, subject].pct_proficient == pytest.approx(row.pct_proficient)


@hypothesis_settings
@given(published, enrollments)
def test_mart_ignores_out_of_scope_results(spark, rates, enrollment):
    overrides = [
        {"report_subgroup": "ELL"},
        {"education_agency_type": "District"},
        {"subject": "Math"},
        {"grade": "3"},
    ]
    out_of_scope = [
        result(f"01I001{site}", **override) for site in SITES for override in overrides
    ]
    assert build_mart_by_key(
        spark, rates, enrollment, out_of_scope
    ) == build_mart_by_key(spark, rates, enrollment)


@hypothesis_settings
@given(published, enrollments)
def test_suppressing_results_never_improves_tier(spark, rates, enrollment):
    before = build_mart_by_key(spark, rates, enrollment)
    after = build_mart_by_key(spark, dict(list(rates.items())[::2]), enrollment)
    assert after.keys() == before.keys()
    assert all(
        TIERS.index(after[key].suppression_flag) >= TIERS.index(row.suppression_flag)
        for key, row in before.items()
    )


def test_score_overflow_in_unserved_grade_does_not_affect_rate(spark):
    results = [
        samples.result("01I001105"),
        samples.result("01I001105", grade="04", advanced=1e308, proficient=1e308),
    ]
    mart_df = samples.layers(spark, results, [samples.school("01I001", 105, 20)]).mart
    assert_rows(
        mart_df.select("subject", "pct_proficient"), [("ELA", 30.0), ("Math", None)]
    )
