"""Compare sketch estimates with exact results on edge-case data and on inputs that exceed sketch capacity."""

import pytest

from rollmark.plans.diagnostics import queries, sketches
from rollmark.plans.reports.rates import QUANTILE_LEVELS
from tests.comparison import assert_rows, run_sql, to_tuples


def generate_results(spark, start: int, end: int):
    """Generate one result per school ID in [start, end), all in one county, with three schools per district."""
    return spark.range(start, end, numPartitions=7).selectExpr(
        "concat('01', lpad(conv(id div 3, 10, 36), 4, '0'), '10', id % 3) AS school_code",
        "'ELA' AS subject_raw",
        "'03' AS grade",
        "'All' AS subgroup",
        "double(id) AS pct_advanced",
        "0d AS pct_proficient_only",
    )


def test_approx_quantiles_are_within_rank_tolerance_on_edge_cases(spark, odd_dir):
    rates_sql = "SELECT subject_raw, grade, subgroup, list(rate) FROM $school_results WHERE rate NOTNULL GROUP BY ALL"
    rates_by_group = {row[:3]: row[3] for row in to_tuples(run_sql(odd_dir, rates_sql))}
    estimates = queries.approx_rate_quantiles(spark, odd_dir).collect()
    assert {row[:3]: row.n for row in estimates} == {
        key: len(rates) for key, rates in rates_by_group.items()
    }
    for row in estimates:
        for name, level in QUANTILE_LEVELS.items():
            assert (
                sum(rate < row[name] for rate in rates_by_group[row[:3]])
                <= level * row.n + 1
            )
            assert (
                sum(rate <= row[name] for rate in rates_by_group[row[:3]])
                >= level * row.n - 1
            )


def test_small_counts_are_exact(spark, odd_dir):
    schools_sql = """SELECT subject_raw, subgroup, count(*),
                        count(DISTINCT school_code), count(DISTINCT left(school_code, 6))
                 FROM $school_results WHERE rate NOTNULL AND school_code NOTNULL GROUP BY ALL"""
    assert_rows(
        queries.approx_distinct_schools(spark, odd_dir), run_sql(odd_dir, schools_sql)
    )
    overlap_sql = """SELECT left(school_code, 2), count(e), count(r), count(e + r), 100 * count(e + r) / count(e)
                 FROM (SELECT DISTINCT school_code, 1 AS e FROM $stg_enrollment)
                 FULL JOIN (SELECT DISTINCT school_code, 1 AS r FROM $school_results) USING (school_code)
                 WHERE school_code NOTNULL GROUP BY 1 HAVING count(e) > 0"""
    assert_rows(
        queries.approx_key_match_rate(spark, odd_dir), run_sql(odd_dir, overlap_sql)
    )


def test_estimates_on_large_inputs_stay_within_error_bounds(spark):
    results_df = generate_results(spark, 0, 300_000)
    quantiles = sketches.estimate_rate_quantiles(results_df).first()
    assert [quantiles[name] / 300_000 for name in QUANTILE_LEVELS] == pytest.approx(
        list(QUANTILE_LEVELS.values()), abs=0.002
    )

    counts = sketches.estimate_distinct_schools(results_df).first()
    assert counts[-2:] == pytest.approx((300_000, 100_000), rel=0.03)
    assert (
        sketches.estimate_distinct_schools(
            results_df.union(generate_results(spark, 500, 90_000))
        ).first()[-2:]
        == counts[-2:]
    )

    overlap = sketches.estimate_code_overlap(
        generate_results(spark, 200_000, 400_000), results_df
    ).first()
    assert overlap[1:] == pytest.approx((200_000, 300_000, 100_000, 50), rel=0.05)
