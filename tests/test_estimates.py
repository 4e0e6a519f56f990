"""Tests that compare estimates with brute-force reference implementations and evaluate models on held-out data."""

import math
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count_distinct, expr

from rollmark.catalog import all_queries
from rollmark.plans.estimates import (
    clusters,
    imputation,
    queries,
    resampling,
    risk,
    small_areas,
)
from rollmark.plans.models.layers import Layers
from rollmark.schools import CELL_KEY, MART_KEY, SIZE_BOUNDS
from tests.comparison import assert_rows, run_sql


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def as_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in pdf.to_dict("records")]


def root_mean_square(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


@pytest.fixture(params=["given_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_raking_matches_reference_implementation(spark, data_dir):
    expected = []
    for subject, cells in query_to_pandas(data_dir, "FROM $credible_cells").groupby(
        "subject"
    ):
        size_bucket = np.searchsorted(
            SIZE_BOUNDS,
            cells.groupby("school_code").enrollment.transform("sum"),
            side="right",
        )
        base_weight = weight = cells.enrollment.where(cells.rate.notna())
        for margin in [cells.school_code.str[:2], cells.grade, size_bucket] * 20:
            weight = (
                weight
                * cells.enrollment.groupby(margin).transform("sum")
                / weight.groupby(margin).transform("sum")
            )
        means = [(w * cells.rate).sum() / w.sum() for w in (base_weight, weight)]
        expected.append(
            (
                subject,
                int(base_weight.count()),
                *means,
                weight.sum(),
                (weight / base_weight).max(),
            )
        )
    assert_rows(queries.raked_state_rate(spark, data_dir), expected)


def test_shrinkage_matches_reference_implementation(spark, data_dir):
    expected = []
    mart = query_to_pandas(
        data_dir,
        "FROM $school_subject_proficiency WHERE pct_proficient BETWEEN -1e-9 AND 100 + 1e-9",
    )
    for _, schools in mart.groupby("subject"):
        rate = schools.pct_proficient
        sampling_variance = 2500 / schools.enrollment_with_data
        prior_mean, prior_variance = rate.mean(), 100
        for _ in range(20):
            reliability = prior_variance / (prior_variance + sampling_variance)
            shrunken = prior_mean + reliability * (rate - prior_mean)
            prior_mean = shrunken.mean()
            prior_variance = (
                (shrunken - prior_mean) ** 2 + reliability * sampling_variance
            ).mean()
        expected += as_rows(
            schools[[*MART_KEY, "pct_proficient"]].assign(
                kept=reliability, shrunken=shrunken
            )
        )
    assert_rows(queries.shrunken_school_rates(spark, data_dir), expected)


def test_grade_adjustment_matches_reference_implementation(spark, data_dir):
    cells = query_to_pandas(data_dir, "FROM $credible_cells WHERE rate IS NOT NULL")

    def weighted_mean_by(column: str, values: pd.Series) -> pd.Series:
        groups = [cells[column], cells.subject]
        return (values * cells.enrollment).groupby(groups).transform(
            "sum"
        ) / cells.enrollment.groupby(groups).transform("sum")

    grade_effect = 0
    for _ in range(25):
        school_effect = weighted_mean_by("school_code", cells.rate - grade_effect)
        grade_effect = weighted_mean_by("grade", cells.rate - school_effect)
    schools = cells.assign(
        observed=weighted_mean_by("school_code", cells.rate), level=school_effect
    ).groupby(list(MART_KEY), as_index=False)
    expected = schools.agg({"rate": "size", "observed": "first", "level": "first"})
    assert_rows(queries.grade_adjusted_rates(spark, data_dir), as_rows(expected))


def test_bias_interval_matches_school_level_bootstrap(
    spark, given_dir, many_partitions
):
    mart = Layers.current(spark, given_dir).mart
    intervals = resampling.estimate_bias_interval(mart).collect()
    assert len(intervals) == 2
    for row in intervals:
        schools = query_to_pandas(
            given_dir,
            f"FROM $school_subject_proficiency WHERE subject = '{row.subject}' AND grades_with_data > 0",
        )
        draw_counts = np.random.default_rng(0).multinomial(
            len(schools), [1 / len(schools)] * len(schools), 2000
        )
        weights = (
            np.vstack([np.ones(len(schools)), draw_counts])
            * schools.enrollment_with_data.to_numpy()
        )
        complete_weights = weights * (schools.suppression_flag == "Complete").to_numpy()
        deltas = complete_weights @ schools.pct_proficient / complete_weights.sum(
            1
        ) - weights @ schools.pct_proficient / weights.sum(1)
        assert (row.n_schools, row.delta_pp) == (
            len(schools),
            pytest.approx(deltas[0], abs=5e-7),
        )
        assert row.std_error == pytest.approx(deltas[1:].std(), rel=0.12)
        assert (row.ci_low, row.ci_high) == pytest.approx(
            [row.delta_pp + sign * 1.96 * row.std_error for sign in (-1, 1)]
        )
    assert_rows(resampling.estimate_bias_interval(mart.repartition(3)), intervals)


def test_audit_sample_has_exact_size_and_is_uniform_and_order_independent(
    spark, many_partitions
):
    sizes = {
        "Complete": (30_001, 301),
        "Partial": (700, 7),
        "Severely Suppressed": (40, 5),
        "No Data": (3, 3),
    }
    strata = [
        f"SELECT format_string('%09d', id) school_code, 'ELA' subject, '{tier}' suppression_flag, "
        f"id / {n} pct_proficient FROM range({n})"
        for tier, (n, _) in sizes.items()
    ]
    mart = spark.sql(
        " UNION ALL ".join([*strata, "SELECT NULL, 'ELA', 'No Data', NULL"])
    )
    sample = resampling.draw_audit_sample(mart)
    counts = sample.groupBy("suppression_flag", "stratum_size", "sample_size").agg(
        count_distinct("school_code")
    )
    assert_rows(
        counts,
        [
            (tier, n, sample_size, sample_size)
            for tier, (n, sample_size) in sizes.items()
        ],
    )
    assert abs(
        sample.where("stratum_size > 1000 AND pct_proficient < 0.5").count() - 301 / 2
    ) < 1.5 * math.sqrt(301)
    assert_rows(resampling.draw_audit_sample(mart.repartition(5)), sample)


def test_imputation_beats_baseline_on_holdout_and_reports_rmse(
    spark, warehouse, given_dir
):
    cells = (
        imputation.publish_imputation(warehouse, Layers.current(spark, given_dir))
        .toArrow()
        .to_pandas()
    )
    assert cells.predicted_rate.between(0, 100).all()
    baseline = (
        cells.pct_proficient.where(cells.data_role == "train")
        .groupby([cells.subject, cells.grade])
        .transform("mean")
    )
    held_out = cells.data_role == "test"
    rmses = [
        root_mean_square((pred - cells.pct_proficient)[held_out])
        for pred in (cells.predicted_rate, baseline)
    ]
    assert rmses[0] < 0.75 * rmses[1]
    assert_rows(
        warehouse.read(imputation.IMPUTATION_ERROR), [(int(held_out.sum()), *rmses)]
    )


def test_imputation_covers_all_non_duplicated_cells_without_holdout_leakage(
    spark, odd_dir
):
    cells = imputation.assign_data_roles(Layers.current(spark, odd_dir))
    unique_key_cells = run_sql(
        odd_dir,
        "FROM $credible_cells QUALIFY count(*) OVER (PARTITION BY school_code, subject, grade) = 1",
    )
    expected = []
    for cell in unique_key_cells.to_pylist():
        key = [cell[column] for column in CELL_KEY]
        role = (
            "withheld"
            if cell["rate"] is None
            else "train" if zlib.crc32("".join(key).encode()) % 5 else "test"
        )
        expected.append((*key, role, cell["enrollment"], cell["pct_proficient"]))
    predictions = imputation.predict_rates(cells)
    assert_rows(
        predictions.where("predicted_rate BETWEEN 0 AND 100").select(*cells.columns),
        expected,
    )

    perturbed = cells.withColumn(
        "pct_proficient", expr("if(data_role = 'train', pct_proficient, 77)")
    )
    assert_rows(
        imputation.predict_rates(perturbed).drop("pct_proficient"),
        predictions.drop("pct_proficient"),
    )


def roc_auc(score: pd.Series, label: pd.Series) -> float:
    return (score.rank()[label].mean() - (label.sum() + 1) / 2) / (~label).sum()


def test_risk_model_reports_correct_auc_and_brier_scores(
    spark, warehouse, data_dir, given_dir
):
    scored = risk.publish_risks(
        warehouse, Layers.prior(spark, data_dir), Layers.current(spark, data_dir)
    )
    cells_sql = """SELECT school_code, subject, grade, max(enrollment), bool_and(is_suppressed) AS hidden
              FROM {} WHERE school_code NOTNULL GROUP BY ALL"""
    assert_rows(
        scored.where("risk BETWEEN 0 AND 1").drop("risk"),
        run_sql(data_dir, cells_sql.format("$int_school_subject_grade")),
    )

    cells = scored.toArrow().to_pandas()
    base_rate = query_to_pandas(
        data_dir, cells_sql.format("$prior_cells")
    ).hidden.mean()
    aucs = [
        roc_auc(score, cells.is_suppressed) for score in (cells.risk, -cells.enrollment)
    ]
    brier_scores = [
        ((pred - cells.is_suppressed) ** 2).mean() for pred in (cells.risk, base_rate)
    ]
    assert_rows(warehouse.read(risk.RISK_QUALITY), [(*aucs, *brier_scores)])
    assert aucs[0] >= aucs[1] - 1e-9
    assert data_dir != given_dir or brier_scores[0] < brier_scores[1] / 2


def test_current_year_results_do_not_leak_into_risk_scores(spark, warehouse, odd_dir):
    prior = Layers.prior(spark, odd_dir)
    current = Layers.current(spark, odd_dir)
    without_results = Layers(
        current.raw_assessments.where("false"), current.raw_enrollment
    )
    assert_rows(
        *(
            risk.publish_risks(warehouse, prior, layers).drop("is_suppressed")
            for layers in (current, without_results)
        )
    )


def test_clusters_are_converged_compact_and_deterministic(
    spark, warehouse, given_dir, many_partitions
):
    clustered = clusters.publish_clusters(
        warehouse, Layers.current(spark, given_dir).mart
    )
    schools = clustered.toArrow().to_pandas()
    features = schools[["ela_rate", "math_rate"]].assign(
        size=np.log(schools.enrollment)
    )
    points = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(schools.cluster_no).mean()
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(1)
    assert list(centroids.index) == list(range(8))
    assert (nearest == schools.cluster_no).mean() > 0.98
    assert compute_inertia(schools.cluster_no) < compute_inertia(
        (points > 0) @ [1, 2, 4]
    )
    profiles = [
        (cluster_no, len(members), *members.mean())
        for cluster_no, members in features.groupby(schools.cluster_no)
    ]
    assert_rows(warehouse.read(clusters.CLUSTER_PROFILES), profiles)
    assert_rows(
        clusters.assign_clusters(clustered.drop("cluster_no").repartition(3)), clustered
    )


def test_clustering_handles_fewer_schools_than_clusters_and_constant_features(spark):
    schools = spark.sql(
        "SELECT string(id) school_code, id * 10d ela_rate, 50d math_rate, 80L enrollment FROM range(3)"
    )
    assert (
        clusters.assign_clusters(schools).select("cluster_no").distinct().count() == 3
    )


def test_small_area_estimates_approximate_unseen_district_totals(spark, given_dir):
    estimates = (
        queries.small_area_subgroup_estimates(spark, given_dir).toArrow().to_pandas()
    )
    # The all-grades total equals the grades 3-8 total only in districts without a high school.
    totals = query_to_pandas(
        given_dir,
        """SELECT school_code AS district_code, subject, subgroup, avg(pct_proficient) AS truth FROM $subject_results
           WHERE agency_type = 'District' AND grade = 'All' AND pct_proficient BETWEEN 0 AND 100
             AND NOT EXISTS (FROM raw_enrollment AS e
                             WHERE e.district_code = school_code AND as_gr_11 BETWEEN 1 AND 2e9)
           GROUP BY ALL""",
    )
    state_mean = estimates.groupby(["subject", "subgroup"]).published_rate.transform(
        "mean"
    )
    joined = estimates.assign(naive=estimates.published_rate.fillna(state_mean)).merge(
        totals
    )
    sparse = joined[joined.cells_published < joined.cells_expected / 4]
    assert len(sparse) > 200
    assert root_mean_square(
        sparse.estimated_rate - sparse.truth
    ) < 0.8 * root_mean_square(sparse.naive - sparse.truth)
    assert sparse.truth.between(sparse.ci_low, sparse.ci_high).mean() > 0.9


def test_intervals_achieve_nominal_coverage_per_subgroup_on_holdout_fold(
    spark, given_dir
):
    larger_dir = str(Path(given_dir).with_name("sf0.1"))
    yearly_layers = Layers.prior(spark, larger_dir), Layers.current(spark, larger_dir)
    trial = (
        small_areas.run_holdout_trial(*yearly_layers, fold=small_areas.TUNING_FOLD + 1)
        .toArrow()
        .to_pandas()
    )
    coverage = (
        trial.truth.between(trial.ci_low, trial.ci_high)
        .groupby(trial.subgroup)
        .agg(["mean", "size"])
    )
    # Both the tuning fold and this one are samples, so the standard error uses twice the binomial variance.
    assert (
        (coverage["mean"] - 0.95).abs()
        < 3 * np.sqrt(2 * 0.95 * 0.05 / coverage["size"])
    ).all(), coverage
    assert len(coverage) == 7


def test_small_area_estimates_preserve_published_rates(spark, odd_dir):
    estimates = (
        queries.small_area_subgroup_estimates(spark, odd_dir).toArrow().to_pandas()
    )
    districts = query_to_pandas(
        odd_dir, "SELECT DISTINCT left(school_code, 6) FROM $credible_cells"
    )
    assert (
        len(estimates)
        == len(estimates.drop_duplicates(["district_code", "subject", "subgroup"]))
        == len(districts) * 2 * 7
    )
    with_data = estimates[estimates.subgroup.isin(["IEP", "Gifted"])]
    assert (
        (0 <= with_data.ci_low)
        & with_data.estimated_rate.between(with_data.ci_low, with_data.ci_high)
        & (with_data.ci_high <= 100)
    ).all()
    fully_published = with_data[with_data.cells_published == with_data.cells_expected]
    assert (
        np.allclose(fully_published.estimated_rate, fully_published.published_rate)
        and (fully_published.std_error == 0).all()
    )
    assert estimates.drop(with_data.index).estimated_rate.isna().all()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in all_queries().items()
        if query.__module__ == queries.__name__
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).isEmpty()
