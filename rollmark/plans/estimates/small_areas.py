"""Small-area estimation of subgroup rates and their uncertainty for districts with mostly suppressed subgroup results.

Published subgroup cells are used as is. Suppressed cells are imputed from two much better estimated components:

* level: the cell's all-students rate or, if that is also suppressed, the mean rate for its grade plus a district
  effect, estimated from all grades in both years and pooled across districts;
* gap: the subgroup's difference from all students, estimated from the district's cells in both years where both rates
  are published, and pooled the same way. Gaps are assumed constant in log odds, so in points they narrow near 0 and 100.

Gap uncertainty is calibrated per subgroup: the published cells of a third of the schools are held out and predicted,
and the variance is scaled to reach 95% interval coverage. Suppressed groups are smaller than any published group, so
their sampling variance is also floored at the binomial variance for their estimated size.

Only school-level rows are used, so the publisher's district totals remain available for independent validation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rollmark.functions.aggregates import sum_or_zero, weighted_mean
from rollmark.functions.codes import extract_district_code
from rollmark.functions.labels import explode_rows
from rollmark.functions.numbers import Z_SCORE_95, clip, within
from rollmark.operators.pooling import summarize_areas, shrink_to_group_mean
from rollmark.operators.reshape import union_with_label
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.scope import Scope
from rollmark.schools import ALL_STUDENTS, CELL_KEY, MIN_PUBLISHED_GROUP_SIZE, SUBGROUPS
from rollmark.session import run_concurrently
from rollmark.sources.scratch import materialize

DISTRICT_KEY = ["district_code", "subject"]
AREA_KEY = [*DISTRICT_KEY, "subgroup"]
RATE_COLUMNS = {
    ALL_STUDENTS: "all_rate",
    **{name: f"rate_{index}" for index, name in enumerate(SUBGROUPS)},
}
N_FOLDS, TUNING_FOLD = 3, 0
# Minimum held-out districts needed to estimate a 95th percentile. With fewer, a subgroup's variance is left unscaled.
MIN_TUNING_AREAS = 40


def estimate_subgroup_rates(prior: Layers, current: Layers) -> DataFrame:
    """Estimate this year's rate per district, subject and subgroup, including those with no published results.

    `published_rate` uses only published cells. `estimated_rate` covers all cells, weighted by total grade
    enrollment. Its standard error and 95% interval width reflect the suppressed cells, and are zero if there are none.
    If no district publishes a subgroup, there is nothing to pool and the estimate is null.
    """
    cells = _combine_yearly_cells(prior, current)
    levels, gaps = _fit_calibrated_components(cells)
    return _estimate_area_rates(
        _with_variance_factor(
            _unpivot_subgroup_rates(cells).filter(col("year") == "current")
        ),
        levels,
        gaps,
    )


def run_holdout_trial(prior: Layers, current: Layers, fold: int) -> DataFrame:
    """Hold out the published subgroup cells of one fold of schools and estimate their mean per district and subject.

    Returns the columns of `estimate_subgroup_rates` plus `truth`. Any fold except `TUNING_FOLD` is a valid test set.
    """
    cells = _combine_yearly_cells(prior, current)
    return _estimate_holdout_fold(cells, fold, *_fit_calibrated_components(cells, fold))


def _combine_yearly_cells(prior: Layers, current: Layers) -> DataFrame:
    cells_by_year = {
        "prior": _pivot_cell_rates(prior),
        "current": _pivot_cell_rates(current),
    }
    return _with_typical_rate(materialize(union_with_label(cells_by_year, "year")))


def _unpivot_subgroup_rates(cells: DataFrame, *masked_folds: int) -> DataFrame:
    """Unpivot to one row per cell and subgroup, moving `rate` to `masked_rate` for schools in `masked_folds`."""
    unpivoted = cells.select(
        "*",
        explode_rows(
            {"subgroup": name, "rate": col(RATE_COLUMNS[name])} for name in SUBGROUPS
        ),
    )
    is_masked = col("fold").isin(*masked_folds)
    rate = col("rate")
    base_rate = coalesce("all_rate", "typical")
    return unpivoted.withColumns(
        {
            "rate": when(~is_masked, rate),
            "masked_rate": when(is_masked, rate),
            "base": base_rate,
            "slope": base_rate * (100 - base_rate) / 100,
        }
    )


def _summarize_gaps(subgroup_cells: DataFrame) -> DataFrame:
    gap = try_divide(col("rate") - col("all_rate"), "slope")
    return summarize_areas(
        subgroup_cells, AREA_KEY, gap, col("enrollment") * col("slope")
    )


def _fit_calibrated_components(
    cells: DataFrame, *masked_folds: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the pooled levels and gaps, calibrating the gap variances on the tuning fold.

    Calibration uses the noise and between-district variance of the final fit, since its scale factors apply to those.
    """
    level_stats, gap_stats, tuning_gap_stats = run_concurrently(
        cells.sparkSession,
        lambda: summarize_areas(
            cells, DISTRICT_KEY, col("all_rate") - col("typical"), col("enrollment")
        ),
        lambda: _summarize_gaps(_unpivot_subgroup_rates(cells, *masked_folds)),
        lambda: _summarize_gaps(
            _unpivot_subgroup_rates(cells, *masked_folds, TUNING_FOLD)
        ),
    )
    levels = _pool_component("level", level_stats, DISTRICT_KEY, level_stats)
    gaps, tuning_gaps = (
        _pool_component("gap", stats, AREA_KEY, gap_stats)
        for stats in (gap_stats, tuning_gap_stats)
    )
    error_ratio = try_divide(
        F.abs(col("truth") - col("estimated_rate")), Z_SCORE_95 * col("std_error")
    )
    factor = when(
        count(error_ratio) >= MIN_TUNING_AREAS,
        percentile_approx(error_ratio, 0.95) ** 2,
    )
    factors = (
        _estimate_holdout_fold(cells, TUNING_FOLD, levels, tuning_gaps)
        .groupBy("subgroup")
        .agg(factor.alias("factor"))
    )

    gap = col("gap")
    scale = coalesce("factor", lit(1.0))
    scaled_gap = gap.withField("variance", gap["variance"] * scale).withField(
        "noise", gap["noise"] * scale
    )
    return levels, gaps.join(materialize(factors), "subgroup", "left").select(
        *AREA_KEY, scaled_gap.alias("gap")
    )


def _estimate_holdout_fold(
    cells: DataFrame, fold: int, levels: DataFrame, gaps: DataFrame
) -> DataFrame:
    holdout = _unpivot_subgroup_rates(cells, fold).filter(
        (col("year") == "current") & col("masked_rate").isNotNull()
    )
    return _estimate_area_rates(
        holdout.withColumn("smallness", lit(0.0)), levels, gaps, "truth"
    )


def _estimate_area_rates(
    subgroup_cells: DataFrame, levels: DataFrame, gaps: DataFrame, *extra_cols: str
) -> DataFrame:
    """Estimate the mean rate of the given subgroup cells per area, with its standard error and 95% interval."""
    rate = col("rate")
    all_rate = col("all_rate")
    weight = col("enrollment")
    areas = subgroup_cells.groupBy(*AREA_KEY).agg(
        F.sum(weight).alias("enrollment"),
        count("*").alias("cells_expected"),
        count(rate).alias("cells_published"),
        weighted_mean(rate, weight).alias("published_rate"),
        weighted_mean(col("masked_rate"), weight).alias("truth"),
        weighted_mean(coalesce(rate, "base"), weight).alias("best_known"),
        (sum_or_zero(when(rate.isNull(), weight * col("slope"))) / F.sum(weight)).alias(
            "needs_gap"
        ),
        (
            sum_or_zero(when(rate.isNull() & all_rate.isNull(), weight)) / F.sum(weight)
        ).alias("needs_level"),
        (
            sum_or_zero(when(rate.isNull(), weight**2 * col("smallness")))
            / F.sum(weight) ** 2
        ).alias("smallness"),
    )
    estimate = (
        col("best_known")
        + _component_adjustment("gap")
        + _component_adjustment("level")
    )
    binomial_variance = clip(estimate) * (100 - clip(estimate)) * col("smallness")
    std_error = sqrt(
        _component_variance("gap", least_chance=binomial_variance)
        + _component_variance("level", least_chance=lit(0.0))
    )
    return (
        areas.join(gaps, AREA_KEY)
        .join(levels, DISTRICT_KEY)
        .select(
            *AREA_KEY,
            "enrollment",
            "cells_expected",
            "cells_published",
            "published_rate",
            clip(estimate).alias("estimated_rate"),
            std_error.alias("std_error"),
            clip(estimate - Z_SCORE_95 * std_error).alias("ci_low"),
            clip(estimate + Z_SCORE_95 * std_error).alias("ci_high"),
            *extra_cols,
        )
    )


def _pivot_cell_rates(layers: Layers) -> DataFrame:
    """Pivot in-range rates to one row per cell key and one column per group. Average duplicates to avoid fan-out."""
    results = (
        Scope(subgroups=tuple(RATE_COLUMNS))
        .results(layers.stg_assessments)
        .filter(within(col("pct_proficient")))
    )
    rates = results.groupBy(*CELL_KEY).agg(
        *(
            avg(when(col("subgroup") == name, col("pct_proficient"))).alias(rate_col)
            for name, rate_col in RATE_COLUMNS.items()
        )
    )
    expected = (
        layers.universe.dropna()
        .groupBy(*CELL_KEY)
        .agg(F.max("enrollment").alias("enrollment"))
    )
    cells = expected.join(rates, list(CELL_KEY), "left")
    fold = pmod(xxhash64("school_code"), lit(N_FOLDS))
    return cells.withColumns(
        {"district_code": extract_district_code("school_code"), "fold": fold}
    ).drop("school_code")


def _with_typical_rate(cells: DataFrame) -> DataFrame:
    group_cols = ["year", "subject", "grade"]
    grade_means = cells.groupBy(*group_cols).agg(
        weighted_mean(col("all_rate"), col("enrollment")).alias("typical")
    )
    # Safe to broadcast: at most one row per year, subject and grade, 24 in total.
    return cells.join(broadcast(grade_means), group_cols)


def _pool_component(
    component: str, summaries: DataFrame, key_cols: list[str], fit_summaries: DataFrame
) -> DataFrame:
    """Return a component's pooled mean per key as a struct. Districts are pooled within the remaining key columns."""
    estimates = shrink_to_group_mean(summaries, key_cols[1:], fit_summaries)
    return estimates.select(
        *key_cols, struct("estimate", "variance", "noise").alias(component)
    )


def _component_adjustment(component: str) -> Column:
    weight = col(f"needs_{component}")
    return when(weight > 0, weight * col(f"{component}.estimate")).otherwise(0.0)


def _with_variance_factor(subgroup_cells: DataFrame) -> DataFrame:
    """Add `smallness`: a suppressed group's variance around its grade's rate, as a fraction of per-student variance.

    Subgroup size is inferred from how often the subgroup is published. The odds of publication are assumed to grow
    with the square of enrollment, and at even odds the subgroup is exactly at the publication threshold.
    """
    enrollment = col("enrollment")
    rate = col("rate")
    even_odds_enrollment = sqrt(
        try_divide(sum_or_zero(when(rate.isNull(), enrollment**2)), count(rate))
    )
    # Safe to broadcast: one row per subgroup.
    subgroup_cells = subgroup_cells.join(
        broadcast(
            subgroup_cells.groupBy("subgroup").agg(
                even_odds_enrollment.alias("even_at")
            )
        ),
        "subgroup",
    )
    group_size = greatest(
        MIN_PUBLISHED_GROUP_SIZE * enrollment / (enrollment + col("even_at")), lit(1.0)
    )
    return subgroup_cells.withColumn(
        "smallness", 1 / group_size - least(1 / enrollment, 1 / group_size)
    )


def _component_variance(component: str, least_chance: Column) -> Column:
    """Return the variance of the pooled mean plus the sampling variance of the suppressed cells around it.

    The pooled noise comes from published groups, which are larger than suppressed ones, so `least_chance` sets a
    floor on the sampling variance.
    """
    weight = col(f"needs_{component}")
    sampling_variance = greatest(
        weight * col(f"{component}.noise") / col("enrollment"), least_chance
    )
    return when(
        weight > 0, weight**2 * col(f"{component}.variance") + sampling_variance
    ).otherwise(0.0)
