"""Separate school effects from grade difficulty by alternating weighted means.

Each iteration is linear in the grade effects. One aggregation therefore yields a 6x6 system per subject on which all
iterations can be run exactly, so the cells are scanned twice in total instead of twice per iteration.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.labels import recode
from rollmark.plans.models.layers import Layers
from rollmark.schools import CELL_KEY, GRADES, MART_KEY, SUBJECTS
from rollmark.sources.scratch import materialize

NUM_ITERATIONS = 25


def compute_grade_adjusted_rates(
    layers: Layers, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Compute each school's observed rate and its rate adjusted for the effects of the grades it reports."""
    weight = col("weight_with_data")
    weighted_sum = col("weighted_sum")
    reported_df = layers.grade_sums(credible_only=True).filter(weight > 0)
    cells_df = materialize(
        reported_df.select(*CELL_KEY, "cells_with_data", weight, weighted_sum)
    )

    # School effects are updated before grade effects, so the final ones use the previous iteration's grade effects.
    equations = _build_grade_equations(cells_df).collect()
    effects_by_subject = {
        subject: _solve_grade_effects(
            [row for row in equations if row.subject == subject], num_iterations - 1
        )
        for subject in SUBJECTS
    }
    grade_effect = recode(
        col("subject"),
        {
            subject: recode(col("grade"), effects)
            for subject, effects in effects_by_subject.items()
        },
    )
    return cells_df.groupBy(*MART_KEY).agg(
        F.sum("cells_with_data").alias("n_cells"),
        (F.sum(weighted_sum) / F.sum(weight)).alias("observed_rate"),
        (F.sum(weighted_sum - weight * grade_effect) / F.sum(weight)).alias(
            "adjusted_rate"
        ),
    )


def _build_grade_equations(cells_df: DataFrame) -> DataFrame:
    """Build the update equation for each subject and grade: `next_effect = offset + carried @ current_effects`."""
    weight = col("weight_with_data")
    weighted_sum = col("weighted_sum")
    school_window = Window.partitionBy(*MART_KEY)
    grade_weights = {
        f"share_{grade}": when(col("grade") == grade, weight) for grade in GRADES
    }
    school_ratios = {
        name: F.sum(numerator).over(school_window) / F.sum(weight).over(school_window)
        for name, numerator in {"rate": weighted_sum, **grade_weights}.items()
    }
    by_grade = cells_df.withColumns(school_ratios).groupBy("subject", "grade")
    return by_grade.agg(
        (F.sum(weighted_sum - weight * col("rate")) / F.sum(weight)).alias("offset"),
        array(
            *(
                sum_or_zero(weight * col(share_column)) / F.sum(weight)
                for share_column in grade_weights
            )
        ).alias("carried"),
    )


def _solve_grade_effects(equations: list[Row], num_iterations: int) -> dict[str, float]:
    offsets = np.zeros(len(GRADES))
    coefficients = np.zeros((len(GRADES), len(GRADES)))
    for equation in equations:
        index = GRADES.index(equation.grade)
        offsets[index], coefficients[index] = equation.offset, equation.carried
    effects = np.zeros(len(GRADES))
    for _ in range(num_iterations):
        effects = offsets + coefficients @ effects
    return dict(zip(GRADES, effects.tolist(), strict=True))
