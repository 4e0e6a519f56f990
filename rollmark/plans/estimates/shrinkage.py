"""Empirical Bayes shrinkage of school rates toward the state mean, to stabilize the rates of small schools.

The prior mean and between-school variance are fitted by expectation-maximization (EM). Schools of the same size share
a shrinkage factor, so each iteration needs only the count, mean and variance of the rates at each size.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, var_pop

from rollmark.functions.labels import recode
from rollmark.functions.numbers import within
from rollmark.schools import MART_KEY, SUBJECTS
from rollmark.sources.scratch import materialize

NUM_ITERATIONS = 20
# Maximum variance of a single student's outcome, in squared percentage points: 50 * 50.
STUDENT_VARIANCE = 2500.0
INITIAL_PRIOR_VARIANCE = 100.0


class Prior(NamedTuple):
    """Mean and variance (`spread`) of the true school rates for a subject."""

    mean: float = 0.0
    spread: float = INITIAL_PRIOR_VARIANCE


def compute_shrunken_rates(
    mart: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return each in-range school rate with its reliability and shrunken estimate."""
    rate = col("pct_proficient")
    students = col("enrollment_with_data").alias("students")
    schools = materialize(mart.filter(within(rate)).select(*MART_KEY, rate, students))
    by_size = schools.groupBy("subject", "students")
    by_size = by_size.agg(
        count("*").alias("n"), avg(rate).alias("rate"), var_pop(rate).alias("variance")
    )

    # The final iteration only applies shrinkage, using the priors fitted by the earlier iterations.
    mean, reliability = _mean_and_reliability(
        _fit_priors(materialize(by_size), num_iterations - 1)
    )
    shrunken_rate = mean + reliability * (rate - mean)
    return schools.select(
        *MART_KEY,
        rate,
        reliability.alias("reliability"),
        shrunken_rate.alias("shrunken_rate")
    )


def _mean_and_reliability(priors: Mapping[str, Prior]) -> tuple[Column, Column]:
    """Return each row's prior mean and reliability, the fraction of its deviation from that mean treated as signal.

    Priors are passed as array literals because, unlike scalars, they are not inlined in each iteration's codegen.
    """
    prior = recode(
        col("subject"),
        {subject: lit(np.array(priors.get(subject, Prior()))) for subject in SUBJECTS},
    )
    mean, variance = prior[0], prior[1]
    return mean, variance / (variance + STUDENT_VARIANCE / col("students"))


def _fit_priors(size_stats: DataFrame, num_iterations: int) -> dict[str, Prior]:
    """Fit priors by EM. Each iteration is one aggregation that averages the shrunken deviations and second moments."""

    def collect_weighted_means(*exprs: Column) -> list[Row]:
        return (
            size_stats.groupBy("subject")
            .agg(*(F.sum(expr * col("n")) / F.sum("n") for expr in exprs))
            .collect()
        )

    priors = {
        subject: Prior(mean) for subject, mean in collect_weighted_means(col("rate"))
    }
    for _ in range(num_iterations):
        mean, reliability = _mean_and_reliability(priors)
        deviation = reliability * (col("rate") - mean)
        second_moment = (
            deviation * deviation
            + reliability * reliability * col("variance")
            + reliability * STUDENT_VARIANCE / col("students")
        )
        priors = {
            subject: Prior(priors[subject].mean + shift, mean_square - shift * shift)
            for subject, shift, mean_square in collect_weighted_means(
                deviation, second_moment
            )
        }
    return priors
