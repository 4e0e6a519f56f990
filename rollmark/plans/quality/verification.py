"""End-to-end verification of a completed build with twenty numbered checks."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from rollmark.functions.aggregates import sum_or_zero
from rollmark.functions.numbers import within
from rollmark.functions.tiers import NO_DATA, TIER_HEADINGS, TIERS, tier_counts
from rollmark.operators import checks, profiles
from rollmark.operators.suites import DataQualityError
from rollmark.plans.audit.keys import MIN_MATCH_PCT, school_match_rate
from rollmark.plans.models.build import get_existing_layers
from rollmark.plans.models.layers import (
    LAYER_NAMES,
    RAW_ASSESSMENTS,
    RAW_ENROLLMENT,
    STG_ASSESSMENTS,
    STG_ENROLLMENT,
)
from rollmark.plans.models.mart import MART, is_complete
from rollmark.plans.models.scope import filter_school_level
from rollmark.plans.quality.rules import tier_order_conditions
from rollmark.schools import MART_KEY, SCHOOL_CODE_LENGTH, SUBJECTS
from rollmark.session import run_concurrently, create_local_df
from rollmark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expectations:
    """Expected values for one year's files: row counts, thresholds and a large school that must be Complete."""

    assessment_rows: int
    enrollment_rows: int
    spot_check_school: str
    mart_rows_above: int = 2000
    least_match_pct: float = MIN_MATCH_PCT


class CheckResult(NamedTuple):
    """The result of a single check, with the observed count where applicable."""

    passed: bool
    observed: int | None = None
    detail: str = ""


class CheckGroup(NamedTuple):
    """Checks that share one query: their names, input layers and a function that returns one result per name."""

    names: Sequence[str]
    reads: Sequence[str]
    evaluate: Callable[..., Sequence[CheckResult]]


@dataclass(frozen=True)
class VerificationReport:
    """The results of all checks, keyed by name in check order."""

    findings: dict[str, CheckResult]

    @property
    def n_passed(self) -> int:
        """The number of checks that passed."""
        return sum(result.passed for result in self.findings.values())

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return self.n_passed == len(self.findings)

    def summary(self) -> str:
        """Return a one-line summary of the results."""
        return f"{self.n_passed} of {len(self.findings)} checks passed"

    def raise_if_failed(self) -> None:
        """Raise a `DataQualityError` listing the failed checks, if any."""
        if not self.passed:
            failed_checks = "; ".join(
                name for name, result in self.findings.items() if not result.passed
            )
            raise DataQualityError(f"{self.summary()}. Failed: {failed_checks}")

    def report(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        rows = [
            (check_no, name, *result)
            for check_no, (name, result) in enumerate(self.findings.items(), start=1)
        ]
        return create_local_df(
            spark,
            rows,
            "check_no int, check_name string, passed boolean, observed bigint, detail string",
        )


def verify(warehouse: Warehouse, expected: Expectations) -> VerificationReport:
    """Run all checks without modifying the build. A check that cannot be evaluated fails without stopping the rest."""
    layers = get_existing_layers(warehouse)

    def run_group(group: CheckGroup) -> Sequence[CheckResult]:
        missing_layers = [name for name in group.reads if name not in layers]
        if missing_layers:
            return [
                CheckResult(False, detail=f"missing: {', '.join(missing_layers)}")
            ] * len(group.names)
        try:
            return group.evaluate(*(layers[name] for name in group.reads))
        except (PySparkException, Py4JJavaError) as error:
            return [
                CheckResult(
                    False, detail=f"not evaluated: {str(error).splitlines()[0]}"
                )
            ] * len(group.names)

    groups = _build_check_groups(expected)
    group_results = run_concurrently(
        warehouse.spark, *(partial(run_group, group) for group in groups)
    )
    names = chain.from_iterable(group.names for group in groups)
    report = VerificationReport(
        dict(zip(names, chain.from_iterable(group_results), strict=True))
    )
    logger.log(logging.INFO if report.passed else logging.WARNING, report.summary())
    return report


def _build_check_groups(expected: Expectations) -> list[CheckGroup]:
    mart = MART.name
    school = expected.spot_check_school
    raw_row_counts = {
        RAW_ASSESSMENTS.name: expected.assessment_rows,
        RAW_ENROLLMENT.name: expected.enrollment_rows,
    }
    return [
        *(
            CheckGroup([f"{name} exists"], [name], lambda _: [CheckResult(True)])
            for name in LAYER_NAMES
        ),
        *(
            CheckGroup(
                [f"{name} has {n} rows"], [name], partial(_check_row_count, equals=n)
            )
            for name, n in raw_row_counts.items()
        ),
        CheckGroup(
            [
                f"mart exceeds {expected.mart_rows_above} rows",
                "mart has one row per school and subject",
            ],
            [mart],
            partial(_check_row_count_and_grain, above=expected.mart_rows_above),
        ),
        CheckGroup(
            [
                "exactly the four tiers occur",
                "rates lie between 0 and 100",
                "rates are null exactly for No Data",
                "no tier outnumbers Complete",
                "tiers grow from Severely Suppressed over Partial to Complete",
            ],
            [mart],
            _check_tiers_and_rates,
        ),
        CheckGroup(
            [f"{expected.least_match_pct}% of enrollment schools have results"],
            [STG_ENROLLMENT, STG_ASSESSMENTS],
            partial(_matches, least_pct=expected.least_match_pct),
        ),
        CheckGroup(
            [f"school codes have {SCHOOL_CODE_LENGTH} characters"],
            [STG_ENROLLMENT],
            _check_key_lengths,
        ),
        CheckGroup(
            [f"{school} has a row per subject", f"{school} is Complete"],
            [mart],
            partial(_spot_check, name=school),
        ),
    ]


def _check_row_count(layer: DataFrame, equals: int) -> list[CheckResult]:
    result = profiles.row_count(layer, equals).first()
    return [CheckResult(result.passed, result.n, f"{result.n} rows")]


def _expect_no_violations(n_violations: int) -> CheckResult:
    return CheckResult(
        n_violations == 0, n_violations, f"{n_violations} offending rows"
    )


def _check_row_count_and_grain(mart: DataFrame, above: int) -> list[CheckResult]:
    key_counts_df = mart.groupBy(*MART_KEY).count()
    metrics_df = key_counts_df.agg(
        sum_or_zero("count"),
        count_if(col("count") > 1),
        count_if(col("school_code").isNull()),
    )
    n_rows, n_duplicate_keys, n_null_keys = metrics_df.first()
    return [
        CheckResult(n_rows > above, n_rows, f"{n_rows} rows"),
        CheckResult(
            n_duplicate_keys == n_null_keys == 0,
            detail=f"{n_duplicate_keys} repeated keys, {n_null_keys} keys without a code",
        ),
    ]


def _check_tiers_and_rates(mart: DataFrame) -> list[CheckResult]:
    tier = col("suppression_flag")
    metrics_df = mart.agg(
        count("*").alias("n"),
        *tier_counts(tier),
        count_if(~within(col("pct_proficient"))).alias("out_of_range"),
        count(
            checks.classify_null_iff_violation("pct_proficient", tier == NO_DATA)
        ).alias("wrong_nulls"),
    )
    metrics = metrics_df.withColumns(tier_order_conditions()).first()
    counts_by_tier = {label: metrics[TIER_HEADINGS[label]] for label in TIERS}
    detail = ", ".join(f"{label} {n}" for label, n in counts_by_tier.items())
    return [
        CheckResult(
            all(counts_by_tier.values()) and sum(counts_by_tier.values()) == metrics.n,
            detail=f"{detail} of {metrics.n} rows",
        ),
        _expect_no_violations(metrics.out_of_range),
        _expect_no_violations(metrics.wrong_nulls),
        CheckResult(metrics.complete_is_largest, detail=detail),
        CheckResult(metrics.tiers_ascend, detail=detail),
    ]


def _matches(
    enrollment: DataFrame, staged: DataFrame, least_pct: float
) -> list[CheckResult]:
    result = school_match_rate(
        enrollment, filter_school_level(staged), least_pct
    ).first()
    return [
        CheckResult(
            result.passed,
            detail=f"{result.matched} of {result.enrollment_schools} schools, {result.match_pct}%",
        )
    ]


def _check_key_lengths(enrollment: DataFrame) -> list[CheckResult]:
    return [
        _expect_no_violations(
            checks.find_wrong_length_rows(
                enrollment, "school_code", SCHOOL_CODE_LENGTH
            ).count()
        )
    ]


def _spot_check(mart: DataFrame, name: str) -> list[CheckResult]:
    school_df = mart.filter(col("school_name") == name)
    n_rows, n_incomplete = school_df.agg(count("*"), count_if(~is_complete())).first()
    return [
        CheckResult(n_rows == len(SUBJECTS), n_rows, f"{n_rows} rows"),
        _expect_no_violations(n_incomplete),
    ]
