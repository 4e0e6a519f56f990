"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from rollmark.functions import codes, labels, numbers, tiers, times
from rollmark.session import create_local_df


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, settings):
    """Return a helper that asserts a function's expected output for each input, with ANSI mode on and off."""

    def assert_outputs(func, schema: str, cases: list[tuple]) -> None:
        input_df = create_local_df(spark, [case[:-1] for case in cases], schema)
        with settings({"spark.sql.ansi.enabled": request.param}):
            actual = [
                value
                for (value,) in input_df.select(
                    func(*map(col, input_df.columns))
                ).collect()
            ]
        assert actual == [case[-1] for case in cases]

    return assert_outputs


def test_whole_number_rounds_half_to_even_and_returns_null_for_invalid_counts(check):
    cases = [
        (0.5, 0),
        (1.5, 2),
        (2.5, 2),
        (105.7, 106),
        (-1.5, -2),
        (2e9, 2_000_000_000),
        (2e9 + 1, None),
    ]
    check(
        numbers.whole_number,
        "x double",
        [*cases, (math.nan, None), (-math.inf, None), (1e300, None), (None, None)],
    )


def test_finite_returns_null_for_nan_and_infinity(check):
    check(
        numbers.finite,
        "x double",
        [(-99.0, -99.0), (math.nan, None), (math.inf, None), (-math.inf, None)],
    )


def test_plain_decimal_accepts_only_digits_minus_sign_and_decimal_point(check):
    invalid_cases = [
        (text, None)
        for text in ("*", "41.2%", "1e2", ".5", "5.", "+5", " 5", "5\n", "NaN", "", "٣")
    ]
    check(
        numbers.plain_decimal,
        "x string",
        [("03", 3.0), ("-12.50", -12.5), *invalid_cases],
    )


def test_round_half_up_rounds_near_ties_away_from_zero(check):
    cases = [
        (1.005, 1.01),
        (1.005 - 5e-10, 1.01),
        (1.005 - 5e-9, 1.0),
        (-1.005 + 5e-10, -1.01),
        (0.0, 0.0),
        (None, None),
    ]
    check(lambda x: numbers.round_half_up(x, 2), "x double", cases)


def test_within_tolerates_only_floating_point_error(check):
    check(
        numbers.within,
        "x double",
        [
            (0.0, True),
            (100 + 5e-10, True),
            (100 + 5e-9, False),
            (-5e-9, False),
            (None, None),
        ],
    )


def test_percent_returns_null_for_zero_denominator(check):
    check(numbers.percent, "part long, whole long", [(1, 16, 6.3), (0, 0, None)])


def test_compound_key_pads_and_truncates_site_code(check):
    cases = [
        ("03E003", 5, "03E003005"),
        ("03E003", 1105, "03E003110"),
        (" 3e", 105, " 3e105"),
        (None, 5, None),
    ]
    check(codes.compound_key, "district string, site long", cases)


def test_bucketize_assigns_boundary_values_to_upper_bucket(check):
    check(
        lambda x: labels.bucketize(x, [50, 150], "SML"),
        "x long",
        [(49, "S"), (50, "M"), (149, "M"), (150, "L")],
    )


def test_coverage_tier_is_partial_at_exactly_half(check):
    cases = [
        (0, 3, "No Data"),
        (1, 3, "Severely Suppressed"),
        (3, 6, "Partial"),
        (5, 6, "Partial"),
        (1, 1, "Complete"),
    ]
    check(tiers.coverage_tier, "reported long, expected long", cases)


def test_utc_date_ignores_session_time_zone(check, settings):
    timestamps = [
        datetime(2030, 8, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    with settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(
            times.utc_date,
            "x timestamp",
            list(zip(timestamps, [date(2030, 8, 1), date(1969, 12, 31)], strict=True)),
        )
