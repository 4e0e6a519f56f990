"""SCD Type 2 history of mart rows as revisions arrive, for point-in-time lookups.

A row can change only on a day when it receives a revision. For each such day, a grade's latest revision so far, if
any, replaces its original tallies. This avoids rebuilding the full mart for each day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from rollmark.functions.times import utc_date
from rollmark.operators import tallies
from rollmark.operators.reshape import union_all
from rollmark.plans.jobs import revisions
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import SCHOOL_GRID, build_expected_tallies
from rollmark.schools import GRADES, MART_KEY
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Table, Warehouse

MART_HISTORY = Table("mart_history")
MIN_RATE_CHANGE = 1e-9

_GRID = tallies.Grid(
    SCHOOL_GRID.key, SCHOOL_GRID.slot, SCHOOL_GRID.labels, SCHOOL_GRID.value
)


def _get_latest_revisions_by_day(feed: DataFrame) -> DataFrame:
    """Return one row per mart key and revision date, with a column per grade for its latest revision so far, if any."""
    revision = struct(
        revisions.revision_precedence(),
        (~revisions.is_withdrawal()).alias("stays"),
        "pct_proficient",
    )
    by_day = revisions.get_in_scope_revisions(feed).groupBy(
        *MART_KEY, utc_date(col("received_at")).alias("valid_from")
    )
    daily_latest = by_day.agg(
        *(F.max(when(col("grade") == grade, revision)).alias(grade) for grade in GRADES)
    )
    cumulative_window = Window.partitionBy(*MART_KEY).orderBy("valid_from")
    return daily_latest.withColumns(
        {grade: F.max(grade).over(cumulative_window) for grade in GRADES}
    )


def _build_daily_snapshots(layers: Layers, feed: DataFrame) -> DataFrame:
    """Snapshot each mart row before any revisions (null `valid_from`) and at the end of each day it received one."""
    original = materialize(
        _GRID.paired(
            build_expected_tallies(layers.head_counts), _GRID.observed(layers.results)
        )
    )
    with_revisions = original.join(_get_latest_revisions_by_day(feed), list(MART_KEY))
    replacements = {
        grade: (col(grade)["stays"], col(grade)["pct_proficient"]) for grade in GRADES
    }
    sums = _GRID.sums_of(
        union_all([original, _GRID.with_replaced(with_revisions, replacements)]),
        "valid_from",
    )
    return sums.select(
        *MART_KEY,
        "valid_from",
        col("cells_with_data").alias("grades_with_data"),
        tallies.reported_weight().alias("enrollment_with_data"),
        tallies.reported_mean().alias("pct_proficient"),
        tallies.tier().alias("suppression_flag"),
    )


def publish_history(warehouse: Warehouse, layers: Layers, feed: DataFrame) -> DataFrame:
    """Rebuild the history table from the unrevised `layers` and the full revision feed, and return it.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive); null means unbounded. A new version
    starts on each day the row's coverage or rate changes. Names are not tracked.
    """
    version_window = Window.partitionBy(*MART_KEY).orderBy("valid_from")

    def get_previous(column: str) -> Column:
        return lag(column).over(version_window)

    rate = col("pct_proficient")
    coverage_cols = ("grades_with_data", "enrollment_with_data")
    same_coverage = [
        col(column).eqNullSafe(get_previous(column)) for column in coverage_cols
    ]
    rate_changed = (rate != get_previous("pct_proficient")) & (
        F.abs(rate - get_previous("pct_proficient")) > MIN_RATE_CHANGE
    )
    snapshots = _build_daily_snapshots(layers, feed).withColumn(
        "is_new", ~(same_coverage[0] & same_coverage[1]) | rate_changed
    )
    versions = snapshots.filter("is_new").select(
        *MART_KEY,
        row_number().over(version_window).alias("version_no"),
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        *coverage_cols,
        "pct_proficient",
        "suppression_flag",
    )
    return warehouse.replace(MART_HISTORY, versions)


def read_mart_as_of(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Read the version of each mart row that was valid at the end of `as_of_date` (UTC) from the history table."""
    has_started = coalesce(col("valid_from") <= lit(as_of_date), lit(True))
    has_ended = coalesce(col("valid_to") <= lit(as_of_date), lit(False))
    return warehouse.read(MART_HISTORY).filter(has_started & ~has_ended)
