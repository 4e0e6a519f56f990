"""Apply the publisher's corrections and withdrawals to the stored results and mart.

For each result key, the most recently issued valid revision takes precedence. The latest revisions are persisted,
with withdrawals as tombstones, so a feed can span multiple runs and a late-arriving older correction cannot restore
a deleted result.

Updates are incremental: each table is read and written only in the buckets of the schools present in the feed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, struct

from rollmark.functions.labels import all_of, first_match
from rollmark.operators.joins import (
    semi_join,
    count_rows_per_side,
    split_by_bloom_filter,
)
from rollmark.operators.merge import get_latest_per_key, upsert, upsert_stored
from rollmark.operators.reshape import union_all
from rollmark.plans.jobs.quarantine import QUARANTINED_RESULTS, revalidate_results
from rollmark.plans.models.layers import RAW_ASSESSMENTS, Layers, is_screened
from rollmark.plans.models.mart import MART
from rollmark.plans.models.scope import MART_SCOPE
from rollmark.plans.models.staging import staged_result_columns
from rollmark.schools import CELL_KEY, MART_KEY
from rollmark.session import run_concurrently
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Table, Warehouse

UPSERT, DELETE = "upsert", "delete"
RESULT_KEY = (
    "full_code",
    "education_agency_type",
    "indicator_subtype",
    "grade_level",
    "report_subgroup",
)

LATEST_REVISIONS = Table("winning_revisions", bucketed_by="full_code")
INVALID_REVISIONS = Table("quarantine/merged_revisions", key=("revision_id",))


class RevisionBatch(NamedTuple):
    """A revision `feed`, its affected `buckets`, and the latest revision per key in those buckets (`winners`).

    `winners` covers all feeds processed so far. If `is_first` is true, they all come from this feed.
    """

    feed: DataFrame
    buckets: list[int]
    winners: DataFrame
    is_first: bool = False


def rejection_reason() -> Column:
    """Return the reason a revision fails validation, or null if it is valid."""
    return first_match(
        [
            (
                ~col("change_type").isin(UPSERT, DELETE).eqNullSafe(True),
                "bad_change_type",
            ),
            (~all_of(col(column).isNotNull() for column in RESULT_KEY), "null_key"),
        ]
    )


def revision_precedence() -> Column:
    """Return the ordering key for revisions of the same result. The highest value wins, regardless of arrival time."""
    return struct("issued_at", "revision_id")


def is_withdrawal() -> Column:
    """Return whether a revision deletes its result."""
    return col("change_type") == DELETE


def get_invalid_revisions(feed: DataFrame) -> DataFrame:
    """Return the revisions that fail validation, with a `reason` column."""
    return feed.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_in_scope_revisions(feed: DataFrame) -> DataFrame:
    """Return the valid revisions within the mart's scope, using the staged result column names."""
    valid = feed.filter(rejection_reason().isNull())
    staged = valid.select(
        "revision_id",
        "issued_at",
        "received_at",
        "change_type",
        *staged_result_columns(),
    )
    return MART_SCOPE.results(staged).withColumn(
        "is_explicitly_suppressed", col("pct_proficient").isNull()
    )


def upsert_latest_revisions(warehouse: Warehouse, feed: DataFrame) -> RevisionBatch:
    """Idempotently upsert a feed's valid revisions into the latest revisions table."""
    valid = feed.filter(rejection_reason().isNull())
    if warehouse.exists(LATEST_REVISIONS):
        buckets = warehouse.buckets_of(valid, "full_code")
        latest_revisions = warehouse.rewrite(
            LATEST_REVISIONS,
            buckets,
            lambda existing: get_latest_per_key(
                existing.unionByName(valid), RESULT_KEY, revision_precedence()
            ),
        )
        return RevisionBatch(feed, buckets, latest_revisions)
    buckets, latest_revisions = run_concurrently(
        warehouse.spark,
        lambda: warehouse.buckets_of(valid, "full_code"),
        lambda: warehouse.replace(
            LATEST_REVISIONS,
            get_latest_per_key(valid, RESULT_KEY, revision_precedence()),
        ),
    )
    return RevisionBatch(feed, buckets, latest_revisions, is_first=True)


def record_revisions(warehouse: Warehouse, feed: DataFrame) -> RevisionBatch:
    """Upsert a feed's valid revisions, and deduplicate and quarantine the invalid ones."""
    batch, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_latest_revisions(warehouse, feed),
        lambda: warehouse.add(
            INVALID_REVISIONS, get_invalid_revisions(feed).distinct()
        ),
    )
    return batch


def clear_revisions(warehouse: Warehouse) -> None:
    """Truncate the latest revisions table so the previous data drop's revisions are not applied to a new drop."""
    if warehouse.exists(LATEST_REVISIONS):
        warehouse.replace(
            LATEST_REVISIONS, warehouse.read(LATEST_REVISIONS).filter(lit(False))
        )


def merge_into_results(warehouse: Warehouse, batch: RevisionBatch) -> None:
    """Merge the latest revisions into the stored results, tagging each revised row with its `revision_id`."""

    def apply_revisions(results: DataFrame) -> DataFrame:
        # Align the schemas: columns missing from either side, such as the source file name, are filled with nulls.
        always_false = lit(False)
        target = union_all(
            [results, batch.winners.select("revision_id").filter(always_false)]
        )
        changes = union_all([batch.winners, results.filter(always_false)])
        return upsert_stored(target, changes, RESULT_KEY, is_withdrawal())

    warehouse.rewrite(RAW_ASSESSMENTS, batch.buckets, apply_revisions)


def merge_all_latest_revisions(warehouse: Warehouse) -> None:
    """Sync the stored results with revisions that a stream has applied only to the mart."""
    if warehouse.exists(LATEST_REVISIONS):
        revisions = warehouse.read(LATEST_REVISIONS)
        merge_into_results(
            warehouse,
            RevisionBatch(
                revisions, warehouse.buckets_of(revisions, "full_code"), revisions
            ),
        )


def update_mart(
    warehouse: Warehouse, batch: RevisionBatch, label: str | None = None
) -> DataFrame:
    """Recompute the mart rows affected by a feed using the original build mode, and return the stored rows.

    The latest revisions are reapplied, so they do not need to be merged into the stored results first.
    """
    revisions = get_in_scope_revisions(batch.winners)
    if not batch.is_first:
        revisions = semi_join(revisions, get_in_scope_revisions(batch.feed), MART_KEY)
    revisions = materialize(revisions)

    layers = Layers.loaded(warehouse, batch.buckets)
    results = upsert(
        semi_join(layers.results, revisions, MART_KEY),
        revisions,
        CELL_KEY,
        is_withdrawal(),
    )
    if is_screened(warehouse):
        # Enrollment is validated per school, so a school's unaffected subject is also recomputed.
        enrollment = semi_join(layers.stg_enrollment, revisions, ["school_code"])
        revised_layers = layers.with_stored(stg_enrollment=enrollment, results=results)
        mart_rows = semi_join(
            revalidate_results(warehouse, revised_layers, revisions, batch.buckets),
            revisions,
            MART_KEY,
        )
    else:
        mart_rows = layers.with_stored(
            head_counts=semi_join(layers.head_counts, revisions, MART_KEY),
            results=results,
        ).mart
    return warehouse.add(MART, mart_rows, label)


def _join_before_and_after(
    df: DataFrame, old_mart: DataFrame, new_mart: DataFrame, how: str
) -> DataFrame:
    """Join each row to its tier and rate in the old and new marts, by school and subject."""
    columns = df.columns
    for prefix, mart in (("old", old_mart), ("new", new_mart)):
        flag = col("suppression_flag").alias(f"{prefix}_flag")
        rate = col("pct_proficient").alias(f"{prefix}_rate")
        df = df.join(mart.select(*MART_KEY, flag, rate), list(MART_KEY), how)
    return df.select(*columns, "old_flag", "new_flag", "old_rate", "new_rate")


def refresh_affected_rows(warehouse: Warehouse, batch: RevisionBatch) -> DataFrame:
    """Upsert the mart rows affected by a feed and return their tiers and rates before and after the update."""
    affected = get_in_scope_revisions(batch.feed).groupBy(*MART_KEY)
    affected = affected.agg(count_distinct("revision_id").alias("n_revisions"))
    old_mart = warehouse.read(MART, batch.buckets)
    return _join_before_and_after(
        affected, old_mart, update_mart(warehouse, batch), "inner"
    )


def apply_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Apply a feed to the results and mart of a built warehouse, and return the affected mart rows."""
    if not (warehouse.exists(RAW_ASSESSMENTS) and warehouse.exists(MART)):
        raise FileNotFoundError(
            f"Nothing has been loaded and built in {warehouse.root}"
        )
    batch = record_revisions(warehouse, feed)
    _, affected_rows = run_concurrently(
        warehouse.spark,
        lambda: merge_into_results(warehouse, batch),
        lambda: refresh_affected_rows(warehouse, batch),
    )
    return affected_rows


def apply_feed_to_quarantine(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Apply a feed to a build with quarantine enabled, and return the status of each key quarantined before or after.

    The build reflects the stored results, so a key can leave quarantine only through its latest revision. That
    revision replaces or deletes all rows for the key, so no scan of the results is needed to tell whether one remains.
    """
    old_quarantine = warehouse.read(QUARANTINED_RESULTS)
    old_mart = warehouse.read(MART)
    apply_feed(warehouse, feed)
    sides = {"before": old_quarantine, "after": warehouse.read(QUARANTINED_RESULTS)}
    withdrawals = get_in_scope_revisions(warehouse.read(LATEST_REVISIONS)).filter(
        is_withdrawal()
    )
    sides["withdrawn"], _ = split_by_bloom_filter(
        withdrawals, union_all(sides.values()), CELL_KEY
    )
    was_quarantined, is_quarantined, is_withdrawn = (col(side) > 0 for side in sides)
    status = first_match(
        [
            (~was_quarantined, "new"),
            (is_quarantined, "held"),
            (is_withdrawn, "withdrawn"),
        ],
        "released",
    )
    key_statuses = (
        count_rows_per_side(sides, CELL_KEY)
        .filter(was_quarantined | is_quarantined)
        .select(*CELL_KEY, status.alias("status"))
    )
    return _join_before_and_after(key_statuses, old_mart, warehouse.read(MART), "left")
