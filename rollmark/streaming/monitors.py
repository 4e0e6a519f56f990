"""Monitor the volume, lateness and data quality of the revisions feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    length,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from rollmark.functions.labels import first_match
from rollmark.functions.times import hours_between, utc_date
from rollmark.operators.joins import join_lookup, anti_join
from rollmark.plans.jobs import revisions
from rollmark.plans.models.staging import stage_enrollment
from rollmark.schools import SCHOOL, SCHOOL_CODE_LENGTH
from rollmark.session import run_concurrently
from rollmark.sources.tables import REVISIONS_SCHEMA
from rollmark.sources.warehouse import Table, Warehouse
from rollmark.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    held,
    stream_parquet,
    write_rows,
    write_updates,
)

LATE_AFTER_HOURS = 24
OK = "ok"
QUALITY_STREAM = "quality"

KNOWN_CODES = Table("static/school_codes", bucketed_by="full_code")
DAILY_ACTIVITY = Table("revision_activity", key=("issue_date", "district_name"))
ACCEPTED_REVISIONS = Table("accepted_revisions")
REJECTED_REVISIONS = Table("quarantine/monitored_revisions")
DAILY_OUTCOMES = Table("revision_outcomes", key=("received_date", "outcome"))


def count_activity(
    warehouse: Warehouse, feed_folder: str, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain revision counts by issue date and district. Replays are deduplicated however late they arrive."""
    feed_df = stream_parquet(
        warehouse.spark, feed_folder, REVISIONS_SCHEMA, trigger_config
    )
    events_df = feed_df.select(
        "revision_id",
        utc_date(col("issued_at")).alias("issue_date"),
        "district_name",
        "change_type",
        (hours_between(col("issued_at"), col("received_at")) > LATE_AFTER_HOURS).alias(
            "is_late"
        ),
    )
    # Unlike streaming `dropDuplicates`, an aggregation deduplicates replays before the shuffle. All rows of a batch
    # share one timestamp, so a revision is new if its earliest and latest batch times are equal.
    grouped_events = events_df.withColumn("batch_time", current_timestamp()).groupBy(
        *events_df.columns
    )
    deduplicated_df = grouped_events.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def update_counts(updates_df: DataFrame, label: str) -> None:
        counts_df = (
            updates_df.filter("is_new")
            .groupBy(*DAILY_ACTIVITY.key)
            .agg(
                count("*").alias("n_revisions"),
                count_if(col("change_type") == revisions.UPSERT).alias("n_upserts"),
                count_if(revisions.is_withdrawal()).alias("n_deletes"),
                count_if("is_late").alias("n_late"),
            )
        )
        _increment_counts(warehouse, DAILY_ACTIVITY, counts_df, label)

    return write_updates(
        deduplicated_df, warehouse, "activity", trigger_config, update_counts
    )


def classify_revisions(feed_df: DataFrame, unknown_codes_df: DataFrame) -> DataFrame:
    """Add an `outcome` column with the first failed validation rule, or 'ok'. The unknown codes must be distinct."""
    is_school = col("education_agency_type") == SCHOOL
    # Spark orders NaN above every number, so it also fails the range check.
    scores_in_range = col("advanced").between(0, 100) & col("proficient").between(
        0, 100
    )
    failed_rule = first_match(
        [
            (is_school & (length("full_code") != SCHOOL_CODE_LENGTH), "bad_key_length"),
            (is_school & col("_is_unknown"), "unknown_school"),
            (
                (col("change_type") == revisions.UPSERT) & ~scores_in_range,
                "out_of_range",
            ),
        ]
    )
    joined_df = join_lookup(
        feed_df, unknown_codes_df.withColumn("_is_unknown", lit(True)), ["full_code"]
    )
    return joined_df.withColumn(
        "outcome", coalesce(revisions.rejection_reason(), failed_rule, lit(OK))
    ).drop("_is_unknown")


def monitor_quality(
    warehouse: Warehouse,
    feed_folder: str,
    enrollment_df: DataFrame,
    trigger_config: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Store valid revisions, quarantine invalid ones and count both by received date and outcome.

    The stream is stateless. The enrollment's school codes are snapshotted on the first run.
    """
    feed_df = stream_parquet(
        warehouse.spark, feed_folder, REVISIONS_SCHEMA, trigger_config
    )
    if not warehouse.has_checkpoint(QUALITY_STREAM):
        codes_df = stage_enrollment(enrollment_df).select(
            col("school_code").alias("full_code")
        )
        warehouse.replace(KNOWN_CODES, codes_df.distinct())

    def validate_and_write_batch(batch: DataFrame, label: str) -> None:
        # Anti-join only the batch's distinct codes against the matching buckets, then join the few unknown ones back.
        known_codes_df = warehouse.read(
            KNOWN_CODES, warehouse.buckets_of(batch, "full_code")
        )
        with held(
            anti_join(
                batch.select("full_code").distinct(), known_codes_df, ["full_code"]
            )
        ) as unknown_codes_df:
            classified_df = classify_revisions(batch, unknown_codes_df)
            is_valid = col("outcome") == OK
            daily_groups = classified_df.groupBy(
                utc_date(col("received_at")).alias("received_date"), "outcome"
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.add(
                    ACCEPTED_REVISIONS,
                    classified_df.filter(is_valid).drop("outcome"),
                    label,
                ),
                lambda: warehouse.add(
                    REJECTED_REVISIONS, classified_df.filter(~is_valid), label
                ),
                lambda: _increment_counts(
                    warehouse,
                    DAILY_OUTCOMES,
                    daily_groups.agg(count("*").alias("n_rows")),
                    label,
                ),
            )

    return write_rows(
        feed_df, warehouse, QUALITY_STREAM, trigger_config, validate_and_write_batch
    )


def _increment_counts(
    warehouse: Warehouse, table: Table, counts_df: DataFrame, label: str
) -> None:
    """Add a batch's counts to the stored totals, upserting only the keys present in the batch."""
    if warehouse.exists(table):
        existing_df = join_lookup(
            warehouse.read(table),
            counts_df.select(*table.key),
            table.key,
            "left_semi",
            nulls_match=True,
        )
        sum_exprs = [
            F.sum(column).alias(column)
            for column in counts_df.columns
            if column not in table.key
        ]
        counts_df = (
            existing_df.unionByName(counts_df).groupBy(*table.key).agg(*sum_exprs)
        )
    warehouse.add(table, counts_df, label)
