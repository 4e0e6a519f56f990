"""Versioned Parquet tables stored under one root folder.

Overwriting Parquet in place loses the table if a job fails midway, and is not possible when the job also reads that
table. Every write therefore goes to a new versioned folder, which is committed once Spark has written its `_SUCCESS`
marker:

    <root>/<table>/00000001-whole/       full snapshot; supersedes earlier versions
    <root>/<table>/00000002-<label>/     appended or upserted rows
    <root>/<table>/00000003-buckets/     overwrite of selected buckets

Tables affected by revisions are all partitioned into buckets by the same hash of the school code, so that an update
reads and writes only the buckets of the affected schools.

This module never deletes data; `superseded` lists what a retention job may remove. Concurrent writes to the same
table are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rollmark.operators.merge import get_latest_per_key, upsert
from rollmark.sources import paths, scratch

WHOLE = "whole"
LINK = "link"
SOME_BUCKETS = "buckets"
FOLDER_NAME_PATTERN = re.compile(r"(?P<number>[0-9]{8})-(?P<label>.+)")
NOTE, MARKER = "_note.json", "_SUCCESS"
BUCKET, BUCKET_COUNT = "bucket", "_buckets-"
UPSERTS_BEFORE_REWRITE = 16
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 64


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. If `key` is set, added rows are upserted on that key.

    `bucketed_by` is the school code column, or a function that derives it. `comments` holds column comments, which
    are stored in the schema on every write.

    `is_bulky` skips the shuffle by bucket before a write: each task writes a file to every bucket it has rows for.
    """

    name: str
    key: tuple[str, ...] = ()
    bucketed_by: str | Callable[[], Column] | None = None
    comments: Mapping[str, str] = field(default_factory=dict, compare=False)
    is_bulky: bool = False


class _WriteAttempt(NamedTuple):
    """A single write to a table, committed or not."""

    folder: str
    number: int
    label: str


class Warehouse:
    """Reads and writes the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int | None = None):
        self.spark = spark
        self.root = str(root)
        self._wanted_buckets = n_buckets
        self._notes: dict[str, dict] = {}
        self._finished_folders: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count, permanently fixed by the first write: the requested count, or one per core by default."""
        markers = [
            name
            for name in paths.list_names(self.spark, self.root)
            if name.startswith(BUCKET_COUNT)
        ]
        if markers:
            return int(markers[0].removeprefix(BUCKET_COUNT))
        return self._wanted_buckets or self.spark.sparkContext.defaultParallelism

    def buckets_of(self, df: DataFrame, code_column: str) -> list[int]:
        """Return the distinct bucket IDs of the school codes in `code_column`."""
        return df.agg(collect_set(self._bucket(code_column))).first()[0]

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._current(table))

    def read(self, table: Table, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the table or the given buckets. Later writes do not affect the result."""
        commits = self._current(table)
        if not commits:
            raise FileNotFoundError(f"No table {table.name} in {self.root}")
        if not table.key or len(commits) == 1:
            return self._scan(table, commits, buckets)
        # Version numbers are zero-padded, so the greatest path belongs to the latest commit.
        updates_df = get_latest_per_key(
            self._scan(table, commits[1:], buckets),
            table.key,
            col("_metadata.file_path"),
        )
        return upsert(self._scan(table, commits[:1], buckets), updates_df, table.key)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table with `df` and return the stored rows."""
        return self._write(table, df, WHOLE)

    def link(self, table: Table, source: str, schema: StructType) -> DataFrame:
        """Register existing Parquet files as the table. They are not copied until the table is first modified."""
        paths.require_exists(self.spark, source)
        attempt = self._begin(
            table, LINK, schema, source=paths.qualify_path(self.spark, source)
        )
        paths.write_text(self.spark, paths.child(attempt.folder, MARKER), "")
        return self._scan(table, [attempt])

    def rewrite(
        self,
        table: Table,
        buckets: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform` to the given buckets, overwrite them atomically and return their stored rows.

        `transform` must pass rows of other buckets through unchanged and must not add rows to those buckets.
        """
        if self._is_linked(table):
            self.replace(table, transform(self.read(table)))
            return self.read(table, buckets)
        return self._write(
            table,
            transform(self.read(table, buckets)),
            SOME_BUCKETS,
            replaces=sorted(buckets),
        )

    def add(self, table: Table, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, or upsert them if the table has a key, at a cost that depends only on the new rows.

        `label` is an idempotency key: reusing a committed label is a no-op, so a retried batch is written only once.
        Returns the added rows as stored.
        """
        label = label or uuid.uuid4().hex
        for attempt in self._attempts(table):
            if attempt.label == label and self._finished(attempt):
                return self._scan(table, [attempt])
        if self._is_linked(table) or (
            table.key and len(self._current(table)) > UPSERTS_BEFORE_REWRITE
        ):
            self.replace(table, self.read(table))
        return self._write(table, df, label)

    def folders(self, table: Table) -> list[str]:
        """Return the folders of the current snapshot, oldest first."""
        return [attempt.folder for attempt in self._current(table)]

    def superseded(self, table: Table) -> list[str]:
        """Return the folders that predate the current snapshot."""
        current = self.folders(table)
        return [
            attempt.folder
            for attempt in self._attempts(table)
            if current and attempt.folder < current[0]
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is under the root so that it moves with the tables."""
        return paths.child(self.root, "_checkpoints", stream_name)

    def has_checkpoint(self, stream_name: str) -> bool:
        """Return whether the stream has a checkpoint from an earlier run."""
        return paths.exists(self.spark, self.checkpoint(stream_name))

    def _bucket(self, bucket_key: str | Callable[[], Column]) -> Column:
        return pmod(
            xxhash64(bucket_key() if callable(bucket_key) else bucket_key),
            lit(self.n_buckets),
        )

    def _attempts(self, table: Table) -> list[_WriteAttempt]:
        table_dir = paths.child(self.root, table.name)
        matches = map(
            FOLDER_NAME_PATTERN.fullmatch, paths.list_names(self.spark, table_dir)
        )
        return [
            _WriteAttempt(paths.child(table_dir, m[0]), int(m["number"]), m["label"])
            for m in matches
            if m
        ]

    def _current(self, table: Table) -> list[_WriteAttempt]:
        commits = []
        for attempt in filter(self._finished, reversed(self._attempts(table))):
            commits.append(attempt)
            if attempt.label in (WHOLE, LINK):
                break
        return commits[::-1]

    def _is_linked(self, table: Table) -> bool:
        return any(attempt.label == LINK for attempt in self._current(table))

    def _finished(self, attempt: _WriteAttempt) -> bool:
        marker = paths.child(attempt.folder, MARKER)
        if attempt.folder not in self._finished_folders and paths.exists(
            self.spark, marker
        ):
            self._finished_folders.add(attempt.folder)
        return attempt.folder in self._finished_folders

    def _note(self, attempt: _WriteAttempt) -> dict:
        if attempt.folder not in self._notes:
            self._notes[attempt.folder] = json.loads(
                paths.read_text(self.spark, paths.child(attempt.folder, NOTE))
            )
        return self._notes[attempt.folder]

    def _begin(
        self, table: Table, label: str, schema: StructType, **metadata
    ) -> _WriteAttempt:
        """Create the next version folder and save the schema, since an empty partitioned write has no data files."""
        version = 1 + max(
            (attempt.number for attempt in self._attempts(table)), default=0
        )
        folder = paths.child(self.root, table.name, f"{version:08d}-{label}")
        self._notes[folder] = {"schema": schema.jsonValue(), **metadata}
        paths.write_text(
            self.spark, paths.child(folder, NOTE), json.dumps(self._notes[folder])
        )
        return _WriteAttempt(folder, version, label)

    def _write(self, table: Table, df: DataFrame, label: str, **metadata) -> DataFrame:
        if commented_columns := table.comments.keys() & df.columns:
            df = df.select(
                [
                    _with_comment(name, table) if name in commented_columns else name
                    for name in df.columns
                ]
            )
        attempt = self._begin(table, label, df.schema, **metadata)
        writer = df.write
        if table.bucketed_by:
            paths.make_folder(
                self.spark, paths.child(self.root, f"{BUCKET_COUNT}{self.n_buckets}")
            )
            bucketed_df = df.withColumn(BUCKET, self._bucket(table.bucketed_by))
            if not (table.is_bulky and self.n_buckets < self._allow_open_files()):
                bucketed_df = bucketed_df.hint("rebalance", BUCKET)
            writer = bucketed_df.write.partitionBy(BUCKET)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            attempt.folder, mode="append"
        )
        return self._scan(table, [attempt])

    def _allow_open_files(self) -> int:
        """Enable concurrent file writers to avoid a sort, unless already configured, and return the per-task limit.

        The setting is not restored, because writes in the same session run concurrently.
        """
        if self.spark.conf.get(OPEN_FILES_SETTING, None) is None:
            self.spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
        return int(self.spark.conf.get(OPEN_FILES_SETTING))

    def _scan(
        self,
        table: Table,
        commits: Sequence[_WriteAttempt],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        metadata = self._note(
            next(
                (
                    commit
                    for commit in reversed(commits)
                    if commit.label == SOME_BUCKETS
                ),
                commits[0],
            )
        )
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        if commits[0].label == LINK:
            df = reader.parquet(paths.literal(metadata["source"]))
            return (
                df
                if buckets is None
                else df.filter(self._bucket(table.bucketed_by).isin(*buckets))
            )

        remaining_buckets, locations = None if buckets is None else set(buckets), []
        for commit in reversed(commits):
            if remaining_buckets is None:
                locations.append(commit.folder)
            elif remaining_buckets:
                existing_names = paths.list_names(self.spark, commit.folder)
                partition_dirs = {
                    f"{BUCKET}={bucket}" for bucket in remaining_buckets
                }.intersection(existing_names)
                locations += [
                    paths.child(commit.folder, name) for name in sorted(partition_dirs)
                ]
            if commit.label == SOME_BUCKETS:
                remaining_buckets = (
                    set(range(self.n_buckets))
                    if remaining_buckets is None
                    else remaining_buckets
                )
                remaining_buckets -= set(self._note(commit)["replaces"])
        return reader.parquet(*map(paths.literal, locations), recursiveFileLookup=True)


def _with_comment(column: str, table: Table) -> Column:
    return col(column).alias(column, metadata={"comment": table.comments[column]})
