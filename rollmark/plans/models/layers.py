"""Data layers for a single year, from the raw tables to the mart.

    raw_assessments -> stg_assessments -> results ------------------+
    raw_enrollment  -> stg_enrollment  -> served_grades -> universe +-> cells -> mart

This is the logical lineage. The mart is computed from aggregates of `head_counts` and `results`, bypassing `cells`.
"""

from collections.abc import Callable, Collection, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rollmark.functions.numbers import within
from rollmark.operators import coverage, screening
from rollmark.operators.checks import ROW_COUNT_COLUMN
from rollmark.plans.models.mart import (
    MART,
    NAME_COLUMNS,
    SCHOOL_GRID,
    build_expected_tallies,
    build_school_mart,
)
from rollmark.plans.models.scope import MART_SCOPE, filter_school_level
from rollmark.plans.models.screens import validate_enrollment, validate_results
from rollmark.plans.models.staging import (
    GRADE_COLUMNS,
    enrollment_code,
    stage_assessments,
    stage_enrollment,
)
from rollmark.schools import CELL_KEY, SUBJECTS
from rollmark.sources import tables
from rollmark.sources.warehouse import Table, Warehouse

RAW_ASSESSMENTS = Table(tables.RAW_ASSESSMENTS, bucketed_by="full_code", is_bulky=True)
RAW_ENROLLMENT = Table(tables.RAW_ENROLLMENT, bucketed_by=enrollment_code)
# Build metadata for each model in a warehouse: its `description` and whether row validation was applied.
BUILT_MODELS = Table("built_models", key=("model",))

STG_ASSESSMENTS = "stg_assessments"
STG_ENROLLMENT = "stg_enrollment"
SERVED_GRADES = "int_enrollment_long"
CELLS = "int_school_subject_grade"

# Maps each layer's name in SQL and data quality checks to its `Layers` attribute.
LAYER_ATTRIBUTES = {
    RAW_ASSESSMENTS.name: "raw_assessments",
    RAW_ENROLLMENT.name: "raw_enrollment",
    STG_ASSESSMENTS: "stg_assessments",
    STG_ENROLLMENT: "stg_enrollment",
    SERVED_GRADES: "served_grades",
    CELLS: "cells",
    MART.name: "mart",
}
LAYER_NAMES = tuple(LAYER_ATTRIBUTES)
VIEW_NAMES = (STG_ASSESSMENTS, STG_ENROLLMENT, SERVED_GRADES, CELLS)
MODEL_NAMES = (*VIEW_NAMES, MART.name)


def built_models(warehouse: Warehouse) -> dict[str, Row]:
    """Return the warehouse's build metadata, keyed by model name."""
    return (
        {row.model: row for row in warehouse.read(BUILT_MODELS).collect()}
        if warehouse.exists(BUILT_MODELS)
        else {}
    )


def is_screened(warehouse: Warehouse) -> bool:
    """Return whether the stored mart was built with row validation. If so, all later updates must apply it too."""
    metadata = built_models(warehouse).get(MART.name)
    return bool(metadata and metadata.is_screened)


class Layers:
    """Lazy DataFrames derived from two raw tables. A materialized layer can replace its query plan."""

    _stored: Mapping[str, DataFrame] = {}
    # Summary rows with `ROW_COUNT_COLUMN`, keyed by layer name. Set when a job precomputes them for several consumers.
    summaries: Mapping[str, DataFrame] = {}

    def __init__(self, raw_assessments: DataFrame, raw_enrollment: DataFrame):
        self.raw_assessments = raw_assessments
        self.raw_enrollment = raw_enrollment

    @staticmethod
    def current(spark: SparkSession, data_dir: str) -> "Layers":
        """Create layers from the current year's tables in a data directory."""
        read = partial(tables.read_table, spark, data_dir)
        return _FolderLayers(read, tables.RAW_ASSESSMENTS, tables.RAW_ENROLLMENT)

    @staticmethod
    def prior(spark: SparkSession, data_dir: str) -> "Layers":
        """Create layers from the prior year's tables in a data directory."""
        read = partial(tables.read_table, spark, data_dir)
        return _FolderLayers(read, tables.PRIOR_ASSESSMENTS, tables.PRIOR_ENROLLMENT)

    @staticmethod
    def loaded(
        warehouse: Warehouse, buckets: Collection[int] | None = None
    ) -> "Layers":
        """Create layers from a warehouse's raw tables, optionally limited to `buckets`. No stored mart is required."""
        return Layers(
            warehouse.read(RAW_ASSESSMENTS, buckets),
            warehouse.read(RAW_ENROLLMENT, buckets),
        )

    @staticmethod
    def built(warehouse: Warehouse) -> "Layers":
        """Create layers from a warehouse's raw tables and stored mart, applying row validation if the build did."""
        layers = Layers.loaded(warehouse).with_stored(mart=warehouse.read(MART))
        return layers.screened() if is_screened(warehouse) else layers

    def screened(self) -> "Layers":
        """Return a copy that excludes the enrollment rows and results that would fail the declared tests."""
        return self.with_stored(
            stg_enrollment=screening.kept(validate_enrollment(self.stg_enrollment)),
            results=screening.kept(validate_results(self.results)),
        )

    def with_stored(self, **overrides: DataFrame) -> "Layers":
        """Return a copy with the given layers overridden. Downstream layers are derived from the overrides."""
        layers = Layers(self.raw_assessments, self.raw_enrollment)
        layers._stored = {**self._stored, **overrides}
        vars(layers).update(layers._stored)
        return layers

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the layers belong to."""
        return self.raw_assessments.sparkSession

    @cached_property
    def stg_assessments(self) -> DataFrame:
        """All assessment results with staging column names."""
        return stage_assessments(self.raw_assessments)

    @cached_property
    def stg_enrollment(self) -> DataFrame:
        """Enrollment counts by school code, with one column per grade."""
        return stage_enrollment(self.raw_enrollment)

    @cached_property
    def school_results(self) -> DataFrame:
        """School-level staged results for all subjects, grades and subgroups."""
        return filter_school_level(self.stg_assessments)

    @cached_property
    def result_codes(self) -> DataFrame:
        """School codes that appear in the published results. May contain duplicates."""
        return self.school_results.select("school_code")

    @cached_property
    def results(self) -> DataFrame:
        """Assessment results in scope for the mart."""
        is_explicitly_suppressed = (
            col("pct_proficient").isNull().alias("is_explicitly_suppressed")
        )
        in_scope_df = MART_SCOPE.results(self.stg_assessments)
        return in_scope_df.select(
            "school_code",
            *NAME_COLUMNS,
            "subject",
            "grade",
            "pct_proficient",
            is_explicitly_suppressed
        )

    @cached_property
    def served_grades(self) -> DataFrame:
        """One row per school and grade with enrolled students. A grade with no students cannot be suppressed."""
        return coverage.unpivot_weights(
            self.stg_enrollment, ["school_code"], GRADE_COLUMNS, "grade", "enrollment"
        )

    @cached_property
    def universe(self) -> DataFrame:
        """Expected results: every combination of served grade and subject."""
        return coverage.universe(self.served_grades, {"subject": SUBJECTS}).select(
            *CELL_KEY, "enrollment"
        )

    @cached_property
    def cells(self) -> DataFrame:
        """Expected results left-joined to published results. Duplicate keys on either side cause join fan-out."""
        return coverage.flag_missing(
            self.universe, self.results, CELL_KEY, "pct_proficient"
        )

    def folded_cells(self, *name_columns: str) -> DataFrame:
        """Return the cells pre-aggregated to avoid join fan-out, with only the requested name columns.

        Cells that differ only in enrollment become one row, with enrollment summed and a count in `ROW_COUNT_COLUMN`.
        """
        expected_df = self.universe.groupBy(*CELL_KEY).agg(
            F.sum("enrollment").alias("enrollment"), count("*").alias("n")
        )
        results_df = self.results.groupBy(
            *CELL_KEY, *name_columns, "pct_proficient"
        ).count()
        cells_df = coverage.flag_missing(
            expected_df, results_df, CELL_KEY, "pct_proficient"
        )
        fan_out = coalesce("count", lit(1))
        scaled_columns = {
            ROW_COUNT_COLUMN: col("n") * fan_out,
            "enrollment": col("enrollment") * fan_out,
        }
        return cells_df.withColumns(scaled_columns).drop("n", "count")

    @cached_property
    def rated_cells(self) -> DataFrame:
        """Pre-aggregated cells without name columns."""
        return self.folded_cells()

    @cached_property
    def credible_results(self) -> DataFrame:
        """Results with rates outside 0 to 100 set to null, for estimates that such rates would distort."""
        rate = col("pct_proficient")
        return self.results.withColumn("pct_proficient", when(within(rate), rate))

    @cached_property
    def head_counts(self) -> DataFrame:
        """The universe in wide format: one row per staged enrollment row and subject."""
        return coverage.universe(self.stg_enrollment, {"subject": SUBJECTS})

    def school_sums(self, credible_only: bool = False) -> DataFrame:
        """Aggregate cells by school and subject; see `tallies.CELL_SUMS`."""
        return SCHOOL_GRID.group_sums(*self._tallies(credible_only))

    def grade_sums(self, credible_only: bool = False) -> DataFrame:
        """Aggregate cells by school, subject and grade."""
        return SCHOOL_GRID.slot_sums(*self._tallies(credible_only))

    @cached_property
    def rebuilt_mart(self) -> DataFrame:
        """The mart recomputed from upstream layers, ignoring any stored mart."""
        return build_school_mart(self.head_counts, SCHOOL_GRID.observed(self.results))

    @cached_property
    def mart(self) -> DataFrame:
        """Weighted proficiency rate and suppression tier per school and subject."""
        return self.rebuilt_mart

    def named(self, name: str) -> DataFrame:
        """Look up a layer by name."""
        return getattr(self, LAYER_ATTRIBUTES[name])

    def countable(self, name: str, columns: Collection[str] = ()) -> DataFrame:
        """Return the cheapest form of a layer that includes `columns`, for checks that support `ROW_COUNT_COLUMN`."""
        if not columns and name in self.summaries:
            return self.summaries[name]
        if name != CELLS or "enrollment" in columns:
            return self.named(name)
        if not set(columns) <= set(CELL_KEY):
            name_columns = [column for column in NAME_COLUMNS if column in columns]
            return (
                self.folded_cells(*name_columns) if name_columns else self.rated_cells
            )
        return (
            self.grade_sums() if "grade" in columns else self.school_sums()
        ).withColumnRenamed("cells", ROW_COUNT_COLUMN)

    def expose(self, name: str) -> DataFrame:
        """Register a layer as a temporary view of the same name and return it."""
        df = self.named(name)
        df.createOrReplaceTempView(name)
        return df

    def _tallies(self, credible_only: bool) -> tuple[DataFrame, DataFrame]:
        results_df = self.credible_results if credible_only else self.results
        return build_expected_tallies(self.head_counts), SCHOOL_GRID.observed(
            results_df
        )


class _FolderLayers(Layers):
    """Layers that load each raw table lazily, so querying one does not require the other."""

    def __init__(
        self, read: Callable[[str], DataFrame], assessments: str, enrollment: str
    ):
        self._read = read
        self._assessments = assessments
        self._enrollment = enrollment

    @cached_property
    def raw_assessments(self) -> DataFrame:
        return self._read(self._assessments)

    @cached_property
    def raw_enrollment(self) -> DataFrame:
        return self._read(self._enrollment)
