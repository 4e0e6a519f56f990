"""Query entry points for the models built from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmark.plans.models.build import build_models, store_subgroup_mart
from rollmark.plans.models.layers import (
    CELLS,
    SERVED_GRADES,
    STG_ASSESSMENTS,
    STG_ENROLLMENT,
    Layers,
)
from rollmark.sources.warehouse import Warehouse


def stg_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw results with staging column names and register a temporary view."""
    return Layers.current(spark, data_dir).expose(STG_ASSESSMENTS)


def stg_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment by composite school code, excluding total rows, and register a temporary view."""
    return Layers.current(spark, data_dir).expose(STG_ENROLLMENT)


def int_enrollment_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per school and served grade and register a temporary view."""
    return Layers.current(spark, data_dir).expose(SERVED_GRADES)


def relevant_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school-level, all-students ELA and Math results for grades 3 to 8, with proficiency rates."""
    return Layers.current(spark, data_dir).results


def expected_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every school, subject and grade combination expected to have a result."""
    return Layers.current(spark, data_dir).universe


def int_school_subject_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join expected results to published results, flag suppressed cells and register a temporary view."""
    return Layers.current(spark, data_dir).expose(CELLS)


def school_subject_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the stored mart: weighted rate and suppression tier per school and subject."""
    return build_models(
        Warehouse.temporary(spark), Layers.current(spark, data_dir)
    ).mart


def subgroup_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the student subgroup mart. Suppression is much more common at this level."""
    return store_subgroup_mart(
        Warehouse.temporary(spark), Layers.current(spark, data_dir)
    )
