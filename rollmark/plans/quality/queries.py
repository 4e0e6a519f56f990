"""Query entry points for data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollmark.functions.tiers import TIERS
from rollmark.operators import checks, profiles
from rollmark.operators.reconcile import row_count_subquery
from rollmark.operators.reshape import union_with_label
from rollmark.plans.models.build import (
    build_models,
    get_existing_layers,
    link_raw,
    store_raw,
    with_stored_mart,
    with_stored_results,
)
from rollmark.plans.models.layers import (
    CELLS,
    LAYER_NAMES,
    RAW_ASSESSMENTS,
    RAW_ENROLLMENT,
    STG_ASSESSMENTS,
    Layers,
)
from rollmark.plans.models.mart import MART, is_complete
from rollmark.plans.quality import nulls, rules
from rollmark.plans.quality.declared import run_tests
from rollmark.plans.quality.verification import Expectations, verify
from rollmark.schools import (
    AGENCY_TYPES,
    CELL_KEY,
    MART_KEY,
    PUBLISHED_GRADES,
    PUBLISHED_SUBJECTS,
    SCHOOL_CODE_LENGTH,
    SPOT_CHECK_SCHOOL,
    SUBJECTS,
)
from rollmark.session import run_concurrently, create_local_df
from rollmark.sources.warehouse import Warehouse


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the eleven declared tests."""
    return run_tests(with_stored_mart(Layers.current(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables, build the models and run the twenty verification checks using the source row counts."""
    warehouse = Warehouse.temporary(spark)
    source_layers = Layers.current(spark, data_dir)
    _, _, assessment_row_count, enrollment_row_count = run_concurrently(
        spark,
        lambda: store_raw(warehouse, source_layers),
        lambda: build_models(warehouse, source_layers),
        source_layers.raw_assessments.count,
        source_layers.raw_enrollment.count,
    )
    return verify(
        warehouse,
        Expectations(assessment_row_count, enrollment_row_count, SPOT_CHECK_SCHOOL),
    ).report(spark)


def check_relations_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models without copying the source tables, then check that each table and view exists."""
    warehouse = Warehouse.temporary(spark)
    build_models(warehouse, link_raw(warehouse, data_dir))
    existing_layers = get_existing_layers(warehouse)
    return create_local_df(
        spark,
        [(name, name in existing_layers) for name in LAYER_NAMES],
        "name string, present boolean",
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw table row counts match their sources and that the mart exceeds its row count threshold."""
    source_layers = Layers.current(spark, data_dir)
    warehouse_layers = link_raw(Warehouse.temporary(spark), data_dir)
    counts_by_layer = {
        name: profiles.row_count(
            warehouse_layers.named(name),
            equals=row_count_subquery(source_layers.named(name)),
        )
        for name in (RAW_ASSESSMENTS.name, RAW_ENROLLMENT.name)
    }
    return union_with_label(
        {
            **counts_by_layer,
            MART.name: profiles.row_count(
                warehouse_layers.mart, above=Expectations.mart_rows_above
            ),
        },
        "layer",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns and store the failing rows."""
    return nulls.check_required_columns(
        Warehouse.temporary(spark), Layers.current(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate school codes in staged enrollment."""
    return checks.find_duplicate_values(
        Layers.current(spark, data_dir).stg_enrollment, "school_code"
    )


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the staged results, the cells and the mart."""
    layers = Layers.current(spark, data_dir)
    staged_df = layers.stg_assessments.withColumnRenamed("subject_raw", "subject")
    # These cells are pre-aggregated to one row per key, so a key is a duplicate only if its row count exceeds 1.
    duplicate_cells_df = layers.countable(CELLS, CELL_KEY).filter(
        col(checks.ROW_COUNT_COLUMN) > 1
    )
    duplicates_by_model = {
        STG_ASSESSMENTS: checks.find_duplicate_combinations(
            staged_df,
            ["school_code", "agency_type", "subject", "grade", "subgroup"],
            is_stored=True,
        ),
        CELLS: checks.find_duplicate_combinations(duplicate_cells_df, CELL_KEY),
        MART.name: checks.find_duplicate_combinations(layers.mart, MART_KEY),
    }
    return union_with_label(duplicates_by_model, "model")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the accepted lists. Staged results with such values are silently filtered out of scope."""
    layers = Layers.current(spark, data_dir)
    accepted_by_model = {
        MART.name: {"subject": SUBJECTS, "suppression_flag": TIERS},
        STG_ASSESSMENTS: {
            "agency_type": AGENCY_TYPES,
            "subject_raw": PUBLISHED_SUBJECTS,
            "grade": PUBLISHED_GRADES,
        },
    }
    return union_with_label(
        {
            model: checks.find_unaccepted_values(layers.named(model), accepted_values)
            for model, accepted_values in accepted_by_model.items()
        },
        "model",
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart rows and cells with a rate outside 0 to 100."""
    layers = Layers.current(spark, data_dir)
    failures_by_model = {
        model: checks.find_out_of_range_rows(layers.named(model), "pct_proficient")
        for model in (MART.name, CELLS)
    }
    return union_with_label(failures_by_model, "model").select(
        "model", *CELL_KEY, "pct_proficient"
    )


def check_null_iff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unexpected nulls and unexpected values for each null rule and store the failing rows."""
    return nulls.check_null_rules(
        Warehouse.temporary(spark), with_stored_results(Layers.current(spark, data_dir))
    )


def check_domain_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and unexpected values in the mart's tiers and in each district's subjects."""
    layers = Layers.current(spark, data_dir)
    with_district_df = layers.stg_assessments.filter(col("district_name").isNotNull())
    differences = {
        "subject_raw": checks.find_domain_differences(
            with_district_df, "subject_raw", PUBLISHED_SUBJECTS, by=["district_name"]
        ),
        "suppression_flag": checks.find_domain_differences(
            layers.mart, "suppression_flag", TIERS
        ),
    }
    return union_with_label(differences, "column_name")


def check_frequency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that tier frequencies follow the expected order, statewide and per county."""
    return rules.check_tier_order(Layers.current(spark, data_dir).mart)


def check_key_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollment rows whose school code has the wrong length."""
    codes_df = Layers.current(spark, data_dir).stg_enrollment.select("school_code")
    return checks.find_wrong_length_rows(codes_df, "school_code", SCHOOL_CODE_LENGTH)


def check_tier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mart rows whose coverage is inconsistent with their suppression tier."""
    return rules.tier_rule_counts(Layers.current(spark, data_dir).mart)


def check_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the spot check for every school name, expecting one row per subject, all in the Complete tier."""
    named_schools_df = Layers.current(spark, data_dir).mart.filter(
        col("school_name").isNotNull()
    )
    return profiles.check_group_row_counts(
        named_schools_df, ["school_name"], len(SUBJECTS), is_complete()
    )
