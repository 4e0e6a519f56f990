"""Impute the rates of withheld cells from reported ones, and measure the error on a holdout set.

Each prediction is the mean for the cell's subject and grade, plus partially pooled district and school effects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    crc32,
    lit,
    sqrt,
    when,
)

from rollmark.functions.codes import extract_district_code
from rollmark.functions.labels import first_match
from rollmark.functions.numbers import clip, within
from rollmark.operators.joins import join_lookup
from rollmark.operators.pooling import summarize_areas, shrink_to_group_mean
from rollmark.plans.models.layers import Layers
from rollmark.schools import CELL_KEY
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Table, Warehouse

TRAIN = "train"
TEST = "test"
WITHHELD = "withheld"
TEST_SPLIT_MODULUS = 5
RATE_WITHOUT_DATA = 50.0
# Between-class variance remains at any size, so a cell's weight saturates. It is half the maximum at this enrollment.
HALF_WEIGHT_ENROLLMENT = 30

IMPUTED_RATES = Table("estimates/imputed_rates")
IMPUTATION_ERROR = Table("estimates/imputation_error")


def assign_data_roles(layers: Layers) -> DataFrame:
    """Return cells with a unique key, labeled with their `data_role`. A checksum of the key selects the holdout set."""
    unique_cells_df = layers.grade_sums().filter(
        col("school_code").isNotNull() & (col("cells") == 1)
    )
    rate = when(col("cells_with_data") > 0, col("value_sum"))
    is_held_out = crc32(concat(*CELL_KEY).cast("binary")) % TEST_SPLIT_MODULUS == 0
    role = first_match(
        [(~within(rate).eqNullSafe(True), WITHHELD), (is_held_out, TEST)], TRAIN
    )
    return unique_cells_df.select(
        *CELL_KEY,
        role.alias("data_role"),
        col("weight").alias("enrollment"),
        rate.alias("pct_proficient")
    )


def predict_rates(cells_df: DataFrame) -> DataFrame:
    """Add `baseline_rate` (the mean per subject and grade) and `predicted_rate`, using only training rates."""
    train_rate = when(col("data_role") == TRAIN, col("pct_proficient"))
    baselines_df = cells_df.groupBy("subject", "grade").agg(
        coalesce(avg(train_rate), lit(RATE_WITHOUT_DATA)).alias("baseline_rate")
    )
    # Safe to broadcast: one row per subject and grade, at most twelve in total.
    with_baseline_df = cells_df.join(broadcast(baselines_df), ["subject", "grade"])

    weight = col("enrollment") / (col("enrollment") + HALF_WEIGHT_ENROLLMENT)
    effects_df = _estimate_school_effects(
        summarize_areas(
            with_baseline_df, ["school_code"], train_rate - col("baseline_rate"), weight
        )
    )
    predicted_rate = F.round(clip(col("baseline_rate") + col("effect")), 6).alias(
        "predicted_rate"
    )
    return with_baseline_df.join(effects_df, "school_code").select(
        *cells_df.columns, predicted_rate, "baseline_rate"
    )


def _estimate_school_effects(schools_df: DataFrame) -> DataFrame:
    """Pool the schools' mean residuals into district effects, then add each school's shrunken remaining residual."""
    schools_df = schools_df.withColumn(
        "district_code", extract_district_code("school_code")
    )
    district_effects_df = shrink_to_group_mean(
        summarize_areas(schools_df, ["district_code"], col("direct"), lit(1.0))
    )
    joined_df = join_lookup(
        schools_df,
        district_effects_df.select(
            "district_code", col("estimate").alias("of_district")
        ),
        ["district_code"],
    )
    school_effects_df = shrink_to_group_mean(
        joined_df.withColumn("direct", col("direct") - col("of_district"))
    )
    return school_effects_df.select(
        "school_code",
        coalesce(col("of_district") + col("estimate"), lit(0.0)).alias("effect"),
    )


def compute_holdout_error(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the model and baseline root mean squared error (RMSE) on the test cells."""

    def compute_rmse(prediction_column: str) -> Column:
        return sqrt(avg((col(prediction_column) - col("pct_proficient")) ** 2))

    return predictions_df.filter(col("data_role") == TEST).agg(
        count("*").alias("n_test"),
        compute_rmse("predicted_rate").alias("model_rmse"),
        compute_rmse("baseline_rate").alias("baseline_rmse"),
    )


def publish_imputation(warehouse: Warehouse, layers: Layers) -> DataFrame:
    """Write the predictions and the model and baseline errors to separate tables, and return the predictions."""
    predictions_df = warehouse.replace(
        IMPUTED_RATES, predict_rates(materialize(assign_data_roles(layers)))
    )
    warehouse.replace(IMPUTATION_ERROR, compute_holdout_error(predictions_df))
    return predictions_df.drop("baseline_rate")
