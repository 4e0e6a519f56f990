"""Predict which cells will be suppressed from enrollment alone, before any results are published.

The publisher's threshold applies to tested students, who are somewhat fewer than enrolled students. Suppression risk
therefore drops steeply around a certain class size. That curve is fitted by isotonic regression on last year's cells.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from rollmark.functions.labels import explode_rows
from rollmark.plans.models.layers import Layers
from rollmark.schools import CELL_KEY
from rollmark.sources.scratch import materialize
from rollmark.sources.warehouse import Table, Warehouse

# Weight of the inverse-size term in the risk score. It breaks ties between sizes last year's data cannot distinguish.
PRIOR_SHARE = 0.001

CELL_RISKS = Table("estimates/suppression_risks")
RISK_QUALITY = Table("estimates/suppression_risk_quality")


def build_labelled_cells(layers: Layers) -> DataFrame:
    """Return one row per cell key with a school code: its max enrollment and whether all its cells are suppressed."""
    return (
        layers.grade_sums()
        .filter(col("school_code").isNotNull())
        .select(
            *CELL_KEY,
            col("largest_weight").alias("enrollment"),
            (col("cells_with_data") == 0).alias("is_suppressed")
        )
    )


def _aggregate_by_size(cells: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate to one row per class size. The result is small: n distinct sizes need at least n * n / 2 students."""
    grouped = cells.groupBy(
        col("enrollment").cast("double").alias("size"), *extra_group_cols
    )
    return grouped.agg(
        count("*").cast("double").alias("n"),
        avg(col("is_suppressed").cast("double")).alias("share"),
    )


def score(training_df: DataFrame, cells: DataFrame) -> DataFrame:
    """Add a `risk` score to each cell, fitted on the suppressed `share` of the `n` training cells at each `size`."""
    features = cells.withColumn("size", col("enrollment").cast("double"))
    if training_df.isEmpty():
        predictions = features.withColumn("prediction", lit(0.5))
    else:
        regression = IsotonicRegression(
            isotonic=False, featuresCol="size", labelCol="share", weightCol="n"
        )
        predictions = regression.fit(training_df).transform(features)
    risk = (1 - PRIOR_SHARE) * F.round("prediction", 9) + PRIOR_SHARE / col("size")
    return predictions.select(*cells.columns, risk.alias("risk"))


def evaluate_predictions(scored: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and mean squared error of the model and of simple baselines.

    The AUC baseline ranks smaller enrollments as riskier. The MSE baseline predicts the training suppression rate.
    """
    positives = col("n") * col("share")
    negatives = col("n") * (1 - col("share"))
    size_stats = _aggregate_by_size(scored, "risk").withColumn(
        "earlier_share", training_df.agg(F.sum(positives) / F.sum("n")).scalar()
    )
    methods = [
        {"method": "model", "score": col("risk"), "chance": col("risk")},
        {"method": "baseline", "score": -col("size"), "chance": col("earlier_share")},
    ]
    # Each positive outranks the negatives with a lower score; ties count as half.
    score_window = Window.partitionBy("method").orderBy("score")
    outranked = (
        F.sum(negatives).over(score_window)
        - F.sum(negatives).over(score_window.rangeBetween(0, 0)) / 2
    )
    ranked = size_stats.select("n", "share", explode_rows(methods)).withColumn(
        "outranked", outranked
    )

    squared_errors = (
        positives * (1 - col("chance")) ** 2 + negatives * col("chance") ** 2
    )
    metrics = (
        ranked.groupBy()
        .pivot("method", [method["method"] for method in methods])
        .agg(
            try_divide(
                F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
            ).alias("auc"),
            (F.sum(squared_errors) / F.sum("n")).alias("mse"),
        )
    )
    return metrics.select("model_auc", "baseline_auc", "model_mse", "baseline_mse")


def publish_risks(warehouse: Warehouse, prior: Layers, current: Layers) -> DataFrame:
    """Train on last year's cells, write this year's risk scores and evaluation metrics, and return the scores."""
    training_df = materialize(_aggregate_by_size(build_labelled_cells(prior)))
    scored = warehouse.replace(
        CELL_RISKS, score(training_df, build_labelled_cells(current))
    )
    warehouse.replace(RISK_QUALITY, evaluate_predictions(scored, training_df))
    return scored
