"""Build with data quality gates: a failed test stops bad data from reaching downstream models."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rollmark.operators.checks import count_rows
from rollmark.operators.suites import DataQualityError
from rollmark.plans.models.build import record_models, store_mart
from rollmark.plans.models.layers import (
    CELLS,
    SERVED_GRADES,
    STG_ASSESSMENTS,
    STG_ENROLLMENT,
    Layers,
)
from rollmark.plans.models.mart import MART
from rollmark.plans.quality.declared import declared_tests, run_tests
from rollmark.session import create_local_df
from rollmark.sources.warehouse import Warehouse

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# Models in build order, each mapped to its upstream dependencies.
MODEL_DEPENDENCIES = {
    STG_ASSESSMENTS: (),
    STG_ENROLLMENT: (),
    SERVED_GRADES: (STG_ENROLLMENT,),
    CELLS: (STG_ASSESSMENTS, STG_ENROLLMENT, SERVED_GRADES),
    MART.name: (CELLS,),
}


class ModelOutcome(NamedTuple):
    """Build status and counts for one model. The counts are None if the model was skipped."""

    status: str
    n_rows: int | None = None
    failed_tests: int | None = None


@dataclass(frozen=True)
class BuildOutcome:
    """Build outcomes for all models, keyed by model name."""

    models: dict[str, ModelOutcome]

    @property
    def passed(self) -> bool:
        """Whether every model was built and passed its tests."""
        return all(outcome.status == PASSED for outcome in self.models.values())

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with its status, row count and number of failed tests."""
        rows = [(model, *outcome) for model, outcome in self.models.items()]
        return create_local_df(
            spark,
            rows,
            "model string, status string, n_rows bigint, failed_tests bigint",
        )


class BuildFailed(DataQualityError):
    """Raised when a model fails its tests. `outcome` records the failed models and those skipped downstream."""

    def __init__(self, outcome: BuildOutcome):
        super().__init__(
            ", ".join(
                f"{model} {result.status}" for model, result in outcome.models.items()
            )
        )
        self.outcome = outcome


def build_gated(warehouse: Warehouse, layers: Layers) -> BuildOutcome:
    """Build and test each model whose dependencies passed, then raise `BuildFailed` unless all models passed.

    If the mart is skipped, the stored mart is left unchanged.
    """
    tests = declared_tests()
    outcomes: dict[str, ModelOutcome] = {}
    for model, dependencies in MODEL_DEPENDENCIES.items():
        if any(outcomes[dependency].status != PASSED for dependency in dependencies):
            outcomes[model] = ModelOutcome(SKIPPED)
            continue
        if model == MART.name:
            layers = store_mart(warehouse, layers)
        layers.expose(model)

        model_tests = [test for test in tests if test.model == model]
        failure_count = (
            run_tests(layers, model_tests).agg(count_if(~col("passed"))).scalar()
            if model_tests
            else lit(0)
        )
        model_df = layers.countable(model)
        n_rows, failed_tests = (
            model_df.agg(count_rows(model_df))
            .withColumn("failed_tests", failure_count)
            .first()
        )
        outcomes[model] = ModelOutcome(
            FAILED if failed_tests else PASSED, n_rows, failed_tests
        )

    record_models(
        warehouse,
        [model for model, outcome in outcomes.items() if outcome.status != SKIPPED],
    )
    outcome = BuildOutcome(outcomes)
    if not outcome.passed:
        raise BuildFailed(outcome)
    return outcome
