"""Helpers for reading Spark SQL metrics from an executed physical plan."""

from pyspark.sql import DataFrame


def collect_operator_metrics(
    df: DataFrame, operator_prefix: str, metric_name: str
) -> list[int]:
    """Execute the query and return the metric for each matching operator. Reused subplans are counted once."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack, values = [execution.executedPlan()], []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(operator_prefix):
            values.append(node.metrics().apply(metric_name).value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return values


def count_scanned_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the row count of each Parquet scan."""
    return collect_operator_metrics(df, "Scan parquet", "numOutputRows")
