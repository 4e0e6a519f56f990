"""Union and unpivot helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import BooleanType, NumericType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    labels: Mapping[str, str],
    name: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the columns in `labels` to long format in a single scan, keeping nulls."""
    return df.unpivot(
        list(ids),
        [col(column).alias(label) for column, label in labels.items()],
        name,
        value_col,
    )


def flatten_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot metrics to (row_key, measure, figure), so results with different schemas can share one table.

    Every numeric or boolean non-key column is a measure. `row_key` is the key values concatenated with `|`.
    """
    measures = [
        field.name
        for field in df.schema
        if field.name not in keys
        and isinstance(field.dataType, NumericType | BooleanType)
    ]
    wide_df = df.select(
        concat_ws("|", *(col(column).cast("string") for column in keys)).alias(
            "row_key"
        ),
        *(col(measure).cast("double") for measure in measures),
    )
    return wide_df.unpivot("row_key", measures, "measure", "figure")
