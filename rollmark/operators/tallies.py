"""Aggregate over cells without materializing one row per cell.

When a join key is duplicated in both the universe and the observations, the join fans out to every pair.
Pre-aggregating each side and multiplying the aggregates gives the same sums, at a cost that is linear in the input
and unaffected by key skew. The finest dimension has a few fixed values, so each is pivoted into its own set of
columns, called a *slot*. Both sides then shuffle once, with one row per group, and summing across a group's slots
needs no further shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, nullifzero, try_divide, when

from rollmark.functions.tiers import coverage_tier

# Each sum over a slot's cells is the product of a universe aggregate and an observation aggregate. The last four
# cover only cells with a non-null value, and are zero if there are none.
CELL_SUMS = {
    "cells": ("n_expected", "n_observed"),
    "weight": ("weight_sum", "n_observed"),
    "cells_with_data": ("n_expected", "n_values"),
    "weight_with_data": ("weight_sum", "n_values"),
    "value_sum": ("n_expected", "observed_sum"),
    "weighted_sum": ("weight_sum", "observed_sum"),
}

# Null-safe SQL template for each aggregate. An expected row with no observations still counts as one cell. Values
# in a slot with no expected rows are excluded rather than multiplied by zero, which would turn an infinite sum into NaN.
FACTORS = {
    "n_expected": "n_expected{0}",
    "weight_sum": "coalesce(weight_sum{0}, 0)",
    "n_observed": "greatest(n_observed{0}, 1)",
    "n_values": "coalesce(n_values{0}, 0)",
    "observed_sum": "if(n_expected{0} > 0, coalesce(observed_sum{0}, 0), 0)",
}


@dataclass(frozen=True)
class Grid:
    """A grid of cells, each identified by a group `key` and one of a few `labels` in the pivot column `slot`.

    `value` names the observations' value column. Each attribute in `carry` is aggregated to its minimum per group,
    because `min`, unlike `first`, does not depend on row order.
    """

    key: Sequence[str]
    slot: str
    labels: Sequence[str]
    value: str
    carry: Sequence[str] = ()

    def expected(self, wide_df: DataFrame, weight_columns: Sequence[str]) -> DataFrame:
        """Aggregate a universe that has one weight column per label. A cell is expected if its weight is positive."""
        conditions = [f"`{column}` > 0" for column in weight_columns]
        slots = [
            (
                condition,
                {
                    "n_expected": "count(*)",
                    "weight_sum": f"sum(`{column}`)",
                    "largest_weight": f"max(`{column}`)",
                },
            )
            for condition, column in zip(conditions, weight_columns, strict=True)
        ]
        return self._tally(wide_df.filter(" OR ".join(conditions)), slots)

    def observed(self, df: DataFrame) -> DataFrame:
        """Aggregate batch or streaming observations. Rows with a null in the join key cannot match and are dropped."""
        aggregates = {
            "n_observed": "count(*)",
            "n_values": f"count(`{self.value}`)",
            "observed_sum": f"sum(`{self.value}`)",
            **{column: f"min(`{column}`)" for column in self.carry},
        }
        slots = [(f"`{self.slot}` = {label!r}", aggregates) for label in self.labels]
        return self._tally(df.dropna(subset=list(self.key)), slots)

    def group_sums(self, expected_df: DataFrame, observed_df: DataFrame) -> DataFrame:
        """Return one row per expected group, with the `carry` attributes and the `CELL_SUMS` over all its cells."""
        return self.sums_of(self.paired(expected_df, observed_df))

    def paired(self, expected_df: DataFrame, observed_df: DataFrame) -> DataFrame:
        """Left join the expected and observed aggregates, returning one row per expected group."""
        return expected_df.join(observed_df, list(self.key), "left")

    def with_replaced(
        self, joined_df: DataFrame, replacements: Mapping[str, tuple[Column, Column]]
    ) -> DataFrame:
        """Replace each slot's observations with at most one observation, given as `(exists, value)` per label.

        Where `exists` is null, the slot is unchanged. The `carry` attributes are not replaced.
        """
        updates = {}
        for label, suffix in zip(self.labels, self._suffixes(), strict=True):
            exists, value = replacements[label]
            new_aggregates = {
                "n_observed": exists.cast("long"),
                "n_values": (exists & value.isNotNull()).cast("long"),
                "observed_sum": when(exists, value),
            }
            for name, aggregate in new_aggregates.items():
                updates[name + suffix] = when(
                    exists.isNull(), col(name + suffix)
                ).otherwise(aggregate)
        return joined_df.withColumns(updates)

    def sums_of(self, joined_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Compute `group_sums` from already joined aggregates, passing `extra_columns` through."""

        def build_least_sql(column: str) -> str:
            candidates = [
                f"if(n_expected{suffix} > 0, `{column}{suffix}`, NULL)"
                for suffix in self._suffixes()
            ]
            return f"least(NULL, {', '.join(candidates)})"

        carry_exprs = [
            f"{build_least_sql(column)} AS `{column}`" for column in self.carry
        ]
        sum_exprs = [
            f"{' + '.join(_build_product_sql(name, suffix) for suffix in self._suffixes())} AS {name}"
            for name in CELL_SUMS
        ]
        return joined_df.selectExpr(
            *self._quoted_key(), *extra_columns, *carry_exprs, *sum_exprs
        )

    def slot_sums(self, expected_df: DataFrame, observed_df: DataFrame) -> DataFrame:
        """Return one row per expected group and label, with the `CELL_SUMS` and the `largest_weight` of its cells."""
        aggregate_names = [*FACTORS, "largest_weight"]
        slots = [
            ", ".join(
                [repr(label), *(aggregate + suffix for aggregate in aggregate_names)]
            )
            for label, suffix in zip(self.labels, self._suffixes(), strict=True)
        ]
        unpivot_expr = f"stack({len(slots)}, {', '.join(slots)}) AS (`{self.slot}`, {', '.join(aggregate_names)})"
        unpivoted_df = (
            self.paired(expected_df, observed_df)
            .selectExpr(*self._quoted_key(), unpivot_expr)
            .filter("n_expected > 0")
        )
        sum_exprs = [f"{_build_product_sql(name)} AS {name}" for name in CELL_SUMS]
        return unpivoted_df.selectExpr(
            *self._quoted_key(), f"`{self.slot}`", *sum_exprs, "largest_weight"
        )

    def _suffixes(self) -> list[str]:
        return [f"_{index}" for index in range(len(self.labels))]

    def _quoted_key(self) -> list[str]:
        return [f"`{column}`" for column in self.key]

    def _tally(
        self, df: DataFrame, slots: Sequence[tuple[str, Mapping[str, str]]]
    ) -> DataFrame:
        """Group by the key and compute each slot's named aggregates over the rows that match its condition."""
        aggregate_exprs = [
            f"{aggregate} FILTER (WHERE {condition}) AS `{name}{suffix}`"
            for suffix, (condition, aggregates) in zip(
                self._suffixes(), slots, strict=True
            )
            for name, aggregate in aggregates.items()
        ]
        return df.groupBy(*self.key).agg(*map(expr, aggregate_exprs))


def _build_product_sql(name: str, suffix: str = "") -> str:
    """Build the SQL expression for one of a slot's `CELL_SUMS`.

    The factors are inlined rather than aliased as columns. With that many aliases, a filter on a sum would make the
    optimizer's constraint propagation derive a constraint for every subset of them, and query planning would hang.
    """
    return " * ".join(
        FACTORS[aggregate].format(suffix) for aggregate in CELL_SUMS[name]
    )


def rollup(sums_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Aggregate `CELL_SUMS` to a coarser grain."""
    return sums_df.groupBy(*by).agg(*(F.sum(name).alias(name) for name in CELL_SUMS))


def reported_mean() -> Column:
    """Compute the weighted mean of non-null cells from `CELL_SUMS` columns, or null if there are none."""
    return try_divide("weighted_sum", "weight_with_data")


def reported_weight() -> Column:
    """Return the total weight of non-null cells from `CELL_SUMS` columns, or null (not zero) if there are none."""
    return nullifzero("weight_with_data")


def tier() -> Column:
    """Compute the coverage tier from the cell counts in `CELL_SUMS` columns."""
    return coverage_tier(col("cells_with_data"), col("cells"))
