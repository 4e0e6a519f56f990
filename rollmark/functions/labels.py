"""Expressions for mapping values to labels and exploding labels into rows."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, using SQL three-valued logic."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, label) rules. Null conditions are treated as false."""
    (condition, label), *remaining_rules = rules
    case_expr = when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Map values by exact match. Unmapped values become null."""
    return first_match((value == old, new) for old, new in mapping.items())


def bucketize(value: Column, bounds: Sequence[float], labels: Sequence[Any]) -> Column:
    """Return the label of the value's bucket. Lower bounds are inclusive, and nulls go to the last bucket."""
    return first_match(
        (
            (value < bound, label)
            for bound, label in zip(bounds, labels[:-1], strict=True)
        ),
        labels[-1],
    )


def custom_sort_key(value: Column, order: Sequence[Any]) -> Column:
    """Build a sort key that follows `order` and puts unlisted values last."""
    return first_match(
        ((value == label, index) for index, label in enumerate(order)), len(order)
    )


def explode_values(values: Iterable[Any]) -> Column:
    """Emit one row per literal value, avoiding a cross join with a constant dimension."""
    return explode(array(*map(lit, values)))


def struct_array(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array of structs from mappings of field names to columns or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per mapping of column names to columns or literals."""
    return inline(struct_array(rows))
