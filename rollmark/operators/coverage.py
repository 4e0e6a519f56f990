"""Coverage analysis: detect data missing from a table.

The *universe* is the set of expected rows, each with a weight. A *cell* is one row of the left join from the universe
to the observations. Duplicate keys on both sides make that join fan out, so prefer `tallies` for sums over cells,
as it never materializes them.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollmark.functions.labels import explode_values
from rollmark.operators.joins import join_lookup, anti_join
from rollmark.operators.reshape import unpivot, union_all


def unpivot_weights(
    df: DataFrame,
    ids: Sequence[str],
    labels: Mapping[str, str],
    name: str,
    weight_col: str,
) -> DataFrame:
    """Unpivot the weight columns to long format, keeping only positive weights."""
    return unpivot(df, ids, labels, name, weight_col).filter(col(weight_col) > 0)


def universe(weights: DataFrame, dimensions: Mapping[str, Iterable[str]]) -> DataFrame:
    """Build the expected rows as the Cartesian product of `weights` and each dimension's constant values."""
    for name, values in dimensions.items():
        weights = weights.withColumn(name, explode_values(values))
    return weights


def flag_missing(
    expected: DataFrame, observed: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return all cells, flagging suppression as structural (no observation) or explicit (null value).

    The left join is built from an inner join and an anti join, because Spark can split a hot key on either side of an
    inner join but only on the left side of a left join. Unexpected observations are dropped, and null keys never match.
    """
    matched = join_lookup(expected, observed, keys, "inner").withColumns(
        {
            "is_explicitly_suppressed": col(value_col).isNull(),
            "is_structurally_suppressed": lit(False),
        }
    )
    unmatched = anti_join(expected, observed, keys).withColumns(
        {
            "is_explicitly_suppressed": lit(False),
            "is_structurally_suppressed": lit(True),
        }
    )
    is_suppressed = col("is_explicitly_suppressed") | col("is_structurally_suppressed")
    return union_all([matched, unmatched]).withColumn("is_suppressed", is_suppressed)
