"""Complementary suppression: withhold the fewest additional totals so subtraction cannot recover a suppressed cell.

Spark aggregates each district and subject into at most 126 school suppression patterns. The totals to withhold are
selected from those patterns, and the selection is then joined back to the schools.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrow_udf,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from rollmark.functions.labels import recode, explode_rows
from rollmark.operators.joins import join_lookup
from rollmark.operators.reshape import union_with_label
from rollmark.operators.suites import DataQualityError
from rollmark.plans.analysis import cycles
from rollmark.plans.analysis.disclosure import (
    DISTRICT_KEY,
    GRADE_BITS,
    PATTERN_COLUMNS,
    get_schools_with_suppression,
    get_scored_results,
)
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.scope import Scope
from rollmark.schools import ALL_GRADES, DISTRICT, SCHOOL
from rollmark.sources.scratch import materialize

# Serialize the `cycles` module with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cycles)

TOTAL_BITS = {**GRADE_BITS, ALL_GRADES: cycles.OVERALL}
WITHHELD_TOTALS_TYPE = pa.struct(
    {"district_totals": pa.int32(), "schools": pa.list_(pa.int32())}
)


def _apply_per_table(
    function: Callable, return_type: pa.DataType, published_mask: Column
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def apply(patterns: pa.Array, totals: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, patterns.to_pylist(), totals.to_pylist())), return_type
        )

    return apply("patterns", published_mask)


def _build_pattern_tables(schools_df: DataFrame) -> DataFrame:
    """Collect sorted `patterns` per district and subject, each with its school count and lowest school code."""
    counts = schools_df.groupBy(*DISTRICT_KEY, *PATTERN_COLUMNS)
    counts = counts.agg(
        count("*").alias("n_schools"), F.min("school_code").alias("first_school")
    )
    patterns = sort_array(
        collect_list(struct(*PATTERN_COLUMNS, "n_schools", "first_school"))
    )
    return counts.groupBy(*DISTRICT_KEY).agg(patterns.alias("patterns"))


def _has_bit(mask_column: str, bit_column: str) -> Column:
    return col(mask_column).bitwiseAND(col(bit_column)) != 0


def _assert_no_exposed_cells(schools_df: DataFrame, tables_df: DataFrame) -> None:
    """Rebuild the patterns from the totals that remain published and raise if any cell can still be recovered."""
    remaining_df = _build_pattern_tables(
        schools_df.withColumn("has_total", col("has_total") & ~col("is_withheld"))
    )
    remaining_df = remaining_df.join(tables_df.drop("patterns"), list(DISTRICT_KEY))
    published_mask = col("published") - col("choice.district_totals")
    if exposed_row := remaining_df.where(
        _apply_per_table(cycles.is_exposed, pa.bool_(), published_mask)
    ).first():
        raise DataQualityError(
            f"A hidden {exposed_row.subject} cell of district {exposed_row.district_code} is still exposed"
        )


def select_totals_to_withhold(layers: Layers) -> DataFrame:
    """Return one row per published total that covers suppressed cells, with their count and whether to withhold it.

    Ties between minimal solutions are broken by preferring school totals to district totals, and lower codes to higher.
    """
    schools_df = materialize(get_schools_with_suppression(layers))
    totals_df = get_scored_results(
        Scope(DISTRICT, tuple(TOTAL_BITS)), layers
    ).withColumnRenamed("school_code", "district_code")
    totals_df = totals_df.groupBy(*DISTRICT_KEY).agg(
        bit_or(recode(col("grade"), TOTAL_BITS)).alias("published")
    )
    tables_df = (
        _build_pattern_tables(schools_df)
        .join(totals_df, list(DISTRICT_KEY), "left")
        .fillna(0, ["published"])
    )
    tables_df = materialize(
        tables_df.withColumn(
            "choice",
            _apply_per_table(
                cycles.fewest_totals, WITHHELD_TOTALS_TYPE, col("published")
            ),
        )
    )

    selected_patterns = F.filter(
        "patterns",
        lambda pattern: pattern["has_total"]
        & array_contains("choice.schools", pattern["hidden"]),
    )
    schools_df = join_lookup(
        schools_df,
        tables_df.select(
            *DISTRICT_KEY, selected_patterns["first_school"].alias("chosen")
        ),
        DISTRICT_KEY,
    )
    n_hidden = bit_count("hidden").cast("long")
    is_withheld = (n_hidden == 1) | array_contains("chosen", col("school_code"))
    schools_df = schools_df.withColumns(
        {"n_hidden": n_hidden, "is_withheld": is_withheld, "grade": lit(ALL_GRADES)}
    )
    _assert_no_exposed_cells(schools_df, tables_df)

    def add_suppressed_count(acc: Column, pattern: Column) -> Column:
        covered_mask = when(col("bit") == cycles.OVERALL, pattern["hidden"]).otherwise(
            col("bit")
        )
        return acc + pattern["n_schools"] * bit_count(
            pattern["hidden"].bitwiseAND(covered_mask)
        )

    districts_df = tables_df.select(
        "*",
        explode_rows({"grade": grade, "bit": bit} for grade, bit in TOTAL_BITS.items()),
    )
    districts_df = districts_df.where(_has_bit("published", "bit")).withColumns(
        {
            "n_hidden": aggregate(
                "patterns", lit(0).cast("long"), add_suppressed_count
            ),
            "is_withheld": _has_bit("choice.district_totals", "bit"),
        }
    )
    totals_by_agency = {
        SCHOOL: schools_df.where("has_total").withColumn(
            "entity_code", col("school_code")
        ),
        DISTRICT: districts_df.where(col("n_hidden") > 0).withColumn(
            "entity_code", col("district_code")
        ),
    }
    columns = ("entity_code", "subject", "grade", "n_hidden", "is_withheld")
    return union_with_label(
        {agency: df.select(*columns) for agency, df in totals_by_agency.items()},
        "agency_type",
    )
