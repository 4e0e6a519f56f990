"""Assess disclosure risk by finding suppressed cells that can be recovered by subtraction from published totals.

A cell is exposed once it is the only remaining unknown in its school's total or in its district's total for the
grade, and each exposure may lead to more. Suppressed values themselves are never computed here.

Schools in a district with the same suppressed grades and the same `has_total` flag have the same outcome. The
subtraction is therefore simulated on these suppression patterns. A district has at most 126 patterns per subject,
regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from rollmark.functions.codes import extract_district_code
from rollmark.functions.labels import recode, explode_rows
from rollmark.operators.joins import join_lookup
from rollmark.operators.reshape import union_all
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.scope import Scope
from rollmark.schools import ALL_GRADES, DISTRICT, GRADES, MART_KEY
from rollmark.sources.scratch import materialize

# A set of grades is encoded as a bitmask of these bits.
GRADE_BITS = {grade: 1 << index for index, grade in enumerate(GRADES)}

# Each district total exposes at most one cell. After the first step, a school total can only expose a cell in the
# step immediately after a district total does.
MAX_STEPS = 2 * len(GRADES) + 1

DISTRICT_KEY = ("district_code", "subject")
PATTERN_COLUMNS = ("hidden", "has_total")


def compute_cell_exposure(layers: Layers) -> DataFrame:
    """Return one row per suppressed cell, with the subtraction step that exposes it, if any."""
    schools_df = materialize(get_schools_with_suppression(layers))
    histories_df = join_lookup(
        schools_df,
        _compute_pattern_histories(schools_df, _get_district_totals(layers)),
        [*DISTRICT_KEY, *PATTERN_COLUMNS],
    )
    cells_df = histories_df.select(
        "*",
        explode_rows({"grade": grade, "bit": bit} for grade, bit in GRADE_BITS.items()),
    )

    def contains_grade(grade_mask: Column) -> Column:
        return grade_mask.bitwiseAND(col("bit")) != 0

    is_exposed = ~contains_grade(element_at("history", -1))
    exposure_step = when(is_exposed, size(F.filter("history", contains_grade)))
    suppressed_df = cells_df.filter(contains_grade(col("hidden")))
    return suppressed_df.select(
        *MART_KEY,
        "grade",
        is_exposed.alias("is_exposed"),
        exposure_step.alias("exposed_round")
    )


def _grade_bit() -> Column:
    return recode(col("grade"), GRADE_BITS)


def get_scored_results(scope: Scope, layers: Layers) -> DataFrame:
    return scope.results(layers.stg_assessments).filter(
        col("pct_proficient").isNotNull()
    )


def _clear_bits(mask: Column, bits: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(bits))


def get_schools_with_suppression(layers: Layers) -> DataFrame:
    """Return the `hidden` grade bitmask and `has_total` flag for each school and subject with suppressed grades."""
    served_df = layers.universe.select(*MART_KEY, _grade_bit().alias("served"))
    published_df = get_scored_results(
        Scope(grades=(*GRADES, ALL_GRADES)), layers
    ).select(*MART_KEY, "grade")
    grouped = (
        union_all([served_df, published_df])
        .filter(col("school_code").isNotNull())
        .groupBy(*MART_KEY)
    )
    patterns_df = grouped.agg(
        _clear_bits(bit_or("served"), coalesce(bit_or(_grade_bit()), lit(0))).alias(
            "hidden"
        ),
        (count_if(col("grade") == ALL_GRADES) > 0).alias("has_total"),
    )
    return patterns_df.filter(col("hidden") != 0).withColumn(
        "district_code", extract_district_code("school_code")
    )


def _get_district_totals(layers: Layers) -> DataFrame:
    """Return `totalled`, the bitmask of grades with a published total, for each district and subject."""
    totals_df = get_scored_results(
        Scope(agency_type=DISTRICT), layers
    ).withColumnRenamed("school_code", "district_code")
    return totals_df.groupBy(*DISTRICT_KEY).agg(bit_or(_grade_bit()).alias("totalled"))


def _compute_pattern_histories(
    schools_df: DataFrame, district_totals_df: DataFrame
) -> DataFrame:
    """Simulate the subtraction for each district, subject and pattern.

    `history` holds the bitmask of grades that are still unknown, initially and after each step.
    """
    patterns_df = schools_df.groupBy(*DISTRICT_KEY, *PATTERN_COLUMNS).agg(
        (count("*") > 1).alias("is_shared")
    )
    districts_df = patterns_df.groupBy(*DISTRICT_KEY).agg(
        collect_list(struct(*PATTERN_COLUMNS, "is_shared")).alias("patterns")
    )
    districts_df = districts_df.join(
        district_totals_df, list(DISTRICT_KEY), "left"
    ).fillna(0, ["totalled"])

    def append_next_state(states: Column, _: Column) -> Column:
        last_state = element_at(states, -1)
        has_converged = last_state == try_element_at(states, lit(-2))
        return when(has_converged, states).otherwise(
            array_append(states, _apply_subtraction_step(last_state))
        )

    def with_history(pattern: Column, index: Column) -> Column:
        return pattern.withField(
            "history", transform("states", lambda state: state[index])
        )

    initial_states = array("patterns.hidden").cast("array<array<int>>")
    simulated_df = districts_df.withColumn(
        "states",
        aggregate(sequence(lit(1), lit(MAX_STEPS)), initial_states, append_next_state),
    )
    return simulated_df.select(
        *DISTRICT_KEY, inline(transform("patterns", with_history))
    )


def _apply_subtraction_step(state: Column) -> Column:
    """Apply one subtraction step to a district, returning each pattern's bitmask of grades that remain unknown."""

    def accumulate_occurrences(acc: Column, index: Column) -> Column:
        unknown_mask = state[index]
        seen_mask = acc["once"]
        repeated_mask = when(
            col("patterns")[index]["is_shared"], unknown_mask
        ).otherwise(unknown_mask.bitwiseAND(seen_mask))
        return struct(
            seen_mask.bitwiseOR(unknown_mask).alias("once"),
            acc["twice"].bitwiseOR(repeated_mask).alias("twice"),
        )

    def build_next_state(acc: Column) -> Column:
        def clear_exposed_grades(pattern: Column, unknown_mask: Column) -> Column:
            is_exposed_by_school = pattern["has_total"] & (bit_count(unknown_mask) == 1)
            district_exposed_mask = _clear_bits(col("totalled"), acc["twice"])
            return when(is_exposed_by_school, 0).otherwise(
                _clear_bits(unknown_mask, district_exposed_mask)
            )

        return zip_with("patterns", state, clear_exposed_grades)

    initial_acc = struct(lit(0).alias("once"), lit(0).alias("twice"))
    return aggregate(
        sequence(lit(0), size(state) - 1),
        initial_acc,
        accumulate_occurrences,
        build_next_state,
    )
