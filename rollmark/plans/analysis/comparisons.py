"""Comparisons restricted to fully published results on both sides, so suppression does not bias them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rollmark.functions.labels import first_match
from rollmark.functions.numbers import round_for_comparison, round_half_up
from rollmark.functions.tiers import COMPLETE
from rollmark.operators.checks import ROW_COUNT_COLUMN
from rollmark.operators.joins import join_lookup
from rollmark.operators.neighbours import find_nearest_by_size
from rollmark.operators.ranking import quantile, build_frequency_table
from rollmark.plans.models.layers import Layers
from rollmark.plans.models.mart import is_complete
from rollmark.plans.models.scope import SUBGROUP_SCOPE
from rollmark.schools import CELL_KEY, MART_KEY
from rollmark.sources.scratch import materialize

DISTRICT_AND_SUBJECT = ("district_name", "subject")


def get_comparable_schools(mart_df: DataFrame) -> DataFrame:
    """Return the Complete mart rows that have a district, materialized because the comparisons read them twice."""
    complete_df = mart_df.filter(is_complete() & col("district_name").isNotNull())
    return materialize(
        complete_df.select(
            *MART_KEY, "district_name", "pct_proficient", "enrollment_in_universe"
        )
    )


def rank_within_district(mart_df: DataFrame) -> DataFrame:
    """Rank each district's Complete schools by descending rate and add its exact median. Ties share a rank."""
    schools_df = get_comparable_schools(mart_df)
    rate = col("pct_proficient")
    frequencies_df = materialize(
        build_frequency_table(schools_df, DISTRICT_AND_SUBJECT, rate)
    )
    districts_df = frequencies_df.groupBy(*DISTRICT_AND_SUBJECT).agg(
        F.sum("n").alias("n_ranked"), quantile(0.5).alias("district_median")
    )
    n_higher = col("n_group") - col("n_before") - col("n")
    tie_groups = frequencies_df.groupBy(
        *DISTRICT_AND_SUBJECT, round_for_comparison(col("value")).alias("level")
    )
    ranks_df = tie_groups.agg((F.min(n_higher) + 1).alias("district_rank"))

    ranked_df = join_lookup(
        schools_df.withColumn("level", round_for_comparison(rate)),
        ranks_df,
        [*DISTRICT_AND_SUBJECT, "level"],
    )
    return join_lookup(ranked_df, districts_df, DISTRICT_AND_SUBJECT).select(
        *MART_KEY, "district_name", rate, "district_rank", "n_ranked", "district_median"
    )


def find_size_peers(mart_df: DataFrame, n_peers: int = 3) -> DataFrame:
    """For each Complete school, find the Complete schools in the same district with the closest enrollment."""
    schools_df = get_comparable_schools(mart_df)
    peers_df = find_nearest_by_size(
        schools_df,
        DISTRICT_AND_SUBJECT,
        "enrollment_in_universe",
        "school_code",
        ["pct_proficient"],
        n_peers,
    )
    return peers_df.select(
        *MART_KEY,
        "peer_no",
        col("peer.school_code").alias("peer_code"),
        col("peer.gap").alias("size_gap"),
        "pct_proficient",
        col("peer.pct_proficient").alias("peer_pct_proficient"),
    )


def compute_yearly_change(
    prior_mart_df: DataFrame, current_mart_df: DataFrame
) -> DataFrame:
    """Compute year-over-year tier changes for all schools, and rate changes for those Complete in both years."""

    def select_year_columns(mart_df: DataFrame, prefix: str) -> DataFrame:
        flag = col("suppression_flag").alias(f"{prefix}_flag")
        rate = col("pct_proficient").alias(f"{prefix}_rate")
        return mart_df.filter(col("school_code").isNotNull()).select(
            *MART_KEY, flag, rate
        )

    prior_flag = col("prior_flag")
    current_flag = col("current_flag")
    status = first_match(
        [
            (prior_flag.isNull(), "new"),
            (current_flag.isNull(), "gone"),
            (prior_flag == current_flag, "same_tier"),
        ],
        "tier_changed",
    )
    rate_change = when(
        (prior_flag == COMPLETE) & (current_flag == COMPLETE),
        round_half_up(col("current_rate") - col("prior_rate"), 2),
    )
    joined_df = select_year_columns(prior_mart_df, "prior").join(
        select_year_columns(current_mart_df, "current"), list(MART_KEY), "full"
    )
    return joined_df.select(
        *MART_KEY,
        status.alias("status"),
        prior_flag,
        current_flag,
        "prior_rate",
        "current_rate",
        rate_change.alias("change_pp"),
    )


def compute_district_gaps(layers: Layers) -> DataFrame:
    """Compare each subgroup's rate with the all-students rate per district, using cells where both are published.

    Cells and subgroup results match many-to-many on the join key, so both sides are pre-aggregated and their sums
    multiplied.
    """
    rate = col("pct_proficient")
    reported_df = layers.folded_cells("district_name").dropna(
        subset=["district_name", "pct_proficient"]
    )
    cells_df = reported_df.groupBy(*CELL_KEY, "district_name").agg(
        F.sum(ROW_COUNT_COLUMN).alias("n_cells"),
        F.sum("enrollment").alias("weight"),
        F.sum(rate * col("enrollment")).alias("weighted_sum"),
    )
    scored_df = SUBGROUP_SCOPE.results(layers.stg_assessments).filter(rate.isNotNull())
    results_df = scored_df.groupBy(*CELL_KEY, "subgroup").agg(
        count("*").alias("n_results"), F.sum(rate).alias("rate_sum")
    )

    def sum_product(cell_column: str, result_column: str) -> Column:
        return F.sum(col(cell_column) * col(result_column))

    weight = sum_product("weight", "n_results")
    grouped = join_lookup(cells_df, results_df, CELL_KEY, "inner").groupBy(
        *DISTRICT_AND_SUBJECT, "subgroup"
    )
    return grouped.agg(
        sum_product("n_cells", "n_results").alias("n_pairs"),
        (sum_product("weight", "rate_sum") / weight).alias("subgroup_rate"),
        (sum_product("weighted_sum", "n_results") / weight).alias("all_rate"),
    ).withColumn("gap_pp", round_half_up(col("subgroup_rate") - col("all_rate"), 2))
