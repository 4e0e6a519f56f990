"""School proficiency rate statistics. Rates outside 0 to 100 are used as published; data quality checks flag them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, floor, posexplode, when

from rollmark.functions.aggregates import sum_or_zero, weighted_mean
from rollmark.functions.labels import first_match
from rollmark.functions.numbers import round_for_comparison, round_half_up
from rollmark.functions.tiers import COMPLETE, PARTIAL
from rollmark.operators.ranking import get_top_k_rows, quantile, build_frequency_table
from rollmark.operators.reshape import union_with_label
from rollmark.operators.summaries import compute_cohort_delta, summarize_distribution
from rollmark.plans.models.mart import NAME_COLUMNS, is_complete
from rollmark.schools import ELA

QUANTILE_LEVELS = {"p10": 0.10, "p25": 0.25, "median": 0.50, "p75": 0.75, "p90": 0.90}
HISTOGRAM_BINS = 20


def statewide_rate(mart: DataFrame) -> DataFrame:
    """Compute enrollment-weighted percent proficient per subject from published results, without imputation."""
    rate = weighted_mean(col("pct_proficient"), col("enrollment_with_data"))
    by_subject = mart.filter(col("pct_proficient").isNotNull()).groupBy("subject")
    return by_subject.agg(round_half_up(rate, 2).alias("state_pct_prof")).orderBy(
        "subject"
    )


def complete_only_bias(mart: DataFrame) -> DataFrame:
    """Compare the statewide rate for all schools and for Complete schools. A small delta means the rate is reliable."""
    means_df = compute_cohort_delta(
        mart, ["subject"], "pct_proficient", "enrollment_with_data", is_complete()
    )
    return means_df.select(
        "subject",
        round_half_up(col("overall"), 2).alias("state_avg_all_schools"),
        round_half_up(col("cohort"), 2).alias("state_avg_complete_only"),
        round_half_up(col("delta"), 2).alias("delta_pp"),
    ).orderBy("subject")


def spread(mart: DataFrame) -> DataFrame:
    """Compute exact, unweighted percentiles of all school rates per subject."""
    summary_df = summarize_distribution(
        mart, ["subject"], "pct_proficient", QUANTILE_LEVELS, places=1
    )
    renames = {"n": "n_schools", "min": "min_pp", "max": "max_pp", "mean": "mean_pp"}
    return summary_df.withColumnsRenamed(renames).orderBy("subject")


def complete_against_partial(mart: DataFrame) -> DataFrame:
    """Compare the median and mean rates of Complete and Partial schools to check for a systematic difference."""
    group_cols = ["subject", "suppression_flag"]
    schools_df = mart.filter(col("suppression_flag").isin(COMPLETE, PARTIAL))
    summary_df = summarize_distribution(
        schools_df, group_cols, "pct_proficient", {"median_pp": 0.5}, places=1
    )
    return summary_df.select(
        *group_cols, "n", "median_pp", col("mean").alias("mean_pp")
    ).orderBy(*group_cols)


def examples(
    mart: DataFrame, subject: str = ELA, larger_than: int = 100, picks: int = 3
) -> DataFrame:
    """Select the top, closest-to-median and bottom Complete schools with enrollment above `larger_than`.

    The median is computed over all schools with a rate. Ties are broken by ascending school code.
    """
    rate = col("pct_proficient")
    schools_df = mart.filter(col("subject") == subject)
    median = (
        build_frequency_table(schools_df, ["subject"], rate).agg(quantile(0.5)).scalar()
    )
    eligible_df = schools_df.filter(
        is_complete() & (col("enrollment_in_universe") > larger_than)
    )

    def select_lowest_scoring(score: Column) -> DataFrame:
        scored_df = eligible_df.withColumn("score", round_for_comparison(score))
        return get_top_k_rows(
            scored_df, [col("score"), col("school_code")], picks, "pick_no"
        )

    examples_df = union_with_label(
        {
            "TOP": select_lowest_scoring(-rate),
            "MEDIAN": select_lowest_scoring(F.abs(rate - median)),
            "BOTTOM": select_lowest_scoring(rate),
        },
        "position",
    )
    return examples_df.select(
        "position",
        "pick_no",
        "school_code",
        *NAME_COLUMNS,
        round_half_up(rate, 1).alias("pct_prof"),
        col("enrollment_in_universe").alias("enrollment"),
    ).orderBy(desc("position"), "pick_no")


def build_histogram(mart: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count schools in equal-width bins from 0 to 100, including empty bins, and flag the bin containing the median.

    Rates below 0 go to underflow bin -1, and rates above 100 go to overflow bin `num_bins`.
    """

    def assign_bin(rate: Column) -> Column:
        edge_cases = [
            (rate < 0, -1),
            (rate > 100, num_bins),
            (rate == 100, num_bins - 1),
        ]
        return first_match(edge_cases, floor(rate / (100 / num_bins))).cast("int")

    frequency_df = build_frequency_table(
        mart, ["subject"], round_for_comparison(col("pct_proficient"))
    )
    binned_df = frequency_df.withColumn("bin", assign_bin(col("value")))
    histograms_df = binned_df.groupBy("subject").agg(
        array(
            *(
                sum_or_zero(when(col("bin") == bin_index, col("n")))
                for bin_index in range(-1, num_bins + 1)
            )
        ).alias("counts"),
        round_for_comparison(quantile(0.5)).alias("median"),
    )
    exploded_df = histograms_df.select(
        "subject", "median", posexplode("counts").alias("index", "n_schools")
    )
    bin_no = col("index") - 1
    return exploded_df.select(
        "subject",
        bin_no.alias("bin_no"),
        "n_schools",
        (bin_no == assign_bin(col("median"))).alias("holds_median"),
    )
