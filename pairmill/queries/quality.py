"""Quality filtering of the answer log, and reports for tuning the filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmill.functions.text import null_to_empty
from pairmill.operators import quality, sketches, yields
from pairmill.plans.curation import with_settings
from pairmill.queries.inputs import answer_log
from pairmill.sources.tables import read_table

SWEEP_MINIMUMS = (10, 20, 40, 60, 80)
SWEEP_MAXIMUMS = (150, 300, 600, 1200)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's word counts and verdict: the first failed rule, or ``kept``."""
    verdicts_df = quality.with_verdict(answer_log(spark, folder))
    return verdicts_df.select(
        "pair_id", "output_words", "instruction_words", "verdict"
    ).distinct()


def quality_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs that pass the quality filter, with their texts, without deduplicating by output."""
    lineage_columns = (
        null_to_empty(column).alias(column)
        for column in ("source_seed", "teacher_model")
    )
    return (
        quality.filter_by_quality(answer_log(spark, folder))
        .select("pair_id", "instruction", "output", *lineage_columns)
        .distinct()
    )


def quality_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each rule independently to show which pairs would pass if it were relaxed."""
    return quality.compute_rule_flags(
        quality.with_quality_metrics(answer_log(spark, folder)), "pair_id"
    ).distinct()


def refusal_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each matching refusal pattern, the match position and whether it is inside a longer word."""
    return quality.find_refusal_matches(answer_log(spark, folder), "pair_id").distinct()


def quality_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs rejected by each rule and the pairs remaining after it."""
    return quality.compute_quality_funnel(
        quality.with_verdict(answer_log(spark, folder))
        .select("pair_id", "verdict")
        .distinct()
    )


def quality_funnel_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count each batch's rejections by reason, duplicates and retained pairs."""
    return yields.compute_batch_yield(answer_log(spark, folder))


def quality_by_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each pair against its experiment's rules and flag verdicts that differ under the default rules."""
    pairs_df = with_settings(
        answer_log(spark, folder),
        read_table(spark, folder, "experiments"),
        *quality.RULE_SETTINGS,
    )
    differs_from_default = (col("verdict") != quality.DEFAULT_RULES.verdict()).alias(
        "differs"
    )
    verdicts_df = quality.with_verdict(pairs_df, quality.QualityRules.from_columns())
    return verdicts_df.select(
        "pair_id", "experiment_id", "verdict", differs_from_default
    ).distinct()


def length_bound_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the retained pairs, distinct outputs and seeds over a grid of output length bounds."""
    return quality.sweep_length_bounds(
        answer_log(spark, folder), "pair_id", SWEEP_MINIMUMS, SWEEP_MAXIMUMS
    )


def teacher_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compare teacher models by the share of pairs retained after filtering and deduplication."""
    return yields.compute_teacher_yield(answer_log(spark, folder))


def stuck_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the seeds with no usable answer and their most frequent rejection reason."""
    return yields.find_zero_yield_seeds(
        answer_log(spark, folder), read_table(spark, folder, "stored_pairs")
    )


def output_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate output length percentiles per teacher, for setting the word count bounds."""
    return sketches.length_percentiles(answer_log(spark, folder))


def distinct_outputs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each experiment's row count after exact deduplication and its distinct seed count."""
    return sketches.estimate_distinct_counts(answer_log(spark, folder))


def frequent_outputs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent teacher outputs without counting every distinct text."""
    return sketches.find_frequent_outputs(read_table(spark, folder, "raw_pairs"))
