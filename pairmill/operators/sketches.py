"""Approximate statistics over an answer log, using mergeable sketches whose size does not grow with the log."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    nullif,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from pairmill.errors import SettingsError
from pairmill.functions.refusals import is_refusal
from pairmill.functions.text import canonical, has_words, null_to_empty, word_count
from pairmill.operators.barrier import with_pushdown_barrier
from pairmill.operators.quality import DEFAULT_RULES, QualityRules, filter_by_quality
from pairmill.session import checkpoint, checkpoint_with_metrics, get_task_count

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A theta sketch of 2**14 entries is exact up to that many values, and has a standard error of 0.8% beyond that.
_THETA_BITS = 14
# Caps the broadcast set of frequent output candidates at 20,000 hashes per partition bucket.
_MIN_SUPPORT = 0.0001


def _lane(df: DataFrame) -> Column:
    """Assign scan partitions to buckets so that their sketches are merged in parallel rather than in one task."""
    return (spark_partition_id() % math.isqrt(get_task_count(df.sparkSession))).alias(
        "lane"
    )


def length_percentiles(
    pairs: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate word count percentiles of each teacher's non-blank outputs, with relative rank error ``1 / accuracy``."""
    return (
        pairs.where(has_words("output"))
        .select(
            "pair_id",
            null_to_empty("teacher_model").alias("teacher_model"),
            word_count("output").alias("words"),
        )
        .distinct()
        .groupBy("teacher_model")
        .agg(
            count("*").alias("outputs"),
            percentile_approx(
                "words", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("words"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr("teacher_model", "outputs", "inline(arrays_zip(pct, words))")
        .select("teacher_model", "pct", "outputs", "words")
    )


def estimate_distinct_counts(
    pairs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct output and seed counts after quality filtering, per experiment and overall (``all``)."""
    distinct_exprs = {
        "different_outputs": canonical("output"),
        "seeds_covered": nullif("source_seed", lit("")),
    }
    union_aggs = [
        theta_union_agg(name, _THETA_BITS).alias(name) for name in distinct_exprs
    ]
    sketches = checkpoint(
        filter_by_quality(pairs, rules)
        .groupBy(col("experiment_id").cast("string").alias("dataset"), _lane(pairs))
        .agg(
            *(
                theta_sketch_agg(expr, _THETA_BITS).alias(name)
                for name, expr in distinct_exprs.items()
            )
        )
        .groupBy("dataset")
        .agg(*union_aggs)
    )
    merged = sketches.agg(*union_aggs)
    estimates = (theta_sketch_estimate(name).alias(name) for name in distinct_exprs)
    return sketches.unionByName(merged.withColumn("dataset", lit("all"))).select(
        "dataset", *estimates
    )


def find_frequent_outputs(pairs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the canonical outputs that exceed ``min_share`` of the non-blank rows, with their ``occurrences``.

    A frequent-items sketch over hashes selects a bounded set of candidates, and a second scan counts
    only those. The long tail of rare outputs is never shuffled, and the returned counts are exact.
    """
    if min_share < _MIN_SUPPORT:
        raise SettingsError(
            f"min_share is {min_share}; it must be at least {_MIN_SUPPORT}."
        )
    # The sketch error is at most 3.5 / num_counters of the row count, so a frequent hash is always a candidate.
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    keyed = with_pushdown_barrier(
        pairs.select("output").where(has_words("output")),
        output_key=canonical("output"),
    )
    keyed = keyed.withColumn("hash", xxhash64("output_key"))
    top_k = F.expr(f"approx_top_k(hash, {num_candidates}, {num_counters}) as top")
    bucket_stats = keyed.groupBy(_lane(pairs)).agg(count("*").alias("rows"), top_k)
    bucket_stats, metrics = checkpoint_with_metrics(
        bucket_stats, rows=zeroifnull(F.sum("rows"))
    )
    # A globally frequent hash must be frequent in at least one bucket.
    candidate_hashes = bucket_stats.selectExpr("explode(top.item) as hash")
    return (
        keyed.join(broadcast(candidate_hashes), "hash", "left_semi")
        .groupBy("output_key")
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") > metrics["rows"] * min_share)
        .select(
            "output_key", "occurrences", is_refusal("output_key").alias("is_refusal")
        )
    )
