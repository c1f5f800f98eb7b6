"""Exact deduplication of the answer log, standalone and as part of curation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.functions.text import null_to_empty
from pairmill.operators.exact import drop_exact_duplicates
from pairmill.operators.yields import compare_dedup_scopes
from pairmill.plans.curation import curate_with_exact_dedup, export_chat, classify_pairs
from pairmill.queries.inputs import answer_log
from pairmill.session import new_scratch_path


def curate_pairs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Filter the answer log, drop exact duplicates across all batches, and write the result as chat JSONL."""
    return export_chat(
        curate_with_exact_dedup(answer_log(spark, folder)),
        out or new_scratch_path(spark, "curated-chat"),
    )


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first pair for each distinct output in the unfiltered log, with its occurrence count."""
    pairs_df = answer_log(spark, folder).select(
        "pair_id", "instruction", null_to_empty("output").alias("output")
    )
    return drop_exact_duplicates(pairs_df, "pair_id")


def dedup_exact_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Flag exact duplicates within each batch and link each one to its first occurrence."""
    classified_df = classify_pairs(
        answer_log(spark, folder), by=["batch_id"], rules=None
    )
    return classified_df.selectExpr(
        "pair_id", "batch_id", "duplicate_of is null as kept", "duplicate_of"
    )


def dedup_scope_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each experiment's duplicate counts under per-batch, per-experiment and global deduplication."""
    return compare_dedup_scopes(answer_log(spark, folder))
