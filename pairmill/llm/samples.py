"""Size-bounded sampling of labelled documents for model training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    explode,
    from_json,
    lit,
    octet_length,
    xxhash64,
)

from pairmill.errors import SettingsError
from pairmill.llm.documents import text_or_empty
from pairmill.llm.staging import staged


@dataclass(frozen=True)
class SampleLimit:
    """Limits a training sample to ``rows`` documents and ``text_bytes`` in total. Documents are never truncated."""

    rows: int
    text_bytes: int


def _sampling_hash() -> Column:
    """Return a deterministic per-document hash, uniformly distributed over the 64-bit integers."""
    return xxhash64("doc_id", text_or_empty()).alias("draw")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, balanced: bool = False
) -> DataFrame:
    """Randomly sample ``docs`` with a non-null label in ``labels (doc_id, label)``, returning ``draw, label, text``.

    The sample does not depend on partitioning. If ``balanced``, classes are sampled about equally, as far as their
    sizes allow. Duplicate rows count as one example, and a document with several labels gets the lowest.
    Only ids and sizes are shuffled; the sampled texts are then fetched with a bounded broadcast join.
    """
    labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sizes = docs.select(
        "doc_id", _sampling_hash(), octet_length(text_or_empty()).alias("size")
    ).distinct()
    candidates = staged(sizes.join(labels, "doc_id").drop("doc_id"), "candidates")
    class_counts = candidates.groupBy("label").count().limit(limit.rows + 1).collect()
    if len(class_counts) > limit.rows:
        raise SettingsError(
            f"A sample of {limit.rows} rows cannot hold every class of the labels; allow more rows."
        )

    # Estimate each candidate's rank in hash order: within its class if the sample is balanced, otherwise globally.
    population_size = lit(sum(count for _, count in class_counts))
    if balanced and class_counts:
        population_size = create_map(
            *(lit(value) for row in class_counts for value in row)
        )[col("label")]
    estimated_rank = (col("draw") / 2.0**64 + 0.5) * population_size
    top_candidates = candidates.withColumn("turn", estimated_rank).where(
        col("turn") < 2 * limit.rows
    )
    hashes, remaining_bytes = [], limit.text_bytes
    for doc_hash, size in (
        top_candidates.orderBy("turn", "draw")
        .limit(limit.rows)
        .select("draw", "size")
        .collect()
    ):
        if size <= remaining_bytes:
            hashes.append(doc_hash)
            remaining_bytes -= size
    hashes_df = docs.sparkSession.range(1).select(
        explode(from_json(lit(str(hashes)), "array<long>")).alias("draw")
    )
    sample_labels = top_candidates.join(broadcast(hashes_df), "draw").select(
        "draw", "label"
    )
    sample = docs.select(_sampling_hash(), text_or_empty().alias("text")).join(
        broadcast(sample_labels), "draw"
    )
    return sample.distinct().select("draw", "label", "text")
