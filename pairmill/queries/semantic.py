"""Embedding, similarity search and semantic deduplication of the answer log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from pairmill.functions.text import fingerprint, has_words, null_to_empty
from pairmill.operators.dedup import DedupConfig, mark_near_duplicates
from pairmill.operators.embedding import WORD_HASH_EMBEDDER, Embedder, ColumnEmbedder
from pairmill.plans.admission import AdmissionLedger
from pairmill.plans.curation import (
    classify_pairs_by_experiment,
    curate,
    curate_with_exact_dedup,
    classify_pairs,
)
from pairmill.queries.inputs import answer_log, load_output_embeddings
from pairmill.session import checkpoint, checkpoint_with_count, new_scratch_path
from pairmill.settings import DEFAULTS
from pairmill.similarity.boxes import BoxRouting
from pairmill.similarity.grid import DEFAULT_SEARCH_CONFIG, SearchConfig
from pairmill.similarity.points import to_points
from pairmill.similarity.routing import APPROXIMATE_ROUTING, PivotRouting
from pairmill.similarity.search import search_effort, similar_links
from pairmill.similarity.selection import sweep_thresholds
from pairmill.sources.commits import publish
from pairmill.sources.store import PAIR_COLUMNS
from pairmill.sources.tables import EMBEDDING_DIMENSIONS, read_table

SWEEP_PERCENTS = (85, 88, 92, 95, 98)
ROUTINGS = {
    "pivots": PivotRouting(),
    "boxes": BoxRouting(),
    "hashing": APPROXIMATE_ROUTING,
}
NEW_LOAD_START = "2025-03-22 00:00:00"


def _get_distinct_output_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest ``pair_id`` for each distinct output."""
    grouped = read_table(spark, folder, "raw_pairs").groupBy(fingerprint("output"))
    return grouped.agg(F.min("pair_id").alias("pair_id")).select("pair_id")


def similar_pairs(
    spark: SparkSession, folder: str, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Find all pairs of distinct outputs whose embeddings exceed the default cosine similarity threshold."""
    embedded = load_output_embeddings(spark, folder).attach(
        _get_distinct_output_ids(spark, folder)
    )
    return similar_links(
        to_points(
            embedded, "pair_id", EMBEDDING_DIMENSIONS, DEFAULTS.semantic_threshold
        ),
        search,
    )


def similar_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar outputs by hashing, in near-linear time. May miss a few pairs but has no false positives."""
    return similar_pairs(spark, folder, SearchConfig(APPROXIMATE_ROUTING))


def similarity_search_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the shuffle and comparison cost of each routing strategy without running the similarity search."""
    embedded = load_output_embeddings(spark, folder).attach(
        _get_distinct_output_ids(spark, folder)
    )
    points = checkpoint(
        to_points(
            embedded, "pair_id", EMBEDDING_DIMENSIONS, DEFAULTS.semantic_threshold
        )
    )
    estimates = (
        search_effort(points, SearchConfig(routing)).selectExpr(
            f"'{name}' as routing", f"{routing.complete} as complete", "*"
        )
        for name, routing in ROUTINGS.items()
    )
    return reduce(DataFrame.union, estimates)


def dedup_semantic(
    spark: SparkSession, folder: str, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Remove exact duplicates, then greedily mark near duplicates of already kept outputs in ``pair_id`` order."""
    output_ids = checkpoint(_get_distinct_output_ids(spark, folder))
    return mark_near_duplicates(
        output_ids, "pair_id", load_output_embeddings(spark, folder), search=search
    )


def dedup_semantic_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate semantically by hashing. May miss a few near duplicates, but each dropped output has a kept match."""
    return dedup_semantic(spark, folder, SearchConfig(APPROXIMATE_ROUTING))


def dedup_semantic_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run exact and then semantic deduplication within each batch of the unfiltered log."""
    dedup_config = DedupConfig(
        "semantic", embedder=load_output_embeddings(spark, folder)
    )
    return classify_pairs(
        answer_log(spark, folder), by=["batch_id"], rules=None, dedup=dedup_config
    )


def dedup_semantic_incremental(
    spark: SparkSession, folder: str, new_load_start: str = NEW_LOAD_START
) -> DataFrame:
    """Deduplicate and save the pairs generated before ``new_load_start``, then deduplicate the rest against them."""
    pairs = read_table(spark, folder, "raw_pairs")
    vectors = read_table(spark, folder, "output_vectors")
    is_old = col("generated_at") < lit(new_load_start).cast("timestamp_ntz")
    ledger = AdmissionLedger(
        spark, new_scratch_path(spark, "admissions"), EMBEDDING_DIMENSIONS
    )
    ledger.admit_pairs(pairs.where(is_old), vectors, "old")
    return ledger.admit_pairs(pairs.where(~is_old), vectors, "new").drop("usable")


def semantic_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count similar pairs, kept outputs and removed outputs at each threshold in ``SWEEP_PERCENTS``."""
    thresholds = [percent / 100 for percent in SWEEP_PERCENTS]
    output_ids, output_count = checkpoint_with_count(
        _get_distinct_output_ids(spark, folder)
    )
    embedded = load_output_embeddings(spark, folder).attach(output_ids)
    sweep_results = sweep_thresholds(
        to_points(embedded, "pair_id", EMBEDDING_DIMENSIONS, min(thresholds)),
        thresholds,
    )
    return sweep_results.select(
        get(lit(list(SWEEP_PERCENTS)), "cutoff_no").alias("threshold_pct"),
        "links",
        (output_count - col("removed")).alias("kept"),
        "removed",
    )


def curate_pairs_semantic(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Filter and deduplicate (exact, then semantic) across batches, write kept pairs and return each pair's status."""
    curation = curate(
        answer_log(spark, folder),
        dedup=DedupConfig("semantic", embedder=load_output_embeddings(spark, folder)),
    )
    curated = curation.kept().select(
        "pair_id", *(null_to_empty(column).alias(column) for column in PAIR_COLUMNS)
    )
    publish(curated, out or new_scratch_path(spark, "curated-pairs"))
    return curation.fates


def curate_by_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Curate each batch with its experiment's settings and return each pair's status."""
    experiments = read_table(spark, folder, "experiments")
    statuses = classify_pairs_by_experiment(
        answer_log(spark, folder), experiments, load_output_embeddings(spark, folder)
    )
    return statuses.select("pair_id", "experiment_id", "fate")


def embed_outputs(
    spark: SparkSession, folder: str, embedder: Embedder = WORD_HASH_EMBEDDER
) -> DataFrame:
    """Embed each output with at least one word as a unit vector. Pass a ``ModelEmbedder`` to use a custom model."""
    outputs = (
        answer_log(spark, folder)
        .select("pair_id", "output")
        .where(has_words("output"))
        .distinct()
    )
    return embedder.attach(outputs).drop("output")


def dedup_semantic_from_text(
    spark: SparkSession,
    folder: str,
    embedder: Embedder = WORD_HASH_EMBEDDER,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Deduplicate semantically from raw text, embedding only outputs that pass filtering and exact deduplication."""
    curated = curate_with_exact_dedup(answer_log(spark, folder)).select(
        "pair_id", "output"
    )
    embedded = checkpoint(embedder.attach(curated).drop("output"))
    return mark_near_duplicates(
        embedded, "pair_id", ColumnEmbedder(embedder.dimensions), search=search
    )
