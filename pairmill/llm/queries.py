"""Predefined jobs that run each corpus operator on the full ``documents`` or ``embeddings`` table in a folder."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
)

from pairmill.llm.arrays import Ragged
from pairmill.llm.clustering import cluster_embeddings
from pairmill.llm.decontamination import with_contamination
from pairmill.llm.documents import held_out, read_corpus_table, text_or_empty
from pairmill.llm.jaccard import near_duplicate_groups
from pairmill.llm.language import fit_language_model
from pairmill.llm.license_catalog import built_in_catalog
from pairmill.llm.licenses import scan_licenses
from pairmill.llm.packing import split_into_pieces, pack_pieces
from pairmill.llm.quality_classifier import QUALITY_THRESHOLD, fit_quality_model
from pairmill.llm.quality_rules import apply_rules, learn_rules
from pairmill.llm.quantized import array_literal, quantize_embeddings
from pairmill.llm.repeats import repeat_intervals, with_repeated_spans
from pairmill.llm.sharding import assign_shards, write_shards
from pairmill.llm.spans import bytes_outside, total_length
from pairmill.llm.text_statistics import COUNTS
from pairmill.llm.token_files import (
    read_token_files,
    with_start_offsets,
    write_token_files,
)
from pairmill.llm.tokens import tokenizer_file
from pairmill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, with_toxicity
from pairmill.llm.whitening import fit_whitening
from pairmill.session import estimate_size_bytes, new_scratch_path
from pairmill.sources.tables import EMBEDDING_DIMENSIONS

TOKEN_FILE_END_ID = 2
WHITENED_COMPONENTS = 4
_SMALLEST_SPLIT = 4 << 20


def _repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimate_size_bytes(df) < num_cores * _SMALLEST_SPLIT
        else df
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning only if it is too small to give every core an input split."""
    return _repartition_if_small(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality labels of the training split as ``doc_id, label``."""
    return (
        read_corpus_table(spark, folder, "labels")
        .where(~held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def fitness_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`quality_labels`, but label toxic documents 0 regardless of their quality."""
    labels = read_corpus_table(spark, folder, "labels").where(~held_out())
    return labels.selectExpr("doc_id", "if(toxic = 1, 0, quality) AS label")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect whole-document license matches and line-level license notices in each document."""
    return scan_licenses(read_documents(spark, folder), built_in_catalog(spark))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    docs = read_documents(spark, folder)
    score = fit_quality_model(docs, quality_labels(spark, folder)).score(
        spark, col("text")
    )
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def balanced_shards(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to ``out_dir`` as 24 size-balanced shards and return a manifest of the written records."""
    sharded = write_shards(
        assign_shards(read_documents(spark, folder)),
        out_dir or new_scratch_path(spark, "shards"),
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(read_documents(spark, folder), tokenizer_file())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _checksums(ids: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(row.astype("<u4")) for row in Ragged.from_list(ids)], pa.int64()
    )


def token_file_index(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tokenized corpus to ``out_dir`` and build an index of document offsets from the written files."""
    out_dir = out_dir or new_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, folder), out_dir, tokenizer_file(), TOKEN_FILE_END_ID
    )
    index = (
        read_token_files(spark, out_dir)
        .withColumn("ids_crc32", arrow_udf(_checksums, "long")("ids"))
        .drop("ids")
    )
    return with_start_offsets(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base checks and the learned rules."""
    docs = read_documents(spark, folder)
    results = apply_rules(docs, learn_rules(docs, quality_labels(spark, folder)))
    return results.select("doc_id", *COUNTS, "base_failed", "kept", "rejected_by")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_documents(spark, folder)
    prediction = fit_language_model(docs.where(~held_out())).predict(spark, col("text"))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("best")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's lowest ``doc_id``."""
    return near_duplicate_groups(read_documents(spark, folder))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated byte count and a hash of the bytes left after removing the repeats."""
    docs = with_repeated_spans(
        read_documents(spark, folder).select("doc_id", "text"), "spans"
    )
    kept_chunks = transform(
        bytes_outside(text_or_empty(), col("spans")), lambda chunk: chunk.cast("string")
    )
    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(array_join(kept_chunks, "").cast("binary"), 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return every maximal repeat of at least 200 bytes with all of its occurrences.

    Each row is a suffix (``doc_id``, ``start``) keyed by ``rank``. A group's columns are set on the row of its first
    occurrence, and it covers ``n_occurrences`` consecutive ranks from there. They are null where no group starts.
    """
    intervals = repeat_intervals(read_documents(spark, folder))
    return intervals.suffixes.join(
        intervals.groups.withColumnRenamed("first_rank", "rank"), "rank", "left"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and hash of the matched items."""
    docs = with_contamination(
        read_documents(spark, folder),
        read_corpus_table(spark, folder, "benchmark"),
        "found",
    )
    return docs.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        size("found.items").cast("long").alias("n_items"),
        sha2(array_join("found.items", ","), 256).alias("items_sha256"),
        "found.contaminated",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's whitened coordinates on the top principal components, with fit diagnostics."""
    points = quantize_embeddings(read_corpus_table(spark, folder, "embeddings"))
    whitening = fit_whitening(points, WHITENED_COMPONENTS)
    coordinates = whitening.transform(points).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(array_literal(whitening.explained, "array<double>"), "pos").alias(
            "explained"
        ),
        lit(whitening.identity_error()).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, with the number and total byte length of its toxic passages."""
    docs = read_documents(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    model = fit_toxicity_model(
        docs, labels.where(~held_out()).selectExpr("doc_id", "toxic AS label")
    )
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("toxicity.passages").cast("long").alias("n_passages"),
        total_length(col("toxicity.passages")).alias("passage_bytes"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and centroid distance, with inertia metrics and a hash of the centroid."""
    embeddings = _repartition_if_small(
        read_corpus_table(spark, folder, "embeddings"), "vec_id"
    )
    assignments = cluster_embeddings(embeddings, EMBEDDING_DIMENSIONS).described()
    centroid_hash = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    return assignments.withColumn("centroid_sha256", centroid_hash).drop("centroid")
