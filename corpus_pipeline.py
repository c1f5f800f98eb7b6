"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.

Null text is treated as empty throughout, and empty input produces empty output. The two deduplication stages
collapse rows with the same ``doc_id``; rows with a null ``doc_id`` cannot be compared and pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pairmill.llm.decontamination import decontaminate
from pairmill.llm.documents import read_corpus_table
from pairmill.llm.jaccard import drop_near_duplicates
from pairmill.llm.packing import split_into_pieces, pack_pieces
from pairmill.llm.quality_classifier import fit_quality_model, filter_by_quality
from pairmill.llm.queries import fitness_labels, read_documents
from pairmill.llm.repeats import remove_repeats
from pairmill.llm.staging import staged
from pairmill.llm.tokens import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained to reject those labelled as low quality or toxic."""
    return filter_by_quality(
        docs, fit_quality_model(docs, fitness_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left blank."""
    return remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping passages from the rest."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs, checksum and position in a training sequence."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_file()).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
