"""Corpus table loading and document helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, crc32, desc, lit, row_number

from pairmill.sources.files import verbatim
from pairmill.sources.tables import table_path

FOLDS = 5


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
    ``benchmark`` (item_id, text) or ``embeddings`` (vec_id, embedding).
    """
    return spark.read.parquet(verbatim(table_path(corpus_dir, table_name)))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text. Null ids are dropped."""
    row_number_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(desc("text"))
    ranked = docs.where(col("doc_id").isNotNull()).withColumn(
        row_number_col, row_number().over(window)
    )
    return ranked.where(col(row_number_col) == 1).drop(row_number_col)
