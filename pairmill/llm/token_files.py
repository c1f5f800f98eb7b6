"""Read and write token ids as ORC files sorted by ascending ``doc_id``.

Ids and lengths are integer columns, which ORC run-length encodes. Stripes are small enough to split a file
across tasks. Lookups prune files and stripes using ``doc_id`` min/max statistics, and row groups using the
row index and a Bloom filter on that column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from pairmill.llm.staging import step_settings
from pairmill.llm.tokens import Encoder, encodable_text
from pairmill.operators.numbering import with_row_number
from pairmill.sources.files import verbatim

_TOKEN_SCHEMA = "doc_id long, n_tokens long, ids array<int>"
# Number of low bits of ``place`` that hold the row index within a file. The high bits hold the file index.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_error_rate: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        """Return the ORC writer options."""
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error_rate,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to the new directory ``path``.

    File name order matches row order. Each row is one document: null ``doc_id`` values sort first, and ties are
    broken by text. A null or empty text yields only the end id, and long texts are not truncated.
    Other columns are not written. Empty input produces files with no rows.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in (
            chunk for batch in batches for chunk in encoder.encode(batch)
        ):
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_list(),
                }
            )

    # Sort before tokenizing, because the texts are smaller than their token ids.
    texts_df = docs.select(col("doc_id").cast("long"), encodable_text())
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    tokens_df = sorted_df.mapInArrow(encode, _TOKEN_SCHEMA).withColumn(
        "place", monotonically_increasing_id()
    )
    with step_settings(docs.sparkSession):
        tokens_df.write.options(**layout.options()).orc(path)


def _read_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKEN_SCHEMA}, place long").orc(verbatim(path))


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id, n_tokens, ids, place``, optionally filtering on ``doc_ids`` with predicate pushdown."""
    tokens_df = _read_orc(spark, path)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.where(col("doc_id").isin(list(doc_ids)))
    )


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Replace ``place`` from :func:`read_token_files` with ``start``, the total token count of all preceding rows."""
    file_index = shiftright("place", _ROW_BITS)
    cumulative_df = with_row_number(
        tokens_df, "start", blocks=[file_index], order=["place"], weight=col("n_tokens")
    )
    return cumulative_df.withColumn("start", col("start") - col("n_tokens")).drop(
        "place"
    )
