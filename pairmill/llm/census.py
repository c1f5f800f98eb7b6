"""Compute the corpus-wide frequency of each document's fingerprints.

A corpus has about as many fingerprints as words, far too many to shuffle as rows. Documents are therefore
hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its fingerprint counts and sends them
as packed requests to the buckets that own them. A bucket sums the partial counts and returns the totals to each
block in request order. A fingerprint is shuffled only once per block, regardless of its frequency.

Every block writes to every bucket, so at terabyte scale the messages would shrink to single fingerprints. They are
then routed through relays, which limits the fan-out of a block or relay to about the square root of the bucket count.

Block, relay and bucket assignments depend only on the data, so a retried task produces identical messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, pmod, xxhash64

from pairmill.llm.arrays import Ragged, changes, run_offsets, stable_argsort
from pairmill.llm.documents import deduplicate_by_id, text_or_empty

BLOCK_BYTES = 4 << 20
# Above this many buckets, the per-row message overhead costs more than shuffling the payload twice.
MOST_DIRECT_BUCKETS = 1 << 15
# Per-row overhead on top of the text, so that a block of empty texts is also bounded in size.
_ROW_BYTES = 32
_MOST = np.iinfo(np.uint32).max
_QUESTIONS = "bucket int, block int, cells binary, counts binary"
_ANSWERS = "bucket int, block int, totals binary"

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DocumentBlock:
    """A block of complete documents, sorted by ascending id."""

    ids: np.ndarray
    texts: Ragged

    @classmethod
    def of(cls, rows: pa.Table) -> DocumentBlock:
        """Build a block from ``rows``, sorting them so the result is independent of shuffle order."""
        rows = rows.sort_by("doc_id")
        return cls(rows["doc_id"].to_numpy(), Ragged.from_binary(rows["text"]))


def _cells(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Encode each fingerprint as a cell: its bucket in the high 32 bits and its count key in the low 32 bits."""
    return ((fingerprints >> 32) * np.uint64(buckets) >> 32 << 32) | (
        fingerprints & _MOST
    )


def _pack_count_messages(
    block: int, cells: np.ndarray, counts: np.ndarray, buckets_per_group: int = 1
) -> pa.Table:
    """Pack sorted cells and their counts into one message per ``buckets_per_group`` buckets."""
    buckets = (cells >> 32).astype(np.int32) // buckets_per_group
    offsets = run_offsets(changes(buckets))
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block, np.int32),
            "cells": Ragged(
                cells if buckets_per_group > 1 else cells.astype(np.uint32), offsets
            ).to_binary(),
            "counts": Ragged(counts.astype(np.uint32), offsets).to_binary(),
        }
    )


def _build_count_requests(
    block: int, cells: np.ndarray, buckets_per_group: int
) -> pa.Table:
    cells = np.sort(cells)
    offsets = run_offsets(changes(cells))
    return _pack_count_messages(
        block, cells[offsets[:-1]], np.diff(offsets), buckets_per_group
    )


class _MergedCounts:
    """Counts merged across requests: ``different`` holds the sorted distinct cells and ``sums`` their counts."""

    def __init__(self, requests: pa.Table, cell_dtype: type):
        self._senders = requests.select(["bucket", "block"])
        self._cells = Ragged.from_binary(requests["cells"], cell_dtype)
        order = stable_argsort(self._cells.values)
        self._runs = Ragged(order, run_offsets(changes(self._cells.values[order])))
        self.sums = self._runs.sums(
            Ragged.from_binary(requests["counts"], np.uint32).values[order]
        ).clip(max=_MOST)

    @property
    def different(self) -> np.ndarray:
        return self._cells.values[self._runs.values[self._runs.offsets[:-1]]]

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request from the totals of the distinct cells, preserving each request's order."""
        ordered_totals = np.empty(len(self._cells.values), np.uint32)
        ordered_totals[self._runs.values] = self._runs.spread(totals.astype(np.uint32))
        return self._senders.append_column(
            "totals", Ragged(ordered_totals, self._cells.offsets).to_binary()
        )


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    return Ragged.from_binary(responses.sort_by("bucket")["totals"], np.uint32).values


def _resolve_count_requests(requests: DataFrame) -> DataFrame:
    def aggregate_bucket(messages: pa.Table) -> pa.Table:
        merged = _MergedCounts(messages, np.uint32)
        return merged.replies(merged.sums)

    return requests.groupBy("bucket").applyInArrow(aggregate_bucket, _ANSWERS)


def _resolve_via_relays(requests: DataFrame, num_groups: int) -> DataFrame:
    """Resolve count requests that each target one of ``num_groups`` bucket groups.

    A relay merges one group's requests from ``num_groups`` blocks, which amounts to one block's worth of cells.
    It queries the buckets just as a block would, then routes the totals back to the blocks.
    """

    def forward_requests(key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        merged = _MergedCounts(messages, np.uint64)
        return _pack_count_messages(key[0].as_py(), merged.different, merged.sums)

    def route_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedCounts(messages, np.uint64).replies(_unpack_totals(responses))

    by_relay = requests.withColumn(
        "relay", expr(f"block - block % {num_groups:d} + bucket")
    ).groupBy("relay")
    responses = _resolve_count_requests(
        by_relay.applyInArrow(forward_requests, _QUESTIONS)
    )
    return by_relay.cogroup(responses.groupBy("block")).applyInArrow(
        route_responses, _ANSWERS
    )


def with_corpus_counts(
    docs: DataFrame,
    fingerprint_fn: Callable[[DocumentBlock], np.ndarray],
    process_block: Callable[[DocumentBlock, CountLookup], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``process_block(block, lookup_counts)`` to every block of ``docs`` and return the resulting rows.

    ``lookup_counts`` must be called with exactly ``fingerprint_fn(block)``, an array of well-mixed 64-bit hashes,
    and returns the frequency of each across all blocks. Equal fingerprints always get the same count and are never
    undercounted. About one in 2,000 is overcounted, because only some of the hash bits are compared.

    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    doc_stats = texts.groupBy("doc_id").agg(
        F.max(octet_length("text")).alias("size"), count("*").alias("rows")
    )
    total_bytes, has_duplicates = doc_stats.selectExpr(
        f"zeroifnull(sum(size + {_ROW_BYTES}L))", "any(rows > 1)"
    ).first()
    if has_duplicates:
        texts = deduplicate_by_id(texts)
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets = math.ceil(num_blocks / 2)
    buckets_per_group = (
        1 if num_buckets <= MOST_DIRECT_BUCKETS else math.isqrt(num_buckets) + 1
    )

    def build_requests(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return _build_count_requests(
            key[0].as_py(),
            _cells(fingerprint_fn(DocumentBlock.of(rows)), num_buckets),
            buckets_per_group,
        )

    def process_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_counts(fingerprints: np.ndarray) -> np.ndarray:
            cells = _cells(fingerprints, num_buckets)
            order = stable_argsort(cells)
            counts = np.empty(len(order), np.uint32)
            counts[order] = np.repeat(
                _unpack_totals(responses), np.diff(run_offsets(changes(cells[order])))
            )
            return counts

        return process_block(DocumentBlock.of(rows), lookup_counts)

    # Both consumers of by_block reuse the same shuffle of the texts.
    by_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks)).cast("int")
    ).groupBy("block")
    requests = by_block.applyInArrow(build_requests, _QUESTIONS)
    responses = (
        _resolve_count_requests(requests)
        if buckets_per_group == 1
        else _resolve_via_relays(requests, math.ceil(num_buckets / buckets_per_group))
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        process_responses, schema
    )
