"""Extend per-fragment maximal repeats across fragment boundaries until they are maximal in the corpus.

Every occurrence of a corpus-level maximal repeat starts where a fragment-level one starts. Spark sorts the suffixes
at those positions into a sparse suffix array, in which the occurrences of a string form one interval. The task that
sorts a range partition also scans it, block by block with a stack, so suffix bytes are shuffled once and never
persisted. An interval that crosses a block boundary is emitted as partial results and aggregated by the string's
digest, so even the most frequent passage is never collected in a single task.

Suffixes are compared in length bands, each four times as long as the previous one. A suffix is pruned once its
prefix is unique or no longer left-maximal, because the same then holds for all longer prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
)

from pairmill.llm.arrays import Ragged
from pairmill.llm.documents import deduplicate_by_id
from pairmill.llm.fragments import RepeatSearchConfig
from pairmill.llm.quantized import array_literal
from pairmill.llm.staging import staged
from pairmill.llm.suffix_array import DIVERSE

_GROWTH = 4
_DIGEST_BYTES = 16
_RANKS_PER_CELL = 256
_PART_NUMBERS = ("depth", "first", "last", "before", "after")
_PART = pa.struct({"digest": pa.binary()} | dict.fromkeys(_PART_NUMBERS, pa.int64()))
_PLACE = ("rank", "doc_id", "start")
_SCAN_SCHEMA = f"""
    range_no int, places array<struct<{", ".join(f"{name}: long" for name in _PLACE)}>>,
    parts array<struct<digest: binary, {", ".join(f"{name}: long" for name in _PART_NUMBERS)}>>"""


@dataclass(frozen=True)
class RepeatIntervals:
    """Maximal repeats and their occurrences, stored as intervals so that size does not grow with nesting.

    ``suffixes (rank, doc_id, start)`` holds corpus positions. Each row of ``groups (group_id, length,
    n_occurrences, first_rank)`` occurs at exactly the ``n_occurrences`` consecutive ranks from ``first_rank``.
    """

    groups: DataFrame
    suffixes: DataFrame

    def occurrences(self, condition: Column | str = "true") -> DataFrame:
        """Return ``group_id, length, n_occurrences, doc_id, start`` per occurrence of groups matching ``condition``."""
        last_rank = "(first_rank + n_occurrences - 1)"
        bins_expr = f"explode(sequence(first_rank div {_RANKS_PER_CELL}, {last_rank} div {_RANKS_PER_CELL})) AS cell"
        binned_suffixes = self.suffixes.selectExpr(
            "*", f"rank div {_RANKS_PER_CELL} AS cell"
        )
        candidates = (
            self.groups.where(condition)
            .selectExpr("*", bins_expr)
            .join(binned_suffixes, "cell")
        )
        return candidates.where(f"rank BETWEEN first_rank AND {last_rank}").drop(
            "cell", "first_rank", "rank"
        )


def _new_hasher(data: bytes) -> hashlib.blake2b:
    return hashlib.blake2b(data, digest_size=_DIGEST_BYTES)


def _iter_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, list[int]]]:
    starts = (np.sort(row).tolist() for row in Ragged.from_list(batch["starts"]))
    return zip(
        batch["doc_id"].to_pylist(), (data.as_py() for data in batch["data"]), starts
    )


def _sorted_suffixes(texts: DataFrame, band: range, per_block: int) -> DataFrame:
    """Return the suffixes as ``key, before, doc_id, start``, range-partitioned and sorted.

    ``range_no`` is the partition id, and ``rank`` is consecutive within each partition.
    A ``key`` is the digest of the bytes compared in earlier bands, followed by the bytes of this band.
    """

    def generate_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        band_start = band.start
        band_stop = band.stop
        empty_hasher = _new_hasher(b"")
        columns = keys, prev_bytes, doc_ids, positions = [], [], [], []

        def flush_batch() -> pa.RecordBatch:
            arrays = [
                pa.array(keys, pa.binary()),
                *(np.array(values, np.int64) for values in columns[1:]),
            ]
            for column in columns:
                column.clear()
            return pa.record_batch(arrays, ["key", "before", "doc_id", "start"])

        for doc_id, data, starts in chain.from_iterable(map(_iter_texts, batches)):
            for chunk in batched(starts, per_block):
                for start in chunk:
                    hasher = empty_hasher.copy()
                    hasher.update(data[start : start + band_start])
                    keys.append(
                        hasher.digest() + data[start + band_start : start + band_stop]
                    )
                prev_bytes += [data[start - 1] if start else DIVERSE for start in chunk]
                doc_ids += [doc_id] * len(chunk)
                positions += chunk
                if len(keys) >= per_block:
                    yield flush_batch()
        if keys:
            yield flush_batch()

    sort_cols = "key", "doc_id", "start"
    suffixes = texts.mapInArrow(
        generate_suffixes, "key binary, before long, doc_id long, start long"
    )
    rank_cols = {
        "range_no": spark_partition_id(),
        "rank": monotonically_increasing_id(),
    }
    return (
        suffixes.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(rank_cols)
    )


def _common_prefix_lengths(keys: Ragged) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent key pair, or 0 if their digests differ."""
    lengths = keys.lengths
    width = int(lengths.max()) + 1
    padded = np.lib.stride_tricks.sliding_window_view(
        np.pad(keys.values, (0, width)), width
    )[keys.offsets[:-1]]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcps = np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    return np.where(lcps < _DIGEST_BYTES, 0, lcps)


def _iter_lcp_intervals(
    lengths: list[int], lcps: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (depth, parent depth, first, last, preceding byte)."""
    stack = [[0, 0, DIVERSE]]
    for i, (length, lcp, prev_byte) in enumerate(zip(lengths, [*lcps, 0], prev_bytes)):
        first = i
        # A single-key leaf is not a repeat, unless it is at a block boundary and shared with the adjacent block.
        if length > stack[-1][0] and (length == lcp or not 0 < i < len(lcps)):
            stack.append([length, i, prev_byte])
        while lcp < stack[-1][0]:
            depth, first, node_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == node_prev_byte else DIVERSE
            yield depth, max(lcp, stack[-1][0]), first, i, prev_byte
        if lcp > stack[-1][0]:
            stack.append([lcp, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = DIVERSE


def _iter_interval_parts(
    rows: pa.RecordBatch, prev_lcp: int, next_lcp: int
) -> Iterator[tuple]:
    """Yield a sorted block's maximal repeats, plus partial intervals for strings that adjacent blocks may share.

    ``prev_lcp`` and ``next_lcp`` are upper bounds on the LCP of the first and last key with keys outside the block.
    """
    keys = Ragged.from_binary(rows["key"])
    base_rank = rows["rank"][0].as_py()
    columns = keys.lengths, _common_prefix_lengths(keys), rows["before"].to_numpy()
    data = memoryview(keys.values)
    offsets = keys.offsets.tolist()
    max_index = len(keys) - 1
    for depth, parent_depth, first, last, prev_byte in _iter_lcp_intervals(
        *(column.tolist() for column in columns)
    ):
        if prev_byte != DIVERSE and first > 0 and last < max_index:
            continue
        boundary_lcp = max(prev_lcp * (first == 0), next_lcp * (last == max_index))
        key = data[offsets[first] : offsets[first + 1]]
        interval = (base_rank + first, base_rank + last, prev_byte)
        # This block does not branch between the parent and this node, but suffixes in another block may.
        if candidate_depths := range(
            max(parent_depth + 1, _DIGEST_BYTES), min(depth, boundary_lcp + 1)
        ):
            hasher = _new_hasher(key[: candidate_depths.start])
            for length in candidate_depths:
                yield hasher.digest(), length, *interval, key[length]
                hasher.update(key[length : length + 1])
        if depth <= boundary_lcp or (first < last and prev_byte == DIVERSE):
            yield _new_hasher(key[:depth]).digest(), depth, *interval, DIVERSE


def _scan_suffix_blocks(
    batches: Iterator[pa.RecordBatch], per_block: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of a sorted partition: ``range_no``, suffix positions (``places``) and ``parts``."""
    blocks = (
        batch.slice(start, per_block)
        for batch in batches
        for start in range(0, len(batch), per_block)
    )
    prev_lcp = None
    for rows, next_rows in pairwise(chain(blocks, [None])):
        keys = rows["key"]
        # Adjacent keys in other partitions are unknown, so assume they share the whole key.
        prev_lcp = len(keys[0].as_py()) if prev_lcp is None else prev_lcp
        boundary_keys = pa.concat_arrays(
            [keys[-1:], keys[-1:] if next_rows is None else next_rows["key"][:1]]
        )
        next_lcp = _common_prefix_lengths(Ragged.from_binary(boundary_keys)).item()
        struct_arrays = rows.select(_PLACE).to_struct_array(), pa.array(
            _iter_interval_parts(rows, prev_lcp, next_lcp), _PART
        )
        list_arrays = (
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in struct_arrays
        )
        yield pa.record_batch(
            [rows["range_no"][:1], *list_arrays], ["range_no", "places", "parts"]
        )
        prev_lcp = next_lcp


def _scan_and_rank(
    sorted_suffixes: DataFrame, per_block: int, first_rank: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return globally ranked suffixes ``rank, doc_id, start``, their partial intervals and the next unused rank."""
    blocks = staged(
        sorted_suffixes.mapInArrow(
            partial(_scan_suffix_blocks, per_block=per_block), _SCAN_SCHEMA
        ),
        "suffixes",
    )
    partition_stats = blocks.groupBy("range_no").agg(
        expr("min(places.rank[0])"), F.sum(F.size("places.rank"))
    )
    rank_offsets = []
    for partition_id, min_rank, size in sorted(partition_stats.collect()):
        rank_offsets += [first_rank - min_rank] * (partition_id + 1 - len(rank_offsets))
        first_rank += size

    def explode_with_global_ranks(column: str, *rank_cols: str) -> DataFrame:
        rows = blocks.select(
            get(array_literal(rank_offsets), "range_no").alias("shift"), column
        )
        rows = rows.select("shift", inline(column))
        return rows.withColumns(
            {rank_col: col(rank_col) + col("shift") for rank_col in rank_cols}
        ).drop("shift")

    return (
        explode_with_global_ranks("places", "rank"),
        explode_with_global_ranks("parts", "first", "last"),
        first_rank,
    )


def _is_diverse(neighbour_col: str) -> Column:
    return (F.min(neighbour_col) == DIVERSE) | (
        F.min(neighbour_col) != F.max(neighbour_col)
    )


def _merge_interval_parts(parts: DataFrame, band: range) -> DataFrame:
    """Merge partial intervals into the band's maximal repeats. Those of length ``band.stop`` go to the next band."""
    intervals = parts.groupBy("digest", "depth").agg(
        (F.max("last") - F.min("first") + 1).alias("n_occurrences"),
        F.min("first").alias("first_rank"),
        (_is_diverse("before") & _is_diverse("after")).alias("maximal"),
    )
    select_exprs = (
        "lower(hex(digest)) AS group_id",
        f"depth + {band.start - _DIGEST_BYTES} AS length",
    )
    groups = intervals.where("n_occurrences > 1 AND maximal").selectExpr(
        *select_exprs, "n_occurrences", "first_rank"
    )
    return staged(groups, "repeat-groups")


def maximal_intervals(
    docs: DataFrame, pieces: DataFrame, search: RepeatSearchConfig
) -> RepeatIntervals:
    """Compute corpus-level maximal repeats from the fragment-level occurrences ``pieces (doc_id, start, length)``."""
    starts_agg = collect_set("start").alias("starts")
    repeat_bounds = pieces.groupBy("doc_id").agg(
        starts_agg, F.max(expr("start + length")).alias("end")
    )
    texts = deduplicate_by_id(docs.selectExpr("bigint(doc_id)", "text")).join(
        repeat_bounds, "doc_id"
    )
    # Truncate each text one byte past its last repeat; later bytes are not needed to distinguish suffixes.
    texts = texts.selectExpr(
        "doc_id", "substring(binary(text), 1, int(end) + 1) AS data", "starts"
    )
    band = range(search.min_bytes, _GROWTH * search.min_bytes)
    next_rank = 0
    groups = []
    suffixes = []
    while True:
        texts = staged(texts, "repeat-starts")
        per_block = search.block_bytes // len(band) + 1
        positions, parts, next_rank = _scan_and_rank(
            _sorted_suffixes(texts, band, per_block), per_block, next_rank
        )
        repeats = RepeatIntervals(_merge_interval_parts(parts, band), positions)
        needs_extension = col("length") == band.stop
        groups.append(repeats.groups.where(~needs_extension))
        suffixes.append(repeats.suffixes)
        if repeats.groups.where(needs_extension).isEmpty():
            return RepeatIntervals(
                reduce(DataFrame.union, groups), reduce(DataFrame.union, suffixes)
            )
        texts = texts.drop("starts").join(
            repeats.occurrences(needs_extension).groupBy("doc_id").agg(starts_agg),
            "doc_id",
        )
        band = range(band.stop, _GROWTH * band.stop)
