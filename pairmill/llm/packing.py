"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

The packing plan depends only on the number of pieces of each length. Spark computes that histogram, the algorithm
runs on it with a segment tree over the remaining capacities, and each piece looks up its position by its rank among
pieces of the same length. The result is equivalent to a single best-fit pass over the whole corpus, while the
plan's size depends only on the capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pairmill.errors import SettingsError
from pairmill.llm.arrays import Ragged, lengths_to_offsets, ranges
from pairmill.llm.documents import unique_column_name
from pairmill.llm.quantized import array_literal
from pairmill.llm.staging import staged
from pairmill.llm.tokens import Encoder, encodable_text
from pairmill.operators.numbering import with_row_number
from pairmill.session import get_task_count

SEQUENCE_TOKENS = 2048
_BLOCKS_PER_TASK = 8


class CapacityTree:
    """A segment tree over the remaining capacities of open bins. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, present: bool) -> None:
        """Record whether any open bin has exactly ``free_space`` remaining."""
        node = self._leaves + free_space
        self._largest[node] = free_space if present else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if there is none."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


class Placement(NamedTuple):
    """Assignment of the next ``pieces`` pieces to bins from ``first_bin``, ``per_bin`` each, starting at ``offset``."""

    pieces: int
    length: int
    first_bin: int
    per_bin: int
    offset: int


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``counts[length]`` pieces of each length, longest first, to the fullest bin that can hold them.

    A bin remains the best fit until it is too full for the current length, and consecutive bins filled the same way
    have the same remaining capacity. Each such run of bins is processed in one step.
    """
    tree = CapacityTree(capacity)
    runs_by_free_space = defaultdict(list)
    placements, total_bins = [], 0

    def register_bins(free_space: int, first_bin: int, num_bins: int) -> None:
        if free_space and num_bins:
            runs_by_free_space[free_space].append((first_bin, num_bins))
            tree.mark(free_space, True)

    for length, num_pending in sorted(counts.items(), reverse=True):
        while num_pending:
            if free_space := tree.tightest(length):
                first_bin, num_bins = runs_by_free_space[free_space].pop()
                tree.mark(free_space, bool(runs_by_free_space[free_space]))
            else:
                free_space, first_bin, num_bins = (
                    capacity,
                    total_bins,
                    -(-num_pending // (capacity // length)),
                )
                total_bins += num_bins
            per_bin = free_space // length
            num_pieces = min(num_pending, num_bins * per_bin)
            placements.append(
                Placement(num_pieces, length, first_bin, per_bin, capacity - free_space)
            )
            filled_bins, remainder = divmod(num_pieces, per_bin)
            used_bins = filled_bins + (remainder > 0)
            register_bins(free_space - per_bin * length, first_bin, filled_bins)
            register_bins(
                free_space - remainder * length,
                first_bin + filled_bins,
                used_bins - filled_bins,
            )
            register_bins(free_space, first_bin + used_bins, num_bins - used_bins)
            num_pending -= num_pieces
    return placements


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it into ``doc_id, piece, start, length, ids`` rows.

    Only documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full length.
    ``ids`` holds little-endian uint32 values. Every row is treated as a document, including duplicates and rows
    with a null ``doc_id``. Null or empty text produces only the EOS token.
    """
    encoder = Encoder(docs.sparkSession, tokenizer, eos_token_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, token_ids in (
            encoded for batch in batches for encoded in encoder.encode(batch)
        ):
            piece_counts = -(-token_ids.lengths // capacity)
            piece_idx = ranges(0, piece_counts)
            doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
            end = (token_ids.lengths - (piece_counts - 1) * capacity)[
                doc_idx
            ] + piece_idx * capacity
            start = np.maximum(end - capacity, 0)
            columns = [
                rows["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
            ]
            pieces = Ragged(
                token_ids.values, lengths_to_offsets(end - start)
            ).to_binary()
            yield pa.record_batch(
                [*columns, pieces], ["doc_id", "piece", "start", "length", "ids"]
            )

    texts_df = docs.select(col("doc_id").cast("long"), encodable_text())
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row of ``pieces (doc_id, piece, length, ...)``.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are assigned in a deterministic
    pseudo-random order, which mixes the sources. Existing ``sequence_id`` and ``offset`` columns are replaced; all
    other columns are preserved regardless of name. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise SettingsError(
            f"{counts[None]} pieces do not have a length of 1 to {capacity}."
        )
    placements = np.array(best_fit_decreasing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    broadcast_plan = spark.sparkContext.broadcast(placements)

    def assign_positions(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        plan = Placement(*broadcast_plan.value.T)
        first_ranks = lengths_to_offsets(plan.pieces)
        ranks = (
            first_ranks[np.searchsorted(-plan.length, -lengths.to_numpy())]
            + row_numbers.to_numpy()
            - 1
        )
        step = np.searchsorted(first_ranks, ranks, "right") - 1
        relative_bin, slot = np.divmod(ranks - first_ranks[step], plan.per_bin[step])
        positions = [
            plan.first_bin[step] + relative_bin,
            plan.offset[step] + slot * plan.length[step],
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    # Salt frequent lengths across enough blocks to avoid task skew when assigning row numbers.
    rows_per_block = (
        sum(counts.values()) // (_BLOCKS_PER_TASK * get_task_count(spark)) + 1
    )
    block_counts = array_literal(
        [counts.get(length, 0) // rows_per_block + 1 for length in range(capacity + 1)]
    )
    piece_hash = xxhash64("doc_id", "piece")
    temp_col = unique_column_name(pieces, "place")
    block_id = pmod(piece_hash, get(block_counts, col("length").cast("int")))
    ranked_df = with_row_number(
        pieces.withColumn(temp_col, piece_hash),
        temp_col,
        by=["length"],
        blocks=[block_id],
        order=[temp_col],
    )
    assigned_df = ranked_df.withColumn(
        temp_col,
        arrow_udf(assign_positions, "sequence_id long, offset long")(
            "length", temp_col
        ),
    )
    return assigned_df.select("*", f"{temp_col}.*").drop(temp_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, lengths``, with document boundaries for masking."""
    members = sort_array(collect_list(struct("offset", "ids", "doc_id", "length")))
    token_ids = aggregate(
        col("members.ids"), lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    grouped_df = packed_pieces.groupBy("sequence_id").agg(members.alias("members"))
    boundary_cols = col("members.doc_id").alias("doc_ids"), col("members.length").alias(
        "lengths"
    )
    return grouped_df.select("sequence_id", token_ids.alias("ids"), *boundary_cols)
