"""Flat NumPy views of Arrow columns for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Update each sequence hash with its next element; the result is order-sensitive."""
    return (hashes ^ (hashes >> 32)) * GOLDEN_GAMMA + following


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets, including the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers, using a plain sort if key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
    ) -> Ragged:
        """Reinterpret the bytes of a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Compute row-wise sums of ``per_value``, an array aligned with ``values``."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(per_value, self.offsets[:-1][non_empty])
        sums = np.zeros(len(self), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> Ragged:
        """Return a copy with each row sorted in ascending order."""
        copy = Ragged(self.values.copy(), self.offsets)
        for row in copy:
            row.sort()
        return copy

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return the distinct values of each row in ascending order, along with their counts."""
        sorted_rows = self.sorted()
        is_run_start = changes(sorted_rows.values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_run_start), np.diff(run_offsets(is_run_start))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer ``key`` into batches of about ``batch_size`` without splitting a group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            rows = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            last_group_start = int(np.flatnonzero(changes(rows[key].to_numpy()))[-1])
            if last_group_start:
                yield rows.slice(0, last_group_start)
            pending = [rows.slice(last_group_start)]
    yield from pending


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a text column into row slices, each exceeding ``target_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = run_offsets(changes(lengths_to_offsets(sizes)[:-1] // target_bytes))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int,
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, in slices of about ``target_bytes`` to bound memory usage."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in text_slices(texts, target_bytes)]
        )

    # The UDF is deterministic, but marking it otherwise stops the optimizer from duplicating the call in filters.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(text)
