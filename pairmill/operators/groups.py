"""Iterate over the groups of a sorted partition within a single ``mapInArrow`` call.

Unlike ``applyInArrow``, this adds only microseconds of overhead per group and lets a task
initialize state once for all of its groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kernel = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]

# Target size of the result batches returned to the JVM, regardless of how small the groups are.
_RESULT_BYTES = 256 * 1024


def _find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        key_changed |= codes[1:] != codes[:-1]
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal ``keys``, even if it spans input batches."""
    group_slices: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        continues_group = bool(group_slices) and all(
            group_slices[-1][key][0].equals(batch[key][0]) for key in keys
        )
        for start, end in pairwise(_find_group_boundaries(batch, keys)):
            if group_slices and (start or not continues_group):
                yield _joined(group_slices)
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
    if group_slices:
        yield _joined(group_slices)


def map_groups(
    df: DataFrame, keys: Sequence[str], sort_col: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each group, sorted by ``sort_col``. Each group must be bounded and within one partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in (
            result
            for group in iter_sorted_groups(batches, keys)
            for result in kernel(group)
            if result.num_rows
        ):
            buffer.append(result)
            buffered_bytes += result.get_total_buffer_size()
            if buffered_bytes >= _RESULT_BYTES:
                yield _joined(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _joined(buffer)

    return df.sortWithinPartitions(*keys, sort_col).mapInArrow(
        process_partition, schema
    )
