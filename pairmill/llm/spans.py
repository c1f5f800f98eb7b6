"""Utilities for merging arrays of half-open ``(start, end)`` spans and removing them from text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def total_length(spans: Column) -> Column:
    """Return the total length of the disjoint ``spans``."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def bytes_outside(text: Column, spans: Column) -> Column:
    """Return the UTF-8 byte chunks of ``text`` before, between and after the sorted, disjoint byte ``spans``."""
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(octet_length(text).cast("long")))

    def extract_chunks(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )

    return transform(array(text.cast("binary")), extract_chunks)[0]


def remove_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Remove the byte ``spans`` from each ``text``. A partially covered multi-byte character is removed entirely.

    Updates the ``n_chars`` column if present. Rows without spans are unchanged.
    """

    def trim_partial_chars(chunk: Column) -> Column:
        decoded = chunk.cast("string")
        trimmed = btrim(make_valid_utf8(decoded), lit("\N{REPLACEMENT CHARACTER}"))
        return when(is_valid_utf8(decoded), decoded).otherwise(trimmed)

    remaining_text = array_join(
        transform(bytes_outside(col("text"), spans), trim_partial_chars), ""
    )
    docs = docs.withColumn(
        "text", when(size(spans) > 0, remaining_text).otherwise(col("text"))
    )
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", when(size(spans) > 0, length).otherwise(col("n_chars"))
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` into sorted, disjoint spans."""

    def merge_sorted(bounds: Column) -> Column:
        # With starts and ends sorted independently, a merged span ends exactly where starts[i + 1] > ends[i].
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return transform(array(bounds), merge_sorted)[0]


def merge_span_arrays(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """NumPy equivalent of :func:`merge_spans`, for use inside a task."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
