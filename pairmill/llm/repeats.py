"""Exact substring deduplication: find and remove long substrings that occur more than once in a corpus.

Texts are compared as UTF-8 bytes. A repeat never crosses a document boundary, but may recur within one document and
overlap itself. Each task builds an enhanced suffix array over a set of fragment families and scans its LCP interval
tree for maximal repeats. An interval contains all occurrences of its substring, not just adjacent ones.

Null text is treated as empty. Rows with a null ``doc_id`` are ignored, and the rest are deduplicated by ``doc_id``,
keeping the maximum text, so a duplicate row is not reported as a repeat. Texts are never truncated, and a long run
of one byte or phrase uses no more memory than other text. Functions that return documents preserve the other
columns, and an empty table yields no repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    size,
    struct,
)

from pairmill.llm.arrays import Ragged, changes, ranges, rebatch_by_group
from pairmill.llm.documents import deduplicate_by_id, unique_column_name
from pairmill.llm.extension import RepeatIntervals, maximal_intervals
from pairmill.llm.fragments import (
    FRAGMENT_KEY_COLUMNS,
    Fragments,
    RepeatSearchConfig,
    build_corpus_fragments,
)
from pairmill.llm.spans import remove_spans, merge_span_arrays, merge_spans, empty_spans
from pairmill.llm.staging import staged
from pairmill.llm.suffix_array import (
    EnhancedSuffixArray,
    Repeats,
    build_suffix_array,
    maximal_repeats,
)

_FRAGMENTS_PER_ARRAY = 8192
_REPEATS_PER_BATCH = 2048

RepeatReporter = Callable[
    [EnhancedSuffixArray, Repeats], Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]
]


def _scan_fragments(
    fragments: Fragments, search: RepeatSearchConfig, reporter: RepeatReporter
) -> DataFrame:
    """Find repeats in ``fragments.to_sort`` and return ``reporter``'s rows as ``family, fragment, offset, length``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "family", _FRAGMENTS_PER_ARRAY):
            contents = Ragged.from_binary(batch["content"])
            families = np.cumsum(changes(batch["family"].to_numpy()))
            array = build_suffix_array(
                contents, batch["lead"].to_numpy(), families, search.min_bytes
            )
            repeats = maximal_repeats(
                array,
                contents.lengths,
                batch["copies"].to_numpy() > 1,
                search.min_bytes,
            )
            for indices, columns in reporter(array, repeats):
                yield pa.record_batch(
                    {name: batch[name].take(indices) for name in FRAGMENT_KEY_COLUMNS}
                    | columns
                )

    by_family = fragments.to_sort.repartition("family").sortWithinPartitions("family")
    matches = by_family.mapInArrow(
        scan_partition, "family long, fragment long, offset long, length long"
    )
    return staged(matches, "repeats")


def _map_to_source_fragments(matches: DataFrame, fragments: Fragments) -> DataFrame:
    """Map matches in the parts of split fragments back to their source fragments."""
    source_cols = {name: col("origin")[name] for name in FRAGMENT_KEY_COLUMNS} | {
        "offset": col("offset") + col("shift")
    }
    part_matches = fragments.part_lanes.join(
        fragments.parts, matches, spread_by=["origin", "shift"]
    )
    return part_matches.withColumns(source_cols).select(*matches.columns)


def _map_to_documents(matches: DataFrame, fragments: Fragments) -> DataFrame:
    """Map matches to every document position of their fragment: ``doc_id, start, length, stride, count, ...``."""
    doc_matches = fragments.place_lanes.join(
        fragments.places, matches, spread_by=["doc_id", "start"]
    )
    return doc_matches.withColumn("start", col("start") + col("offset"))


def _merge_spans_by_key(df: DataFrame, start_col: str, *keys: str) -> DataFrame:
    span = struct(
        col(start_col).alias("start"), (col(start_col) + col("length")).alias("end")
    )
    return (
        df.groupBy(*keys)
        .agg(collect_list(span).alias("spans"))
        .withColumn("spans", merge_spans(col("spans")))
    )


def _report_coverage(
    array: EnhancedSuffixArray, repeats: Repeats
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield the spans of each fragment that repeats cover, without enumerating individual occurrences."""
    max_lengths = np.zeros(len(array.lcp), np.int64)
    # Intervals are emitted in post-order, so iterating in reverse leaves each suffix with its longest repeat.
    for length, first, last in np.stack(
        [repeats.length, repeats.first, repeats.last], axis=1
    )[::-1].tolist():
        max_lengths[first : last + 1] = length
    suffixes = np.flatnonzero(max_lengths)
    starts = array.fragment[suffixes].astype(np.int64) << 32 | array.offset[suffixes]
    starts, ends = merge_span_arrays(starts, starts + max_lengths[suffixes])
    yield starts >> 32, {"offset": starts & 0xFFFFFFFF, "length": ends - starts}


def _report_boundaries(
    array: EnhancedSuffixArray, repeats: Repeats
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield a subset of occurrences that includes every distinct start and end offset in each fragment."""
    for batch_start in range(0, len(repeats.length), _REPEATS_PER_BATCH):
        batch = slice(batch_start, batch_start + _REPEATS_PER_BATCH)
        counts = repeats.last[batch] - repeats.first[batch] + 1
        suffixes, lengths = ranges(repeats.first[batch], counts), np.repeat(
            repeats.length[batch], counts
        )
        starts = (
            array.fragment[suffixes].astype(np.int64) << 32 | array.offset[suffixes]
        )
        selected = np.union1d(
            *(
                np.unique(positions, return_index=True)[1]
                for positions in (starts, starts + lengths)
            )
        )
        yield starts[selected] >> 32, {
            "offset": starts[selected] & 0xFFFFFFFF,
            "length": lengths[selected],
        }


def repeat_intervals(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> RepeatIntervals:
    """Find every maximal repeat, representing its occurrences as one interval of sorted suffixes.

    A repeat is maximal if its occurrences cannot all be extended by the same byte on either side. The scan finds
    repeats within fragments, and :mod:`pairmill.llm.extension` extends them across fragment boundaries.
    """
    fragments = build_corpus_fragments(docs, search)
    matches = _scan_fragments(fragments, search, _report_boundaries)
    doc_matches = _map_to_documents(
        matches.union(_map_to_source_fragments(matches, fragments)), fragments
    )
    start_expr = "explode(sequence(start, start + (count - 1) * stride, greatest(stride, 1))) AS start"
    return maximal_intervals(
        docs, doc_matches.selectExpr("doc_id", start_expr, "length"), search
    )


def repeat_groups(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Expand :func:`repeat_intervals` to one row per occurrence: ``group_id, length, n_occurrences, doc_id, start``.

    Repeats nest and overlap, so the output can be larger than the corpus, e.g. with many near duplicates, or a run of
    n identical bytes, which yields about n^2/2 rows. :func:`repeated_spans` covers the same bytes in linear space.
    """
    return repeat_intervals(docs, search).occurrences()


def repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the merged byte spans covered by repeats as ``doc_id, spans``, omitting documents with no repeats."""
    fragments = build_corpus_fragments(docs, search)
    matches = _scan_fragments(fragments, search, _report_coverage)
    source_spans = _merge_spans_by_key(
        _map_to_source_fragments(matches, fragments), "offset", *FRAGMENT_KEY_COLUMNS
    ).select(*FRAGMENT_KEY_COLUMNS, inline("spans"))
    doc_spans = _map_to_documents(
        matches.union(
            source_spans.selectExpr(*FRAGMENT_KEY_COLUMNS, "start", "end - start")
        ),
        fragments,
    )
    # A stride never exceeds the repeat length, so a row's occurrences are adjacent or overlapping and form one span.
    doc_spans = doc_spans.withColumn("length", expr("length + (count - 1) * stride"))
    return staged(_merge_spans_by_key(doc_spans, "start", "doc_id"), "repeated-spans")


def with_repeated_spans(
    docs: DataFrame, output_col: str, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return every document with its repeated byte spans in ``output_col`` (an empty array if it has none)."""
    spans = repeated_spans(docs, search).withColumnRenamed("spans", output_col)
    return (
        deduplicate_by_id(docs)
        .drop(output_col)
        .join(spans, "doc_id", "left")
        .withColumn(output_col, coalesce(output_col, empty_spans()))
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every occurrence of every repeat, and drop documents that become blank as a result.

    Texts without repeats, including null or empty ones, and rows with a null ``doc_id`` pass through unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    cleaned = remove_spans(with_repeated_spans(docs, spans_col, search), col(spans_col))
    filtered = cleaned.where((size(spans_col) == 0) | col("text").rlike(r"\S")).drop(
        spans_col
    )
    return docs.where(col("doc_id").isNull()).unionByName(filtered)
