"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are compared by 64-bit
hashes. Every n-gram of ``window`` words in an item is a search phrase; a shorter item is a single phrase. A task
indexes a few megabytes of documents at a time, runs a backward search for all phrases, locates the matches and
merges them into spans. The corpus is not shuffled.

Rows are evaluated independently, including duplicates and rows with a null id. A null text has no words. Items
with a null id or no words are ignored, and items that share an id count as one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pairmill.llm.arrays import Ragged, changes, map_texts, lengths_to_offsets, ranges
from pairmill.llm.documents import unique_column_name
from pairmill.llm.fm_index import FmIndex
from pairmill.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_span_arrays,
    merge_spans,
    total_length,
)
from pairmill.llm.staging import staged
from pairmill.llm.words import byte_class, tokenize, ngram_hashes

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_BORDER, _FIRST_WORD = 1, 2
_HITS_SCHEMA = f"n_words long, word_spans {SPANS_TYPE}, byte_spans {SPANS_TYPE}, items array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching ``window``-word phrases cover at least ``percent`` percent of its words.

    A benchmark larger than ``benchmark_bytes`` is split into partitions of about that size, which are broadcast one
    at a time. Each index covers ``shard_bytes`` of documents, or the size of a benchmark partition if that is
    larger, so that searching it never costs much more than building it.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 1 << 20
    benchmark_bytes: int = 4 << 20


def _build_benchmark_index(items: pa.Table, window: int) -> dict:
    """Encode the items' distinct phrases as vocabulary ids and map each phrase to the items that contain it."""
    words = tokenize(Ragged.from_binary(items["text"]), _WORD_BYTES).hashes
    vocabulary, word_ids = np.unique(words.values, return_inverse=True)
    ngrams = ngram_hashes(words, window)
    order = np.argsort(ngrams.values)
    run_starts = np.flatnonzero(changes(ngrams.values[order]))
    item_indices = ngrams.spread(np.arange(len(words)))[order]
    starts = ranges(words.offsets[:-1], ngrams.lengths)[order[run_starts]]
    lengths = words.lengths[item_indices[run_starts]]
    lengths = lengths.clip(max=window)
    return {
        "vocabulary": vocabulary,
        "phrases": (
            word_ids.astype(np.int32)[ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        ),
        "owners": (item_indices, np.append(run_starts, len(order))),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _span_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _search_shard(column: pa.Array, benchmark: dict) -> pa.Array:
    texts = Ragged.from_binary(column)
    words = tokenize(texts, _WORD_BYTES)
    encoded = pa.array(words.hashes.values).dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.hashes.offsets[1:], _BORDER
        )
    )
    text_starts = words.hashes.offsets + np.arange(len(texts) + 1)

    # Words missing from the shard map to a symbol that never matches.
    symbols = (
        pc.index_in(benchmark["vocabulary"], encoded.dictionary)
        .fill_null(-_FIRST_WORD)
        .to_numpy()
        + _FIRST_WORD
    )
    phrases = Ragged(*benchmark["phrases"])
    phrase_ids, positions = index.locate(
        Ragged(symbols[phrases.values], phrases.offsets)
    )

    starts, ends = merge_span_arrays(positions, positions + phrases.lengths[phrase_ids])
    spans = Ragged(starts, np.searchsorted(starts, text_starts))
    text_indices = spans.spread(np.arange(len(texts)))
    byte_starts = words.starts[starts - text_indices]
    byte_ends = words.ends[ends - text_indices - 1]

    by_position = np.argsort(positions)
    matched_phrases = Ragged(
        phrase_ids[by_position], np.searchsorted(positions[by_position], text_starts)
    ).tally()[0]
    phrase_items = Ragged(*benchmark["owners"]).take(matched_phrases.values)
    items = Ragged(
        phrase_items.values, phrase_items.offsets[matched_phrases.offsets]
    ).tally()[0]
    fields = {
        "n_words": words.hashes.lengths,
        "word_spans": _span_lists(
            starts - text_starts[text_indices],
            ends - text_starts[text_indices],
            spans.offsets,
        ),
        "byte_spans": _span_lists(
            byte_starts - texts.offsets[text_indices],
            byte_ends - texts.offsets[text_indices],
            spans.offsets,
        ),
        "items": pa.ListArray.from_arrays(
            items.offsets.astype(np.int32), benchmark["item_ids"].take(items.values)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_hits(broadcast_index: Broadcast, shard_bytes: int) -> Column:
    return map_texts(
        col("text"),
        lambda texts: _search_shard(texts, broadcast_index.value),
        _HITS_SCHEMA,
        shard_bytes,
    )


def _merge_hits(hits: Column, rule: ContaminationRule) -> Column:
    """Merge an array of hits, one per benchmark partition, into a single struct."""
    word_spans, byte_spans = (
        merge_spans(flatten(hits[name])) for name in ("word_spans", "byte_spans")
    )
    n_words = hits[0]["n_words"]
    n_hit = total_length(word_spans)
    fields = {
        "n_words": n_words,
        "n_hit": n_hit,
        "contaminated": (n_hit > 0) & (100 * n_hit >= rule.percent * n_words),
        "items": sort_array(array_distinct(flatten(hits["items"]))),
        "word_spans": word_spans,
        "byte_spans": byte_spans,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    result_col: str,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add a struct column ``result_col`` describing each row's overlap with ``benchmark (item_id, text)``.

    The fields are ``n_words``, ``n_hit``, ``contaminated``, the ids of the matched ``items`` as sorted strings, and
    the merged ``word_spans`` and ``byte_spans`` to remove.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(col("item_id").cast("string"), "text").dropna().distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0] or 1
    )
    num_partitions = math.ceil(total_bytes / rule.benchmark_bytes)
    shard_bytes = max(rule.shard_bytes, total_bytes // num_partitions)

    def broadcast_partition(partition_id: int) -> Broadcast:
        partition_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        )
        return sc.broadcast(
            _build_benchmark_index(partition_items.toArrow(), rule.window)
        )

    def find_partition_hits(partition_id: int) -> DataFrame:
        broadcast_index = broadcast_partition(partition_id)
        hits = docs.select(
            row_key.alias("row"), _find_hits(broadcast_index, shard_bytes).alias("hits")
        )
        hits = staged(hits.where("size(hits.items) > 0").distinct(), "benchmark-hits")
        broadcast_index.destroy()
        return hits

    row_key = struct(col("doc_id").alias("id"), xxhash64("text").alias("text"))
    docs = docs.drop(result_col)
    annotated = docs.withColumn(
        result_col, array(_find_hits(broadcast_partition(0), shard_bytes))
    )
    if num_partitions > 1:
        key_col = unique_column_name(annotated, "row")
        extra_hits_col = unique_column_name(annotated, "more")
        extra_hits = (
            reduce(DataFrame.union, map(find_partition_hits, range(1, num_partitions)))
            .groupBy("row")
            .agg(collect_list("hits"))
        )
        annotated = annotated.join(
            extra_hits.toDF(key_col, extra_hits_col), row_key == col(key_col), "left"
        )
        annotated = annotated.withColumn(
            result_col, coalesce(concat(result_col, extra_hits_col), result_col)
        ).drop(key_col, extra_hits_col)
    return annotated.withColumn(result_col, _merge_hits(col(result_col), rule))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged."""
    result_col = unique_column_name(docs, "contamination")
    return (
        with_contamination(docs, benchmark, result_col, rule)
        .where(~col(result_col)["contaminated"])
        .drop(result_col)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated rows and remove any benchmark passages from the remaining texts.

    Texts are searched in full regardless of length. Other columns are kept, and empty input yields empty output.
    """
    result_col = unique_column_name(docs, "contamination")
    uncontaminated = with_contamination(docs, benchmark, result_col, rule).where(
        ~col(result_col)["contaminated"]
    )
    return remove_spans(uncontaminated, col(result_col)["byte_spans"]).drop(result_col)


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove all benchmark passages from the texts without dropping any rows."""
    result_col = unique_column_name(docs, "contamination")
    return remove_spans(
        with_contamination(docs, benchmark, result_col, rule),
        col(result_col)["byte_spans"],
    ).drop(result_col)
