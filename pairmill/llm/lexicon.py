"""Log-odds of words between toxic and clean documents, counted over all labelled documents.

A word counts once per document, and a cluster of near duplicates counts as one document. Otherwise, ordinary
words on a heavily duplicated toxic page would also score as toxic. Each class has a Dirichlet prior (Monroe,
Colaresi and Quinn, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    log,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from pairmill.llm.arrays import GOLDEN_GAMMA, Ragged, map_texts, mix, text_slices
from pairmill.llm.documents import text_or_empty
from pairmill.llm.staging import staged
from pairmill.llm.words import TokenizedTexts, byte_class, tokenize, ngram_hashes

# Scores are fixed-point integers with this many points per nat, so that sums are exact.
POINTS_PER_NAT = 1024
PRIOR_DOCUMENTS = 1.0
# G-test critical value for p = 0.0001.
MIN_EVIDENCE = 15.1
# A word needs at least this share of one class's total count, which caps a lexicon at 2^20 words.
MIN_SHARE = 2.0**-19

SLICE_BYTES = 2 << 20
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_SHINGLE_WORDS, _SKETCHES = 5, 3
_BITMAP_ROWS = 1 << 17


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty())


def tokenize_words(column: pa.Array) -> tuple[Ragged, TokenizedTexts]:
    """Return the bytes of the texts and their lower-cased words, split on whitespace and punctuation.

    If lower-casing would change a text's byte length, only A-Z are lower-cased, so that byte offsets stay valid.
    """
    lowered = pc.utf8_lower(column)
    texts = Ragged.from_binary(
        pc.if_else(pc.equal(*map(pc.binary_length, (lowered, column))), lowered, column)
    )
    data = texts.values.copy()
    # Replace Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+207F) with spaces.
    symbol_pos = np.flatnonzero(data == 0xC2)
    punct_pos = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] <= 0x81))
    data[
        np.concatenate(
            [symbol_pos, symbol_pos + 1, punct_pos, punct_pos + 1, punct_pos + 2]
        )
    ] = ord(" ")
    return texts, tokenize(Ragged(data, texts.offsets), _WORD_BYTES)


def _min_hashes(column: pa.Array) -> pa.Array:
    shingles = ngram_hashes(tokenize_words(column)[1].hashes, _SHINGLE_WORDS)
    sketches = np.zeros((len(shingles), _SKETCHES), np.uint64)
    hashes = shingles.values
    has_shingles = shingles.lengths > 0
    for hash_index in range(_SKETCHES):
        hashes = mix(hashes + GOLDEN_GAMMA)
        sketches[has_shingles, hash_index] = np.minimum.reduceat(
            hashes, shingles.offsets[:-1][has_shingles]
        )
    return Ragged(
        sketches.view(np.int64).ravel(), np.arange(len(shingles) + 1) * _SKETCHES
    ).to_list()


def _prefilter_by_id(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids in ``target_ids``, allowing false positives.

    Broadcasting a fixed-size bitmap avoids shuffling the documents that are filtered out.
    """
    bit_index_sql = f"pmod(xxhash64(doc_id), {64 * _BITMAP_ROWS})"
    bitmap = target_ids.groupBy(expr(f"{bit_index_sql} div 64 as cell")).agg(
        expr(f"bit_or(shiftleft(1L, int({bit_index_sql}))) as bits")
    )
    is_set = expr(
        f"{bit_index_sql} div 64 = cell and getbit(bits, int({bit_index_sql}) % 64) = 1"
    )
    return docs.join(broadcast(bitmap), is_set, "left_semi")


def deduplicated_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``toxic, text`` for the documents in ``labels (doc_id, label)``. Label 1 is toxic; others are clean.

    A document is toxic if any of its labels is. Null labels and rows with a null id are ignored.
    Documents with the same label that share a MinHash value are deduplicated to one representative. Each MinHash
    shrinks a near-duplicate cluster further, using partial aggregation before the shuffle.
    """
    key = col("doc_id").cast("long").alias("doc_id")
    doc_labels = (
        labels.where("label is not null")
        .groupBy(key)
        .agg(bool_or(col("label") == 1).alias("toxic"))
    )
    texts = docs.select(key, sanitized_text().alias("text"))
    sketch = map_texts(col("text"), _min_hashes, "array<long>", SLICE_BYTES)
    labelled = _prefilter_by_id(texts, doc_labels).withColumn(
        "example", xxhash64("doc_id", "text")
    )
    sketches = (
        labelled.select("doc_id", "example", sketch.alias("sketch"))
        .distinct()
        .join(doc_labels, "doc_id")
    )
    for hash_index in range(_SKETCHES):
        buckets = sketches.groupBy("toxic", col("sketch")[hash_index])
        sketches = buckets.agg(
            F.min(struct("example", "sketch")).alias("first")
        ).select("toxic", "first.*")
    representatives = staged(sketches.select("example", "toxic"), "example-ids")
    return staged(
        labelled.join(representatives, "example")
        .dropDuplicates(["example"])
        .select("toxic", "text"),
        "examples",
    )


def word_counts(examples: DataFrame) -> DataFrame:
    """Return ``word, toxic, clean``: the document frequency of each word hash in each class."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], 2 * SLICE_BYTES)
        ):
            doc_words = tokenize_words(chunk["text"])[1].hashes.tally()[0]
            words, word_indices, totals = np.unique(
                doc_words.values.view(np.int64), return_inverse=True, return_counts=True
            )
            in_toxic_doc = doc_words.spread(
                chunk["toxic"].to_numpy(zero_copy_only=False)
            )
            toxic_counts = np.bincount(word_indices[in_toxic_doc], minlength=len(words))
            yield pa.record_batch(
                {"word": words, "toxic": toxic_counts, "clean": totals - toxic_counts}
            )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "word long, toxic long, clean long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def log_odds(
    toxic: Column, clean: Column, toxic_share: float, prior: float = PRIOR_DOCUMENTS
) -> Column:
    """Return a word's log-odds in points, or 0 if its counts do not differ significantly from the class shares.

    The priors add a pseudo-count of ``prior`` documents to every word, split in proportion to the class sizes.
    """
    classes = ((toxic, toxic_share), (clean, 1 - toxic_share))
    g_terms = (
        when(count > 0, count * log(count / (toxic + clean) / share)).otherwise(0)
        for count, share in classes
    )
    toxic_rate, clean_rate = (count / share + prior for count, share in classes)
    points = F.round(log(toxic_rate / clean_rate) * POINTS_PER_NAT).cast("int")
    return when(2 * sum(g_terms) >= MIN_EVIDENCE, points).otherwise(0)


@dataclass(frozen=True)
class Lexicon:
    """Scores (``points``) of the significant ``words``, stored as ascending hashes. All other words score 0."""

    words: np.ndarray
    points: np.ndarray

    def points_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the score of each word hash."""
        indices = (
            pc.index_in(hashes.view(np.int64), pa.array(self.words))
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(self.points, 0)[indices]


@dataclass(frozen=True)
class Lexicons:
    """The lexicon fitted on all examples, plus leave-one-out variants that exclude one toxic or clean example."""

    whole: Lexicon
    without_toxic: Lexicon
    without_clean: Lexicon


def fit_lexicons(examples: DataFrame, prior: float = PRIOR_DOCUMENTS) -> Lexicons:
    """Fit lexicons on the word counts of ``examples (toxic, text)``. They are empty if either class has no words."""
    counts = staged(word_counts(examples), "word-counts")
    toxic = col("toxic")
    clean = col("clean")
    total_toxic, total_clean = counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not (total_toxic and total_clean):
        return Lexicons(*[Lexicon(np.empty(0, np.int64), np.empty(0, np.int32))] * 3)
    toxic_share = total_toxic / (total_toxic + total_clean)
    zero = lit(0)
    variants = {
        "whole": log_odds(toxic, clean, toxic_share, prior),
        "without_toxic": log_odds(greatest(toxic - 1, zero), clean, toxic_share, prior),
        "without_clean": log_odds(toxic, greatest(clean - 1, zero), toxic_share, prior),
    }
    frequent_words = counts.where(
        (toxic >= MIN_SHARE * total_toxic) | (clean >= MIN_SHARE * total_clean)
    )
    significant_words = frequent_words.withColumns(variants).where(
        " or ".join(f"{name} != 0" for name in variants)
    )
    table = significant_words.select("word", *variants).toArrow().sort_by("word")
    variant_tables = {name: table.filter(pc.field(name) != 0) for name in variants}
    return Lexicons(
        **{
            name: Lexicon(rows["word"].to_numpy(), rows[name].to_numpy())
            for name, rows in variant_tables.items()
        }
    )
