"""Detect toxic passages and use them to estimate the probability that a document is toxic.

Each word is scored by its log-odds of appearing in a toxic document, minus a small penalty that gives ordinary text
a negative drift. One linear scan finds all maximal scoring segments. In clean text of n words, about
``K n exp(-lambda s)`` segments reach a score s (Karlin and Altschul, 1990); K and lambda are fitted on the clean
examples. A segment that is unlikely under this extreme-value distribution is a toxic passage, so document length
neither causes false positives nor dilutes a short insult. The passages' significance margins are combined into one
p-value, which a sigmoid calibrates to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    exp,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    size,
    sqrt,
    struct,
    substring,
    tanh,
    transform,
    when,
    zeroifnull,
)

from pairmill.llm.arrays import Ragged, map_texts
from pairmill.llm.documents import unique_column_name
from pairmill.llm.lexicon import (
    POINTS_PER_NAT,
    PRIOR_DOCUMENTS,
    SLICE_BYTES,
    Lexicon,
    fit_lexicons,
    deduplicated_examples,
    tokenize_words,
    sanitized_text,
)
from pairmill.llm.segments import maximal_segments
from pairmill.llm.spans import remove_spans
from pairmill.llm.staging import staged

# Both in nats: the per-word penalty, and the minimum score at which the extreme-value distribution applies.
WORD_COST, TAIL_FROM = 0.125, 2.0
# A passage is significant if clean text of the same length is expected to have at most this many scoring as high.
MAX_E_VALUE = 0.1
TOXICITY_THRESHOLD = 0.5
_BINS_PER_UNIT, _DECISIVE_SURPRISE = 32, 100.0


def scan_segments(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Return ``n_words`` and the maximal ``segments`` scoring at least ``TAIL_FROM``, with their byte offsets."""
    broadcast_lexicon = spark.sparkContext.broadcast((lexicon.words, lexicon.points))

    def scan(column: pa.Array) -> pa.Array:
        texts, words = tokenize_words(column)
        word_scores = Lexicon(*broadcast_lexicon.value).points_of(
            words.hashes.values
        ) - round(WORD_COST * POINTS_PER_NAT)
        candidates = maximal_segments(Ragged(word_scores, words.hashes.offsets))
        starts, ends, scores = (
            values[candidates.scores >= TAIL_FROM * POINTS_PER_NAT]
            for values in candidates
        )
        scores_by_text = Ragged(scores, np.searchsorted(starts, words.hashes.offsets))
        text_starts = scores_by_text.spread(texts.offsets[:-1])
        fields = [
            words.starts[starts] - text_starts,
            words.ends[ends - 1] - text_starts,
            scores / POINTS_PER_NAT,
        ]
        segments = Ragged(
            pa.StructArray.from_arrays(fields, ["start", "end", "score"]),
            scores_by_text.offsets,
        ).to_list()
        return pa.StructArray.from_arrays(
            [words.hashes.lengths, segments], ["n_words", "segments"]
        )

    return_schema = (
        "n_words long, segments array<struct<start: long, end: long, score: double>>"
    )
    return map_texts(text, scan, return_schema, SLICE_BYTES)


@dataclass(frozen=True)
class TailDistribution:
    """Extreme-value model of clean text: ``rate * exp(-decay * (s - TAIL_FROM))`` segments per word reach score s."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scans: DataFrame) -> TailDistribution:
        """Fit on the ``scan`` column of clean documents using the island method (Altschul et al., 2001).

        One pseudo-segment with decay 1, as for true log-odds, keeps the estimate defined when there are no segments.
        """
        excess = aggregate(
            "scan.segments",
            lit(0.0),
            lambda acc, segment: acc + segment["score"] - TAIL_FROM,
        )
        sums = (
            zeroifnull(F.sum(value)) + 1
            for value in ("scan.n_words", size("scan.segments"), excess)
        )
        n_words, n_segments, total_excess = scans.agg(*sums).first()
        return cls(n_segments / n_words, n_segments / total_excess)

    def passages(self, scan: Column) -> Column:
        """Return the significant segments of a scan, each with its E-value in clean text as ``expected``."""

        def with_e_value(segment: Column) -> Column:
            rate_per_word = self.rate * exp(
                -self.decay * (segment["score"] - TAIL_FROM)
            )
            return segment.withField("expected", scan["n_words"] * rate_per_word)

        return F.filter(
            transform(scan["segments"], with_e_value),
            lambda segment: segment["expected"] <= MAX_E_VALUE,
        )


def surprisal(passages: Column) -> Column:
    """Return the negative log of an upper bound on the passages' combined p-value.

    In clean text the passage count is Poisson and each margin is exponential; this is the Chernoff bound on their sum.
    """

    def add_margin(acc: Column, passage: Column) -> Column:
        return (
            acc
            + math.log(MAX_E_VALUE)
            - log(greatest(passage["expected"], lit(math.ulp(0.0))))
        )

    return (
        greatest(
            sqrt(aggregate(passages, lit(0.0), add_margin)) - math.sqrt(MAX_E_VALUE),
            lit(0.0),
        )
        ** 2
    )


def _evidence_strength(neg_log_p: Column) -> Column:
    return sqrt(least(neg_log_p, lit(_DECISIVE_SURPRISE)))


def _fit_sigmoid(histogram: list[tuple[float, bool, int]]) -> list[float]:
    """Fit the slope and intercept to ``(strength, toxic, count)`` bins, using smoothed targets (Platt, 1999)."""
    strengths, is_toxic, counts = np.array(histogram, float).T
    positives = counts @ is_toxic
    negatives = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design, coefs = np.stack([strengths, np.ones(len(counts))], axis=1), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (probs - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(10)), key=loss)
    return coefs.tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and the sigmoid calibration parameters."""

    lexicon: Lexicon
    tail: TailDistribution
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, prior: float = PRIOR_DOCUMENTS
) -> ToxicityModel:
    """Fit on all ``docs`` that have ``labels (doc_id, label)``, without sampling. Label 1 means toxic.

    Calibration scans each example with leave-one-out counts, so that it behaves like unseen text.
    With single-class labels every text is scored as that class, and with no labels every text scores 1/3.
    """
    spark = docs.sparkSession
    examples = deduplicated_examples(docs, labels)
    lexicons = fit_lexicons(examples, prior)
    is_toxic = col("toxic")
    toxic_scans, clean_scans = (
        examples.where(condition).select(
            "toxic", scan_segments(spark, col("text"), lexicon).alias("scan")
        )
        for condition, lexicon in (
            (is_toxic, lexicons.without_toxic),
            (~is_toxic, lexicons.without_clean),
        )
    )
    scans = staged(toxic_scans.union(clean_scans), "example-scans")
    tail = TailDistribution.fit(scans.where(~is_toxic))
    strength_bin = (
        F.round(
            _evidence_strength(surprisal(tail.passages(col("scan")))) * _BINS_PER_UNIT
        )
        / _BINS_PER_UNIT
    )
    # A pseudocount of one clean document with no passages keeps the fit defined when there are no labels.
    histogram = [
        (0.0, False, 1),
        *sorted(scans.groupBy(strength_bin, is_toxic).count().collect()),
    ]
    return ToxicityModel(lexicons.whole, tail, *_fit_sigmoid(histogram))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace the struct ``output_col`` with the document's ``score``, ``p_value`` and toxic ``passages``.

    Each row is scored on its text alone, including duplicates and rows without an id. There is no shuffle, and other
    columns are unchanged. A null or empty text has no passages and scores like any other text without passages.
    Time and memory are linear in text length. Ties between segments are resolved in favour of the shortest.
    """
    passages = col(output_col)
    df = docs.withColumn(
        output_col, scan_segments(docs.sparkSession, sanitized_text(), model.lexicon)
    )
    df = df.withColumn(output_col, model.tail.passages(passages))
    score = (
        1
        + tanh(
            (model.slope * _evidence_strength(surprisal(passages)) + model.intercept)
            / 2
        )
    ) / 2
    fields = (
        score.alias("score"),
        exp(-surprisal(passages)).alias("p_value"),
        passages.alias("passages"),
    )
    return df.withColumn(output_col, struct(*fields))


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per significant passage, with its offsets, scores and text, for manual review.

    The columns are ``doc_id``, document-level ``toxicity``, ``start`` and ``end`` in bytes, ``score``, ``expected``
    and ``passage``. Texts without passages, including nulls, produce no rows. Input rows are not deduplicated.
    """

    def extract_passages(text_bytes: Column) -> Column:
        def with_text(passage: Column) -> Column:
            passage_bytes = substring(
                text_bytes, passage["start"] + 1, passage["end"] - passage["start"]
            )
            return passage.withField("passage", passage_bytes.cast("string"))

        return transform("found.passages", with_text)

    # Bind through a lambda so each text is cast to binary once rather than once per passage.
    passages = transform(array(sanitized_text().cast("binary")), extract_passages)[0]
    scored_df = with_toxicity(docs.select("doc_id", "text"), model, "found")
    passages_df = scored_df.select(
        "doc_id", col("found.score").alias("toxicity"), passages.alias("passages")
    )
    # With a plain inline, the optimizer would add a filter that scans every text a second time.
    return passages_df.select("doc_id", "toxicity", inline_outer("passages")).where(
        "start is not null"
    )


def remove_toxic_passages(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Remove all toxic passages from texts that score at least ``threshold``, keeping every row.

    Other rows, including those with null text, are unchanged, as is every other column except ``n_chars``.
    In modified texts, invalid bytes are replaced or dropped. There is no shuffle.
    """
    temp_col = unique_column_name(docs, "toxicity")
    spans = when(col(temp_col)["score"] >= threshold, col(temp_col)["passages"])
    spans_df = with_toxicity(docs, model, temp_col).withColumn(temp_col, spans)
    source_text = when(array_size(temp_col) > 0, sanitized_text()).otherwise(
        col("text")
    )
    return remove_spans(spans_df.withColumn("text", source_text), col(temp_col)).drop(
        temp_col
    )
