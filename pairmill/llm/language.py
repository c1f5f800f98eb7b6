"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are trained on a bounded sample with
FTRL-Proximal (McMahan et al., KDD 2013), whose elastic net penalty sets most of them to exactly zero. A fifth of
the sample is held out to calibrate the probabilities by temperature scaling (Guo et al., ICML 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, when

from pairmill.llm.arrays import Ragged, map_texts, lengths_to_offsets, text_slices
from pairmill.llm.samples import SampleLimit, labelled_sample

UNDETERMINED = "und"
SAMPLE = SampleLimit(rows=4000, text_bytes=24 << 20)
LONGEST_NGRAM = 3

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Each byte of text expands to dozens of bytes of n-grams, which should fit in the CPU cache.
_SLICE_BYTES = 64 << 10
_CALIBRATION_DIVISOR = 5
_TEMPERATURES = np.geomspace(0.02, 20, 121)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters. ``l1`` and ``l2`` are the regularisation strengths.

    Each weight's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights that minimise the regularised objective over all gradients so far."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def fit(
        self,
        examples: list[SparseVector],
        labels: list[int],
        dimensions: int,
        num_classes: int,
    ) -> np.ndarray:
        """Train online, updating after every example, and return a weight matrix with one row per feature."""
        z, sqrt_n = np.zeros((2, dimensions, num_classes), np.float32)
        for (features, values), label in [*zip(examples, labels)] * self.epochs:
            prev_z = z.take(features, axis=0)
            prev_sqrt_n = sqrt_n.take(features, axis=0)
            weights = self.weights(prev_z, prev_sqrt_n)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            sqrt_n[features] = new_sqrt_n = np.sqrt(
                prev_sqrt_n * prev_sqrt_n + gradient * gradient
            )
            z[features] = (
                prev_z + gradient - (new_sqrt_n - prev_sqrt_n) / self.alpha * weights
            )
        return self.weights(z, sqrt_n)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def ngram_counts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the hashed character n-grams (lengths 1 to 3) of each lower-cased text, with their counts."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        Ragged.from_binary(padded).values.tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    hashes = [code_points * _MULTIPLIER]
    for shift in range(1, LONGEST_NGRAM):
        hashes.append(
            (hashes[-1] ^ hashes[-1] >> 15 ^ np.roll(code_points, -shift)) * _MULTIPLIER
        )
    features = np.stack(hashes, axis=1) >> (32 - _FEATURE_BITS)
    # Mark n-grams that cross a text boundary with an out-of-range sentinel.
    for chars_left in range(1, LONGEST_NGRAM):
        features[offsets[1:] - chars_left, chars_left:] = _FEATURES
    distinct_features, counts = Ragged(
        features.ravel(), offsets * LONGEST_NGRAM
    ).tally()
    is_valid = distinct_features.values < _FEATURES
    return distinct_features.where(is_valid), counts[is_valid]


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature indices and L2-normalised TF-IDF values, using sublinear term frequency."""
    features, counts = ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features.values)
    return features, values / features.spread(np.sqrt(features.sums(values * values)))


def _sparse_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for row_slice in text_slices(texts, _SLICE_BYTES):
        features, values = tf_idf(texts[row_slice], idf)
        yield from zip(features, Ragged(values, features.offsets))


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task counts into a fixed-size array whose last entry is the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_FEATURES + 1, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], _SLICE_BYTES)
        ):
            np.add.at(doc_counts, ngram_counts(texts)[0].values, 1)
            doc_counts[-1] += len(texts)
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": seen, "documents": doc_counts[seen]})

    totals = (
        texts.mapInArrow(count_doc_frequencies, "feature long, documents long")
        .groupBy("feature")
        .sum("documents")
        .toArrow()
    )
    doc_counts = np.zeros(_FEATURES + 1)
    doc_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])) + 1).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: list[int]) -> float:
    """Return the temperature that minimises log loss. Label smoothing keeps it above zero at perfect accuracy."""
    if not labels:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: -(targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a row for each of the non-zero ``features`` and a column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return the most likely ``lang`` of the whole text and its probability as ``score``. Ties break by name.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Only the text is read, so duplicate rows and other columns have no effect. There is no length limit.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined
        row_indices = np.full(_FEATURES, -1, np.int32)
        row_indices[self.features] = np.arange(len(self.features))
        scaled_weights = np.ascontiguousarray(self.weights.T / self.temperature)
        broadcast_model = spark.sparkContext.broadcast(
            (self.idf, row_indices, scaled_weights)
        )
        languages = self.languages

        def predict_batch(texts: pa.Array) -> pa.Array:
            idf, feature_to_index, weights = broadcast_model.value
            features, values = tf_idf(texts, idf)
            indices = Ragged(feature_to_index.take(features.values), features.offsets)
            indices, values = (
                indices.where(indices.values >= 0),
                values[indices.values >= 0],
            )
            logits = [
                indices.sums(values * lang_weights.take(indices.values))
                for lang_weights in weights
            ]
            probabilities = _softmax(np.array(logits, np.float64).T)
            top_languages = pa.array(languages).take(probabilities.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [top_languages, probabilities.max(axis=1)], ["lang", "score"]
            )

        valid_text = make_valid_utf8(coalesce(text, lit("")))
        predicted = map_texts(
            valid_text, predict_batch, "lang string, score double", _SLICE_BYTES
        )
        return when(text.rlike(r"\p{L}"), predicted).otherwise(undetermined)


def fit_language_model(
    docs: DataFrame, limit: SampleLimit = SAMPLE, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train on the rows of ``docs`` that have an id, a ``lang`` and at least one letter in their text.

    The sample is balanced across languages so that rare ones are represented.
    """
    is_usable = (
        col("doc_id").isNotNull()
        & col("lang").isNotNull()
        & col("text").rlike(r"\p{L}")
    )
    docs = docs.where(is_usable).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text", "lang AS label"
    )
    idf = _inverse_document_frequencies(docs.select("text"))
    sample = sorted(labelled_sample(docs, docs, limit, balanced=True).collect())
    # Shuffle because rows sampled from larger classes have lower random draws, so sorting groups them by class.
    np.random.default_rng(0).shuffle(sample)
    languages = sorted({row.label for row in sample})
    examples = list(
        _sparse_vectors(pa.array([row.text for row in sample], pa.string()), idf)
    )
    labels = [languages.index(row.label) for row in sample]

    # Hold out every fifth example per language, so a language's only example is always used for training.
    rank_in_class = np.cumsum(np.eye(len(languages), dtype=np.int32)[labels], axis=0)[
        np.arange(len(labels)), labels
    ]
    is_holdout = rank_in_class % _CALIBRATION_DIVISOR == 0
    train_indices, holdout_indices = (
        np.flatnonzero(mask).tolist() for mask in (~is_holdout, is_holdout)
    )
    weights = ftrl.fit(
        [examples[i] for i in train_indices],
        [labels[i] for i in train_indices],
        _FEATURES,
        len(languages),
    )
    logits = np.array(
        [examples[i][1] @ weights[examples[i][0]] for i in holdout_indices], np.float64
    )
    active_features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages,
        idf,
        active_features,
        weights[active_features],
        fit_temperature(logits, [labels[i] for i in holdout_indices]),
    )
