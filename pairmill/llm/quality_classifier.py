"""Document quality scoring using an SVM with naive Bayes features (NB-SVM; Wang and Manning, ACL 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each indicator is scaled by the log-count
ratio of the two classes, and a linear model with hinge loss is fitted on the result by dual coordinate descent
(Hsieh et al., ICML 2008). A sigmoid, fitted on cross-validated margins, converts the margin to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmill.llm.arrays import Ragged, changes, map_texts, lengths_to_offsets, ranges
from pairmill.llm.samples import SampleLimit, labelled_sample
from pairmill.llm.words import TokenizedTexts, tokenize, ngram_hashes

SAMPLE_LIMIT = SampleLimit(rows=6000, text_bytes=32 << 20)
QUALITY_THRESHOLD = 0.3
WORD_NGRAMS, SHAPE_NGRAMS = (1, 2), (1, 3)

_FEATURE_BITS = 21
_SLICE_BYTES = 1 << 20
_MIN_DOCUMENT_FREQUENCY = 2
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 50, 0.1
_FEATURE_DTYPES = {"features": np.int32, "ratios": np.float32, "weights": np.float32}
# Return the model to the driver in small rows, because each step of collecting a row copies it.
_FEATURES_PER_ROW = 1 << 13


def _character_class(byte: int) -> int:
    character = bytes([byte])
    if character.islower() or not character.isascii():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_CHARACTER_CLASSES = np.array(
    [_character_class(byte) for byte in range(256)], np.uint64
)


def _word_shapes(texts: Ragged, words: TokenizedTexts) -> Ragged:
    """Encode each word's first and last character classes and whether it repeats the previous word."""
    is_repeat = ~changes(words.hashes.values)
    is_repeat[words.hashes.offsets[:-1][words.hashes.lengths > 0]] = False
    first_class = _CHARACTER_CLASSES[texts.values[words.starts]]
    last_class = _CHARACTER_CLASSES[texts.values[words.ends - 1]]
    return Ragged(first_class << 9 | last_class << 1 | is_repeat, words.hashes.offsets)


def ngram_indicators(column: pa.Array) -> Ragged:
    """Return the distinct n-gram feature indices of each text in ascending order. Null text has no features."""
    texts = Ragged.from_binary(column)
    words = tokenize(texts)
    shapes = _word_shapes(texts, words)
    ngram_groups = [ngram_hashes(words.hashes, n) for n in WORD_NGRAMS] + [
        ngram_hashes(shapes, n) for n in SHAPE_NGRAMS
    ]
    offsets = lengths_to_offsets(sum(ngrams.lengths for ngrams in ngram_groups))
    features = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    for ngrams in ngram_groups:
        features[ranges(write_offsets, ngrams.lengths)] = ngrams.values >> (
            64 - _FEATURE_BITS
        )
        write_offsets += ngrams.lengths
    return Ragged(features, offsets).tally()[0]


def log_count_ratios(examples: list[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each n-gram's likelihood in good versus bad documents.

    Smoothing splits a pseudo-count of two between the classes by their priors, so an unseen n-gram has a ratio of 0.
    """
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for features, label in zip(examples, is_good.tolist()):
        counts[int(label), features] += 1
    good_prior = (is_good.sum() + 1) / (len(is_good) + 2)
    ratios = np.log((counts[1] / good_prior + 2) / (counts[0] / (1 - good_prior) + 2))
    return np.where(counts.sum(axis=0) >= _MIN_DOCUMENT_FREQUENCY, ratios, 0).astype(
        np.float32
    )


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimize ``(|w|² + b²) / 2 + cost * hinge loss`` on sparse ``(features, values)``.

    Each step solves exactly for one example's dual variable. Examples stuck at a bound are dropped from the active
    set (shrinking) until the rest have converged; convergence is only accepted after an epoch over all examples.
    """
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    all_indices = list(range(len(examples)))
    active = all_indices
    for _ in range(_MAX_EPOCHS):
        next_active, max_violation = [], 0.0
        for i in rng.permutation(active).tolist():
            (features, values), sign = examples[i], float(signs[i])
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            if (duals[i] == 0 and gradient >= 0) or (
                duals[i] == cost and gradient <= 0
            ):
                continue
            new_dual = min(
                max(duals[i] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            step, duals[i] = (new_dual - duals[i]) * sign, new_dual
            weights[features] += step * values
            bias += step
            next_active.append(i)
            max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE and active is all_indices:
            break
        active = all_indices if max_violation < _TOLERANCE else next_active
    return weights, bias


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit the calibration sigmoid's slope and intercept, with targets smoothed away from 0 and 1 (Platt, 1999)."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design_matrix = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - targets)
        )
    return coefficients


def _margins(
    features: Ragged, ratios: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Compute SVM margins, L2-normalizing the scaled indicators so that long and short texts are comparable."""
    scaled = ratios[features.values].astype(np.float64)
    return (
        features.sums(scaled * weights[features.values])
        / np.sqrt(features.sums(scaled * scaled)).clip(min=1e-9)
        + bias
    )


def _fit_linear(
    examples: list[np.ndarray], is_good: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray, float]:
    ratios = log_count_ratios(examples, is_good)
    nonzero_features = (features[ratios[features] != 0] for features in examples)
    scaled = [
        (
            features,
            ratios[features] / max(float(np.linalg.norm(ratios[features])), 1e-9),
        )
        for features in nonzero_features
    ]
    return ratios, *dual_coordinate_descent(
        scaled, np.where(is_good, 1, -1), len(ratios), cost
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted NB-SVM. Only ``features`` with a nonzero ratio are stored; the hash space bounds their number."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is good. Text with no known n-grams is scored by the bias alone."""
        broadcast_model = spark.sparkContext.broadcast(
            {name: getattr(self, name) for name in _FEATURE_DTYPES}
        )
        bias = self.bias
        slope = self.slope
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            # Workers cache broadcast values, so each worker builds the dense arrays only once.
            if "dense" not in (model := broadcast_model.value):
                model["dense"] = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
                model["dense"][:, model["features"]] = model["ratios"], model["weights"]
            return pa.array(
                _sigmoid(
                    slope * _margins(ngram_indicators(texts), *model["dense"], bias)
                    + intercept
                )
            )

        return map_texts(text, predict_proba, "double", _SLICE_BYTES)


def _fit_calibrated_model(
    examples: list[np.ndarray], is_good: np.ndarray, cost: float
) -> QualityModel:
    # Stratify by assigning each class round-robin, so every fold gets its share of the minority class.
    folds = np.empty(len(is_good), int)
    margins = np.zeros(len(is_good))
    folds[np.argsort(is_good, kind="stable")] = (
        np.arange(len(is_good)) % _CALIBRATION_FOLDS
    )
    for fold in set(folds.tolist()):
        train, holdout = (
            [examples[i] for i in np.flatnonzero(mask)]
            for mask in (folds != fold, folds == fold)
        )
        holdout_features = Ragged(
            np.concatenate(holdout),
            lengths_to_offsets([len(features) for features in holdout]),
        )
        margins[folds == fold] = _margins(
            holdout_features, *_fit_linear(train, is_good[folds != fold], cost)
        )
    ratios, weights, bias = _fit_linear(examples, is_good, cost)
    nonzero_idx = np.flatnonzero(ratios).astype(np.int32)
    return QualityModel(
        nonzero_idx,
        ratios[nonzero_idx],
        weights[nonzero_idx],
        bias,
        *_platt_scaling(margins, is_good).tolist(),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SAMPLE_LIMIT,
    cost: float = 4.0,
) -> QualityModel:
    """Train on a sample of ``docs`` with ``labels (doc_id, label)``, where 1 is good and any other value is bad.

    Training runs in a single task on the n-grams of the bounded sample, and only the model is collected.
    With no labels, every text scores 0.5; if only one class is present, every text is scored as that class.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            table = pa.Table.from_batches(input_batches).sort_by("draw")
            model = _fit_calibrated_model(
                list(Ragged.from_binary(table["features"], np.int32)),
                table["good"].to_numpy(),
                cost,
            )
            for start in range(0, len(model.features) + 1, _FEATURES_PER_ROW):
                chunk = {
                    name: [getattr(model, name)[start:][:_FEATURES_PER_ROW].tobytes()]
                    for name in _FEATURE_DTYPES
                }
                yield pa.record_batch(
                    chunk | {"numbers": [[model.bias, model.slope, model.intercept]]}
                )

    features = map_texts(
        col("text"),
        lambda texts: ngram_indicators(texts).to_binary(),
        "binary",
        _SLICE_BYTES,
    )
    sample_df = labelled_sample(docs, labels, limit).withColumns(
        {"good": col("label") == 1, "features": features}
    )
    schema = "features binary, ratios binary, weights binary, numbers array<double>"
    model_rows = (
        sample_df.drop("text")
        .repartition(1)
        .mapInArrow(fit_partition, schema)
        .collect()
    )
    if not model_rows:
        return _fit_calibrated_model([], np.empty(0, bool), cost)
    arrays = (
        np.frombuffer(b"".join(row[name] for row in model_rows), dtype)
        for name, dtype in _FEATURE_DTYPES.items()
    )
    return QualityModel(*arrays, *model_rows[0].numbers)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all columns. Empty input returns no rows.

    Each row is scored independently on its full text, without truncation. Null text is treated as empty.
    """
    return docs.where(model.score(docs.sparkSession, col("text")) >= min_score)
