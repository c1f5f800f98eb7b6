"""Persist a fitted model as a single JSON file, so later batches and streams are scored exactly like the first.

Supports whitening projections, cluster centroids and toxicity models. Model size is bounded regardless of the
training data. Numbers round-trip bit for bit, and loading never executes code from the file.
"""

from __future__ import annotations

from dataclasses import fields
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from pairmill.llm.clustering import Centroids
from pairmill.llm.lexicon import Lexicon
from pairmill.llm.toxicity import TailDistribution, ToxicityModel
from pairmill.llm.whitening import Projection
from pairmill.sources.files import read_json, write_json

Model = Projection | ToxicityModel | Centroids
_KINDS = {
    "projection": Projection,
    "toxicity": ToxicityModel,
    "lexicon": Lexicon,
    "tail": TailDistribution,
}


def _serialize(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "kind": "array",
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    for kind, cls in _KINDS.items():
        if isinstance(value, cls):
            return {
                "kind": kind,
                "parts": {
                    field.name: _serialize(getattr(value, field.name))
                    for field in fields(cls)
                },
            }
    return value


def _deserialize(value: Any) -> Any:
    if not isinstance(value, dict):
        return value
    if value["kind"] == "array":
        return np.array(value["values"], value["type"]).reshape(value["shape"])
    return _KINDS[value["kind"]](
        **{
            name: _deserialize(field_value)
            for name, field_value in value["parts"].items()
        }
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write the model to a new file. Raises :class:`OSError` if ``path`` already exists."""
    write_json(spark, path, _serialize(model))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. A whitening model loads as its projection, without training data."""
    return _deserialize(read_json(spark, path))
