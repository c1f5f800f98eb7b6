"""Quantize embeddings to integer vectors so that sums and distances do not depend on summation order."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    forall,
    from_json,
    lit,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

STEPS_PER_UNIT = 256


def quantize_embeddings(
    embeddings: DataFrame, scale: int = STEPS_PER_UNIT
) -> DataFrame:
    """Quantize ``embeddings (vec_id, embedding)`` to ``vec_id, x``, mapping each component c to ``floor(scale * c)``.

    Vectors that are null or contain a null, infinite or NaN component are dropped. Other columns are not read.
    """
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    quantized = transform(vector, lambda component: floor(component * float(scale)))
    return embeddings.where(is_finite).select("vec_id", quantized.alias("x"))


def array_literal(values: Sequence, data_type: str = "array<long>") -> Column:
    """Build a literal column from a nested list. Passing it as JSON takes one JVM call instead of one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the exact squared Euclidean distance between two integer vectors, or null if it overflows a long."""
    diffs = zip_with(left, right, try_subtract)
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
