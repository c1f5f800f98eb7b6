"""Build, summarize and sample the input points of a similarity search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, size, to_json

from pairmill.functions.draws import draw
from pairmill.functions.vectors import is_valid_vector, to_matrix, normalize_rows
from pairmill.settings import RANDOM_SEED

POINTS_SCHEMA = "scope string, id long, threshold double, vector array<float>, resident boolean, seeker boolean"


def build_scope_key(scope_cols: Sequence[str]) -> Column:
    """Serialize the values of ``scope_cols`` into a single string key."""
    return (
        to_json(array(*(col(column).cast("string") for column in scope_cols)))
        if scope_cols
        else lit("")
    )


def to_points(
    df: DataFrame,
    order_col: str,
    dimensions: int,
    threshold: float | Column,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert ``df`` to points, keeping only rows that can match: a valid ``embedding`` and a threshold below 1.

    ``order_col`` is an integer column that uniquely identifies a row within its scope; lower means earlier.
    """
    points = df.select(
        build_scope_key(scope_cols).alias("scope"),
        col(order_col).cast("long").alias("id"),
        lit(threshold).cast("double").alias("threshold"),
        col("embedding").cast("array<float>").alias("vector"),
        lit(True).alias("resident"),
        lit(True).alias("seeker"),
    )
    return points.where(is_valid_vector("vector", dimensions) & (col("threshold") < 1))


def point_metric_exprs() -> dict[str, Column]:
    """Return the aggregate expressions over points needed to fit a grid."""
    return {
        "total": count("*"),
        "residents": count_if("resident"),
        "seekers": count_if("seeker"),
        "dimensions": F.max(size("vector")),
        "threshold": F.min("threshold"),
    }


def sample_unit_vectors(points: DataFrame, total: int, sample_size: int) -> np.ndarray:
    """Return the unit vectors of the ``sample_size`` points with the lowest seeded random keys.

    A pre-filter limits the sort to about twice that many rows.
    """
    sample_key = draw("sample", RANDOM_SEED, "scope", "id")
    prefiltered = points.where(sample_key / 2.0**64 + 0.5 <= 2 * sample_size / total)
    sample = (
        prefiltered.orderBy(sample_key).limit(sample_size).select("vector").toArrow()
    )
    return normalize_rows(to_matrix(sample["vector"].combine_chunks()))
