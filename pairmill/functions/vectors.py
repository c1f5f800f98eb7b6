"""Embedding utilities: validation, Arrow/NumPy conversion, normalization and cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
)


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither infinite nor NaN (which Spark orders above infinity); null for null input."""
    return F.abs(value) < float("inf")


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check whether the vector is nonzero and has exactly ``dimensions`` elements, all finite; never returns null."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # array_contains returns null instead of false if there is no match and the array contains a null.
    no_missing = ~array_contains(vector, lit(float("nan")).cast("float"))
    all_finite = is_finite(min_value) & is_finite(max_value)
    is_valid = (
        (size(vector) == dimensions)
        & no_missing
        & all_finite
        & ((max_value != 0) | (min_value != 0))
    )
    return coalesce(is_valid, lit(False))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of equal-length Arrow lists, one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    matrix = np.asarray(matrix, dtype=np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of ``left`` and ``right`` in double precision."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    squared_norm_products = np.outer(
        np.einsum("ij,ij->i", left, left), np.einsum("ij,ij->i", right, right)
    )
    return np.clip(left @ right.T / np.sqrt(squared_norm_products), -1.0, 1.0)
