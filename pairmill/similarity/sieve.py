"""Quantized prefilter that prunes distant unit vectors, testing four pairs per multiplication.

Vectors are quantized to small integers, and four candidates are packed into each double as 13-bit fields. Doubles
represent these sums exactly, so one matrix product yields four squared distances per entry. An offset sets a field's
top bit when the pair is within the search radius. The radius is padded by the quantization error, so there are no
false negatives.
"""

from __future__ import annotations

import math

import numpy as np

_FIELDS, _FIELD_BITS = 4, 13
_FLAG_BIT = 1 << (_FIELD_BITS - 1)
_FIELD_MULTIPLIERS = 1 << (_FIELD_BITS * np.arange(_FIELDS))
_FLAG_MASK = _FLAG_BIT * _FIELD_MULTIPLIERS.sum()
# Adding this to a smaller integer gives a double whose mantissa bits equal that integer.
_MANTISSA_ONE = 2.0**52
# Packed rows per chunk, sized so that their product with a block of queries fits in the CPU cache.
_STRIP_SIZE = 128
# Above this many dimensions, quantization loses too much precision.
MAX_PREFILTER_WIDTH = 256


def _quantization_scale(width: int) -> float:
    """Return the scale that keeps half the squared distance of any two quantized vectors below the flag bit."""
    return math.sqrt(_FLAG_BIT / 2) - math.sqrt(width) / 2 - 0.01


def _quantize(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quantized vectors, their squared norms, and the norms of their quantization errors."""
    scaled = np.multiply(
        unit_vectors, _quantization_scale(unit_vectors.shape[1]), dtype=np.float64
    )
    quantized = np.rint(scaled)
    scaled -= quantized
    return (
        quantized,
        np.einsum("ij,ij->i", quantized, quantized),
        np.sqrt(np.einsum("ij,ij->i", scaled, scaled)),
    )


class QuantizedPrefilter:
    """Bit-packed candidate unit vectors, for queries whose thresholds are at least ``min_similarity``."""

    def __init__(self, unit_vectors: np.ndarray, min_similarity: float) -> None:
        quantized, squared_norms, errors = _quantize(unit_vectors)
        # For a query with error e, (radius + e)^2 / 2 = radius^2 / 2 + radius * e + e^2 / 2. Each term is rounded up.
        radius = (
            _quantization_scale(unit_vectors.shape[1])
            * math.sqrt(2 - 2 * min_similarity)
            + errors
        )
        rows = np.column_stack(
            [
                quantized,
                np.ceil((radius**2 - squared_norms) / 2) + _FLAG_BIT,
                np.ones(len(quantized)),
            ]
        )
        padded = rows[np.arange(-len(rows) % _FIELDS + len(rows)) % len(rows)]
        self._packed = np.tensordot(
            _FIELD_MULTIPLIERS.astype(np.float64),
            padded.reshape(_FIELDS, -1, rows.shape[1]),
            1,
        )
        self._packed[:, -2] += _MANTISSA_ONE

    @staticmethod
    def probes(unit_vectors: np.ndarray, min_similarity: float) -> np.ndarray:
        """Encode query unit vectors, one per column. Fields cannot overflow if ``min_similarity`` is positive."""
        quantized, squared_norms, errors = _quantize(unit_vectors)
        max_radius = (
            _quantization_scale(unit_vectors.shape[1])
            * math.sqrt(2 - 2 * min_similarity)
            + math.sqrt(unit_vectors.shape[1]) / 2
        )
        return np.vstack(
            [
                quantized.T,
                np.ones(len(quantized)),
                np.ceil(max_radius * errors + (errors**2 - squared_norms) / 2),
            ]
        )

    def passes(self, probes: np.ndarray) -> np.ndarray:
        """Return a mask of the queries whose dot product with any candidate may reach the minimum similarity."""
        flags = np.zeros(probes.shape[1], dtype=np.int64)
        for start in range(0, len(self._packed), _STRIP_SIZE):
            flags |= np.bitwise_or.reduce(
                (self._packed[start : start + _STRIP_SIZE] @ probes).view(np.int64),
                axis=0,
            )
        return flags & _FLAG_MASK != 0
