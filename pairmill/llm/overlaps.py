"""Vectorized suffix filtering and exact overlap counts for pairs of sorted sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from pairmill.llm.arrays import Ragged, changes, lengths_to_offsets, run_offsets

SUFFIX_DEPTH = 2
_LOOKUPS_PER_STEP = 1 << 20

# For each pair, the start and end indices of a slice of one of its sets in the flattened array of all sets.
IndexRanges = tuple[np.ndarray, np.ndarray]


class SortedSets:
    """Sets indexed by row, stored as sorted (row, rank) keys so that one vectorized binary search covers all pairs."""

    def __init__(self, sets: Ragged):
        self._elements, ranks = np.unique(sets.values, return_inverse=True)
        self._ranks = Ragged(ranks, sets.offsets)
        self._keys = sets.spread(np.arange(len(sets))) << 32 | ranks

    def _find(
        self, rows: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        search_keys = rows << 32 | ranks
        positions = self._keys.searchsorted(search_keys)
        return positions, self._keys.take(positions, mode="clip") == search_keys

    def whole(self, rows: np.ndarray) -> IndexRanges:
        """Return the full index range of each set in ``rows``."""
        return self._ranks.offsets[rows], self._ranks.offsets[rows + 1]

    def hamming_bounds(
        self,
        x: np.ndarray,
        x_ranges: IndexRanges,
        y_ranges: IndexRanges,
        depth: int = SUFFIX_DEPTH,
    ) -> np.ndarray:
        """Return lower bounds on the Hamming distance between pairs of slices that span the same value range.

        Both slices are split at the middle element of the second. The parts on each side of that pivot differ by
        at least the difference in their lengths.
        """
        (x_start, x_end), (y_start, y_end) = x_ranges, y_ranges
        length_diff = np.abs((x_end - x_start) - (y_end - y_start))
        if not depth:
            return length_diff
        y_pivot = (y_start + y_end) // 2
        x_pivot, found = self._find(x, self._ranks.values.take(y_pivot, mode="clip"))
        left_bound = self.hamming_bounds(
            x, (x_start, x_pivot), (y_start, y_pivot), depth - 1
        )
        right_bound = self.hamming_bounds(
            x, (x_pivot + found, x_end), (y_pivot + 1, y_end), depth - 1
        )
        return np.where(
            (x_start < x_end) & (y_start < y_end),
            left_bound + ~found + right_bound,
            length_diff,
        )

    def overlap_bounds(
        self, x: np.ndarray, y: np.ndarray, common_elements: np.ndarray
    ) -> np.ndarray:
        """Return the suffix filter's upper bound on each pair's overlap, using the suffixes after a common element."""
        (x_start, x_end), (y_start, y_end) = self.whole(x), self.whole(y)
        x_suffix, y_suffix = (
            self._find(rows, self._elements.searchsorted(common_elements))[0] + 1
            for rows in (x, y)
        )
        min_hamming = self.hamming_bounds(x, (x_suffix, x_end), (y_suffix, y_end))
        return (
            np.minimum(x_suffix - x_start, y_suffix - y_start)
            + (x_end - x_suffix + y_end - y_suffix - min_hamming) // 2
        )

    def overlaps(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of sets."""
        counts = np.empty(len(x), np.int64)
        batch_ids = lengths_to_offsets(self._ranks.lengths[y])[:-1] // _LOOKUPS_PER_STEP
        for start, end in pairwise(run_offsets(changes(batch_ids)).tolist()):
            probe_ranks = self._ranks.take(y[start:end])
            counts[start:end] = probe_ranks.sums(
                self._find(probe_ranks.spread(x[start:end]), probe_ranks.values)[1]
            )
        return counts
