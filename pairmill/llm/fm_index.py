"""An FM-index over a sequence of integers (Ferragina and Manzini, FOCS 2000) with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from pairmill.llm.arrays import Ragged, changes, ranges, stable_argsort

SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector that stores a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).view(np.uint64) & 1).astype(
            bool
        )

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (places & 63).view(np.uint64)) - 1
        return self._ones_before[places >> 6] + np.bitwise_count(
            self._words[places >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with all nodes of a level in one bit vector, the layout known as a wavelet matrix.

    It partitions on the least significant bit first, so the symbols are sorted after the last level. A traversal
    therefore ends at the number of smaller symbols plus the rank, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def smaller_plus_rank(
        self, places: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the symbol's occurrences before each position.

        ``symbols`` defaults to the symbols stored at those positions.
        """
        for level, bits in enumerate(self._levels):
            ones_before = bits.rank(places)
            is_one = bits[places] if symbols is None else symbols >> level & 1
            places = np.where(is_one, bits.zeros + ones_before, places - ones_before)
        return places


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be smaller than all others.

    Each pass sorts only the suffixes that are still tied.
    """
    order = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = order.copy()
    suffixes = order.copy()
    keys = symbols
    depth = 1
    while len(tied):
        by_key = stable_argsort(keys)
        order[tied] = suffixes = suffixes[by_key]
        is_run_start = changes(keys[by_key])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + depth]
        depth = 2 * depth
    return order


class FmIndex:
    """Counts and locates phrases in a sequence of positive integers without storing it or its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._positions = suffixes[is_sampled]

    def search(self, phrases: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search and return each phrase's first matching suffix array index and its match count."""
        bounds = np.zeros((2, len(phrases)), np.int64)
        has_unknown_symbol = (
            phrases.sums((phrases.values < 1) | (phrases.values > self._largest)) > 0
        )
        active = np.flatnonzero(~has_unknown_symbol & (phrases.lengths > 0))
        bounds[1, active], cursor = self._size, phrases.offsets[1:][active] - 1
        while len(active):
            bounds[:, active] = first, end = self._transform.smaller_plus_rank(
                bounds[:, active], phrases.values[cursor]
            )
            still_active = (first < end) & (cursor > phrases.offsets[active])
            active = active[still_active]
            cursor = cursor[still_active] - 1
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, phrases: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match by following the LF mapping to a sampled position."""
        first, counts = self.search(phrases)
        rows = ranges(first, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.smaller_plus_rank(rows[~is_sampled])
            steps = steps + 1
        return np.repeat(np.arange(len(phrases)), counts), positions
