"""Build an enhanced suffix array over text fragments and find its maximal repeats.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pairmill.llm.arrays import Ragged, changes, run_offsets, stable_argsort

# Sentinel for a suffix with no preceding byte, or an interval whose suffixes have different ones (left-diverse).
DIVERSE = -1


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Sorted suffixes, each identified by a ``fragment`` index and an ``offset`` into that fragment.

    ``lcp`` is the length of the longest common prefix with the previous suffix, and ``before`` is the preceding byte.
    """

    fragment: np.ndarray
    offset: np.ndarray
    lcp: np.ndarray
    before: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """Repeat ``i`` is ``length[i]`` bytes long and a prefix of exactly the suffixes ``first[i]`` to ``last[i]``."""

    length: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _sort_by_anchor_suffix(
    fragments: Ragged, anchor_offsets: np.ndarray, families: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort fragments by family and by the suffix at their anchor, returning the sort order and the LCP array."""
    lengths = fragments.lengths - anchor_offsets
    width = int(lengths.max()) + 1
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(fragments.values, (0, width)), width
    )
    suffixes = windows[fragments.offsets[:-1] + anchor_offsets] * (
        np.arange(width) < lengths[:, None]
    )
    order = np.lexsort((lengths, suffixes.view(f"S{width}").ravel(), families))
    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.append(
        0, np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    )
    return order, np.where(changes(families[order]), 0, lcp)


def build_suffix_array(
    fragments: Ragged, anchor_offsets: np.ndarray, families: np.ndarray, min_length: int
) -> EnhancedSuffixArray:
    """Sort the suffixes of at least ``min_length`` bytes that start at or before their fragment's anchor offset.

    Suffixes can share a prefix that long only if they have the same family and distance to their anchors, so the
    array has one sorted section per family and distance. Only the anchor suffixes are compared byte by byte. The
    order and LCP values of the suffixes starting one byte earlier are induced from them, and so on.
    """
    order, lcp = _sort_by_anchor_suffix(fragments, anchor_offsets, families)
    lengths, sections = fragments.lengths, []
    for distance in range(int(anchor_offsets.max()) + 1):
        offset = anchor_offsets[order] - distance
        prev_byte = np.where(
            offset > 0,
            fragments.values[fragments.offsets[order] + offset - 1].astype(np.int16),
            DIVERSE,
        )
        meets_min_length = lengths[order] - offset >= min_length
        sections.append(
            np.stack([order, offset, lcp, prev_byte], dtype=np.int32)[
                :, meets_min_length
            ]
        )

        extendable = np.flatnonzero(offset > 0)
        bucket_keys = families[order[extendable]] << 8 | prev_byte[extendable]
        bucket_order = stable_argsort(bucket_keys)
        ranks = extendable[bucket_order]
        same_bucket_idx = np.flatnonzero(~changes(bucket_keys[bucket_order]))
        range_bounds = (
            np.stack(
                [ranks[same_bucket_idx - 1], ranks[same_bucket_idx]], axis=1
            ).ravel()
            + 1
        )
        min_lcp = np.minimum.reduceat(np.append(lcp, 0), range_bounds)[::2]
        order = order[ranks]
        lcp = np.zeros(len(ranks), np.int64)
        lcp[same_bucket_idx] = min_lcp + 1
    return EnhancedSuffixArray(*np.hstack(sections))


def maximal_repeats(
    array: EnhancedSuffixArray,
    lengths: np.ndarray,
    has_duplicates: np.ndarray,
    min_length: int,
) -> Repeats:
    """Return the left-diverse LCP intervals with a common prefix of at least ``min_length`` bytes.

    A single stack-based pass traverses the LCP interval tree bottom-up, propagating the preceding byte from children
    to parents. ``lengths`` holds the fragment lengths. A fragment flagged in ``has_duplicates`` represents several
    identical fragments, so it is itself a repeat.
    """
    lcp = np.where(array.lcp >= min_length, array.lcp, 0)
    # Skip subtrees whose suffixes all have the same preceding byte, since they contain no maximal repeats.
    subtrees = Ragged(lcp, run_offsets(lcp == 0))
    is_left_diverse = (lcp > 0) & (changes(array.before) | (array.before == DIVERSE))
    is_full_duplicate = (array.offset == 0) & has_duplicates[array.fragment]
    ranks = np.flatnonzero(
        subtrees.spread(subtrees.sums(is_left_diverse | is_full_duplicate) > 0)
    )
    dup_lengths = np.where(is_full_duplicate[ranks], lengths[array.fragment[ranks]], 0)
    next_lcp = np.append(lcp[1:], 0)[ranks]

    intervals: list[int] = []
    stack = [[0, 0, DIVERSE]]
    for rank, prev_byte, dup_length, depth in zip(
        *(x.tolist() for x in (ranks, array.before[ranks], dup_lengths, next_lcp))
    ):
        if dup_length:
            intervals += dup_length, rank, rank
        first = rank
        while depth < stack[-1][0]:
            length, first, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else DIVERSE
            if prev_byte == DIVERSE:
                intervals += length, first, rank
        if depth > stack[-1][0]:
            stack.append([depth, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = DIVERSE
    return Repeats(*np.array(intervals, np.int64).reshape(-1, 3).T)
