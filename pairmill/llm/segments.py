"""Find all maximal scoring segments in a batch of sequences in linear time (Ruzzo and Tompa, ISMB 1999).

A segment is maximal if every proper subsegment has a lower score and no segment containing it has that property.
Maximal segments never overlap, and they start and end with a positive score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pairmill.llm.arrays import Ragged, lengths_to_offsets


class Segments(NamedTuple):
    """Segments ordered by position. Segment i is ``values[starts[i]:ends[i]]`` of the input, with sum ``scores[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


class _Candidate(NamedTuple):
    """A candidate segment with prefix sums ``low`` at its start and ``high`` at its end.

    ``lower`` is the index of the nearest preceding candidate in the row with a smaller ``low``, or -1 if there is none.
    """

    start: int
    end: int
    low: int
    high: int
    lower: int


def _positive_runs(scores: Ragged) -> tuple[np.ndarray, np.ndarray]:
    is_positive = scores.values > 0
    continues_run = np.zeros(len(is_positive) + 1, bool)
    continues_run[1:-1] = is_positive[1:] & is_positive[:-1]
    continues_run[scores.offsets] = False
    return (
        np.flatnonzero(is_positive > continues_run[:-1]),
        np.flatnonzero(is_positive > continues_run[1:]) + 1,
    )


def maximal_segments(scores: Ragged) -> Segments:
    """Return the maximal segments of each row of integer scores. The scan only iterates over positive runs."""
    prefix_sums = lengths_to_offsets(scores.values)
    starts, ends = _positive_runs(scores)
    row_starts = scores.offsets[np.searchsorted(scores.offsets, starts, "right") - 1]
    runs = zip(
        *(
            column.tolist()
            for column in (
                row_starts,
                starts,
                ends,
                prefix_sums[starts],
                prefix_sums[ends],
            )
        )
    )
    candidates: list[_Candidate] = []
    for row_start, start, end, low, high in runs:
        prev_idx = (
            len(candidates) - 1
            if candidates and candidates[-1].start >= row_start
            else -1
        )
        while prev_idx >= 0 and candidates[prev_idx].low >= low:
            prev_idx = candidates[prev_idx].lower
        # A candidate with smaller prefix sums at both ends scores higher if extended to here, so merge it and all
        # later candidates into this one.
        while prev_idx >= 0 and candidates[prev_idx].high < high:
            prev = candidates[prev_idx]
            del candidates[prev_idx:]
            start = prev.start
            low = prev.low
            prev_idx = prev.lower
        candidates.append(_Candidate(start, end, low, high, prev_idx))
    columns = _Candidate(
        *np.array(candidates, np.int64).reshape(-1, len(_Candidate._fields)).T
    )
    return Segments(columns.start, columns.end, columns.high - columns.low)
