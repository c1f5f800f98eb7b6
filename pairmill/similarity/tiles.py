"""Compare the vectors within one tile. This is the only part of the search that runs in NumPy.

A tile is an Arrow batch sorted by ``id``. Its query rows (``seeker``) are matched against its candidate
rows (``resident``); a row can be both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from pairmill.functions.vectors import (
    cosine_similarities,
    to_lists,
    to_matrix,
    normalize_rows,
)
from pairmill.similarity.routing import CellLayout
from pairmill.similarity.sieve import MAX_PREFILTER_WIDTH, QuantizedPrefilter

_SEEKER_BLOCK = 512
# The first candidate block is small, because a query in a dense cluster needs only the first few candidates.
_FIRST_RESIDENT_BLOCK = 128
_RESIDENT_BLOCK = 2_048
# Pairs per chunk, sized so that their upper bounds fit in the CPU cache.
_STRIP_PAIRS = 1 << 17
_SAMPLE = 512
# Most blocks yield only a link or two, so one Arrow batch per block would cost more than computing the cosines.
_LINKS_PER_BATCH = 8_192
# Below this many pairs, brute-force comparison is faster than fitting a prefilter.
_LEAST_SCREENED = 1 << 22
# Minimum comparisons per vector needed to amortize packing for the quantized prefilter.
_LEAST_SIEVED = 4_096
# Approximate cost of storing and scanning one upper bound, measured in multiplications.
_BOUND_COST = 14
# Tolerance well above the error of a single-precision dot product of unit vectors.
_SLACK = 1e-3


def _shortened(vectors: np.ndarray, axes: np.ndarray | None) -> np.ndarray:
    """Normalize the vectors, project them onto orthonormal ``axes`` and append the residual norm.

    The dot product of two results is an upper bound on the cosine similarity of the original vectors.
    """
    if axes is None:
        return normalize_rows(vectors).astype(np.float32)
    vectors = vectors.astype(np.float64)
    projected = (
        vectors @ axes / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    )
    residual_norms = np.sqrt(
        np.maximum(1 - np.einsum("ij,ij->i", projected, projected), 0)
    )
    return np.column_stack([projected, residual_norms]).astype(np.float32)


def _sample_vectors(
    vectors: np.ndarray, rows: np.ndarray, max_samples: int
) -> np.ndarray:
    return vectors[rows[:: math.ceil(len(rows) / max_samples)]]


def _select_prefilter(
    vectors: np.ndarray,
    seekers: np.ndarray,
    residents: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray | None, bool]:
    """Return the fewest principal axes with almost no false positives on a sample, and whether to quantize first."""
    dimensions = vectors.shape[1]
    num_pairs = len(seekers) * len(residents)
    if num_pairs < _LEAST_SCREENED:
        return None, False
    sample_size = min(_SAMPLE, math.isqrt(num_pairs) // 8)
    left = _sample_vectors(vectors, seekers, sample_size)
    right = _sample_vectors(vectors, residents, sample_size)
    axes = np.eye(dimensions)
    if num_pairs >= dimensions**3:
        sample = normalize_rows(np.vstack([left, right]))
        sample -= sample.mean(axis=0)
        axes = np.linalg.eigh(sample.T @ sample).eigenvectors[:, ::-1]

    def get_top_axes(width: int) -> np.ndarray | None:
        return axes[:, :width].copy() if width < dimensions else None

    def estimate_pass_rate(top_axes: np.ndarray | None) -> float:
        return (
            np.count_nonzero(
                _shortened(left, top_axes) @ _shortened(right, top_axes).T
                > min_similarity
            )
            / len(left)
            / len(right)
        )

    max_pass_rate = estimate_pass_rate(None) + 1e-4
    widths = (dimensions * sixteenths // 16 for sixteenths in (2, 3, 4, 6, 8, 10, 12))
    baseline_width = next(
        (
            width
            for width in widths
            if estimate_pass_rate(get_top_axes(width)) <= max_pass_rate
        ),
        dimensions,
    )
    best_config = (get_top_axes(baseline_width), False)
    lowest_cost = baseline_width + _BOUND_COST
    if min_similarity <= 0 or min(len(seekers), len(residents)) < _LEAST_SIEVED:
        return best_config

    # Quantizing halves the cost per axis but needs more axes, and queries that pass still need the upper-bound check.
    sample_block = _sample_vectors(vectors, residents, _RESIDENT_BLOCK)
    for width in range(
        baseline_width,
        min(dimensions + 1, MAX_PREFILTER_WIDTH),
        math.ceil(dimensions / 16),
    ):
        if (width + _BOUND_COST) / 2 >= lowest_cost:
            break
        top_axes = get_top_axes(width)
        passed = QuantizedPrefilter(
            _shortened(sample_block, top_axes), min_similarity
        ).passes(QuantizedPrefilter.probes(_shortened(left, top_axes), min_similarity))
        if (cost := (width + _BOUND_COST) * (1 / 2 + passed.mean())) < lowest_cost:
            best_config, lowest_cost = (top_axes, True), cost
    return best_config


def _suspects(
    short: np.ndarray,
    seekers: np.ndarray,
    residents: np.ndarray,
    floors: np.ndarray,
    earlier_only: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate rows of all pairs whose upper bound exceeds the query's value in ``floors``."""
    query_matrix = np.ascontiguousarray(short[seekers].T)
    candidate_matrix = short.take(residents, axis=0)
    chunk_size = _STRIP_PAIRS // len(seekers)
    if chunk_size >= len(residents):
        pair_mask = query_matrix.T @ candidate_matrix.T > floors[:, None]
        if earlier_only and residents[-1] >= seekers[0]:
            pair_mask &= residents < seekers[:, None]
        return seekers[pair_mask.any(axis=1)], residents[pair_mask.any(axis=0)]
    query_mask = np.zeros(len(seekers), dtype=bool)
    candidate_mask = np.zeros(len(residents), dtype=bool)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(residents), chunk_size)
    ):
        bounds = candidate_matrix[chunk] @ query_matrix
        if earlier_only and residents[chunk][-1] >= seekers[0]:
            bounds[residents[chunk, None] >= seekers] = -np.inf
        if len(hits := (bounds.max(axis=0) > floors).nonzero()[0]):
            query_mask[hits], candidate_mask[chunk] = True, (
                bounds[:, hits] > floors[hits]
            ).any(axis=1)
    return seekers[query_mask], residents[candidate_mask]


def _iter_similarity_blocks(
    tile: pa.RecordBatch,
    earlier_only: bool = True,
    active_mask: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query rows, candidate rows and their cosine similarities, with ``-inf`` for dissimilar pairs.

    Blocks are pruned with a cheap upper bound, and only the remaining rows are compared in double precision.
    In a large tile, an even cheaper quantized prefilter first removes queries that cannot match anything in a block.
    Candidates are scanned in id order. The caller may clear a row in ``active_mask`` to stop that query early.
    """
    if tile.num_rows == 1:
        return
    thresholds = tile["threshold"].to_numpy()
    vectors = to_matrix(tile["vector"])
    all_candidates = np.flatnonzero(tile["resident"].to_numpy(zero_copy_only=False))
    all_queries = np.flatnonzero(tile["seeker"].to_numpy(zero_copy_only=False))
    if not (len(all_candidates) and len(all_queries)):
        return
    relaxed_thresholds = (thresholds - _SLACK).astype(np.float32)
    min_similarity = float(relaxed_thresholds.min())
    axes, use_quantization = _select_prefilter(
        vectors, all_queries, all_candidates, min_similarity
    )

    def split_blocks(
        rows: np.ndarray, first_size: int, block_size: int
    ) -> list[np.ndarray]:
        return np.split(rows, range(first_size, len(rows), block_size))

    projected = np.vstack(
        [
            _shortened(block, axes)
            for block in split_blocks(vectors, _SEEKER_BLOCK, _SEEKER_BLOCK)
        ]
    )
    candidate_blocks = split_blocks(
        all_candidates, _FIRST_RESIDENT_BLOCK, _RESIDENT_BLOCK
    )
    prefilters = [
        (
            QuantizedPrefilter(projected[candidates], min_similarity)
            if use_quantization
            else None
        )
        for candidates in candidate_blocks
    ]
    for queries in split_blocks(all_queries, _SEEKER_BLOCK, _SEEKER_BLOCK):
        probes = None
        for candidates, prefilter in zip(candidate_blocks, prefilters):
            if (
                active_mask is not None
                and not (is_active := active_mask[queries]).all()
            ):
                queries = queries[is_active]
                probes = None if probes is None else probes[:, is_active]
            if not len(queries) or (earlier_only and candidates[0] >= queries[-1]):
                break
            filtered_queries = queries
            if prefilter:
                probes = (
                    QuantizedPrefilter.probes(projected[queries], min_similarity)
                    if probes is None
                    else probes
                )
                if not len(filtered_queries := queries[prefilter.passes(probes)]):
                    continue
            eligible_candidates = (
                candidates[: candidates.searchsorted(queries[-1])]
                if earlier_only
                else candidates
            )
            rows, columns = _suspects(
                projected,
                filtered_queries,
                eligible_candidates,
                relaxed_thresholds[filtered_queries],
                earlier_only,
            )
            if len(rows):
                similarities = cosine_similarities(vectors[rows], vectors[columns])
                is_similar = similarities > thresholds[rows, None]
                if earlier_only:
                    is_similar &= columns < rows[:, None]
                if is_similar.any():
                    yield rows, columns, np.where(is_similar, similarities, -np.inf)


def find_similar_pairs(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pair each query with every earlier similar candidate, yielding ``first_id``, ``second_id`` and ``cosine``."""
    ids = tile["id"].to_numpy()
    for queries, candidates, block in _iter_similarity_blocks(tile):
        rows, columns = np.nonzero(np.isfinite(block))
        yield pa.record_batch(
            {
                "first_id": ids[candidates[columns]],
                "second_id": ids[queries[rows]],
                "cosine": block[rows, columns],
            }
        )


def first_links(
    tile: pa.RecordBatch, partners: int, earlier_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``partners`` neighbors per query as ``scope``, ``id``, ``partner`` and ``gap``.

    If a query has more, only the first few are listed, followed by one with ``gap`` set to mark the list as
    truncated from that id on. The query stops there, so a dense cluster of near-duplicates takes linear
    time and space.
    """
    ids = tile["id"].to_numpy()
    match_counts = np.zeros(len(ids), dtype=np.int32)
    active_mask = np.ones(len(ids), dtype=bool)
    partners = min(partners, len(ids))
    buffer, num_buffered = [], 0

    def build_batch() -> pa.RecordBatch:
        query_rows, neighbor_rows, gaps = map(np.concatenate, zip(*buffer))
        return pa.record_batch(
            {
                "scope": tile["scope"].take(query_rows),
                "id": ids[query_rows],
                "partner": ids[neighbor_rows],
                "gap": gaps,
            }
        )

    for queries, candidates, block in _iter_similarity_blocks(
        tile, earlier_only, active_mask
    ):
        is_similar = block > -np.inf
        ranks = match_counts[queries, None] + is_similar.cumsum(axis=1, dtype=np.int32)
        is_truncated = ranks[:, -1] > partners
        limits = np.where(
            is_truncated, np.maximum(match_counts[queries], partners // 16), partners
        )
        rows, columns = np.nonzero(is_similar & (ranks <= limits[:, None] + 1))
        match_counts[queries], active_mask[queries] = ranks[:, -1], ~is_truncated
        buffer.append(
            (queries[rows], candidates[columns], ranks[rows, columns] > limits[rows])
        )
        if (num_buffered := num_buffered + len(rows)) >= _LINKS_PER_BATCH:
            yield build_batch()
            buffer, num_buffered = [], 0
    if buffer:
        yield build_batch()


def count_similar_pairs(
    tile: pa.RecordBatch, thresholds: Sequence[float], cells: CellLayout
) -> Iterator[pa.RecordBatch]:
    """Yield each matched row's ``id``, its ``best`` cosine and its count of ``links`` to earlier rows per threshold."""
    cell = tile["cell"][0].as_py()
    vectors = to_matrix(tile["vector"])
    max_similarity = np.full(tile.num_rows, -np.inf)
    link_counts = np.zeros((tile.num_rows, len(thresholds)), dtype=np.int64)
    for queries, candidates, block in _iter_similarity_blocks(tile):
        max_similarity[queries] = np.maximum(max_similarity[queries], block.max(axis=1))
        max_similarity[candidates] = np.maximum(
            max_similarity[candidates], block.max(axis=0)
        )
        block[~cells.first_meeting(cell, vectors[queries], vectors[candidates])] = (
            -np.inf
        )
        link_counts[queries] += np.stack(
            [(block > threshold).sum(axis=1) for threshold in thresholds], axis=1
        )
    has_match = np.isfinite(max_similarity)
    yield pa.record_batch(
        {
            "id": tile["id"].to_numpy()[has_match],
            "best": max_similarity[has_match],
            "links": to_lists(link_counts[has_match]),
        }
    )


def duplicates_in_scope(points: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deduplicate a small scope in memory, yielding ``scope``, ``id`` and ``duplicate_of`` for the rows to drop."""
    if points.num_rows == 1:
        return
    vectors = to_matrix(points["vector"])
    is_duplicate_of = np.tril(
        cosine_similarities(vectors, vectors) > points["threshold"].to_numpy()[:, None],
        k=-1,
    )
    for row in np.flatnonzero(is_duplicate_of.any(axis=1)):
        if is_duplicate_of[row].any():
            is_duplicate_of[:, row] = False
    duplicate_rows = np.flatnonzero(is_duplicate_of.any(axis=1))
    if len(duplicate_rows):
        original_ids = points["id"].take(is_duplicate_of[duplicate_rows].argmax(axis=1))
        yield points.select(["scope", "id"]).take(duplicate_rows).append_column(
            "duplicate_of", original_ids
        )
