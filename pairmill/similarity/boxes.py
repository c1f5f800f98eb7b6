"""Exact routing for uniformly distributed vectors, using the pigeonhole principle over blocks of coordinates.

Unit vectors with cosine similarity above t have a squared distance below 2 - 2t. If the coordinates are split into
m blocks, the squared distance is therefore below (2 - 2t) / m in at least one block. Each block is partitioned into
a grid of boxes. A vector is indexed in one box per block and probes all boxes within that reduced radius. In a
low-dimensional block, a small radius prunes most of the space, which pivots cannot do in high dimensions.

This is multi-index hashing (Norouzi, Punjani and Fleet, 2012) with Euclidean instead of Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from pairmill.functions.vectors import normalize_rows
from pairmill.similarity.routing import VISIT_COST, CellLayout, SearchSizing

_BLOCK_COUNTS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)
_MAX_BOXES = 1 << 20
_TRIAL_SEEKERS, _TRIAL_RESIDENTS = 32, 4_096
# Coordinates are quantized to multiples of this value so distances are exact and identical across tasks.
_RESOLUTION = 2.0**-20
# Added to the search radius; covers twice the quantization error.
_TOLERANCE = 1e-5


@dataclass(frozen=True, eq=False)
class _Block:
    """A subspace with orthonormal ``axes`` and per-axis bin ``edges`` running from -inf to +inf."""

    axes: np.ndarray
    edges: list[np.ndarray]

    @classmethod
    def cut(
        cls, axes: np.ndarray, means: np.ndarray, stddevs: np.ndarray, num_splits: int
    ) -> _Block:
        """Build a block by repeatedly doubling the bin count of the axis with the widest bins.

        Edges are normal quantiles, so normally distributed values fill the bins of an axis equally.
        """
        bin_counts = np.ones(len(axes), int)
        for _ in range(num_splits):
            bin_counts[np.argmax(stddevs / bin_counts)] *= 2
        edges = [
            np.array(
                [
                    -np.inf,
                    *NormalDist(means[axis], stddevs[axis]).quantiles(bin_counts[axis]),
                    np.inf,
                ]
            )
            for axis in np.flatnonzero(bin_counts > 1)
        ]
        return cls(axes[bin_counts > 1], edges)

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.round(unit_vectors @ self.axes.T / _RESOLUTION) * _RESOLUTION

    def intervals(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of each vector, per axis."""
        return [
            edges.searchsorted(values) - 1
            for edges, values in zip(self.edges, self.coordinates(unit_vectors).T)
        ]

    def gaps(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the squared distance from each vector to each bin, per axis."""
        for edges, values in zip(
            self.edges, self.coordinates(unit_vectors).T[:, :, None]
        ):
            yield (values - np.clip(values, edges[:-1], edges[1:])) ** 2

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(
            self.intervals(unit_vectors), [len(edges) - 1 for edges in self.edges]
        )

    def within(
        self, unit_vectors: np.ndarray, budgets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, box) pairs within each row's squared-distance budget, pruning branches that exceed it."""
        rows = np.arange(len(unit_vectors))
        boxes = np.zeros(len(unit_vectors), np.int64)
        for sq_dists in self.gaps(unit_vectors):
            remaining = budgets[:, None] - sq_dists[rows]
            branch, bin_idx = np.nonzero(remaining >= 0)
            rows = rows[branch]
            boxes = boxes[branch] * sq_dists.shape[1] + bin_idx
            budgets = remaining[branch, bin_idx]
        return rows, boxes


@dataclass(frozen=True, eq=False)
class _Boxes:
    blocks: list[_Block]
    halvings: int
    cost: float = 0.0

    @property
    def overlapping(self) -> bool:
        return len(self.blocks) > 1

    @property
    def most_visits(self) -> int:
        return len(self.blocks) << self.halvings

    def _budgets(self, thresholds: np.ndarray) -> np.ndarray:
        return (
            np.sqrt((2 - 2 * np.minimum(thresholds, 1)) / len(self.blocks)) + _TOLERANCE
        ) ** 2

    def memberships(
        self, unit_vectors: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        assignments = []
        for block_idx, block in enumerate(self.blocks):
            rows, boxes = block.within(unit_vectors, self._budgets(thresholds))
            assignments.append(
                (
                    rows,
                    boxes + (block_idx << self.halvings),
                    boxes == block.homes(unit_vectors)[rows],
                )
            )
        rows, cells, is_home = map(np.concatenate, zip(*assignments))
        row_order = np.argsort(rows, kind="stable")
        return rows[row_order], cells[row_order], is_home[row_order]

    def first_meeting(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that are closest in the block containing ``cell``, for deduplication.

        Similar vectors are guaranteed to be compared in the block where they are closest.
        """
        left, right, current_idx = (
            normalize_rows(left),
            normalize_rows(right),
            cell >> self.halvings,
        )

        def compute_sq_dists(block: _Block) -> np.ndarray:
            x = block.coordinates(left)
            y = block.coordinates(right)
            return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T

        sq_dists = compute_sq_dists(self.blocks[current_idx])
        is_closest = np.ones((len(left), len(right)), dtype=bool)
        for block_idx, block in enumerate(self.blocks):
            is_closest &= (
                sq_dists < compute_sq_dists(block)
                if block_idx < current_idx
                else sq_dists <= compute_sq_dists(block)
            )
        return is_closest

    def trial(self, sample: np.ndarray, threshold: float) -> tuple[float, float]:
        """Estimate the mean number of boxes probed per vector and of comparisons per pair from ``sample``."""
        queries = sample[-_TRIAL_SEEKERS:]
        candidates = sample[:_TRIAL_RESIDENTS]
        budgets = self._budgets(np.full(len(queries), threshold))
        mean_probes = 0.0
        comparison_rate = 0.0
        for block in self.blocks:
            mean_probes += len(block.within(queries, budgets)[0]) / len(queries)
            box_sq_dists = sum(
                sq_dists[:, bins]
                for sq_dists, bins in zip(
                    block.gaps(queries), block.intervals(candidates)
                )
            )
            comparison_rate += np.mean(box_sq_dists <= budgets[:, None])
        return mean_probes, comparison_rate


@dataclass(frozen=True)
class BoxRouting:
    """Exact routing using grids over blocks of the sample's principal axes. No similar pair is missed.

    More blocks shrink the search radius, but each block adds its own comparisons. Finer grids reduce comparisons,
    but replicate a vector to more boxes. Both are tuned on the sample, which affects only the cost, not the result.
    """

    visit_cost: float = VISIT_COST
    complete = True

    def fit(self, sample: np.ndarray, extent: SearchSizing) -> CellLayout:
        centroid = sample.mean(axis=0)
        variances, axes = np.linalg.eigh(
            (sample - centroid).T @ (sample - centroid) / len(sample)
        )
        axes, stddevs = axes.T[::-1], np.sqrt(
            np.maximum(variances[::-1], _RESOLUTION**2)
        )
        best = _Boxes([], 0, math.inf)
        for num_blocks in (count for count in _BLOCK_COUNTS if count <= len(axes)):
            # Assign axes round-robin so each block gets a similar share of the variance.
            subspaces = [
                (
                    axes[i::num_blocks],
                    axes[i::num_blocks] @ centroid,
                    stddevs[i::num_blocks],
                )
                for i in range(num_blocks)
            ]
            for num_splits in range(2, (_MAX_BOXES // num_blocks).bit_length(), 2):
                boxes = _Boxes(
                    [_Block.cut(*subspace, num_splits) for subspace in subspaces],
                    num_splits,
                )
                mean_probes, comparison_rate = boxes.trial(sample, extent.threshold)
                cost = (
                    mean_probes * self.visit_cost + comparison_rate * extent.comparisons
                )
                if cost < best.cost:
                    best = replace(boxes, cost=cost)
                if mean_probes * self.visit_cost >= best.cost:
                    break
        return best
