"""Route each vector only to the cells that can contain a similar vector.

A vector probes all of its cells as a query (seeker), and is indexed as a candidate (resident) in its home cells.
A *routing* fits a cell layout to a bounded sample, choosing among several layouts by estimated cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, product
from typing import Protocol

import numpy as np

from pairmill.functions.vectors import normalize_rows
from pairmill.settings import RANDOM_SEED

MAX_SAMPLE = 16_384
# Approximate cost, in comparisons, of replicating a vector to one more cell.
VISIT_COST = 2_500
SAMPLE_PER_PIVOT = 15
_PROBES = 512
# Below this many comparisons per vector, running the search is faster than finding a better layout.
_ACCEPTABLE_COST = 64 * VISIT_COST
# Approximate cost, in comparisons, of ranking one more direction for a vector.
_DIRECTION_COST = 5
_DIRECTION_COUNTS = [1 << power for power in range(6, 14)]
_TRIAL_PAIRS = 8_192
_PRODUCTS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class SearchSizing:
    """Sizing parameters for a search: point counts of the largest scope, minimum threshold and rows per tile."""

    residents: int
    seekers: int
    threshold: float
    tile_rows: int

    @property
    def count(self) -> int:
        return max(self.residents, self.seekers)

    @property
    def comparisons(self) -> float:
        """The number of comparisons per point in a brute-force search."""
        return self.residents * self.seekers / (self.residents + self.seekers)


class CellLayout(Protocol):
    """A cell layout, small enough to be serialized with every task."""

    # Estimated cost per vector, in comparisons.
    cost: float
    # Whether a pair of vectors can be compared in more than one cell.
    overlapping: bool
    # Maximum number of cells a vector can be routed to.
    most_visits: int

    def memberships(
        self, unit_vectors: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of row index, cell id and home-cell flag, sorted by row index."""

    def first_meeting(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (left, right) pairs in ``cell`` that are not compared in any earlier cell."""


class Routing(Protocol):
    """A strategy for building a cell layout."""

    # Whether the routing is exact, i.e. every similar pair is guaranteed to be compared.
    complete: bool

    def fit(self, sample: np.ndarray, extent: SearchSizing) -> CellLayout:
        """Fit a cell layout to ``sample``, a randomly ordered subset of the points' unit vectors."""


@dataclass(frozen=True, eq=False)
class VoronoiCells:
    """A layout with one Voronoi cell per unit vector in ``pivots``."""

    pivots: np.ndarray
    cost: float = 0.0
    overlapping = False

    @property
    def most_visits(self) -> int:
        return len(self.pivots)

    def memberships(
        self, unit_vectors: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        similarities = unit_vectors @ self.pivots.T
        home_cells = similarities.argmax(axis=1)
        margin = similarities.max(axis=1, keepdims=True) - similarities
        pivot_distance = np.sqrt(
            np.maximum(2 - 2 * self.pivots[home_cells] @ self.pivots.T, 0)
        )
        radius = np.sqrt(1 - np.clip(thresholds, 0, 1) ** 2)
        rows, cells = np.nonzero(margin <= radius[:, None] * pivot_distance + 1e-6)
        return rows, cells, cells == home_cells[rows]

    def first_meeting(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return np.ones((len(left), len(right)), dtype=bool)


@dataclass(frozen=True)
class PivotRouting:
    """Exact routing using Voronoi cells (Das Sarma, He and Chaudhuri, 2014). No similar pair is missed.

    A vector is indexed in the cell of its nearest pivot. It skips another cell if the hyperplane bisecting
    the two pivots lies outside its search radius. This prunes nearly all comparisons for well-separated
    clusters, but few for uniformly distributed vectors. A finer layout is therefore used only if it
    halves the cost, since extra cells would otherwise just increase shuffle volume.
    """

    visit_cost: int = VISIT_COST
    complete = True

    def fit(self, sample: np.ndarray, extent: SearchSizing) -> CellLayout:
        max_cells = math.ceil(
            min(extent.count / self.visit_cost, len(sample) / SAMPLE_PER_PIVOT)
        )
        min_cells = min(
            max(math.ceil(1.25 * extent.count / extent.tile_rows), 8), max_cells
        )
        queries = sample[-_PROBES:]

        def build_layout(num_cells: int) -> CellLayout:
            pivots = choose_pivots(sample[: num_cells * SAMPLE_PER_PIVOT], num_cells)
            _, cells, is_home = VoronoiCells(pivots).memberships(
                queries, np.array([extent.threshold])
            )
            comparisons = (
                np.bincount(cells[is_home], minlength=num_cells)
                / len(queries)
                * extent.comparisons
            )
            return VoronoiCells(
                pivots, np.sum(self.visit_cost + comparisons[cells]) / len(queries)
            )

        layouts = [
            build_layout(size)
            for size in sorted(
                {min_cells, math.isqrt(min_cells * max_cells), max_cells}
            )
        ]
        lowest_cost = min(layout.cost for layout in layouts)
        return next(layout for layout in layouts if layout.cost <= 2 * lowest_cost)


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Run spherical k-means with farthest-first initialization, so a cluster of near-duplicates gets only one pivot."""
    seed_indices = [0]
    max_similarity = sample @ sample[0]
    while len(seed_indices) < max_pivots and max_similarity.min() < 1 - 1e-9:
        seed_indices.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(max_similarity, sample @ sample[seed_indices[-1]])
    pivots = sample[seed_indices]
    for _ in range(3):
        sums = pivots / 2
        np.add.at(sums, (sample @ pivots.T).argmax(axis=1), sample)
        pivots = np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), pivots)
    return pivots


@dataclass(frozen=True)
class _HashBuckets:
    tables: int
    bits: int
    random_seed: int
    cost: float
    overlapping = True

    @property
    def most_visits(self) -> int:
        return self.tables

    def _buckets(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bucket id of each vector, per hash table."""
        rng = np.random.default_rng(self.random_seed)
        for table in range(self.tables):
            sign_bits = vectors @ rng.standard_normal((vectors.shape[1], self.bits)) > 0
            yield sign_bits @ (1 << np.arange(self.bits)) + (table << self.bits)

    def memberships(
        self, unit_vectors: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = np.column_stack(list(self._buckets(unit_vectors))).ravel()
        return (
            np.repeat(np.arange(len(unit_vectors)), self.tables),
            cells,
            np.ones(len(cells), dtype=bool),
        )

    def first_meeting(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        is_first_collision = np.ones((len(left), len(right)), dtype=bool)
        for buckets in islice(
            self._buckets(np.vstack([left, right])), cell >> self.bits
        ):
            is_first_collision &= buckets[: len(left), None] != buckets[len(left) :]
            if not is_first_collision.any():
                break
        return is_first_collision


@dataclass(frozen=True)
class HashRouting:
    """Approximate routing using random-hyperplane LSH (Charikar, 2002), with slightly superlinear cost.

    Signature length grows with the input size to keep collisions between dissimilar vectors rare. The
    number of hash tables is chosen so a pair exactly at the threshold is missed with probability at most
    ``miss_chance``; more similar pairs are missed less often.
    """

    miss_chance: float = 0.002
    visit_cost: int = VISIT_COST
    random_seed: int = RANDOM_SEED
    complete = False

    def fit(self, sample: np.ndarray, extent: SearchSizing) -> CellLayout:
        queries = sample[-_PROBES:]
        cosines = (queries @ queries.T)[np.triu_indices(len(queries), 1)]
        p_dissimilar = _collision_probability(cosines[cosines <= extent.threshold])
        p_similar = _collision_probability(extent.threshold)

        def build_layout(bits: int) -> CellLayout:
            num_tables = (
                math.ceil(math.log(self.miss_chance) / math.log1p(-(p_similar**bits)))
                if bits
                else 1
            )
            comparisons = (
                extent.comparisons * np.sum(p_dissimilar**bits) / max(len(cosines), 1)
            )
            return _HashBuckets(
                num_tables,
                bits,
                self.random_seed,
                num_tables * (self.visit_cost + comparisons),
            )

        max_bits = (
            min(2 * (extent.count // self.visit_cost + 1).bit_length(), 40)
            if extent.threshold > 0
            else 0
        )
        return min(
            map(build_layout, range(min(max_bits, 3), max_bits + 1)),
            key=lambda layout: layout.cost,
        )


def _collision_probability(cosine: np.ndarray | float) -> np.ndarray:
    """Return the probability that two vectors with this cosine fall on the same side of a random hyperplane."""
    return 1 - np.arccos(np.clip(cosine, -1, 1 - 1e-9)) / np.pi


@dataclass(frozen=True)
class _NearestDirections:
    directions: int
    most_visits: int
    random_seed: int
    cost: float = 0.0
    overlapping = True

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``most_visits`` nearest directions."""
        rng = np.random.default_rng(self.random_seed)
        directions = normalize_rows(
            rng.standard_normal((self.directions, vectors.shape[1]))
        ).T
        buckets = np.empty((len(vectors), self.most_visits), np.int64)
        chunk_size = _PRODUCTS_PER_STEP // self.directions
        for start in range(0, len(vectors), chunk_size):
            similarities = vectors[start : start + chunk_size] @ directions
            for rank in range(self.most_visits):
                buckets[start : start + chunk_size, rank] = nearest = (
                    similarities.argmax(axis=1)
                )
                similarities[np.arange(len(nearest)), nearest] = -np.inf
        return buckets

    def memberships(
        self, unit_vectors: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = self.buckets(unit_vectors).ravel()
        return (
            np.repeat(np.arange(len(unit_vectors)), self.most_visits),
            cells,
            np.ones(len(cells), dtype=bool),
        )

    def first_meeting(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        left, right = np.split(
            self.buckets(normalize_rows(np.vstack([left, right]))), [len(left)]
        )
        is_first_collision = np.ones((len(left), len(right)), dtype=bool)
        for left_buckets, right_buckets in product(
            np.where(left < cell, left, -1).T, right.T
        ):
            is_first_collision &= left_buckets[:, None] != right_buckets
        return is_first_collision


@dataclass(frozen=True)
class DirectionRouting:
    """Approximate routing by nearest random directions (Eshghi and Rajaram, 2008), with linear shuffle volume.

    Hyperplane LSH needs more hash tables as the input grows, and each table replicates every vector. Here each vector
    goes to ``visits`` buckets regardless of input size, and only the number of directions grows. That number is capped
    so the miss rate on simulated pairs at the threshold stays within ``hyperplanes.miss_chance``.

    Falls back to ``hyperplanes`` if it needs no more replication, if it reduces the cost by a larger factor than it
    increases replication, or if the target miss rate is too small to measure by simulation.
    """

    hyperplanes: HashRouting = HashRouting()
    visits: int = 6
    complete = False

    def fit(self, sample: np.ndarray, extent: SearchSizing) -> CellLayout:
        lsh = self.hyperplanes
        lsh_layout = self.hyperplanes.fit(sample, extent)
        if lsh_layout.most_visits <= self.visits or lsh.miss_chance * _TRIAL_PAIRS < 10:
            return lsh_layout
        queries = sample[np.arange(_TRIAL_PAIRS) % len(sample)]
        orthogonal = np.random.default_rng(lsh.random_seed + 1).standard_normal(
            queries.shape
        )
        orthogonal = normalize_rows(
            orthogonal - np.sum(orthogonal * queries, axis=1, keepdims=True) * queries
        )
        matches = (
            extent.threshold * queries + math.sqrt(1 - extent.threshold**2) * orthogonal
        )
        best = None
        for num_directions in _DIRECTION_COUNTS:
            layout = _NearestDirections(num_directions, self.visits, lsh.random_seed)
            query_buckets = layout.buckets(queries)
            match_buckets = layout.buckets(matches)
            miss_rate = (
                (query_buckets[:, :, None] != match_buckets[:, None])
                .all(axis=(1, 2))
                .mean()
            )
            bucket_sizes = np.bincount(query_buckets[: len(sample)].ravel())
            sample_size = min(len(sample), _TRIAL_PAIRS)
            comparisons = (
                extent.comparisons
                * (bucket_sizes @ (bucket_sizes - 1))
                / max(sample_size * (sample_size - 1), 1)
            )
            cost = (
                self.visits * lsh.visit_cost
                + num_directions * _DIRECTION_COST
                + comparisons
            )
            if miss_rate > lsh.miss_chance or (best and cost >= best.cost):
                break
            best = replace(layout, cost=cost)
        return (
            best
            if best
            and best.cost * self.visits <= lsh_layout.cost * lsh_layout.most_visits
            else lsh_layout
        )


@dataclass(frozen=True)
class CheapestRouting:
    """Fits ``routings`` in order until one has an acceptable cost, then selects the lowest-cost layout."""

    routings: tuple[Routing, ...]

    @property
    def complete(self) -> bool:
        return all(routing.complete for routing in self.routings)

    def fit(self, sample: np.ndarray, extent: SearchSizing) -> CellLayout:
        layouts = []
        for routing in self.routings:
            layouts.append(routing.fit(sample, extent))
            if layouts[-1].cost <= _ACCEPTABLE_COST:
                break
        return min(layouts, key=lambda layout: layout.cost)


APPROXIMATE_ROUTING = DirectionRouting()
