"""Tests for similarity search and deduplication against brute force, with limits low enough to hit every split path."""

import random
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from pairmill.functions.vectors import to_lists, normalize_rows
from pairmill.queries import semantic, semantic_sql
from pairmill.session import create_local_df
from pairmill.similarity import selection, tiles
from pairmill.similarity.boxes import BoxRouting
from pairmill.similarity.grid import EXACT_ROUTING, LINKS_SCHEMA, Grid, SearchConfig
from pairmill.similarity.points import to_points
from pairmill.similarity.routing import SearchSizing, HashRouting, PivotRouting
from pairmill.similarity.selection import near_duplicates, sweep_thresholds
from tests import by_hand
from tests.support import to_multiset, run_sql, collect_tuples

DIMENSIONS = 16
SMALL_TILE_SEARCH = SearchConfig(
    PivotRouting(visit_cost=100),
    tile_rows=40,
    small_scope=20,
    first_partners=4,
    first_depth=16,
)
HASH_SEARCH = SearchConfig(
    HashRouting(miss_chance=1e-15, visit_cost=10), small_scope=20
)
BOX_SEARCH = replace(
    SMALL_TILE_SEARCH, routing=BoxRouting(visit_cost=0.2), tile_rows=80
)
SEARCHES = pytest.mark.parametrize(
    "search",
    [SearchConfig(), SMALL_TILE_SEARCH, HASH_SEARCH, BOX_SEARCH],
    ids=["roomy", "cramped", "hashed", "boxed"],
)


def _make_noise(count, random_seed=0):
    return np.random.default_rng(random_seed).standard_normal(
        (count, DIMENSIONS)
    ) / np.sqrt(DIMENSIONS)


def _make_mixture(count=600):
    """Generate a mixture of one dense cluster and several loose ones.

    A third of the vectors are near-duplicates of one vector. The rest have within-cluster cosines around the threshold.
    """
    centroids = normalize_rows(_make_noise(30, 1))
    indices = np.arange(count)
    in_dense_cluster = indices % 3 == 0
    return np.where(
        in_dense_cluster[:, None],
        centroids[0] + 0.05 * _make_noise(count),
        centroids[indices % 30] + 0.3 * _make_noise(count),
    )


def _make_chain(count, step):
    """Generate vectors ``step`` radians apart along a curve that never loops back close to itself."""
    frequencies = np.sqrt([2, 3, 5, 7, 11, 13, 17, 19])
    angles = np.outer(
        np.arange(count) * step, frequencies / np.sqrt(np.mean(frequencies**2))
    )
    return np.hstack([np.cos(angles), np.sin(angles)])


def _make_points(spark, vectors, threshold=0.92, by=(), first_id=0):
    embeddings_df = create_local_df(
        spark,
        [(first_id + i, vector.tolist()) for i, vector in enumerate(vectors)],
        "id long, embedding array<float>",
    )
    scoped_df = embeddings_df.withColumn(
        "batch", expr("if(id < 400, 0, id div 15)")
    ).repartition(3)
    return to_points(scoped_df, "id", DIMENSIONS, threshold, by)


def _find_duplicates(points_df, search):
    return dict(
        collect_tuples(near_duplicates(points_df, search), "id", "duplicate_of")
    )


@SEARCHES
def test_deduplication_matches_sequential_reference_with_dense_cluster(spark, search):
    vectors = _make_mixture()
    assert _find_duplicates(
        _make_points(spark, vectors), search
    ) == by_hand.near_duplicates(dict(enumerate(vectors)))


def test_long_chain_keeps_alternate_points_across_task_boundaries(spark):
    duplicates = _find_duplicates(
        _make_points(spark, _make_chain(1000, 0.3)),
        SearchConfig(small_scope=20, links_per_task=300),
    )
    assert duplicates == {i: i - 1 for i in range(1, 1000, 2)}


def test_dense_chain_is_resolved_by_widening_search(spark):
    vectors = _make_chain(500, 0.015)
    assert _find_duplicates(
        _make_points(spark, vectors), replace(SMALL_TILE_SEARCH, links_per_task=5000)
    ) == by_hand.near_duplicates(dict(enumerate(vectors)))


def test_small_and_large_scopes_are_deduplicated_with_per_scope_thresholds(spark):
    vectors = _make_mixture()
    expected = {}
    for batch in {0, *(i // 15 for i in range(400, 600))}:
        batch_vectors = {
            i: vectors[i] for i in range(600) if (0 if i < 400 else i // 15) == batch
        }
        expected |= by_hand.near_duplicates(batch_vectors, 0.2 if batch % 2 else 0.9)
    assert (
        _find_duplicates(
            _make_points(
                spark, vectors, expr("if(batch % 2 = 1, 0.2, 0.9)"), ["batch"]
            ),
            SMALL_TILE_SEARCH,
        )
        == expected
    )


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(small_scope=1)],
    ids=["in one piece", "by search"],
)
def test_similarity_threshold_is_exclusive(spark, search):
    vectors = np.zeros((3, DIMENSIONS))
    vectors[:, :4] = [[1, 0, 0, 0], [23, 8, 4, 4], [46, 16, 8, 8]]
    assert _find_duplicates(_make_points(spark, vectors), search) == {2: 1}
    assert _find_duplicates(_make_points(spark, vectors, threshold=1.0), search) == {}


@SEARCHES
def test_threshold_sweep_matches_separate_runs(spark, search):
    vectors_by_id = dict(enumerate(_make_mixture(300)))
    thresholds = [0.85, 0.95, 0.99999]
    expected = [
        (
            i,
            len(by_hand.expected_similar_pairs(vectors_by_id, threshold)),
            len(by_hand.near_duplicates(vectors_by_id, threshold)),
        )
        for i, threshold in enumerate(thresholds)
    ]
    assert (
        collect_tuples(
            sweep_thresholds(
                _make_points(spark, vectors_by_id.values(), 0.85), thresholds, search
            )
        )
        == expected
    )


@pytest.mark.parametrize("length, most_sweeps", [(1600, 3), (6400, 4)])
def test_quadrupling_chain_length_adds_one_resolution_pass(
    spark, monkeypatch, length, most_sweeps
):
    in_ranges_spy = Mock(wraps=selection._in_ranges)
    monkeypatch.setattr(selection, "_in_ranges", in_ranges_spy)
    links_df = spark.range(1, length).selectExpr(
        "'' as scope", "id", "id - 1 as partner", "false as gap"
    )
    outcomes_df, unresolved = selection._resolve_links(links_df, links_per_task=50)
    assert collect_tuples(
        outcomes_df.where("state = 'falls'"), "id", "duplicate_of"
    ) == [(i, i - 1) for i in range(1, length, 2)]
    assert in_ranges_spy.call_count <= most_sweeps and not unresolved


def test_link_resolution_across_many_ranges_matches_sequential_reference(spark):
    rng, expected = random.Random(0), {}
    links = sorted(
        {(i, i - rng.choice([1, 1, 1, 2, 5])) for i in range(5, 900) for _ in range(2)}
    )
    for point_id, neighbor_id in links:
        if neighbor_id not in expected:
            expected.setdefault(point_id, neighbor_id)
    links_df = create_local_df(
        spark, [("", *link, False) for link in links], LINKS_SCHEMA
    )
    outcomes_df, _ = selection._resolve_links(links_df, links_per_task=12)
    assert (
        dict(collect_tuples(outcomes_df.where("state = 'falls'"), "id", "duplicate_of"))
        == expected
    )


def test_dense_cluster_produces_linear_number_of_links(spark):
    points_df = _make_points(spark, _make_noise(1, 1) + 0.02 * _make_noise(3000))
    grid = Grid.fit(
        SearchConfig(),
        points_df,
        total=3000,
        residents=3000,
        seekers=3000,
        dimensions=DIMENSIONS,
        threshold=0.92,
    )
    links_df = grid.earliest_links(points_df, partners=32, depth=4096)
    assert links_df.count() < 10 * 3000


def test_well_separated_clusters_are_routed_to_separate_cells():
    vectors = normalize_rows(
        np.eye(DIMENSIONS)[np.arange(1600) % DIMENSIONS] + 0.2 * _make_noise(1600)
    )
    layout = PivotRouting(visit_cost=100).fit(
        vectors, SearchSizing(1600, 1600, 0.92, tile_rows=1000)
    )
    row_indices, cells, _ = layout.memberships(vectors, np.full(1600, 0.92))
    assert len(set(cells)) == DIMENSIONS and len(row_indices) < 1.1 * 1600


def _make_uniform_pairs(count, dimensions=64, cosine=0.9201):
    rng = np.random.default_rng(0)
    sample = normalize_rows(rng.standard_normal((count, dimensions)))
    orthogonal = rng.standard_normal((count, dimensions))
    orthogonal = normalize_rows(
        orthogonal - np.sum(orthogonal * sample, axis=1, keepdims=True) * sample
    )
    return sample, cosine * sample + np.sqrt(1 - cosine**2) * orthogonal


def _get_shared_cells(layout, query, candidate, threshold):
    cells, is_home = layout.memberships(candidate[None], np.ones(1))[1:]
    return cells[is_home][
        np.isin(
            cells[is_home], layout.memberships(query[None], np.array([threshold]))[1]
        )
    ]


@pytest.mark.parametrize("count", [10**power for power in range(4, 12)])
def test_default_routing_colocates_similar_vectors_at_any_scale(count):
    (sample, neighbors), sizing = _make_uniform_pairs(2000), SearchSizing(
        count, count, 0.92, tile_rows=2**18
    )
    assert SearchConfig().routing == EXACT_ROUTING and EXACT_ROUTING.complete
    pivot_layout = PivotRouting().fit(sample, sizing)
    default_layout = EXACT_ROUTING.fit(sample, sizing)
    assert not pivot_layout.overlapping and default_layout.cost <= pivot_layout.cost / (
        2 if count >= 10**9 else 1
    )
    for layout in (pivot_layout, default_layout):
        assert all(
            len(_get_shared_cells(layout, *pair, 0.92))
            for pair in zip(sample, neighbors)
        )


@pytest.mark.parametrize(
    "dimensions, threshold",
    [(1, 0.5), (2, -0.3), (7, 0.92), (64, 0.98), (64, 0.999999)],
)
def test_similar_pair_has_exactly_one_first_shared_box(dimensions, threshold):
    """Cover pairs just above the threshold, exact duplicates, and axis-aligned vectors with tied distances."""
    left = right = np.vstack(
        [
            np.eye(dimensions),
            -np.eye(dimensions),
            normalize_rows(np.ones((1, dimensions))),
        ]
    )
    if dimensions > 1:
        sample, neighbors = _make_uniform_pairs(200, dimensions, threshold + 1e-12)
        left = np.vstack([left, sample])
        right = np.vstack([right, neighbors])
    layout = BoxRouting().fit(
        left, SearchSizing(10**8, 10**8, threshold, tile_rows=2**18)
    )
    assert layout.overlapping or threshold != 0.98
    for query, candidate in zip(left, right):
        shared_cells = _get_shared_cells(layout, query, candidate, threshold)
        assert (
            sum(
                layout.first_meeting(cell, 3 * query[None], candidate[None]).item()
                for cell in shared_cells
            )
            == 1
        )


def test_box_routing_similar_pairs_match_brute_force(spark, folder):
    pairs = semantic.similar_pairs(
        spark, folder, SearchConfig(BoxRouting(visit_cost=0.2))
    ).collect()
    assert to_multiset(pairs) == to_multiset(
        run_sql(folder, semantic_sql.SIMILAR_PAIRS)[1]
    )


def test_hash_routing_results_are_independent_of_task_limits(spark):
    routing = HashRouting(visit_cost=32)
    points_df = _make_points(spark, _make_mixture())
    assert _find_duplicates(
        points_df, replace(SMALL_TILE_SEARCH, routing=routing)
    ) == _find_duplicates(points_df, SearchConfig(routing, small_scope=20))


def test_screening_large_tile_on_reduced_dimensions_has_no_false_negatives():
    rng = np.random.default_rng(4)
    vectors = (
        np.tile(rng.standard_normal((1500, 64)), (2, 1))
        + rng.normal(0, 0.29, (3000, 64))
    ).astype(np.float32)
    all_true = np.ones(3000, dtype=bool)
    tile = pa.record_batch(
        {
            "id": np.arange(3000),
            "threshold": np.full(3000, 0.92),
            "vector": to_lists(vectors),
            "resident": all_true,
            "seeker": all_true,
        }
    )
    pairs = [
        (pair["first_id"], pair["second_id"])
        for batch in tiles.find_similar_pairs(tile)
        for pair in batch.to_pylist()
    ]
    assert 500 < len(pairs) < 1000
    assert sorted(pairs) == sorted(
        by_hand.expected_similar_pairs(dict(enumerate(vectors)))
    )
