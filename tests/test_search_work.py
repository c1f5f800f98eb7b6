"""Tests that similarity search avoids redundant work and balances load across tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from pairmill.functions.vectors import to_lists, normalize_rows
from pairmill.similarity import selection, tiles
from pairmill.similarity.blocks import compare_in_blocks
from pairmill.similarity.grid import Grid, SearchConfig
from pairmill.similarity.routing import HashRouting, VoronoiCells
from tests import by_hand
from tests.support import collect_tuples
from tests.test_similarity import (
    _make_chain,
    _find_duplicates,
    _make_noise,
    _make_points,
)


def test_later_passes_shuffle_only_cells_with_unresolved_points(spark, monkeypatch):
    vectors = np.vstack([_make_chain(12, 0.1), _make_noise(600)])
    shuffled_counts = []
    original_run = Grid._run

    def run_spy(grid, members_df, *args):
        shuffled_counts.append(members_df.count())
        return original_run(grid, members_df, *args)

    monkeypatch.setattr(Grid, "_run", run_spy)
    search = SearchConfig(
        HashRouting(miss_chance=1e-9, visit_cost=1), small_scope=20, first_partners=2
    )
    assert _find_duplicates(
        _make_points(spark, vectors), search
    ) == by_hand.near_duplicates(dict(enumerate(vectors)))
    assert (
        len(shuffled_counts) > 1 and max(shuffled_counts[1:]) < shuffled_counts[0] / 4
    )


def test_threshold_sweep_requeries_only_points_with_earlier_neighbor(
    spark, monkeypatch
):
    vectors = _make_chain(30, 0.3)
    thresholds = [0.8, 0.9]
    queried_points = []
    original_near_duplicates = selection.near_duplicates

    def near_duplicates_spy(points_df, search):
        queried_points.extend(collect_tuples(points_df.where("seeker"), "scope", "id"))
        return original_near_duplicates(points_df, search)

    monkeypatch.setattr(selection, "near_duplicates", near_duplicates_spy)
    sweep_df = selection.sweep_thresholds(
        _make_points(spark, vectors, 0.8),
        thresholds,
        SearchConfig(tile_rows=20, small_scope=5),
    )
    vectors_by_id = dict(enumerate(vectors))
    assert collect_tuples(sweep_df) == [
        (
            i,
            len(by_hand.expected_similar_pairs(vectors_by_id, threshold)),
            len(by_hand.near_duplicates(vectors_by_id, threshold)),
        )
        for i, threshold in enumerate(thresholds)
    ]
    assert set(queried_points) == {
        (scope, point_id) for scope in "01" for point_id in range(1, 30)
    }


def test_block_pairs_are_evenly_distributed_across_partitions(spark):
    def take_first_row(tile):
        yield tile.select(["id"]).slice(0, 1)

    vectors = _make_noise(9000)
    cells = VoronoiCells(normalize_rows(vectors[:1]))
    block_pairs_df = compare_in_blocks(
        _make_points(spark, vectors),
        cells,
        1024,
        take_first_row,
        "id long",
        earlier_only=True,
    )
    partition_sizes = [
        count
        for _, count in block_pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 50 and max(partition_sizes) == 1


def test_tile_emits_sparse_links_in_single_batch():
    vectors = np.tile(
        np.random.default_rng(4).standard_normal((1500, 64)).astype(np.float32), (2, 1)
    )
    columns = {
        "scope": [""] * 3000,
        "id": range(3000),
        "threshold": np.full(3000, 0.92),
        "vector": to_lists(vectors),
    }
    tile = pa.record_batch(
        columns | dict.fromkeys(["resident", "seeker"], np.ones(3000, dtype=bool))
    )
    (links,) = tiles.first_links(tile, partners=32, earlier_only=True)
    expected = [
        {"scope": "", "id": 1500 + i, "partner": i, "gap": False} for i in range(1500)
    ]
    assert links.sort_by("id").to_pylist() == expected
