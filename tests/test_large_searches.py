"""Tests for similarity search over many tiles: shuffle fallback, memory bounds and parity with brute force."""

from dataclasses import replace

import pytest

from pairmill.session import create_local_df
from pairmill.similarity.grid import Grid, SearchConfig
from pairmill.similarity.points import to_points
from pairmill.sources.task_folders import TaskFolder
from tests import by_hand
from tests.test_similarity import (
    SMALL_TILE_SEARCH,
    _make_chain,
    _make_uniform_pairs,
    _find_duplicates,
    _make_mixture,
    _make_points,
)

SMALL_TILES = SearchConfig(tile_rows=50, small_scope=20, first_partners=4)


def test_deduplication_over_many_blocks_matches_sequential_reference(spark):
    vectors = _make_mixture()
    assert _find_duplicates(
        _make_points(spark, vectors), SMALL_TILES
    ) == by_hand.near_duplicates(dict(enumerate(vectors)))


@pytest.mark.parametrize(
    "vectors", [_make_mixture(), _make_chain(500, 0.015)], ids=["crowd", "drift"]
)
def test_falls_back_to_shuffle_when_shared_folder_is_unavailable(
    spark, monkeypatch, vectors
):
    monkeypatch.setattr(TaskFolder, "at", lambda spark, path: None)
    duplicates = _find_duplicates(
        _make_points(spark, vectors), replace(SMALL_TILE_SEARCH, links_per_task=5000)
    )
    assert duplicates == by_hand.near_duplicates(dict(enumerate(vectors)))


@pytest.mark.parametrize("count", [10**5, 10**7])
def test_vector_block_size_is_at_most_eight_megabytes(spark, count):
    embeddings_df = create_local_df(
        spark,
        list(enumerate(_make_uniform_pairs(300)[0].tolist())),
        "id long, embedding array<float>",
    )
    sizes = dict(total=300, residents=count, seekers=count, dimensions=64)
    grid = Grid.fit(
        SearchConfig(),
        to_points(embeddings_df, "id", 64, 0.92),
        threshold=0.92,
        **sizes
    )
    assert grid.block_rows * 64 * 4 <= 8 << 20
