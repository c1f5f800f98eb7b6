"""Tests for approximate search at scales where hyperplane partitioning would need ever more vector replication."""

import numpy as np
import pytest

from pairmill.similarity import routing
from pairmill.similarity.routing import APPROXIMATE_ROUTING, SearchSizing
from tests.test_similarity import _make_uniform_pairs


@pytest.mark.parametrize("count", [10**5, 10**7])
def test_approximate_routing_maintains_recall_with_six_replicas_per_vector(count):
    vectors, neighbors = _make_uniform_pairs(2000)
    layout = APPROXIMATE_ROUTING.fit(
        vectors, SearchSizing(count, count, 0.92, tile_rows=2**18)
    )
    vector_cells, neighbor_cells = (
        layout.memberships(side, np.full(2000, 0.92))[1].reshape(2000, -1)
        for side in (vectors, neighbors)
    )
    shared_cells = [
        set(left_cells) & set(right_cells)
        for left_cells, right_cells in zip(vector_cells, neighbor_cells)
    ]
    assert (
        vector_cells.shape == (2000, 6) and sum(map(bool, shared_cells)) >= 0.995 * 2000
    )
    for left, right, cells in zip(vectors[:10], neighbors, shared_cells):
        assert sum(
            layout.first_meeting(cell, left[None], 2 * right[None]).item()
            for cell in cells
        ) == bool(cells)
