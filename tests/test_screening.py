"""Tests for the bound used to prune candidate pairs in a tile before computing cosine similarity."""

import numpy as np
import pyarrow as pa

from pairmill.functions.vectors import cosine_similarities, to_lists
from pairmill.similarity import tiles


def test_screening_uses_high_variance_dimensions_without_false_negatives(monkeypatch):
    rng = np.random.default_rng(5)
    reduced_dims = []
    original_reduce = tiles._shortened
    std_devs = np.repeat([0.01, 1], [52, 12])
    vectors = (
        rng.normal(0, std_devs, (3000, 64)) * 10.0 ** rng.integers(-30, 30, (3000, 1))
    ).astype(np.float32)

    def reduce_spy(*args):
        reduced = original_reduce(*args)
        reduced_dims.append(reduced.shape[1])
        return reduced

    monkeypatch.setattr(tiles, "_shortened", reduce_spy)
    roles = dict.fromkeys(["resident", "seeker"], np.ones(3000, dtype=bool))
    tile = pa.record_batch(
        {
            "id": range(3000),
            "threshold": np.full(3000, 0.92),
            "vector": to_lists(vectors),
        }
        | roles
    )
    pairs = [
        [pair["first_id"], pair["second_id"]]
        for batch in tiles.find_similar_pairs(tile)
        for pair in batch.to_pylist()
    ]
    assert (
        sorted(pairs)
        == np.argwhere(
            np.triu(cosine_similarities(vectors, vectors) > 0.92, 1)
        ).tolist()
        != []
    )
    assert reduced_dims[-1] <= 13
