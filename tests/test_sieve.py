"""Tests that the quantized prefilter has no false negatives and prunes most pairs in a large tile before screening."""

import numpy as np
import pyarrow as pa
import pytest

from pairmill.functions.vectors import cosine_similarities, to_lists, normalize_rows
from pairmill.similarity import tiles
from pairmill.similarity.sieve import QuantizedPrefilter


def _make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - np.sum(orthogonal * unit_vectors, axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("width", [2, 29, 256])
@pytest.mark.parametrize("floor", [0.001, 0.85, 0.999])
def test_pair_at_min_similarity_passes_when_packed_with_opposite_vectors(width, floor):
    rng = np.random.default_rng(width)
    queries = normalize_rows(rng.standard_normal((300, width)))
    for i, (query, neighbor) in enumerate(
        zip(queries, _make_vectors_at_cosine(queries, floor, rng))
    ):
        candidates = np.tile(-query, (7, 1))
        candidates[i % 7] = neighbor if i % 10 else query
        assert (
            QuantizedPrefilter(candidates, floor)
            .passes(QuantizedPrefilter.probes(query[None], floor))
            .item()
        )


def test_large_tile_prunes_most_pairs_without_false_negatives(monkeypatch):
    rng = np.random.default_rng(3)
    screened_counts = []
    original_screen = tiles._suspects
    unit_vectors = normalize_rows(rng.standard_normal((4700, 64)))
    neighbors = _make_vectors_at_cosine(
        unit_vectors[:300], rng.uniform(0.9199, 0.9201, (300, 1)), rng
    )
    vectors = rng.permutation(np.vstack([unit_vectors, neighbors])).astype(np.float32)

    def screen_spy(reduced, query_indices, candidate_indices, *args):
        if candidate_indices[-1] < query_indices[0]:
            screened_counts.append(len(query_indices) * len(candidate_indices))
        return original_screen(reduced, query_indices, candidate_indices, *args)

    monkeypatch.setattr(tiles, "_suspects", screen_spy)
    roles = dict.fromkeys(["resident", "seeker"], np.ones(5000, dtype=bool))
    tile = pa.record_batch(
        {
            "id": range(5000),
            "threshold": np.full(5000, 0.92),
            "vector": to_lists(vectors),
        }
        | roles
    )
    pairs = [
        [pair["first_id"], pair["second_id"]]
        for batch in tiles.find_similar_pairs(tile)
        for pair in batch.to_pylist()
    ]
    is_similar = np.vstack(
        [cosine_similarities(chunk, vectors) > 0.92 for chunk in np.split(vectors, 10)]
    )
    assert (
        sorted(pairs) == np.argwhere(np.triu(is_similar, 1)).tolist()
        and 100 < len(pairs) < 200
    )
    assert sum(screened_counts) < 5000**2 / 2 / 5
