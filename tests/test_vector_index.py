"""Tests for the persisted index of accepted vectors: data read per load and parity with sequential deduplication."""

import math
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pairmill.session import create_local_df
from pairmill.similarity.points import to_points
from pairmill.similarity.stored import VectorIndex
from pairmill.sources.tables import SCHEMAS
from tests import by_hand
from tests.support import collect_tuples

DIMENSIONS, TOPICS = 24, 12


def _make_topic_vectors(topics, first_id=0):
    """Return ``{id: vector}`` near each topic's axis, with enough noise that only some in a topic are similar."""
    noise = np.random.default_rng(first_id).normal(0, 0.09, (len(topics), DIMENSIONS))
    return dict(enumerate(np.eye(DIMENSIONS)[topics] + noise, first_id))


def _rows(spark, vectors):
    return create_local_df(
        spark,
        [(pair_id, vector.tolist()) for pair_id, vector in vectors.items()],
        SCHEMAS["output_vectors"],
    )


def _make_points(spark, vectors, threshold=0.92):
    return to_points(_rows(spark, vectors), "pair_id", DIMENSIONS, threshold)


def _collect_duplicates(decisions_df):
    return dict(
        collect_tuples(
            decisions_df.where("duplicate_of is not null"), "pair_id", "duplicate_of"
        )
    )


def test_segment_count_is_bounded_and_candidates_include_all_similar_points(
    spark, tmp_path
):
    index, indexed_vectors, rows_written = (
        VectorIndex(spark, str(tmp_path), rows_per_cell=10),
        {},
        0,
    )
    assert (
        index.last_load() == 0
        and index.within_reach(_make_points(spark, _make_topic_vectors([0]))).isEmpty()
    )
    for load_no in range(1, 8):
        new_vectors = _make_topic_vectors(
            [load_no, load_no + 1] * 10, len(indexed_vectors)
        )
        for _ in range(2):
            index.add(_make_points(spark, new_vectors), load_no)
        indexed_vectors |= new_vectors
        sizes = [segment.size for segment in index.segments()]
        rows_written += sizes[-1]
        assert sum(sizes) == len(indexed_vectors) and all(
            older >= 2 * newer for older, newer in pairwise(sizes)
        )
    assert rows_written <= len(indexed_vectors) * math.log2(8)

    reopened_index = VectorIndex(spark, str(tmp_path))
    query_vectors = _make_topic_vectors([1, 8, 11], 1000)
    for threshold in (0.8, 0.05, -0.5):
        similar_ids = {
            left_id
            for left_id, right_id in by_hand.expected_similar_pairs(
                indexed_vectors | query_vectors, threshold
            )
            if left_id < 1000 <= right_id
        }
        candidate_ids = [
            point_id
            for (point_id,) in collect_tuples(
                reopened_index.within_reach(
                    _make_points(spark, query_vectors, threshold)
                ),
                "id",
            )
        ]
        assert (
            similar_ids
            and similar_ids <= set(candidate_ids)
            and len(candidate_ids) == len(set(candidate_ids))
        )
    assert reopened_index.within_reach(_make_points(spark, {})).isEmpty()
