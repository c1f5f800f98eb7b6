"""Test k-means clustering against a pure Python implementation of Lloyd's algorithm."""

import hashlib
import math
import random

import pytest

from pairmill.errors import SettingsError
from pairmill.llm.clustering import (
    cluster_embeddings,
    update_centroids,
    nearest_centroid,
)
from pairmill.llm.quantized import quantize_embeddings
from pairmill.session import create_local_df
from tests.llm.corpus import EDGE_CASE_VECTORS, embeddings
from tests.support import to_multiset, physical_plan, collect_tuples


def lloyd_kmeans(rows, dimensions, n_clusters, n_iterations):
    """Return ``(vec_id, cluster, distance)`` for each valid row, and the final centroids."""
    complete_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector and len(vector) == dimensions and None not in vector
    ]
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in complete_rows
        if all(map(math.isfinite, vector))
    ]
    points = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in valid_rows
    ]

    def sampling_key(point):
        return (
            "z"
            if point[0] is None
            else hashlib.sha256(f"2:{point[0]}".encode()).hexdigest()
        ), point[1]

    def find_nearest(x):
        return min(
            (sum((a - b) ** 2 for a, b in zip(x, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    centroids = [x for _, x in sorted(points, key=sampling_key)[:n_clusters]]
    for _ in range(n_iterations):
        clusters = [
            [x for _, x in points if find_nearest(x)[1] == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return [(vec_id, *find_nearest(x)[::-1]) for vec_id, x in points], centroids


@pytest.mark.parametrize("partitions", [1, 7])
def test_clusters_match_reference_with_ties_duplicates_and_invalid_rows(
    spark, partitions
):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-6, 6) / 512 for _ in range(3)]) for vec_id in range(200)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 300)] + [
        rows[5],
        (None, [0.5, 0.5, -0.5]),
        *EDGE_CASE_VECTORS,
    ]
    members, centroids = lloyd_kmeans(rows, 3, 12, 3)
    clustering = cluster_embeddings(
        embeddings(spark, rows).repartition(partitions), 3, clusters=12, rounds=3
    )
    assert (to_multiset(clustering.members.collect()), clustering.centroids) == (
        to_multiset(members),
        centroids,
    )

    inertias = [
        sum(distance for _, cluster, distance in members if cluster == i)
        for i in range(12)
    ]
    cluster_stats = collect_tuples(
        clustering.described()
        .select("cluster", "cluster_inertia", "inertia", "centroid")
        .distinct()
    )
    assert cluster_stats == [
        (i, inertias[i], sum(inertias), centroids[i])
        for i in sorted({m[1] for m in members})
    ]


def test_banded_aggregation_of_high_dimensional_vectors_matches_reference(spark):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.randint(-99, 99) / 256 for _ in range(70)])
        for vec_id in range(60)
    ]
    clustering = cluster_embeddings(embeddings(spark, rows), 70, clusters=5, rounds=2)
    assert (collect_tuples(clustering.members), clustering.centroids) == lloyd_kmeans(
        rows, 70, 5, 2
    )


@pytest.mark.parametrize("bits", [21, 31])
def test_packed_distances_do_not_overflow_into_adjacent_lanes(spark, bits):
    bound = math.isqrt(2 ** (bits - 2))
    vectors = [
        [sign * (bound + offset), y]
        for sign in (1, -1)
        for offset in (-bound, -1, 0, 1, 9)
        for y in (0, 5)
    ]
    points_df = create_local_df(spark, list(zip(vectors)), "x array<long>")
    for centroids in (
        [[bound, 0]] * 4,
        [[bound, 0], [-bound, 0], [0, 0], [0, -bound], [1 - bound, 5]],
    ):
        expected = [
            min(((a - c) ** 2 + (b - d) ** 2, i) for i, (c, d) in enumerate(centroids))
            for a, b in vectors
        ]
        assert [
            row[0]
            for row in points_df.select(
                nearest_centroid(points_df.x, centroids)
            ).collect()
        ] == expected


def test_update_centroids_floors_means_and_keeps_empty_cluster_centroid(spark):
    points_df = quantize_embeddings(
        embeddings(spark, [(1, [-1 / 256]), (2, [-2 / 256]), (3, [1.0])])
    )
    assert update_centroids(points_df, [[0], [0], [200]]) == [[-2], [0], [256]]


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    clustering = cluster_embeddings(
        embeddings(spark, [(7, [0.5, -0.5, 0.0]), *EDGE_CASE_VECTORS]), 3
    )
    assert collect_tuples(clustering.described()) == [(7, 0, 0, 0, 0, [128, -128, 0])]
    assert cluster_embeddings(embeddings(spark, []), 3).described().collect() == []
    with pytest.raises(SettingsError):
        cluster_embeddings(embeddings(spark, []), 3, clusters=0)


def test_extreme_vector_values_do_not_fail_clustering(spark):
    rows = [(1, [0.0]), (2, [1 / 128]), (3, [1e30]), (4, [1e30])]
    assert (
        collect_tuples(
            cluster_embeddings(embeddings(spark, rows), 1, clusters=4).members,
            "distance",
        )
        == [(0,)] * 4
    )
    single_cluster_df = cluster_embeddings(
        embeddings(spark, rows), 1, clusters=1
    ).described()
    assert collect_tuples(single_cluster_df, "cluster", "inertia") == [(0, None)] * 4


def test_centroid_assignment_uses_no_python_udf_or_shuffle(spark):
    points_df = spark.range(5).selectExpr("array(id, -id) as x")
    plan = physical_plan(
        points_df.select(nearest_centroid(points_df.x, [[0, 0], [4, -4]]).alias("best"))
    )
    assert "zip_with" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "from_json")
    )
