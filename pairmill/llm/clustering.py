"""K-means clustering (Lloyd's algorithm) of integer vectors, implemented entirely in SQL expressions.

The centroids are a single array literal. ``zip_with`` and ``aggregate`` compute a vector's distance to each, and
``array_min`` over (distance, cluster id) structs selects its cluster. Centroids are updated with plain column sums,
which use codegen and map-side aggregation: a task shuffles only a few rows per cluster, regardless of cluster size.
All arithmetic is exact, so the result is independent of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched, groupby
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    array_size,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    sha2,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from pairmill.errors import SettingsError
from pairmill.llm.quantized import array_literal, quantize_embeddings, squared_distance
from pairmill.llm.staging import staged

CLUSTERS, ROUNDS, SEED = 40, 5, 2
_LONG_BITS = 63
_MAX_DISTANCE = 2**_LONG_BITS - 1
# Spark interprets lambdas, so call overhead far outweighs the arithmetic. Pack two or three distances per call.
_LANE_BITS = (31, 21)
# Whole-stage codegen only applies to narrow rows, so wide vectors are summed in chunks of columns.
_SUMS_PER_ROW = 32

Centroids = list[list[int]]


def _nearest_candidate(
    candidates: Column, distance_fn: Callable[[Column], Column]
) -> Column:
    def score_candidate(candidate: Column, cluster_id: Column) -> Column:
        return struct(
            distance_fn(candidate).alias("distance"), cluster_id.alias("cluster")
        )

    return array_min(transform(candidates, score_candidate))


def _nearest_in_lanes(
    x: Column, squared_norm: Column, centroids: Centroids, lane_bits: int
) -> Column:
    """Find the nearest centroid, packing several distances of at most ``lane_bits`` bits into each long.

    Each lane starts at ``|x|^2 + |c|^2``, and every dimension subtracts ``2 * x[i] * c[i]``. The running value stays
    between 0 and twice its initial value, so it never carries into the next lane.
    """
    num_lanes = _LONG_BITS // lane_bits

    def pack_lanes(values: Iterable[int]) -> list[int]:
        return [
            sum(value << lane_bits * lane for lane, value in enumerate(group))
            for group in batched(values, num_lanes)
        ]

    def accumulate_dimension(sums: Column, dimension: Column) -> Column:
        return zip_with(
            sums,
            dimension["factors"],
            lambda acc, factor: acc + dimension["entry"] * factor,
        )

    def select_nearest(sums: Column) -> Column:
        lane_positions = array_literal(
            [
                (i // num_lanes, i % num_lanes * lane_bits)
                for i in range(len(centroids))
            ],
            "array<array<int>>",
        )
        return _nearest_candidate(
            lane_positions,
            lambda pos: call_function("shiftright", sums[pos[0]], pos[1]).bitwiseAND(
                2**lane_bits - 1
            ),
        )

    packed_norms = pack_lanes(map(_squared_length, centroids))
    initial_sums = zip_with(
        array_literal(packed_norms),
        array_repeat(squared_norm * pack_lanes([1] * num_lanes)[0], len(packed_norms)),
        add,
    )
    factors = array_literal(
        [pack_lanes(-2 * entry for entry in column) for column in zip(*centroids)],
        "array<array<long>>",
    )
    return aggregate(
        arrays_zip(x.alias("entry"), factors.alias("factors")),
        initial_sums,
        accumulate_dimension,
        select_nearest,
    )


def _squared_length(centroid: list[int]) -> int:
    return sum(entry * entry for entry in centroid)


def nearest_centroid(x: Column, centroids: Centroids) -> Column:
    """Return the ``distance`` and ``cluster`` of the centroid nearest to ``x``. Ties go to the lowest cluster id.

    Each vector uses the narrowest lanes that its norm guarantees will not overflow. Lane width does not affect
    the result.
    """
    candidates = array_literal(centroids, "array<array<long>>")
    nearest = _nearest_candidate(
        candidates,
        lambda centroid: coalesce(squared_distance(x, centroid), lit(_MAX_DISTANCE)),
    )
    squared_norm = aggregate(
        x,
        lit(0).cast("long"),
        lambda acc, entry: try_add(acc, try_multiply(entry, entry)),
    )
    for lane_bits in _LANE_BITS if centroids else ():
        if (
            headroom := 2 ** (lane_bits - 1) - max(map(_squared_length, centroids))
        ) > 0:
            nearest = when(
                squared_norm < headroom,
                _nearest_in_lanes(x, squared_norm, centroids, lane_bits),
            ).otherwise(nearest)
    return nearest


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``distance`` and ``cluster`` columns from :func:`nearest_centroid`.

    Existing columns with those names are replaced and all others are kept. Rows are processed independently, so
    ``points`` may be a streaming DataFrame. Rows whose ``x`` does not match the centroid dimension are dropped,
    and the result is empty if there are no centroids.
    """
    valid_points = points.where(
        array_size("x") == len(centroids[0]) if centroids else lit(False)
    )
    return valid_points.drop("distance", "cluster").select(
        "*", inline(array(nearest_centroid(col("x"), centroids)))
    )


def init_centroids(points: DataFrame, clusters: int, seed: int) -> Centroids:
    """Return the first ``clusters`` vectors ordered by the SHA-256 of ``<seed>:<vec_id>``. Null ids sort last."""
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    return [
        row.x
        for row in points.orderBy(sort_key.asc_nulls_last(), "x")
        .limit(clusters)
        .collect()
    ]


def update_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Run one iteration, setting each centroid to the floored mean of its vectors. Empty clusters are unchanged."""
    dimensions = len(centroids[0])
    assigned = points.select(
        "x", nearest_centroid(col("x"), centroids)["cluster"].alias("cluster")
    )
    chunks = assigned.withColumn(
        "first", expr(f"explode(sequence(0, {dimensions - 1}, {_SUMS_PER_ROW}))")
    )
    column_sums = ", ".join(
        f"try_sum(get(x, first + {offset}))"
        for offset in range(min(dimensions, _SUMS_PER_ROW))
    )
    totals = chunks.groupBy("cluster", "first").agg(
        count("*").alias("size"), expr(f"array({column_sums}) as sums")
    )
    new_centroids = list(centroids)
    for (cluster_id, size), rows in groupby(
        sorted(totals.collect()), lambda row: (row.cluster, row.size)
    ):
        if None not in (
            sums := [total for row in rows for total in row.sums][:dimensions]
        ):
            new_centroids[cluster_id] = [total // size for total in sums]
    return new_centroids


@dataclass(frozen=True)
class Clustering:
    """K-means result: ``members (vec_id, cluster, distance)``, plus centroids and distance sums by cluster id."""

    members: DataFrame
    centroids: Centroids
    inertias: list[int]

    def described(self) -> DataFrame:
        """Return the members with their ``centroid``, their ``cluster_inertia`` and the total ``inertia``."""
        total_inertia = sum(self.inertias)
        inertias = [
            inertia if inertia <= _MAX_DISTANCE else None for inertia in self.inertias
        ]
        return self.members.withColumns(
            {
                "cluster_inertia": get(array_literal(inertias), "cluster"),
                "inertia": lit(
                    total_inertia if total_inertia <= _MAX_DISTANCE else None
                ).cast("long"),
                "centroid": get(
                    array_literal(self.centroids, "array<array<long>>"), "cluster"
                ),
            }
        )


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> Clustering:
    """Run k-means on the quantized ``embeddings (vec_id, embedding)`` and assign them to the final centroids.

    Vectors that are null, non-finite or not of length ``dimensions`` are dropped. All other rows are used, including
    duplicates and rows with a null id. With fewer rows than ``clusters`` there is one centroid per row, and empty
    input yields no members. Extra columns are ignored. Extreme values do not affect other vectors: on long overflow,
    a distance is capped at the maximum long, an inertia becomes null, and a sum leaves its centroid unchanged.
    """
    if min(dimensions, clusters) < 1:
        raise SettingsError("Clustering needs at least one dimension and one cluster.")
    points = staged(
        quantize_embeddings(embeddings.where(array_size("embedding") == dimensions)),
        "points",
    )
    centroids = init_centroids(points, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids, previous_centroids = update_centroids(points, centroids), centroids
        if centroids == previous_centroids:
            break
    members = staged(
        assign_clusters(points, centroids).select("vec_id", "cluster", "distance"),
        "members",
    )
    inertias = dict(
        members.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(28, 0)")))
        .collect()
    )
    return Clustering(
        members,
        centroids,
        [int(inertias.get(cluster_id, 0)) for cluster_id in range(len(centroids))],
    )
