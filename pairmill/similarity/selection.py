"""Semantic deduplication: in id order, drop each point that is similar to an earlier kept point.

This is the lexicographically first maximal independent set of the similarity graph, not one point
per connected component: in a chain a~b~c, both a and c are kept.

The full graph is never built, since a dense cluster of near-duplicates would make it quadratic. A search
returns only each point's lowest-id neighbors and sets ``gap`` where the list is truncated. That resolves
nearly all points. The few that reach a truncation marker are searched again, with higher limits and without
the dropped points, until all are resolved. The result matches the sequential greedy algorithm.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode

from pairmill.operators.groups import map_groups
from pairmill.operators.skew import lookup_join
from pairmill.reporting import value_count_exprs
from pairmill.session import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    materialize_to_parquet,
    get_task_count_for_rows,
)
from pairmill.similarity import tiles
from pairmill.similarity.grid import DEFAULT_SEARCH_CONFIG, Grid, SearchConfig
from pairmill.similarity.points import point_metric_exprs
from pairmill.similarity.search import link_profile

# Point states: kept (STAYS), dropped as a duplicate (FALLS), blocked on a point in another
# partition (WAITS), or in need of a wider search (UNSURE).
STAYS = "stays"
FALLS = "falls"
WAITS = "waits"
UNSURE = "unsure"

_MOST_WIDENING = 16
_POINT = ["scope", "id"]
_DUPLICATES_SCHEMA = "scope string, id long, duplicate_of long"
# A blocked point also records its blocker in another partition, and its own state if that is kept or dropped.
_FORK = ("blocker", "if_stays", "if_falls")
_OUTCOME_SCHEMA = """
    scope string, id long, state string, duplicate_of long, blocker long, if_stays string, if_falls string"""
_OUTCOME_TYPE = pa.struct(
    {
        "scope": pa.string(),
        "id": pa.int64(),
        "state": pa.string(),
        "duplicate_of": pa.int64(),
    }
    | {"blocker": pa.int64(), "if_stays": pa.string(), "if_falls": pa.string()}
)


def near_duplicates(
    points: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return the points to drop: ``scope``, ``id`` and ``duplicate_of``, the first similar point that is kept."""
    is_single_scope = F.min("scope") == F.max("scope")
    points, metrics = checkpoint_with_metrics(
        points, one_scope=is_single_scope, **point_metric_exprs()
    )
    count = metrics["total"]
    if count <= search.small_scope:
        return _dedup_small_scopes(points, count)
    if metrics.pop("one_scope"):
        return _dedup_large_scopes(points, Grid.fit(search, points, **metrics))

    large_scopes = (
        points.groupBy("scope").count().where(col("count") > search.small_scope)
    )
    large_scopes, large_metrics = checkpoint_with_metrics(
        large_scopes,
        total=F.sum("count"),
        residents=F.max("count"),
        seekers=F.max("count"),
    )
    if large_metrics["residents"] is None:
        return _dedup_small_scopes(points, count)
    joined = lookup_join(points, large_scopes, ["scope"], "left", spread_by=["id"])
    small_df = joined.where("count is null").drop("count")
    large_df = joined.where("count is not null").drop("count")
    grid = Grid.fit(search, large_df, **(metrics | large_metrics))
    return _dedup_small_scopes(small_df, count).unionByName(
        _dedup_large_scopes(large_df, grid)
    )


def sweep_thresholds(
    points: DataFrame,
    thresholds: Sequence[float],
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return one row per threshold: its zero-based ``cutoff_no`` and the counts of ``links`` and ``removed`` points.

    ``points`` must form a single scope and use the lowest threshold. One search counts the links for all
    thresholds. Deduplication then runs for each threshold in parallel, on the points linked at that threshold.
    Only points linked to an earlier point can be dropped, so only those are queried again.
    """
    points = checkpoint(points)
    profile = checkpoint(link_profile(points, thresholds, search))
    candidates = (
        points.drop("scope", "threshold")
        .join(profile, "id")
        .select("*", posexplode(lit(list(thresholds))).alias("cutoff_no", "threshold"))
        .where("best > threshold")
        .withColumn("scope", col("cutoff_no").cast("string"))
        .withColumn("seeker", expr("links[cutoff_no] > 0"))
        .select(*points.columns)
    )
    removed = near_duplicates(candidates, search).selectExpr(
        "int(scope) as cutoff_no", "0L as links", "1L as removed"
    )
    link_counts = profile.selectExpr(
        "posexplode(links) as (cutoff_no, links)", "0L as removed"
    )
    zero_counts = points.sparkSession.range(
        0, len(thresholds), numPartitions=1
    ).selectExpr("int(id)", "0L", "0L")
    counts = link_counts.union(removed).union(zero_counts)
    return counts.groupBy("cutoff_no").agg(
        F.sum("links").alias("links"), F.sum("removed").alias("removed")
    )


def _dedup_small_scopes(points: DataFrame, count: int) -> DataFrame:
    by_scope = points.repartition(
        get_task_count_for_rows(points.sparkSession, count), "scope"
    )
    return map_groups(
        by_scope, ["scope"], "id", tiles.duplicates_in_scope, _DUPLICATES_SCHEMA
    )


def _dedup_large_scopes(points: DataFrame, grid: Grid) -> DataFrame:
    max_neighbors = grid.search.first_partners
    depth = grid.search.first_depth
    duplicate_dfs = []
    while True:
        outcomes, unsure_count = _resolve_links(
            grid.earliest_links(points, max_neighbors, depth),
            grid.search.links_per_task,
        )
        duplicate_dfs.append(outcomes.where(col("state") == FALLS).drop("state"))
        if not unsure_count:
            return reduce(DataFrame.unionByName, duplicate_dfs)
        state = coalesce("state", lit(STAYS))
        remaining = (
            points.join(outcomes, _POINT, "left")
            .where(state != FALLS)
            .withColumn("seeker", state == UNSURE)
        )
        points = materialize_to_parquet(
            remaining.select(*points.columns), "standing-points"
        )
        grid = grid.for_seekers(unsure_count)
        max_neighbors = max_neighbors * 4
        depth = depth * 8


def _resolve_links(links: DataFrame, links_per_task: int) -> tuple[DataFrame, int]:
    """Resolve as many points as the links allow. Return the linked points' outcomes and the ``UNSURE`` count.

    Each task scans an id range in order, so a dependency chain of any length within a range takes one
    pass. The first range is always fully resolved, which bounds the passes by the number of ranges.
    If a pass leaves most links unresolved, chains span multiple ranges. Boundary points are then resolved
    by pointer jumping, which splits a sparse chain into short segments. The ranges also grow, so that each
    later pass leaves only a fraction of those segments unresolved.
    """
    links, count = checkpoint_with_count(links)
    resolved_dfs = []
    unsure_count = 0
    range_scale = 1
    kept_points = None
    while True:
        num_ranges = max(math.ceil(count / (links_per_task * range_scale)), 1)
        pass_results = _in_ranges(links, num_ranges, kept_points).mapInArrow(
            _resolve_partition, _OUTCOME_SCHEMA
        )
        conditional_outcomes, state_counts = checkpoint_with_metrics(
            pass_results, **value_count_exprs("state", (WAITS, UNSURE))
        )
        outcomes = conditional_outcomes.drop(*_FORK)
        resolved_dfs.append(outcomes.where(col("state") != WAITS))
        unsure_count += state_counts[UNSURE]
        if not state_counts[WAITS]:
            return reduce(DataFrame.unionByName, resolved_dfs), unsure_count
        links = materialize_to_parquet(
            _get_unresolved_links(links, outcomes), "open-links"
        )
        kept_points = None
        previous_count, count = count, links.count()
        if 2 * count > previous_count:
            range_scale, boundary_points = min(
                4 * range_scale, _MOST_WIDENING
            ), _resolve_boundary_states(conditional_outcomes, num_ranges)
            kept_points, dropped_points = (
                boundary_points.where(col("state") == state).select(*_POINT)
                for state in (STAYS, FALLS)
            )
            dropped_points = dropped_points.selectExpr(
                "scope", "id as partner", "false as gap"
            )
            links = lookup_join(
                links,
                dropped_points,
                ["scope", "partner", "gap"],
                "left_anti",
                spread_by=["id"],
            )


def _resolve_boundary_states(conditional_outcomes: DataFrame, ranges: int) -> DataFrame:
    """Resolve the ``state`` of points that block other ranges. Each pointer jump doubles the ranges spanned."""
    blockers = (
        conditional_outcomes.where("blocker is not null")
        .selectExpr("scope", "blocker as id")
        .distinct()
    )
    boundary_points = checkpoint(
        conditional_outcomes.drop("duplicate_of").join(blockers, _POINT)
    )

    def build_state_expr(blocker_state: str) -> str:
        return f"case {blocker_state} when '{STAYS}' then if_stays when '{FALLS}' then if_falls else '{WAITS}' end"

    for _ in range(ranges.bit_length()):
        blocker_states = boundary_points.selectExpr(
            "scope", "id as blocker", f"struct(state, {', '.join(_FORK)}) as ahead"
        )
        updated = lookup_join(
            boundary_points,
            blocker_states,
            ["scope", "blocker"],
            "left",
            spread_by=["id"],
        ).selectExpr(
            *_POINT,
            f"if(state = '{WAITS}', {build_state_expr('ahead.state')}, state) as state",
            "ahead.blocker",
            *(
                f"{build_state_expr(f'ahead.{column}')} as {column}"
                for column in _FORK[1:]
            ),
        )
        boundary_points = checkpoint(updated)
    return boundary_points


def _in_ranges(links: DataFrame, ranges: int, staying: DataFrame | None) -> DataFrame:
    """Range-partition and sort the links. ``undecided`` flags neighbors whose state may depend on another range."""
    if ranges > 1:
        undecided = links.select(*_POINT).distinct()
        if staying is not None:
            undecided = undecided.join(staying, _POINT, "left_anti")
        undecided = undecided.selectExpr("scope", "id as partner", "true as undecided")
        flagged_links = lookup_join(
            links, undecided, ["scope", "partner"], "left", spread_by=["id"]
        )
    else:
        flagged_links = links.withColumn("undecided", lit(False))
    sorted_links = flagged_links.repartitionByRange(
        ranges, *_POINT
    ).sortWithinPartitions(*_POINT, "partner", "gap")
    return sorted_links.select(*_POINT, "partner", "gap", "undecided")


def _get_unresolved_links(links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the links of blocked points, excluding dropped neighbors and setting ``gap`` for ``UNSURE`` ones."""
    blocked_links = links.join(
        outcomes.where(col("state") == WAITS).select(*_POINT), _POINT, "left_semi"
    )
    neighbor_states = outcomes.where(col("state").isin(FALLS, UNSURE)).selectExpr(
        "scope", "id as partner", "state"
    )
    return (
        lookup_join(
            blocked_links,
            neighbor_states,
            ["scope", "partner"],
            "left",
            spread_by=["id"],
        )
        .withColumn("gap", col("gap") | col("state").eqNullSafe(UNSURE))
        .where("gap or state is null")
        .select(*links.columns)
    )


def _resolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_links() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                )
            )

    for outcomes in batched(_resolve_points_in_order(iter_links()), 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(outcomes, _OUTCOME_TYPE))


def _resolve_point_state(
    links: Sequence[tuple], states: Mapping[int, str]
) -> tuple[str, int | None]:
    """Return a point's state and the neighbor that determines it: the first one that was not dropped."""
    for _, _, neighbor, gap, undecided in links:
        neighbor_state = UNSURE if gap else states.get(neighbor, WAITS)
        if neighbor_state == STAYS or (neighbor_state == WAITS and not undecided):
            return FALLS, neighbor
        if neighbor_state != FALLS:
            return neighbor_state, neighbor
    return STAYS, None


def _resolve_points_in_order(links: Iterable[tuple]) -> Iterator[tuple]:
    """Resolve points in id order. A blocked point is evaluated for both possible outcomes of its blocker."""
    for scope, scope_links in groupby(links, key=itemgetter(0)):
        states: dict[int, str] = {}
        blockers: dict[int, int] = {}
        branches_by_blocker: dict[int, list[dict[int, str]]] = {}
        for point, group in groupby(scope_links, key=itemgetter(1)):
            point_links = list(group)
            state, neighbor = _resolve_point_state(point_links, states)
            states[point], dependency = state, (None, None, None)
            if state == WAITS:
                blocker = blockers[point] = blockers.get(neighbor, neighbor)
                branches = branches_by_blocker.setdefault(
                    blocker, [{blocker: STAYS}, {blocker: FALLS}]
                )
                for branch in branches:
                    branch[point] = _resolve_point_state(
                        point_links, ChainMap(branch, states)
                    )[0]
                dependency = (blocker, *(branch[point] for branch in branches))
            yield scope, point, state, neighbor if state == FALLS else None, *dependency
