"""An incremental on-disk vector index that reads only the cells that may contain a match for a query.

Points are stored in segments. Each segment has its own pivots, fitted to its own points, and one partition per
Voronoi cell, so new topics do not require repartitioning old data. New points are merged with the latest segments
until the preceding one is at least twice as large (Bentley and Saxe, 1980). As a result, n points occupy at most
log2(n) + 1 segments regardless of the number of loads, and each point is written O(log n) times.

Each segment is a single commit that supersedes the segments merged into it. A crash leaves the index unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_set, lit

from pairmill.functions.vectors import to_matrix, normalize_rows
from pairmill.session import create_empty_df
from pairmill.similarity.points import POINTS_SCHEMA, sample_unit_vectors
from pairmill.similarity.routing import (
    MAX_SAMPLE,
    SAMPLE_PER_PIVOT,
    VoronoiCells,
    choose_pivots,
)
from pairmill.sources.commits import Commit, CommitFolder
from pairmill.sources.files import verbatim

ROWS_PER_CELL = 4_096
MAX_CELLS = MAX_SAMPLE // SAMPLE_PER_PIVOT
_ROWS_PER_STEP = 1_024


@dataclass(frozen=True, eq=False)
class Segment:
    """``size`` points and their ``cell``, from loads up to ``last_load``. ``pivots`` is empty for a single cell."""

    commit: Commit
    points: DataFrame
    size: int
    last_load: int
    pivots: np.ndarray


def nearest_pivot_cell(pivots: np.ndarray) -> Column:
    """Return a column that assigns each point to the Voronoi cell of its nearest pivot."""

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (normalize_rows(to_matrix(vectors)) @ pivots.T).argmax(axis=1), pa.int32()
        )

    return arrow_udf(assign_cells, "int")("vector")


class VectorIndex:
    """The index at ``path``, empty if the path is missing. Segments get one cell per ``rows_per_cell`` points."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_cell: int = ROWS_PER_CELL
    ) -> None:
        self.folder = CommitFolder(spark, path)
        self._rows_per_cell = rows_per_cell
        self._opened: dict[Commit, Segment] = {}

    def segments(self) -> list[Segment]:
        """Return the segments, oldest and largest first. They are immutable, so pivots and file listings are cached."""
        self._opened = {
            commit: self._opened.get(commit) or self._open(commit)
            for commit in self.folder.current()
        }
        return list(self._opened.values())

    def _open(self, commit: Commit) -> Segment:
        metadata = self.folder.note(commit)
        points = self.folder.spark.read.schema(f"{POINTS_SCHEMA}, cell int").parquet(
            verbatim(commit.path)
        )
        return Segment(
            commit,
            points,
            metadata["size"],
            metadata["last_load"],
            np.array(metadata["pivots"]),
        )

    def last_load(self) -> int:
        """Return the number of the latest load with an indexed point, or 0 if the index is empty."""
        return max((segment.last_load for segment in self.segments()), default=0)

    def add(self, points: DataFrame, last_load: int) -> None:
        """Index the loads after :meth:`last_load`, up to the given one. ``points`` should be materialized."""
        if last_load <= self.last_load() or not (size := points.count()):
            return
        segments, since = self.segments(), None
        while segments and segments[-1].size < 2 * size:
            segment = segments.pop()
            points = points.unionByName(segment.points.drop("cell"))
            size = size + segment.size
            since = segment.commit.since
        pivots, cell = np.empty(0), lit(0)
        if (num_cells := min(math.ceil(size / self._rows_per_cell), MAX_CELLS)) > 1:
            pivots = choose_pivots(
                sample_unit_vectors(points, size, num_cells * SAMPLE_PER_PIVOT),
                num_cells,
            )
            cell = nearest_pivot_cell(pivots)
        # Rebalance to write one file per small cell and split skewed cells across tasks.
        by_cell = points.withColumn("cell", cell).hint("rebalance", "cell")
        metadata = {"size": size, "last_load": last_load, "pivots": pivots.tolist()}
        self.folder.commit(
            by_cell.write.format("parquet").partitionBy("cell"),
            since=since,
            note=metadata,
        )

    def within_reach(self, queries: DataFrame) -> DataFrame:
        """Return the points of every cell that may contain a match for a query. Other partitions are pruned."""
        segments = self.segments()
        layouts = {
            segment.commit.number: VoronoiCells(segment.pivots)
            for segment in segments
            if len(segment.pivots)
        }
        probed_cells = _get_probed_cells(queries, layouts) if layouts else {}
        segment_dfs = [create_empty_df(self.folder.spark, POINTS_SCHEMA)]
        for segment in segments:
            cells = (
                probed_cells.get(segment.commit.number, [])
                if len(segment.pivots)
                else [0]
            )
            segment_dfs.append(
                segment.points.where(col("cell").isin(cells)).drop("cell")
            )
        return reduce(DataFrame.union, segment_dfs)


def _get_probed_cells(
    queries: DataFrame, layouts: dict[int, VoronoiCells]
) -> dict[int, list[int]]:
    """Return the cells to probe, by segment. Each task deduplicates its cells to keep the shuffle small."""

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_masks = {
            segment_id: np.zeros(len(layout.pivots), dtype=bool)
            for segment_id, layout in layouts.items()
        }
        for batch in batches:
            for chunk in (
                batch.slice(start, _ROWS_PER_STEP)
                for start in range(0, len(batch), _ROWS_PER_STEP)
            ):
                unit_vectors = normalize_rows(to_matrix(chunk["vector"]))
                thresholds = chunk["threshold"].to_numpy()
                for segment_id in (
                    segment_id
                    for segment_id, mask in cell_masks.items()
                    if not mask.all()
                ):
                    cell_masks[segment_id][
                        layouts[segment_id].memberships(unit_vectors, thresholds)[1]
                    ] = True
        for segment_id, mask in cell_masks.items():
            yield pa.record_batch(
                {
                    "segment": np.full(mask.sum(), segment_id),
                    "cell": np.flatnonzero(mask),
                }
            )

    cells_df = queries.select("vector", "threshold").mapInArrow(
        find_cells, "segment long, cell long"
    )
    return dict(cells_df.groupBy("segment").agg(collect_set("cell")).collect())
