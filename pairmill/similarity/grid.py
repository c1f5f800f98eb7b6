"""Shuffle points to their cells, split oversized cells into tiles, and run a comparison kernel on each tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from pairmill.functions.vectors import to_matrix, normalize_rows
from pairmill.operators.groups import Kernel, map_groups
from pairmill.operators.skew import lookup_join
from pairmill.session import (
    checkpoint,
    checkpoint_with_count,
    get_shared_folder,
    get_task_count_for_rows,
)
from pairmill.similarity import tiles
from pairmill.similarity.blocks import compare_in_blocks
from pairmill.similarity.boxes import BoxRouting
from pairmill.similarity.points import sample_unit_vectors
from pairmill.similarity.routing import (
    MAX_SAMPLE,
    CellLayout,
    CheapestRouting,
    SearchSizing,
    PivotRouting,
    Routing,
    VoronoiCells,
)
from pairmill.sources.task_folders import TaskFolder

# The default for all input sizes. Pairs can only be missed if the caller opts in to approximate search.
EXACT_ROUTING = CheapestRouting((PivotRouting(), BoxRouting()))
LINKS_SCHEMA = "scope string, id long, partner long, gap boolean"
_CELL_KEYS = ["cell", "scope"]
_TILE_KEYS = [*_CELL_KEYS, "tile"]
_TASKS_PER_CORE = 4
# Tile size bounds: a few seconds of matrix multiplication, and 64 MB of floats per side.
_LEAST_TILE_PRODUCTS = 2**36
_MOST_TILE_NUMBERS = 2**24
# Small blocks add no shuffle cost, so they are just large enough for matrix multiplication to outweigh I/O.
_MOST_BLOCK_ROWS = 2**15
_MOST_BLOCK_NUMBERS = 2**23
# Cells with at most this many slices are searched in full, which is cheaper than another pass.
_MAX_UNSPLIT_SLICES = 4
_VISITS_PER_STEP = 1 << 22
# Above this candidate-to-query ratio, it is worth pre-filtering to the cells that queries actually probe.
_FEW_SEEKERS = 4


@dataclass(frozen=True)
class SearchConfig:
    """Routing strategy and per-task limits. The limits affect only the cost, not the result."""

    routing: Routing = EXACT_ROUTING
    # Maximum rows per side (candidates and queries) of a tile. Derived from the data by default.
    tile_rows: int | None = None
    # Scopes with at most this many vectors are processed as a single group.
    small_scope: int = 1_024
    # Limits for the first selection pass: the maximum matches per vector and tile, and the approximate number of
    # candidates scanned in an oversized cell. Later passes raise both for vectors that are still unresolved.
    first_partners: int = 32
    first_depth: int = 4_096
    links_per_task: int = 250_000


DEFAULT_SEARCH_CONFIG = SearchConfig()


@dataclass(frozen=True)
class Grid:
    """A search plan fitted to a set of points."""

    search: SearchConfig
    cells: CellLayout
    extent: SearchSizing
    # If set, tasks read their tiles from the shared folder in blocks of this size instead of through a shuffle.
    block_rows: int | None = None

    @classmethod
    def fit(
        cls,
        search: SearchConfig,
        points: DataFrame,
        *,
        total: int,
        residents: int,
        seekers: int,
        dimensions: int,
        threshold: float,
    ) -> Grid:
        """Choose the cell layout and tile size for ``total`` points.

        ``residents`` and ``seekers`` are the candidate and query counts of the largest scope.
        """
        count = max(residents, seekers)
        num_cores = points.sparkSession.sparkContext.defaultParallelism
        # Larger tiles reduce shuffling, so make them as large as memory allows while keeping a few per core.
        min_rows = math.isqrt(_LEAST_TILE_PRODUCTS // dimensions)
        max_rows = _MOST_TILE_NUMBERS // dimensions
        tile_rows = min(
            max(math.ceil(count / math.sqrt(_TASKS_PER_CORE * num_cores)), min_rows),
            max_rows,
        )
        extent = SearchSizing(
            residents, seekers, threshold, search.tile_rows or tile_rows
        )
        sample = sample_unit_vectors(points, total, min(256 + count // 100, MAX_SAMPLE))
        cells = search.routing.fit(sample, extent)
        spark = points.sparkSession
        if count <= extent.tile_rows or not TaskFolder.at(
            spark, get_shared_folder(spark)
        ):
            return cls(search, cells, extent)
        if search.routing == EXACT_ROUTING and 2 * cells.cost > extent.comparisons:
            # Use a single cell: a layout that saves less than half the work would only fragment the blocks.
            cells = VoronoiCells(sample[:1], extent.comparisons)
        block_rows = min(
            extent.tile_rows, _MOST_BLOCK_ROWS, _MOST_BLOCK_NUMBERS // dimensions
        )
        return cls(
            search,
            cells,
            extent,
            block_rows if isinstance(cells, VoronoiCells) else None,
        )

    def for_seekers(self, num_queries: int) -> Grid:
        """Return a copy with the same layout, sized for at most ``num_queries`` query points."""
        return replace(
            self,
            extent=replace(self.extent, seekers=min(num_queries, self.extent.seekers)),
        )

    def compare(
        self,
        points: DataFrame,
        kernel: Kernel,
        schema: str,
        *,
        earlier_only: bool = False,
    ) -> DataFrame:
        """Run ``kernel`` over tiles that together cover every cell completely.

        ``earlier_only`` indicates that the kernel compares a query only with candidates that have a lower id.
        """
        if self.block_rows:
            return compare_in_blocks(
                points,
                self.cells,
                self.block_rows,
                kernel,
                schema,
                earlier_only=earlier_only,
            )
        members, _ = self._tiled(points, None)
        return self._run(members, kernel, schema)

    def effort(self, points: DataFrame) -> DataFrame:
        """Return one row counting non-empty ``cells``, cell assignments (``visits``) and comparisons (``meetings``)."""
        members = self._routed(points).selectExpr(
            "scope", "resident", "seeker", "inline(cells)"
        )
        comparisons = expr(
            "double(count_if(resident and home)) * count_if(seeker) as meetings"
        )
        cell_stats = members.groupBy(*_CELL_KEYS).agg(
            F.count("*").alias("visits"), comparisons
        )
        return cell_stats.selectExpr(
            "count(*) as cells", "sum(visits) as visits", "sum(meetings) as meetings"
        )

    def earliest_links(self, points: DataFrame, partners: int, depth: int) -> DataFrame:
        """Return each query's earliest matches, with a ``gap`` marker where the list may be truncated.

        A cell with far more than ``depth`` candidates is searched only up to a cutoff id (``horizon``) with about
        ``depth`` candidates before it. Queries past the cutoff get a gap at that id. The block join needs no
        cutoff, since a query with many matches stops at its first gap.
        """
        first_links = partial(tiles.first_links, partners=partners, earlier_only=True)
        if self.block_rows:
            return self.compare(points, first_links, LINKS_SCHEMA, earlier_only=True)
        members, truncated_queries = self._tiled(points, depth)
        links = self._run(members, first_links, LINKS_SCHEMA)
        if truncated_queries is not None:
            links = links.union(
                truncated_queries.selectExpr(
                    "scope", "id", "horizon as partner", "true as gap"
                )
            )
        elif not self.cells.overlapping:
            return links
        # Deduplicate matches and keep only the earliest gap per query.
        grouped = links.groupBy("scope", "id", "gap", expr("if(gap, null, partner)"))
        return grouped.agg(F.min("partner").alias("partner")).select(*links.columns)

    @property
    def _may_crowd(self) -> bool:
        return self.extent.count > self.extent.tile_rows

    def _routed(self, points: DataFrame) -> DataFrame:
        layout = self.cells
        chunk_size = max(_VISITS_PER_STEP // self.cells.most_visits, 1)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                unit_vectors = normalize_rows(to_matrix(chunk["vector"]))
                rows, cells, is_home = layout.memberships(
                    unit_vectors, chunk["threshold"].to_numpy()
                )
                keep_mask = (
                    is_home | chunk["seeker"].to_numpy(zero_copy_only=False)[rows]
                )
                offsets = np.searchsorted(
                    rows[keep_mask], np.arange(len(chunk) + 1)
                ).astype(np.int32)
                memberships = pa.StructArray.from_arrays(
                    [cells[keep_mask], is_home[keep_mask]], ["cell", "home"]
                )
                yield chunk.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, memberships)
                )

        input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in points.dtypes)
        return points.mapInArrow(
            assign_cells, f"{input_ddl}, cells array<struct<cell: long, home: boolean>>"
        )

    def _tiled(
        self, points: DataFrame, depth: int | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of every tile, and any queries whose search of a cell is truncated by its ``horizon``."""
        routed = self._routed(points)
        members = (
            (checkpoint(routed) if self._may_crowd else routed)
            .selectExpr("*", "inline(cells)")
            .withColumn("resident", expr("resident and home"))
            .drop("cells", "home")
        )
        if _FEW_SEEKERS * self.extent.seekers < self.extent.residents:
            probes = self._routed(points.where("seeker")).selectExpr(
                "scope", "inline(cells)"
            )
            members = lookup_join(
                members,
                probes.select(*_CELL_KEYS).distinct(),
                _CELL_KEYS,
                "left_semi",
                spread_by=["id"],
            )
        if self._may_crowd:
            oversized_cells, num_oversized = checkpoint_with_count(
                self._crowded_cells(members, depth)
            )
            if num_oversized:
                return _split_cells(
                    lookup_join(
                        members, oversized_cells, _CELL_KEYS, "left", spread_by=["id"]
                    )
                )
        return members.withColumn("tile", lit(0)), None

    def _crowded_cells(self, members: DataFrame, depth: int | None) -> DataFrame:
        """Return the cells that exceed one tile, with the number of candidate ``slices`` and query ``shards`` needed."""
        tile_rows = self.extent.tile_rows
        candidate_count = count_if("resident")
        scan_count = candidate_count
        cutoff_id = lit(None).cast("long")
        if depth:
            # The minimum id of a 1-in-n sample has about n candidates before it, which avoids a sort.
            is_sampled = col("resident") & (pmod(xxhash64("id"), lit(depth)) == 0)
            needs_cutoff = candidate_count > max(
                _MAX_UNSPLIT_SLICES * tile_rows, 2 * depth
            )
            cutoff_id = when(needs_cutoff, F.min(when(is_sampled, col("id"))))
            scan_count = when(cutoff_id.isNull(), candidate_count).otherwise(2 * depth)
        return (
            members.groupBy(*_CELL_KEYS)
            .agg(
                ceil(scan_count / tile_rows).alias("slices"),
                ceil(count_if("seeker") / tile_rows).alias("shards"),
                cutoff_id.alias("horizon"),
            )
            .where("slices > 1 or shards > 1 or horizon is not null")
        )

    def _run(self, members: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        # Tile costs vary, so use several tasks per core when there are many tiles.
        num_tasks = get_task_count_for_rows(members.sparkSession, self.extent.count) * (
            _TASKS_PER_CORE if self._may_crowd else 1
        )
        # Hash partitioning a few large tiles would cause skew and leave tasks idle. Assign cells round-robin
        # instead, and spread the tiles of each cell evenly with a golden-ratio stride.
        stride = int(num_tasks * (math.sqrt(5) - 1) / 2) | 1
        partition_id = pmod(
            F.hash("scope") + col("cell") + col("tile") * stride, lit(num_tasks)
        ).cast("int")
        rows = members.select(
            *_TILE_KEYS, "id", "threshold", "vector", "resident", "seeker"
        )
        return map_groups(
            rows.repartitionById(num_tasks, partition_id),
            _TILE_KEYS,
            "id",
            kernel,
            schema,
        )


def _split_cells(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each cell into slices x shards tiles, replicating candidates across a row and queries down a column."""
    salted = members.withColumns(
        {col_name: greatest(col_name, lit(1)) for col_name in ("slices", "shards")}
    ).selectExpr(
        "*",
        "pmod(hash(id), slices) as slice",
        "pmod(hash(id, 1), shards) as shard",
        "coalesce(id > horizon, false) as beyond",
    )
    candidate_tiles = "if(resident and not beyond, sequence(slice * shards, (slice + 1) * shards - 1), array())"
    query_tiles = (
        "if(seeker, sequence(shard, shard + (slices - 1) * shards, shards), array())"
    )
    tiled = salted.withColumn(
        "tile", expr(f"explode(array_union({candidate_tiles}, {query_tiles}))")
    ).withColumns(
        {
            "resident": expr("resident and not beyond and tile div shards = slice"),
            "seeker": expr("seeker and pmod(tile, shards) = shard"),
        }
    )
    return tiled, salted.where("seeker and beyond")
