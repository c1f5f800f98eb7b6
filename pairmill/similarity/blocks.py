"""Compare large point sets with a block nested-loop join that shuffles and writes each vector once.

Shuffling a vector to every tile that needs it uses disk space quadratic in the input size. Instead, Spark sorts the
points into Parquet files of bounded size (*blocks*) and joins only the file names. Each task holds one block of
queries (``seeker`` rows) and reads the matching blocks of candidates (``resident`` rows) from the shared folder,
one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from pairmill.functions.vectors import to_matrix, normalize_rows
from pairmill.operators.groups import Kernel, map_groups, iter_sorted_groups
from pairmill.session import checkpoint_with_metrics, new_scratch_path
from pairmill.similarity.routing import VoronoiCells
from pairmill.similarity.stored import nearest_pivot_cell
from pairmill.sources.task_folders import TaskFolder

_ROWS_PER_STEP = 1_024
_TASKS_PER_CORE = 16
# Spark estimates range boundaries by sampling. Target less than a full block so a partition fits in one file.
_FILL_FACTOR = 0.85
# Within a block, rows with the same values for these columns form a contiguous run sorted by id.
_RUN_KEYS = ["scope", "seeker", "cell"]


def _with_role(batch: pa.RecordBatch, *, resident: bool) -> pa.RecordBatch:
    """Flag all rows as either candidates only or queries only."""
    flags = np.full(len(batch), resident)
    points = batch.select(["scope", "cell", "id", "threshold", "vector"])
    return points.append_column("resident", pa.array(flags)).append_column(
        "seeker", pa.array(~flags)
    )


def _filter_by_mask(batch: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    return batch if mask.all() else batch.filter(mask)


def _build_tile(queries: pa.RecordBatch, candidates: pa.RecordBatch) -> pa.RecordBatch:
    """Combine queries and candidates into one batch sorted by id.

    For a point on both sides, the query row sorts first so the point is not treated as its own earlier candidate.
    """
    tile = pa.concat_batches(
        [_with_role(candidates, resident=True), _with_role(queries, resident=False)]
    )
    if candidates["id"][-1].as_py() < queries["id"][0].as_py():
        return tile
    return tile.sort_by([("id", "ascending"), ("resident", "ascending")])


@dataclass(frozen=True)
class _Blocks:
    folder: TaskFolder
    cells: VoronoiCells
    earlier_only: bool

    def _runs(self, name: str) -> dict[tuple, pa.RecordBatch]:
        batches = pq.ParquetFile(pa.BufferReader(self.folder.read(name))).iter_batches(
            4_096, use_threads=False
        )
        return {
            tuple(run[key][0].as_py() for key in _RUN_KEYS): run
            for run in iter_sorted_groups(batches, _RUN_KEYS)
        }

    def _visits(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a (cell, query) boolean mask of the cells each query must probe."""
        if len(self.cells.pivots) == 1:
            return np.ones((1, len(queries)), dtype=bool)
        probe_mask = np.zeros((len(self.cells.pivots), len(queries)), dtype=bool)
        for start in range(0, len(queries), _ROWS_PER_STEP):
            chunk = queries.slice(start, _ROWS_PER_STEP)
            rows, cells, _ = self.cells.memberships(
                normalize_rows(to_matrix(chunk["vector"])),
                chunk["threshold"].to_numpy(),
            )
            probe_mask[cells, start + rows] = True
        return probe_mask

    def reach(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the cells probed by each block's queries, with the highest query id per cell."""
        for queries in iter_sorted_groups(batches, ["block", "scope"]):
            probe_mask, ids = self._visits(queries), queries["id"].to_numpy()
            cells = np.flatnonzero(probe_mask.any(axis=1)).astype(np.int32)
            probed = (
                queries.select(["block", "scope"])
                .take(np.zeros_like(cells))
                .append_column("cell", pa.array(cells))
            )
            yield probed.append_column(
                "last_id", pa.array([ids[probe_mask[cell]].max() for cell in cells])
            )

    def compare(
        self, block_pairs: pa.RecordBatch, kernel: Kernel
    ) -> Iterator[pa.RecordBatch]:
        """Run ``kernel`` on one block's queries against each candidate run in ``block_pairs``.

        Once the kernel reports a gap for a query, that query skips runs that start after the gap.
        """
        load_runs = lru_cache(1)(self._runs)
        scope = block_pairs["scope"][0].as_py()
        query_runs = (
            run
            for key, run in load_runs(block_pairs["block"][0].as_py()).items()
            if key[:2] == (scope, True)
        )
        queries = pa.concat_batches(list(query_runs)).sort_by("id")
        probe_mask = self._visits(queries)
        ids = queries["id"].to_numpy()
        cutoff_ids = (
            ids.copy()
            if self.earlier_only
            else np.full(len(ids), np.iinfo(np.int64).max)
        )
        for pair in block_pairs.to_pylist():
            is_active = probe_mask[pair["cell"]] & (cutoff_ids >= pair["first_id"])
            if not is_active.any():
                continue
            candidate_run = load_runs(pair["host"])[
                tuple(pair[key] for key in _RUN_KEYS)
            ]
            candidates = _filter_by_mask(
                candidate_run, candidate_run["resident"].to_numpy(zero_copy_only=False)
            )
            for result in kernel(
                _build_tile(_filter_by_mask(queries, is_active), candidates)
            ):
                if "gap" in result.schema.names and pc.any(result["gap"]).as_py():
                    gaps = result.filter(result["gap"])
                    np.minimum.at(
                        cutoff_ids,
                        ids.searchsorted(gaps["id"].to_numpy()),
                        gaps["partner"].to_numpy(),
                    )
                yield result


def compare_in_blocks(
    points: DataFrame,
    cells: VoronoiCells,
    block_rows: int,
    kernel: Kernel,
    schema: str,
    *,
    earlier_only: bool,
) -> DataFrame:
    """Run ``kernel`` over tiles that pair each query exactly once with every candidate in the cells it probes.

    With ``earlier_only``, candidates with a higher id may be skipped. Tasks must have access to the shared folder.
    """
    spark = points.sparkSession
    path = new_scratch_path(points.sparkSession, "point-blocks")
    assigned = points.withColumn(
        "cell", nearest_pivot_cell(cells.pivots) if len(cells.pivots) > 1 else lit(0)
    )
    num_partitions = (
        int(points.count() / _FILL_FACTOR) // max(block_rows, _ROWS_PER_STEP) + 1
    )
    ordered = assigned.repartitionByRange(
        num_partitions, *_RUN_KEYS, "id"
    ).sortWithinPartitions(*_RUN_KEYS, "id")
    ordered.write.option("maxRecordsPerFile", block_rows).parquet(path)
    stored = (
        spark.read.schema(assigned.schema)
        .parquet(path)
        .withColumn("block", col("_metadata.file_name"))
    )
    blocks = _Blocks(TaskFolder.at(spark, path), cells, earlier_only)

    queries = stored.where("seeker").select(
        "block", "scope", "id", "threshold", "vector"
    )
    probed_cells = queries.mapInArrow(
        blocks.reach, "block string, scope string, cell int, last_id long"
    )
    # Merge partial results, since Spark may split a file across tasks.
    probed_cells = probed_cells.groupBy("block", "scope", "cell").agg(
        F.max("last_id").alias("last_id")
    )
    candidate_runs = (
        stored.where("resident")
        .groupBy(col("block").alias("host"), *_RUN_KEYS)
        .agg(F.min("id").alias("first_id"))
    )
    block_pairs = probed_cells.join(candidate_runs, ["scope", "cell"]).where(
        "first_id <= last_id" if earlier_only else "true"
    )
    pair_rank = row_number().over(
        Window.partitionBy("block", "scope").orderBy(
            "cell", "first_id", "host", "seeker"
        )
    )
    block_pairs, metrics = checkpoint_with_metrics(
        block_pairs.withColumn("turn", pair_rank),
        blocks=expr("count_if(turn = 1)"),
        meetings=count("*"),
    )

    # With few blocks, split each block's pairs round-robin into buckets (``lane``) to keep all cores busy.
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    num_buckets = math.ceil(target_tasks / max(metrics["blocks"], 1))
    bucket_keys = ["block", "scope", "lane"]
    num_tasks = (
        min(
            metrics["meetings"] // math.ceil(_ROWS_PER_STEP / block_rows),
            metrics["blocks"] * num_buckets,
        )
        + 1
    )
    # Range partitioning balances the pair counts; hash partitioning would put several large buckets in one task.
    partitioned = block_pairs.withColumn(
        "lane", col("turn") % num_buckets
    ).repartitionByRange(num_tasks, *bucket_keys)
    return map_groups(
        partitioned,
        bucket_keys,
        "turn",
        lambda group: blocks.compare(group, kernel),
        schema,
    )
