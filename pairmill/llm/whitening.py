"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Each task reduces its centred vectors, block by block, to one triangular QR factor, and a tree reduction merges the
factors. Only the top level, with dimensions^2 values per factor, is collected. The final factor's singular values
and vectors, computed by :mod:`pairmill.llm.bidiagonal`, match those of the full centred data. This avoids forming
the covariance matrix, which would square the condition number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    desc,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    try_multiply,
    try_sum,
)

from pairmill.llm.arrays import Ragged
from pairmill.llm.bidiagonal import principal_axes
from pairmill.llm.quantized import array_literal, squared_distance
from pairmill.llm.staging import staged
from pairmill.session import checkpoint_with_metrics

FACTORS_PER_MERGE = 16
_BLOCK_ROWS = 2048


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return Ragged.from_list(vectors).values.reshape(-1, width)


def _qr_r_factor(*blocks: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(blocks), mode="r")


def scatter_factor(
    vectors: DataFrame, mean: np.ndarray, fan_in: int = FACTORS_PER_MERGE
) -> np.ndarray:
    """Compute the triangular R such that ``R.T @ R`` is the scatter matrix of the centred vectors in column ``x``.

    A leading column of ones absorbs any residual mean left after subtracting ``mean``.
    """
    width = len(mean) + 1

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((width, width))
        for rows in (_to_matrix(batch["x"], width - 1) for batch in batches):
            for start in range(0, len(rows), _BLOCK_ROWS):
                factor = _qr_r_factor(
                    factor,
                    np.insert(rows[start : start + _BLOCK_ROWS] - mean, 0, 1, axis=1),
                )
        if factor.any():
            yield pa.record_batch({"factor": [factor.ravel()]})

    def merge_factors(group: pa.Table) -> pa.Table:
        stacked = _to_matrix(group.sort_by("node")["factor"], width)
        return pa.table(
            {"factor": [_qr_r_factor(stacked).ravel()], "node": group["parent"][:1]}
        )

    leaves = vectors.select("x").mapInArrow(factorize_partition, "factor array<double>")
    factors, metrics = checkpoint_with_metrics(
        leaves.withColumn("node", spark_partition_id()), last=F.max("node")
    )
    max_node = metrics["last"] or 0
    while max_node >= fan_in:
        siblings = factors.withColumn("parent", expr(f"node div {fan_in:d}")).groupBy(
            "parent"
        )
        factors = siblings.applyInArrow(
            merge_factors, "factor array<double>, node long"
        )
        max_node = max_node // fan_in
    top_factors = _to_matrix(factors.toArrow().sort_by("node")["factor"], width)
    return _qr_r_factor(np.zeros((width, width)), top_factors)[1:, 1:]


@dataclass(frozen=True)
class Projection:
    """A whitening transform fitted on ``count`` distinct vectors with per-dimension totals ``sums``.

    ``axes`` holds one unit eigenvector of their covariance per row, ``variances`` the eigenvalues in descending order.
    """

    count: int
    sums: list[int | None]
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each axis."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def _project(self, spark: SparkSession) -> Column:
        broadcast_params = spark.sparkContext.broadcast(
            (self.mean, self.axes.T / np.sqrt(self.variances))
        )

        def project(vectors: pa.Array) -> pa.Array:
            mean, matrix = broadcast_params.value
            whitened = (
                Ragged.from_list(vectors).values.reshape(len(vectors), len(mean)) - mean
            ) @ matrix
            return Ragged(
                whitened.ravel(), np.arange(len(vectors) + 1) * matrix.shape[1]
            ).to_list()

        # The UDF is deterministic, but marking it otherwise stops the optimizer from duplicating the call in filters.
        return arrow_udf(project, "array<double>").asNondeterministic()("x")

    def transform(self, points: DataFrame) -> DataFrame:
        """Filter to rows whose ``x`` has the fitted dimension, and add or replace two columns.

        ``whitened`` has one coordinate per axis. ``deviation`` is exactly count^2 times the squared distance from the
        mean, or null if that overflows a long.
        """
        scaled = F.transform("x", lambda value: try_multiply(value, lit(self.count)))
        deviation = squared_distance(scaled, array_literal(self.sums))
        new_columns = {
            "whitened": self._project(points.sparkSession),
            "deviation": deviation,
        }
        return points.where(array_size("x") == len(self.mean)).withColumns(new_columns)


@dataclass(frozen=True)
class Whitening(Projection):
    """A projection together with its distinct training vectors, ``fitted``."""

    fitted: DataFrame

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened training data's covariance and the identity."""
        if not len(self.axes):
            return 0.0
        whitened = self.fitted.select(
            self._project(self.fitted.sparkSession).alias("x")
        )
        factor = scatter_factor(whitened, np.zeros(len(self.axes)))
        return float(np.abs(factor.T @ factor / self.count - np.eye(len(factor))).max())


def fit_whitening(points: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit on the integer vectors in column ``x``, as produced by :func:`pairmill.llm.quantized.quantize_embeddings`.

    Vectors are deduplicated first, so duplicates do not bias the axes. If lengths differ, only vectors of the most
    common length are used, preferring the longer on a tie. Null and empty vectors are always excluded.
    Keeps ``n_components`` axes (default: all), excluding zero-variance ones, so empty input or one vector yields none.
    Axes of equal variance form an arbitrary orthonormal basis of their subspace. Other columns are ignored.
    """
    distinct_df = staged(points.select("x").distinct(), "different-vectors")
    length_counts = (
        distinct_df.groupBy(array_size("x").alias("length")).count().where("length > 0")
    )
    length, count = length_counts.orderBy(desc("count"), desc("length")).first() or (
        0,
        0,
    )
    training_df = distinct_df.where(array_size("x") == length)
    stats_df = (
        training_df.select(posexplode("x"))
        .groupBy("pos")
        .agg(try_sum("col"), avg("col"))
    )
    stats = sorted(stats_df.collect())
    sums = [total for _, total, _ in stats]
    mean = np.array([average for _, _, average in stats])
    eigenvalues, axes = principal_axes(
        scatter_factor(training_df, mean) if count else np.zeros((0, 0)), n_components
    )
    variances = eigenvalues / max(count, 1)
    return Whitening(
        count,
        sums,
        mean,
        axes,
        variances[: len(axes)],
        float(variances.sum()),
        training_df,
    )
