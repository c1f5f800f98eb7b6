"""Materialize intermediate results as tables in shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pairmill.session import new_scratch_path

_STEP_SETTINGS = {
    # A step's shuffle files are never read after its output is written, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions across tasks, even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_ROW_GROUP_BYTES = 16 << 20


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``_STEP_SETTINGS`` to the enclosed writes and restore the original session config on exit."""
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. It also enables skew join
    optimization on these rows, which Spark cannot apply when they come directly from an aggregation.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with step_settings(spark):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)
