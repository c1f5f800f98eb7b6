"""Prevent expensive expressions from being evaluated more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a single-row generator that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter through a generator, so each text is scanned or parsed only once.
    """
    packed = struct(*(value.alias(name) for name, value in columns.items()))
    return (
        rows.withColumn("_packed", packed)
        .selectExpr("*", "inline(array(_packed))")
        .drop("_packed")
    )
