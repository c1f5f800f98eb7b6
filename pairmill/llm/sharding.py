"""Range-partition records into shards of nearly equal byte size, using split points from a size-weighted key sample.

Key range sizes are computed exactly. A range is oversized if it straddles a shard boundary and is too large for the
requested tolerance; it is then resampled and split again. A shard is a sequence of consecutive ranges. The number of
samples and split points scales with the shard count, not the data size, and no task ever sorts a whole shard.

Keys are hashed, which randomizes the record order. Every row counts as a record, even if its id or text is null.
Duplicate rows have the same key, so they always land in the same shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    struct,
    unhex,
    xxhash64,
)

from pairmill.errors import SettingsError
from pairmill.llm.arrays import Ragged, changes, lengths_to_offsets
from pairmill.llm.documents import unique_column_name
from pairmill.llm.staging import staged, step_settings
from pairmill.session import get_task_count
from pairmill.sources.files import verbatim

RECORD_OVERHEAD = 8
_KEY = np.dtype("S16")
_SAMPLES_PER_RANGE = 16
_PARTS_PER_BOUNDARY = 32
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count and allowed deviation from the mean shard size: ``tolerance`` times the mean, or one record."""

    shards: int = 24
    tolerance: float = 0.005

    def __post_init__(self) -> None:
        if self.shards < 1 or self.tolerance < 0:
            raise SettingsError(
                "Sharding needs at least one shard, and a tolerance that is not negative."
            )


@dataclass(frozen=True)
class _KeyRanges:
    """Sorted, non-empty key ranges, each with its first key, last key and size in bytes."""

    first: np.ndarray
    last: np.ndarray
    sizes: np.ndarray

    def shards(self, config: ShardingConfig) -> np.ndarray:
        """Assign each range to the shard that contains its byte midpoint, assuming equally sized shards."""
        offsets = lengths_to_offsets(self.sizes)
        return (
            (offsets[:-1] + self.sizes / 2) * config.shards / max(offsets[-1], 1)
        ).astype(np.int32)

    def parts(self, config: ShardingConfig) -> np.ndarray:
        """Return the number of parts to split each range into; 0 unless it is oversized and has multiple keys."""
        offsets = lengths_to_offsets(self.sizes)
        target_size = max(offsets[-1], 1) / config.shards
        num_boundaries = (
            np.ceil(offsets[1:] / target_size).clip(max=config.shards)
            - np.floor(offsets[:-1] / target_size)
            - 1
        )
        is_splittable = (self.sizes > config.tolerance * target_size) & (
            self.first != self.last
        )
        return _PARTS_PER_BOUNDARY * num_boundaries * is_splittable


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def _keys(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_binary(column, _KEY).values


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the lower bound of each key's group. A key is an 8-byte group hash followed by an 8-byte record hash."""
    return keys.astype("S8").astype(_KEY)


def _lookup_by_range(
    spark: SparkSession,
    key: Column,
    split_points: np.ndarray,
    values: np.ndarray,
    return_type: str,
) -> Column:
    """Look up the value of the range containing ``key`` by binary search. Range ``i`` starts at ``split_points[i]``."""
    broadcast_ranges = spark.sparkContext.broadcast((split_points, values))

    def lookup(keys: pa.Array) -> pa.Array:
        range_starts, range_values = broadcast_ranges.value
        return pa.array(
            range_values[np.searchsorted(range_starts, _keys(keys), "right") - 1]
        )

    return arrow_udf(lookup, return_type).asNondeterministic()(key)


def _measure_ranges(records: DataFrame, split_points: np.ndarray) -> _KeyRanges:
    range_id = _lookup_by_range(
        records.sparkSession,
        col("key"),
        split_points,
        np.arange(len(split_points)),
        "long",
    )
    stats = (
        records.withColumn("range", range_id)
        .groupBy("range")
        .agg(F.min("key"), F.max("key"), F.sum("size"))
    )
    _, min_keys, max_keys, sizes = stats.toArrow().sort_by("range").columns
    return _KeyRanges(_keys(min_keys), _keys(max_keys), sizes.to_numpy())


def _quantile_keys(
    records: DataFrame, ranges: _KeyRanges, num_parts: np.ndarray, seed: int
) -> np.ndarray:
    """Sample about one key per ``step`` bytes of each oversized range and return the keys that split it evenly."""
    steps = np.where(
        num_parts > 0,
        ranges.sizes / (num_parts.clip(min=1) * _SAMPLES_PER_RANGE),
        math.inf,
    )
    step = _lookup_by_range(
        records.sparkSession, col("key"), ranges.first, steps, "double"
    )
    uniform = xxhash64("key", lit(seed)) / 2.0**64 + 0.5
    sampled_records = records.withColumn("step", step).where(
        uniform * col("step") < col("size")
    )
    sample = (
        sampled_records.groupBy("key", "step")
        .agg(F.sum("size"))
        .toArrow()
        .sort_by("key")
    )
    weights = np.maximum(sample[2].to_numpy() / sample["step"].to_numpy(), 1)
    # Assign each key to the part containing its midpoint, so a key larger than a part gets a split on both sides.
    is_part_start = changes((np.cumsum(weights) - weights / 2) // _SAMPLES_PER_RANGE)
    return _keys(sample["key"])[is_part_start]


def _balanced_ranges(records: DataFrame, config: ShardingConfig) -> _KeyRanges:
    ranges = _measure_ranges(records, np.zeros(1, _KEY))
    for seed in count():
        num_parts = ranges.parts(config)
        if not num_parts.any():
            return ranges
        # Splitting off an oversized range's last key guarantees progress regardless of the sample.
        splits = np.concatenate(
            [
                ranges.last[num_parts > 0],
                _quantile_keys(records, ranges, num_parts, seed),
            ]
        )
        # Split within a group only if that group alone is oversized.
        is_single_group = _group_starts(ranges.first) == _group_starts(ranges.last)
        splits = np.where(
            is_single_group[np.searchsorted(ranges.first, splits, "right") - 1],
            splits,
            _group_starts(splits),
        )
        ranges = _measure_ranges(
            records, np.sort(np.concatenate([ranges.first, splits]))
        )


def assign_shards(
    docs: DataFrame,
    config: ShardingConfig = ShardingConfig(),
    colocate_by: Sequence[str] = ("text",),
) -> DataFrame:
    """Add or overwrite the columns ``size``, ``shard`` and ``slot`` (the zero-based position within the shard).

    Records with equal ``colocate_by`` values share a shard, unless their total size exceeds the tolerance and they
    straddle a shard boundary. Order within a shard is pseudo-random. Records are never split, however large.
    If there are fewer records than shards, some shards are empty.
    """
    spark = docs.sparkSession
    hashes = (xxhash64(*colocate_by), xxhash64("doc_id"))
    key = unhex(concat(*(lpad(F.hex(hash_col), 16, "0") for hash_col in hashes)))
    records = staged(
        docs.select(key.alias("key"), record_size().alias("size")), "shard-keys"
    )
    ranges = _balanced_ranges(records, config)
    blocks_per_shard = math.ceil(
        _BLOCKS_PER_TASK * get_task_count(spark) / config.shards
    )

    def assign_block(record_key: Column) -> Column:
        shard = _lookup_by_range(
            spark, record_key, ranges.first, ranges.shards(config), "int"
        )
        return struct(
            shard.alias("shard"),
            pmod(xxhash64(record_key), lit(blocks_per_shard)).alias("number"),
        )

    # Number rows within blocks small enough for one task; each block's row offset is computed from the keys alone.
    block_col = unique_column_name(docs, "block")
    offset_col = unique_column_name(docs, "before")
    block_counts = (
        records.select(assign_block(col("key")).alias(block_col))
        .groupBy(block_col)
        .count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy(col(block_col)["shard"]).orderBy(block_col)
    )
    block_offsets = block_counts.select(
        block_col, (running_total - col("count")).alias(offset_col)
    )
    with_offsets = docs.withColumn(block_col, assign_block(key)).join(
        block_offsets, block_col
    )
    slot = (
        col(offset_col)
        + row_number().over(Window.partitionBy(block_col).orderBy(*hashes[::-1]))
        - 1
    )
    return with_offsets.withColumns(
        {"size": record_size(), "shard": col(block_col)["shard"], "slot": slot}
    ).drop(block_col, offset_col)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard, and read it back."""
    with step_settings(sharded.sparkSession):
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(verbatim(path))
