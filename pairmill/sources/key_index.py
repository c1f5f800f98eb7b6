"""A key index stored alongside a growing table, for key lookups without a table scan.

Keys are stored in segments, each hash-partitioned into one folder per bucket, so a lookup reads only the buckets its
keys hash to. New keys are merged with the most recent segments until the preceding segment is more than twice as
large. As a result, n keys occupy about log2(n) segments regardless of the commit count, and each key is written
O(log n) times.

The index is derived data. It is refreshed before every lookup, and each segment is a single commit that records the
last table commit it covers. Writers therefore need not maintain it, and a crash cannot leave it inconsistent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pairmill.operators.skew import LookupTable
from pairmill.session import checkpoint_with_count, create_empty_df
from pairmill.sources.commits import Commit, CommitFolder
from pairmill.sources.files import verbatim

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class KeySegment:
    """An index segment of ``size`` entries from table commits up to ``last_commit``. ``buckets`` is a power of two."""

    commit: Commit
    size: int
    buckets: int
    last_commit: int


@dataclass
class KeyIndex:
    """An index on the ``keys`` columns of ``table``, stored in its ``name`` subfolder.

    ``entries_of`` maps table commits to index entries matching ``schema``: the key columns plus any other columns
    that a lookup should return.
    """

    table: CommitFolder
    name: str
    schema: str
    keys: Sequence[str]
    entries_of: Callable[[Sequence[Commit]], DataFrame]
    rows_per_bucket: int = ROWS_PER_BUCKET

    @property
    def folder(self) -> CommitFolder:
        """The commit folder that stores the index segments."""
        return CommitFolder(self.table.spark, f"{self.table.path}/{self.name}")

    def segments(self) -> list[KeySegment]:
        """Return the current segments, oldest and largest first."""
        return [
            KeySegment(commit, **self.folder.note(commit))
            for commit in self.folder.current()
        ]

    def catch_up(self) -> list[KeySegment]:
        """Index new table commits and return the segments. Rebuilds the index if the table was rewritten."""
        segments = self.segments()
        table_commits = self.table.current()
        since = None
        last_indexed = segments[-1].last_commit if segments else 0
        if not (
            pending_commits := [
                commit for commit in table_commits if commit.number > last_indexed
            ]
        ):
            return segments
        if pending_commits[0].since <= last_indexed:
            pending_commits = table_commits
            segments = []
            since = 0
        entries_df, entry_count = checkpoint_with_count(
            self.entries_of(pending_commits).distinct()
        )
        while segments and segments[-1].size <= 2 * entry_count:
            segment = segments.pop()
            entries_df = entries_df.unionByName(self._read(segment).drop("bucket"))
            entry_count = entry_count + segment.size
            since = segment.commit.since
        num_buckets = min(
            1 << (entry_count // self.rows_per_bucket).bit_length(), MAX_BUCKETS
        )
        bucketed_df = entries_df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        metadata = {
            "size": entry_count,
            "buckets": num_buckets,
            "last_commit": pending_commits[-1].number,
        }
        self.folder.commit(
            bucketed_df.write.format("parquet").partitionBy("bucket"),
            since=since,
            note=metadata,
        )
        return self.segments()

    def matching(
        self, probe_df: DataFrame, unindexed_dfs: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Return the entries from the refreshed index and ``unindexed_dfs`` whose keys appear in ``probe_df``.

        An entry added by several commits may be returned once per commit. A small probe is broadcast, which avoids
        shuffling the entries. Probe keys are hashed, so their types must match the index schema.
        """
        segments = self.catch_up()
        join_keys = list(self.keys)
        lookup = LookupTable(probe_df.select(*join_keys).distinct())
        probe_buckets = {0}
        if (
            max_buckets := max((segment.buckets for segment in segments), default=1)
        ) > 1:
            probe_buckets = {
                bucket
                for (bucket,) in lookup.table.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            }
        dfs = [create_empty_df(self.table.spark, self.schema), *unindexed_dfs]
        for segment in segments if probe_buckets else ():
            buckets_sql = ", ".join(
                map(str, {bucket % segment.buckets for bucket in probe_buckets})
            )
            dfs.append(
                self._read(segment).where(f"bucket in ({buckets_sql})").drop("bucket")
            )
        entries_df = reduce(DataFrame.unionByName, dfs)
        return entries_df.join(
            lookup.table.hint("broadcast" if lookup.is_small else "merge"),
            join_keys,
            "left_semi",
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets))

    def _read(self, segment: KeySegment) -> DataFrame:
        return self.table.spark.read.schema(f"{self.schema}, bucket long").parquet(
            verbatim(segment.commit.path)
        )
