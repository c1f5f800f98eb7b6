"""Shared streaming components: a file source, one commit per micro-batch, and keyed upserts.

No job sets a watermark, because late and duplicate rows must be handled correctly however late they
arrive. State therefore holds an id for every row seen, and is kept in RocksDB rather than on the heap.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from pairmill.errors import SettingsError
from pairmill.session import checkpoint, get_task_count
from pairmill.sources.commits import Commit, CommitFolder, ParquetTable
from pairmill.sources.files import exists, verbatim

_TRIGGER_BYTES_PER_TASK = 128 * 1024 * 1024
_QUERY_ID_KEY = "sql.streaming.queryId"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# Starting a stream temporarily modifies the session config, so streams must start one at a time.
_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream with an explicit schema.

    A backlog is processed in bounded micro-batches, which limits the work lost on failure.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", _TRIGGER_BYTES_PER_TASK * get_task_count(spark)
        )
    # The file source only accepts a single file as a glob pattern, so wrap the name in braces.
    parent, separator, name = verbatim(path.rstrip("/")).rpartition("/")
    return reader.parquet(parent + separator + "{" + name.replace(",", r"\,") + "}")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that commits each micro-batch under ``path`` exactly once.

    The checkpoint is stored alongside the commits, so a job restarted on the same path resumes
    where the previous one stopped.

    If the checkpoint is lost, the next start creates a new stream that reprocesses all files. Commit labels
    include the query id, so its micro-batches are never mistaken for replays of the old ones. A job with an
    ``identity`` column then skips the rows that previous streams processed. A job without one would
    double-count them, so it raises an error on start.
    """

    output_mode = "append"
    # Join key for deduplicating incoming rows against the result of :meth:`handled`.
    identity: str | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self._only_stream: str | None = None

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to write in each micro-batch."""

    @abstractmethod
    def write(self, changes: DataFrame, label: str) -> None:
        """Commit one micro-batch of changes under ``label``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the latest commit."""

    def handled(self, stream_name: str) -> DataFrame | None:
        """Return the rows written by streams other than ``stream_name``, or None if there were no such streams."""
        return None

    def inherited_commits(self, stream_name: str) -> list[Commit]:
        """Return the current commits that were not written by ``stream_name``."""
        return [
            commit
            for commit in self.folder.current()
            if not commit.label.startswith(stream_name)
        ]

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``1 minute``, or with ``availableNow`` if omitted."""
        checkpoint_dir = f"{self.folder.path}/_stream"
        if (
            not self.identity
            and not exists(self.spark, f"{checkpoint_dir}/metadata")
            and self.folder.current()
        ):
            raise SettingsError(
                f"The checkpoint {checkpoint_dir} is gone. Restore it, or rebuild the table at a new path."
            )
        writer = stream_df.transform(self.changes).writeStream.outputMode(
            self.output_mode
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _START_LOCK, _temporary_conf_defaults(self.spark, _STATE_STORE_DEFAULTS):
            return writer.foreachBatch(self._on_trigger).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available files and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _on_trigger(self, changes: DataFrame, micro_batch_id: int) -> None:
        stream_name = (
            f"stream-{self.spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)}"
        )
        label = f"{stream_name}-{micro_batch_id}"
        if self.folder.find(label):
            # The query stopped after this commit but before checkpointing it. Use a no-op write to update state only.
            changes.write.format("noop").mode("append").save()
            return
        processed = (
            None if stream_name == self._only_stream else self.handled(stream_name)
        )
        if processed is None:
            self._only_stream = stream_name
        else:
            changes = checkpoint(changes).join(
                processed.select(self.identity), self.identity, "left_anti"
            )
        self.write(changes, label)


class UpsertJob(StreamJob):
    """A streaming job that upserts into a merge-on-read table with the unique key ``keys``.

    Each micro-batch writes one row per changed key, and readers merge the versions of each key. Above
    ``compact_after`` commits, the recent ones are compacted to keep reads cheap. Compaction skips a commit that
    spans more micro-batches than all later commits combined, so each row is rewritten only O(log n) times.
    """

    output_mode = "update"
    compact_after = 32
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = ParquetTable(spark, path, self.schema)

    def merge(self, versions: DataFrame) -> DataFrame:
        """Merge row versions into one row per key, keeping the latest by default."""
        value_columns = [
            column
            for column in versions.columns
            if column not in (*self.keys, "commit")
        ]
        latest = max_by(struct(*value_columns), "commit").alias("latest")
        return versions.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def write(self, changes: DataFrame, label: str, **attachments: DataFrame) -> None:
        self._table.append(changes, label, **attachments)
        commits = self.folder.current()
        to_compact = list(
            dropwhile(
                lambda c: c.number - c.since > commits[-1].number - c.number, commits
            )
        )
        if len(commits) > self.compact_after and len(to_compact) > 1:
            since, folder = to_compact[0].since, self.folder
            merged_attachments = {
                name: folder.attachment(name, df.schema.toDDL(), since)
                for name, df in attachments.items()
            }
            self._table.replace(
                self.merge(self._table.read(to_compact)), since, **merged_attachments
            )

    def read(self) -> DataFrame:
        commits = self.folder.current()
        versions = self._table.read(commits)
        return self.merge(versions) if len(commits) > 1 else versions.drop("commit")
