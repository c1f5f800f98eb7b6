"""Tests that streaming results match batch results despite out-of-order input, redelivery and crashes."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from pairmill.errors import SettingsError
from pairmill.operators.seeds import parse_seeds
from pairmill.queries import streams_sql
from pairmill.session import create_local_df
from pairmill.sources.tables import SCHEMAS, read_table, table_path
from pairmill.streaming.jobs import UpsertJob, read_parquet_stream
from pairmill.streaming.monitors import HourlyFunnelMonitor, TrainingProgressMonitor
from tests.support import to_multiset, run_sql, spark_settings, collect_tuples


class _StreamFeeder:
    """Randomly splits a table's rows into three files and feeds them to a job, one file per trigger."""

    def __init__(self, spark, tables_dir, table_name, work_dir):
        self.path = str(work_dir / "job")
        self._inbox = work_dir / "inbox"
        self._rows = pq.read_table(table_path(tables_dir, table_name))
        self._order = random.Random(5).sample(
            range(self._rows.num_rows), self._rows.num_rows
        )
        self._inbox.mkdir()
        self._stream = read_parquet_stream(
            spark, str(self._inbox), SCHEMAS[table_name], files_per_trigger=1
        )
        self._records = work_dir / "job" / "_stream" / "commits"

    def deliver(self, job, *split_indices):
        for split_index in split_indices:
            pq.write_table(
                self._rows.take(self._order[split_index::3]),
                self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
            )
        return job.catch_up(self._stream)

    def forget_trigger(self, batch_id):
        """Simulate a crash after the table commit but before the micro-batch is committed to the checkpoint."""
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            (self._records / commit_file).unlink()

    def lose_checkpoint(self):
        """Simulate checkpoint loss: the next run reads all files, old and new, in its first micro-batch."""
        self._records.parent.rename(self._inbox.with_name("lost-checkpoint"))
        self._stream = read_parquet_stream(
            self._stream.sparkSession, str(self._inbox), self._stream.schema.toDDL()
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_compaction_merges_recent_commits_and_skips_larger_older_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertJob, "compact_after", 3)
    job = TrainingProgressMonitor(spark, str(tmp_path))
    for i in range(7):
        job.write(
            create_local_df(spark, [(i % 5, "loss", i, i, 0.5)], job.schema),
            f"load-{i}",
        )
    assert [(commit.since, commit.number) for commit in job.folder.current()] == [
        (1, 5),
        (6, 9),
    ]
    assert collect_tuples(job.read(), "run_id", "points") == [
        (0, 5),
        (1, 6),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_running_stream_processes_new_files(spark, awkward_tables, tmp_path):
    input_dir = tmp_path / "in,box"
    input_dir.mkdir()
    job = TrainingProgressMonitor(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(input_dir), SCHEMAS["train_reports"]),
        interval="200 milliseconds",
    )
    try:
        assert job.read().isEmpty()
        read_table(spark, awkward_tables, "train_reports").write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.read().collect()) == to_multiset(
        run_sql(awkward_tables, streams_sql.STREAM_TRAINING_PROGRESS)[1]
    )


def test_streaming_aggregation_fails_to_restart_after_checkpoint_loss(
    spark, awkward_tables, tmp_path
):
    feeder = _StreamFeeder(spark, awkward_tables, "raw_pairs", tmp_path)
    feeder.deliver(HourlyFunnelMonitor(spark, feeder.path), 0)
    feeder.lose_checkpoint()
    with pytest.raises(SettingsError, match="checkpoint .* is gone"):
        feeder.deliver(HourlyFunnelMonitor(spark, feeder.path), 1)
