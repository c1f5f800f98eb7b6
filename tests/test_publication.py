"""Tests for crash recovery at each step of publishing the train and validation files."""

from itertools import count

import pytest

from pairmill.errors import DatasetError
from pairmill.sources import fixed_paths
from pairmill.sources.chat_files import read_chat_files, write_chat_files
from pairmill.sources.files import move
from pairmill.sources.fixed_paths import recover
from tests.support import read_jsonl_records


def publish(spark, folder, run_id):
    records_df = spark.range(0, 2, numPartitions=1).selectExpr(
        "if(id = 0, 'train', 'valid') as split", f"{run_id} as run"
    )
    write_chat_files(records_df, str(folder), folders=["split"])


def read_published_runs(folder):
    return [
        record["run"]
        for split in ("train", "valid")
        for record in read_jsonl_records(folder / f"split={split}")
    ]


def publish_until_a_crash(spark, folder, run_id, moves_before_crash, monkeypatch):
    move_counter = count()

    def move_or_fail(*args):
        if next(move_counter) == moves_before_crash:
            raise OSError("made-up crash")
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(fixed_paths, "move", move_or_fail)
        publish(spark, folder, run_id)


@pytest.mark.parametrize("moves, left", [(0, [1, 1]), (1, [1]), (2, []), (3, [2])])
def test_interrupted_publish_never_mixes_runs_and_is_recoverable(
    spark, tmp_path, monkeypatch, moves, left
):
    publish(spark, tmp_path, 1)
    publish_until_a_crash(spark, tmp_path, 2, moves, monkeypatch)
    assert read_published_runs(tmp_path) == left
    with pytest.raises(DatasetError, match="unfinished"):
        read_chat_files(spark, str(tmp_path))
    assert [recover(spark, str(tmp_path)) for _ in range(2)] == [True, False]
    assert (
        read_published_runs(tmp_path) == [2, 2]
        and read_chat_files(spark, str(tmp_path)).count() == 2
    )


def test_publish_succeeds_after_crash_during_recovery(spark, tmp_path, monkeypatch):
    publish(spark, tmp_path, 1)
    publish_until_a_crash(spark, tmp_path, 2, 1, monkeypatch)
    publish_until_a_crash(spark, tmp_path, 3, 2, monkeypatch)
    assert read_published_runs(tmp_path) == [2]
    publish(spark, tmp_path, 4)
    assert read_published_runs(tmp_path) == [4, 4]
