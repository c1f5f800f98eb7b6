"""Tests for the generation job: resuming, dry runs, failures and crashes. All test data is synthetic."""

import json
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pairmill.operators.seeds import parse_seeds
from pairmill.plans.planning import get_configured_seeds
from pairmill.settings import Experiment
from tests.support import make_lines_df, make_answer, collect_tuples

FILLER = make_answer("filler", 60)
BASIC_EXPERIMENT = Experiment(samples_per_seed=1, batch_size=2, teacher_model="big")


def _fail_if_called(requests, prefixes=None):
    raise AssertionError("the teacher must not be asked")


def _make_seeds(spark, count):
    return parse_seeds(
        make_lines_df(spark, {"seeds.txt": [f"Seed number {i}?" for i in range(count)]})
    )


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "z.txt").write_text("# a comment\n  First seed?  \n\nSecond seed?")
    (tmp_path / "a.txt").write_text("Third seed?\r\n")
    (tmp_path / "shots.jsonl").write_text('{"instruction": "Q", "output": "A"}\n')
    return replace(
        BASIC_EXPERIMENT,
        seed_files=tuple(
            str(tmp_path / name) for name in ("z.txt", "gone.txt", "a.txt")
        ),
        examples_file=str(tmp_path / "shots.jsonl"),
        system_prompt="Be brief.",
        output_dir=str(tmp_path / "data"),
    )


def test_all_missing_seed_files_are_written_to_report_table(spark, caplog):
    missing_files = tuple(f"gone-{i}.txt" for i in range(250))
    get_configured_seeds(
        make_lines_df(spark, {"seeds.txt": ["Why so?"]}),
        Experiment(seed_files=("seeds.txt", *missing_files)),
    )
    assert caplog.messages[-1].startswith("All 250 findings")
    assert collect_tuples(
        spark.read.parquet(caplog.messages[-1].split()[-1]), "file_path"
    ) == sorted(zip(missing_files))
