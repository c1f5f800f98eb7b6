"""Tests for config file loading, CLI flag precedence and the shared scratch folder."""

from unittest.mock import Mock

import pytest

from pairmill.cli import build_parser, load_settings
from pairmill.config_files import load_experiment
from pairmill.errors import SettingsError
from pairmill.session import new_scratch_path, get_shared_folder
from pairmill.settings import Experiment

BASE_YAML = """
teacher: {model: big, examples_file: shots.jsonl, extra_body: {options: {a: 1, b: 2}}}
seeds: {files: [a.txt, b.txt]}
student: {batch_size: 2, iters: 300}
"""
OVERRIDE_YAML = """
experiment_name: trial
teacher: {examples_file: null, extra_body: {options: {b: 3}}}
generation: {batch_size: 16}
quality:
student: {model: org/small, learning_rate: 1e-4}
teachers: {model: typo}
"""


@pytest.fixture
def files(tmp_path):
    (tmp_path / "base.yaml").write_text(BASE_YAML)
    (tmp_path / "trial.yaml").write_text(OVERRIDE_YAML)
    return str(tmp_path / "base.yaml"), str(tmp_path / "trial.yaml")


def test_config_is_deep_merged_over_base_and_unknown_keys_are_logged(files, caplog):
    assert load_experiment(*files) == Experiment(
        experiment_name="trial",
        teacher_model="big",
        extra_body={"options": {"a": 1, "b": 3}},
        seed_files=("a.txt", "b.txt"),
        batch_size=16,
        student_model="org/small",
        student_batch_size=2,
        iters=300,
        learning_rate=0.0001,
    )
    assert "ignoring 'teachers'" in caplog.text


@pytest.mark.parametrize(
    "text",
    [
        "quality: {dedup_strategy: Exact}",
        "generation: {batch_size: 0}",
        "seeds: {augment: often}",
        "seeds: {files: a.txt}",
        "[1]",
        "a: [",
    ],
)
def test_invalid_config_raises_settings_error(tmp_path, text):
    (tmp_path / "bad.yaml").write_text(text)
    with pytest.raises(SettingsError):
        load_experiment(str(tmp_path / "bad.yaml"))


def test_flags_override_files_and_files_override_defaults(files):
    def parse_settings(*args):
        return load_settings(
            build_parser().parse_args(["prepare", "--out", "anywhere", *args])
        )

    settings = parse_settings(
        "--config", files[0], "--config", files[1], "--valid-split", "0"
    )
    assert (
        settings.valid_split,
        settings.student_model,
        settings.student_batch_size,
    ) == (0, "org/small", 2)
    assert parse_settings() == Experiment()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_folder_raises_settings_error():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
