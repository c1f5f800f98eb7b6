"""End-to-end CLI tests, from seed files to training files and student inference. All test data is synthetic."""

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairmill.cli import main
from tests.support import read_jsonl_records


@pytest.fixture
def config(tmp_path):
    (tmp_path / "seeds.txt").write_text(
        "".join(f"What is topic {i}?\n" for i in range(10))
    )
    settings = {
        "teacher": {"model": "base-student", "max_tokens": 60},
        "seeds": {"files": [str(tmp_path / "seeds.txt")], "samples_per_seed": 2},
        "generation": {"output_dir": str(tmp_path / "data"), "batch_size": 1},
        "quality": {"min_output_tokens": 1},
    }
    (tmp_path / "trial.json").write_text(json.dumps(settings))
    return ["--config", str(tmp_path / "trial.json")]


def test_generate_prepare_and_export(spark, config, usual_tables, tmp_path):
    prepare_args = [
        "--out",
        str(tmp_path / "files"),
        "--valid-split",
        "0.25",
        "--clean",
    ]
    assert main(["run", *config, "--models", usual_tables, *prepare_args], spark) == 0
    assert (
        main(["export", *config, "--out", str(tmp_path / "export"), "--compact"], spark)
        == 0
    )
    pairs = pq.read_table(tmp_path / "export" / "generated.parquet").to_pylist()
    train, valid = (
        read_jsonl_records(tmp_path / "files" / f"split={split}")
        for split in ("train", "valid")
    )
    assert len(pairs) > 15 and len(train) == int(0.75 * len(pairs))
    assert sorted(
        record["messages"][1]["content"] for record in train + valid
    ) == sorted(p["output"] for p in pairs)


def test_answer_prints_response_and_fails_on_unknown_adapter(
    spark, usual_tables, capsys, caplog
):
    answer_args = [
        "answer",
        "--models",
        usual_tables,
        "--prompt",
        "What is topic 3?",
        "--max-tokens",
        "4",
    ]
    assert main(answer_args, spark) == 0 and capsys.readouterr().out.strip()
    assert (
        main([*answer_args, "--adapter-path", "gone"], spark) == 1
        and "no usable adapter" in caplog.text
    )


def test_train_on_data_folder_then_answer(
    spark, usual_tables, tmp_path, capsys, caplog
):
    (tmp_path / "data").mkdir()
    pairs = [
        {"instruction": f"What is topic {i}?", "output": f"It is the thing {i}."}
        for i in range(20)
    ]
    pq.write_table(pa.Table.from_pylist(pairs), tmp_path / "data" / "pairs.parquet")
    output_dir = str(tmp_path / "student")
    model_args = ["--models", usual_tables]

    def run_train(**settings):
        (tmp_path / "student.json").write_text(
            json.dumps({"student": {"iters": 3, **settings}})
        )
        config_args = ["--config", str(tmp_path / "student.json")]
        return main(
            [
                "train",
                *config_args,
                *model_args,
                "--data-dir",
                str(tmp_path / "data"),
                "--out",
                output_dir,
            ],
            spark,
        )

    assert run_train() == 0 and re.findall(
        r"Iteration (\d+)", capsys.readouterr().out
    ) == ["0", "3"]
    assert run_train(model="mistyped") == 1 and "its model is absent" in caplog.text
    assert (
        main(
            [
                "answer",
                *model_args,
                "--trained",
                output_dir,
                "--adapter-path",
                output_dir,
                "--prompt",
                "What is it?",
            ],
            spark,
        )
        == 0
    )


def test_generate_requires_valid_teacher_unless_dry_run(
    spark, config, tmp_path, capsys, caplog
):
    assert main(["generate", *config, "--dry-run"], spark) == 0
    assert capsys.readouterr().out.count("source_seed") == 5
    assert main(["generate", *config], spark) == 1
    assert "needs --models" in caplog.text and not (tmp_path / "data").exists()
    (tmp_path / "typo.json").write_text('{"teacher": {"backend": "localhost"}}')
    assert (
        main(["generate", *config, "--config", str(tmp_path / "typo.json")], spark) == 1
    )
    assert "no backend 'localhost'" in caplog.text
