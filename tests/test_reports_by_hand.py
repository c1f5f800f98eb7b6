"""Tests for report queries on small synthetic tables with manually computed expected rows."""

import json
from datetime import date, datetime

import pytest

from pairmill.queries import (
    datasets,
    exact,
    planning,
    quality,
    seeds,
    teachers,
    training,
)
from tests.awkward import INF, NAN, write_tables
from tests.support import to_multiset, make_answer

ASKED = "Why so?"
REFUSAL = f"I'm sorry {make_answer('r')}"
LATE = datetime(2025, 3, 1, 23, 59, 59, 900_000)
NEXT_DAY = datetime(2025, 3, 2, 0, 0, 1)


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_response_body(content):
    return json.dumps({"choices": [{"message": {"content": content}}]})


TABLES = {
    "experiments": [
        *_rows(
            "experiment_id seed_files samples_per_seed batch_size output_file resume dedup_strategy examples_file",
            (1, ["a", "b"], 2, 3, "f"),
            (2, ["b"], -1, None, "f", False),
            (3, ["b"], None, 0),
            (4, ["gone"], None, None, "none"),
            (5, ["b"], 1, None, "f"),
            (6, [], None, None, "none", None, None, "gone"),
        ),
        dict(
            experiment_id=7,
            seed_files=[],
            output_file="none",
            dedup_strategy="Exact",
            experiment_name="",
        )
        | dict(student_model="org/tiny", iters=7, valid_split=0.5),
    ],
    "seed_lines": _rows(
        "line_id file_path line_no line_text",
        (9, "a", 1, "# One?"),
        (8, "a", 2, " One?\r"),
        (7, "a", 3, "Two?"),
        (6, "a", 4, "one?"),
        (5, "a", 5, "Two?"),
        (4, "a", 6, "Three?"),
        (3, "b", 1, "One?"),
    ),
    "stored_pairs": _rows(
        "stored_id output_file instruction output source_seed teacher_model",
        (1, "f", ASKED, "x", "One?", "big"),
        (2, "f", ASKED, "x", "One?", ""),
        (3, "f", ASKED, "x", "", None),
        (4, "f", ASKED, "x", None, "big"),
        (5, "generated.parquet", ASKED, "x", " One?", "big"),
    ),
    "raw_pairs": _rows(
        "pair_id experiment_id batch_id instruction output source_seed teacher_model generated_at",
        (1, 1, 10, ASKED, make_answer("a", 40), "Fine?", "big", LATE),
        (1, 1, 10, ASKED, make_answer("a", 40), "Fine?", "big", LATE),
        (2, 1, 10, ASKED, f" {make_answer('A', 40)}", "", "big", LATE),
        (3, 1, 11, ASKED, make_answer("a", 40), None, "big", LATE),
        (4, 2, 12, ASKED, make_answer("a", 40), "Fine?", "small", LATE),
        (5, 2, 12, ASKED, make_answer("b", 200), "Other?", "small", LATE),
        (6, 3, 13, ASKED, None, "Stuck?", None, LATE),
        (7, 3, 13, ASKED, REFUSAL, "Stuck?", "", NEXT_DAY),
        (8, 3, 13, ASKED, make_answer("c", 20), "One?", "", LATE),
        (9, 3, 13, "Lone", make_answer("d", 601), "", "", LATE),
    ),
    "teacher_calls": _rows(
        "request_id attempt batch_id experiment_id instruction called_at http_status response_body",
        (1, 1, 20, 1, ASKED, LATE, 429),
        (1, 2, 99, 1, ASKED, NEXT_DAY, 200, _make_response_body(make_answer("a", 50))),
        (1, 2, 99, 1, ASKED, NEXT_DAY, 200, _make_response_body(make_answer("a", 50))),
        (2, 1, 20, 1, ASKED, LATE, 200, _make_response_body(None)),
        (3, 1, 20, 1, ASKED, LATE, 200, "<html>"),
        *((4, attempt, 21, 1, ASKED, NEXT_DAY, None) for attempt in (1, 2, 3)),
        *((5, attempt, 22, 2, ASKED, LATE, 429) for attempt in (1, 2, 3, 4)),
        (6, 1, 22, 2, ASKED, LATE, 500),
    ),
    "dataset_files": _rows(
        "file_id data_dir file_name column_names",
        (1, "data", "a.parquet", ["instruction", "output"]),
        (2, "data", "b.parquet", ["Prompt", "output"]),
        (3, "data", "rowless.parquet", ["instruction", "output"]),
        (4, "tags", "c.parquet", ["text"]),
    ),
    "dataset_rows": _rows(
        "row_id file_id cells",
        (1, 1, ["", ""]),
        (2, 1, [None, None]),
        (3, 1, ["q"]),
        (4, 2, ["q", "a"]),
        (5, 2, ["q", None]),
        (6, 4, ["t"]),
    ),
    "train_runs": _rows(
        "run_id experiment_id started_at student_model adapter_path iters learning_rate",
        (1, 1, LATE),
        (2, 1, LATE, "org/own", "", 0, 0.0),
        (3, 1, LATE, None, "mine"),
        (4, 7, LATE, ""),
        (5, None, NEXT_DAY, "plain"),
    ),
    "train_reports": _rows(
        "report_id run_id kind iteration val_loss train_loss trained_tokens",
        (1, 1, "val", 20, 1.0),
        (1, 1, "val", 20, 1.0),
        (2, 1, "val", 10, 1.0),
        (3, 1, "val", 20, 3.0),
        (4, 2, "val", 5, 1.0),
        (5, 2, "val", None, 0.5),
        (6, 3, "val", 5, 2.0),
        (7, 3, "val", 6, INF),
        (8, 4, "train", 9, None, None, 64),
        (9, 99, "train", 1, None, NAN),
        (10, 4, "Val", 12, 0.1),
    ),
}

EXPECTED = {
    seeds.repeated_seeds: [("One?", 2, 2, "a", 2, 3), ("Two?", 2, 1, "a", 3, 3)],
    seeds.store_done_seeds: [
        ("f", "One?", 2, 1),
        ("f", "", 1, 0),
        ("generated.parquet", " One?", 1, 1),
    ],
    seeds.seed_coverage: [
        (1, "One?", 4, 2, "partial"),
        (1, "Two?", 4, 0, "missing"),
        (1, "one?", 2, 0, "missing"),
        (1, "Three?", 2, 0, "missing"),
        (2, "One?", 0, 2, "complete"),
        (3, "One?", 3, 0, "missing"),
        (3, " One?", 0, 1, "unlisted"),
        (5, "One?", 1, 2, "complete"),
    ],
    planning.experiment_run_plan: [
        (1, "ready", 6, 2, 4, 8, 3),
        (2, "ready", 1, 0, 1, 0, 0),
        (3, "bad_config", 1, 1, 1, 3, None),
        (4, "no_seeds", 0, 0, 0, 0, 0),
        (5, "all_done", 1, 2, 0, 0, 0),
        (6, "bad_examples", 0, 0, 0, 0, 0),
        (7, "bad_config", 0, 0, 0, 0, 0),
    ],
    planning.request_batches: [
        (1, 1, 1, 3, "Two?", "one?", True),
        (1, 2, 4, 3, "one?", "Two?", False),
        (1, 3, 7, 2, "Three?", "Three?", False),
    ],
    quality.stuck_seeds: [("Stuck?", 2, 1, "empty", 1, date(2025, 3, 2))],
    quality.teacher_yield: [
        ("big", 3, 0, 0, 3, 1, 1 / 3, 40.0),
        ("small", 2, 0, 0, 2, 2, 1.0, 120.0),
        ("", 4, 1, 1, 0, 0, 0.0, None),
    ],
    quality.quality_funnel_by_batch: [
        (10, 2, 0, 0, 0, 0, 0, 0, 1, 1),
        (11, 1, 0, 0, 0, 0, 0, 0, 0, 1),
        (12, 2, 0, 0, 0, 0, 0, 0, 0, 2),
        (13, 4, 1, 1, 1, 0, 0, 1, 0, 0),
    ],
    quality.length_bound_sweep: [
        *((min_length, 150, 5, 2, 2) for min_length in (10, 20)),
        *(
            (min_length, max_length, 6, 3, 3)
            for min_length in (10, 20)
            for max_length in (300, 600, 1200)
        ),
        (40, 150, 4, 1, 1),
        *((40, max_length, 5, 2, 2) for max_length in (300, 600, 1200)),
        *((min_length, 150, 0, 0, 0) for min_length in (60, 80)),
        *(
            (min_length, max_length, 1, 1, 1)
            for min_length in (60, 80)
            for max_length in (300, 600, 1200)
        ),
    ],
    exact.dedup_scope_report: [
        (1, "batch", 3, 1, 2),
        (1, "experiment", 3, 2, 1),
        (1, "all", 3, 2, 1),
        (2, "batch", 2, 0, 2),
        (2, "experiment", 2, 0, 2),
        (2, "all", 2, 1, 1),
    ],
    teachers.teacher_retry_report: [
        (1, date(2025, 3, 1), 3, 2, 0, 1, 0, 1, 4, 1),
        (1, date(2025, 3, 2), 1, 0, 0, 1, 0, 1, 3, 2),
        (2, date(2025, 3, 1), 2, 0, 1, 0, 1, 1, 4, 8),
    ],
    teachers.failed_batch_losses: [(20, 3, 3, 2, 1, 50), (21, 4, 1, 0, 0, 0)],
    datasets.dataset_role_losses: [
        (1, "data", 3, 1, 1, 1, 0),
        (2, "data", 2, 0, 2, 0, 1),
        (3, "data", 0, 0, 0, 0, 0),
    ],
    training.training_run_settings: [
        (1, "base-student", "adapters/unnamed_20250301_235959", 200, 4, 16, 1e-5, 0.1),
        (2, "org/own", "", 0, 4, 16, 0.0, 0.1),
        (3, "base-student", "mine", 200, 4, 16, 1e-5, 0.1),
        (4, "org/tiny", "adapters/tiny_20250301_235959", 7, 4, 16, 1e-5, 0.5),
        (5, "plain", "adapters/plain_20250302_000001", 100, 4, 16, 1e-5, 0.1),
    ],
    training.training_metric_log: [
        (1, "val_loss", 1, 20, 1.0),
        (2, "val_loss", 1, 10, 1.0),
        (3, "val_loss", 1, 20, 3.0),
        (4, "val_loss", 2, 5, 1.0),
        (5, "val_loss", 2, 0, 0.5),
        (6, "val_loss", 3, 5, 2.0),
        (7, "val_loss", 3, 6, INF),
        (8, "train_loss", 4, 9, 0.0),
        (8, "trained_tokens", 4, 9, 64.0),
        (9, "train_loss", 99, 1, NAN),
    ],
    training.training_run_summary: [
        (1, 1, 20, 3, 1.0, 10, 3.0, 1),
        (2, 1, 5, 1, 1.0, 5, 1.0, 1),
        (3, 1, 6, 1, 2.0, 5, 2.0, 3),
        (4, 7, 12, 0, None, None, None, None),
        (5, None, None, 0, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def tiny_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_returns_expected_rows(spark, tiny_tables, job):
    assert to_multiset(job(spark, tiny_tables).collect()) == to_multiset(EXPECTED[job])
