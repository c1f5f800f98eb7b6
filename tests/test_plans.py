"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from pairmill.operators.seeds import parse_seeds
from pairmill.queries import datasets, exact, quality, seeds, teachers
from pairmill.sources.tables import read_table
from pairmill.streaming.monitors import BatchStateMonitor
from pairmill.teachers.replay import get_logged_answers
from tests.support import physical_plan, spark_settings


@pytest.fixture
def plan_of(spark, usual_tables, monkeypatch):
    """Yield a function that returns a query's physical plan for large tables, which skip the initial repartition."""
    monkeypatch.setattr("pairmill.sources.tables._SMALLEST_SPLIT", 0)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query: physical_plan(query(spark, usual_tables))


def _columns_read(plan):
    return {
        column
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
        for column in re.findall(r"(\w+):", schema)
    }


def test_quality_filter_prunes_columns_stays_in_jvm_and_shuffles_once(plan_of):
    plan = plan_of(quality.quality_verdicts)
    assert _columns_read(plan) == {"pair_id", "instruction", "output"}
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_verdict_filter_does_not_duplicate_regex_evaluation(plan_of):
    plan = plan_of(quality.quality_kept)
    assert (plan.count("regexp_replace"), plan.count("RLIKE")) == (2, 1)


@pytest.mark.parametrize(
    "query",
    [quality.length_bound_sweep, exact.dedup_scope_report, quality.teacher_yield],
)
def test_multi_variant_reports_scan_log_once(plan_of, query):
    assert plan_of(query).count("FileScan") == 1


def test_paraphrase_expansion_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(seeds.expand_paraphrases_padded)


def test_train_valid_split_reads_only_id_column(plan_of):
    assert _columns_read(plan_of(datasets.train_valid_split)) == {"stored_id"}


def test_attempts_are_limited_per_request_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit.*3, Partial", plan_of(teachers.teacher_call_outcomes)
    )


def test_logged_answers_are_limited_per_seed_before_shuffle(plan_of):
    plan = plan_of(
        lambda spark, folder: get_logged_answers(
            read_table(spark, folder, "raw_pairs"), 3
        )
    )
    assert plan.count("Exchange") == 1 and re.search(
        r"(?s)Exchange.*WindowGroupLimit[^\n]*3, Partial", plan
    )


def test_batch_state_monitor_uses_no_python_udfs(plan_of, tmp_path):
    def get_state_changes(spark, folder):
        return BatchStateMonitor(spark, str(tmp_path)).changes(
            read_table(spark, folder, "teacher_calls")
        )

    assert not re.search("Python|Pandas|Arrow", plan_of(get_state_changes))
