"""Tests for joining wide rows, such as logged answers, to their requests."""

import pytest

from pairmill.operators import skew
from pairmill.teachers.replay import make_replay_answerer
from tests.support import collect_tuples


@pytest.mark.parametrize("rows_per_salt", [7, 1_000], ids=["hot seed", "no hot seed"])
def test_replay_uses_single_join_unless_seed_key_is_skewed(
    spark, without_broadcast, monkeypatch, capsys, rows_per_salt
):
    monkeypatch.setattr(skew, "_ROWS_PER_SALT", rows_per_salt)
    logged_answers_df = spark.range(80).selectExpr(
        "id as pair_id", "string(id) as source_seed", "1 as take_no", "'a' || id output"
    )
    seed_expr = (
        "case when id < 60 then '0' when id < 90 then string(id) end as source_seed"
    )
    answers_df = make_replay_answerer(logged_answers_df)(
        spark.range(100).selectExpr("id as request_no", seed_expr, "1 as sample_no"),
        None,
    )
    answers_df.explain()
    assert (capsys.readouterr().out.count("Join") == 1) == (rows_per_salt == 1_000)
    expected = [(i, "a0" if i < 60 else f"a{i}" if i < 80 else "") for i in range(100)]
    assert collect_tuples(answers_df, "request_no", "output") == expected
