"""Replay logged answers to try different settings without the cost of calling a teacher again."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pairmill.functions.text import null_to_empty
from pairmill.operators.numbering import top_n_per_group
from pairmill.operators.skew import LookupTable
from pairmill.session import checkpoint
from pairmill.teachers.batched import Answerer


def get_logged_answers(log_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` logged answers per seed by ``pair_id``, with a 1-based rank in ``take_no``.

    Each task applies the per-seed limit before the shuffle. The remaining rows are then deduplicated.
    """
    answers = log_df.where("source_seed is not null").select(
        "pair_id", "source_seed", "output"
    )
    return top_n_per_group(
        answers, limit, "take_no", by=["source_seed"], order=["pair_id"], ties=True
    ).distinct()


def make_replay_answerer(answers: DataFrame, skip: int = 0) -> Answerer:
    """Build an answerer that gives sample k of a seed the output with ``take_no = skip + k``, or ``''`` if missing.

    Extra columns in ``answers``, such as ``embedding``, are passed through to the result.
    """
    by_sample = (
        answers.withColumn("sample_no", col("take_no") - skip)
        .where("sample_no > 0")
        .drop("pair_id", "take_no")
    )
    # Materialize the ranked answers lazily on the first wave and reuse them for later waves.
    get_lookup = cache(lambda: LookupTable(checkpoint(by_sample)))

    def answer(requests: DataFrame, prompts: LookupTable) -> DataFrame:
        answered = get_lookup().join_wide(
            requests, ["source_seed", "sample_no"], "left", spread_by=["request_no"]
        )
        return answered.withColumns(
            {"output": null_to_empty("output"), "error": lit(None).cast("string")}
        )

    return answer
