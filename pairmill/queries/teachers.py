"""Queries that replay logged batches through a teacher model and analyze local and remote teacher logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairmill.operators import replies
from pairmill.plans.curation import store_call_log
from pairmill.session import checkpoint, new_scratch_path
from pairmill.settings import DEFAULTS
from pairmill.sources.store import PAIR_COLUMNS, PairStore
from pairmill.sources.tables import read_table, read_texts
from pairmill.teachers.batched import Teacher, ask_teacher, report_failures
from pairmill.teachers.stand_in import MirrorTeacher


def _replay_requests(spark: SparkSession, folder: str, teacher: Teacher) -> DataFrame:
    raw_requests = read_table(spark, folder, "raw_pairs").select(
        "pair_id", "batch_id", "instruction", "source_seed"
    )
    requests = raw_requests.distinct().withColumn("teacher_model", lit("stand-in"))
    return ask_teacher(
        requests, lambda model: teacher, batch=["batch_id"], order="pair_id"
    )


def teacher_batch_generate(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each logged batch of instructions through a stub teacher and return the responses with their lineage."""
    return _replay_requests(spark, folder, MirrorTeacher()).select(
        "pair_id", "batch_id", *PAIR_COLUMNS
    )


def teacher_batch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logged batches through a stub teacher that raises on overlong instructions.

    Failed batches are reported and get empty outputs; other batches are unaffected.
    """
    teacher = MirrorTeacher(
        DEFAULTS.min_instruction_tokens, DEFAULTS.max_instruction_tokens
    )
    responses = checkpoint(
        _replay_requests(spark, folder, teacher).select(
            "pair_id", "batch_id", "output", "error"
        )
    )
    report_failures(responses, new_scratch_path(spark, "failed-batches"), ["batch_id"])
    return responses.selectExpr(
        "pair_id", "batch_id", "error is not null as batch_failed", "output"
    )


def zip_batch_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Pair the local teacher's logged requests and responses by position. Failed batches get empty outputs."""
    batches = read_table(spark, folder, "teacher_batches").dropDuplicates(["batch_id"])
    return replies.zip_replies(batches).drop("experiment_id")


def teacher_call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each remote request's outcome, output and backoff time from its attempts under the retry policy."""
    calls = read_texts(spark, folder, "teacher_calls").drop(
        "instruction", "source_seed", "called_at"
    )
    return replies.resolve_requests(replies.parse_responses(calls))


def teacher_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the remote teacher's retries, rate limits, failures and wait time by experiment and day."""
    return replies.build_retry_report(read_texts(spark, folder, "teacher_calls"))


def failed_batch_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the billed responses that were discarded because another request in the same batch failed."""
    return replies.compute_batch_losses(read_texts(spark, folder, "teacher_calls"))


def curate_api_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the call log into a store: resolve retries, drop failed or unfinished batches, filter and deduplicate."""
    store = PairStore(spark, new_scratch_path(spark, "store"))
    calls = read_texts(spark, folder, "teacher_calls")
    experiments = read_table(spark, folder, "experiments")
    store_call_log(calls, experiments, store, run_id="call-log")
    return store.pairs().selectExpr("pair_id as request_id", "batch_id", *PAIR_COLUMNS)
