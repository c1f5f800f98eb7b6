"""Queries for few-shot examples, prompts and experiment run plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, size

from pairmill.functions.chat import conversation
from pairmill.operators import examples
from pairmill.operators.requests import summarize_batches, build_batched_requests
from pairmill.operators.skew import lookup_join
from pairmill.plans.planning import get_pending_seeds
from pairmill.queries.inputs import load_experiment_set
from pairmill.session import new_scratch_path
from pairmill.sources.commits import publish
from pairmill.sources.tables import read_table, read_texts


def example_line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed pair or validation error for each non-blank line of the few-shot files.

    :func:`pairmill.sources.lines.read_lines` reads these lines from JSONL files, and ``filter_valid_examples``
    and ``filter_invalid_lines`` in :mod:`pairmill.operators.examples` split the result.
    """
    return examples.parse_lines(read_texts(spark, folder, "example_lines")).where(
        "verdict is not null"
    )


def example_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each examples file. A file fails if it is missing, has no examples or contains an invalid line.

    :func:`pairmill.operators.examples.load_validated_examples` runs the same validation and raises on failure.
    """
    parsed_df = examples.parse_lines(read_texts(spark, folder, "example_lines"))
    return examples.validate_example_files(
        parsed_df, read_table(spark, folder, "experiments")
    )


def sample_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample each experiment's few-shot examples once from its file, without replacement."""
    return load_experiment_set(spark, folder).chosen_examples()


def prompt_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the teacher prompt for each logged instruction, one row per message: system, examples, instruction."""
    instructions_df = (
        read_table(spark, folder, "raw_pairs")
        .select("pair_id", "experiment_id", "instruction")
        .distinct()
    )
    preambles_df = load_experiment_set(spark, folder).preambles().drop("examples")
    return (
        lookup_join(
            instructions_df,
            preambles_df,
            ["experiment_id"],
            "left",
            spread_by=["pair_id"],
        )
        .select("pair_id", posexplode(conversation("preamble", "instruction")))
        .selectExpr("pair_id", "pos + 1 as message_no", "col.role", "col.content")
    )


def experiment_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's readiness status and the seed, request and batch counts for its next run."""
    return load_experiment_set(spark, folder).run_sizes(
        read_table(spark, folder, "stored_pairs")
    )


def request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each runnable experiment's batches, flagging those that end partway through a seed's requests."""
    seeds_df = load_experiment_set(spark, folder).runnable_seeds()
    stored_df = read_table(spark, folder, "stored_pairs")
    return summarize_batches(
        build_batched_requests(get_pending_seeds(seeds_df, stored_df))
    )


def plan_requests(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the batched requests of every runnable experiment, with their full conversations, to a table."""
    plan = load_experiment_set(spark, folder).plan(
        read_table(spark, folder, "stored_pairs")
    )
    requests_df = publish(
        plan.conversations(), out or new_scratch_path(spark, "requests")
    )
    return requests_df.withColumn("message_count", size("messages.role")).drop(
        "teacher_model", "messages"
    )
