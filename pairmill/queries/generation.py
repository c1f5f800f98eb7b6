"""Generation queries over all seeds and experiments, replaying the answer log in place of a teacher model."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import cache

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, zeroifnull

from pairmill.functions.chat import last_exchange
from pairmill.operators.dedup import EXACT_DUPLICATE
from pairmill.operators.embedding import ColumnEmbedder
from pairmill.operators.quality import KEPT, REJECTIONS
from pairmill.operators.seeds import require_seeds
from pairmill.plans import generation
from pairmill.plans.generation import GenerationJob
from pairmill.plans.planning import plan_experiment
from pairmill.plans.preparation import generate_and_prepare
from pairmill.queries.inputs import (
    PLAIN_EXPERIMENT,
    load_all_seeds,
    load_output_embeddings,
    load_experiment_set,
    create_replay_job,
    create_working_store,
)
from pairmill.reporting import log
from pairmill.session import new_scratch_path, materialize_to_parquet
from pairmill.sources.chat_files import read_chat_files
from pairmill.sources.store import PAIR_COLUMNS, PairStore
from pairmill.sources.tables import EMBEDDING_DIMENSIONS, read_table
from pairmill.teachers.batched import asking
from pairmill.teachers.replay import get_logged_answers, make_replay_answerer
from pairmill.teachers.stand_in import MirrorTeacher, RehearsedCrash, fail_after_batch

PARAPHRASED_EXPERIMENT = replace(PLAIN_EXPERIMENT, augment=True)
# Number of consecutive runs that share one ranking of the answer log.
_RUNS_PER_RANKING = 16


def _get_generated_pairs(store: PairStore) -> DataFrame:
    return store.appended().withColumnsRenamed(
        {"batch_id": "batch_no", "pair_id": "request_no"}
    )


def generate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Generate, filter, deduplicate and append pairs for pending seeds, batch by batch. Return the appended pairs.

    :func:`pairmill.plans.generation.generate_from_files` and ``pairmill generate`` run the same job on files.
    """
    job = create_replay_job(spark, folder)
    generation.generate(PLAIN_EXPERIMENT, load_all_seeds(spark, folder), job)
    return _get_generated_pairs(job.store).select(
        "line_id", "sample_no", "batch_no", *PAIR_COLUMNS
    )


def generate_dataset_paraphrased(spark: SparkSession, folder: str) -> DataFrame:
    """Generate with paraphrasing. Return each request's outcome: ``stored``, ``duplicate`` or a rejection reason."""
    outcomes_df = generation.generate(
        PARAPHRASED_EXPERIMENT,
        load_all_seeds(spark, folder),
        create_replay_job(spark, folder),
    ).outcomes
    relabeled_df = outcomes_df.replace(
        {KEPT: "stored", EXACT_DUPLICATE: "duplicate"}, subset=["fate"]
    )
    return relabeled_df.select(
        "line_id",
        "sample_no",
        "batch_no",
        "source_seed",
        "instruction",
        "output",
        "fate",
    )


def generate_dataset_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop generation after half of its batches and restart it. Return the pairs stored by each run."""
    job = create_replay_job(spark, folder)
    seeds_df = require_seeds(load_all_seeds(spark, folder))
    initial_plan = plan_experiment(PLAIN_EXPERIMENT, seeds_df, job.store.pairs())
    if batches_before_restart := initial_plan.last_batch // 2:
        # Simulate a crash by abandoning the run right after its first commit.
        next(
            replace(job, batches_per_commit=batches_before_restart).waves(
                initial_plan, run_id="1"
            )
        )
    job.run(plan_experiment(PLAIN_EXPERIMENT, seeds_df, job.store.pairs()), run_id="2")
    stored_df = _get_generated_pairs(job.store)
    return stored_df.selectExpr(
        "line_id",
        "sample_no",
        "int(run_id) as run_no",
        "batch_no",
        "source_seed",
        "output",
    )


def generation_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash in the teacher tasks halfway through the batches, then resume the run.

    Return the batch log with each batch's outcome counts and number of stored output characters.
    """
    job = create_replay_job(spark, folder)
    seeds_df = require_seeds(load_all_seeds(spark, folder))
    plan = plan_experiment(PLAIN_EXPERIMENT, seeds_df, job.store.pairs())
    try:
        replace(
            job, answerer=fail_after_batch(job.answerer, math.ceil(plan.last_batch / 2))
        ).run(plan, "rehearsal")
    except PythonException as exc:
        if RehearsedCrash.__name__ not in str(exc):
            raise
        log.warning(
            "The run crashed with %d batches saved, and is continued.",
            job.store.batch_log().count(),
        )
        generation.generate(PLAIN_EXPERIMENT, seeds_df, job, run_id="rehearsal")
    count_aliases = {reason: reason for reason in REJECTIONS} | {
        "duplicates": "duplicates",
        "stored": "survivors",
    }
    count_columns = [
        col("tally")[key].alias(name)
        for key, name in (count_aliases | {"empty": "empty_output"}).items()
    ]
    char_counts_df = (
        job.store.appended()
        .groupBy("batch_id")
        .agg(F.sum(length("output")).alias("characters"))
    )
    return (
        job.store.batch_log()
        .join(char_counts_df, "batch_id", "left")
        .select(
            col("batch_id").alias("batch_no"),
            sum(col("tally")[key] for key in count_aliases).alias("requests"),
            *count_columns,
            zeroifnull("characters").alias("stored_chars"),
        )
    )


def generate_until_done(spark: SparkSession, folder: str) -> DataFrame:
    """Resume with the next logged answers until a run stores nothing. Return the run that completed each seed."""
    store = create_working_store(spark, folder, as_one_file=True)
    samples_per_seed = PLAIN_EXPERIMENT.samples_per_seed

    @cache
    def materialize_answers(last_run_no: int) -> DataFrame:
        answers_df = get_logged_answers(
            read_table(spark, folder, "raw_pairs"), last_run_no * samples_per_seed
        )
        answers_by_run_df = answers_df.withColumn(
            "run_no", expr(f"(take_no - 1) div {samples_per_seed:d} + 1")
        )
        return materialize_to_parquet(
            answers_by_run_df.where(col("run_no") > last_run_no - _RUNS_PER_RANKING),
            "takes",
            partition_by=["run_no"],
        )

    def create_job(run_no: int) -> GenerationJob:
        answers_df = materialize_answers(
            math.ceil(run_no / _RUNS_PER_RANKING) * _RUNS_PER_RANKING
        )
        answerer = make_replay_answerer(
            answers_df.where(col("run_no") == run_no).drop("run_no"),
            skip=(run_no - 1) * samples_per_seed,
        )
        return GenerationJob(store, answerer)

    reports = generation.generate_until_done(
        PLAIN_EXPERIMENT, load_all_seeds(spark, folder), create_job
    )
    stored_df = store.appended().selectExpr(
        "source_seed as seed", "int(substring_index(run_id, '-', -1)) as run_no"
    )
    return (
        stored_df.unionByName(
            reports[0].plan.pending.select("seed"), allowMissingColumns=True
        )
        .groupBy("seed")
        .agg(
            F.min("run_no").alias("done_in_run"), count("run_no").alias("pairs_stored")
        )
    )


def generate_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid experiment with its own settings, but without paraphrasing. Return the appended pairs."""
    experiments = load_experiment_set(spark, folder).overriding(augment=False)
    answers_df = get_logged_answers(
        read_table(spark, folder, "raw_pairs"), experiments.highest("samples_per_seed")
    )
    answerer = make_replay_answerer(
        load_output_embeddings(spark, folder).attach(answers_df)
    )
    store = create_working_store(spark, folder)
    embedder = ColumnEmbedder(EMBEDDING_DIMENSIONS)
    job = GenerationJob(store, answerer, embedder)
    generation.generate_all(experiments, job)
    stored_df = _get_generated_pairs(job.store)
    return stored_df.select(
        "experiment_id",
        "request_no",
        "batch_no",
        "output_file",
        "teacher_model",
        "source_seed",
        "output",
    )


def generate_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each experiment's request count, first five requests and first example at no inference cost."""
    job = GenerationJob(
        create_working_store(spark, folder), asking(lambda model: MirrorTeacher())
    )
    return generation.generate_all(
        load_experiment_set(spark, folder), job, dry_run=True
    ).plan.preview()


def generate_then_prepare(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Generate pairs and export the whole store as training files. Count each pair in the store and in each split."""
    job = create_replay_job(spark, folder)
    out = out or new_scratch_path(spark, "training-files")
    generate_and_prepare(PLAIN_EXPERIMENT, load_all_seeds(spark, folder), job, out)
    stored_df = job.store.pairs().selectExpr(
        "instruction as user_text", "output as assistant_text", "'store' as split"
    )
    split_by_alias = {"copies": "store", "in_train": "train", "in_valid": "valid"}
    return (
        stored_df.unionByName(
            read_chat_files(spark, out).select(*last_exchange("messages"), "split")
        )
        .groupBy("user_text", "assistant_text")
        .agg(
            *(
                count_if(col("split") == split).alias(name)
                for name, split in split_by_alias.items()
            )
        )
    )
