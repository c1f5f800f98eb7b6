"""Read seed prompts, expand them into requests, and compare them with stored pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.operators import seeds
from pairmill.operators.requests import expand_seeds
from pairmill.plans.planning import get_pending_seeds
from pairmill.queries.inputs import (
    load_all_seeds,
    load_experiment_set,
    create_working_store,
)
from pairmill.settings import resolve_settings
from pairmill.sources.tables import read_table

_EXPANDED_COLUMNS = (
    "line_id",
    "sample_no",
    "source_seed",
    "template_no",
    "instruction",
)
_SEED_LIST_COLUMNS = ("experiment_id", "seq", "line_id", "seed")


def seed_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Return numbered prompts from all seed files, skipping blank lines and comments. Raise if there are no prompts.

    For text files on disk, :func:`pairmill.sources.lines.read_lines` returns rows equivalent to ``seed_lines``.
    """
    seeds_df = seeds.require_seeds(load_all_seeds(spark, folder))
    return seeds.with_seed_sequence(seeds_df).select(
        "line_id", "file_path", "line_no", "seq", "seed"
    )


def experiment_seed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's seeds in its configured file order. Missing files are skipped with a warning."""
    experiments = load_experiment_set(spark, folder)
    experiments.warn_about_missing_seed_files()
    return seeds.with_seed_sequence(
        experiments.listed_seeds(), by=["experiment_id"]
    ).select(*_SEED_LIST_COLUMNS)


def pending_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seeds each experiment still has to process, based on the pairs in its output file."""
    seeds_df = load_experiment_set(spark, folder).listed_seeds("output_file", "resume")
    return get_pending_seeds(
        seeds_df, read_table(spark, folder, "stored_pairs")
    ).select(*_SEED_LIST_COLUMNS)


def repeated_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate seed prompts. Each occurrence is expanded separately and adds inference cost."""
    return seeds.repeats(load_all_seeds(spark, folder))


def store_done_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed seeds for each output file, with their pair and teacher counts."""
    return seeds.count_stored_pairs_by_seed(create_working_store(spark, folder).pairs())


def seed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each experiment's seeds as ``missing``, ``partial``, ``complete``, or stored but ``unlisted``."""
    experiments_df = resolve_settings(
        read_table(spark, folder, "experiments"),
        "seed_files",
        "samples_per_seed",
        "output_file",
    )
    return seeds.coverage(
        load_all_seeds(spark, folder),
        read_table(spark, folder, "stored_pairs"),
        experiments_df,
    )


def expand_paraphrases(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each seed line into three differently worded instructions."""
    return expand_seeds(load_all_seeds(spark, folder), samples_per_seed=3).select(
        *_EXPANDED_COLUMNS
    )


def expand_paraphrases_padded(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each seed line into eight instructions: one per template, plus two from random templates."""
    return expand_seeds(load_all_seeds(spark, folder), samples_per_seed=8).select(
        *_EXPANDED_COLUMNS
    )


def expand_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each seed line into three requests that use the seed verbatim, without paraphrasing."""
    return expand_seeds(
        load_all_seeds(spark, folder), samples_per_seed=3, augment=False
    ).select(*_EXPANDED_COLUMNS)
