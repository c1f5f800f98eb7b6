"""Load the project's tables as job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.operators.embedding import TableEmbedder
from pairmill.operators.seeds import parse_seeds
from pairmill.operators.training_runs import run_settings
from pairmill.plans.generation import GenerationJob
from pairmill.plans.planning import ExperimentSet
from pairmill.session import new_scratch_path
from pairmill.settings import Experiment
from pairmill.sources.store import PairStore
from pairmill.sources.tables import EMBEDDING_DIMENSIONS, read_table, read_texts
from pairmill.teachers.replay import get_logged_answers, make_replay_answerer

# Default settings, except that answers are replayed from the log and paraphrasing is disabled.
PLAIN_EXPERIMENT = Experiment(teacher_model="replay", augment=False)
# Replayed batches are recoverable from the log, so a small log needs only a few commits; a large one gets more.
REPLAY_COMMITS = 3


def answer_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unfiltered teacher answers, which may contain duplicate pairs."""
    return read_texts(spark, folder, "raw_pairs")


def load_output_embeddings(spark: SparkSession, folder: str) -> TableEmbedder:
    """Load the logged answers' embeddings, precomputed by an external model."""
    return TableEmbedder(
        read_table(spark, folder, "output_vectors"), EMBEDDING_DIMENSIONS
    )


def load_all_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seeds from all seed files."""
    return parse_seeds(read_table(spark, folder, "seed_lines"))


def load_experiment_set(spark: SparkSession, folder: str) -> ExperimentSet:
    """Load all experiments with the seed and example files they may reference."""
    experiments_df = read_table(spark, folder, "experiments")
    seed_lines_df = read_table(spark, folder, "seed_lines")
    return ExperimentSet(
        experiments_df, seed_lines_df, read_texts(spark, folder, "example_lines")
    )


def load_dataset_catalogue(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the file metadata and rows of all data folders."""
    return read_table(spark, folder, "dataset_files"), read_table(
        spark, folder, "dataset_rows"
    )


def load_resolved_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training runs with all parameters resolved."""
    return run_settings(
        read_table(spark, folder, "train_runs"),
        read_table(spark, folder, "experiments"),
    )


def create_working_store(
    spark: SparkSession, folder: str, *, as_one_file: bool = False
) -> PairStore:
    """Create a store initialized from ``stored_pairs``. ``as_one_file`` assigns them all to the default output file."""
    stored_df = read_table(spark, folder, "stored_pairs")
    return PairStore(
        spark,
        new_scratch_path(spark, "store"),
        stored_df.drop("output_file") if as_one_file else stored_df,
    )


def create_replay_job(spark: SparkSession, folder: str) -> GenerationJob:
    """Create a generation job that resumes from all of ``stored_pairs`` and replays answers from the log."""
    answerer = make_replay_answerer(
        get_logged_answers(
            read_table(spark, folder, "raw_pairs"), PLAIN_EXPERIMENT.samples_per_seed
        )
    )
    return GenerationJob(
        create_working_store(spark, folder, as_one_file=True), answerer
    )
