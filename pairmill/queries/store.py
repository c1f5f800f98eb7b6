"""Store maintenance: appending batches, merging new outputs, importing folders, re-curating and exporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.operators.roles import role_texts
from pairmill.plans.curation import (
    curate_with_exact_dedup,
    curate_replies,
    merge_new_outputs,
    recurate,
    with_settings,
)
from pairmill.plans.importing import import_texts
from pairmill.queries.inputs import (
    REPLAY_COMMITS,
    answer_log,
    load_dataset_catalogue,
    create_working_store,
)
from pairmill.session import new_scratch_path
from pairmill.sources.export import export_store, read_export
from pairmill.sources.store import PairStore
from pairmill.sources.tables import read_table


def store_append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log's curated batches to the store twice to exercise idempotency, and summarize each output file."""
    store = create_working_store(spark, folder)
    curated = curate_with_exact_dedup(answer_log(spark, folder), by=["batch_id"])
    batches = with_settings(
        curated, read_table(spark, folder, "experiments"), "output_file"
    )
    store.append_batches(batches, "answer-log", REPLAY_COMMITS)
    store.append_batches(batches, "answer-log", REPLAY_COMMITS)
    return store.summary()


def _create_merged_store(spark: SparkSession, folder: str) -> PairStore:
    store = create_working_store(spark, folder)
    pairs = with_settings(
        answer_log(spark, folder),
        read_table(spark, folder, "experiments"),
        "output_file",
    )
    merge_new_outputs(pairs, store, "answer-log")
    return store


def store_merge_new_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return the curated pairs whose output is not yet in their experiment's output file."""
    inserted = _create_merged_store(spark, folder).appended()
    return inserted.select(
        "pair_id",
        "output_file",
        "instruction",
        "output",
        "source_seed",
        "teacher_model",
    )


def store_import_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the curated log into the store, then import valid pairs from the data folders into the default output file.

    Returns the inserted pairs with the ``run_id`` of their source. Only imported pairs can have a ``system`` message.
    """
    store = _create_merged_store(spark, folder)
    import_texts(
        role_texts(*load_dataset_catalogue(spark, folder)), store, "data-folders"
    )
    return store.appended().select(
        "run_id", "pair_id", "output_file", "system", "instruction", "output"
    )


def store_recurate(spark: SparkSession, folder: str) -> DataFrame:
    """Re-curate the store across batches with the default rules and return the status of each original row."""
    statuses = recurate(create_working_store(spark, folder))
    return statuses.selectExpr(
        "position.pair_id as stored_id", "output_file", "fate", "reopens_seed"
    )


def store_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the store to ``out``, append the logged batches, compact, export again and return the exported rows.

    To export an arbitrary store, use :func:`pairmill.sources.export.export_store` or ``pairmill export``.
    """
    store = create_working_store(spark, folder)
    out = out or new_scratch_path(spark, "export")
    export_store(store, out)
    curated = curate_replies(
        read_table(spark, folder, "teacher_batches").dropDuplicates(["batch_id"])
    )
    batches = with_settings(
        curated, read_table(spark, folder, "experiments"), "output_file"
    )
    store.append_batches(batches, "batch-log", REPLAY_COMMITS)
    store.compact()
    export_store(store, out)
    return read_export(spark, out)
