"""Convert data folders and stored pairs to chat records and training files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode, substring_index

from pairmill.functions.chat import MESSAGES_TYPE, chat_messages, last_exchange
from pairmill.operators import roles
from pairmill.operators.split import assign_splits, shuffled, split_lines
from pairmill.plans.preparation import (
    pairs_to_texts,
    prepare,
    prepare_catalogue,
    quarantine_incomplete_rows,
)
from pairmill.queries.inputs import load_dataset_catalogue
from pairmill.reporting import warn_per_row
from pairmill.session import new_scratch_path
from pairmill.sources.lines import read_lines
from pairmill.sources.tables import read_table


def dataset_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union each data folder's Parquet files by column name and return one row per cell.

    :func:`pairmill.sources.folders.read_data_folder` does the same for a folder on disk.
    """
    files_df, rows_df = load_dataset_catalogue(spark, folder)
    warn_per_row(
        roles.folders_without_files(files_df), "There is no Parquet file in {data_dir}."
    )
    return roles.united_cells(files_df, rows_df)


def dataset_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each data folder's instruction, output and system columns, or the reason the folder is unusable."""
    return roles.folder_roles(read_table(spark, folder, "dataset_files"))


def dataset_role_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's rows lost to folder-level role mapping, and those a per-file mapping would recover."""
    return roles.role_losses(*load_dataset_catalogue(spark, folder))


def chat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Convert rows to chat messages using each file's role columns. Incomplete rows are quarantined."""
    texts_df = roles.role_texts(*load_dataset_catalogue(spark, folder), per_file=True)
    valid_df, _ = quarantine_incomplete_rows(
        texts_df, new_scratch_path(spark, "chat-records")
    )
    messages_df = valid_df.select(
        "row_id",
        posexplode(chat_messages("user_text", "assistant_text", "system_text")),
    )
    return messages_df.selectExpr(
        "row_id", "pos + 1 as message_no", "col.role", "col.content"
    )


def prepare_training_data(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write shuffled train and validation JSONL per usable data folder. Return the records with position and split.

    :func:`pairmill.plans.preparation.prepare_folder` and ``pairmill prepare`` do the same for a folder on disk.
    """
    prepared = prepare_catalogue(
        *load_dataset_catalogue(spark, folder),
        out or new_scratch_path(spark, "training-files"),
    )
    return prepared.records.select(
        "row_id",
        "data_dir",
        "system_text",
        "user_text",
        "assistant_text",
        "train_records",
        "seq",
        "split",
    )


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split all stored pairs into train and validation sets of exact sizes."""
    splits_df = assign_splits(
        shuffled(read_table(spark, folder, "stored_pairs"), "stored_id")
    )
    return split_lines(splits_df).select("split", "line_no", "stored_id")


def split_without_validation(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export the store with no holdout, so both splits contain the same records. Return the written lines."""
    texts_df = pairs_to_texts(read_table(spark, folder, "stored_pairs"), "stored_id")
    prepared = prepare(
        texts_df, out or new_scratch_path(spark, "training-files"), valid_split=0
    )
    lines_df = read_lines(
        spark, [f"{prepared.folder}/split={split}" for split in ("train", "valid")]
    )
    return (
        lines_df.join(
            prepared.records.selectExpr("seq as line_no", "row_id as stored_id"),
            "line_no",
        )
        .withColumn("record", from_json("line_text", f"messages {MESSAGES_TYPE}"))
        .select(
            substring_index("file_path", "=", -1).alias("split"),
            "stored_id",
            "line_no",
            col("line_text").alias("json_line"),
            *last_exchange("record.messages"),
        )
    )
