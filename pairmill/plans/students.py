"""The training job: train a student model on a data folder and save its adapter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairmill.errors import ModelError
from pairmill.functions.chat import chat_messages
from pairmill.models.training import Pace, Training, train_adapters
from pairmill.operators.roles import rejection
from pairmill.operators.training_runs import TRAINING_SETTINGS
from pairmill.plans.preparation import dataset_to_texts
from pairmill.session import materialize_to_parquet
from pairmill.settings import DEFAULTS, Experiment
from pairmill.sources.folders import read_data_folder


def train_on_folder(
    spark: SparkSession,
    data_dir: str,
    models: DataFrame,
    output_dir: str,
    settings: Experiment = DEFAULTS,
) -> Training:
    """Train the configured student on the current contents of ``data_dir`` and save its adapter under ``output_dir``.

    Repeating the call resumes an interrupted run, and increasing ``iters`` extends a completed one. Changing the
    records, the model weights or any other training setting restarts training from scratch.
    Raises :class:`DatasetError` if the folder is unusable, and :class:`ModelError` if the model cannot be trained.
    """
    texts = dataset_to_texts(read_data_folder(spark, data_dir), data_dir).where(
        rejection().isNull()
    )
    messages = chat_messages("user_text", "assistant_text", "system_text").alias(
        "messages"
    )
    records = materialize_to_parquet(
        texts.select("row_id", "data_dir", messages), "chat-records"
    )
    setting_cols = settings.columns("student_model", *TRAINING_SETTINGS)
    run = (
        spark.range(1)
        .toDF("run_id")
        .withColumns(
            {**setting_cols, "data_dir": lit(data_dir), "adapter_path": lit(output_dir)}
        )
    )
    training = train_adapters(
        run, records, models, output_dir, Pace(leg=settings.steps_per_eval)
    )
    if error := training.reports.first().problem:
        raise ModelError(f"The student cannot be trained: {error}.")
    return training
