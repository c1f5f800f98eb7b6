"""Queries for the settings, dataset sizes and metrics of student training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.operators import training_runs
from pairmill.queries.inputs import load_dataset_catalogue, load_resolved_runs
from pairmill.session import new_scratch_path
from pairmill.sources.commits import publish
from pairmill.sources.tables import read_table


def training_run_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's adapter path and resolved parameters (precedence: command line, configuration, defaults)."""
    return load_resolved_runs(spark, folder).drop("data_dir")


def training_split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's record count, train and validation sizes, and batch size capped at the train size."""
    return training_runs.split_sizes(
        load_resolved_runs(spark, folder), *load_dataset_catalogue(spark, folder)
    )


def training_metric_log(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the progress reports of all runs as a metric table with one value per row."""
    reports = read_table(spark, folder, "train_reports").drop("reported_at").distinct()
    return publish(
        training_runs.metric_values(reports), out or new_scratch_path(spark, "metrics")
    )


def training_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best and last validation loss, and its rank by best loss within its experiment."""
    runs = read_table(spark, folder, "train_runs")
    reports = read_table(spark, folder, "train_reports")
    return training_runs.run_summary(runs, reports)
