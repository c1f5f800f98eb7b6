"""Command-line interface: ``python -m pairmill {generate,import,clean,prepare,run,export,recover,train,answer}``."""

from __future__ import annotations

import argparse
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmill.config_files import load_experiment
from pairmill.errors import PairmillError, SettingsError
from pairmill.models.inference import ANSWER_LIMIT, answer_prompts
from pairmill.models.training import trained_adapters
from pairmill.operators.embedding import WORD_HASH_EMBEDDER
from pairmill.operators.quality import RULE_SETTINGS, QualityRules
from pairmill.operators.skew import LookupTable
from pairmill.plans.generation import generate_from_files
from pairmill.plans.importing import import_folder
from pairmill.plans.preparation import (
    clean_and_prepare,
    clean_data_folder,
    prepare_folder,
)
from pairmill.plans.students import train_on_folder
from pairmill.reporting import log
from pairmill.session import build_session, create_local_df
from pairmill.settings import Experiment
from pairmill.sources.export import export_store
from pairmill.sources.fixed_paths import recover
from pairmill.sources.store import PairStore
from pairmill.sources.tables import read_table
from pairmill.teachers.batched import TeacherFactory, asking
from pairmill.teachers.chat_api import ChatApiTeacher
from pairmill.teachers.pool import TeacherPool
from pairmill.teachers.table_models import table_teachers
from pairmill.teachers.work import BatchWork

API_KEY_VARIABLE = "PAIRMILL_API_KEY"
# Accepted config values for each backend type.
REMOTE_BACKENDS = ("api", "openai_api")
LOCAL_BACKENDS = ("local", "local_mlx")


def load_settings(options: argparse.Namespace) -> Experiment:
    """Load settings. CLI flags override config files, which override the defaults."""
    settings, valid_split = load_experiment(*options.config), vars(options).get(
        "valid_split"
    )
    return (
        settings if valid_split is None else replace(settings, valid_split=valid_split)
    )


def resolve_teacher_factory(
    spark: SparkSession, settings: Experiment, options: argparse.Namespace
) -> TeacherFactory:
    """Return the factory named by ``--teacher``, falling back to the one for the configured ``backend``."""
    if options.teacher:
        return pkgutil.resolve_name(options.teacher)
    if settings.backend in REMOTE_BACKENDS:
        teacher = ChatApiTeacher(
            replace(
                settings,
                api_key=settings.api_key or os.environ.get(API_KEY_VARIABLE, ""),
            )
        )
        return lambda model: teacher
    if settings.backend not in LOCAL_BACKENDS:
        raise SettingsError(
            f"There is no backend {settings.backend!r}; use 'api' or 'local'."
        )
    if not options.models:
        raise SettingsError("A local teacher needs --models or --teacher.")
    model_name_df = create_local_df(
        spark, [(settings.teacher_model,)], "model_name string"
    )
    return table_teachers(
        read_table(spark, options.models, "language_models"), model_name_df, settings
    )


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = load_settings(options)
    embedder = (
        pkgutil.resolve_name(options.embedder)
        if options.embedder
        else WORD_HASH_EMBEDDER
    )

    with ExitStack() as stack:
        # Create the pool lazily, so dry runs and completed runs do not need a teacher.
        get_pool = cache(
            lambda: stack.enter_context(
                TeacherPool(spark, resolve_teacher_factory(spark, settings, options))
            )
        )

        def answer_requests(
            requests: DataFrame, preambles: LookupTable
        ) -> BatchWork | DataFrame:
            return asking(get_pool(), options.teacher_tasks)(requests, preambles)

        run_kwargs = {"dry_run": options.dry_run, "run_id": options.run_id}
        report = generate_from_files(
            spark, settings, answer_requests, embedder, preflight=get_pool, **run_kwargs
        )
    if options.dry_run:
        report.plan.preview().drop("experiment_id").orderBy("request_no").show(
            truncate=False, vertical=True
        )


def _build_quality_rules(settings: Experiment) -> QualityRules:
    return QualityRules(**{name: getattr(settings, name) for name in RULE_SETTINGS})


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = load_settings(options)
    store = PairStore.continuing(
        spark, options.data_dir or settings.output_dir, settings.output_file
    )
    import_folder(
        options.source, store, settings.output_file, _build_quality_rules(settings)
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = load_settings(options)
    clean_data_folder(
        spark, options.data_dir or settings.output_dir, _build_quality_rules(settings)
    )


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    status = "has now been finished" if recover(spark, options.out) else "was complete"
    log.info("The last publication to %s %s.", options.out, status)


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = load_settings(options)
    args = (
        spark,
        options.data_dir or settings.output_dir,
        options.out,
        settings.valid_split,
    )
    print(
        (
            clean_and_prepare(*args, _build_quality_rules(settings))
            if options.clean
            else prepare_folder(*args)
        ).folder
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    _generate(spark, options)
    if not options.dry_run:
        _prepare(spark, options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    store = PairStore.in_folder(
        spark, options.data_dir or load_settings(options).output_dir
    )
    if options.compact:
        store.compact()
    export_store(store, options.out)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = load_settings(options)
    models = read_table(spark, options.models, "language_models")
    reports = train_on_folder(
        spark, options.data_dir or settings.output_dir, models, options.out, settings
    ).reports
    for report in reports.orderBy("iteration").toLocalIterator():
        train_loss_text = (
            "" if report.train_loss is None else f"train loss {report.train_loss:.4f}, "
        )
        print(
            f"Iteration {report.iteration}: {train_loss_text}validation loss {report.val_loss:.4f}"
        )


def _answer(spark: SparkSession, options: argparse.Namespace) -> None:
    models = read_table(spark, options.models, "language_models")
    run_dir = options.trained
    adapters = (
        trained_adapters(spark, run_dir)
        if run_dir
        else read_table(spark, options.models, "saved_adapters")
    )
    if options.adapter_path:
        adapters = adapters.where(col("adapter_path") == options.adapter_path)
    prompts = create_local_df(
        spark, list(enumerate(options.prompt)), "line_id long, prompt string"
    )
    for row in sorted(
        answer_prompts(prompts, adapters, models, options.max_tokens).collect()
    ):
        print(row.answer)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler."""
    config, teacher, data, out, split = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    config.add_argument(
        "--config",
        action="append",
        default=[],
        metavar="YAML",
        help="settings; repeat it to lay a file over another",
    )
    teacher.add_argument(
        "--teacher",
        metavar="MODULE:NAME",
        help="a function that opens your teacher, given its model name",
    )
    teacher.add_argument(
        "--models",
        metavar="FOLDER",
        help="where language_models.parquet lies, for a local teacher",
    )
    teacher.add_argument(
        "--teacher-tasks",
        type=int,
        metavar="N",
        help="ask for at most N batches at the same time",
    )
    teacher.add_argument(
        "--embedder",
        metavar="MODULE:NAME",
        help="your embedder, in place of word hashing",
    )
    teacher.add_argument(
        "--run-id",
        default="",
        help="name the run; the name of an interrupted run continues it",
    )
    teacher.add_argument(
        "--dry-run",
        action="store_true",
        help="show the first requests; ask and write nothing",
    )
    data.add_argument(
        "--data-dir",
        help="folder of Parquet files and stored pairs; the setting output_dir by default",
    )
    out.add_argument("--out", required=True, help="where to write the files")
    split.add_argument(
        "--valid-split", type=float, help="overrides the setting valid_split"
    )
    split.add_argument(
        "--clean",
        action="store_true",
        help="first filter and deduplicate the stored pairs again",
    )

    parser = argparse.ArgumentParser(
        prog="pairmill", description="Build instruction-tuning datasets on Spark."
    )
    parser.add_argument(
        "--spark-log",
        default="ERROR",
        choices=["ERROR", "WARN", "INFO"],
        help="Spark's own log level",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, parents: list, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "generate",
        _generate,
        [config, teacher],
        "ask a teacher about the pending seeds; store good answers",
    )
    import_cmd = add_command(
        "import",
        _import,
        [config, data],
        "add another folder's good answers that the store lacks",
    )
    import_cmd.add_argument(
        "--source",
        required=True,
        metavar="FOLDER",
        help="Parquet files with any role columns",
    )
    add_command(
        "clean",
        _clean,
        [config, data],
        "filter and deduplicate every store of a data folder, whatever its schema",
    )
    add_command(
        "prepare",
        _prepare,
        [config, data, out, split],
        "write a data folder as train and validation chat JSONL",
    )
    add_command(
        "run", _run, [config, teacher, data, out, split], "generate, then prepare"
    )
    add_command(
        "recover",
        _recover,
        [out],
        "finish putting in place the files of a prepare or export that crashed",
    )
    export_cmd = add_command(
        "export",
        _export,
        [config, data, out],
        "publish the stored pairs as plain Parquet",
    )
    export_cmd.add_argument(
        "--compact", action="store_true", help="first rewrite the store as few files"
    )
    train_cmd = add_command(
        "train",
        _train,
        [config, data, out],
        "train a student's adapter; the same --out continues it",
    )
    train_cmd.add_argument(
        "--models",
        required=True,
        metavar="FOLDER",
        help="where language_models.parquet lies",
    )
    train_cmd.add_argument(
        "--valid-split", type=float, help="overrides the setting valid_split"
    )
    answer_cmd = add_command("answer", _answer, [], "put prompts to a trained student")
    answer_cmd.add_argument(
        "--models",
        required=True,
        help="folder of language_models.parquet and saved_adapters.parquet",
    )
    answer_cmd.add_argument(
        "--trained",
        metavar="FOLDER",
        help="the --out of a training, in place of saved_adapters",
    )
    answer_cmd.add_argument(
        "--adapter-path", help="which adapter; the newest usable one by default"
    )
    answer_cmd.add_argument(
        "--prompt", action="append", required=True, help="may be repeated"
    )
    answer_cmd.add_argument(
        "--max-tokens", type=int, default=ANSWER_LIMIT, help="the longest answer"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(
            spark or build_session(conf={"spark.log.level": options.spark_log}), options
        )
    except PairmillError as error:
        log.error("%s", error)
        return 1
    return 0
