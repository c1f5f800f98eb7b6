"""The preparation job: convert a data folder into shuffled train and validation chat JSONL."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from pairmill.errors import DatasetError
from pairmill.functions.chat import chat_messages
from pairmill.operators.quality import DEFAULT_RULES, KEPT, QualityRules
from pairmill.operators.roles import (
    ROLE_NAMES,
    folder_roles,
    rejection,
    role_texts,
    with_roles,
)
from pairmill.operators.split import assign_splits, shuffled, split_lines
from pairmill.plans.curation import curate, recurate
from pairmill.plans.generation import GenerationJob, generate, load_examples
from pairmill.reporting import log, log_counts, warn_per_row
from pairmill.session import (
    create_local_df,
    checkpoint_with_metrics,
    create_empty_df,
    materialize_to_parquet,
    run_concurrently,
)
from pairmill.settings import DEFAULTS, Experiment
from pairmill.sources.chat_files import write_chat_files
from pairmill.sources.commits import ParquetTable
from pairmill.sources.folders import Dataset, read_data_folder
from pairmill.sources.plain_stores import ORDER_COLUMN, PlainStores
from pairmill.sources.store import PAIR_COLUMNS, PairStore

SPLIT_FOLDERS = ("split=train", "split=valid")
_REJECTS_SCHEMA = "data_dir string, row_id string, reason string"
_TEXTS_SCHEMA = "row_id string, data_dir string, system_text string, user_text string, assistant_text string"


@dataclass(frozen=True)
class Preparation:
    """The result of :func:`prepare`.

    ``folder`` contains ``split=train`` and ``split=valid``; ``records`` holds each record's split and position.
    """

    folder: str
    records: DataFrame
    loaded: int
    rejected: int
    train: int
    valid: int


def get_rejects_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the table of rows rejected by the latest preparation into ``output_dir``, each with its ``reason``."""
    return ParquetTable(spark, f"{output_dir}/_rejected", _REJECTS_SCHEMA)


def quarantine_incomplete_rows(
    texts: DataFrame, output_dir: str
) -> tuple[DataFrame, int]:
    """Quarantine rows missing an instruction or an output. Return the complete rows and the rejected row count."""
    rejects = texts.withColumn("reason", rejection()).where("reason is not null")
    return texts.where(rejection().isNull()), get_rejects_table(
        texts.sparkSession, output_dir
    ).replace(rejects)


def pairs_to_texts(pairs: DataFrame, key: str) -> DataFrame:
    """Convert instruction/output pairs to the input schema of :func:`prepare`, using ``key`` as ``row_id``."""
    return pairs.selectExpr(
        f"{key} as row_id",
        "string(null) as system_text",
        "instruction as user_text",
        "output as assistant_text",
    )


def prepare(
    texts: DataFrame,
    output_dir: str,
    valid_split: float = DEFAULTS.valid_split,
    by: Sequence[str] = (),
) -> Preparation:
    """Shuffle, split and write rows of ``row_id``, ``system_text``, ``user_text`` and ``assistant_text``.

    Files are written to ``<output_dir>/split=train`` and ``<output_dir>/split=valid``, replacing earlier output
    only once complete. Each ``by`` group is a separate dataset with both splits in its own subfolder.
    ``texts`` is read twice: once for a narrow verdict table that provides all counts, and once for the shuffle.
    """
    key_cols = [name for name in texts.columns if name in ("row_id", "data_dir", *by)]
    verdicts = materialize_to_parquet(
        texts.select(*key_cols, rejection().alias("reason")), "verdicts"
    )
    rejected_count = get_rejects_table(texts.sparkSession, output_dir).replace(
        verdicts.where("reason is not null")
    )
    accepted_texts = texts.where(rejection().isNull())
    accepted_keys = verdicts.where("reason is null")
    records, metrics = checkpoint_with_metrics(
        assign_splits(
            shuffled(accepted_texts, "row_id", by, keep_order=True, keys=accepted_keys),
            valid_split,
        ),
        records=count("*"),
        train=expr("count_if(split != 'valid')"),
        valid=expr("count_if(split != 'train')"),
    )
    messages = chat_messages("user_text", "assistant_text", "system_text").alias(
        "messages"
    )
    lines = split_lines(records).select(*by, "split", "line_no", messages)
    write_chat_files(
        lines,
        output_dir,
        folders=[*by, "split"],
        order="line_no",
        always=() if by else SPLIT_FOLDERS,
    )
    counts = {
        "loaded": metrics.pop("records") + rejected_count,
        "rejected": rejected_count,
        **metrics,
    }
    log_counts(f"Prepared {output_dir}", counts)
    return Preparation(output_dir, records, **counts)


def _resolve_role_columns(
    spark: SparkSession, column_names: list[str], data_dir: str
) -> Row:
    roles = with_roles(
        create_local_df(spark, [(column_names,)], "column_names array<string>")
    ).first()
    if not (roles.instruction_column and roles.output_column):
        raise DatasetError(
            f"{data_dir} has the columns {column_names}, but needs one of "
            f"{ROLE_NAMES['instruction']} and one of {ROLE_NAMES['output']}."
        )
    return roles


def dataset_to_texts(dataset: Dataset, data_dir: str) -> DataFrame:
    """Convert a dataset to the input schema of :func:`prepare`.

    Raises :class:`DatasetError` if the required role columns are missing.
    """
    roles = _resolve_role_columns(
        dataset.rows.sparkSession, dataset.column_names, data_dir
    )
    return dataset.rows.select(
        "row_id",
        lit(data_dir).alias("data_dir"),
        dataset.cell(roles.system_column).alias("system_text"),
        dataset.cell(roles.instruction_column).alias("user_text"),
        dataset.cell(roles.output_column).alias("assistant_text"),
    )


def prepare_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    valid_split: float = DEFAULTS.valid_split,
) -> Preparation:
    """Prepare the Parquet files in ``data_dir``.

    Raises :class:`DatasetError` if the folder has no Parquet files or no role columns.
    """
    return prepare(
        dataset_to_texts(read_data_folder(spark, data_dir), data_dir),
        output_dir,
        valid_split,
    )


def map_usable_folders[Result](
    spark: SparkSession, job: Callable[[str], Result], data_dirs: Collection[str]
) -> dict[str, Result]:
    """Run ``job`` on each data folder concurrently and return the results by folder.

    Folders that raise :class:`DatasetError` are logged and skipped.
    """

    def try_process_folder(data_dir: str) -> dict[str, Result]:
        try:
            return {data_dir: job(data_dir)}
        except DatasetError as error:
            log.warning("Data folder %s cannot be used: %s", data_dir, error)
            return {}

    return reduce(
        operator.or_, run_concurrently(spark, try_process_folder, data_dirs), {}
    )


def prepare_datasets(
    spark: SparkSession,
    datasets: Mapping[str, Dataset],
    output_dir: str,
    valid_split: float = DEFAULTS.valid_split,
) -> Preparation:
    """Prepare multiple named datasets in one job, writing each to ``<output_dir>/data_dir=<name>``."""
    text_dfs = map_usable_folders(
        spark, lambda name: dataset_to_texts(datasets[name], name), datasets
    ).values()
    return prepare(
        reduce(DataFrame.union, text_dfs, create_empty_df(spark, _TEXTS_SCHEMA)),
        output_dir,
        valid_split,
        by=["data_dir"],
    )


def prepare_catalogue(
    files: DataFrame,
    rows: DataFrame,
    output_dir: str,
    valid_split: float = DEFAULTS.valid_split,
) -> Preparation:
    """Prepare all usable folders from a catalogue of files and their rows in one job, and warn about the rest."""
    unusable_folders = (
        folder_roles(files).where("status != 'ok'").select("data_dir", "status")
    )
    warn_per_row(
        unusable_folders, "Data folder {data_dir} cannot be prepared: {status}."
    )
    return prepare(role_texts(files, rows), output_dir, valid_split, by=["data_dir"])


def clean_data_folder(
    spark: SparkSession,
    data_dir: str,
    rules: QualityRules = DEFAULT_RULES,
    order_col: str = ORDER_COLUMN,
) -> dict[str, int]:
    """Filter and deduplicate every store in ``data_dir``, regardless of schema, and return row counts by status.

    Rows are evaluated on the folder's role columns, and retained rows keep all their columns. Within each store, the
    first row per output is kept, ordered by ``order_col`` if present and by arrival order otherwise. Rows missing an
    instruction or an output are also removed, and recorded with the reason in the folder's ``_incomplete`` table.
    Other tools may append part files concurrently; see :mod:`pairmill.sources.plain_stores`.
    Raises :class:`DatasetError` if the folder has no store or no role columns.
    """
    plain_stores = PlainStores(spark, data_dir, key=order_col)
    generated = PairStore(spark, data_dir).folder.current()
    if not (plain_stores.names or generated):
        raise DatasetError(f"There is no Parquet file in {data_dir}.")
    roles = _resolve_role_columns(
        spark,
        [*plain_stores.column_names, *(PAIR_COLUMNS if generated else ())],
        data_dir,
    )
    role_cols = {"instruction": roles.instruction_column, "output": roles.output_column}
    store = PairStore(
        spark,
        data_dir,
        plain=plain_stores if plain_stores.names else None,
        roles=role_cols,
    )
    reason = rejection("instruction", "output")
    pairs = store.pairs().select("position", "output_file", "instruction", "output")
    curation = curate(
        pairs.where(reason.isNull()), ["output_file"], rules, order="position"
    )
    incomplete = (
        pairs.select("position.origin.*", reason.alias("reason"))
        .where("reason is not null")
        .drop("arrival")
    )
    incomplete_count = ParquetTable.like(
        incomplete, f"{plain_stores.folder}/_incomplete"
    ).append(incomplete)
    store.keep_only(curation.fates.where(col("fate") == KEPT))
    status_counts = {"incomplete": incomplete_count, **curation.tally}
    log_counts(f"Cleaned {data_dir}", status_counts)
    return status_counts


def clean_and_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    valid_split: float = DEFAULTS.valid_split,
    rules: QualityRules = DEFAULT_RULES,
) -> Preparation:
    """Clean the generated pairs in ``data_dir``, including those in plain Parquet, and rebuild the training files.

    Files without the pair lineage columns are prepared as is; use :func:`clean_data_folder` to clean those too.
    """
    store = PairStore.in_folder(spark, data_dir)
    if not store.pairs().isEmpty():
        recurate(store, rules)
    return prepare_folder(spark, data_dir, output_dir, valid_split)


def generate_and_prepare(
    settings: Experiment,
    prompts: DataFrame,
    job: GenerationJob,
    output_dir: str,
    few_shot_examples: DataFrame | None = None,
) -> Preparation:
    """Generate pairs into the store and, on success, prepare the entire store.

    If ``few_shot_examples`` is omitted, they are loaded from the file specified in ``settings``.
    """
    generate(
        settings,
        prompts,
        job,
        (
            load_examples(prompts.sparkSession, settings)
            if few_shot_examples is None
            else few_shot_examples
        ),
    )
    return prepare(
        pairs_to_texts(job.store.pairs(), "position"), output_dir, settings.valid_split
    )
