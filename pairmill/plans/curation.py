"""Curate existing outputs from a pair log, a remote teacher's call log or the pair store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from pairmill.functions.chat import chat_messages, last_exchange
from pairmill.functions.text import null_to_empty
from pairmill.functions.vectors import is_valid_vector
from pairmill.operators.dedup import (
    DEDUP_SETTINGS,
    EXACT_DEDUP,
    EXACT_DUPLICATE,
    CURATION_STATUSES,
    DedupConfig,
    assign_curation_status,
    with_verdict_and_fingerprint,
)
from pairmill.operators.embedding import TableEmbedder
from pairmill.operators.quality import (
    DEFAULT_RULES,
    KEPT,
    REJECTIONS,
    RULE_SETTINGS,
    QualityRules,
)
from pairmill.operators.replies import zip_replies, parse_responses, resolve_requests
from pairmill.operators.skew import lookup_join
from pairmill.reporting import value_count_exprs, log, log_counts, warn_per_row
from pairmill.session import checkpoint, checkpoint_with_count, checkpoint_with_metrics
from pairmill.settings import DEDUP_STRATEGIES, setting, resolve_settings
from pairmill.sources.chat_files import read_chat_files, write_chat_files
from pairmill.sources.commits import ParquetTable
from pairmill.sources.store import OUTPUT_KEY, PAIR_COLUMNS, PairStore


def with_settings(
    df: DataFrame, experiments: DataFrame, *setting_names: str, key: str = "pair_id"
) -> DataFrame:
    """Join the given experiment settings onto each row, using defaults for unknown experiments."""
    experiment_settings = experiments.select("experiment_id", *setting_names)
    joined = lookup_join(
        df, experiment_settings, ["experiment_id"], "left", spread_by=[key]
    )
    return joined.select(*df.columns, *map(setting, setting_names))


def fetch_pairs_by_key(
    pairs: DataFrame, selected_keys: DataFrame, key: str = "pair_id"
) -> DataFrame:
    """Return the pairs whose ``key`` is in ``selected_keys``, deduplicated by that key.

    This is the only curation step that shuffles text columns.
    """
    return pairs.join(selected_keys.select(key), key, "left_semi").dropDuplicates([key])


def get_exact_dedup_keys(
    pairs: DataFrame, by: Sequence[str] = (), rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``pair_id`` and ``fingerprint`` of pairs left by filtering and exact deduplication per ``by`` scope.

    Logs the removal counts. Removed pairs are not assigned a status, so two aggregations are enough.
    """
    output_groups = (
        with_verdict_and_fingerprint(pairs, rules)
        .select("pair_id", *by, "verdict", "fingerprint")
        .distinct()
        .groupBy(*by, "verdict", "fingerprint")
        .agg(F.min("pair_id").alias("pair_id"), count("*").alias("pairs"))
    )
    is_kept = col("verdict") == KEPT
    removal_counts = {
        reason: expr(f"sum(if(verdict = '{reason}', pairs, 0))")
        for reason in REJECTIONS
    }
    removal_counts[EXACT_DUPLICATE] = F.sum(when(is_kept, col("pairs") - 1))
    output_groups, status_counts = checkpoint_with_metrics(
        output_groups, **removal_counts, kept=count_if(is_kept)
    )
    log_counts("Curation", status_counts)
    return output_groups.where(is_kept).drop("verdict", "pairs")


def curate_with_exact_dedup(
    pairs: DataFrame, by: Sequence[str] = (), rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the quality filter and keep the first pair for each distinct output within each ``by`` scope."""
    return fetch_pairs_by_key(pairs, get_exact_dedup_keys(pairs, by, rules))


def classify_pairs(
    pairs: DataFrame,
    by: Sequence[str] = (),
    rules: QualityRules | None = DEFAULT_RULES,
    dedup: DedupConfig = EXACT_DEDUP,
    *,
    order: str = "pair_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter, then deduplicate per ``by`` scope. Return each distinct pair's status (``fate``) and ``duplicate_of``.

    Text columns are read once and then dropped. Only ``order``, ``by``, ``carry`` and the embedder's
    inputs are passed through, so ``carry`` must include the columns that ``dedup`` references.
    """
    required_cols = dict.fromkeys(
        [order, *by, *carry, *(dedup.embedder.inputs if dedup.uses_vectors else ())]
    )
    verdicts = (
        with_verdict_and_fingerprint(pairs, rules, dedup)
        .select(*required_cols, "verdict", "fingerprint")
        .distinct()
    )
    return assign_curation_status(checkpoint(verdicts), order, by, dedup).select(
        order, *by, *carry, "fate", "duplicate_of"
    )


@dataclass(frozen=True)
class Curation:
    """The result of :func:`curate`: each pair's status (``fates``) and the pair count per status (``tally``)."""

    pairs: DataFrame
    order: str
    fates: DataFrame
    tally: dict[str, int]

    def kept(self) -> DataFrame:
        """Return one row per retained pair, with all of its columns."""
        return fetch_pairs_by_key(
            self.pairs, self.fates.where(col("fate") == KEPT), self.order
        )


def curate(
    pairs: DataFrame,
    by: Sequence[str] = (),
    rules: QualityRules | None = DEFAULT_RULES,
    dedup: DedupConfig = EXACT_DEDUP,
    *,
    order: str = "pair_id",
    carry: Sequence[str] = (),
) -> Curation:
    """Run :func:`classify_pairs` eagerly and log how many pairs each stage removed."""
    statuses = classify_pairs(pairs, by, rules, dedup, order=order, carry=carry)
    statuses, status_counts = checkpoint_with_metrics(
        statuses, **value_count_exprs("fate", CURATION_STATUSES)
    )
    log_counts("Curation", status_counts)
    return Curation(pairs, order, statuses, status_counts)


def export_chat(pairs: DataFrame, path: str) -> DataFrame:
    """Write pairs as chat JSONL with their lineage to ``<path>/records``, and read the written records back."""
    lineage = [
        null_to_empty(column).alias(column)
        for column in ("source_seed", "teacher_model")
    ]
    write_chat_files(
        pairs.select(
            chat_messages("instruction", "output").alias("messages"),
            "pair_id",
            *lineage,
        ),
        path,
    )
    exported = read_chat_files(
        pairs.sparkSession,
        path,
        "pair_id long, source_seed string, teacher_model string",
    )
    return exported.select(
        "pair_id", *last_exchange("messages"), "source_seed", "teacher_model"
    )


def classify_pairs_by_experiment(
    pairs: DataFrame, experiments: DataFrame, embedder: TableEmbedder
) -> DataFrame:
    """Classify each batch's pairs using its experiment's quality rules, deduplication strategy and threshold.

    Pairs from an experiment with an unknown strategy get the status ``bad_config``; other experiments
    are unaffected. Logs a warning for unknown strategies and for semantic experiments with no valid embeddings.
    """
    has_valid_strategy = col("dedup_strategy").isin(*DEDUP_STRATEGIES)
    misconfigured = resolve_settings(experiments, "dedup_strategy").where(
        ~has_valid_strategy
    )
    warn_per_row(
        misconfigured,
        "Experiment {experiment_id} is in error: there is no dedup_strategy {dedup_strategy!r}.",
    )

    configured_pairs = with_settings(
        pairs, experiments, *RULE_SETTINGS, *DEDUP_SETTINGS
    )
    _warn_about_missing_vectors(
        configured_pairs.where("dedup_strategy = 'semantic'"), embedder
    )
    rules = QualityRules.from_columns()
    dedup = DedupConfig.from_columns(embedder)
    statuses = classify_pairs(
        configured_pairs,
        ["experiment_id", "batch_id"],
        rules,
        dedup,
        carry=DEDUP_SETTINGS,
    )
    return statuses.withColumn(
        "fate", when(has_valid_strategy, col("fate")).otherwise("bad_config")
    ).drop(*DEDUP_SETTINGS)


def _warn_about_missing_vectors(pairs: DataFrame, embedder: TableEmbedder) -> None:
    embedded = embedder.attach(
        pairs.select("pair_id", "experiment_id").dropDuplicates(["pair_id"])
    )
    coverage = embedded.groupBy("experiment_id").agg(
        bool_or(is_valid_vector("embedding", embedder.dimensions)).alias("found")
    )
    message = "Experiment {experiment_id} has no embeddings and falls back to exact deduplication."
    warn_per_row(coverage.where("not found"), message)


def curate_replies(
    batches: DataFrame, rules: QualityRules = DEFAULT_RULES, title: str = "Curation"
) -> DataFrame:
    """Curate distinct logged teacher batches. Return the retained pairs, with their in-batch position as ``pair_id``.

    A batch is a single row, so it always fits in one task. Status counts are logged under ``title``.
    """
    classified = assign_curation_status(
        with_verdict_and_fingerprint(zip_replies(batches), rules),
        "place",
        ["batch_id"],
        small_scopes=True,
    )
    classified, status_counts = checkpoint_with_metrics(
        classified, **value_count_exprs("fate", CURATION_STATUSES)
    )
    log_counts(title, status_counts)
    return classified.where(col("fate") == KEPT).withColumnRenamed("place", "pair_id")


def store_call_log(
    calls: DataFrame, experiments: DataFrame, store: PairStore, run_id: str
) -> int:
    """Resolve a remote teacher's requests, then curate and append complete batches. Return the number of pairs added.

    A batch with a failed or unfinished request is discarded entirely, including its successful responses.
    These batches are recorded in the store's ``_discarded_batches`` table.
    """
    requests = checkpoint(resolve_requests(parse_responses(calls).drop("called_at")))
    requests = requests.withColumnRenamed("request_id", "pair_id")
    incomplete_requests = requests.where("outcome in ('failed', 'unfinished')")
    discarded_batches = incomplete_requests.groupBy("batch_id").agg(
        F.min("outcome").alias("outcome")
    )
    discarded_batches, discarded_count = checkpoint_with_count(discarded_batches)
    if discarded_count:
        report = ParquetTable.like(
            discarded_batches, f"{store.folder.path}/_discarded_batches"
        )
        report.replace(discarded_batches)
        log.warning(
            "%d batches are failed or unfinished and yield nothing; see %s.",
            discarded_count,
            report.folder.path,
        )
    eligible_requests = lookup_join(
        requests,
        discarded_batches.select("batch_id"),
        ["batch_id"],
        "left_anti",
        spread_by=["pair_id"],
    )
    curated_pairs = fetch_pairs_by_key(
        requests, get_exact_dedup_keys(eligible_requests, by=["batch_id"])
    )
    return store.append_batches(
        with_settings(curated_pairs, experiments, "teacher_model", "output_file"),
        run_id,
    )


def merge_new_outputs(
    pairs: DataFrame,
    store: PairStore,
    run_id: str,
    rules: QualityRules = DEFAULT_RULES,
    extra_cols: Sequence[str] = (),
) -> int:
    """Append the first kept pair for each output not already in its ``output_file``. Return the number of pairs added.

    ``extra_cols`` are written alongside the store's standard columns.
    """
    retained_keys = get_exact_dedup_keys(pairs, ["output_file"], rules)
    new_keys = retained_keys.join(
        store.known_outputs(retained_keys), OUTPUT_KEY, "left_anti"
    )
    return store.append(fetch_pairs_by_key(pairs, new_keys), run_id, further=extra_cols)


def recurate(store: PairStore, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Reapply the quality filter and deduplicate each whole output file, deleting the dropped pairs from the store.

    Returns ``position``, ``output_file`` and ``fate`` for every original row. ``reopens_seed`` flags rows
    whose seed has no pairs left in that file and will be regenerated by a resumed run.
    """
    pairs = store.pairs().select("position", "output_file", *PAIR_COLUMNS)
    statuses = curate(
        pairs, ["output_file"], rules, order="position", carry=["source_seed"]
    ).fates
    retained = statuses.where(col("fate") == KEPT)
    store.keep_only(retained)
    join_keys = ["output_file", "source_seed"]
    completed_seeds = retained.select(*join_keys, lit(True).alias("done")).distinct()
    return lookup_join(
        statuses, completed_seeds, join_keys, "left", spread_by=["position"]
    ).selectExpr(
        "position",
        "output_file",
        "fate",
        "done is null and coalesce(source_seed, '') != '' as reopens_seed",
    )
