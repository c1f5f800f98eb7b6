"""Streaming monitors for generation and training: hourly quality, seed progress, batch states and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, max_by, struct, when

from pairmill.functions.text import null_to_empty
from pairmill.operators.numbering import top_n_per_group
from pairmill.operators.quality import DEFAULT_RULES, KEPT, QualityRules, with_verdict
from pairmill.operators.replies import parse_responses, resolve_requests
from pairmill.operators.training_runs import metric_values
from pairmill.session import checkpoint_with_metrics
from pairmill.streaming.jobs import UpsertJob
from pairmill.teachers.retry import MAX_ATTEMPTS

_ATTEMPTS_SCHEMA = (
    "request_id long, attempt int, batch_id long, http_status int, answered boolean"
)


class _VerdictMonitor(UpsertJob):
    def __init__(
        self, spark: SparkSession, path: str, rules: QualityRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self._rules = rules

    def _verdicts(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Apply the quality rules, drop the instruction and output text, and deduplicate by ``pair_id``."""
        return (
            with_verdict(pairs, self._rules)
            .select("pair_id", "generated_at", "verdict", *columns)
            .dropDuplicates(["pair_id"])
        )


class HourlyFunnelMonitor(_VerdictMonitor):
    """Counts incoming pairs and their output words by generation hour, teacher model and verdict."""

    schema = "generated_date date, hour_of_day int, teacher_model string, verdict string, pairs long, output_words long"
    keys = ("generated_date", "hour_of_day", "teacher_model", "verdict")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            self._verdicts(stream_df, "teacher_model", "output_words")
            .groupBy(
                col("generated_at").cast("date").alias("generated_date"),
                hour("generated_at").alias("hour_of_day"),
                null_to_empty("teacher_model").alias("teacher_model"),
                "verdict",
            )
            .agg(count("*").alias("pairs"), F.sum("output_words").alias("output_words"))
        )


class SeedProgressMonitor(_VerdictMonitor):
    """Tracks pair counts per seed, so completed seeds can be identified without scanning the store."""

    schema = "source_seed string, pairs long, kept_pairs long, done boolean, first_kept_id long, last_verdict string"
    keys = ("source_seed",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_kept = col("verdict") == KEPT
        return (
            self._verdicts(stream_df.where("source_seed != ''"), "source_seed")
            .groupBy("source_seed")
            .agg(
                count("*").alias("pairs"),
                count_if(is_kept).alias("kept_pairs"),
                (count_if(is_kept) > 0).alias("done"),
                F.min(when(is_kept, col("pair_id"))).alias("first_kept_id"),
                max_by("verdict", struct("generated_at", "pair_id")).alias(
                    "last_verdict"
                ),
            )
        )


class TrainingProgressMonitor(UpsertJob):
    """Tracks each run's metrics at their highest step. Late reports are counted but never overwrite a later step."""

    schema = (
        "run_id long, metric string, points long, last_step int, latest_value double"
    )
    keys = ("run_id", "metric")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            metric_values(stream_df.dropDuplicates(["report_id"]))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("points"),
                F.max("step").alias("last_step"),
                max_by("metric_value", struct("step", "report_id")).alias(
                    "latest_value"
                ),
            )
        )


class BatchStateMonitor(UpsertJob):
    """Tracks each batch as ``open``, ``settled`` or ``failed`` from a remote teacher's call log.

    Each commit stores the first three attempts per request from its micro-batch. A late attempt can change a
    request's outcome or even its batch, so affected requests are resolved both with and without the new
    attempts, and the delta is applied to the batch counts.
    """

    schema = "batch_id long, requests long, answered long, failed long, unfinished long, wait_seconds long"
    keys = ("batch_id",)
    _COUNTED_OUTCOMES = ("answered", "failed", "unfinished")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return parse_responses(stream_df).select(
            "request_id", "attempt", "batch_id", "http_status", "answered"
        )

    def _counts(self, attempts: DataFrame, sign: int) -> DataFrame:
        return resolve_requests(attempts).selectExpr(
            "batch_id",
            f"{sign} as requests",
            *(
                f"if(outcome = '{outcome}', {sign}, 0) as {outcome}"
                for outcome in self._COUNTED_OUTCOMES
            ),
            f"{sign} * wait_seconds as wait_seconds",
        )

    def merge(self, versions: DataFrame) -> DataFrame:
        sum_columns = ("requests", *self._COUNTED_OUTCOMES, "wait_seconds")
        return versions.groupBy(*self.keys).agg(
            *(F.sum(column).alias(column) for column in sum_columns)
        )

    def write(self, changes: DataFrame, label: str) -> None:
        earliest = top_n_per_group(
            changes,
            MAX_ATTEMPTS,
            "try_no",
            by=["request_id"],
            order=["attempt"],
            ties=True,
        )
        id_col = col("request_id")
        new_attempts, bounds = checkpoint_with_metrics(
            earliest.drop("try_no").distinct(), low=F.min(id_col), high=F.max(id_col)
        )
        # Filter on the id range so the scan can skip files that only contain older requests.
        candidates = self.folder.attachment("attempts", _ATTEMPTS_SCHEMA).where(
            id_col.between(bounds["low"], bounds["high"])
        )
        prior_attempts = candidates.join(
            new_attempts.select("request_id"), "request_id", "left_semi"
        )
        deltas = self._counts(prior_attempts, -1).union(
            self._counts(prior_attempts.unionByName(new_attempts), 1)
        )
        super().write(self.merge(deltas), label, attempts=new_attempts)

    def read(self) -> DataFrame:
        state_expr = "case when failed > 0 then 'failed' when unfinished > 0 then 'open' else 'settled' end as batch_state"
        batches = super().read().where("requests > 0")
        return batches.selectExpr(
            "batch_id", "requests", "answered", "wait_seconds", state_expr
        )
