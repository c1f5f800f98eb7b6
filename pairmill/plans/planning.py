"""Plan teacher requests: validate settings, skip completed seeds, expand and batch requests, and attach prompts."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    isnull,
    lit,
    substring,
    when,
    zeroifnull,
)

from pairmill.errors import ExamplesError
from pairmill.functions.chat import conversation
from pairmill.operators import examples, seeds
from pairmill.operators.dedup import DEDUP_SETTINGS
from pairmill.operators.quality import RULE_SETTINGS
from pairmill.operators.requests import (
    REQUEST_SETTINGS,
    build_batched_requests,
    num_batches,
)
from pairmill.operators.skew import LookupTable
from pairmill.reporting import warn_per_row
from pairmill.session import (
    checkpoint,
    create_local_df,
    checkpoint_with_metrics,
    repartition_if_small,
)
from pairmill.settings import DEDUP_STRATEGIES, Experiment, setting, resolve_settings

# Settings denormalized onto each seed and request to avoid downstream joins.
RUN_SETTINGS = (
    "teacher_model",
    "output_file",
    "resume",
    *REQUEST_SETTINGS,
    *RULE_SETTINGS,
    *DEDUP_SETTINGS,
)
PREVIEW_REQUESTS = 5
PREVIEW_CHARACTERS = 120


def get_pending_seeds(
    configured_seeds: DataFrame, stored_pairs: DataFrame
) -> DataFrame:
    """Return the seeds that still need generation, with a 1-based ``seq`` per experiment."""
    return seeds.with_seed_sequence(
        seeds.pending(configured_seeds, stored_pairs), by=["experiment_id"]
    )


@dataclass(frozen=True)
class Plan:
    """The generation plan for a single run of one or more experiments.

    Pending seeds are snapshotted when the plan is created. Recomputing them mid-run would pick up the
    run's own pairs and skip the remaining samples for their seeds.
    """

    pending: DataFrame
    preambles: DataFrame
    seed_count: int
    request_count: int
    last_batch: int
    largest_batch: int
    semantic_seeds: int
    batches_per_line: int | None = None

    @classmethod
    def of(
        cls, configured_seeds: DataFrame, stored_pairs: DataFrame, preambles: DataFrame
    ) -> Plan:
        pending_seeds, metrics = checkpoint_with_metrics(
            get_pending_seeds(configured_seeds, stored_pairs).drop(
                "file_path", "line_no"
            ),
            seed_count=count("*"),
            request_count=F.sum("samples_per_seed"),
            last_batch=F.max(num_batches("seq * samples_per_seed")),
            largest_batch=F.max("batch_size"),
            semantic_seeds=expr("count_if(dedup_strategy = 'semantic')"),
        )
        metrics = {name: value or 0 for name, value in metrics.items()}
        return cls(
            repartition_if_small(pending_seeds, metrics["seed_count"]),
            preambles,
            **metrics,
        )

    def line_by_line(self, settings: Experiment) -> Plan:
        """Return a copy of this single-experiment plan in which no batch spans multiple seed lines."""
        batches_per_line = math.ceil(
            max(settings.samples_per_seed, 0) / settings.batch_size
        )
        return replace(
            self,
            batches_per_line=batches_per_line,
            last_batch=self.seed_count * batches_per_line,
        )

    def prompts(self) -> DataFrame:
        """Return the pending seeds as prompts for another plan, preserving their order in ``line_no``."""
        return self.pending.withColumnRenamed("seq", "line_no")

    def requests(self) -> DataFrame:
        requests = build_batched_requests(self.pending)
        if self.batches_per_line:
            batch_no = (col("seq") - 1) * self.batches_per_line + num_batches(
                "sample_no"
            )
            requests = requests.withColumn("batch_no", batch_no)
        return requests.drop(
            "seq", "listing", "template_no", "resume", *REQUEST_SETTINGS
        )

    @cached_property
    def openings(self) -> LookupTable:
        """Lookup table of each experiment's ``preamble``, computed once per run."""
        return LookupTable(self.preambles.select("experiment_id", "preamble"))

    def conversations(self) -> DataFrame:
        """Return each request with its batch number and the full teacher prompt as ``messages``."""
        return self.openings.join(
            self.requests(), ["experiment_id"], "left", spread_by=["request_no"]
        ).select(
            *(
                "experiment_id",
                "request_no",
                "batch_no",
                "sample_no",
                "teacher_model",
                "source_seed",
                "instruction",
            ),
            conversation("preamble", "instruction").alias("messages"),
        )

    def preview(self) -> DataFrame:
        """Return each experiment's first requests, total request count and truncated first example."""
        totals = self.pending.groupBy("experiment_id").agg(
            F.sum("samples_per_seed").alias("total_requests")
        )
        first_requests = build_batched_requests(
            self.pending.where(col("seq") <= PREVIEW_REQUESTS)
        )
        example = get("examples", 0)
        return (
            first_requests.where(col("request_no") <= PREVIEW_REQUESTS)
            .join(totals, "experiment_id")
            .join(self.preambles, "experiment_id")
            .select(
                *(
                    "experiment_id",
                    "request_no",
                    "source_seed",
                    "instruction",
                    "total_requests",
                ),
                zeroifnull(array_size("examples")).alias("examples"),
                example["instruction"].alias("example_instruction"),
                concat(
                    substring(example["output"], 1, PREVIEW_CHARACTERS), lit("...")
                ).alias("example_preview"),
            )
        )


def plan_experiment(
    settings: Experiment,
    prompts: DataFrame,
    stored_pairs: DataFrame,
    few_shot_examples: DataFrame | None = None,
) -> Plan:
    """Plan one experiment from ``prompts`` (the output of ``parse_seeds``) and its loaded ``few_shot_examples``."""
    if settings.examples_file and few_shot_examples is None:
        raise ExamplesError(
            f"The settings name {settings.examples_file}, but no examples were given."
        )
    # A literal ID would be constant-folded into join conditions, resulting in nested loop joins.
    id_df = prompts.sparkSession.range(
        settings.experiment_id, settings.experiment_id + 1, numPartitions=1
    )
    setting_cols = settings.columns("system_prompt", "examples_file", "max_examples")
    experiment = id_df.toDF("experiment_id").withColumns(setting_cols)
    sampled_examples = (
        None
        if few_shot_examples is None
        else examples.sample_examples(
            few_shot_examples, experiment, settings.max_examples
        )
    )
    configured_seeds = prompts.withColumns(
        settings.columns("experiment_id", *RUN_SETTINGS)
    )
    return Plan.of(
        configured_seeds, stored_pairs, examples.preambles(experiment, sampled_examples)
    )


def get_configured_seeds(seed_lines: DataFrame, settings: Experiment) -> DataFrame:
    """Return the seeds from ``settings.seed_files`` in the listed order. Warn about missing or empty files."""
    experiment_rows = [(settings.experiment_id, list(settings.seed_files))]
    experiment = create_local_df(
        seed_lines.sparkSession,
        experiment_rows,
        "experiment_id long, seed_files array<string>",
    )
    seeds.warn_about_missing_files(seed_lines, experiment)
    return seeds.join_experiment_seeds(seeds.parse_seeds(seed_lines), experiment)


def _has_valid_config() -> Column:
    return col("dedup_strategy").isin(*DEDUP_STRATEGIES) & (col("batch_size") >= 1)


@dataclass(frozen=True)
class ExperimentSet:
    """An experiments table and the lines of the seed and example files it references. Null settings use defaults."""

    experiments: DataFrame
    seed_lines: DataFrame
    example_lines: DataFrame

    def overriding(self, **overrides: object) -> ExperimentSet:
        """Return a copy with the given settings overridden for every experiment."""
        override_cols = {name: lit(value) for name, value in overrides.items()}
        return replace(self, experiments=self.experiments.withColumns(override_cols))

    def taught_by(self, teachers: Iterable[str]) -> ExperimentSet:
        """Filter to experiments whose ``teacher_model`` is in ``teachers``. Warn about the rest, including nulls."""
        has_teacher = coalesce(col("teacher_model").isin(list(teachers)), lit(False))
        skipped = self.experiments.where(~has_teacher).select(
            "experiment_id", "teacher_model"
        )
        warn_per_row(
            skipped,
            "Experiment {experiment_id} does not run: there is no usable teacher {teacher_model!r}.",
        )
        return replace(self, experiments=self.experiments.where(has_teacher))

    def highest(self, setting_name: str) -> int:
        """Return the maximum value of a count setting across all experiments."""
        return (
            self.experiments.select(setting(setting_name))
            .agg(F.max(setting_name))
            .first()[0]
            or 0
        )

    @cached_property
    def _parsed_examples(self) -> DataFrame:
        return checkpoint(examples.parse_lines(self.example_lines))

    @cached_property
    def _usable_example_files(self) -> DataFrame:
        return (
            examples.validate_example_files(self._parsed_examples, self.experiments)
            .where("status = 'ok'")
            .select("file_path")
        )

    def _with_usable_examples(self, experiments: DataFrame) -> DataFrame:
        allowed_files = self._usable_example_files.union(
            experiments.sparkSession.sql("select ''")
        ).toDF("examples_file")
        return experiments.join(allowed_files, "examples_file", "left_semi").drop(
            "examples_file"
        )

    def chosen_examples(self) -> DataFrame:
        """Sample few-shot examples for each experiment with a valid examples file."""
        example_settings = resolve_settings(
            self.experiments, "examples_file", "max_examples"
        )
        example_settings = example_settings.join(
            self._usable_example_files.toDF("examples_file"),
            "examples_file",
            "left_semi",
        )
        return examples.sample_examples(
            examples.filter_valid_examples(self._parsed_examples),
            example_settings,
            self.highest("max_examples"),
        )

    def preambles(self) -> DataFrame:
        return examples.preambles(
            resolve_settings(self.experiments, "system_prompt"), self.chosen_examples()
        )

    def listed_seeds(self, *setting_names: str) -> DataFrame:
        """Return the seeds of all experiments, including invalid ones, with the given settings."""
        return seeds.join_experiment_seeds(
            seeds.parse_seeds(self.seed_lines),
            resolve_settings(self.experiments, "seed_files", *setting_names),
        )

    def runnable_seeds(self) -> DataFrame:
        """Return the seeds and run settings of experiments with a valid configuration and examples."""
        valid_configs = resolve_settings(
            self.experiments, "seed_files", "examples_file", *RUN_SETTINGS
        ).where(_has_valid_config())
        return seeds.join_experiment_seeds(
            seeds.parse_seeds(self.seed_lines),
            self._with_usable_examples(valid_configs),
        )

    def plan(self, stored_pairs: DataFrame) -> Plan:
        """Build a single plan for all runnable experiments, each resuming from ``stored_pairs``."""
        return Plan.of(self.runnable_seeds(), stored_pairs, self.preambles())

    def run_sizes(self, stored_pairs: DataFrame) -> DataFrame:
        """Compute each experiment's ``status`` and the size of its next run using only counts.

        Statuses in order of precedence: ``bad_config``, ``bad_examples``, ``no_seeds``, ``all_done``, ``ready``.
        """
        completed_seeds = seeds.done_seeds(stored_pairs)
        line_counts = seeds.count_experiment_seeds(
            seeds.parse_seeds(self.seed_lines),
            resolve_settings(self.experiments, "seed_files", "output_file", "resume"),
        )
        seed_counts = (
            line_counts.join(
                completed_seeds.withColumn("done", lit(True)),
                ["output_file", "seed"],
                "left",
            )
            .groupBy("experiment_id")
            .agg(
                F.sum("lines").alias("seeds"),
                expr("sum(if(resume and done, 0, lines)) as pending"),
            )
        )
        with_valid_examples = self._with_usable_examples(
            resolve_settings(self.experiments, "examples_file")
        )
        status = (
            when(~_has_valid_config(), "bad_config")
            .when(isnull("examples_ok"), "bad_examples")
            .when(col("seeds") == 0, "no_seeds")
            .when(col("pending") == 0, "all_done")
            .otherwise("ready")
        )
        return (
            resolve_settings(
                self.experiments,
                "output_file",
                "resume",
                "samples_per_seed",
                "batch_size",
                "dedup_strategy",
            )
            .join(completed_seeds.groupBy("output_file").count(), "output_file", "left")
            .join(
                with_valid_examples.withColumn("examples_ok", lit(True)),
                "experiment_id",
                "left",
            )
            .join(seed_counts, "experiment_id", "left")
            .fillna(0, ["seeds", "pending", "count"])
            .withColumns(
                {"status": status, "requests": expr("pending * samples_per_seed")}
            )
            .withColumns(
                {
                    "done_seeds": expr("if(resume, count, 0)"),
                    "batches": num_batches("requests"),
                }
            )
            .select(
                "experiment_id",
                "status",
                "seeds",
                "done_seeds",
                "pending",
                "requests",
                "batches",
            )
        )

    def warn_about_missing_seed_files(self) -> None:
        seeds.warn_about_missing_files(
            self.seed_lines, resolve_settings(self.experiments, "seed_files")
        )

    def warn_about_idle_experiments(self, stored_pairs: DataFrame) -> None:
        idle_experiments = (
            self.run_sizes(stored_pairs)
            .where("status != 'ready'")
            .select("experiment_id", "status")
        )
        warn_per_row(
            idle_experiments, "Experiment {experiment_id} does not run: {status}."
        )
