"""Defaults and validation for experiment settings, for a single experiment or a table of them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, lit

from pairmill.errors import SettingsError

DEDUP_STRATEGIES = ("none", "exact", "semantic")
RANDOM_SEED = 42


def validate_dedup_strategy(strategy: str) -> None:
    """Raise :class:`SettingsError` unless ``strategy`` is one of ``DEDUP_STRATEGIES`` (case-sensitive)."""
    if strategy not in DEDUP_STRATEGIES:
        raise SettingsError(
            f"dedup_strategy is {strategy!r}; use one of {', '.join(DEDUP_STRATEGIES)}."
        )


@dataclass(frozen=True)
class Experiment:
    """Configuration for one experiment. Field names match the columns of the ``experiments`` table.

    The quality filter's four ``*_tokens`` bounds are inclusive word counts. The student model's
    settings are documented in :func:`pairmill.models.training.train_adapters`.
    """

    experiment_id: int = 0
    experiment_name: str = "unnamed"

    backend: str = "local"
    teacher_model: str = ""
    system_prompt: str = ""
    examples_file: str = ""
    max_examples: int = 5
    max_tokens: int = 512
    temperature: float = 1.0
    base_url: str = ""
    api_key: str = field(default="", repr=False)
    extra_body: Mapping[str, Any] = field(default_factory=dict)

    seed_files: tuple[str, ...] = ("seeds/general_knowledge.txt",)
    samples_per_seed: int = 3
    augment: bool = True

    output_dir: str = "data"
    output_file: str = "generated.parquet"
    batch_size: int = 8
    resume: bool = True

    min_output_tokens: int = 40
    max_output_tokens: int = 600
    min_instruction_tokens: int = 2
    max_instruction_tokens: int = 200
    filter_refusals: bool = True
    dedup_strategy: str = "exact"
    semantic_threshold: float = 0.92

    student_model: str = "base-student"
    iters: int = 200
    student_batch_size: int = 4
    num_layers: int = 16
    learning_rate: float = 1e-5
    valid_split: float = 0.1
    steps_per_eval: int = 50

    def __post_init__(self) -> None:
        validate_dedup_strategy(self.dedup_strategy)
        if self.batch_size < 1:
            raise SettingsError(
                f"batch_size is {self.batch_size}; it must be at least 1."
            )

    def columns(self, *names: str) -> dict[str, Column]:
        """Return the named settings as literal columns, matching a row of the resolved ``experiments`` table."""
        return {
            name: _clamp_count_setting(name, _literal(getattr(self, name)))
            for name in names
        }


DEFAULTS = Experiment()
_COUNT_SETTINGS = ("samples_per_seed", "max_examples")


def _literal(value: Any) -> Column:
    return lit(list(value) if isinstance(value, tuple) else value)


def _clamp_count_setting(name: str, value: Column) -> Column:
    return greatest(value, lit(0)) if name in _COUNT_SETTINGS else value


def setting(name: str) -> Column:
    """Return a setting's column, replacing nulls with the default and clamping negative counts to zero."""
    return _clamp_count_setting(
        name, coalesce(name, _literal(getattr(DEFAULTS, name)))
    ).alias(name)


def resolve_settings(experiments: DataFrame, *names: str) -> DataFrame:
    """Select ``experiment_id`` and the named settings for each experiment, filling nulls with the defaults."""
    return experiments.select("experiment_id", *map(setting, names))
