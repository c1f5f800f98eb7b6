"""Fake teachers and fault injection for testing a run and its error handling without a model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from pairmill.operators.skew import LookupTable
from pairmill.session import get_task_count
from pairmill.teachers.batched import Answerer, Prompt
from pairmill.teachers.work import BatchWork


class RehearsedCrash(RuntimeError):
    """Raised deliberately to abort a run, simulating an application crash."""


def crash_after_waves(answerer: Answerer, max_waves: int) -> Answerer:
    """Wrap an answerer so that it crashes the run after processing ``max_waves`` waves."""
    wave_counter = count()

    def answer(requests: DataFrame, prompts: LookupTable) -> BatchWork | DataFrame:
        if next(wave_counter) >= max_waves:
            raise RehearsedCrash(f"stopped after {max_waves} waves")
        return answerer(requests, prompts)

    return answer


def fail_after_batch(answerer: Answerer, max_batch_no: int) -> Answerer:
    """Wrap an answerer so that its tasks raise on any batch after ``max_batch_no``, failing the stage.

    For precomputed answers, the task count is capped so that each task emits some answers before it fails.
    """

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (batch_no := batch["batch_no"][0].as_py()) > max_batch_no:
                raise RehearsedCrash(f"stopped before batch {batch_no}")
            yield batch

    def answer(requests: DataFrame, prompts: LookupTable) -> BatchWork:
        work = answerer(requests, prompts)
        if isinstance(work, DataFrame):
            work = BatchWork.given(
                work, min(max_batch_no, get_task_count(requests.sparkSession))
            )
        answer_batches = work.answer
        return replace(
            work, answer=lambda batches: answer_batches(inject_failure(batches))
        )

    return answer


@dataclass(frozen=True)
class MirrorTeacher:
    """Returns each instruction's batch position and reversed words, making split or reordered batches detectable.

    For example, ``Why so?`` as the second of eight instructions yields ``2/8: so? Why``. Returns None for an
    instruction shorter than ``min_words``, and raises ``ValueError`` for one longer than ``max_words``.
    """

    min_words: int = 0
    max_words: int | None = None

    def answer(self, instructions: list[str], prompt: Prompt) -> list[str | None]:
        return [
            self._mirror(f"{index}/{len(instructions)}: ", text.split())
            for index, text in enumerate(instructions, 1)
        ]

    def _mirror(self, prefix: str, words: list[str]) -> str | None:
        if self.max_words is not None and len(words) > self.max_words:
            raise ValueError(
                f"an instruction of {len(words)} words is over the limit of {self.max_words}"
            )
        return (
            prefix + " ".join(reversed(words)) if len(words) >= self.min_words else None
        )

    def close(self) -> None:
        """No-op: there are no resources to release."""
