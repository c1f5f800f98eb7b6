"""Progress and warnings, written to the ``pairmill`` logger."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pairmill.session import new_scratch_path

log = logging.getLogger("pairmill")

MAX_LOGGED_FINDINGS = 200


def value_count_exprs(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Build one aggregate expression per value, counting the rows where ``column`` equals that value."""
    return {value: expr(f"count_if({column} = '{value}')") for value in values}


def log_counts(title: str, counts: Mapping[str, int]) -> None:
    """Log the non-zero counts on one line."""
    log.info(
        "%s: %s",
        title,
        ", ".join(f"{name} {count}" for name, count in counts.items() if count)
        or "nothing",
    )


def warn_per_row(findings: DataFrame, template: str) -> None:
    """Log a warning per row, formatting ``template`` with the row's columns.

    All findings are written to a Parquet table in the shared folder. Only the first ``MAX_LOGGED_FINDINGS``
    are logged, followed by the total count and the table's path.
    """
    spark = findings.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "findings")
    findings.observe(observation, F.count("*").alias("count")).write.parquet(path)
    if count := observation.get["count"]:
        table = spark.read.schema(findings.schema).parquet(path)
        for row in table.orderBy(*table.columns).limit(MAX_LOGGED_FINDINGS).collect():
            log.warning(template.format(**row.asDict()))
        log.warning("All %d findings of this kind are in the table %s", count, path)
