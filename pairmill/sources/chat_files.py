"""Read and write chat records as JSONL: one object per line, with a ``messages`` list of roles and contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairmill.errors import DatasetError
from pairmill.functions.chat import MESSAGES_TYPE
from pairmill.sources.files import verbatim
from pairmill.sources.fixed_paths import FixedPathPublisher

_PUBLICATION_KIND = "chat_records"


def write_chat_files(
    records: DataFrame,
    path: str,
    *,
    folders: Sequence[str] = (),
    order: str | None = None,
    always: Sequence[str] = (),
) -> None:
    """Write ``records`` to fixed locations under ``path``, overwriting the previous output.

    ``folders`` lists the partition columns, which produce subfolders such as ``split=train``. Partitions in ``always``
    are created even when empty. Without ``folders``, all output goes to the ``records`` subfolder. Each file is sorted
    by ``order``, and file names follow the partitions of ``records``. Other columns are written as JSON fields.
    """
    if order:
        records = records.sortWithinPartitions(*folders, order).drop(order)
    publisher = FixedPathPublisher(records.sparkSession, path, _PUBLICATION_KIND)
    if folders:
        publisher.publish(
            records.write.format("json").partitionBy(*folders), always=always
        )
    else:
        writer = (
            records.withColumn("all", lit("records"))
            .write.format("json")
            .partitionBy("all")
        )
        publisher.publish(writer, lambda partition: "records", always=["all=records"])


def read_chat_files(
    spark: SparkSession, path: str, extra_schema: str = "split string"
) -> DataFrame:
    """Read the records last written to ``path``, with ``messages`` and the columns declared in ``extra_schema``."""
    paths = FixedPathPublisher(spark, path, _PUBLICATION_KIND).paths()
    if not paths:
        raise DatasetError(f"No chat records have been written to {path}.")
    reader = spark.read.schema(f"messages {MESSAGES_TYPE}, {extra_schema}").option(
        "basePath", path
    )
    return reader.json(list(map(verbatim, paths)), mode="FAILFAST")
