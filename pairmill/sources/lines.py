"""Read text files of any size as numbered lines. Used for seed prompts and few-shot JSONL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, regexp_replace, xxhash64

from pairmill.operators.numbering import with_row_number
from pairmill.session import checkpoint, create_local_df, create_empty_df
from pairmill.sources.files import exists, full_uri, verbatim
from pairmill.sources.tables import LINES_SCHEMA


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return one row per line with ``line_id``, ``file_path`` as given, a 1-based ``line_no``, and ``line_text``.

    Missing paths are skipped. A folder is read as the concatenation of its files in name order.
    Lines end with LF, CR or CRLF. Large files are read and numbered per input split.
    """
    sources = [
        (path, full_uri(spark, path))
        for path in dict.fromkeys(paths)
        if path and exists(spark, path)
    ]
    if not sources:
        return create_empty_df(spark, LINES_SCHEMA)
    path_by_uri = {uri: verbatim(path) for path, uri in sources}
    raw_df = (
        spark.read.text(list(path_by_uri.values()))
        .selectExpr(
            "value as line_text",
            "_metadata.file_path as part",
            "_metadata.file_block_start as split_start",
            "monotonically_increasing_id() as arrival",
        )
        .withColumn(
            "uri", explode(array("part", regexp_replace("part", "/[^/]*$", "")))
        )
        .withColumn("uri", regexp_replace("uri", ":///", ":/"))
        .join(create_local_df(spark, sources, "file_path string, uri string"), "uri")
        .drop("uri")
    )
    # Checkpoint the scan, because monotonically_increasing_id() is not stable across recomputation.
    split_cols = [col("part"), col("split_start")]
    lines_df = with_row_number(
        checkpoint(raw_df),
        "line_no",
        by=["file_path"],
        blocks=split_cols,
        order=["arrival"],
    )
    return lines_df.select(
        xxhash64("file_path", "line_no").alias("line_id"),
        "file_path",
        "line_no",
        "line_text",
    )
