"""Export a pair store as plain Parquet for external tools, with one folder of part files per output file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct

from pairmill.errors import SettingsError
from pairmill.operators.numbering import with_row_number_by_range
from pairmill.session import create_empty_df
from pairmill.sources.evolving import quoted
from pairmill.sources.files import full_uri, verbatim
from pairmill.sources.fixed_paths import FixedPathPublisher
from pairmill.sources.layouts import disambiguate_names
from pairmill.sources.store import PAIR_COLUMNS, PairStore, get_extra_columns

_PUBLICATION_KIND = "exported_pairs"
_SCHEMA = "output_file string, row_no long, instruction string, output string, source_seed string, teacher_model string"


def _entry_name(partition: str) -> str:
    """Convert a partition directory name to an entry name.

    Spark already escapes invalid path characters. This also escapes empty names and names readers treat as hidden.
    """
    name = partition.removeprefix("entry=@")
    return (
        f"%{ord(name[0]):X}{name[1:]}" if name.startswith((".", "_")) else name or "%"
    )


def export_store(store: PairStore, folder: str) -> None:
    """Export all stored pairs unchanged to ``<folder>/<output_file>``, replacing the previous export.

    ``row_no`` numbers the pairs of each output file in append order, starting at 1. Extra columns such as
    ``system`` are included. The store is not modified.
    """
    spark = store.folder.spark
    if full_uri(spark, folder) == full_uri(spark, store.folder.path):
        raise SettingsError(
            "An export into the store's own folder would be read as further pairs."
        )
    pairs_df = store.pairs()
    column_names = [*PAIR_COLUMNS, *get_extra_columns(pairs_df)]
    packed_df = pairs_df.select(
        "output_file", "position", struct(*map(quoted, column_names)).alias("pair")
    )
    numbered_df = with_row_number_by_range(
        packed_df, "row_no", by=["output_file"], order=["position"]
    )
    export_df = numbered_df.select(
        concat(lit("@"), "output_file"), "output_file", "row_no", "pair.*"
    )
    export_df = export_df.toDF(
        *disambiguate_names(["entry", "output_file", "row_no", *column_names])
    )
    writer = (
        export_df.sortWithinPartitions("entry", "row_no")
        .write.format("parquet")
        .partitionBy("entry")
    )
    FixedPathPublisher(spark, folder, _PUBLICATION_KIND).publish(writer, _entry_name)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pairs from the latest export in ``folder``."""
    paths = FixedPathPublisher(spark, folder, _PUBLICATION_KIND).paths()
    return (
        spark.read.schema(_SCHEMA).parquet(*map(verbatim, paths))
        if paths
        else create_empty_df(spark, _SCHEMA)
    )
