"""Import external datasets into the store, filtering for quality and deduplicating outputs across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from pairmill.operators.numbering import with_row_number_by_range
from pairmill.operators.quality import DEFAULT_RULES, QualityRules
from pairmill.plans.curation import merge_new_outputs
from pairmill.plans.preparation import dataset_to_texts
from pairmill.reporting import log
from pairmill.session import materialize_to_parquet
from pairmill.settings import DEFAULTS
from pairmill.sources.folders import read_data_folder
from pairmill.sources.store import PairStore


def import_texts(
    texts: DataFrame,
    store: PairStore,
    run_id: str,
    output_file: str = DEFAULTS.output_file,
    rules: QualityRules = DEFAULT_RULES,
) -> int:
    """Merge rows with an integer ``row_id`` and the three role texts into ``output_file``. Return the number added.

    A row is added if it has an instruction and an output, passes the quality filter, and has the lowest ID for an
    output not already in the file, so imports are idempotent. System messages go in the ``system`` column, which is
    null for previously stored pairs. Imported rows have no seed, so resumed runs ignore them.
    """
    pairs = texts.where(
        "user_text is not null and assistant_text is not null"
    ).selectExpr(
        *(
            "row_id as pair_id",
            "user_text as instruction",
            "assistant_text as output",
            "system_text as system",
        ),
        *("'' as source_seed", "'' as teacher_model"),
    )
    added_count = merge_new_outputs(
        pairs.withColumn("output_file", lit(output_file)),
        store,
        run_id,
        rules,
        ["system"],
    )
    log.info("Imported %d new pairs into %s.", added_count, output_file)
    return added_count


def import_folder(
    source_dir: str,
    store: PairStore,
    output_file: str = DEFAULTS.output_file,
    rules: QualityRules = DEFAULT_RULES,
) -> int:
    """Import a data folder of any schema with :func:`import_texts`, in file and row order. Its path is the run ID.

    Raises :class:`DatasetError` if the folder has no Parquet files or no role columns.
    """
    texts = dataset_to_texts(
        read_data_folder(store.folder.spark, source_dir), source_dir
    ).selectExpr(
        "*",
        "regexp_replace(row_id, ':[^:]*$', '') as file",
        "try_cast(substring_index(row_id, ':', -1) as long) as place",
    )
    # Rows in a file can share a key, so break ties by content hash to keep the order deterministic across retries.
    texts = texts.withColumn(
        "content", xxhash64("system_text", "user_text", "assistant_text")
    ).drop("row_id")
    numbered_texts = with_row_number_by_range(
        texts, "row_id", by=[], order=["file", "place", "content"]
    )
    return import_texts(
        materialize_to_parquet(numbered_texts, "imported"),
        store,
        source_dir,
        output_file,
        rules,
    )
