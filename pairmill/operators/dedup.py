"""Assign each pair a curation status: rejected by a quality rule, exact duplicate, near duplicate, or kept."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from pairmill.functions.text import fingerprint
from pairmill.operators.embedding import Embedder
from pairmill.operators.exact import mark_exact_duplicates
from pairmill.operators.quality import (
    DEFAULT_RULES,
    KEPT,
    REJECTIONS,
    QualityRules,
    with_verdict,
)
from pairmill.reporting import log
from pairmill.session import checkpoint, checkpoint_with_count
from pairmill.settings import DEFAULTS, validate_dedup_strategy
from pairmill.similarity.grid import DEFAULT_SEARCH_CONFIG, SearchConfig
from pairmill.similarity.points import to_points, build_scope_key
from pairmill.similarity.selection import near_duplicates

EXACT_DUPLICATE = "exact_duplicate"
NEAR_DUPLICATE = "near_duplicate"
CURATION_STATUSES = (*REJECTIONS, EXACT_DUPLICATE, NEAR_DUPLICATE, KEPT)
DEDUP_SETTINGS = ("dedup_strategy", "semantic_threshold")


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication settings. The strategy is ``none``, ``exact``, or ``semantic`` (exact, then cosine similarity).

    Strategy and threshold are constants, or columns that are constant within a scope. Without an
    embedder, ``semantic`` falls back to ``exact``.
    """

    strategy: str | Column = DEFAULTS.dedup_strategy
    threshold: float | Column = DEFAULTS.semantic_threshold
    embedder: Embedder | None = None
    search: SearchConfig = DEFAULT_SEARCH_CONFIG

    def __post_init__(self) -> None:
        if isinstance(self.strategy, str):
            validate_dedup_strategy(self.strategy)
            if self.strategy == "semantic" and self.embedder is None:
                log.warning(
                    "Semantic deduplication has no embeddings and falls back to exact."
                )

    @classmethod
    def from_columns(
        cls, embedder: Embedder | None, search: SearchConfig = DEFAULT_SEARCH_CONFIG
    ) -> DedupConfig:
        """Create a config that reads its strategy and threshold from the ``DEDUP_SETTINGS`` columns."""
        return cls(*map(col, DEDUP_SETTINGS), embedder, search)

    @property
    def uses_vectors(self) -> bool:
        return self.embedder is not None and (
            isinstance(self.strategy, Column) or self.strategy == "semantic"
        )


EXACT_DEDUP = DedupConfig()


def with_verdict_and_fingerprint(
    pairs: DataFrame,
    rules: QualityRules | None = DEFAULT_RULES,
    config: DedupConfig = EXACT_DEDUP,
) -> DataFrame:
    """Apply the row-level curation steps: add ``verdict``, and a ``fingerprint`` where deduplication needs one.

    Set ``rules`` to None to skip the quality filter.
    """
    screened_df = (
        with_verdict(pairs, rules) if rules else pairs.withColumn("verdict", lit(KEPT))
    )
    needs_fingerprint = (col("verdict") == KEPT) & lit(config.strategy).isin(
        "exact", "semantic"
    )
    return screened_df.withColumn(
        "fingerprint", when(needs_fingerprint, fingerprint("output"))
    )


def assign_curation_status(
    screened_df: DataFrame,
    order_col: str,
    scope_cols: Sequence[str] = (),
    config: DedupConfig = EXACT_DEDUP,
    *,
    small_scopes: bool = False,
) -> DataFrame:
    """Add the status column ``fate`` and ``duplicate_of``, deduplicating within each ``scope_cols`` group.

    ``order_col`` identifies a pair within its scope; the duplicate with the lowest value is kept. Rejected pairs are
    excluded from deduplication. Checkpoint ``screened_df`` first: it is read several times unless scopes are small.
    """
    is_duplicate = col("duplicate_of").isNotNull()
    marked_df = mark_exact_duplicates(
        screened_df, order_col, scope_cols, small_scopes=small_scopes
    ).drop("fingerprint")
    marked_df = marked_df.withColumn(
        "fate", when(is_duplicate, EXACT_DUPLICATE).otherwise(col("verdict"))
    )
    if not config.uses_vectors:
        return marked_df

    marked_df = checkpoint(marked_df)
    is_candidate = coalesce(
        (col("fate") == KEPT) & (lit(config.strategy) == "semantic"), lit(False)
    )
    candidates_df = marked_df.where(is_candidate)
    points = to_points(
        config.embedder.attach(candidates_df),
        order_col,
        config.embedder.dimensions,
        config.threshold,
        scope_cols,
    )
    near_duplicates_df = near_duplicates(points, config.search).toDF(
        "_scope", order_col, "_near"
    )
    return (
        candidates_df.withColumn("_scope", build_scope_key(scope_cols))
        .join(near_duplicates_df, ["_scope", order_col], "left")
        .withColumn(
            "fate",
            when(col("_near").isNotNull(), NEAR_DUPLICATE).otherwise(col("fate")),
        )
        .withColumn("duplicate_of", coalesce("duplicate_of", "_near"))
        .select(*marked_df.columns)
        .union(marked_df.where(~is_candidate))
    )


def mark_near_duplicates(
    df: DataFrame,
    order_col: str,
    embedder: Embedder,
    threshold: float = DEFAULTS.semantic_threshold,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Add ``kept`` and ``duplicate_of`` to a DataFrame with no exact duplicates. The input is read twice."""
    points = to_points(embedder.attach(df), order_col, embedder.dimensions, threshold)
    near_duplicates_df, n_duplicates = checkpoint_with_count(
        near_duplicates(points, search)
    )
    log.info(
        "Semantic deduplication removed %d near duplicates at a threshold of %s.",
        n_duplicates,
        threshold,
    )
    marked_df = df.join(
        near_duplicates_df.select(col("id").alias(order_col), "duplicate_of"),
        order_col,
        "left",
    )
    return marked_df.select(
        *df.columns, col("duplicate_of").isNull().alias("kept"), "duplicate_of"
    )
