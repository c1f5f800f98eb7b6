"""Embedding sources for semantic deduplication: a table, a user-supplied model, or word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, transform, xxhash64

from pairmill.functions.text import canonical, words
from pairmill.functions.vectors import to_lists, normalize_rows

Encoder = Callable[[list[str]], ArrayLike]


class Embedder(Protocol):
    """Adds ``embedding``, an array of ``dimensions`` floats, to pairs. Embeddings may be null or invalid."""

    @property
    def dimensions(self) -> int: ...

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input columns required by ``attach``."""

    def attach(self, pairs: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class ColumnEmbedder:
    """Uses the existing ``embedding`` column."""

    dimensions: int
    inputs = ("embedding",)

    def attach(self, pairs: DataFrame) -> DataFrame:
        return pairs


@dataclass(frozen=True)
class TableEmbedder:
    """Joins precomputed embeddings from a table with at most one row per ``key``."""

    vectors: DataFrame
    dimensions: int
    key: str = "pair_id"

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.key,)

    def attach(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.vectors.select(self.key, "embedding"), self.key, "left")


@dataclass(frozen=True)
class ModelEmbedder:
    """Runs a user-supplied sentence encoder. ``load`` is called once per task and returns a batch encoding function.

    Outputs are trimmed and lowercased before encoding, so exact duplicates get the same vector.
    """

    load: Callable[[], Encoder]
    dimensions: int
    inputs = ("output",)

    def attach(self, pairs: DataFrame) -> DataFrame:
        load, dimensions = self.load, self.dimensions

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load()
            for texts in batches:
                vectors = np.asarray(encode(texts.to_pylist())).reshape(
                    len(texts), dimensions
                )
                yield to_lists(normalize_rows(vectors).astype(np.float32))

        # Mark as nondeterministic so a downstream filter on the embedding cannot make Spark run the model twice.
        embed_udf = arrow_udf(embed, "array<float>").asNondeterministic()
        return pairs.withColumn("embedding", embed_udf(canonical("output")))


@dataclass(frozen=True)
class WordHashEmbedder:
    """Applies signed feature hashing to an output's distinct words (Weinberger et al., 2009); needs no model.

    The cosine similarity of two such vectors estimates the word overlap between the texts, so it
    detects lightly edited duplicates, but not paraphrases that use different vocabulary.
    """

    dimensions: int = 384
    inputs = ("output",)

    def attach(self, pairs: DataFrame) -> DataFrame:
        dimensions = self.dimensions

        def embed(word_hashes: pa.Array) -> pa.Array:
            hashes = word_hashes.flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(word_hashes)), word_hashes.value_lengths().to_numpy()
            )
            buckets = row_indices * dimensions + (hashes >> 1) % dimensions
            sums = np.bincount(
                buckets, (hashes & 1) * 2 - 1, len(word_hashes) * dimensions
            ).reshape(-1, dimensions)
            # In very short texts the signs can cancel to a zero vector; fall back to unsigned features.
            sums.flat[buckets[~sums.any(axis=1)[row_indices]]] = 1
            return to_lists(normalize_rows(sums).astype(np.float32))

        hashes = array_distinct(
            transform(words(canonical("output")), lambda word: xxhash64(word))
        )
        return pairs.withColumn(
            "embedding", arrow_udf(embed, "array<float>").asNondeterministic()(hashes)
        )


WORD_HASH_EMBEDDER = WordHashEmbedder()
