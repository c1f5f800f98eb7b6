"""Exact Jaccard self-join on word shingles using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, WWW 2008).

Each document's shingles are sorted by corpus frequency, rarest first. Two sufficiently similar sets must then
share a shingle within short prefixes, so only the prefixes are joined. The join applies the length and positional
filters, plus a bitmap filter (Sandes, Teodoro and Melo, 2020) that distinguishes pages built from the same
template. The suffix filter and the exact overlap are then evaluated once per pair, tile by tile.

Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than a shingle yields one
shingle; a null or blank text yields none and matches nothing. Shingles are compared by 64-bit hashes.
Rows with a null ``doc_id`` are excluded, and rows sharing a ``doc_id`` are deduplicated to the greatest text.
Long texts are not truncated. Functions that return documents preserve other columns. Empty input yields no groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from pairmill.errors import SettingsError
from pairmill.llm.arrays import Ragged, rebatch_by_group
from pairmill.llm.census import (
    BLOCK_BYTES,
    DocumentBlock,
    CountLookup,
    with_corpus_counts,
)
from pairmill.llm.components import LINKS_PER_TASK, connected_components
from pairmill.llm.documents import deduplicate_by_id
from pairmill.llm.lanes import ROWS_PER_SALT, KeySalter
from pairmill.llm.overlaps import SortedSets
from pairmill.llm.staging import staged
from pairmill.llm.words import tokenize, ngram_hashes

_SETS_PER_STEP = 512
# Approximate cap on tokens per tile, so tiles with large sets hold fewer postings.
_TOKENS_PER_TILE = 1 << 20
_BITMAP = ("bits_0", "bits_1", "bits_2", "bits_3")
# A token is a shingle hash with its frequency bucket in the high bits, so that tokens sort rarest first.
_HASH_BITS = 56


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    The other settings control task size and never affect the result.
    """

    words: int = 5
    percent: int = 75
    postings_per_tile: int = 256
    block_bytes: int = BLOCK_BYTES
    links_per_task: int = LINKS_PER_TASK
    rows_per_lane: int = ROWS_PER_SALT

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "A shingle needs at least one word, and the similarity must be 1 to 100 percent."
            )

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Return whether sets of these sizes with ``overlap`` shared shingles meet the similarity threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's shingle set as ``doc_id, size, digest, tokens``, with tokens sorted rarest first.

    Shingles unique to one document sort first and cannot overlap, so they are omitted from ``tokens``. If they
    fill the whole prefix, the document cannot match and gets a null ``digest`` and empty ``tokens``.
    """

    def extract_shingles(block: DocumentBlock) -> Ragged:
        return ngram_hashes(tokenize(block.texts).hashes, similarity.words).tally()[0]

    def sort_by_frequency(block: DocumentBlock, lookup_counts: CountLookup) -> pa.Table:
        sets = extract_shingles(block)
        frequency = lookup_counts(sets.values)
        is_shared = frequency > 1
        can_match = (
            100 * sets.sums(is_shared) >= similarity.percent * sets.lengths
        ) & (sets.lengths > 0)
        is_shared &= sets.spread(can_match)
        shared_shingles = sets.where(is_shared)
        frequency_bucket = (
            np.ceil(4 * np.log2(frequency[is_shared])).astype(np.uint64).clip(max=127)
        )
        tokens = frequency_bucket << _HASH_BITS | shared_shingles.values >> (
            64 - _HASH_BITS
        )
        tokens = Ragged(tokens.view(np.int64), shared_shingles.offsets).sorted()
        digests = [
            hashlib.sha256(row).digest()[:16] if is_matchable else None
            for row, is_matchable in zip(sets, can_match)
        ]
        columns = [
            block.ids,
            sets.lengths,
            pa.array(digests, pa.binary()),
            tokens.to_list(),
        ]
        return pa.table(columns, ["doc_id", "size", "digest", "tokens"])

    schema = "doc_id long, size long, digest binary, tokens array<long>"
    sets = with_corpus_counts(
        docs,
        lambda block: extract_shingles(block).values,
        sort_by_frequency,
        schema,
        similarity.block_bytes,
    )
    return staged(sets, "shingle-sets")


class PrefixJoin:
    """Prefix-filtered self-join over distinct shingle sets, each represented by its lowest ``doc_id``."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        self.sets = _shingle_sets(docs, similarity)
        self.may_link = self.sets.where(col("digest").isNotNull())
        classes = self.may_link.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("count")
        )
        self.classes = staged(classes, "set-classes")
        representatives = self.may_link.join(
            self.classes.select(col("class_id").alias("doc_id")), "doc_id", "left_semi"
        )
        self.representatives = staged(
            representatives.selectExpr("doc_id AS id", "size", "tokens"),
            "representatives",
        )

    def _joined(
        self, df: DataFrame, key_stats: DataFrame, key: str, salt_by: str
    ) -> DataFrame:
        """Join ``df`` to ``key_stats`` on ``key``, using the ``count`` column of ``key_stats`` to salt hot keys."""
        salter = KeySalter(
            key_stats.select(key, "count"), self.similarity.rows_per_lane
        )
        return salter.join(df, key_stats.drop("count"), spread_by=[salt_by])

    def members(self, groups: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, n_shingles, class_id``, mapping each document to its representative (possibly itself).

        If ``groups (node, component)`` is given, representatives listed in it are replaced by their component.
        """
        classes = self.classes
        if groups is not None:
            classes = classes.join(
                groups.toDF("class_id", "component"), "class_id", "left"
            )
            classes = classes.select(
                "digest", "count", coalesce("component", "class_id").alias("class_id")
            )
        matchable = self._joined(self.may_link, classes, "digest", "doc_id").select(
            "doc_id", "size", "class_id"
        )
        singletons = self.sets.where(col("digest").isNull()).select(
            "doc_id", "size", col("doc_id").alias("class_id")
        )
        return matchable.union(singletons).withColumnRenamed("size", "n_shingles")

    def _postings(self, sets: DataFrame, *columns: str) -> DataFrame:
        """Return one row per prefix token. ``rest`` counts the set's remaining tokens, including this one."""
        exploded = sets.select("id", "size", "shared", *columns, posexplode("prefix"))
        return exploded.selectExpr(
            "col AS token", "id", "size", "shared", "shared - pos AS rest", *columns
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: all but its last ``n - 1`` tokens, where ``n`` is the minimum overlap to match.

        The result includes the set's bitmap columns. Each token toggles the bit indexed by its low bits.
        """
        min_overlap_sql = f"int(({self.similarity.percent} * size + 99) div 100)"
        prefix_sql = f"slice(tokens, 1, size(tokens) - {min_overlap_sql} + 1) AS prefix"
        toggle_sql = (
            "if(t div 64 % {words} = {word}, bits ^ shiftleft(1L, int(t % 64)), bits)"
        )
        bitmap_exprs = (
            f"aggregate(tokens, 0L, (bits, t) -> {toggle_sql.format(words=len(_BITMAP), word=word)}) AS {name}"
            for word, name in enumerate(_BITMAP)
        )
        return self.representatives.selectExpr(
            "id", "size", "size(tokens) AS shared", prefix_sql, *bitmap_exprs
        )

    def _promising(self) -> Column:
        """Build the length and positional filters for postings ``x`` and ``y``.

        A matching pair always passes on its first shared token.
        """
        sizes = col("x.size"), col("y.size")
        length_filter = self.similarity.reached(least(*sizes), *sizes)
        return length_filter & self.similarity.reached(
            least("x.rest", "y.rest"), *sizes
        )

    def _alike(self) -> Column:
        """Build the bitmap filter. Each differing bit implies a token that is in only one of the two sets."""
        hamming_sql = " + ".join(f"bit_count(x.{word} ^ y.{word})" for word in _BITMAP)
        max_overlap = expr(f"(x.shared + y.shared - ({hamming_sql})) div 2")
        return self.similarity.reached(max_overlap, col("x.size"), col("y.size"))

    def _tiles(self, num_postings: Column, total_tokens: Column) -> Column:
        """Return the number of tiles for a token, given its posting count and the total tokens in those sets."""
        return ceil(
            greatest(
                num_postings / self.similarity.postings_per_tile,
                total_tokens / _TOKENS_PER_TILE,
            )
        )

    @staticmethod
    def _pairs(matches: DataFrame, num_tiles_col: str) -> DataFrame:
        """Deduplicate pairs, keeping each pair's first matching token and its ``tile`` for that token."""
        pair_ids = least("x.id", "y.id").alias("a"), greatest("x.id", "y.id").alias("b")
        tile_indices = [
            pmod(xxhash64(id_col), num_tiles_col) for id_col in ("x.id", "y.id")
        ]
        tile = xxhash64("token", least(*tile_indices), greatest(*tile_indices))
        return matches.groupBy(*pair_ids).agg(
            F.min("token").alias("token"), min_by(tile, "token").alias("tile")
        )

    def candidates_with_leaders(self) -> DataFrame:
        """Pair each posting only with its token's leader: the set where the token's relative position is earliest."""
        postings = self._postings(self._prefixes())
        leader = F.max(struct(expr("rest / size AS share"), "id", "size", "rest"))
        num_tiles = self._tiles(count("*"), F.sum("shared"))
        leaders = postings.groupBy("token").agg(
            leader.alias("y"), count("*").alias("count"), num_tiles.alias("tiles")
        )
        leaders = staged(
            leaders.where("count > 1").withColumn("y", col("y").dropFields("share")),
            "leaders",
        )
        probes = postings.select("token", struct("id", "size", "rest").alias("x"))
        matches = self._joined(probes, leaders, "token", "x.id")
        return self._pairs(
            matches.where((col("x.id") != col("y.id")) & self._promising()), "tiles"
        )

    def candidates_between(self, groups: DataFrame | None = None) -> DataFrame:
        """Return all candidate pairs, except those within the same component of ``groups (node, component)``.

        Postings in a token's largest group are never joined to each other, so a cluster of near duplicates already
        known to be connected takes linear work. Each token's postings are partitioned into tiles, and postings
        outside the largest group are replicated to every tile.
        """
        sets = self._prefixes().withColumn("group", col("id"))
        if groups is not None:
            sets = sets.join(groups.toDF("id", "known"), "id", "left").withColumn(
                "group", coalesce("known", "id")
            )
        postings = self._postings(sets, "group", *_BITMAP)
        token_stats = (
            postings.groupBy("token", "group")
            .agg(count("*").alias("own"), F.sum("shared").alias("tokens"))
            .groupBy("token")
            .agg(
                max_by("group", "own").alias("largest"),
                F.sum("own").alias("count"),
                self._tiles(F.sum("own"), F.sum("tokens")).alias("tiles"),
                count("*").alias("groups"),
            )
        )
        token_stats = staged(
            token_stats.where("groups > 1").drop("groups"), "contested-tokens"
        )
        postings = staged(
            self._joined(postings, token_stats, "token", "id"), "contested-postings"
        )
        tiled = postings.withColumn("tile", pmod(xxhash64("id"), "tiles"))
        replicated = postings.where("group != largest").withColumn(
            "tile", explode(expr("sequence(0, tiles - 1)"))
        )
        is_canonical_pair = expr(
            "x.group != y.group AND (y.group = y.largest OR x.id < y.id)"
        )
        matches = replicated.alias("x").join(tiled.alias("y"), ["token", "tile"])
        return self._pairs(
            matches.where(is_canonical_pair & self._promising() & self._alike()),
            "y.tiles",
        )

    def sets_by_tile(self, candidates: DataFrame) -> DataFrame:
        """Return ``tile, token, id, partners, size, tokens``, with each set once per tile rather than per pair."""
        endpoints_sql = "inline(array(struct(a AS id, b AS partner), struct(b AS id, bigint(NULL) AS partner)))"
        members = candidates.selectExpr("tile", "token", endpoints_sql).groupBy(
            "tile", "token", "id"
        )
        members = staged(
            members.agg(collect_list("partner").alias("partners")), "candidates"
        )
        salter = KeySalter(
            members.groupBy("id").count(), self.similarity.postings_per_tile
        )
        return salter.join(members, self.representatives, spread_by=["tile"])

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``a, b, overlap, union`` for every candidate. Both counts are null if the pair does not match."""
        similarity = self.similarity

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches, "tile", _SETS_PER_STEP):
                sets = SortedSets(Ragged.from_list(batch["tokens"]))
                partners = Ragged.from_list(batch["partners"])
                ids, sizes, tokens = (
                    batch[name].to_numpy() for name in ("id", "size", "token")
                )
                id_order = np.argsort(ids)
                x = partners.spread(np.arange(len(batch)))
                y = id_order[ids[id_order].searchsorted(partners.values)]
                can_match = similarity.reached(
                    sets.overlap_bounds(x, y, tokens[x]), sizes[x], sizes[y]
                )
                overlaps = np.zeros(len(x), np.int64)
                overlaps[can_match] = sets.overlaps(x[can_match], y[can_match])
                match_overlaps = pa.array(
                    overlaps, mask=~similarity.reached(overlaps, sizes[x], sizes[y])
                )
                yield pa.record_batch(
                    {
                        "a": ids[x],
                        "b": ids[y],
                        "overlap": match_overlaps,
                        "sizes": sizes[x] + sizes[y],
                    }
                )

        tiles = (
            self.sets_by_tile(candidates)
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        scored_pairs = tiles.mapInArrow(
            verify, "a long, b long, overlap long, sizes long"
        )
        return staged(
            scored_pairs.selectExpr("a", "b", "overlap", "sizes - overlap AS `union`"),
            "verdicts",
        )


@dataclass(frozen=True)
class SimilarPairs:
    """Join result: ``members (doc_id, n_shingles, class_id)`` and ``links (a, b, overlap, union)`` between classes.

    Documents with the same non-empty set all match each other and form an equivalence class, identified by its
    lowest ``doc_id``. Every link has ``a < b``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all matching pairs of distinct shingle sets. ``k`` near duplicates can produce ``O(k^2)`` pairs."""
    join = PrefixJoin(docs, similarity)
    return SimilarPairs(
        join.members(),
        join.verified(join.candidates_between()).where("overlap IS NOT NULL"),
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, identifying each connected component by its lowest ``doc_id``.

    The components are those of :func:`find_similar_pairs`, computed without enumerating all pairs in a cluster.
    A linear-size first pass matches documents against their tokens' leaders. The second pass is exhaustive, but
    skips pairs that the first already connected or verified.
    """
    join = PrefixJoin(docs, similarity)

    def find_components(scored_pairs: DataFrame) -> DataFrame:
        return connected_components(
            scored_pairs.where("overlap IS NOT NULL"), similarity.links_per_task
        )

    first_pass = join.verified(join.candidates_with_leaders())
    second_pass = join.verified(
        join.candidates_between(find_components(first_pass)).join(
            first_pass, ["a", "b"], "left_anti"
        )
    )
    groups = staged(find_components(first_pass.union(second_pass)), "groups")
    return join.members(groups).withColumnRenamed("class_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group, plus all rows with a null id."""
    representative_ids = (
        near_duplicate_groups(docs, similarity)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = deduplicate_by_id(docs).join(
        staged(representative_ids, "firsts"), "doc_id", "left_semi"
    )
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)
