"""Split a corpus into fragments that can be suffix-sorted in independent groups, keeping equal windows together.

A window is any ``min_bytes`` consecutive bytes of a text. Its minimizer is the n-gram in it with the lowest hash,
so equal windows have the same minimizer at the same offset. Consecutive windows that share a minimizer form a
fragment, and fragments with equal minimizers form a family. Every window belongs to exactly one fragment, and all
of its duplicates belong to the same family.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    substring,
    xxhash64,
)

from pairmill.errors import SettingsError
from pairmill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    chain,
    changes,
    mix,
    lengths_to_offsets,
    run_offsets,
    stable_argsort,
)
from pairmill.llm.census import (
    BLOCK_BYTES,
    DocumentBlock,
    CountLookup,
    with_corpus_counts,
)
from pairmill.llm.lanes import ROWS_PER_SALT, KeySalter
from pairmill.llm.staging import staged
from pairmill.llm.words import uint64_windows
from pairmill.operators.skew import LookupTable

FRAGMENT_KEY_COLUMNS = ["family", "fragment"]

# Sample 1 in 16 n-grams for corpus-wide counting.
_SAMPLE_HASH_THRESHOLD = np.uint64(1 << 60)
_STEP_BYTES = 1 << 16
# Windows processed per chunk. This bounds the number of locations per row, regardless of text length.
_CHUNK_WINDOWS = 1 << 19
# Band widths for splitting an oversized family by each window's distance from the minimizer.
_BANDS = (16, 4, 1)
_LOCATION_FIELDS = ("doc_id", "start", "stride", "count")
_SCHEMA = f"content binary, lead int, copies int, places array<struct<{', '.join(f'{name}: long' for name in _LOCATION_FIELDS)}>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. ``min_bytes`` is the minimum repeat length; the others control task size."""

    min_bytes: int = 200
    family_limit: int = 512
    block_bytes: int = BLOCK_BYTES
    rows_per_lane: int = ROWS_PER_SALT

    def __post_init__(self) -> None:
        if self.min_bytes < 8:
            raise SettingsError("Repeats must be at least 8 bytes long.")

    @property
    def gram_bytes(self) -> int:
        """The minimizer length in bytes: a multiple of 8, at most 32."""
        return 8 * min(4, max(1, self.min_bytes // 32))

    @property
    def reach(self) -> int:
        """The maximum offset of a minimizer within its window."""
        return self.min_bytes - self.gram_bytes


def _sample_grams(
    texts: Ragged, config: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams to count. Sampling depends only on an n-gram's content."""
    words = uint64_windows(texts.values)

    def sample_chunk(chunk_start: int) -> np.ndarray:
        starts = chunk_start + np.flatnonzero(
            words[chunk_start : chunk_start + _CHUNK_WINDOWS] * GOLDEN_GAMMA
            < _SAMPLE_HASH_THRESHOLD
        )
        text_ends = Ragged(starts, np.searchsorted(starts, texts.offsets)).spread(
            texts.offsets[1:]
        )
        starts = starts[starts + config.gram_bytes <= text_ends]
        last_word_offset = config.gram_bytes - 8
        # Skip n-grams whose first and last 8 bytes match: they are rarely unique, and in a long run of repeated
        # bytes every position would be counted.
        return (
            starts[words[starts] != words[starts + last_word_offset]]
            if last_word_offset
            else starts
        )

    starts = np.concatenate(
        [
            sample_chunk(chunk_start)
            for chunk_start in range(0, len(words) + 1, _CHUNK_WINDOWS)
        ]
    )
    return starts, mix(
        reduce(
            chain, (words[starts + offset] for offset in range(0, config.gram_bytes, 8))
        )
    )


def _candidate_spans(
    texts: Ragged, unique_positions: np.ndarray, config: RepeatSearchConfig
) -> Iterator[tuple[int, int]]:
    """Return the maximal spans in which no window contains a unique n-gram. Only these windows can repeat."""
    starts = np.sort(np.concatenate([texts.offsets[:-1], unique_positions + 1]))
    ends = np.sort(
        np.concatenate([unique_positions + config.gram_bytes - 1, texts.offsets[1:]])
    )
    long_enough = ends - starts >= config.min_bytes
    return zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def _minimizer_offsets(data: np.ndarray, config: RepeatSearchConfig) -> np.ndarray:
    """Return the offset of the minimizer (the leftmost n-gram with the lowest hash) in each window of ``data``."""
    words = uint64_windows(data).copy()
    num_grams = len(data) - config.gram_bytes + 1
    hashes = mix(
        reduce(
            chain,
            (
                words[offset : offset + num_grams]
                for offset in range(0, config.gram_bytes, 8)
            ),
        )
    )
    rolling_min = hashes >> 32 << 32 | np.arange(num_grams, dtype=np.uint64)
    covered = 1
    while covered <= config.reach:
        step = min(covered, config.reach + 1 - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    return rolling_min.astype(np.uint32).view(np.int32) - np.arange(
        len(rolling_min), dtype=np.int32
    )


def _fragment_bounds(
    data: np.ndarray, spans: list[tuple[int, int]], config: RepeatSearchConfig
) -> np.ndarray:
    """Return the start, end and minimizer offset of every fragment in ``spans``."""
    if not spans:
        return np.empty((3, 0), np.int64)
    overlap = config.min_bytes - 1
    starts, ends = np.array(spans).T
    offsets = lengths_to_offsets(ends - starts)
    span_bytes = np.concatenate(
        [*(data[start:end] for start, end in spans), np.zeros(overlap, np.uint8)]
    )
    step_starts = range(0, offsets[-1], _STEP_BYTES)
    leads = np.concatenate(
        [
            _minimizer_offsets(span_bytes[pos : pos + _STEP_BYTES + overlap], config)
            for pos in step_starts
        ]
    )
    is_run_start = np.append(True, leads[1:] != leads[:-1] - 1)
    is_run_start[offsets[:-1]] = is_run_start[offsets[1:] - overlap] = True
    runs = run_offsets(is_run_start)
    span_indices = np.searchsorted(offsets, runs[:-1], "right") - 1
    shift = (starts - offsets[:-1])[span_indices]
    in_bounds = runs[:-1] < offsets[1:][span_indices] - overlap
    return np.stack([runs[:-1] + shift, runs[1:] + shift + overlap, leads[runs[:-1]]])[
        :, in_bounds
    ]


def _chunk_spans(
    spans: Iterator[tuple[int, int]], config: RepeatSearchConfig
) -> Iterator[list[tuple[int, int]]]:
    """Yield the spans in chunks of bounded size. Long spans are split with overlap so that no window is lost."""
    chunk, size, overlap = [], 0, config.min_bytes - 1
    for start, end in spans:
        for slice_start in range(start, end - overlap, _CHUNK_WINDOWS):
            chunk.append(
                (slice_start, min(slice_start + _CHUNK_WINDOWS + overlap, end))
            )
            if (size := size + chunk[-1][1] - slice_start) >= _CHUNK_WINDOWS:
                yield chunk
                chunk, size = [], 0
    yield chunk


def _find_strided_runs(
    is_group_start: np.ndarray, starts: np.ndarray, max_stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each group of ascending ``starts`` into constant-stride runs and return their offsets and strides."""
    gaps = np.diff(starts, prepend=0)
    breaks = is_group_start | (gaps > max_stride)
    offsets = run_offsets(breaks | (changes(gaps) & ~np.roll(breaks, 1)))
    return offsets, gaps[offsets[1:] - 1] * (np.diff(offsets) > 1)


def _build_fragment_table(
    block: DocumentBlock,
    data: bytes,
    spans: list[tuple[int, int]],
    config: RepeatSearchConfig,
) -> pa.Table:
    """Return the distinct fragments in the given spans of a block's ``data``, each with its locations."""
    (starts, ends, leads), id_by_content = (
        _fragment_bounds(block.texts.values, spans, config),
        {},
    )
    contents = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    content_ids = np.fromiter(
        (id_by_content.setdefault(content, len(id_by_content)) for content in contents),
        np.int64,
    )
    order = stable_argsort(content_ids)
    starts, is_first = starts[order], changes(content_ids[order])
    offsets = run_offsets(is_first)
    doc_indices = np.searchsorted(block.texts.offsets, starts, "right") - 1
    runs, strides = _find_strided_runs(
        is_first | changes(doc_indices), starts, config.min_bytes
    )
    doc_indices, starts = doc_indices[runs[:-1]], starts[runs[:-1]]
    locations = [
        block.ids[doc_indices],
        starts - block.texts.offsets[doc_indices],
        strides,
        np.diff(runs),
    ]
    return pa.table(
        {
            "content": pa.array(list(id_by_content), pa.binary()),
            "lead": leads[order[offsets[:-1]]].astype(np.int32),
            "copies": np.diff(offsets).astype(np.int32),
            "places": Ragged(
                pa.StructArray.from_arrays(locations, _LOCATION_FIELDS),
                np.searchsorted(runs, offsets),
            ).to_list(),
        }
    )


def _extract_block_fragments(
    block: DocumentBlock, lookup_counts: CountLookup, config: RepeatSearchConfig
) -> pa.Table:
    """Return the fragments of a block that may contain a repeat."""
    positions, hashes = _sample_grams(block.texts, config)
    spans = _candidate_spans(block.texts, positions[lookup_counts(hashes) == 1], config)
    data = block.texts.values.tobytes()
    return pa.concat_tables(
        _build_fragment_table(block, data, chunk, config)
        for chunk in _chunk_spans(spans, config)
    )


def _with_fragment_keys(fragments: DataFrame, family: Column) -> DataFrame:
    """Add the ``family`` key and a ``fragment`` content hash that identifies a fragment within its family."""
    return fragments.withColumns({"family": family, "fragment": xxhash64("content")})


def _split_by_band(
    fragments: DataFrame, width: int, config: RepeatSearchConfig
) -> DataFrame:
    """Split fragments into bands of windows. The new family key hashes the bytes shared by all windows in a band."""
    window_bytes = config.min_bytes
    min_lead_sql = f"(lead + {window_bytes} - length(content))"
    banded = fragments.selectExpr(
        "*", f"explode(sequence({min_lead_sql} div {width}, lead div {width})) AS band"
    )
    band_min = col("band") * width
    band_max = least(col("band") * width + width - 1, lit(config.reach))
    lead = least("lead", band_max).cast("int")
    skipped_bytes = col("lead") - lead
    content = substring(
        "content",
        skipped_bytes + 1,
        lead - greatest(expr(min_lead_sql), band_min) + window_bytes,
    )
    parts = banded.withColumns(
        {"content": content, "lead": lead, "shift": col("shift") + skipped_bytes}
    )
    shared_content = substring(
        "content", col("lead") - band_min + 1, window_bytes - (band_max - band_min)
    )
    return _with_fragment_keys(
        parts, xxhash64(lit(width), "band", shared_content)
    ).drop("band")


@dataclass(frozen=True)
class Fragments:
    """Fragments covering every window that may repeat in a corpus, keyed by ``family`` and ``fragment`` hashes.

    ``places`` holds the ``doc_id`` and ``start`` of each occurrence of a fragment. In periodic text, one row
    represents ``count`` occurrences spaced ``stride`` bytes apart (at most one window).
    ``to_sort`` holds one row per distinct fragment, with its ``content``, ``lead`` (minimizer offset) and number of
    ``copies``. Fragments of oversized families are replaced by the parts they were split into.
    ``parts`` maps each part to its ``origin`` fragment and its ``shift`` from that fragment's start.
    ``place_lanes`` and ``part_lanes`` salt joins with ``places`` and ``parts``, which a single fragment can skew.
    """

    places: DataFrame
    to_sort: DataFrame
    parts: DataFrame
    place_lanes: KeySalter
    part_lanes: KeySalter


def build_corpus_fragments(docs: DataFrame, config: RepeatSearchConfig) -> Fragments:
    """Split the corpus so that no family has more than ``family_limit`` distinct fragments to sort.

    A very common passage produces an oversized family, which is split until it fits the limit. In the worst case
    it is split into single windows, with one distinct content per family. Each distinct fragment is split once,
    regardless of how often it occurs.
    """
    raw_fragments = with_corpus_counts(
        docs,
        lambda block: _sample_grams(block.texts, config)[1],
        lambda block, lookup_counts: _extract_block_fragments(
            block, lookup_counts, config
        ),
        _SCHEMA,
        config.block_bytes,
    )
    minimizer = substring("content", col("lead") + 1, config.gram_bytes)
    fragments = staged(
        _with_fragment_keys(raw_fragments, xxhash64(minimizer)), "fragments"
    )

    def merge_duplicates(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy(*FRAGMENT_KEY_COLUMNS, "lead", "content", *columns).agg(
            F.sum("copies").alias("copies")
        )

    current = fragments.drop("places").withColumns(
        {"origin": struct(*FRAGMENT_KEY_COLUMNS), "shift": lit(0)}
    )
    finalized, parts = [], current.limit(0)
    for width in _BANDS:
        family_sizes = current.groupBy("family").agg(
            count_distinct("fragment").alias("size")
        )
        oversized = staged(
            family_sizes.where(col("size") > config.family_limit).select("family"),
            "crowded-families",
        )
        if oversized.isEmpty():
            break
        lookup = LookupTable(oversized)
        within_limit, to_split = (
            lookup.join(current, ["family"], how, spread_by=["origin"])
            for how in ("left_anti", "left_semi")
        )
        current = staged(
            _split_by_band(
                merge_duplicates(to_split, "origin", "shift"), width, config
            ),
            "parts",
        )
        finalized = [*finalized, within_limit]
        parts = parts.unionByName(current)
    return Fragments(
        fragments.select(*FRAGMENT_KEY_COLUMNS, inline("places")),
        merge_duplicates(reduce(DataFrame.unionByName, finalized, current)),
        parts.select(*FRAGMENT_KEY_COLUMNS, "origin", "shift"),
        KeySalter(
            fragments.groupBy(*FRAGMENT_KEY_COLUMNS).agg(
                F.sum("copies").alias("count")
            ),
            config.rows_per_lane,
        ),
        KeySalter(parts.groupBy(*FRAGMENT_KEY_COLUMNS).count(), config.rows_per_lane),
    )
