"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from pairmill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    chain,
    mix,
    lengths_to_offsets,
    ranges,
)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = uint64_windows(data)
    hashes = (
        mix(windows[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = Ragged(
        8 * ranges(1, n_extra_blocks), lengths_to_offsets(n_extra_blocks)
    )
    blocks = windows[block_offsets.spread(starts[long_spans]) + block_offsets.values]
    blocks &= _LEADING_BYTE_MASKS[
        np.minimum(block_offsets.spread(lengths[long_spans]) - block_offsets.values, 8)
    ]
    hashes[long_spans] += block_offsets.sums(
        mix(chain(blocks, block_offsets.values.view(np.uint64)))
    )
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """64-bit word hashes grouped by text, with each word's byte offsets in the concatenated texts."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def tokenize(texts: Ragged, word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
    """Lowercase A-Z, then split each text into maximal runs of ``word_bytes`` and hash them."""
    lowered = texts.values.tobytes().lower()
    in_word = np.frombuffer(lowered.translate(word_bytes), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    hashes = _span_hashes(np.frombuffer(lowered, np.uint8), starts, ends - starts)
    return TokenizedTexts(
        Ragged(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )


def ngram_hashes(symbols: Ragged, size: int) -> Ragged:
    """Hash every n-gram of ``size`` symbols in each row. A shorter, non-empty row counts as one n-gram."""
    lengths, padding = symbols.lengths, size - 1
    row_starts = symbols.offsets + padding * np.arange(len(symbols) + 1)
    padded = np.zeros(row_starts[-1], np.uint64)
    padded[ranges(row_starts[:-1], lengths)] = symbols.values
    hashes = padded
    for step in range(1, size):
        hashes = chain(hashes[:-1], padded[step:])
    counts = np.maximum(lengths - padding, lengths > 0)
    return Ragged(
        mix(hashes[ranges(row_starts[:-1], counts)]), lengths_to_offsets(counts)
    )
