"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word per worker."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from pairmill.llm.arrays import Ragged, lengths_to_offsets, run_offsets, text_slices
from pairmill.llm.documents import text_or_empty
from pairmill.llm.words import byte_class

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_CALL_BYTES = 1 << 10

# The byte-level pre-tokenizer always splits between a letter and one of these characters...
_LETTER = byte_class(rb"[A-Za-z]")
_AFTER_WORD = byte_class(rb"[\s!-/:;?]")
# ...and before a space followed by a character that is guaranteed not to be whitespace.
_VISIBLE = byte_class(rb"[\x21-\x7E\xC3-\xDF]")


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encodable_text() -> Column:
    """Prepare the ``text`` column for tokenization: nulls become empty strings and invalid UTF-8 is replaced."""
    return make_valid_utf8(text_or_empty()).alias("text")


def _word_offsets(texts: Ragged) -> np.ndarray:
    """Return byte offsets where the tokenizer always splits, so the spans between can be encoded independently."""
    data = texts.values.tobytes()
    is_letter, is_delimiter, is_visible = (
        np.frombuffer(data.translate(t), bool) for t in (_LETTER, _AFTER_WORD, _VISIBLE)
    )
    non_empty = texts.lengths > 0
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (texts.values[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[texts.offsets[1:][non_empty] - 1] = False
    is_boundary[1:] |= is_letter[:-1] & is_delimiter[1:]
    is_boundary[texts.offsets[:-1][non_empty]] = True
    return run_offsets(is_boundary)


def _splits_at_word_boundaries(config: dict) -> bool:
    """Check that this is a plain byte-level tokenizer and that no added token spans a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    contents = Ragged.from_binary(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_word_offsets(contents)) == len(contents.offsets)
    )


class _DirectEncoder:
    """Passes each text directly to the tokenizer, without caching."""

    def __init__(self, config_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        ids = [
            self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return Ragged.from_list(pa.array(ids, pa.list_(pa.int32())))


class _CachingEncoder(_DirectEncoder):
    """Produces the same ids several times faster by calling the tokenizer only for uncached words."""

    def __init__(self, config_json: str):
        super().__init__(config_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), Ragged(
            np.empty(0, np.int32), np.zeros(1, np.int64)
        )

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for word_slice in text_slices(words, _CALL_BYTES):
            ids += self.tokenizer.encode_batch_fast(
                [strings[word_slice]], True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]),
            Ragged.from_binary(words).offsets[1:],
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = Ragged(
            np.append(self.ids.values, ids),
            np.append(self.ids.offsets, self.ids.offsets[-1] + offsets),
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if self.words.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> Ragged:
        data = Ragged.from_binary(texts)
        boundaries = _word_offsets(data)
        words = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids = self.ids.take(cache_indices).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )


class Encoder:
    """A tokenizer for use in Spark tasks. Its file is read on the driver, broadcast, and parsed on the workers."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})
        self._end_id = end_id

    def encode(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield ``batch`` in slices of a few megabytes, with the token ids of each ``text`` followed by the end id."""
        # Workers reuse broadcast values across tasks, so the tokenizer and its word cache are reused too.
        state = self._shared.value
        if "tokenizer" not in state:
            config_json = state["file"].decode()
            state["tokenizer"] = (
                _CachingEncoder
                if _splits_at_word_boundaries(json.loads(config_json))
                else _DirectEncoder
            )(config_json)
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            ids = state["tokenizer"].encode(batch["text"][row_slice])
            # A slice's intermediate word arrays are far larger than its ids; Arrow would otherwise retain that memory.
            pa.default_memory_pool().release_unused()
            terminated_ids = np.insert(ids.values, ids.offsets[1:], self._end_id)
            yield batch[row_slice], Ragged(
                terminated_ids, ids.offsets + np.arange(len(ids.offsets))
            )
