"""Tokenize texts using a ``tokenizers`` definition file.

Most words in a corpus are repeats. Texts are split at boundaries that no token can span, and each
worker tokenizes only the words missing from its cache. The ids match those from tokenizing the full text.

In tables, token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabflow.llm.arrays import (
    Batches,
    binary_array,
    flatten_strings,
    list_array,
    text_ranges,
    text_slices,
)
from tabflow.llm.frames import prepare_executors

ID_TYPE = np.dtype("<u4")
# Size limit of each worker's cache of words and token ids, at about 40 bytes per word.
MAX_WORD_BYTES = 64 << 20
_CHUNK_BYTES = 5 << 20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_INSIDE_WIDE_SPACE = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# Covers every kind of split point. Word splitting is disabled if it changes this text's token ids.
_PROBE_TEXT = "The U.S. isn't far,  e.g. 1,024 km.\n\nSay:\tof the café   «Ünï» (x).\r\n it's a.b, c... end. \n"
# Safely joins words with leading but no trailing whitespace: there is a split point on both sides of it.
_SEPARATOR = " ~"
_JOINABLE = r"^[ \n][^~]*[\pL\pN\pP]$"


class EncodedBatch(NamedTuple):
    """A batch of document ids, their concatenated token ids, and each document's offset into the tokens."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class Encoding(NamedTuple):
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Load and broadcast a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``."""
        prepare_executors(spark)
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        return cls(spark.sparkContext.broadcast(definition), end_id)

    def encode(self, batches: Batches) -> Iterator[EncodedBatch]:
        """Encode batches of ``doc_id`` and ``text``, preserving order. Runs inside a Spark task."""
        encoder = _get_cached_encoder(self.definition.value)
        for chunk in text_slices(batches, _CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield EncodedBatch(
                chunk["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
            )


class WordEncoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = MAX_WORD_BYTES):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self.cuts_words = True
        self._mark_ids, expected_ids = self._tokenize([_SEPARATOR, _PROBE_TEXT])
        self.cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )
        self._words, self._ids = self._words[:0], self._ids[:0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        data, text_offsets = flatten_strings(texts)
        is_split = (
            _find_safe_split_points(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        new = words.take(misses).cast(pa.string())
        joinable = (
            np.array(pc.match_substring_regex(new, _JOINABLE))
            & self.cuts_words
            & (len(self._mark_ids) == 1)
        )
        new_ids = [
            tokenize(subset[rows].to_numpy(zero_copy_only=False).tolist())
            for tokenize, subset in (
                (self._together, new.filter(joinable)),
                (self._one_by_one, new.filter(~joinable)),
            )
            for rows in text_ranges(subset, max_rows=512)
        ]
        misses = np.append(misses[joinable], misses[~joinable])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one joined text, since the per-text overhead is about the cost of tokenizing a word."""
        ids = np.array(self._tokenize([_SEPARATOR.join([*words, ""])])[0], ID_TYPE)
        is_separator = ids == self._mark_ids[0]
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return (
            list_array(ids[~is_separator], lengths)
            if len(lengths) == len(words)
            else self._one_by_one(words)
        )

    def _one_by_one(self, words: list[str]) -> pa.ListArray:
        ids = self._tokenize(words)
        return list_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            np.fromiter(map(len, ids), int),
        )

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> WordEncoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(Tokenizer.from_str(definition))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a whitespace run starts or a period or comma follows a letter."""
    is_split = np.zeros(len(data) + 1, bool)
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    after_space = (prev <= ord(" ")) | (
        (prev >= 0x80) & np.isin(prev2, _INSIDE_WIDE_SPACE, kind="sort")
    )
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    # The characters from U+00C0 to U+00FF are letters, except for U+00D7 and U+00F7.
    after_letter |= (prev2 == 0xC3) & ((prev | 0x20) != 0xB7)
    is_split[2:-1] = ((current == ord(" ")) | (current == ord("\n"))) & ~after_space
    is_split[2:-1] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    return is_split
