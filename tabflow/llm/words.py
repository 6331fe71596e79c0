"""Vectorized case folding and word hashing for batches of texts."""

import sys
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from tabflow.llm.arrays import SLICE_BYTES, mix64, lengths_to_offsets

# Predicates that identify word characters. Each takes an array of single characters.
Alphabet = Callable[[np.ndarray], np.ndarray]
letters: Alphabet = np.strings.isalpha
letters_and_digits: Alphabet = np.strings.isalnum

_HASH_BASE = 0x9E3779B97F4A7C15


def all_but_space(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


def fold(texts: pa.Array, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points and each text's offset into them.

    Characters outside the alphabet map to 0, and each text is delimited by a 0 on both sides.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\0".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    return _case_folding_table(alphabet).take(code_points), lengths_to_offsets(
        [len(string) + 1 for string in strings]
    )


def hash_words(texts: pa.Array, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word and each text's offset into the hashes."""
    code_points, text_offsets = fold(texts, alphabet)
    in_word = code_points != 0
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    powers, inverse_powers = _hash_base_powers(max(len(code_points), 2 * SLICE_BYTES))
    # Polynomial hash over the whole array; the inverse powers make each word's hash position-independent.
    sums = np.add.reduceat(code_points * powers[: len(code_points)], word_starts)
    return mix64(sums * inverse_powers[word_starts]), np.searchsorted(
        word_starts, text_offsets
    )


@cache
def _case_folding_table(alphabet: Alphabet) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    in_alphabet = alphabet(code_points.view("<U1"))
    uppercase = np.flatnonzero(np.strings.istitle(code_points.view("<U1")))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return code_points * in_alphabet


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
