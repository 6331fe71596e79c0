"""Find all word n-gram matches between texts and a small set of source texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabflow.llm.arrays import run_start_mask, lengths_to_segment_ids, concat_ranges

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Number of leading hash bits in the prefilter table, which lets most n-grams skip the binary search.
_PREFIX_BITS = 20


class NgramPositions(NamedTuple):
    """The text index of each n-gram and its word offset within that text."""

    row: np.ndarray
    start: np.ndarray


class NgramIndex(NamedTuple):
    """Sorted hashes of source n-grams of ``length`` words, with each n-gram's first position in each source."""

    length: int
    hashes: np.ndarray
    places: NgramPositions
    has_prefix: np.ndarray

    def find(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[NgramPositions, NgramPositions]:
        """Return the text position and source position of every matching n-gram."""
        hashes = _ngram_hashes(words, self.length)
        candidates = np.flatnonzero(self.has_prefix[_hash_prefixes(hashes)])
        row = np.searchsorted(bounds, candidates, "right") - 1
        lo, hi = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        n_matches = (hi - lo) * (candidates + self.length <= bounds[row + 1])
        candidate_idx = lengths_to_segment_ids(n_matches)
        entry_idx = concat_ranges(lo, n_matches)
        return NgramPositions(
            row[candidate_idx], (candidates - bounds[row])[candidate_idx]
        ), NgramPositions(self.places.row[entry_idx], self.places.start[entry_idx])


def build_ngram_indexes(
    words: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> Iterator[NgramIndex]:
    """Yield one index per n-gram length. A source shorter than ``ngram_size`` words is indexed as a single n-gram."""
    n_words = np.diff(bounds)
    lengths = np.minimum(n_words, ngram_size)
    for length in np.unique(lengths[lengths > 0]).tolist():
        n_ngrams = (n_words - length + 1) * (lengths == length)
        row = lengths_to_segment_ids(n_ngrams)
        start = concat_ranges(0, n_ngrams)
        hashes = _ngram_hashes(words, length)[bounds[row] + start]
        order = np.argsort(hashes, kind="stable")
        order = order[run_start_mask(hashes[order]) | run_start_mask(row[order])]
        has_prefix = np.zeros(1 << _PREFIX_BITS, bool)
        has_prefix[_hash_prefixes(hashes)] = True
        yield NgramIndex(
            length, hashes[order], NgramPositions(row[order], start[order]), has_prefix
        )


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_BASE
    return hashes


def _hash_prefixes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFIX_BITS)).view(np.int64)
