"""A run-length BWT index (r-index) for computing matching statistics over byte strings.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs of equal symbols. The index stores only
those runs and a suffix array sample at the end of each (Gagie, Navarro and Prezza 2020). Matching
statistics are computed in a streaming right-to-left pass, as in Boucher et al. (2021).
"""

import numpy as np
import pyarrow as pa

from tabflow.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    flatten_strings,
    lengths_to_offsets,
    find_runs,
)

_POSITION_BITS = 21


class RunLengthIndex:
    """Indexes non-empty strings that do not contain the byte 0xFF, which never occurs in UTF-8.

    ``text`` holds the concatenated strings, with every byte incremented by one and a 0 separator before
    and after each string. ``starts`` holds each string's offset in ``text``.
    """

    def __init__(self, strings: pa.Array):
        data, offsets = flatten_strings(strings)
        self.text = np.insert(data + 1, offsets, 0)
        self.starts = offsets[:-1] + 1 + np.arange(len(strings))
        self._lengths = np.diff(offsets)
        self._words = sliding_uint64(self.text)

        suffix_array = build_suffix_array(self.text)
        bwt = self.text[suffix_array - 1]
        is_run_start = run_start_mask(bwt)
        self.run_starts, self.run_lengths = find_runs(is_run_start)
        self.run_symbols = bwt[self.run_starts]
        self.run_end_samples = suffix_array[self.run_starts + self.run_lengths - 1]
        self._separators = suffix_array[: len(offsets)].copy()

        # Sorting the runs by symbol puts them in first-column order, which gives the LF mapping.
        by_symbol = np.argsort(self.run_symbols, kind="stable")
        self._run_targets, self._previous_run = np.empty((2, len(by_symbol)), np.int64)
        self._run_targets[by_symbol] = lengths_to_offsets(self.run_lengths[by_symbol])[
            :-1
        ]
        self._previous_run[by_symbol] = np.roll(by_symbol, 1)
        self._head_bits = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits))

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source of each ``text`` position's longest match with a suffix that sorts before it.

        Matches stop at string boundaries. All strings are traversed backwards in lockstep. Within a run,
        a match is extended by one byte. At the start of a run it is recomputed from the suffix array
        sample at the end of the previous run of the same symbol.
        """
        lengths, sources = np.zeros((2, len(self.text)), np.int64)
        longest_first = np.argsort(-self._lengths, kind="stable")
        active_counts = len(self.starts) - np.cumsum(np.bincount(self._lengths))
        row = np.argsort(self._separators)[1:][longest_first]
        position = self._separators[row]
        source = self._separators[row - 1]
        length = np.zeros_like(row)
        for step, n_active in enumerate(active_counts[:-1], 1):
            run = self._run_of(row[:n_active])
            run_offset = row[:n_active] - self.run_starts[run]
            row = self._run_targets[run] + run_offset
            position = position[:n_active] - 1
            source = source[:n_active] - 1
            length = length[:n_active] + 1
            at_run_start = np.flatnonzero(run_offset == 0)
            source[at_run_start] = (
                self.run_end_samples[self._previous_run[run[at_run_start]]] - 1
            )
            length[at_run_start] = np.minimum(
                self._common_prefix(position[at_run_start], source[at_run_start]), step
            )
            lengths[position], sources[position] = length, source
        return lengths, sources

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        prefix_bits = self._head_bits[rows >> 6] << (~rows & 63).view(np.uint64)
        return self._heads_before[rows >> 6] + np.bitwise_count(prefix_bits) - 1

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            diff_bits = self._words[left] ^ self._words[right]
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            is_equal = diff_bits == 0
            active = active[is_equal]
            left = left[is_equal] + 8
            right = right[is_equal] + 8
        return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end in 0 and contain no consecutive zeros.

    Each round sorts only the suffixes that are still tied.
    """
    suffix_array = np.empty(len(text), np.int64)
    rank = np.zeros(len(text) + 1, np.int64)
    rows = np.arange(len(text))
    positions = np.arange(len(text))
    prefix_length = 5
    keys = (
        sliding_uint64(text)[:-1].copy().byteswap() >> 8 * (8 - prefix_length)
    ).view(np.int64)
    while len(rows):
        keys, positions = _sort_pairs(keys, positions, len(text))
        is_run_start = run_start_mask(keys)
        suffix_array[rows], rank[positions] = positions, np.maximum.accumulate(
            rows * is_run_start
        )
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = rank[positions] * len(text) + rank[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs are packed into one integer when they fit, which is several times faster."""
    if n >> _POSITION_BITS:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = np.sort(keys << _POSITION_BITS | positions)
    return packed >> _POSITION_BITS, packed & (1 << _POSITION_BITS) - 1
