"""Binary quantisation of vectors and Hamming radius search."""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np

from tabflow.llm.arrays import lengths_to_offsets, concat_ranges


def learn_rotation(
    sample: np.ndarray, bits: int, seed: int = 0, n_iterations: int = 30
) -> np.ndarray:
    """Learn a dimensions-by-bits projection using iterative quantisation (ITQ; Gong et al. 2013).

    Vectors are projected onto their leading principal axes, without centring so that angles are preserved.
    Each iteration then binarises the vectors and updates the rotation to reduce the quantisation error.
    """
    sample = sample / np.abs(sample).max(axis=1, keepdims=True, initial=0)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    axes = np.linalg.eigh(sample.T @ sample).eigenvectors[:, -bits:]
    projected = sample @ axes
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(bits, axes.shape[1]))
    ).Q.T
    for _ in range(n_iterations):
        # Adding the previous rotation preserves it in directions that the sample does not constrain.
        u, _, vh = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation) + rotation, False
        )
        rotation = u @ vh
    return axes @ rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the sign bits of each rotated vector into a row of 64-bit words."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64)


class MultiIndex:
    """Multi-index hashing with one hash table per code substring (Norouzi, Punjani and Fleet 2014).

    Substring length is roughly the logarithm of the number of codes, so that a bucket holds one
    code on average. Buckets have no size limit.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self.bits = 64 * codes.shape[1]
        n_tables = math.ceil(self.bits / max(len(codes).bit_length(), 4))
        self._spans = np.array_split(np.arange(self.bits), n_tables)
        self._tables = []
        for span, keys in zip(self._spans, self._substrings(codes)):
            sizes = np.bincount(keys, minlength=1 << len(span))
            self._tables.append(
                (lengths_to_offsets(sizes), sizes, np.argsort(keys, kind="stable"))
            )

    def probe(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and row indices of all pairs at each exact Hamming distance, starting from 0.

        Each query is searched up to its ``radius``, which the caller may lower between steps. Each step
        widens the search in one table by one bit. By the pigeonhole principle, a code not found in the
        first ``d + 1`` steps differs in more than ``d`` bits.
        """
        keys = self._substrings(queries)
        seen = np.zeros(len(queries) * len(self._codes), bool)
        pairs_by_distance = [[np.empty(0, int)] for _ in range(self.bits + 1)]
        for step in range(self.bits + 1):
            active = np.flatnonzero(radius >= step)
            if not len(active):
                return
            n_flips, table_idx = divmod(step, len(self._tables))
            (offsets, sizes, rows), flip_masks = self._tables[
                table_idx
            ], _bit_flip_masks(len(self._spans[table_idx]), n_flips)
            buckets = keys[table_idx][active, None] ^ flip_masks
            hit_counts = sizes[buckets]
            query_idx = np.repeat(active, hit_counts.sum(axis=1))
            row_idx = rows[concat_ranges(offsets[buckets].ravel(), hit_counts.ravel())]
            distance = np.bitwise_count(queries[query_idx] ^ self._codes[row_idx]).sum(
                axis=1, dtype=np.int16
            )
            pair_ids = query_idx * len(self._codes) + row_idx
            new_idx = np.flatnonzero((distance <= radius[query_idx]) & ~seen[pair_ids])
            new_idx = new_idx[np.argsort(distance[new_idx], kind="stable")]
            seen[pair_ids[new_idx]] = True
            for pending, pairs in zip(
                pairs_by_distance,
                np.split(pair_ids[new_idx], np.cumsum(np.bincount(distance[new_idx]))),
            ):
                pending.append(pairs)
            query_idx, row_idx = np.divmod(
                np.concatenate(pairs_by_distance[step]), len(self._codes)
            )
            yield query_idx[radius[query_idx] >= step], row_idx[
                radius[query_idx] >= step
            ]

    def _substrings(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        return [bits[:, span] @ (1 << np.arange(len(span))) for span in self._spans]


@cache
def _bit_flip_masks(width: int, n_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``n_flips`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) == n_flips)
