"""Latent semantic analysis (LSA) of TF-IDF passage vectors, using a distributed randomised SVD.

Passages are 32-word sliding windows with a stride of 16. Term frequency is binary, so that a repeated
word cannot dominate a passage. The passage-by-term matrix ``A`` is never materialized: in each pass, every
task computes ``AᵀA Q`` for its own passages and Spark sums the results (Halko, Martinsson and Tropp 2011).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabflow.llm.arrays import (
    Batches,
    binary_array,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    text_slices,
)
from tabflow.llm.frames import sum_arrays
from tabflow.llm.words import letters_and_digits, hash_words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Number of hash buckets for words, which bounds the size of every weight table. Term 0 is padding.
N_TERMS = 1 << 19
# Number of most frequent terms per space that use dense matrix multiplication, which is faster for them.
_DENSE_TERMS = 96
# Number of chunks that partial sums are shuffled in, and rows per gather step (sized to fit the CPU cache).
_SHARES, _STEP = 64, 256


class Passages:
    """Overlapping passages of a batch of texts, stored as blocks of ``STRIDE`` terms with two blocks per passage.

    ``row`` holds the index of each passage's text, and ``start`` its word offset within that text.
    """

    def __init__(self, texts: pa.Array):
        self.words, self.bounds = hash_words(texts, letters_and_digits)
        n_words = np.diff(self.bounds)
        n_blocks = np.maximum(-(-n_words // STRIDE), 2) * (n_words > 0)
        block_offsets = lengths_to_offsets(n_blocks)[:-1]
        n_passages = np.maximum(n_blocks - 1, 0)
        self.blocks = np.zeros((n_blocks.sum(), STRIDE), np.int32)
        self.blocks.ravel()[concat_ranges(block_offsets * STRIDE, n_words)] = (
            hashes_to_term_ids(self.words)
        )
        self.row = lengths_to_segment_ids(n_passages)
        self.start = concat_ranges(0, n_passages) * STRIDE
        self.first_block = concat_ranges(block_offsets, n_passages)

    def words_of(self, row: int) -> np.ndarray:
        return self.words[self.bounds[row] : self.bounds[row + 1]]

    def at(self, row: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return the index of the last passage that contains each ``(row, start)`` word position."""
        return np.minimum(
            np.searchsorted(self.row, row) + start // STRIDE,
            np.searchsorted(self.row, row, "right") - 1,
        )

    @cached_property
    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted, distinct (passage, term) pairs as two parallel arrays, excluding padding."""
        terms = np.hstack(
            [self.blocks[self.first_block], self.blocks[self.first_block + 1]]
        )
        terms.sort(axis=1)
        is_first = run_start_mask(terms.ravel())
        is_first[::PASSAGE_WORDS] = terms[:, 0] > 0
        indices = np.flatnonzero(is_first)
        return indices // PASSAGE_WORDS, terms.take(indices)

    def vocabulary(self) -> np.ndarray:
        """Return the distinct term ids in ascending order, always including term 0."""
        return np.union1d(self.blocks, [0])

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        passage_idx, terms = self.entries
        return np.sqrt(
            np.bincount(passage_idx, idf.take(terms) ** 2, len(self.row))
        ).astype(np.float32)


@dataclass(frozen=True)
class TermWeights:
    """Passage-level IDF weights for all terms, and the number of passages they were fitted on."""

    idf: np.ndarray
    n_passages: int

    @classmethod
    def fit(cls, texts: DataFrame) -> "TermWeights":
        """Compute IDF weights over all passages of the ``text`` column."""

        def count_terms(batches: Batches) -> np.ndarray:
            counts, n_passages = np.zeros(N_TERMS), 0
            for batch in text_slices(batches):
                passages = Passages(batch["text"])
                np.add.at(counts, passages.entries[1], 1.0)
                n_passages += len(passages.row)
            counts[0] = n_passages
            return counts

        counts = _sum_over_tasks(texts, count_terms, N_TERMS)
        idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
        idf[0] = 0
        return cls(idf, int(counts[0]))


@dataclass(frozen=True)
class LatentSpace:
    """A latent space over the sorted ``terms``, with one component per column of ``basis``. The first term is 0."""

    idf: np.ndarray
    terms: np.ndarray
    basis: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector onto the basis."""
        return self.project(passages) / passages.norms(self.idf)[:, None]

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's unnormalised TF-IDF vector onto the basis."""
        return self._coordinates(*self._matrix(passages))

    def gram_product(self, passages: Passages, norms: np.ndarray) -> np.ndarray:
        """Multiply ``AᵀA`` by the basis, where ``A`` holds the passages' TF-IDF vectors divided by ``norms``."""
        dense, passage_idx, columns = self._matrix(passages)
        projections = self._coordinates(dense, passage_idx, columns)
        projections *= norms[:, None] ** -2
        passages_by_term = (
            np.sort(columns.astype(np.int64) << 32 | passage_idx) & 0xFFFFFFFF
        )
        product = _sum_groups(
            projections,
            passages_by_term,
            np.bincount(columns, minlength=len(self.terms)),
        )
        product[self._common] = dense.T @ projections
        product *= self.idf[self.terms, None]
        return product

    def _matrix(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a dense indicator matrix for frequent terms, and (passage, basis row) indices of other known terms."""
        passage_idx, terms = passages.entries
        columns = self._column_of.take(terms)
        dense_columns = self._slot_of.take(columns)
        n_dense = len(self._common)
        dense = np.zeros((len(passages.row), n_dense + 1), np.float32)
        dense.ravel()[passage_idx * (n_dense + 1) + dense_columns] = 1
        sparse_idx = np.flatnonzero((columns > 0) & (dense_columns == n_dense))
        return dense[:, :-1], passage_idx[sparse_idx], columns[sparse_idx]

    def _coordinates(
        self, dense: np.ndarray, passage_idx: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        sums = _sum_groups(
            self._weighted_basis,
            columns,
            np.bincount(passage_idx, minlength=len(dense)),
        )
        sums += dense @ self._weighted_basis[self._common]
        return sums

    @cached_property
    def _common(self) -> np.ndarray:
        """Basis row indices of the most frequent terms."""
        return 1 + np.argsort(self.idf[self.terms[1:]], kind="stable")[:_DENSE_TERMS]

    @cached_property
    def _slot_of(self) -> np.ndarray:
        """Lookup from basis row to dense matrix column. Infrequent terms all map to one extra trailing column."""
        dense_columns = np.full(
            len(self.terms), len(self._common), np.min_scalar_type(len(self._common))
        )
        dense_columns[self._common] = np.arange(len(self._common))
        return dense_columns

    @cached_property
    def _weighted_basis(self) -> np.ndarray:
        return np.ascontiguousarray(self.basis * self.idf[self.terms, None], np.float32)

    @cached_property
    def _column_of(self) -> np.ndarray:
        """Lookup from term id to basis row. Out-of-vocabulary terms map to the zero-weight padding row."""
        columns = np.zeros(N_TERMS, np.min_scalar_type(len(self.terms)))
        columns[self.terms] = np.arange(len(self.terms))
        return columns


class FocusSet(NamedTuple):
    """A small set of target passages to fit a space on, its vocabulary, and the weight of each corpus passage.

    A low weight prevents a very large corpus from outweighing the passages being searched for.
    """

    passages: Passages
    terms: np.ndarray
    corpus_weight: float


def fit_spaces(
    corpus: DataFrame,
    weights: TermWeights,
    focus_sets: Sequence[FocusSet],
    rank: int,
    seed: int = 0,
    oversampling: int = 16,
) -> list[LatentSpace]:
    """Fit one space per focus set, from the top right singular vectors of its passages plus the whole corpus.

    Two power iterations on the focus set alone refine the random initialisation. A final iteration over all
    passages, in one corpus scan shared by all spaces, gives the Nyström approximation.
    """
    sketches, focus_products = zip(
        *(
            _sketch(focus, weights.idf, rank + oversampling, seed)
            for focus in focus_sets
        )
    )
    return [
        _decompose(sketch, focus_product + focus.corpus_weight * corpus_product, rank)
        for focus, sketch, focus_product, corpus_product in zip(
            focus_sets, sketches, focus_products, gram_products(sketches, corpus)
        )
    ]


def gram_products(spaces: Sequence[LatentSpace], texts: DataFrame) -> list[np.ndarray]:
    """Compute each space's Gram product over all passages of ``texts`` in one scan. All spaces must share one IDF."""
    broadcast_spaces = texts.sparkSession.sparkContext.broadcast(spaces)
    offsets = lengths_to_offsets([space.basis.size for space in spaces])

    def compute_partial_products(batches: Batches) -> np.ndarray:
        total = np.zeros(offsets[-1])
        for batch in text_slices(batches, 1 << 20):
            passages = Passages(batch["text"])
            norms = passages.norms(broadcast_spaces.value[0].idf)
            for space, space_total in zip(
                broadcast_spaces.value, np.split(total, offsets[1:-1])
            ):
                space_total += space.gram_product(passages, norms).ravel()
        return total

    products = np.split(
        _sum_over_tasks(texts, compute_partial_products, offsets[-1]), offsets[1:-1]
    )
    broadcast_spaces.unpersist()
    return [
        product.reshape(space.basis.shape) for space, product in zip(spaces, products)
    ]


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(word_hashes.astype(np.int32) & (N_TERMS - 1), 1)


def _sketch(
    focus: FocusSet, idf: np.ndarray, width: int, seed: int
) -> tuple[LatentSpace, np.ndarray]:
    """Return an orthonormal basis approximating the focus set's top components, and its Gram product on that set."""
    product = np.random.default_rng(seed).normal(
        size=(len(focus.terms), min(width, len(focus.terms)))
    )
    for _ in range(3):
        sketch = LatentSpace(idf, focus.terms, np.linalg.qr(product).Q)
        product = sketch.gram_product(focus.passages, focus.passages.norms(idf)).astype(
            float
        )
    return sketch, product


def _decompose(sketch: LatentSpace, product: np.ndarray, rank: int) -> LatentSpace:
    eigvals, eigvecs = np.linalg.eigh(sketch.basis.T @ product)
    significant = eigvals > 1e-6 * eigvals.max()
    components = np.linalg.svd(
        product @ (eigvecs[:, significant] / np.sqrt(eigvals[significant])),
        full_matrices=False,
    ).U
    return replace(sketch, basis=components[:, :rank])


def _sum_groups(
    table: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute a sparse product by summing the rows of ``table`` selected by each consecutive group of ``indices``."""
    sums = np.empty((len(counts), table.shape[1]), table.dtype)
    offsets = lengths_to_offsets(counts)
    largest_first = np.argsort(-counts)
    for groups in np.split(largest_first, range(_STEP, len(counts), _STEP)):
        total = np.zeros((len(groups), table.shape[1]), table.dtype)
        starts = offsets[groups]
        for i, n_active in enumerate(
            len(groups) - np.cumsum(np.bincount(counts[groups]))[:-1]
        ):
            total[:n_active] += table.take(indices[starts[:n_active] + i], axis=0)
        sums[groups] = total
    return sums


def _sum_over_tasks(texts: DataFrame, aggregate_partition, size: int) -> np.ndarray:
    """Sum element-wise the arrays of ``size`` doubles that ``aggregate_partition`` returns for each partition."""
    offsets = np.linspace(0, size, _SHARES + 1).astype(np.int64)

    def emit_partial_sums(batches: Batches) -> Batches:
        yield pa.record_batch(
            {
                "key": np.arange(_SHARES),
                "values": binary_array(aggregate_partition(batches).ravel(), offsets),
            }
        )

    sums = sum_arrays(
        texts.select("text").mapInArrow(emit_partial_sums, "key bigint, values binary")
    )
    return np.concatenate(list(sums.values())) if sums else np.zeros(size)
