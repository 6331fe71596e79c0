"""Detect benchmark items that have leaked into a corpus, including paraphrases.

Every corpus passage is compared with every benchmark passage by cosine similarity in a latent
semantic space (see :mod:`tabflow.llm.latent`), which ignores word order and tolerates substitutions.
Surrounding text can dilute the similarity of a short quote, so exact n-gram matches are also retrieved
(see :mod:`tabflow.llm.quotes`).

Each candidate is then verified at the word level, using its longest common subsequence (LCS) with the
full item and, if the benchmark has answers, whether the answer appears nearby.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.functions.names import column
from tabflow.llm.arrays import Batches, text_slices
from tabflow.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    prepare_executors,
    store,
    temp_column_name,
    sanitize_text,
)
from tabflow.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    FocusSet,
    LatentSpace,
    Passages,
    TermWeights,
    fit_spaces,
    hashes_to_term_ids,
)
from tabflow.llm.quotes import NgramIndex, build_ngram_indexes
from tabflow.runtime.session import repartition_if_needed

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "is_verbatim": pa.bool_(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
    }
)
# Number of benchmark passages per block when computing cosine similarities.
_PROBES = 512


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item represented as word hashes, with the IDF weight of each word."""

    item_id: int | None
    words: list[int]
    weights: np.ndarray
    answer: tuple[int, ...]

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks = dict.fromkeys(self.words, 0)
        for position, word in enumerate(self.words):
            position_masks[word] |= 1 << position
        return position_masks

    def common_subsequence(self, window: list[int]) -> np.ndarray:
        """Return a mask of the item's words that extend its LCS with ``window`` (bit-parallel, Hyyrö 2004)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, window)):
            match_bits = unmatched & position_mask
            unmatched = (
                (unmatched + match_bits) | (unmatched - match_bits)
            ) & full_mask
        matched = (full_mask ^ unmatched).to_bytes(-(-len(self.words) // 8), "little")
        return np.unpackbits(
            np.frombuffer(matched, np.uint8), count=len(self.words), bitorder="little"
        )


class _Panel(NamedTuple):
    """A batch of benchmark items with their passages, one query vector per passage (``probes``) and n-gram indexes."""

    items: list[BenchmarkItem]
    passages: Passages
    probes: list[LatentSpace]
    quotes: list[NgramIndex]

    @classmethod
    def of(
        cls,
        items: pa.Table,
        passages: Passages,
        space: LatentSpace,
        verbatim_words: int,
    ) -> "_Panel":
        # Rank truncation shrinks an embedding. Divide by its squared norm to keep self-similarity at 1.
        embeddings = space.embed(passages)
        embeddings /= (embeddings**2).sum(axis=1, keepdims=True).clip(min=1e-12)
        # Projecting a corpus passage onto these bases gives its cosine similarities.
        probe_bases = np.split(
            (space.basis @ embeddings.T).astype(np.float32),
            range(_PROBES, len(embeddings), _PROBES),
            1,
        )
        answers = Passages(items["answer"].combine_chunks())
        parsed_items = []
        for row, item_id in enumerate(items["item_id"].to_pylist()):
            words = passages.words_of(row)
            answer = tuple(answers.words_of(row).tolist())
            parsed_items.append(
                BenchmarkItem(
                    item_id,
                    words.tolist(),
                    space.idf[hashes_to_term_ids(words)].astype(float),
                    answer,
                )
            )
        ngram_indexes = list(
            build_ngram_indexes(passages.words, passages.bounds, verbatim_words)
        )
        return cls(
            parsed_items,
            passages,
            [replace(space, basis=basis) for basis in probe_bases],
            ngram_indexes,
        )

    def quoted_in(self, texts: Passages) -> np.ndarray:
        """Return one column per n-gram match: text passage, item passage and the item's implied start offset."""
        matches = [np.empty((3, 0), np.int64)]
        for index in self.quotes:
            text_pos, item_pos = index.find(texts.words, texts.bounds)
            matches.append(
                np.stack(
                    [
                        texts.at(*text_pos),
                        self.passages.at(*item_pos),
                        text_pos.start - item_pos.start,
                    ]
                )
            )
        return np.hstack(matches)


@dataclass(frozen=True)
class Decontamination:
    """Detect benchmark leaks. A span is a candidate if its latent cosine similarity to an item is at least ``min_cosine``,
    or if it exactly matches ``verbatim_words`` words of the item (all of a shorter item). It is a leak if the nearby text

    - covers ``min_coverage`` of the item in order, by both word count and IDF weight; or
    - covers ``answered_coverage`` of the item and contains its answer; or
    - contains ``verbatim_words`` consecutive words of the item.

    Words are lowercased runs of letters and digits. Null and empty documents are never flagged. Items that are
    null or shorter than ``min_words`` words are ignored as too generic to match reliably. Each row is evaluated
    on its own text, regardless of its id. An empty corpus or benchmark yields no leaks.

    The benchmark is collected and broadcast in batches (panels) of about ``panel_passages`` passages, each with a
    ``rank``-dimensional latent space. Panels share two corpus scans as long as their spaces total at most
    ``scan_terms`` terms. This bounds the broadcast size (4 kB per term by default) and does not affect the result.
    """

    min_cosine: float = 0.15
    min_coverage: float = 0.6
    answered_coverage: float = 0.4
    verbatim_words: int = 13
    min_words: int = 5
    rank: int = 256
    panel_passages: int = 1024
    scan_terms: int = 1 << 15
    seed: int = 0

    def find_leaks(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        answer_col: str | None = None,
    ) -> DataFrame:
        """Return one row per (document, leaked item) pair. ``benchmark`` must have ``item_id`` and ``text``.

        The output has ``doc_id``, ``text_hash`` and ``item_id``, plus ``coverage``, ``is_verbatim``,
        ``has_answer`` and ``cosine`` for the best match in the document.
        """
        prepare_executors(docs.sparkSession)
        corpus = repartition_if_needed(select_id_and_text(docs, id_col, text_col))
        answer = sanitize_text(answer_col) if answer_col else lit("")
        items = benchmark.select(
            col("item_id").cast("bigint"),
            sanitize_text("text").alias("text"),
            answer.alias("answer"),
        )
        n_words = regexp_count("text", lit(r"[\p{L}\p{N}]+"))
        items = store(items.where(n_words >= self.min_words).distinct())
        n_passages = items.agg(
            F.sum(greatest(ceil(n_words / STRIDE) - 1, lit(1)))
        ).first()[0]
        if not n_passages:
            return docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())

        weights = TermWeights.fit(corpus.select("text").union(items.select("text")))
        scans = self._scans(items, math.ceil(n_passages / self.panel_passages), weights)
        return reduce(
            DataFrame.union,
            [
                self._search(corpus, tables, focus_sets, weights)
                for tables, focus_sets in scans
            ],
        )

    def drop_leaks(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        answer_col: str | None = None,
    ) -> DataFrame:
        """Drop documents that leak a benchmark item, leaving all other rows unchanged."""
        key_col = temp_column_name(docs)
        leaks = self.find_leaks(docs, benchmark, id_col, text_col, answer_col)
        leak_keys = store(
            leaks.select(struct("doc_id", "text_hash").alias(key_col)).distinct()
        )
        same_id = column(id_col).eqNullSafe(col(key_col).doc_id)
        same_text = xxhash64(sanitize_text(text_col)) == col(key_col).text_hash
        return docs.join(
            broadcast_if_small(leak_keys, row_bytes=64),
            same_id & same_text,
            "left_anti",
        )

    def _scans(
        self, items: DataFrame, n_panels: int, weights: TermWeights
    ) -> Iterator[tuple[list[pa.Table], list[FocusSet]]]:
        """Collect the items one panel at a time and yield groups of panels that can share a corpus scan."""
        tables, focus_sets = [], []
        for panel_idx in range(n_panels):
            table = items.where(
                pmod(xxhash64(*items.columns), lit(n_panels)) == panel_idx
            ).toArrow()
            if not len(table):
                continue
            table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
            passages = Passages(table["text"].combine_chunks())
            # Give the corpus the same total weight as the panel.
            focus_set = FocusSet(
                passages,
                passages.vocabulary(),
                len(passages.row) / max(weights.n_passages, 1),
            )
            if (
                focus_sets
                and sum(len(entry.terms) for entry in [*focus_sets, focus_set])
                > self.scan_terms
            ):
                yield tables, focus_sets
                tables, focus_sets = [], []
            tables.append(table)
            focus_sets.append(focus_set)
        yield tables, focus_sets

    def _search(
        self,
        corpus: DataFrame,
        tables: list[pa.Table],
        focus_sets: list[FocusSet],
        weights: TermWeights,
    ) -> DataFrame:
        spaces = fit_spaces(corpus, weights, focus_sets, self.rank, self.seed)
        panels = [
            _Panel.of(items, focus_set.passages, space, self.verbatim_words)
            for items, focus_set, space in zip(tables, focus_sets, spaces)
        ]
        broadcast = corpus.sparkSession.sparkContext.broadcast((panels, weights.idf))

        def search_partition(batches: Batches) -> Batches:
            for batch in text_slices(batches):
                yield pa.RecordBatch.from_pylist(
                    list(self._leaks(*broadcast.value, batch)), _LEAK_SCHEMA
                )

        leaks = store(
            corpus.withColumn("text_hash", xxhash64("text")).mapInArrow(
                search_partition, from_arrow_schema(_LEAK_SCHEMA)
            )
        )
        broadcast.unpersist()
        return leaks

    def _leaks(
        self, panels: list[_Panel], idf: np.ndarray, batch: pa.RecordBatch
    ) -> Iterator[dict]:
        passages = Passages(batch["text"])
        norms = passages.norms(idf)
        for panel in panels:
            best_matches = {}
            for (row, item_idx, start), cosine in self._candidates(
                panel, passages, norms
            ).items():
                metrics = self._check(
                    panel.items[item_idx], passages.words_of(row), start
                )
                if metrics:
                    best_matches[row, item_idx] = max(
                        best_matches.get((row, item_idx), ()),
                        (*metrics, round(min(cosine, 1.0), 4)),
                    )
            for (row, item_idx), metrics in best_matches.items():
                ids = (
                    batch["doc_id"][row].as_py(),
                    batch["text_hash"][row].as_py(),
                    panel.items[item_idx].item_id,
                )
                yield dict(zip(_LEAK_SCHEMA.names, (*ids, *metrics)))

    def _candidates(
        self, panel: _Panel, passages: Passages, norms: np.ndarray
    ) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per (text row, item index, implied start word) candidate."""
        candidates = {}
        ngram_matches = panel.quoted_in(passages)
        for block_idx, probes in enumerate(panel.probes):
            dot_products = probes.project(passages)
            hits = np.flatnonzero(dot_products >= self.min_cosine * norms[:, None])
            passage_idx, probe_idx = np.divmod(hits, dot_products.shape[1])
            probe_idx += block_idx * _PROBES
            semantic_matches = np.stack(
                [
                    passage_idx,
                    probe_idx,
                    passages.start[passage_idx] - panel.passages.start[probe_idx],
                ]
            )
            passage_idx, probe_idx, start = np.hstack(
                [
                    semantic_matches,
                    ngram_matches[:, ngram_matches[1] // _PROBES == block_idx],
                ]
            )
            cosines = (
                dot_products[passage_idx, probe_idx % _PROBES] / norms[passage_idx]
            )
            keys = passages.row[passage_idx], panel.passages.row[probe_idx], start
            for key, cosine in zip(
                zip(*(part.tolist() for part in keys)), cosines.tolist()
            ):
                candidates[key] = max(cosine, candidates.get(key, 0.0))
        return candidates

    def _check(
        self, item: BenchmarkItem, words: np.ndarray, start: int
    ) -> tuple[float, bool, bool] | None:
        """Verify a candidate near ``start``. Return (coverage, is_verbatim, has_answer), or None if it is not a leak."""
        window_start = max(start - PASSAGE_WORDS, 0)
        window_end = start + len(item.words) + PASSAGE_WORDS
        window = words[window_start:window_end].tolist()
        matched = item.common_subsequence(window)
        n_matched = np.count_nonzero(matched)
        if n_matched < self.min_words:
            return None
        coverage = round(
            float(
                min(
                    n_matched / len(matched),
                    matched @ item.weights / item.weights.sum(),
                )
            ),
            9,
        )
        is_verbatim = n_matched >= self.verbatim_words and not set(
            _ngrams(item.words, self.verbatim_words)
        ).isdisjoint(_ngrams(window, self.verbatim_words))
        has_answer = item.answer in _ngrams(
            words[window_start : window_end + len(item.answer)].tolist(),
            len(item.answer),
        )
        required_coverage = self.answered_coverage if has_answer else self.min_coverage
        return (
            (coverage, bool(is_verbatim), has_answer)
            if is_verbatim or coverage >= required_coverage
            else None
        )


def _ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(n)))
