"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Each document is reduced to a digest of its n-gram set and one hash per band. Documents with equal
   sets are exact duplicates, and only the one with the smallest id, their *representative*, is compared.
2. A shuffle on the band hashes finds the buckets shared by multiple representatives.
3. Representatives connected by buckets are grouped (the ``home`` column) and split into bounded blocks.
   A *tile* is two blocks that share a bucket, or a block with itself; each candidate pair is in exactly one.
4. A task verifies all pairs in a tile against their full n-gram sets with one matrix product.

Candidate pairs are never materialized as rows and bucket sizes are not capped. A large group of
near-duplicates has quadratically many tiles, most of which are pruned by two exact optimizations.
Deduplication only needs connectivity, so it first links the group using a ring of tiles. Link counting
first finds the members close enough to the group's centroid that they must form a clique. The remaining
members are still compared with all their candidates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tabflow.functions.names import column
from tabflow.llm.arrays import (
    Batches,
    run_start_mask,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    text_slices,
)
from tabflow.llm.components import connected_components, find_local_roots
from tabflow.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    prepare_executors,
    store,
    materialize_with_cleanup,
    temp_column_name,
)
from tabflow.llm.words import all_but_space, hash_words
from tabflow.operators.joins import lookup_join
from tabflow.operators.unions import union_all
from tabflow.runtime.session import repartition_if_needed

_SKETCH_SCHEMA = "doc_id bigint, digest binary, n_ngrams bigint, bands array<bigint>"
_LINK_COUNT_SCHEMA = "node bigint, root bigint, n_links bigint"
# Number of a tile's shared n-grams in each chunk of the matrix product.
_COLUMNS = 4096
# For groups with at least this many blocks, a ring of tiles is much cheaper than all tiles.
_LARGE_BUCKET_BLOCKS = 8
# Number of pivot documents whose majority n-grams form a group's centroid. Any centroid gives the same links.
_PIVOT_DOCS = 7


class Banding(NamedTuple):
    """LSH parameters for a MinHash signature of ``bands`` times ``rows`` hashes."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs exactly at the threshold."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


class SimilarPairs(NamedTuple):
    """``pairs`` has ``left_id < right_id`` and ``jaccard``; ``members`` has ``doc_id`` and ``representative``."""

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is lowercased and split on whitespace; n-grams are compared by 64-bit hashes. A text with fewer
    than ``n`` words yields one n-gram. A null, empty or blank text yields none and never matches. Rows
    with the same id are deduplicated, keeping the text that sorts last. Rows with a null id are excluded
    from matching. Empty input produces empty results.

    ``block_docs`` and ``block_ngrams`` limit how much data a task verifies at once.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_docs: int = 512
    block_ngrams: int = 1 << 19
    seed: int = 0

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError("n is at least 1, and threshold lies above 0 and up to 1")

    def classes(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the connected component and link count of each ``doc_id``.

        ``class_id`` is the smallest id in the component. ``n_links`` includes exact duplicates.
        """
        texts = deduplicate_by_id(
            select_id_and_text(docs, id_col, text_col), "doc_id", "text"
        )
        return materialize_with_cleanup(
            docs.sparkSession, partial(self._classes, texts)
        )

    def pairs(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> SimilarPairs:
        """Return all similar pairs of representatives, and each document's representative."""
        texts = deduplicate_by_id(
            select_id_and_text(docs, id_col, text_col), "doc_id", "text"
        )
        members = self._members(texts)
        tile_assignments = _build_all_tiles(*self._candidates(members))
        pairs = self._verify(
            texts,
            tile_assignments,
            _to_pair_table,
            "left_id bigint, right_id bigint, jaccard double",
        )
        return SimilarPairs(pairs, members.select("doc_id", "representative"))

    def keep_one_per_class(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate to the smallest id per connected component, preserving null-id rows and all columns."""
        docs, duplicate_id_col = deduplicate_by_id(
            docs, id_col, text_col
        ), temp_column_name(docs)
        duplicate_ids = materialize_with_cleanup(
            docs.sparkSession,
            partial(self._later_members, select_id_and_text(docs, id_col, text_col)),
        )
        ids_to_drop = broadcast_if_small(
            duplicate_ids.toDF(duplicate_id_col), row_bytes=32
        )
        return docs.join(
            ids_to_drop, column(id_col) == col(duplicate_id_col), "left_anti"
        )

    def _classes(self, texts: DataFrame) -> DataFrame:
        members = self._members(texts)
        bucket_entries, doc_groups = self._candidates(members)
        large_groups = doc_groups.filter(col("n_blocks") >= _LARGE_BUCKET_BLOCKS)
        cliques = []
        if large_groups.count():
            cliques.append(self._cliques(texts, large_groups))
            doc_groups = self._set_apart(doc_groups, cliques[0])
        link_counts = union_all(
            [
                *cliques,
                self._verify(
                    texts,
                    _build_all_tiles(bucket_entries, doc_groups),
                    _to_link_counts,
                    _LINK_COUNT_SCHEMA,
                ),
            ]
        )
        node_stats = (
            link_counts.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(_find_component_roots(link_counts), "node", "left")
        )
        return lookup_join(
            members,
            node_stats.withColumnRenamed("node", "representative"),
            "representative",
        ).select(
            "doc_id",
            coalesce("root", "representative").alias("class_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )

    def _later_members(self, texts: DataFrame) -> DataFrame:
        """Return the duplicate ids: all but the smallest id in each connected component."""
        members, edge_dfs = self._members(texts), []
        bucket_entries, doc_groups = self._candidates(members)
        large_groups = doc_groups.filter(col("n_blocks") >= _LARGE_BUCKET_BLOCKS)
        if large_groups.count():
            edge_dfs.append(
                store(
                    _find_component_roots(
                        self._verify(
                            texts,
                            _build_ring_tiles(large_groups),
                            _to_link_counts,
                            _LINK_COUNT_SCHEMA,
                        )
                    )
                )
            )
            large_components = (
                edge_dfs[0]
                .groupBy("root")
                .count()
                .filter(col("count") >= self.block_docs)
            )
            doc_groups = self._set_apart(
                doc_groups,
                lookup_join(edge_dfs[0], large_components, "root", "left_semi"),
            )
        edge_dfs.append(
            self._verify(
                texts,
                _build_all_tiles(bucket_entries, doc_groups),
                _to_link_counts,
                _LINK_COUNT_SCHEMA,
            )
        )
        exact_duplicates = members.filter("doc_id != representative").select("doc_id")
        return exact_duplicates.union(
            _find_component_roots(union_all(edge_dfs)).select("node")
        )

    def _cliques(self, texts: DataFrame, large_groups: DataFrame) -> DataFrame:
        """Return the members near each group's centroid, with their clique's smallest id and their link counts.

        Jaccard distance satisfies the triangle inequality, so documents within half the maximum distance
        of the same n-gram set are all linked to each other.
        """
        blocks = texts.join(
            broadcast_if_small(
                store(_replicate_pivot_docs(large_groups)), row_bytes=64
            ),
            "doc_id",
        ).groupBy("block")
        clique_members = store(
            blocks.applyInArrow(lambda block: self._near_centre(block), "doc_id bigint")
        )
        clique_members = large_groups.join(clique_members, "doc_id")
        cliques = clique_members.groupBy("home").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("size")
        )
        return store(
            lookup_join(clique_members, cliques, "home").selectExpr(
                "doc_id AS node", "root", "size - copies AS n_links"
            )
        )

    def _set_apart(self, doc_groups: DataFrame, components: DataFrame) -> DataFrame:
        """Move each ``root``'s ``node`` ids to their own group, marked connected to skip comparisons within it."""
        new_group = struct(
            coalesce("root", "home.id").alias("id"),
            isnotnull("root").alias("is_connected"),
        )
        joined = doc_groups.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return self._in_blocks(joined.withColumn("home", new_group))

    def _members(self, texts: DataFrame) -> DataFrame:
        """Compute each document's ``bands``, ``n_ngrams``, ``representative`` and number of ``copies``."""
        prepare_executors(texts.sparkSession)
        sketch_fn = partial(
            self._sketch,
            Banding.for_recall(self.threshold, self.recall, self.max_hashes),
        )
        sketches = store(
            repartition_if_needed(texts.filter(col("doc_id").isNotNull())).mapInArrow(
                sketch_fn, _SKETCH_SCHEMA
            )
        )
        digest_groups = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), count("*").alias("copies")
        )
        return store(lookup_join(sketches, digest_groups, "digest").drop("digest"))

    def _candidates(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the bucket entries and group assignments of representatives that share an LSH bucket."""
        representatives = members.filter("doc_id = representative")
        bucket_entries = representatives.select(
            "doc_id", explode("bands").alias("bucket")
        )
        bucket_stats = bucket_entries.groupBy("bucket").agg(
            F.min("doc_id").alias("home"), count("*").alias("size")
        )
        bucket_entries = store(
            lookup_join(
                bucket_entries,
                bucket_stats.filter("size > 1").drop("size"),
                "bucket",
                "inner",
            )
        )

        # Group by the smallest id within two bucket hops. Any grouping is correct, but locality means fewer tiles.
        min_group_id = F.min("home").alias("home")
        doc_groups = bucket_entries.groupBy("doc_id").agg(min_group_id)
        bucket_entries = bucket_entries.drop("home")
        bucket_groups = (
            bucket_entries.join(doc_groups, "doc_id")
            .groupBy("bucket")
            .agg(min_group_id)
        )
        group = struct(F.min("home").alias("id"), lit(False).alias("is_connected"))
        doc_groups = (
            lookup_join(bucket_entries, bucket_groups, "bucket")
            .groupBy("doc_id")
            .agg(group.alias("home"))
        )
        return bucket_entries, self._in_blocks(
            doc_groups.join(representatives, "doc_id")
        )

    def _in_blocks(self, doc_groups: DataFrame) -> DataFrame:
        """Hash-partition each group's documents into ``n_blocks`` blocks, indexed by ``part``."""
        doc_groups = doc_groups.select("doc_id", "copies", "n_ngrams", "home")
        required_blocks = greatest(
            count("*") / self.block_docs, F.sum("n_ngrams") / self.block_ngrams
        )
        with_block_counts = lookup_join(
            doc_groups,
            doc_groups.groupBy("home").agg(ceil(required_blocks).alias("n_blocks")),
            "home",
        )
        return store(
            with_block_counts.withColumn("part", pmod(xxhash64("doc_id"), "n_blocks"))
        )

    def _verify(
        self,
        texts: DataFrame,
        tile_assignments: DataFrame,
        output_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Join texts to their tiles, apply ``output_fn`` to each tile's similar pairs and materialize the result."""

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            return output_fn(tile, *self._links(tile))

        tiles = texts.join(
            broadcast_if_small(store(tile_assignments), row_bytes=64), "doc_id"
        )
        return store(
            tiles.groupBy("low_block", "high_block").applyInArrow(verify_tile, schema)
        )

    def _ngram_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        word_hashes, offsets = hash_words(texts, all_but_space)
        # Zero padding stops n-grams from crossing text boundaries and completes texts shorter than n words.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], self.n), 0)
        hashes = np.zeros(len(padded) - self.n, np.uint64)
        for shift in range(self.n):
            hashes = (
                hashes * np.uint64(0x100000001B3) + padded[shift : shift + len(hashes)]
            )
        hashes, n_words = mix64(hashes), np.diff(offsets)
        starts = offsets[:-1] + self.n * np.arange(len(texts))
        ends = starts + np.maximum(n_words - self.n + 1, n_words > 0)
        sorted_ngrams = (
            np.sort(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return [ngrams[run_start_mask(ngrams)] for ngrams in sorted_ngrams]

    def _sets_of(self, docs: pa.Table) -> list[np.ndarray]:
        return [
            ngrams
            for batch in text_slices(docs.to_batches())
            for ngrams in self._ngram_sets(batch["text"])
        ]

    def _sketch(self, banding: Banding, batches: Batches) -> Batches:
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=banding, dtype=np.uint64
            )
            | 1
        )
        for batch in text_slices(batches):
            ngram_sets = self._ngram_sets(batch["text"])
            sizes = np.array([len(ngrams) for ngrams in ngram_sets])
            values, starts = (
                np.concatenate(ngram_sets).astype(np.uint32) | 1,
                lengths_to_offsets(sizes[sizes > 0])[:-1],
            )
            minhashes = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers.astype(np.uint32).flat
            ]
            bands = (np.transpose(minhashes).reshape(-1, *banding) * multipliers).sum(
                axis=2
            )
            # Texts without words use their id as the digest, so they are never treated as duplicates.
            digests = [
                xxhash.xxh3_128_digest(ngrams) if len(ngrams) else doc_id.tobytes()
                for ngrams, doc_id in zip(ngram_sets, batch["doc_id"].to_numpy())
            ]
            bands = list_array(
                bands.view(np.int64).ravel(), (sizes > 0) * banding.bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "n_ngrams": sizes,
                    "bands": bands,
                }
            )

    def _links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarity of each matching pair with one document from each block."""
        ngram_sets = self._sets_of(tile)
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        block_ids = tile["block"].to_numpy()
        low_rows, high_rows = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low_block", "high_block")
        )
        n_shared = _intersection_sizes(ngram_sets, low_rows, high_rows)
        similarity = n_shared / (sizes[low_rows, None] + sizes[high_rows] - n_shared)
        low_idx, high_idx = np.nonzero(similarity >= self.threshold)
        left = low_rows[low_idx]
        right = high_rows[high_idx]
        unique_mask = (left < right) | (block_ids[left] != block_ids[right])
        return (
            left[unique_mask],
            right[unique_mask],
            similarity[low_idx, high_idx][unique_mask],
        )

    def _near_centre(self, block: pa.Table) -> pa.Table:
        """Return the ids of block members within half the maximum distance of the pivot documents' centroid."""
        pivots = block.filter(pc.field("on_panel"))
        members = block.filter(~pc.field("on_panel"))
        ngrams, doc_freqs = np.unique(
            np.concatenate([np.empty(0, np.uint64), *self._sets_of(pivots)]),
            return_counts=True,
        )
        centroid = ngrams[2 * doc_freqs > len(pivots)]
        ngram_sets = self._sets_of(members)
        n_shared = np.array(
            [
                len(np.intersect1d(ngram_set, centroid, assume_unique=True))
                for ngram_set in ngram_sets
            ]
        )
        similarity = n_shared / (
            np.array([len(ngram_set) for ngram_set in ngram_sets])
            + len(centroid)
            - n_shared
        )
        return members.select(["doc_id"]).filter(similarity > (1 + self.threshold) / 2)


def _build_all_tiles(bucket_entries: DataFrame, doc_groups: DataFrame) -> DataFrame:
    """Pair each document with every block of every group it shares a bucket with, unless already connected."""
    group_entries = bucket_entries.join(doc_groups, "doc_id")
    target_groups = group_entries.select(
        "bucket", col("home").alias("host"), col("n_blocks").alias("host_blocks")
    ).distinct()
    comparisons = (
        lookup_join(group_entries, target_groups, "bucket")
        .filter("home != host OR NOT home.is_connected")
        .drop("bucket")
        .distinct()
    )
    return _assign_docs_to_tiles(
        comparisons.withColumn(
            "host_part", explode(expr("sequence(0L, host_blocks - 1)"))
        )
    )


def _build_ring_tiles(doc_groups: DataFrame) -> DataFrame:
    """Pair each document with its own block and the two adjacent blocks."""
    adjacent_parts = array(
        *[pmod(col("part") + offset, "n_blocks") for offset in (-1, 0, 1)]
    )
    return _assign_docs_to_tiles(
        doc_groups.withColumns(
            {"host": col("home"), "host_part": explode(adjacent_parts)}
        )
    )


def _replicate_pivot_docs(large_groups: DataFrame) -> DataFrame:
    """Assign each document to its block, and replicate each group's pivot documents to all of its blocks."""
    first_blocks = large_groups.filter(col("part") < _PIVOT_DOCS).groupBy(
        "home", "n_blocks", "part"
    )
    pivots = first_blocks.agg(F.min("doc_id").alias("doc_id"))
    pivots = pivots.withColumn("part", explode(expr("sequence(0L, n_blocks - 1)")))
    block = xxhash64("home", "part").alias("block")
    members = large_groups.select("doc_id", block, lit(False).alias("on_panel"))
    return members.union(pivots.select("doc_id", block, lit(True)))


def _assign_docs_to_tiles(comparisons: DataFrame) -> DataFrame:
    """Return one row per document and tile in which it is compared."""
    source_block = xxhash64("home", "part")
    target_block = xxhash64("host", "host_part")
    tile = least(source_block, target_block).alias("low_block"), greatest(
        source_block, target_block
    ).alias("high_block")
    return comparisons.select("doc_id", "copies", source_block.alias("block"), *tile)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.filter("node != root").select("node", "root"))


def _intersection_sizes(
    ngram_sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the sets indexed by ``rows`` and ``columns``.

    Entries that compare a set with itself are not valid, as values found in only one set are skipped.
    """
    values = np.concatenate(ngram_sets)
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = lengths_to_segment_ids([len(ngrams) for ngrams in ngram_sets])[
        order[is_shared]
    ]
    value_ids = np.cumsum(is_run_start[is_shared]) - 1
    sizes = np.zeros((len(rows), len(columns)))
    n_values = int(is_run_start[is_shared].sum())
    for chunk_idx in range(math.ceil(n_values / _COLUMNS)):
        chunk = slice(
            *np.searchsorted(
                value_ids, [chunk_idx * _COLUMNS, (chunk_idx + 1) * _COLUMNS]
            )
        )
        incidence = np.zeros((len(ngram_sets), min(_COLUMNS, n_values)), np.float32)
        incidence[set_ids[chunk], value_ids[chunk] % _COLUMNS] = 1
        sizes += incidence[rows] @ incidence[columns].T
    return sizes


def _to_pair_table(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    return pa.table(
        {
            "left_id": ids[np.minimum(left, right)],
            "right_id": ids[np.maximum(left, right)],
            "jaccard": similarity,
        }
    )


def _to_link_counts(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked document's component root (smallest id) and link count within the tile."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    link_counts = pa.table(
        {
            "node": ids,
            "root": ids[find_local_roots(left, right, len(ids))],
            "n_links": n_links.astype(int),
        }
    )
    return link_counts.filter(n_links > 0)
