"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Rows are hash-partitioned into shards by id, so duplicate vectors are distributed evenly. Each task
processes one shard and one block of queries. It retrieves every code within an increasing Hamming radius,
rescores the candidates on their original vectors, and stops once a larger radius is unlikely to find a
better match. Buckets and candidate lists are never truncated.

Shards are searched in waves of increasing size. A query's current k-th best result sets its score threshold
(the ``bar`` column) for the next wave. A higher threshold reduces the radius, and tasks only emit rows that
pass it, so a wave returns about as many rows per query whether it has seven shards or thousands.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tabflow.functions.names import column
from tabflow.llm.arrays import (
    binary_array,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tabflow.llm.frames import (
    deduplicate_by_id,
    prepare_executors,
    store,
    materialize_with_cleanup,
)
from tabflow.llm.hamming import MultiIndex, compute_binary_codes, learn_rotation
from tabflow.runtime.session import literal_table

# Number of (query, row) pairs per batch, and vector components per scoring step (sized to fit the CPU cache).
_PAIRS, _SCORED_VALUES = 1 << 20, 1 << 16
# The total number of searched shards grows by this factor with each wave.
_WAVE_GROWTH_FACTOR = 8
_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


class _TopKBuffer:
    """Running top ``k`` rows of a shard that pass each query's threshold. The shard must be sorted by id."""

    def __init__(
        self,
        block: pa.RecordBatch | pa.Table,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        self.query_ids = block["vec_id"].to_numpy()
        self.queries = _matrix(block["vector"], vectors.shape[1])
        self.bars = block["bar"].fill_null(-np.inf).to_numpy()
        self._bar_ids = block["bar_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(block), k), -np.inf)
        self._rows = np.full((len(block), k), -1)

    def offer(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        scores = np.empty(len(row_idx))
        step = max(1, _SCORED_VALUES // self.vectors.shape[1])
        for chunk in (
            slice(start, start + step) for start in range(0, len(row_idx), step)
        ):
            # Unlike a matrix product, this gives identical vectors exactly equal scores.
            scores[chunk] = (
                self.queries.take(query_idx[chunk], 0)
                * self.vectors.take(row_idx[chunk], 0)
            ).sum(axis=1)
        eligible = (scores >= self.scores[query_idx, -1]) & (
            self.ids[row_idx] != self.query_ids[query_idx]
        )
        eligible &= np.where(
            scores == self.bars[query_idx],
            self.ids[row_idx] <= self._bar_ids[query_idx],
            scores > self.bars[query_idx],
        )
        candidates = query_idx[eligible], row_idx[eligible], scores[eligible]
        query_idx, row_idx, scores = map(np.concatenate, zip(self._held(), candidates))
        order = np.lexsort((row_idx, -scores, query_idx))
        ranks = concat_ranges(0, find_runs(run_start_mask(query_idx[order]))[1])
        top_k = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self._rows[query_idx[top_k], ranks], self.scores[query_idx[top_k], ranks] = (
            row_idx[top_k],
            scores[top_k],
        )

    def result(self) -> pa.Table:
        query_idx, row_idx, scores = self._held()
        return pa.table(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": self.ids[row_idx],
                "score": scores,
            }
        )

    def _held(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_filled = self._rows >= 0
        return np.nonzero(is_filled)[0], self._rows[is_filled], self.scores[is_filled]


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id``, ``vector``, ``code`` and ``shard``, and the rotation used for encoding."""

    rows: DataFrame
    rotation: np.ndarray
    n_shards: int
    shard_rows: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        *,
        bits: int = 64,
        fit_rows: int = 8192,
        shard_bytes: int = 16 << 20,
        min_shards: int = 8,
        seed: int = 0,
    ) -> "VectorIndex":
        """Learn a rotation on a hash-based sample of at most ``fit_rows`` rows, then index all rows.

        Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
        or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
        are zero-padded. Other columns are ignored. ``bits`` must be a positive multiple of 64.
        """
        if bits <= 0 or bits % 64:
            raise ValueError("bits is a positive multiple of 64")
        prepare_executors(df.sparkSession)
        valid_df = _select_valid_vectors(df, id_col, vector_col)
        n_rows, dim = valid_df.agg(
            count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        sample = (
            valid_df.orderBy(xxhash64("vec_id", lit(seed))).limit(fit_rows).toArrow()
        )
        rotation = learn_rotation(
            np.unique(_matrix(sample["vector"], dim), axis=0), bits, seed
        )

        @arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                codes = compute_binary_codes(_matrix(vectors, dim), rotation)
                yield binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )

        shard_rows = max(1, shard_bytes // (8 * dim))
        n_shards = max(min_shards, math.ceil(n_rows / shard_rows))
        shard = pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
        return cls(
            store(valid_df.withColumns({"code": encode("vector"), "shard": shard})),
            rotation,
            n_shards,
            shard_rows,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        recall: float = 0.95,
    ) -> DataFrame:
        """Return up to ``k`` approximate neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision inner product, ties are broken by the smaller id, and the row with
        the query's own id is excluded. Queries are filtered and deduplicated in the same way as indexed rows.

        Two vectors at angle θ differ in each bit with probability θ / π. The radius is set so that a
        row at the score cutoff is retrieved with probability ``recall``, and higher-scoring rows more often.
        """
        rotation = self.rotation
        z_score = NormalDist().inv_cdf(recall)
        # Rows are sharded at random, so a shard rarely contains more than this many of a query's top k.
        k_per_shard = min(
            k, max(1, math.ceil(_binomial_quantile(k, 1 / self.n_shards, z_score)))
        )

        def make_searcher(
            shard: pa.Table, vectors: np.ndarray
        ) -> Callable[[_TopKBuffer], None]:
            codes = np.frombuffer(
                b"".join(shard["code"].to_pylist()), np.uint64
            ).reshape(len(shard), -1)
            index = MultiIndex(codes)
            max_norm = np.linalg.norm(vectors, axis=1).max()

            def search_batch(top_k: _TopKBuffer) -> None:
                radius = np.full(len(top_k.queries), index.bits)
                max_scores = np.linalg.norm(top_k.queries, axis=1) * max_norm
                for query_idx, row_idx in index.probe(
                    compute_binary_codes(top_k.queries, rotation), radius
                ):
                    top_k.offer(query_idx, row_idx)
                    has_k_results = np.isfinite(
                        np.maximum(top_k.bars, top_k.scores[:, -1])
                    )
                    thresholds = np.maximum(
                        top_k.bars, top_k.scores[:, k_per_shard - 1]
                    )
                    cosine = np.nan_to_num(
                        thresholds[has_k_results] / max_scores[has_k_results], nan=-1
                    ).clip(-1, 1)
                    required_radius = np.ceil(
                        _binomial_quantile(
                            index.bits, np.arccos(cosine) / np.pi, z_score
                        )
                        - 0.5
                    )
                    radius[has_k_results] = np.minimum(
                        radius[has_k_results], required_radius
                    )

            return search_batch

        queries = _select_valid_vectors(queries, id_col, vector_col)
        return materialize_with_cleanup(
            queries.sparkSession, partial(self._nearest, queries, k, make_searcher)
        )

    def search_exactly(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search` that scores every row. Used to measure recall."""

        def search_batch(top_k: _TopKBuffer) -> None:
            scores = top_k.queries @ top_k.vectors.T
            thresholds = np.sort(scores, axis=1)[:, -(k + 1) :][:, :1]
            top_k.offer(*np.nonzero(scores >= thresholds - 1e-9 * np.abs(thresholds)))

        queries = _select_valid_vectors(queries, id_col, vector_col)
        return materialize_with_cleanup(
            queries.sparkSession,
            partial(self._nearest, queries, k, lambda shard, vectors: search_batch),
        )

    def _nearest(
        self, queries: DataFrame, k: int, make_searcher: Callable
    ) -> DataFrame:
        """Search the shards one wave at a time, merging each wave's candidates into the running top ``k``."""
        queries, neighbours = store(queries), literal_table(
            queries.sparkSession, [], _NEIGHBOUR_SCHEMA
        )
        n_blocks = max(1, math.ceil(queries.count() / self.shard_rows))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        for wave in _shard_waves(self.n_shards):
            neighbours = store(neighbours) if wave.start else neighbours
            thresholds = (
                neighbours.filter(col("rank") == k)
                .select("query_id", "score", "vec_id")
                .toDF("vec_id", "bar", "bar_id")
            )
            candidates = self._search_wave(
                queries.join(thresholds, "vec_id", "left"),
                n_blocks,
                wave,
                k,
                make_searcher,
            )
            ranked = candidates.union(neighbours.drop("rank")).select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            neighbours = ranked.filter(col("rank") <= k)
        return neighbours

    def _search_wave(
        self,
        queries: DataFrame,
        n_blocks: int,
        wave: range,
        k: int,
        make_searcher: Callable,
    ) -> DataFrame:
        """Cogroup every query block with every shard in the wave, and search each pair."""
        dim = len(self.rotation)

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            vectors = _matrix(shard["vector"], dim)
            results = [_TopKBuffer(block[:0], ids, vectors, k).result()]
            if len(shard):
                search_batch = make_searcher(shard, vectors)
                for batch in block.combine_chunks().to_batches(
                    max(1, _PAIRS // len(shard))
                ):
                    top_k = _TopKBuffer(batch, ids, vectors, k)
                    search_batch(top_k)
                    results.append(top_k.result())
            return pa.concat_tables(results)

        shards = self.rows.filter(col("shard").between(wave[0], wave[-1]))
        shards = shards.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        blocks = queries.withColumn(
            "shard", explode(sequence(lit(wave[0]), lit(wave[-1])))
        )
        blocks = blocks.withColumn("block", pmod(F.hash("vec_id"), lit(n_blocks)))
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[0]


def _shard_waves(n_shards: int) -> Iterator[range]:
    wave = range(1)
    while wave:
        yield wave
        wave = range(wave.stop, min(wave.stop * _WAVE_GROWTH_FACTOR, n_shards))


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("bigint").alias("vec_id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return deduplicate_by_id(vectors.filter(is_valid), "vec_id", "vector")


def _matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Truncated components would only multiply zeros."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _binomial_quantile(
    trials: int, probability: np.ndarray | float, z_score: float
) -> np.ndarray | float:
    return trials * probability + z_score * np.sqrt(
        trials * probability * (1 - probability)
    )
