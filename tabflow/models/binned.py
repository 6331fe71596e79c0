"""Blocks of binned training data, and the passes that tree learners run over them.

Spark bins the rows, aggregates the resulting duplicates and materializes the result once, even when fitting
one model per fold. As in MLlib's tree learners, passes run on a cached RDD to avoid query planning overhead.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from tabflow.functions.names import column
from tabflow.models.base import row_weight
from tabflow.models.bins import FeatureBins
from tabflow.models.trees import Tree
from tabflow.runtime.storage import delete_checkpoint, materialize
from tabflow.runtime.workers import with_gc_freeze

BLOCK_ROWS = 32_768
# Task startup costs more than aggregating a block, so target this many bytes per task, up to this many blocks.
PARTITION_BYTES = 4 << 20
PARTITION_BLOCKS = 64
# For nodes with at most this many rows, an extra pass costs more than it saves, regardless of block count.
PASS_ROWS = 131_072
# Limits lineage length: every task receives and deserializes all steps since the last checkpoint.
CHECKPOINT_EVERY = 10
# If a pass's partial aggregates exceed this in total, reduce them on executors, about REDUCER_BYTES per reducer.
LARGE_SUMMARY_BYTES = 64 << 10
REDUCER_BYTES = 4 << 20
# Combined size of a row's label, weight and margin.
_ROW_BYTES = 17


@dataclass
class Block:
    """Distinct rows of one fit in a deterministic order: a features-by-rows bin matrix plus per-row arrays."""

    fit: int
    number: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray

    def boosted(self, trees: dict[int, Tree]) -> "Block":
        return replace(self, margin=self.margin + trees[self.fit].predict(self.bins))


class ClassCounts(NamedTuple):
    """Total and positive training row counts for one fit."""

    n_rows: int
    n_pos: int


@dataclass(frozen=True)
class BinnedRows:
    """A materialized DataFrame of ``fit``, ``bins``, ``label`` and ``weight``.

    Fit ``i`` trains on all folds except ``i``. Without folds there is only fit 0, which trains on all rows.
    ``n_vectors`` is the maximum number of distinct vectors in any fit.
    """

    rows: DataFrame
    bins: FeatureBins
    classes: dict[int, ClassCounts]
    n_vectors: int

    @classmethod
    def of(
        cls,
        train: DataFrame,
        max_bins: int,
        fold_col: str | None = None,
        k: int = 1,
        max_rows: int | None = None,
    ) -> "BinnedRows":
        """Bin ``train``. If distinct binned vectors exceed ``max_rows``, hash-sample about that many rows per fit."""
        bins = FeatureBins.learn(train, max_bins)
        fold = column(fold_col) if fold_col else lit(-1)
        df = materialize(
            train.select(
                bins.encode(train), col("label").cast("int"), row_weight(train), fold
            )
            .toDF("bins", "label", "weight", "fold")
            .withColumn(
                "fit",
                explode(F.filter(lit(list(range(k))), lambda fit: fit != col("fold"))),
            )
            .groupBy("fit", "bins", "label")
            .agg(F.sum("weight").cast("bigint").alias("weight"))
        )
        classes, n_vectors = _compute_fit_stats(df, k)
        if max_rows and n_vectors > max_rows:
            fraction = max_rows / max(counts.n_rows for counts in classes.values())
            uniform = pmod(xxhash64("label", "bins"), lit(1 << 53)) / (1 << 53)
            df = materialize(
                df.withColumn(
                    "weight", floor(col("weight") * fraction + uniform)
                ).filter("weight > 0")
            )
            classes, n_vectors = _compute_fit_stats(df, k)
        return cls(df, bins, classes, n_vectors)

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.n_vectors / BLOCK_ROWS)

    @property
    def n_partitions(self) -> int:
        """Partition count that runs a pass in one task wave, or in full waves. Multi-block fits get at least two."""
        n_fits = len(self.classes)
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = n_fits * self.n_blocks
        n_bytes = n_fits * self.n_vectors * (len(self.bins.names) + _ROW_BYTES)
        waves = math.ceil(n_blocks / (cores * PARTITION_BLOCKS))
        min_partitions = math.ceil(n_blocks / max(self.n_blocks - 1, 1))
        return min(
            n_blocks,
            max(
                min_partitions, min(waves * cores, math.ceil(n_bytes / PARTITION_BYTES))
            ),
        )

    @contextmanager
    def distributed(self) -> Iterator["ClusterBlocks"]:
        """Yield the blocks of all fits, cached across the cluster until the context exits."""
        blocks = ClusterBlocks(
            self._blocks(self.n_partitions), self.bins, self.classes, self.n_vectors
        )
        try:
            yield blocks
        finally:
            blocks.release(keep=0)

    def side_by_side(self, train_fn: Callable[["TaskBlocks"], dict]) -> dict:
        """Train the fits in parallel, each within a single task. Only suitable for very small aggregated data."""
        bins, classes = self.bins, self.classes

        def train_partition(fit: int, blocks: Iterable[Block]) -> Iterable:
            return train_fn(TaskBlocks(list(blocks), bins, {fit: classes[fit]})).items()

        return (
            self._blocks(len(classes))
            .mapPartitionsWithIndex(train_partition)
            .collectAsMap()
        )

    def _blocks(self, partitions: int) -> RDD:
        """Build the block RDD. Row placement depends only on the data, so seeded sampling reproduces on any cluster."""
        # Co-locate adjacent blocks, mostly from one fit, so each task can combine their histograms map-side.
        partition_expr = f"int((bigint(fit) * {self.n_blocks} + block) * {partitions} div {self.n_blocks * len(self.classes)})"
        return (
            self.rows.withColumn(
                "block", pmod(xxhash64("bins"), lit(self.n_blocks)).cast("int")
            )
            .withColumn("place", expr(partition_expr))
            .repartitionById(partitions, "place")
            .groupBy("place", "fit", "block")
            .applyInArrow(
                _pack_block,
                "fit bigint, block bigint, bins binary, label binary, weight binary",
            )
            .rdd.map(_unpack_block)
        )


class TaskBlocks:
    """Blocks held in memory by a single task."""

    fits_lie_together = True

    def __init__(
        self, blocks: list[Block], bins: FeatureBins, classes: dict[int, ClassCounts]
    ):
        self._blocks = blocks
        self.bins = bins
        self.classes = classes

    def per_fit(self, compute: Callable[[list[Block]], Tree]) -> dict[int, Tree]:
        return {
            fit: compute([block for block in self._blocks if block.fit == fit])
            for fit in self.classes
        }

    def add_trees(self, trees: dict[int, Tree]) -> None:
        self._blocks = [block.boosted(trees) for block in self._blocks]


class ClusterBlocks:
    """Blocks distributed across the cluster. Periodic checkpoints limit recomputation after executor loss."""

    def __init__(
        self,
        blocks: RDD,
        bins: FeatureBins,
        classes: dict[int, ClassCounts],
        n_vectors: int,
    ):
        self.rdd = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.bins = bins
        self.classes = classes
        self._cached = [self.rdd]
        self._checkpointed = []
        self._n_rounds = 0
        self.n_vectors = n_vectors
        self.fits_lie_together = n_vectors <= BLOCK_ROWS
        self.rows_worth_a_pass = max(n_vectors // 2, PASS_ROWS)

    def per_fit(self, compute: Callable[[list[Block]], Tree]) -> dict[int, Tree]:
        """Compute one tree per fit in a single pass. Each fit must have exactly one block."""
        return dict(
            self._collect(self.rdd.map(lambda block: (block.fit, compute([block]))))
        )

    def sum(
        self,
        summarize: Callable[[Block], Iterable[tuple]],
        finalize: Callable,
        n_bytes: int,
    ) -> dict:
        """Sum block summaries by key in one pass and ``finalize`` each total. ``n_bytes`` is the size per block."""

        def reduce_partition(parts: Iterable[tuple]) -> list[tuple]:
            return [(key, finalize(key, total)) for key, total in _sum_by_key(parts)]

        n_tasks = self.rdd.getNumPartitions()
        partial_sums = self.rdd.mapPartitions(
            lambda blocks: _sum_by_key(part for b in blocks for part in summarize(b))
        )
        if n_bytes * n_tasks <= LARGE_SUMMARY_BYTES:
            return dict(reduce_partition(self._collect(partial_sums)))
        n_reducers = min(n_tasks, math.ceil(n_bytes * n_tasks / REDUCER_BYTES))
        return self._reduce(partial_sums.partitionBy(n_reducers), reduce_partition)

    def regroup(
        self,
        emit: Callable[[Block], Iterable[tuple]],
        finalize: Callable,
        loads: dict[Hashable, float],
    ) -> dict:
        """Group the parts emitted for each block by key in one pass and ``finalize`` each group.

        ``loads`` gives each key's size as a fraction of one task's capacity.
        """

        def reduce_partition(parts: Iterable[tuple]) -> list[tuple]:
            groups = {}
            for key, part in parts:
                groups.setdefault(key, []).append(part)
            return [(key, finalize(key, groups.pop(key))) for key in list(groups)]

        n_reducers = min(
            sum(load > 0 for load in loads.values()),
            self.rdd.context.defaultParallelism,
        )
        reducer_loads = np.zeros(max(n_reducers, math.ceil(sum(loads.values())), 1))
        reducer_ids = {}
        for key in sorted(loads, key=loads.get, reverse=True):
            reducer_ids[key] = int(reducer_loads.argmin())
            reducer_loads[reducer_ids[key]] += loads[key]
        return self._reduce(
            self.rdd.flatMap(emit).partitionBy(len(reducer_loads), reducer_ids.get),
            reduce_partition,
        )

    def add_trees(self, trees: dict[int, Tree]) -> None:
        """Update each row's margin with its fit's new tree. Evaluated lazily during the next pass."""
        boosted_rdd = with_gc_freeze(self.rdd).map(lambda block: block.boosted(trees))
        self.rdd = boosted_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(self.rdd)
        self._n_rounds += 1
        if self._n_rounds % CHECKPOINT_EVERY == 0:
            self.rdd.checkpoint()
            self._checkpointed.append(self.rdd)

    def release(self, keep: int) -> None:
        """Unpersist cached RDDs and delete checkpoints, retaining the latest ``keep`` of each."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            delete_checkpoint(self._checkpointed.pop(0))

    def _collect(self, results: RDD) -> list:
        collected = with_gc_freeze(results).collect()
        self.release(keep=1)
        return collected

    def _reduce(self, shuffled_rdd: RDD, reduce_partition: Callable) -> dict:
        results = self._collect(shuffled_rdd.mapPartitions(reduce_partition))
        # Clean up eagerly, or files from thousands of shuffles would accumulate until the driver runs GC.
        shuffled_rdd.cleanShuffleDependencies()
        return dict(results)


Blocks = ClusterBlocks | TaskBlocks


def _compute_fit_stats(rows: DataFrame, k: int) -> tuple[dict[int, ClassCounts], int]:
    """Return the class counts per fit and the maximum number of distinct vectors in any fit."""
    n_pos, n_neg = (
        F.sum(when(col("label") == label, col("weight")).otherwise(0))
        for label in (1, 0)
    )
    fit_stats = sorted(
        rows.groupBy("fit")
        .agg(F.sum("weight"), n_pos, n_neg, count_distinct("bins"))
        .collect()
    )
    if len(fit_stats) < k or any(
        n_pos + n_neg != n_rows for _, n_rows, n_pos, n_neg, _ in fit_stats
    ):
        raise ValueError("a model needs training rows, all labelled 0 or 1")
    return {stats[0]: ClassCounts(*stats[1:3]) for stats in fit_stats}, max(
        stats[-1] for stats in fit_stats
    )


def _sum_by_key(
    parts: Iterable[tuple[Hashable, np.ndarray]],
) -> Iterable[tuple[Hashable, np.ndarray]]:
    sums = {}
    for key, part in parts:
        sums[key] = sums[key] + part if key in sums else part
    return sums.items()


def _pack_block(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("bins", "ascending"), ("label", "ascending")])
    bins = np.frombuffer(b"".join(rows["bins"].to_numpy()), np.uint8).reshape(
        len(rows), -1
    )
    arrays = {
        "bins": bins.T,
        "label": rows["label"].to_numpy().astype(np.int8),
        "weight": rows["weight"].to_numpy(),
    }
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"fit": [key[1].as_py()], "block": [key[2].as_py()], **packed})


def _unpack_block(row) -> Block:
    label = np.frombuffer(row.label, np.int8)
    weight = np.frombuffer(row.weight, np.int64)
    bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(label))
    # Downcast the weights: every pass reads the whole block, and most weights fit in one byte.
    weight = weight.astype(np.min_scalar_type(-1 - np.abs(weight).max()))
    return Block(row.fit, row.block, bins, label, weight, np.zeros(len(label)))
