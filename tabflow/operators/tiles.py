"""Compute item co-occurrence counts using tiling.

Each group's items are split into blocks of bounded size, and a tile is a pair of blocks.
Tiles are distributed across the cluster, so no task ever holds or explodes an entire large group.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tabflow.operators.joins import lookup_join
from tabflow.operators.unions import union_all
from tabflow.runtime.session import parallelism
from tabflow.runtime.storage import ship_package

STRIP_ITEMS = 256
MATRIX_SIDE = 2048
MATRIX_GROUPS = 1024


def group_sizes(members: DataFrame) -> DataFrame:
    """Return the number of ``(group, item)`` rows per group as ``size``."""
    return members.groupBy("group").agg(count("item").alias("size"))


def count_tile_pairs(tiles: DataFrame, rows: str, columns: str) -> DataFrame:
    """Count ``(item, neighbour)`` pairs from two bounded arrays as ``n``, with map-side partial aggregation."""
    return (
        tiles.select(explode(rows).alias("item"), columns)
        .select("item", explode(columns).alias("neighbour"))
        .groupBy("item", "neighbour")
        .agg(count("*").alias("n"))
    )


def shared_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the groups containing both an ``item`` from ``left`` and a ``neighbour`` from ``right`` as ``n``.

    Both inputs must be distinct ``(group, item)`` rows. Cost scales with the number of co-occurrences.
    """

    def split_into_blocks(members: DataFrame) -> DataFrame:
        block_id = pmod(xxhash64("item"), ceil(col("size") / STRIP_ITEMS))
        with_sizes = lookup_join(members, group_sizes(members), "group")
        return with_sizes.groupBy("group", block_id).agg(collect_list("item"))

    return count_tile_pairs(
        _join_strips(split_into_blocks(left), split_into_blocks(right)),
        "items",
        "neighbours",
    )


def top_shared_groups(
    left: DataFrame,
    right: DataFrame,
    n_items: int,
    n_groups: int,
    required_pairs: DataFrame,
    limit: int,
) -> DataFrame:
    """Compute the top and required pairs of :func:`shared_groups` for dense data, where most pairs co-occur.

    Blocks of the ``n_items`` items are multiplied as binary matrices, which is hundreds of times faster than
    counting pairs as rows. Each product covers a shard of about ``MATRIX_GROUPS`` of the ``n_groups`` groups.
    The partial products are then summed, with each block split into as many row bands as there are shards.
    Each band returns only ``required_pairs`` and the top ``limit`` pairs per item, ranked by ``n ** 2``
    divided by the neighbour's ``support``, an additional column of ``right``.
    """
    ship_package(left.sparkSession)
    n_blocks = n_items // MATRIX_SIDE + 1
    n_shards = n_groups // MATRIX_GROUPS + 1

    def hash_bucket(name: str, n_buckets: int) -> Column:
        return pmod(xxhash64(name), lit(n_buckets))

    def select_top_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_and_select_top_pairs(batches, limit)

    band = hash_bucket("item", n_blocks * n_shards).alias("band")
    tiles = _join_strips(
        left.groupBy("group", hash_bucket("item", n_blocks)).agg(
            collect_list(struct("item", band))
        ),
        right.groupBy("group", hash_bucket("item", n_blocks)).agg(
            collect_list(struct("item", "support"))
        ),
    ).withColumn("shard", hash_bucket("group", n_shards))
    n_partitions = parallelism(left.sparkSession)
    tile_keys = ["row", "column", "shard"]
    template = tiles.selectExpr(
        "shard AS band", "column", "items.item AS items", "neighbours", "X'' AS counts"
    )
    products = (
        tiles.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_multiply, template.schema.toNullable())
    )
    required = required_pairs.select(
        "item", "neighbour", band, hash_bucket("neighbour", n_blocks).alias("column")
    )
    bands = (
        union_all([products, required])
        .repartition(n_partitions, "band", "column")
        .groupBy("band", "column")
    )
    return bands.applyInArrow(
        select_top_pairs,
        required_pairs.withColumn("n", lit(0).cast("bigint")).schema.toNullable(),
    )


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the top ``k`` scores per row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _join_strips(left_blocks: DataFrame, right_blocks: DataFrame) -> DataFrame:
    """Cross join the blocks within each group. The join key includes a block ID to spread groups across tasks."""
    rows = left_blocks.toDF("group", "row", "items")
    columns = right_blocks.toDF("group", "column", "neighbours")
    column_ids = columns.groupBy("group").agg(collect_list("column").alias("facing"))
    replicated = lookup_join(rows, column_ids, "group", "inner").withColumn(
        "column", explode("facing")
    )
    # Tiles are small until exploded, so set an explicit partition count to prevent coalescing.
    repartitioned = replicated.drop("facing").repartition(
        parallelism(rows.sparkSession), "group", "column"
    )
    return repartitioned.join(columns.hint("merge"), ["group", "column"])


def _multiply(tiles: pa.Table) -> pa.Table:
    """Count co-occurrences between two item blocks in one shard, returning a ``counts`` matrix per band."""
    left, right = (tiles[side].combine_chunks() for side in ("items", "neighbours"))
    items = _members([left.flatten()])
    neighbours = _members([right.flatten()])

    def build_incidence_matrix(
        item_lists: pa.Array, members: pa.StructArray
    ) -> np.ndarray:
        matrix = np.zeros((len(item_lists), len(members)), np.float32)
        matrix[
            pc.list_parent_indices(item_lists), _places(item_lists.flatten(), members)
        ] = 1
        return matrix

    pair_counts = (
        build_incidence_matrix(left, items).T
        @ build_incidence_matrix(right, neighbours)
    ).astype(np.int32)
    item_bands = items.field("band").to_numpy()
    bands, band_sizes = np.unique(item_bands, return_counts=True)
    sort_indices = np.argsort(item_bands)
    end_offsets = np.cumsum(band_sizes)
    repeat_indices = np.zeros(len(bands), int)
    return pa.table(
        {
            "band": bands,
            "column": tiles["column"].take(repeat_indices),
            "items": pa.ListArray.from_arrays(
                [0, *end_offsets], items.field("item").take(sort_indices)
            ),
            "neighbours": pa.ListArray.from_arrays(
                [0, len(neighbours)], neighbours
            ).take(repeat_indices),
            "counts": [
                counts.tobytes()
                for counts in np.split(pair_counts[sort_indices], end_offsets[:-1])
            ],
        }
    )


def _sum_and_select_top_pairs(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum a band's partial products, then yield the top-scoring and required pairs."""
    total, required_batches = None, []
    for batch in batches:
        required_batches.append(
            batch.filter(batch["counts"].is_null()).select(["item", "neighbour"])
        )
        products = batch.filter(batch["counts"].is_valid())
        for items, neighbours, counts in zip(
            *products.select(["items", "neighbours", "counts"]).columns
        ):
            matrix = (
                np.frombuffer(counts.as_buffer(), np.int32)
                .reshape(len(items), -1)
                .astype(np.int64)
            )
            product = _Counts(items.values, neighbours.values, matrix)
            total = total.plus(product) if total else product
    if total:
        (items, neighbours, pair_counts), required = total, pa.Table.from_batches(
            required_batches
        )
        mask = top_k_mask(
            pair_counts.astype(float) ** 2 / neighbours.field("support").to_numpy(),
            limit,
        )
        indices = [
            pc.index_in(required["item"], items),
            pc.index_in(required["neighbour"], neighbours.field("item")),
        ]
        mask[
            tuple(
                index.to_numpy()
                for index in pa.table(indices, ["row", "column"]).drop_null()
            )
        ] = True
        rows, columns = np.nonzero(mask & (pair_counts > 0))
        output_arrays = [
            items.take(rows),
            neighbours.field("item").take(columns),
            pair_counts[rows, columns],
        ]
        yield pa.record_batch(output_arrays, ["item", "neighbour", "n"])


class _Counts(NamedTuple):
    """Co-occurrence matrix with a row per item and a column per neighbour. Neighbours are sorted ascending."""

    items: pa.Array
    neighbours: pa.StructArray
    matrix: np.ndarray

    def plus(self, other: "_Counts") -> "_Counts":
        items = pa.concat_arrays([self.items, other.items]).unique()
        neighbours = _members([self.neighbours, other.neighbours])
        matrix = np.zeros((len(items), len(neighbours)), np.int64)
        for part in (self, other):
            matrix[
                np.ix_(
                    pc.index_in(part.items, items), _places(part.neighbours, neighbours)
                )
            ] += part.matrix
        return _Counts(items, neighbours, matrix)


def _members(arrays: list[pa.StructArray]) -> pa.StructArray:
    """Concatenate and deduplicate struct arrays, sorting by ``item`` in ascending order."""
    members = pa.Table.from_struct_array(pa.concat_arrays(arrays))
    return (
        members.group_by(members.column_names)
        .aggregate([])
        .sort_by("item")
        .to_struct_array()
        .combine_chunks()
    )


def _places(values: pa.StructArray, members: pa.StructArray) -> pa.Array:
    return pc.index_in(values.field("item"), members.field("item"))
