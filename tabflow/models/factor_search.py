"""Top-k maximum inner product search without a full user-item cross join.

A dot product is bounded by the product of the two norms (Teflioudi et al. 2015). Items are bucketed into
*slabs* by descending norm. Every user is scored against the first slab, then only against slabs whose
upper bound reaches that user's k-th score. The result is exact.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import top_k_per_group, with_row_index
from tabflow.operators.tiles import top_k_mask
from tabflow.runtime.storage import materialize, materialize_all, ship_package

# Each search loads one slab of items and one shard of users, and scores the users in batches.
SLAB_ITEMS = 2048
SHARD_USERS = 100_000
BATCH_USERS = 256


def top_k_unseen_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    slab_size: int = SLAB_ITEMS,
) -> DataFrame:
    """Return each user's top ``k`` items as ``user``, ``item``, ``score`` and ``rank_no``, excluding ``seen`` pairs.

    ``users`` and ``items`` each have an id column and ``factors``. Ties are broken by ascending item id.
    """
    spark = users.sparkSession
    ship_package(spark)
    users = materialize(users.withColumn("slab", lit(0).cast("bigint")))
    user_norm, item_norm = _lengths(users)
    items = with_row_index(
        materialize(items.withColumn("length", item_norm)), [desc("length"), "item"]
    )
    items = items.withColumn("slab", expr(f"position div {slab_size}"))
    sorted_items = sort_array(collect_list(struct("item", "factors")))
    slabs, seen = materialize_all(
        items.groupBy("slab").agg(
            F.max("length").alias("longest"), sorted_items.alias("items")
        ),
        lookup_join(seen, items, "item", "inner")
        .groupBy("user", "slab")
        .agg(collect_set("item").alias("seen")),
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(users.count() / SHARD_USERS)
    )
    candidates = _search(users, slabs, seen, n_shards, k)

    # Safe to collect: one value per slab, or about a million at the maximum item count for factorisation.
    max_norms = np.sort(
        slabs.filter("slab > 0").select("longest").toArrow()["longest"].to_numpy()
    )
    if len(max_norms):
        candidates = materialize(candidates)
        requests = materialize(
            _find_candidate_slabs(
                users.withColumn("length", user_norm), candidates, max_norms, k
            )
        )
        candidates = candidates.union(_search(requests, slabs, seen, n_shards, k))
    return top_k_per_group(candidates, "user", [desc("score"), "item"], k)


def _lengths(users: DataFrame) -> tuple[Column, Column]:
    """Return user and item norm expressions in a basis that whitens the user factors.

    Scaling an axis for users and inversely for items preserves dot products. This tightens the bound
    considerably when one very active user skews all item factors in a direction irrelevant to other users.
    """
    rank = len(users.first().factors)
    gram_exprs = [
        f"sum(double(factors[{i}]) * factors[{j}])"
        for i in range(rank)
        for j in range(rank)
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(users.selectExpr(*gram_exprs).first(), (rank, rank))
    )
    scale = np.sqrt(eigenvalues.clip(max(eigenvalues.max() * 1e-8, 1e-30)))

    def build_norm_expr(basis: np.ndarray) -> Column:
        @arrow_udf("double")
        def compute_norm(factors: pa.Array) -> pa.Array:
            return pa.array(
                np.linalg.norm(
                    factors.flatten().to_numpy().reshape(-1, rank) @ basis, axis=1
                )
            )

        return compute_norm("factors")

    return build_norm_expr(eigenvectors / scale), build_norm_expr(eigenvectors * scale)


def _find_candidate_slabs(
    users: DataFrame, candidates: DataFrame, max_norms: np.ndarray, k: int
) -> DataFrame:
    """Return one row per user and remaining slab whose score bound reaches the user's current k-th score."""

    @arrow_udf("bigint")
    def count_candidate_slabs(required_norm: pa.Array) -> pa.Array:
        return pa.array(
            len(max_norms) - np.searchsorted(max_norms, required_norm.to_numpy())
        )

    kth_scores = candidates.groupBy("user").agg(
        when(count("*") == k, F.min("score")).alias("kth")
    )
    required_norm = coalesce(try_divide("kth", "length") * (1 - 1e-9), lit(0.0))
    slab = explode(sequence(lit(0), count_candidate_slabs(required_norm))).alias("slab")
    return (
        users.join(kth_scores, "user", "left")
        .select("user", "factors", slab)
        .filter("slab > 0")
    )


def _search(
    requests: DataFrame, slabs: DataFrame, seen: DataFrame, n_shards: int, k: int
) -> DataFrame:
    """Return the top ``k`` unseen items per ``(user, slab)``, replicating each slab to the shards that request it."""
    requests = requests.withColumn("shard", pmod(xxhash64("user"), lit(n_shards)))
    replicas = requests.select("slab", "shard").distinct().toDF("of", "shard_of")
    replicas = replicas.join(slabs, col("of") == col("slab")).select(
        "of", "shard_of", "items"
    )
    schema = seen.select(
        "user", col("seen")[0].alias("item"), lit(0.0).alias("score")
    ).schema
    return (
        requests.join(seen, ["user", "slab"], "left")
        .groupBy("slab", "shard")
        .cogroup(replicas.groupBy("of", "shard_of"))
        .applyInArrow(
            lambda shard, slab: _search_slab(shard, slab, k), schema.toNullable()
        )
    )


def _search_slab(shard: pa.Table, slab: pa.Table, k: int) -> pa.Table:
    item_ids, factors = slab["items"].combine_chunks().flatten().flatten()
    item_matrix = factors.flatten().to_numpy().reshape(len(item_ids), -1).astype(float)
    results = []
    for batch in shard.to_batches(BATCH_USERS):
        scores = (
            batch["factors"].flatten().to_numpy().reshape(len(batch), -1)
            @ item_matrix.T
        )
        seen_columns = pc.index_in(batch["seen"].flatten(), item_ids).to_numpy()
        scores[pc.list_parent_indices(batch["seen"]).to_numpy(), seen_columns] = -np.inf
        rows, columns = np.nonzero(top_k_mask(scores, k) & (scores > -np.inf))
        top_k = [
            batch["user"].take(rows),
            item_ids.take(columns),
            scores[rows, columns],
        ]
        results.append(pa.table(top_k, ["user", "item", "score"]))
    return pa.concat_tables(results)
