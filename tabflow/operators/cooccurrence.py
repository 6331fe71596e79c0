"""Exact top-k item neighbours by co-occurrence in groups, such as baskets or a user's daily views.

Generating item pairs is quadratic in group size, and a crawler's daily views can be huge. Pairs are
therefore generated only for *narrow* groups, at a bounded cost per row. *Wide* groups carry the same
weight but are counted separately. Items in exactly the same wide groups form a *cohort* and have
identical wide-group counts, so one *lead* item represents the cohort. Only its top ``k + 1`` members
in tie-break order can become neighbours through wide groups alone. A single very large group forms
one cohort and costs no more than scanning it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    xxhash64,
)

from tabflow.functions.names import column
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import top_k_per_group
from tabflow.operators.tiles import (
    count_tile_pairs,
    group_sizes,
    shared_groups,
    top_shared_groups,
)
from tabflow.runtime.session import parallelism
from tabflow.runtime.storage import materialize, materialize_all

# Maximum number of rows in a narrow group.
MAX_NARROW_GROUP = 64
# Users with at most this many rows have their candidates scored and ranked in a single task.
MAX_LIGHT_USER = 10_000
TASK_ROWS = 200_000
# Density (wide-group pair occurrences per possible pair) at which cohorts are compared as matrices.
CROWDED = 0.05


def also_viewed(
    views: DataFrame, user: str, item: str, ts: str, k: int = 10
) -> DataFrame:
    """For each item, return the ``k`` items most often viewed by the same user on the same calendar day."""
    views = views.dropna(subset=[user, ts])
    return top_neighbours(views, [column(user), to_date(column(ts))], item, k)


def also_bought(purchases: DataFrame, basket: str, item: str, k: int = 10) -> DataFrame:
    """For each item, return the top ``k`` items by cosine similarity over baskets."""
    return top_neighbours(
        purchases.dropna(subset=basket), [column(basket)], item, k, cosine=True
    )


def top_neighbours(
    df: DataFrame,
    group: Sequence[Column],
    item: str,
    k: int,
    cosine: bool = False,
    max_narrow: int = MAX_NARROW_GROUP,
) -> DataFrame:
    """Return each item's top ``k`` neighbours by co-occurrence count or cosine similarity.

    The columns are ``item``, ``neighbour_id``, ``n_together``, ``cosine`` (if requested) and ``rank_no``
    (1 to ``k``). Ties are broken by ascending neighbour ID. ``max_narrow`` affects only performance.
    """
    group_key = struct(*[part.alias(f"part{i}") for i, part in enumerate(group)])
    group_items = df.select(
        group_key.alias("group"), column(item).alias("item")
    ).dropna()
    wide_groups = materialize(group_sizes(group_items).filter(col("size") > max_narrow))
    narrow_items = lookup_join(group_items, wide_groups, "group", "left_anti")
    narrow_items = narrow_items.groupBy("group").agg(collect_set("item").alias("items"))
    # Counts are symmetric, so keep only the upper triangle. The diagonal holds each item's group count.
    pair_counts, wide_items = materialize_all(
        count_tile_pairs(narrow_items, "items", "items").filter("item <= neighbour"),
        lookup_join(group_items, wide_groups, "group", "left_semi").distinct(),
    )
    support = None
    if cosine:
        item_counts = (
            pair_counts.filter("item = neighbour")
            .select("item", "n")
            .union(wide_items.select("item", lit(1)))
        )
        support = materialize(
            item_counts.groupBy("item").agg(F.sum("n").alias("support"))
        )

    narrow_pairs = pair_counts.filter("item < neighbour")
    ranked = _top_k_pairs(_symmetrize_pairs(narrow_pairs), support, k)
    if not wide_items.isEmpty():
        candidates = ranked.select(narrow_pairs.columns).union(
            _count_wide_group_candidates(narrow_pairs, wide_items, support, k)
        )
        ranked = _top_k_pairs(
            candidates.groupBy("item", "neighbour").agg(F.max("n").alias("n")),
            support,
            k,
        )

    score_cols = []
    if cosine:
        ranked = lookup_join(
            ranked, support.withColumnRenamed("support", "own"), "item"
        )
        score_cols = [expr("n / sqrt(double(own) * support) AS cosine")]
    renames = {"item": item, "neighbour": "neighbour_id", "n": "n_together"}
    return ranked.select(
        *[col(old).alias(new) for old, new in renames.items()], *score_cols, "rank_no"
    )


def recommend_from_neighbours(
    seen: DataFrame,
    neighbours: DataFrame,
    user: str,
    item: str,
    k: int = 10,
    max_light: int = MAX_LIGHT_USER,
) -> DataFrame:
    """For each user, return the top ``k`` unseen items by ``n_together`` summed over their seen items.

    For users with at most ``max_light`` rows, neighbour lists are shuffled once as arrays, then exploded,
    summed and ranked within the partition. Heavier users' candidates are spread over many tasks to avoid
    skew. ``max_light`` affects only performance.
    """
    neighbour_lists = neighbours.groupBy(item).agg(
        collect_list(struct("neighbour_id", "n_together")).alias("_links")
    )
    neighbour_lists, heavy_users = materialize_all(
        neighbour_lists.select(item, "_links.neighbour_id", "_links.n_together"),
        seen.groupBy(user)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_light)
        .select(user),
    )
    # Add each seen item as its own neighbour with a null count, so the scoring aggregation also flags it for exclusion.
    seen_marker = struct(
        column(item).alias("neighbour_id"), lit(None).cast("bigint").alias("n_together")
    )
    candidates = coalesce(
        array_append(arrays_zip("neighbour_id", "n_together"), seen_marker),
        array(seen_marker),
    )

    def join_neighbours(how: str) -> DataFrame:
        return lookup_join(
            lookup_join(seen.select(user, item), heavy_users, user, how).distinct(),
            neighbour_lists,
            item,
        )

    def rank_candidates(user_items: DataFrame) -> DataFrame:
        scored = (
            user_items.select(user, inline(candidates))
            .groupBy(user, col("neighbour_id").alias(item))
            .agg(
                F.sum("n_together").alias("score"),
                bool_or(isnull("n_together")).alias("_seen"),
            )
        )
        return top_k_per_group(
            scored.filter("NOT _seen").drop("_seen"), user, [desc("score"), item], k
        )

    # Neighbour lists are small until exploded, so set the partition count explicitly, high enough to avoid spills.
    n_partitions = max(parallelism(seen.sparkSession), seen.count() // TASK_ROWS)
    return rank_candidates(
        join_neighbours("left_anti").repartition(n_partitions, column(user))
    ).union(rank_candidates(join_neighbours("left_semi")))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(
        col("neighbour").alias("item"), col("item").alias("neighbour"), "n"
    )
    return pairs.select(inline(array(struct("item", "neighbour", "n"), reversed_pair)))


def _with_support(df: DataFrame, support: DataFrame | None, item_col: str) -> DataFrame:
    """Add ``support``: the group count of the item in ``item_col``, or 1 when ranking by raw counts."""
    if support is None:
        return df.withColumn("support", lit(1))
    return lookup_join(df, support.withColumnRenamed("item", item_col), item_col)


def _top_k_pairs(pairs: DataFrame, support: DataFrame | None, k: int) -> DataFrame:
    """Return each item's top ``k`` pairs by squared count divided by neighbour support.

    The item's own support does not affect the order, and squaring makes equal cosines tie exactly.
    """
    similarity = col("n").cast("double") * col("n") / col("support")
    pairs_with_support = _with_support(pairs, support, "neighbour")
    return top_k_per_group(
        pairs_with_support, "item", [similarity.desc(), "neighbour"], k
    )


def _count_wide_group_candidates(
    narrow_pairs: DataFrame, wide_items: DataFrame, support: DataFrame | None, k: int
) -> DataFrame:
    """Return total counts for pairs in both narrow and wide groups, plus the top pairs by wide groups alone.

    Any other pair in a wide group is outranked by ``k`` of these, even without their narrow counts.
    """
    # A 128-bit hash identifies an item's set of groups without collecting the set.
    hash_parts = [
        bit_xor(xxhash64(lit(salt), "group")).alias(f"half{salt}") for salt in (0, 1)
    ]
    cohorts = _with_support(
        wide_items.groupBy("item").agg(struct(*hash_parts).alias("cohort")),
        support,
        "item",
    )
    top_members = materialize(
        top_k_per_group(cohorts, "cohort", ["support", "item"], k + 1)
    )
    cohort_leads = top_members.filter("rank_no = 1").selectExpr(
        "cohort", "item AS lead"
    )
    item_leads, member_groups = materialize_all(
        lookup_join(cohorts, cohort_leads, "cohort").select("item", "lead"),
        wide_items.join(top_members.drop("cohort"), "item"),
    )

    pairs_with_leads = lookup_join(narrow_pairs, item_leads, "item", "inner")
    pairs_with_leads = materialize(
        lookup_join(
            pairs_with_leads,
            item_leads.toDF("neighbour", "other"),
            "neighbour",
            "inner",
        )
    )
    required_pairs = (
        pairs_with_leads.select("lead", "other").distinct().toDF("item", "neighbour")
    )
    overlaps = materialize(
        _count_wide_group_overlaps(member_groups, top_members, required_pairs, k + 1)
    )

    mixed_pairs = pairs_with_leads.join(
        overlaps.toDF("lead", "other", "overlap"), ["lead", "other"]
    )
    lead_candidates = _top_k_pairs(overlaps, support, k + 1).selectExpr(
        "item AS lead", "struct(neighbour, n) AS offer"
    )
    lead_candidates = lead_candidates.groupBy("lead").agg(
        collect_list("offer").alias("offers")
    )
    wide_pairs = (
        lookup_join(item_leads, lead_candidates, "lead")
        .select("item", inline("offers"))
        .filter("item != neighbour")
    )
    return _symmetrize_pairs(
        mixed_pairs.withColumn("n", col("n") + col("overlap"))
    ).union(wide_pairs)


def _count_wide_group_overlaps(
    member_groups: DataFrame,
    top_members: DataFrame,
    required_pairs: DataFrame,
    limit: int,
) -> DataFrame:
    """Count the wide groups shared between cohort leads and top cohort members.

    The result covers at least ``required_pairs`` and the highest-scoring pairs.
    """
    lead_groups = member_groups.filter("rank_no = 1")
    n_pairs = expr("double(count_if(rank_no = 1)) * count(*) AS n_pairs")
    n_occurrences, n_groups = (
        member_groups.groupBy("group")
        .agg(n_pairs)
        .agg(F.sum("n_pairs"), count("*"))
        .first()
    )
    n_possible_pairs, n_members = top_members.agg(n_pairs, count("*")).first()
    if n_occurrences >= CROWDED * n_possible_pairs:
        return top_shared_groups(
            lead_groups, member_groups, n_members, n_groups, required_pairs, limit
        )
    return shared_groups(lead_groups, member_groups)
