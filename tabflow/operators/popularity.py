"""Popularity-based recommendations that exclude items each user has already seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
)

from tabflow.functions.names import column
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import (
    top_k_per_group,
    with_group_position,
    with_row_index,
)
from tabflow.runtime.storage import materialize

# Number of top-ranked items to broadcast. The ranks a user has seen among them are collected into one row.
HEAD_ITEMS = 256


def most_popular_unseen(
    seen: DataFrame,
    popularity: DataFrame,
    user: str,
    item: str,
    k: int = 10,
    head_items: int = HEAD_ITEMS,
) -> DataFrame:
    """For each user in ``seen``, return the top ``k`` unseen items by popularity ``score``, with ``rank_no``.

    Ties are broken by ascending item ID. Nearly every user has ``k`` unseen items among the top ``head_items``,
    which takes one aggregation by user. Only the remaining users' user-item pairs are shuffled.
    ``head_items`` affects only performance.
    """
    ranked_items = with_row_index(
        popularity.select(item, "score"), [desc("score"), item], "place"
    )
    top_items = broadcast(ranked_items.filter(col("place") < head_items))
    seen = seen.select(user, item)
    seen_ranks = materialize(
        lookup_join(seen, top_items, item)
        .groupBy(user)
        .agg(collect_set("place").alias("places"))
    )
    search_depth = size("places") + k
    use_fast_path = (search_depth <= head_items) & column(user).isNotNull()
    unseen_ranks = F.slice(
        array_except(sequence(lit(0).cast("bigint"), search_depth - 1), "places"), 1, k
    )
    candidates = seen_ranks.filter(use_fast_path).select(
        user, posexplode(unseen_ranks).alias("rank_no", "place")
    )
    recommendations = candidates.join(top_items, "place").select(
        user, item, "score", (col("rank_no") + 1).alias("rank_no")
    )
    fallback_users = materialize(seen_ranks.filter(~use_fast_path).select(user))
    if fallback_users.isEmpty():
        return recommendations
    return recommendations.unionByName(
        _rank_unseen_by_popularity(
            lookup_join(seen, fallback_users, user, "left_semi"),
            ranked_items,
            user,
            item,
            k,
        )
    )


def _rank_unseen_by_popularity(
    seen: DataFrame, ranked_items: DataFrame, user: str, item: str, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen items without a cross join against the full catalogue.

    A user's candidates are the top ``k`` ranks, extended by one for each seen item encountered.
    """
    seen = materialize(
        lookup_join(seen.select(user, item).distinct(), ranked_items, item).select(
            user, "place"
        )
    )
    indexed_seen = with_group_position(
        seen, user, asc_nulls_last("place"), "n_seen_above"
    )
    is_within_cutoff = col("place") - col("n_seen_above") < k
    rank_cutoffs = indexed_seen.groupBy(user).agg(
        (count_if(is_within_cutoff) + k - 1).alias("deepest")
    )
    candidates = rank_cutoffs.select(
        user, explode(sequence(lit(0).cast("bigint"), "deepest")).alias("place")
    )
    unseen = lookup_join(
        candidates.join(seen, [user, "place"], "left_anti"),
        ranked_items,
        "place",
        "inner",
    )
    return top_k_per_group(unseen, user, "place", k).drop("place")
