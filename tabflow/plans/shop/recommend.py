"""Batch recommendations from the action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tabflow.models import factorization
from tabflow.operators import cooccurrence
from tabflow.operators.popularity import most_popular_unseen
from tabflow.plans.shop.actions import (
    filter_interactions,
    filter_purchases,
    read_actions,
    filter_views,
)

TOP_K = 10


def by_also_viewed(actions: DataFrame) -> DataFrame:
    """Recommend ten unseen items per user from the co-view neighbours of the items they viewed."""
    neighbours = cooccurrence.also_viewed(
        filter_views(actions), "user_id", "item_id", "acted_at", TOP_K
    )
    return cooccurrence.recommend_from_neighbours(
        filter_views(actions), neighbours, "user_id", "item_id", TOP_K
    )


def by_factorisation(actions: DataFrame) -> DataFrame:
    """Recommend ten unseen items per user by ALS matrix factorisation of view, cart and buy counts."""
    deduplicated_df = (
        filter_interactions(actions)
        .select("action_id", "user_id", "item_id")
        .distinct()
    )
    return factorization.als_recommend(
        deduplicated_df, "user_id", "item_id", TOP_K, factors=10
    )


def by_best_sellers(actions: DataFrame) -> DataFrame:
    """Recommend the ten best-selling items that each user has not interacted with."""
    actions = filter_interactions(actions)
    sales = (
        actions.filter("kind = 'buy'")
        .groupBy("item_id")
        .agg(count_distinct("action_id").alias("score"))
    )
    return most_popular_unseen(actions, sales, "user_id", "item_id", TOP_K)


def also_viewed(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """For each item, return the ``k`` items most often viewed by the same user on the same day."""
    views = filter_views(read_actions(spark, folder))
    return cooccurrence.also_viewed(views, "user_id", "item_id", "acted_at", k)


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """For each item, return the top ten co-purchased items by cosine similarity over orders."""
    return cooccurrence.also_bought(
        filter_purchases(read_actions(spark, folder)), "order_id", "item_id", TOP_K
    )


def also_viewed_for_users(spark: SparkSession, folder: str) -> DataFrame:
    """Read the action log and recommend ten unseen items per user with :func:`by_also_viewed`."""
    return by_also_viewed(read_actions(spark, folder))


def als_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Read the action log and recommend ten unseen items per user with :func:`by_factorisation`."""
    return by_factorisation(read_actions(spark, folder))
