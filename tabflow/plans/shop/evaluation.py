"""Backtest the recommenders by their hit rate on user-item pairs first seen in the last week."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    count,
    count_distinct,
    lit,
    to_date,
    try_divide,
)

from tabflow.plans.shop.actions import (
    WEEK,
    filter_interactions,
    get_latest_date,
    read_actions,
)
from tabflow.plans.shop.recommend import (
    by_also_viewed,
    by_best_sellers,
    by_factorisation,
)
from tabflow.runtime.session import run_concurrently

USER_ITEM_KEY = ["user_id", "item_id"]
METHODS = {
    "also_viewed": by_also_viewed,
    "als": by_factorisation,
    "best_sellers": by_best_sellers,
}


def hit_rates(
    actions: DataFrame,
    methods: Mapping[str, Callable[[DataFrame], DataFrame]] = METHODS,
) -> DataFrame:
    """Return one row with counts of the last week's new pairs and their users, and each method's hits and hit rate.

    The last week is held out from all methods. A pair is new if the user has earlier actions, but none on that item.
    """
    actions = filter_interactions(actions)
    in_last_week = to_date("acted_at") > lit(get_latest_date(actions) - WEEK)
    history = actions.filter(~in_last_week)
    new_pairs = (
        actions.groupBy(*USER_ITEM_KEY)
        .agg(bool_and(in_last_week).alias("is_new"))
        .filter("is_new")
        .join(history.select("user_id").distinct(), "user_id", "left_semi")
    )
    aggs = [count_distinct("user_id").alias("n_users"), count("*").alias("n_pairs")]
    recommendations = run_concurrently(
        actions.sparkSession, lambda method: method(history), methods.values()
    )
    for name, pairs in zip(methods, recommendations):
        new_pairs = new_pairs.join(
            pairs.select(*USER_ITEM_KEY, lit(True).alias(name)), USER_ITEM_KEY, "left"
        )
        aggs += [
            count(name).alias(f"{name}_hits"),
            try_divide(count(name), count("*")).alias(f"{name}_rate"),
        ]
    return new_pairs.agg(*aggs)


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`hit_rates` for the also-viewed, ALS and best-seller recommenders."""
    return hit_rates(read_actions(spark, folder))
