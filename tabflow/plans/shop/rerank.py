"""Rerank each user's recently viewed items by purchase probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, log, pmod, to_date, when

from tabflow.functions.numeric import seeded_hash
from tabflow.models.mllib import Logistic
from tabflow.models.ranking import rerank
from tabflow.operators.cleaning import fill_constant
from tabflow.operators.target_encoding import target_encode
from tabflow.operators.vectors import assemble_features
from tabflow.plans.shop.actions import (
    WEEK,
    filter_identified_actions,
    get_latest_date,
    read_actions,
)
from tabflow.plans.shop.recommend import TOP_K
from tabflow.runtime.storage import materialize

FOLDS = 5
USER_ITEM_KEY = ["user_id", "item_id"]
FEATURES = ["n_views", "user_id_rate", "item_id_rate"]


def viewed_pairs(actions: DataFrame) -> DataFrame:
    """Return one row per user, item and period with at least one view; ``recent`` flags the last week.

    ``label`` indicates whether a pair from the earlier period had a purchase in that period. Recent purchases
    are held out, so they can be used to evaluate the ranking without leakage.
    """
    actions = filter_identified_actions(actions)
    is_recent = to_date("acted_at") > lit(get_latest_date(actions) - WEEK)
    is_view = col("kind") == "view"
    is_past_purchase = (col("kind") == "buy") & ~is_recent
    return (
        actions.filter(is_view | is_past_purchase)
        .select(
            "action_id",
            *USER_ITEM_KEY,
            is_recent.alias("recent"),
            is_view.alias("viewed")
        )
        .distinct()
        .groupBy("recent", *USER_ITEM_KEY)
        .agg(
            count_if("viewed").alias("n_views"),
            bool_or(~col("viewed")).cast("int").alias("label"),
        )
        .filter("n_views > 0")
    )


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add ``features``: the log-transformed view count and historical user and item purchase rates.

    Pairs from the earlier period use out-of-fold target encoding, so a pair's label never leaks into its own rates.
    """
    fold = when(
        ~col("recent"), pmod(seeded_hash(USER_ITEM_KEY, 0), lit(FOLDS)).cast("int")
    )
    encoded_df = target_encode(
        pairs.withColumn("fold", fold), USER_ITEM_KEY, "label", "fold", k=FOLDS
    )
    log_features = encoded_df.withColumns({name: log(name) for name in FEATURES})
    return assemble_features(fill_constant(log_features, 0, FEATURES), FEATURES)


def rank_recent_views(actions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each user's top ``k`` recently viewed items by purchase probability.

    If there is no earlier period to train on, every candidate scores 0.5.
    """
    features_df = with_pair_features(materialize(viewed_pairs(actions)))
    features_df = materialize(
        features_df.select("recent", *USER_ITEM_KEY, "features", "label")
    )
    model = Logistic().fit(features_df.filter("NOT recent"))
    return rerank(model, features_df.filter("recent"), "user_id", "item_id", k)


def rerank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten items viewed in the log's last week, ranked by purchase probability."""
    return rank_recent_views(read_actions(spark, folder))
