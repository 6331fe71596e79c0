"""Readers and filters for the shop's action log. Rows with the same ``action_id`` are redelivered duplicates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tabflow.operators.profile import count_distinct_keys
from tabflow.sources.tables import read_table, table_path
from tabflow.streaming.files import read_stream

WEEK = timedelta(days=7)
TABLE = "shop_actions"
SCHEMA = (
    "action_id bigint, user_id bigint, item_id bigint, category int, kind string, "
    "order_id bigint, acted_at timestamp_ntz, logged_at timestamp_ntz"
)


def read_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def stream_actions(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    return read_stream(spark, table_path(folder, TABLE), SCHEMA, files_per_batch)


def filter_identified_actions(actions: DataFrame) -> DataFrame:
    """Return actions with non-null user and item IDs."""
    return actions.filter("user_id IS NOT NULL AND item_id IS NOT NULL")


def filter_views(actions: DataFrame) -> DataFrame:
    """Return views with non-null user and item IDs."""
    return filter_identified_actions(actions).filter("kind = 'view'")


def filter_interactions(actions: DataFrame) -> DataFrame:
    """Return view, cart and buy actions with non-null user and item IDs."""
    return filter_identified_actions(actions).filter("kind IN ('view', 'cart', 'buy')")


def get_latest_date(actions: DataFrame) -> date:
    """Return the latest action date, or 1970-01-01 if the log is empty."""
    return actions.agg(F.max(to_date("acted_at"))).first()[0] or date(1970, 1, 1)


def filter_purchases(actions: DataFrame) -> DataFrame:
    """Return purchases with non-null order and item IDs, including guest orders."""
    return actions.filter(
        "kind = 'buy' AND order_id IS NOT NULL AND item_id IS NOT NULL"
    )


def distinct_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct count of each key column in the log, counting null as one value."""
    keys = ["action_id", "user_id", "item_id", "order_id"]
    return count_distinct_keys(read_actions(spark, folder), keys)
