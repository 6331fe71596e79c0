"""Streaming recommendations and incrementally updated co-purchase counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.plans.shop.actions import (
    filter_purchases,
    read_actions,
    stream_actions,
    filter_views,
)
from tabflow.plans.shop.recommend import also_viewed
from tabflow.runtime.storage import exists, scratch_folder
from tabflow.sources.tables import read_table, table_path, write_table
from tabflow.streaming.copurchase import CopurchaseCounts
from tabflow.streaming.files import start_to_folder
from tabflow.streaming.recommend import build_recommendation_lookup, recommend_events

RECOMMENDATIONS_PER_VIEW = 3
RECOMMENDATION_SCHEMA = "action_id bigint, rank_no int, user_id bigint, item_id bigint, neighbour_id bigint, n_together bigint"


def start_recommending(
    spark: SparkSession,
    folder: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append three also-viewed items to ``<output>/recommendations`` for each new view.

    The first start builds ``neighbours.parquet`` from the log as it is then; later starts reuse it.
    """
    if not exists(spark, table_path(output, "neighbours")):
        neighbours = also_viewed(spark, folder, RECOMMENDATIONS_PER_VIEW)
        lookup_df = build_recommendation_lookup(
            neighbours, filter_views(read_actions(spark, folder)), "item_id"
        )
        write_table(lookup_df, output, "neighbours")
    view_stream = filter_views(stream_actions(spark, folder, files_per_batch))
    recommendations = recommend_events(
        view_stream.select("action_id", "user_id", "item_id"),
        read_table(spark, output, "neighbours"),
        "action_id",
        "item_id",
    )
    return start_to_folder(
        recommendations, f"{output}/recommendations", f"{output}/checkpoint", every
    )


def start_copurchase_counting(
    spark: SparkSession,
    folder: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates the co-purchase counts table in ``output``.

    Read the table with ``CopurchaseCounts(spark, output).read()``.
    """
    purchase_stream = filter_purchases(stream_actions(spark, folder, files_per_batch))
    return CopurchaseCounts(spark, output).start(
        purchase_stream, "order_id", "item_id", every
    )


def stream_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`start_recommending` on all available data and return three recommendations per view."""
    output = scratch_folder(spark, "recommend-stream")
    start_recommending(spark, folder, output).awaitTermination()
    return spark.read.schema(RECOMMENDATION_SCHEMA).parquet(f"{output}/recommendations")


def stream_copurchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`start_copurchase_counting` on all available data and return the order count per item pair."""
    output = scratch_folder(spark, "copurchase-stream")
    start_copurchase_counting(spark, folder, output).awaitTermination()
    return CopurchaseCounts(spark, output).read()
