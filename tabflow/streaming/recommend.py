"""Enrich streaming events with recommendations from a precomputed neighbour table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabflow.operators.joins import lookup_join
from tabflow.runtime.storage import materialize
from tabflow.streaming.files import deduplicate_stream

# Maximum number of items to broadcast with their recommendations, at about 100 bytes each.
MAX_BROADCAST_ITEMS = 100_000


def build_recommendation_lookup(
    neighbours: DataFrame, events: DataFrame, item_col: str
) -> DataFrame:
    """Return the ranked recommendations (``answers``) and historical event count for each item with neighbours."""
    recommendation = struct("rank_no", "neighbour_id", "n_together")
    recommendations = neighbours.groupBy(item_col).agg(
        sort_array(collect_list(recommendation)).alias("answers")
    )
    return lookup_join(
        recommendations,
        events.groupBy(item_col).agg(count("*").alias("n_events")),
        item_col,
    )


def recommend_events(
    stream: DataFrame,
    lookup_df: DataFrame,
    event_id_col: str,
    item_col: str,
    max_broadcast: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return one row per distinct event and neighbour of its item, using :func:`build_recommendation_lookup` output.

    Stateful streams have no adaptive skew handling, so the hottest items use a broadcast join. A shuffle
    join is added only if the catalogue exceeds ``max_broadcast``, with hot items salted to avoid skew.
    """
    events = deduplicate_stream(stream, event_id_col)
    recommendations = lookup_df.select(item_col, "answers")
    if lookup_df.count() <= max_broadcast:
        return events.join(broadcast(recommendations), item_col).select(
            *stream.columns, inline("answers")
        )

    hot_items = lookup_df.orderBy(desc("n_events"), item_col).limit(max_broadcast)
    hot_items = materialize(hot_items.select(item_col, col("answers").alias("known")))
    salt = when(col("known").isNotNull(), xxhash64(event_id_col)).otherwise(
        xxhash64(item_col)
    )
    enriched_events = (
        events.join(broadcast(hot_items), item_col, "left")
        .withColumn("lane", salt)
        .join(
            recommendations.withColumn("lane", xxhash64(item_col)),
            [item_col, "lane"],
            "left",
        )
    )
    return enriched_events.select(*stream.columns, inline(coalesce("known", "answers")))
