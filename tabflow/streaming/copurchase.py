"""Incrementally maintain the number of baskets containing each item pair.

A basket's rows can arrive in any micro-batch and arbitrarily late, so baskets are never finalized. Their
contents are stored in a Parquet log rather than the state store, where a large basket would have to fit
under one key. Each batch looks up only its own baskets and the pairs formed by its new items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators.tiles import shared_groups
from tabflow.runtime.storage import materialize, scratch_scope
from tabflow.sources.batch_log import N_BUCKETS, BatchLog, UpsertTable
from tabflow.streaming.files import start

# Number of consecutive basket ids that share a bucket, since baskets that arrive together have nearby ids.
BASKET_RANGE_SIZE = 1024


class CopurchaseCounts:
    """Streaming co-purchase counts, with the basket log, pair table and checkpoint under one directory."""

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = N_BUCKETS):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        basket_schema = "group bigint, item bigint"
        pair_schema = "item_a bigint, item_b bigint, n_baskets bigint"
        self._ledger = BatchLog(
            spark,
            f"{folder}/baskets",
            basket_schema,
            ["group"],
            n_buckets,
            BASKET_RANGE_SIZE,
        )
        self._pairs = UpsertTable(
            spark, f"{folder}/pairs", pair_schema, ["item_a", "item_b"], n_buckets
        )

    def start(
        self,
        purchases: DataFrame,
        basket_col: str,
        item_col: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        basket_items = (
            purchases.select(basket_col, item_col).dropna().toDF("group", "item")
        )
        writer = basket_items.writeStream.foreachBatch(self.add_batch)
        return start(self._spark, writer, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return ``n_baskets`` for each pair ``item_a < item_b`` that occurs in the same basket."""
        return self._pairs.read()

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the pair counts from a batch of ``(group, item)`` rows. Replays are idempotent."""
        if not self._pairs.has(batch_id):
            with scratch_scope(self._spark):
                self._pairs.upsert(self._changed_counts(batch_df, batch_id), batch_id)

    def _changed_counts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df = materialize(batch_df.distinct())
        existing_df = materialize(self._ledger.read(incoming_df, before=batch_id))
        new_df = materialize(
            incoming_df.join(existing_df, ["group", "item"], "left_anti")
        )
        self._ledger.append(new_df, batch_id)

        # The self-join yields each pair of new items twice; a new item pairs with an existing one only once.
        new_pairs = (
            shared_groups(new_df, new_df)
            .filter("item < neighbour")
            .union(shared_groups(new_df, existing_df))
        )
        pair_key = least("item", "neighbour").alias("item_a"), greatest(
            "item", "neighbour"
        ).alias("item_b")
        increments = materialize(
            new_pairs.groupBy(*pair_key).agg(F.sum("n").alias("n"))
        )
        totals = increments.join(
            self._pairs.read(increments), ["item_a", "item_b"], "left"
        )
        return totals.selectExpr(
            "item_a", "item_b", "n + coalesce(n_baskets, 0) AS n_baskets"
        )
