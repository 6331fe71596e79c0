"""Ranking and ordering operators that never sort a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tabflow.functions.names import ColumnNames, as_list
from tabflow.operators.joins import lookup_join
from tabflow.runtime.session import literal_table
from tabflow.runtime.storage import materialize

Order = str | Column | Sequence[str | Column]


def top_k_per_group(
    df: DataFrame, by: ColumnNames, order_by: Order, k: int, out: str = "rank_no"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    window = Window.partitionBy(*as_list(by)).orderBy(*_terms(order_by))
    return df.withColumn(out, row_number().over(window)).filter(col(out) <= k)


def dedup_keep_first(df: DataFrame, keys: ColumnNames, order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row in ``order_by`` order."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def preview(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, using a top-k rather than a full sort."""
    return df.orderBy(*_terms(order_by)).limit(n)


def with_row_index(df: DataFrame, order_by: Order, out: str = "position") -> DataFrame:
    """Add a zero-based global row index in the given order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary row
    per partition is collected to compute the offsets.
    """
    sort_cols = _terms(order_by)
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), out: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min(out)).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, _, min_id), start in zip(partition_stats, starts)
    ]
    offsets_df = broadcast(
        literal_table(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    indexed = partitioned.join(offsets_df, "_range").withColumn(
        out, col(out) + col("_shift")
    )
    return indexed.drop("_range", "_shift")


def with_group_position(
    df: DataFrame, by: ColumnNames, order_by: Order, out: str = "position"
) -> DataFrame:
    """Add a zero-based row index within each group, and ``group_size``. A large group spans many tasks."""
    keys = as_list(by)
    indexed = with_row_index(df, [*keys, *_terms(order_by)], out)
    group_stats = indexed.groupBy(*keys).agg(
        F.min(out).alias("_first"), count("*").alias("group_size")
    )
    return (
        lookup_join(indexed, group_stats, keys)
        .withColumn(out, col(out) - col("_first"))
        .drop("_first")
    )


def _terms(order_by: Order) -> list[str | Column]:
    return [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
