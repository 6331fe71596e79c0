"""Assign consecutive ranks within groups that may be too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, row_number

from tabflow.functions.names import column
from tabflow.llm.frames import temp_column_name
from tabflow.runtime.session import literal_table


def rank_in_groups(
    df: DataFrame,
    group_col: str,
    group_sizes: dict[int, int],
    bucket_hash: Column,
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a new column ``rank_col``, zero-based per group. ``group_sizes`` is a small map of group key to row count.

    A group of n rows is split into √n buckets by ``bucket_hash``, and ranked by bucket and then by ``order_by``.
    This limits the partitions of both windows to about √n rows, unless more rows than that share a hash.
    """
    n_buckets_col, bucket_col, count_col, offset_col = (
        temp_column_name(df) + name for name in ("n_lots", "lot", "count", "before")
    )
    buckets_per_group = [
        (key, math.isqrt(size)) for key, size in group_sizes.items() if size
    ]
    buckets_per_group = literal_table(
        df.sparkSession, buckets_per_group, "key bigint, n_lots bigint"
    ).toDF(group_col, n_buckets_col)
    bucketed = df.join(broadcast(buckets_per_group), group_col).withColumn(
        bucket_col, pmod(bucket_hash, n_buckets_col)
    )
    running_count = F.sum(count_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    offsets = (
        bucketed.groupBy(group_col, bucket_col)
        .agg(count("*").alias(count_col))
        .withColumn(offset_col, running_count - col(count_col))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(*order_by)
    )
    # Repartition explicitly, or the window would reuse the offsets' partitioning and process each group in one task.
    repartitioned = bucketed.join(offsets, [group_col, bucket_col]).repartition(
        group_col, bucket_col
    )
    return repartitioned.select(
        *map(column, df.columns), (col(offset_col) + rank_in_bucket - 1).alias(rank_col)
    )
