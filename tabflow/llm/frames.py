"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    spark_partition_id,
    struct,
    to_json,
)

from tabflow.functions.names import column
from tabflow.runtime.session import parallelism
from tabflow.runtime.storage import (
    materialize,
    scratch_folder,
    scratch_scope,
    ship_package,
)

BROADCAST_BYTES = 16 << 20
_TASKS_PER_GROUP = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and reduce the Arrow batch size.

    Each task and Python worker holds several copies of a batch, which is 64 MB by default. The lower limit
    must stay set because results are evaluated lazily. An explicit session setting is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def sanitize_text(col_name: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )


def integers(values: Iterable[int], element_type: str = "int") -> Column:
    """Build an array literal as a single SQL expression, regardless of its length."""
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<{element_type}>)")


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = scratch_folder(spark, "table")
    with scratch_scope(spark):
        return store(build_fn(), path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Broadcast a materialized table of fixed-width rows if it is small enough; otherwise its joins shuffle."""
    return broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep the row with the largest ``order_col`` value for each id. All rows with a null id are kept.

    If there are no duplicates, only the ids are shuffled.
    """
    key = column(id_col)
    non_null_df = df.filter(key.isNotNull())
    if not non_null_df.groupBy(key.alias("id")).count().filter("count > 1").count():
        return df
    row = struct(*map(column, df.columns))
    max_row = max_by(row, struct(column(order_col), to_json(row))).alias("row")
    deduplicated_df = non_null_df.groupBy(key.alias("id")).agg(max_row).select("row.*")
    return deduplicated_df.union(df.filter(key.isNull()))


def sum_arrays(partial_sums: DataFrame) -> dict:
    """Sum ``values``, binary-encoded arrays of doubles, element-wise per ``key``. Only the sums are collected.

    Large clusters use a two-level tree aggregation that first sums within groups of tasks.
    """

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(encoded.as_buffer())
            for batch in batches
            for encoded in batch["values"]
        )
        yield pa.record_batch(
            {"key": pa.repeat(key[0], 1), "values": [total.tobytes()]}
        )

    schema = partial_sums.select("key", "values").schema
    n_groups = parallelism(partial_sums.sparkSession) // _TASKS_PER_GROUP
    if n_groups > 1:
        grouped = partial_sums.withColumn(
            "team", spark_partition_id() % n_groups
        ).groupBy("key", "team")
        partial_sums = grouped.applyInArrow(sum_group, schema)
    sums = partial_sums.groupBy("key").applyInArrow(sum_group, schema)
    return {key: np.frombuffer(values) for key, values in sorted(sums.collect())}


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))
