"""Spark session defaults and helpers for partitioning and concurrency."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("tabflow")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        # Unix sockets to Python workers save 40 ms per task over TCP; tree learners run thousands sequentially.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target task count for a compute-heavy stage, even before all executors have registered."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it would leave at least half of the cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or statistics, embedded in the query plan as a local relation."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [submit(spark, pool, func, item) for item in items]
        return [future.result() for future in futures]


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, func: Callable, item
) -> Future:
    """Submit ``func(item)`` to the thread pool, propagating the caller's job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(func), item)
