"""Read and write Parquet tables, each stored as a ``<name>.parquet`` file or directory under a base directory."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.columns import nan_to_null
from tabflow.runtime.storage import publish


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table, converting NaN to null."""
    return nan_to_null(spark.read.parquet(table_path(base_dir, name)))


def write_table(df: DataFrame, base_dir: str, name: str) -> None:
    """Write a table, replacing any previous output with the same name."""
    publish(df.sparkSession, table_path(base_dir, name), df.write.parquet)
