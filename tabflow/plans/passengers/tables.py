"""Passenger table definitions and CSV export."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.unions import union_tagged
from tabflow.plans.inputs import Feed
from tabflow.runtime.storage import scratch_folder
from tabflow.sources.csv import csv_sink, read_export

_ATTRIBUTE_TYPES = {
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
TRAIN = Feed(
    "passenger_train",
    {"passengerid": "bigint", "survived": "int", **_ATTRIBUTE_TYPES},
    multiline=True,
)
TEST = Feed(
    "passenger_test", {"passengerid": "bigint", **_ATTRIBUTE_TYPES}, multiline=True
)

KEY = ["source_set", "passengerid"]
EXPORT_COLUMNS = ["passengerid", "survived", "name", "ticket", "age", "fare"]


def read_sets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the training and test tables into a dict keyed by ``source_set``."""
    return {"train": TRAIN.read(spark, folder), "test": TEST.read(spark, folder)}


def read_all(spark: SparkSession, folder: str) -> DataFrame:
    """Union the training and test tables, tagging each row with its ``source_set``."""
    return union_tagged(read_sets(spark, folder))


def run_export(
    spark: SparkSession, folder: str, output: str, single_file: bool = False
) -> dict:
    """Write the training table's ``EXPORT_COLUMNS`` to ``<output>/passengers`` as CSV."""
    csv_sink(
        TRAIN.read(spark, folder), f"{output}/passengers", EXPORT_COLUMNS, single_file
    )
    return {"columns": EXPORT_COLUMNS}


def export_passenger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the training passengers with :func:`run_export` and read the CSV files back."""
    output = scratch_folder(spark, "passenger-export")
    run_export(spark, folder, output)
    schema = ", ".join(f"{name} {TRAIN.columns[name]}" for name in EXPORT_COLUMNS)
    return read_export(spark, f"{output}/passengers", schema)
