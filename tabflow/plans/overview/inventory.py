"""Sizes and class balance of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators import profile
from tabflow.operators.unions import union_tagged
from tabflow.sources.tables import read_table

MODEL_INPUTS = [
    "firm_train",
    "firm_eval",
    "firm_base",
    "passenger_train",
    "passenger_test",
    "screening_train",
    "screening_test",
]
LABELS = {
    "firm_train": "target",
    "passenger_train": "survived",
    "screening_train": "label",
    "ad_taps": "attributed",
}


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of every model input."""
    shapes = {
        name: profile.table_shape(read_table(spark, folder, name))
        for name in MODEL_INPUTS
    }
    return union_tagged(shapes, "table_name")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and fraction of positive rows in every labelled table."""
    balances = {
        name: profile.class_balance(read_table(spark, folder, name), label)
        for name, label in LABELS.items()
    }
    return union_tagged(balances, "table_name")
