"""Shared protocols and helpers for learners and models."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.operators.joins import lookup_join
from tabflow.runtime.session import run_concurrently


class Model(Protocol):
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` and ``predicted`` columns."""


class Learner(Protocol):
    def fit(self, train: DataFrame) -> Model:
        """Fit a new model. No state carries over from earlier calls."""


def fit_folds(learner: Learner, train: DataFrame, fold_col: str, k: int) -> list[Model]:
    """Fit one model per held-out fold, using the learner's shared passes if supported, or else concurrently."""
    if hasattr(learner, "fit_folds"):
        return learner.fit_folds(train, fold_col, k)
    train_splits = [train.filter(column(fold_col) != fold) for fold in range(k)]
    return run_concurrently(train.sparkSession, learner.fit, train_splits)


def with_score(df: DataFrame, raw_prediction: Column, output: str) -> DataFrame:
    """Add ``score`` and ``predicted`` from a model's ``log_odds``, ``probability`` or ``margin``."""
    score = 1 / (1 + exp(-raw_prediction)) if output == "log_odds" else raw_prediction
    is_positive = col("score") > (0.0 if output == "margin" else 0.5)
    return df.withColumn("score", score).withColumn(
        "predicted", is_positive.cast("int")
    )


def row_weight(df: DataFrame) -> Column:
    """Return each row's frequency weight, defaulting to 1 if there is no ``weight`` column."""
    return col("weight") if "weight" in df.columns else lit(1)


def aggregate_weighted_rows(df: DataFrame, by: ColumnNames = ()) -> DataFrame:
    """Group rows by features, label and ``by``, summing their weights.

    For encoded categorical features this is a contingency table: its size depends on feature
    cardinality rather than row count, and learners can fit on it with no loss of information.
    """
    return df.groupBy("features", "label", *as_list(by)).agg(
        F.sum(row_weight(df)).alias("weight")
    )


def transform_distinct(model: Model, df: DataFrame) -> DataFrame:
    """Score each distinct feature vector once and join the results back. Intended for categorical features."""
    return lookup_join(
        df, model.transform(df.select("features").distinct()), "features"
    )
