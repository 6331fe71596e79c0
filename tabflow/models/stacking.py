"""Stacked generalisation (Wolpert 1992).

Training and test rows may share one DataFrame. Training rows have a label and a fold from 0 to ``k - 1``;
test rows have a null fold.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from tabflow.functions.names import column
from tabflow.models.base import (
    Learner,
    Model,
    fit_folds,
    aggregate_weighted_rows,
    transform_distinct,
)
from tabflow.operators.joins import attach_columns
from tabflow.operators.unions import union_all
from tabflow.operators.vectors import assemble_features
from tabflow.runtime.session import run_concurrently
from tabflow.runtime.storage import materialize

_SECOND_LEVEL = "second_level"


@dataclass(frozen=True)
class FoldModels:
    """Fitted base models, one per learner and held-out fold."""

    models: Mapping[str, Sequence[Model]]

    @classmethod
    def fit(
        cls,
        learners: Mapping[str, Learner],
        df: DataFrame,
        fold_col: str = "fold",
        k: int = 5,
    ) -> "FoldModels":
        weighted_train = materialize(
            aggregate_weighted_rows(df.filter(column(fold_col).isNotNull()), fold_col)
        )
        fitted = run_concurrently(
            df.sparkSession,
            lambda learner: fit_folds(learner, weighted_train, fold_col, k),
            learners.values(),
        )
        return cls(dict(zip(learners, fitted)))

    def transform(
        self, df: DataFrame, fold_col: str = "fold", prediction_col: str = "predicted"
    ) -> DataFrame:
        """Add one prediction column per learner.

        Training rows get the out-of-fold hard label; test rows get the mean over all fold models.
        Pass ``"score"`` as ``prediction_col`` to use scores instead of hard labels.
        """
        fold = column(fold_col)
        distinct_df = materialize(df.select("features", fold).distinct())

        def predict_fold(fold_index: int, models: Sequence[Model]) -> DataFrame:
            fold_df = distinct_df.filter((fold == fold_index) | fold.isNull())
            for name, model in zip(self.models, models):
                fold_df = (
                    model.transform(fold_df)
                    .withColumnRenamed(prediction_col, name)
                    .drop("score", "predicted")
                )
            return fold_df

        fold_predictions = [
            predict_fold(*fold_args)
            for fold_args in enumerate(zip(*self.models.values()))
        ]
        means = [avg(column(name)).alias(name) for name in self.models]
        mean_predictions = (
            union_all(fold_predictions).groupBy("features", fold).agg(*means)
        )
        return attach_columns(
            [df, materialize(mean_predictions)], ["features", fold_col]
        )


@dataclass(frozen=True)
class Stack:
    """A fitted two-level stacking ensemble that can score new data."""

    first_level: FoldModels
    second_level: Model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each base learner's mean prediction, and the second-level ``score`` and ``predicted``."""
        test = df.withColumn("_fold", lit(None).cast("int"))
        return self.decide(self.first_level.transform(test, "_fold").drop("_fold"))

    def decide(self, stacked: DataFrame) -> DataFrame:
        """Score rows that already have the first-level prediction columns."""
        return transform_distinct(
            self.second_level, assemble_features(stacked, self.first_level.models)
        )

    def by_name(self) -> dict[str, Model]:
        """Return all models keyed by name, for persistence."""
        fold_models = self.first_level.models.items()
        base_models = {
            f"{name}/{fold}": model
            for name, models in fold_models
            for fold, model in enumerate(models)
        }
        return base_models | {_SECOND_LEVEL: self.second_level}

    @classmethod
    def from_names(cls, models: Mapping[str, Model]) -> "Stack":
        names = models[_SECOND_LEVEL].feature_names
        folds = range((len(models) - 1) // len(names))
        return cls(
            FoldModels(
                {name: [models[f"{name}/{n}"] for n in folds] for name in names}
            ),
            models[_SECOND_LEVEL],
        )


def stack_features(
    learners: Mapping[str, Learner],
    df: DataFrame,
    fold_col: str = "fold",
    k: int = 5,
    prediction_col: str = "predicted",
) -> DataFrame:
    """Add one out-of-fold prediction column per learner; see :meth:`FoldModels.transform`."""
    return FoldModels.fit(learners, df, fold_col, k).transform(
        df, fold_col, prediction_col
    )


def out_of_fold(
    learner: Learner,
    df: DataFrame,
    fold_col: str = "fold",
    k: int = 5,
    output_col: str = "out_of_fold",
) -> DataFrame:
    """Apply :func:`stack_features` with a single learner."""
    return stack_features({output_col: learner}, df, fold_col, k)


def fit_second_level(
    learner: Learner,
    stacked: DataFrame,
    feature_cols: Sequence[str],
    fold_col: str = "fold",
) -> Model:
    """Fit a learner using only the training rows' out-of-fold predictions as features."""
    return learner.fit(
        materialize(
            aggregate_weighted_rows(
                assemble_features(
                    stacked.filter(column(fold_col).isNotNull()), feature_cols
                )
            )
        )
    )


def stack_predict(
    learner: Learner,
    stacked: DataFrame,
    feature_cols: Sequence[str],
    fold_col: str = "fold",
) -> DataFrame:
    """Fit a second-level learner on the out-of-fold predictions only, and score the test rows."""
    test = assemble_features(stacked.filter(column(fold_col).isNull()), feature_cols)
    return transform_distinct(
        fit_second_level(learner, stacked, feature_cols, fold_col), test
    )
