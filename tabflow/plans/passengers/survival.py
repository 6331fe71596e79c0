"""Survival models: five base learners and a gradient boosting meta-learner fitted on their out-of-fold predictions.

All nine features are discrete, so passengers are aggregated into weighted rows before fitting, and each
distinct feature vector is scored once. The full dataset is scanned only a few times, regardless of its size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tabflow.models.adaboost import AdaBoost
from tabflow.models.base import Learner, aggregate_weighted_rows, transform_distinct
from tabflow.models.boosting import GradientBoosting
from tabflow.models.forests import ExtraTrees, RandomForest
from tabflow.models.linear import LinearSVM
from tabflow.models.stacking import stack_features, stack_predict
from tabflow.operators.splits import kfold
from tabflow.operators.target_encoding import FoldCounts
from tabflow.operators.unions import union_all, union_tagged
from tabflow.operators.vectors import assemble_features
from tabflow.plans.passengers.features import FEATURES, feature_table, set_aside
from tabflow.plans.passengers.profile import group_rates
from tabflow.plans.passengers.tables import KEY, TRAIN, read_sets
from tabflow.plans.reports import write_report
from tabflow.runtime.storage import materialize, scratch_folder
from tabflow.sources.csv import csv_sink, read_export
from tabflow.sources.tables import write_table

FOLDS = 5
# Maximum distinct vectors used to fit the boosting models, which run thousands of strictly sequential rounds.
# The aggregated data is far smaller: a few thousand rows for the encoded features, and 32 for the five votes.
MAX_TALLY_ROWS = 100_000

BASE_LEARNERS = {
    "extra_trees": ExtraTrees(n_trees=575, max_depth=5, min_leaf_rows=3),
    "random_forest": RandomForest(n_trees=575, max_depth=5, min_leaf_rows=2),
    "adaboost": AdaBoost(rounds=575, rate=0.95, max_fit_rows=MAX_TALLY_ROWS),
    "gradient_boosting": GradientBoosting(
        rounds=575, rate=0.1, max_depth=5, min_leaf_rows=3, max_fit_rows=MAX_TALLY_ROWS
    ),
    "linear_svm": LinearSVM(c=0.025),
}

META_LEARNER = GradientBoosting(
    rounds=5000,
    rate=0.95,
    max_depth=4,
    min_leaf_rows=1,
    min_child_weight=2,
    min_gain=1,
    l2=1,
    row_share=0.8,
    feature_share=0.8,
    max_fit_rows=MAX_TALLY_ROWS,
    max_task_vectors=2 ** len(BASE_LEARNERS),
)


def build_model_input(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the key, ``features`` and ``label`` columns for every accepted passenger."""
    features_df = assemble_features(
        feature_table(train, test), FEATURES, label="survived"
    )
    return materialize(features_df.select(*KEY, "features", "label"))


def first_level(
    df: DataFrame, learners: Mapping[str, Learner] = BASE_LEARNERS
) -> DataFrame:
    """Add contiguous folds and each learner's out-of-fold predictions to the output of :func:`build_model_input`."""
    train = kfold(df.filter("source_set = 'train'"), "passengerid", FOLDS)
    return stack_features(
        learners, union_all([train, df.filter("source_set = 'test'")]), k=FOLDS
    )


def run_stacking(
    spark: SparkSession,
    folder: str,
    output: str,
    single_file: bool = False,
    learners: Mapping[str, Learner] = BASE_LEARNERS,
    second_level: Learner = META_LEARNER,
) -> dict:
    """Predict survival for every accepted test passenger with the full stacking ensemble.

    Writes ``predictions`` (CSV), ``survival_rates.parquet``, ``rejects.parquet`` and ``report``.
    """
    datasets = read_sets(spark, folder)
    write_table(group_rates(datasets["train"]), output, "survival_rates")
    rejected = set_aside(union_tagged(datasets), output)

    meta_features = materialize(
        first_level(build_model_input(**datasets), learners).drop("features")
    )
    predictions = stack_predict(second_level, meta_features, list(learners))
    export_df = predictions.select("passengerid", "predicted").toDF(
        "PassengerId", "Survived"
    )
    csv_sink(export_df, f"{output}/predictions", single_file=single_file)

    row_counts = dict(meta_features.groupBy("source_set").count().collect())
    shapes = {
        name: {"n_rows": row_counts.get(name, 0), "n_columns": len(learners)}
        for name in datasets
    }
    return write_report(
        spark, output, {"second_level_shapes": shapes, "rejected": rejected}
    )


def passenger_survival_stacking(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`run_stacking` and return the prediction for each accepted test passenger."""
    output = scratch_folder(spark, "passenger-stack")
    run_stacking(spark, folder, output)
    return read_export(
        spark, f"{output}/predictions", "passengerid bigint, survived int"
    )


def passenger_stack_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the meta-features: each base learner's out-of-fold prediction per passenger."""
    return first_level(build_model_input(**read_sets(spark, folder))).select(
        *KEY, "fold", *BASE_LEARNERS
    )


def passenger_contiguous_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training passengers to five contiguous folds, ordered by ID."""
    return kfold(TRAIN.read(spark, folder).select("passengerid"), "passengerid", FOLDS)


def passenger_majority_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold majority-vote predictions by class and sex, as a baseline for the ensemble."""
    group_key = struct("pclass", "sex")
    datasets = {
        name: df.withColumn("group", group_key)
        for name, df in read_sets(spark, folder).items()
    }
    datasets["train"] = kfold(datasets["train"], "passengerid", FOLDS)
    fold_counts = FoldCounts.fit(datasets["train"], "group", "survived", "fold", FOLDS)
    return fold_counts.majority_vote(union_tagged(datasets), "group").select(
        *KEY, "fold", "prediction"
    )


def passenger_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's survival probability from the random forest model."""
    return _fit_and_score(spark, folder, "random_forest", "prob")


def passenger_extra_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's survival probability from the extremely randomised trees model."""
    return _fit_and_score(spark, folder, "extra_trees", "prob")


def passenger_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's margin from AdaBoost."""
    return _fit_and_score(spark, folder, "adaboost", "margin")


def passenger_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's survival probability from gradient boosting without subsampling."""
    return _fit_and_score(spark, folder, "gradient_boosting", "prob")


def passenger_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's margin from the linear support vector classifier."""
    return _fit_and_score(spark, folder, "linear_svm", "margin")


def _fit_and_score(
    spark: SparkSession, folder: str, learner_name: str, score_col: str
) -> DataFrame:
    df = build_model_input(**read_sets(spark, folder))
    model = BASE_LEARNERS[learner_name].fit(
        materialize(aggregate_weighted_rows(df.filter("source_set = 'train'")))
    )
    return transform_distinct(model, df).select(
        *KEY, col("score").alias(score_col), "predicted"
    )
