"""Persist the fitted survival stacking ensemble and score newly delivered passenger files without retraining."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tabflow.models.base import Learner, aggregate_weighted_rows
from tabflow.models.stacking import FoldModels, Stack, fit_second_level
from tabflow.models.store import load_models, save_models
from tabflow.operators.cleaning import MedianFill, impute_random
from tabflow.operators.splits import kfold
from tabflow.operators.unions import union_all
from tabflow.operators.vectors import assemble_features
from tabflow.plans.deliveries.loading import LINEAGE_COLUMNS, read_deliveries
from tabflow.plans.passengers.features import FEATURES, STRICT_CODES, code_passengers
from tabflow.plans.passengers.survival import BASE_LEARNERS, FOLDS, META_LEARNER
from tabflow.plans.passengers.tables import TEST, TRAIN
from tabflow.plans.reports import write_report
from tabflow.runtime.session import literal_table
from tabflow.runtime.storage import materialize, scratch_folder
from tabflow.sources.csv import csv_sink
from tabflow.sources.deliveries import ingest
from tabflow.sources.tables import read_table, write_table

# These columns are not imputed, so a record with a null in any of them cannot be scored.
REQUIRED_COLUMNS = ["pclass", "name", "sex", "sibsp", "parch"]


def run_stack_training(
    spark: SparkSession,
    folder: str,
    output: str,
    learners: Mapping[str, Learner] = BASE_LEARNERS,
    second_level: Learner = META_LEARNER,
) -> dict:
    """Fit the survival stacking ensemble on ``passenger_train`` and save it.

    Writes ``models``, containing each fold's base models and the meta-model, and ``medians.parquet``.
    """
    train = TRAIN.read(spark, folder)
    fare_imputer = MedianFill.fit(train, "fare")
    features_df = assemble_features(
        code_passengers(_impute_ages(train), fare_imputer), FEATURES, label="survived"
    )
    features_df = kfold(
        materialize(features_df.select("passengerid", "features", "label")),
        "passengerid",
        FOLDS,
    )
    weighted_df = materialize(aggregate_weighted_rows(features_df, "fold"))
    base_models = FoldModels.fit(learners, weighted_df, k=FOLDS)
    stack = Stack(
        base_models,
        fit_second_level(
            second_level, base_models.transform(weighted_df), list(learners)
        ),
    )
    save_models(spark, f"{output}/models", stack.by_name())
    write_table(
        literal_table(
            spark, fare_imputer.medians.items(), "name string, median double"
        ),
        output,
        "medians",
    )
    return write_report(
        spark,
        output,
        {"n_models": len(stack.by_name()), "medians": fare_imputer.medians},
    )


def run_stack_scoring(
    spark: SparkSession, folder: str, output: str, stack: str, single_file: bool = False
) -> dict:
    """Predict survival for the delivered ``passenger_test`` files with a saved ensemble.

    Requires only the ``stack`` directory, not the training table. Writes ``predictions`` (CSV), ``votes.parquet``
    with each learner's vote, ``unscored.parquet`` with the reason for each rejected record, and a ``report``.
    """
    model = Stack.from_names(load_models(spark, f"{stack}/models"))
    fare_imputer = MedianFill(dict(read_table(spark, stack, "medians").collect()))
    ingested = ingest(
        read_deliveries(spark, folder, [TEST]), TRAIN.schema, "passengerid"
    ).stored()
    records = _impute_ages(ingested.accepted).withColumn("reason", _rejection_reason())

    features_df = assemble_features(
        code_passengers(records.filter("reason IS NULL"), fare_imputer), FEATURES
    )
    scored_df = model.transform(
        materialize(features_df.select(*LINEAGE_COLUMNS, "passengerid", "features"))
    )
    survived = col("predicted").alias("survived")
    write_table(
        scored_df.select(
            *LINEAGE_COLUMNS, "passengerid", *model.first_level.models, survived
        ),
        output,
        "votes",
    )
    export_df = (
        read_table(spark, output, "votes")
        .select("passengerid", "survived")
        .toDF("PassengerId", "Survived")
    )
    csv_sink(export_df, f"{output}/predictions", single_file=single_file)

    unscored_df = union_all([ingested.rejected, records.filter("reason IS NOT NULL")])
    write_table(
        unscored_df.select("file_name", *LINEAGE_COLUMNS, "passengerid", "reason"),
        output,
        "unscored",
    )
    reason_counts = dict(
        read_table(spark, output, "unscored").groupBy("reason").count().collect()
    )
    return write_report(
        spark, output, {"n_scored": export_df.count(), "unscored": reason_counts}
    )


def passenger_stored_stack_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the ensemble, then return the votes and prediction for each delivered test record."""
    stack_dir = scratch_folder(spark, "stored-stack")
    output = scratch_folder(spark, "stack-scores")
    run_stack_training(spark, folder, stack_dir)
    run_stack_scoring(spark, folder, output, stack_dir)
    return read_table(spark, output, "votes")


def _impute_ages(passengers: DataFrame) -> DataFrame:
    return impute_random(passengers, "age", "passengerid")


def _rejection_reason() -> Column:
    null_checks = [when(col(name).isNull(), f"no {name}") for name in REQUIRED_COLUMNS]
    domain_checks = [
        when(~col(name).isin(*codes), f"no code for {name}")
        for name, codes in STRICT_CODES.items()
    ]
    return coalesce(*null_checks, *domain_checks)
