"""Profile the firm tables before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, inline, lit, struct

from tabflow.operators.joins import join_fanout, lookup_join
from tabflow.operators.metrics import approx_roc_auc, weighted_roc_auc
from tabflow.operators.ordering import preview
from tabflow.operators.profile import distinct_keys, key_universe
from tabflow.operators.quantiles import approx_quantiles
from tabflow.operators.unions import union_tagged
from tabflow.plans.firms.tables import (
    ATTRIBUTES,
    EVAL,
    REGISTER,
    TRAIN,
    deduplicate_register,
)
from tabflow.runtime.storage import materialize

QUARTILES = (25, 50, 75)


def count_outcomes_per_firm(train: DataFrame) -> DataFrame:
    """Count positive and negative rows per labelled firm, so duplicate keys cannot cause join fan-out."""
    return (
        train.filter("target IN (0, 1)")
        .groupBy("eid")
        .agg(expr("count_if(target = 1) AS pos"), expr("count_if(target = 0) AS neg"))
    )


def firm_base_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five register rows in file order."""
    return preview(REGISTER.read(spark, folder), "row_no")


def positive_firm_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct IDs of firms with at least one positive (failed) label."""
    return distinct_keys(TRAIN.read(spark, folder), "eid", col("target") == 1)


def firm_key_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct firms in the training set, the evaluation set, their intersection and their union."""
    datasets = {"train": TRAIN.read(spark, folder), "eval": EVAL.read(spark, folder)}
    return key_universe(datasets, "eid").withColumnRenamed("n_shared", "n_both")


def firm_join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each dataset that are unmatched or fan out when joined to the register."""
    register = REGISTER.read(spark, folder)
    datasets = {"train": TRAIN.read(spark, folder), "eval": EVAL.read(spark, folder)}
    return union_tagged(
        {name: join_fanout(firms, register, "eid") for name, firms in datasets.items()}
    )


def firm_auc_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC AUC of debt ratio as a predictor of firm failure, per industry."""
    register = deduplicate_register(REGISTER.read(spark, folder)).dropna(
        subset=["industry", "debt_ratio"]
    )
    joined = count_outcomes_per_firm(TRAIN.read(spark, folder)).join(register, "eid")
    return weighted_roc_auc(joined, "debt_ratio", "pos", "neg", by="industry")


def approx_attribute_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each attribute's quartiles in a single scan, with at most 0.1% rank error."""
    probs = [pct / 100 for pct in QUARTILES]
    estimates = [
        struct(lit(pct).alias("pct"), "n_values", get("quantiles", i).alias("estimate"))
        for i, pct in enumerate(QUARTILES)
    ]
    summary = approx_quantiles(
        REGISTER.read(spark, folder), ATTRIBUTES, probs, rank_error=0.001
    )
    return summary.select(
        col("column_name").alias("attribute"), inline(array(*estimates))
    )


def approx_attribute_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each attribute's ROC AUC against the labels of all matching training rows, to within 0.005."""
    outcomes = count_outcomes_per_firm(TRAIN.read(spark, folder))
    joined = lookup_join(REGISTER.read(spark, folder), outcomes, "eid", "inner").drop(
        "row_no", "eid"
    )
    auc_scores = approx_roc_auc(
        materialize(joined), ATTRIBUTES, "pos", "neg", tolerance=0.005
    )
    return auc_scores.withColumnRenamed("column_name", "attribute")
