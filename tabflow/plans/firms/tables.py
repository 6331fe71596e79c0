"""Feed definitions and joins for the firm training set, evaluation set and register."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.joins import enrich_with_sentinels, exclude_rows, left_join
from tabflow.operators.ordering import dedup_keep_first
from tabflow.operators.splits import stratified_holdout
from tabflow.operators.unions import union_tagged
from tabflow.plans.inputs import Feed

ATTRIBUTE_TYPES = {
    "reg_year": "int",
    "province": "int",
    "industry": "int",
    "firm_type": "int",
    "capital": "double",
    "paid_in": "double",
    "branches": "int",
    "investors": "int",
    "lawsuits": "int",
    "debt_ratio": "double",
}
ATTRIBUTES = list(ATTRIBUTE_TYPES)

TRAIN = Feed("firm_train", {"eid": "bigint", "target": "int"}, ordered=True)
EVAL = Feed("firm_eval", {"eid": "bigint"}, ordered=True)
REGISTER = Feed("firm_base", {"eid": "bigint", **ATTRIBUTE_TYPES}, ordered=True)

# Fill values for missing register attributes and for firms with no match in the register.
MISSING_ATTRIBUTE_SENTINEL = 0
UNKNOWN_FIRM_SENTINEL = -7

# Fraction of each class held out for validation, and the sampling seed.
HOLDOUT_SHARES = {1: 0.3, 0: 0.1}
HOLDOUT_SEED = 70


def enrich(firms: DataFrame, register: DataFrame) -> DataFrame:
    """Left join firms to all matching register rows, using sentinels for missing values and unmatched firms."""
    register = register.withColumnRenamed("row_no", "base_row_no")
    return enrich_with_sentinels(
        firms,
        register,
        "eid",
        MISSING_ATTRIBUTE_SENTINEL,
        UNKNOWN_FIRM_SENTINEL,
        "base_row_no",
    )


def deduplicate_register(register: DataFrame) -> DataFrame:
    """Keep each firm's first register row in file order."""
    return dedup_keep_first(register, "eid", "row_no")


def firm_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the training set to the raw attributes of every matching register row."""
    joined = left_join(TRAIN.read(spark, folder), REGISTER.read(spark, folder), "eid")
    return joined.select("row_no_x", "eid", "target", "row_no_y", *ATTRIBUTES)


def firm_enrich_with_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich both datasets for modelling, using 0 for a missing attribute and -7 for an unknown firm or target."""
    firms = union_tagged(
        {"train": TRAIN.read(spark, folder), "eval": EVAL.read(spark, folder)}
    )
    return enrich(firms, REGISTER.read(spark, folder)).selectExpr(
        "source_set",
        "row_no",
        "base_row_no",
        "eid",
        "CASE source_set WHEN 'train' THEN target END AS target",
        *ATTRIBUTES,
    )


def firm_dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the register, keeping each firm's first row."""
    return deduplicate_register(REGISTER.read(spark, folder)).select(
        "eid", "row_no", *ATTRIBUTES
    )


def unseen_eval_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the evaluation rows whose firm is not in the training set."""
    unseen = exclude_rows(EVAL.read(spark, folder), TRAIN.read(spark, folder), "eid")
    return unseen.select("row_no", "eid")


def firm_stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled rows, holding out exactly 30% of positives and 10% of negatives."""
    train = TRAIN.read(spark, folder).select("row_no", "eid", "target")
    return stratified_holdout(train, "target", HOLDOUT_SHARES, "row_no", HOLDOUT_SEED)
