"""Screening table definitions and readers."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.unions import union_unlabeled
from tabflow.plans.inputs import Feed

GENOTYPES = [
    "snp1",
    "snp2",
    "snp3",
    "snp21",
    "snp22",
    "snp23",
    "snp54",
    "snp55",
    "aceid",
]
MEASURES = [
    *GENOTYPES,
    "dmjiazushi",  # family history
    "nianling",  # age
    "yunci",  # number of pregnancies
    "shengao",  # height
    "yunqianbmi",  # pre-pregnancy body mass index
    "shousuoya",  # systolic pressure
    "shuzhangya",  # diastolic pressure
    "tangshaiyunzhou",  # gestational week at screening
    "kongfuxuetang",  # fasting glucose
    "ast",  # aspartate aminotransferase (liver enzyme)
    "tg",  # triglycerides
]

_COLUMNS = {"record_id": "bigint", **dict.fromkeys(MEASURES, "double")}
TRAIN = Feed(
    "screening_train", {**_COLUMNS, "label": "int"}, encoding="gbk", romanized=True
)
TEST = Feed("screening_test", _COLUMNS, encoding="gbk", romanized=True)

KEY = ["source_set", "record_id"]
UNLABELED = -1


def read_records(
    spark: SparkSession, folder: str, all_columns: bool = False
) -> DataFrame:
    """Union the training and test tables. With ``all_columns``, include the training table's undeclared columns."""
    return union_unlabeled(
        TRAIN.read(spark, folder, all_columns),
        TEST.read(spark, folder),
        "label",
        UNLABELED,
    )


def screening_union_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """Union the training and test records, setting the label of test records to -1."""
    return read_records(spark, folder).select(*KEY, *MEASURES, "label")
