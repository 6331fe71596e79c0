"""Install rates and reach by categorical feature of the tap log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, theta_sketch_agg, theta_sketch_estimate

from tabflow.operators.metrics import score_summary
from tabflow.operators.splits import kfold
from tabflow.operators.target_encoding import FoldCounts, target_encode
from tabflow.sources.tables import read_table

CATEGORICAL_COLUMNS = ["ip", "app", "device", "os", "channel"]
TARGET_ENCODED_COLUMNS = ["ip", "app", "channel"]
# A theta sketch with 2 ** 14 entries is exact up to that many distinct IPs; above that, its standard error is 0.8%.
SKETCH_BITS = 14


def ad_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tap's smoothed out-of-fold install rates by IP, app and channel."""
    encoded = target_encode(
        _read_taps_with_folds(spark, folder),
        TARGET_ENCODED_COLUMNS,
        "attributed",
        "fold",
    )
    return encoded.select(
        "tap_id", "fold", *[f"{name}_rate" for name in TARGET_ENCODED_COLUMNS]
    )


def ad_rate_model_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well out-of-fold install rates rank taps, per categorical feature and fold."""
    counts = FoldCounts.fit(
        _read_taps_with_folds(spark, folder), CATEGORICAL_COLUMNS, "attributed", "fold"
    )
    return score_summary(counts.cross_validate(), by="feature")


def approx_distinct_ad_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tap count and approximate distinct IP count per channel."""
    approx_ips = theta_sketch_estimate(theta_sketch_agg("ip", SKETCH_BITS))
    return (
        read_table(spark, folder, "ad_taps")
        .filter("channel IS NOT NULL")
        .groupBy("channel")
        .agg(count("*").alias("n_taps"), approx_ips.alias("approx_ips"))
    )


def _read_taps_with_folds(spark: SparkSession, folder: str) -> DataFrame:
    return kfold(read_table(spark, folder, "ad_taps"), "tap_id")
