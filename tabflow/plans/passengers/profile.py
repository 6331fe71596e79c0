"""Survival rates and fitted bins for selecting and validating passenger features."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.binning import bin_quantile, bin_width
from tabflow.operators.cleaning import impute_median
from tabflow.operators.columns import cast_columns
from tabflow.operators.profile import target_rate
from tabflow.plans.passengers.features import with_bands, with_family
from tabflow.plans.passengers.tables import TRAIN


def group_rates(train: DataFrame) -> DataFrame:
    """Return passenger count, survivor count and survival rate per ``feature`` (class or sex) and ``group_value``."""
    cast_df = cast_columns(train, {"pclass": "string"})
    unpivoted = cast_df.unpivot("survived", ["pclass", "sex"], "feature", "group_value")
    return target_rate(unpivoted, ["feature", "group_value"], "survived")


def survival_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival rate per passenger class and per raw ``sex`` value."""
    return group_rates(TRAIN.read(spark, folder))


def survival_rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival rate per value of each derived feature, without imputation."""
    features_df = with_family(
        with_bands(cast_columns(TRAIN.read(spark, folder), {"age": "int"}))
    )
    feature_cols = ["fare_band", "age_band", "family_size", "is_alone"]
    unpivoted = features_df.unpivot("survived", feature_cols, "feature", "band")
    return target_rate(unpivoted, ["feature", "band"], "survived")


def fare_quartile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training fares to four equal-frequency bins after median imputation."""
    fares = TRAIN.read(spark, folder).select("passengerid", "fare")
    return bin_quantile(impute_median(fares, fares, "fare"), "fare", 4, "fare_bin")


def age_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training ages, cast to whole years, to five equal-width bins."""
    ages = cast_columns(
        TRAIN.read(spark, folder).select("passengerid", "age"), {"age": "int"}
    )
    return bin_width(ages, "age", 5, "age_bin")
