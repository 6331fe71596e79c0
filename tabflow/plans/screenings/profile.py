"""Profile the distribution and univariate predictive power of each clinical measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count

from tabflow.operators.cleaning import missing_pattern
from tabflow.operators.histograms import unpivot_to_series
from tabflow.operators.metrics import roc_auc
from tabflow.operators.profile import column_stats, target_rate
from tabflow.operators.quantiles import exact_quantiles
from tabflow.operators.unions import union_all, union_tagged
from tabflow.plans.screenings.tables import MEASURES, TEST, TRAIN
from tabflow.runtime.session import literal_table


def screening_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measure's mean, standard deviation and missingness in the training and test sets."""
    feeds = {"train": TRAIN, "test": TEST}
    stats = {
        name: column_stats(feed.read(spark, folder), MEASURES)
        for name, feed in feeds.items()
    }
    return union_tagged(stats).withColumnRenamed("column_name", "measure")


def screening_exact_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles of each measure in the training set."""
    return exact_quantiles(
        TRAIN.read(spark, folder), MEASURES, [0.25, 0.5, 0.75]
    ).selectExpr(
        "column_name AS measure",
        "n_values",
        "quantiles[0] AS q25",
        "quantiles[1] AS q50",
        "quantiles[2] AS q75",
    )


def screening_missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count and positive rate for each missing-value pattern across the measures."""
    patterns = missing_pattern(TRAIN.read(spark, folder), MEASURES)
    n_missing = regexp_count("missing_pattern", lit("1")).alias("n_missing")
    rates = target_rate(patterns, "missing_pattern", "label")
    return rates.select("missing_pattern", n_missing, "n_rows", "n_pos", "rate")


def screening_measure_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each measure, ignoring missing values."""
    unpivoted_df = unpivot_to_series(TRAIN.read(spark, folder), MEASURES, keep="label")
    all_measures = literal_table(spark, [(name,) for name in MEASURES], "series string")
    auc_df = roc_auc(
        union_all([unpivoted_df, all_measures]), "value", "label", by="series"
    )
    return auc_df.withColumnRenamed("series", "measure")
