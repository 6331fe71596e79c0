"""App embeddings trained on tap sequences, and the install prediction model that uses them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, pmod, to_date, when

from tabflow.functions.numeric import seeded_hash
from tabflow.models.boosting import GradientBoosting
from tabflow.models.skip_gram import sequence_embeddings
from tabflow.models.trees import score_probability
from tabflow.operators.cleaning import fill_constant
from tabflow.operators.joins import lookup_join
from tabflow.operators.target_encoding import target_encode
from tabflow.operators.vectors import assemble_features
from tabflow.plans.ads.rates import CATEGORICAL_COLUMNS
from tabflow.runtime.storage import materialize
from tabflow.sources.tables import read_table

EMBEDDING_DIM = 16
FOLDS = 5
INSTALL_MODEL = GradientBoosting(
    rounds=40,
    rate=0.1,
    max_depth=4,
    min_leaf_rows=50,
    l2=10,
    row_share=0.8,
    feature_share=0.8,
)


def train_app_embeddings(taps: DataFrame) -> DataFrame:
    """Train skip-gram embeddings for apps with at least five taps, using one sequence per IP address."""
    return sequence_embeddings(
        taps,
        "ip",
        "app",
        ["tapped_at", "tap_id"],
        EMBEDDING_DIM,
        context=5,
        min_count=5,
    )


def score_latest_day(taps: DataFrame) -> DataFrame:
    """Predict the install probability of each tap on the latest day, training only on earlier days.

    Features are the app embedding, the hour, and the target-encoded categorical columns. Training taps
    use out-of-fold encodings. If there is no earlier day to train on, every tap is scored 0.5.
    """
    day = to_date("tapped_at")
    first_day, latest_day = taps.agg(F.min(day), F.max(day)).first()
    if first_day == latest_day:
        return taps.select("tap_id", "attributed", lit(0.5).alias("prob"))

    is_train = day < lit(latest_day)
    taps = taps.withColumn(
        "fold", when(is_train, pmod(seeded_hash("tap_id", 0), lit(FOLDS)).cast("int"))
    )
    embeddings = materialize(train_app_embeddings(taps.filter(is_train)).drop("n"))
    derived_cols = {f"app_{i}": col("embedding")[i] for i in range(EMBEDDING_DIM)} | {
        "hour": hour("tapped_at")
    }
    feature_cols = [*derived_cols, *(f"{name}_rate" for name in CATEGORICAL_COLUMNS)]
    features_df = materialize(
        lookup_join(
            target_encode(taps, CATEGORICAL_COLUMNS, "attributed", "fold", k=FOLDS),
            embeddings,
            "app",
        )
        .withColumns(derived_cols)
        .transform(fill_constant, 0, feature_cols)
        .transform(assemble_features, feature_cols, label="attributed")
        .select("tap_id", "fold", "features", "label")
    )
    model = INSTALL_MODEL.fit(features_df.filter("fold IS NOT NULL"))
    scored = score_probability(model, features_df.filter("fold IS NULL"))
    return scored.select("tap_id", col("label").alias("attributed"), "prob")


def ad_app_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's tap count and skip-gram embedding, trained on the full tap log."""
    return train_app_embeddings(read_table(spark, folder, "ad_taps")).withColumnRenamed(
        "n", "n_taps"
    )


def ad_attribution_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the install probability of each tap on the latest day in the log."""
    return score_latest_day(read_table(spark, folder, "ad_taps"))
