"""Recommendations by implicit-feedback matrix factorisation (Hu, Koren and Volinsky 2008)."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tabflow.functions.names import column
from tabflow.models.factor_search import top_k_unseen_items
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import with_row_index
from tabflow.runtime.session import run_concurrently
from tabflow.runtime.storage import materialize

MAX_IDS = 2**31 - 1
# User-item pairs per ALS block: enough to amortise task overhead, few enough to fit in one task.
MIN_BLOCK_PAIRS = 40_000
MAX_BLOCK_PAIRS = 5_000_000


def als_recommend(
    interactions: DataFrame,
    user_col: str,
    item_col: str,
    k: int = 10,
    factors: int = 10,
    iterations: int = 10,
    confidence: float = 10.0,
    regularization: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return each user's top ``k`` unseen items by ``score``, using interaction counts as implicit ratings."""
    spark = interactions.sparkSession
    pairs = interactions.select(
        column(user_col).alias("user"), column(item_col).alias("item")
    ).dropna()
    pair_counts = materialize(
        pairs.groupBy("user", "item").agg(count("*").alias("rating"))
    )
    n_pairs = pair_counts.count()
    if not n_pairs:
        empty_df = pair_counts.select("user", lit(1), "item", lit(0.0))
        return empty_df.toDF(user_col, "rank_no", item_col, "score")

    # MLlib requires 32-bit ids. Map ids to sequential indices, since hashes could collide.
    def index_ids(id_col: str) -> DataFrame:
        ids = with_row_index(
            pair_counts.select(id_col).distinct(), id_col, f"{id_col}_no"
        )
        if n_pairs > MAX_IDS and ids.count() > MAX_IDS:
            raise ValueError(
                f"alternating least squares takes at most {MAX_IDS} {id_col}s"
            )
        return ids.withColumn(f"{id_col}_no", col(f"{id_col}_no").cast("int"))

    users, items = run_concurrently(spark, index_ids, ["user", "item"])
    # Materialise the ratings so MLlib does not run these joins twice.
    ratings = materialize(
        lookup_join(lookup_join(pair_counts, users, "user"), items, "item").drop(
            "user", "item"
        )
    )
    parallelism = spark.sparkContext.defaultParallelism
    n_blocks = max(
        min(parallelism, n_pairs // MIN_BLOCK_PAIRS),
        math.ceil(n_pairs / MAX_BLOCK_PAIRS),
    )
    model = ALS(
        rank=factors,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=confidence,
        regParam=regularization,
        userCol="user_no",
        itemCol="item_no",
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    ).fit(ratings)

    recommendations = top_k_unseen_items(
        users.join(model.userFactors.toDF("user_no", "factors"), "user_no").drop(
            "user_no"
        ),
        items.join(model.itemFactors.toDF("item_no", "factors"), "item_no").drop(
            "item_no"
        ),
        pair_counts.drop("rating"),
        k,
    )
    return recommendations.select("user", "rank_no", "item", "score").toDF(
        user_col, "rank_no", item_col, "score"
    )
