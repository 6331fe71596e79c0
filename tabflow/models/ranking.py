"""Rank candidates with a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tabflow.models.base import Model
from tabflow.operators.ordering import top_k_per_group


def rerank(
    model: Model, candidates: DataFrame, user_col: str, item_col: str, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` candidates by score, breaking ties by item in ascending order."""
    scored = model.transform(candidates).select(user_col, item_col, "score")
    return top_k_per_group(scored, user_col, [desc("score"), item_col], k).select(
        user_col, "rank_no", item_col, "score"
    )
