"""Build acquisition campaign audiences: the users most likely to make a first purchase in each category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    explode,
    expr,
    lit,
    to_date,
)

from tabflow.models.mllib import Logistic
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import with_group_position
from tabflow.operators.vectors import assemble_features
from tabflow.plans.reports import figures, write_report
from tabflow.plans.shop.actions import WEEK, get_latest_date, read_actions
from tabflow.runtime.storage import materialize, publish, scratch_folder
from tabflow.sources.tables import table_path

# Prospects are nearly a full cross join of users and categories, so the number of categories must be bounded.
MAX_CATEGORIES = 10_000
AUDIENCE_SCHEMA = "category int, rank_no int, user_id bigint, score double, converted int, n_prospects bigint"
FEATURES = {
    "interest": "ln((n_actions + 0.1) / (user_actions + 2))",
    "has_carted": "int(n_carts > 0)",
    "user_pace": "ln(user_actions / n_days)",
    "user_buy_share": "ln((user_buys + 1) / (user_actions + 10))",
    "category_pace": "ln((category_buys + 1) / n_days)",
}


def weekly_activity(actions: DataFrame, latest_date: date) -> DataFrame:
    """Count distinct actions per user, category and ``weeks_ago`` (0: last week, 1: the week before, 2: earlier)."""
    days_ago = date_diff(lit(latest_date), to_date("acted_at"))
    return (
        actions.select(
            "action_id", "user_id", "category", "kind", days_ago.alias("days_ago")
        )
        .distinct()
        .groupBy(
            "user_id",
            "category",
            expr(f"least(days_ago div {WEEK.days}, 2) AS weeks_ago"),
        )
        .agg(
            count("*").alias("n_actions"),
            expr("count_if(kind = 'cart') AS n_carts"),
            expr("count_if(kind = 'buy') AS n_buys"),
            F.max("days_ago").alias("days_ago"),
        )
    )


def prospects(activity: DataFrame, weeks_ago: int) -> DataFrame:
    """Return prospects at the start of a week, with ``features`` from prior activity and ``label`` from that week."""
    history = activity.filter(col("weeks_ago") > weeks_ago)
    sales = history.groupBy("category").agg(
        F.sum("n_buys").alias("category_buys"), F.max("days_ago").alias("oldest")
    )
    category_rows = sales.limit(MAX_CATEGORIES + 1).collect()
    if len(category_rows) > MAX_CATEGORIES:
        raise ValueError(f"audiences are made for at most {MAX_CATEGORIES} categories")
    categories = lit(
        [row.category for row in category_rows if row.category is not None]
    ).cast("array<int>")
    n_days = (
        max((row.oldest for row in category_rows), default=0)
        + 1
        - (weeks_ago + 1) * WEEK.days
    )

    join_keys = ["user_id", "category"]
    count_cols = ["n_actions", "n_carts", "n_buys"]
    user_category_counts = history.groupBy(*join_keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    conversions = activity.filter(f"weeks_ago = {weeks_ago} AND n_buys > 0").select(
        *join_keys, lit(1).alias("label")
    )
    pairs = (
        history.groupBy("user_id")
        .agg(
            F.sum("n_actions").alias("user_actions"), F.sum("n_buys").alias("user_buys")
        )
        .withColumns({"n_days": lit(n_days), "category": explode(categories)})
        .join(user_category_counts, join_keys, "left")
        .join(conversions, join_keys, "left")
        .fillna(0)
        .filter("n_buys = 0")
    )
    enriched = lookup_join(pairs, sales, "category").withColumns(
        {name: expr(sql) for name, sql in FEATURES.items()}
    )
    return materialize(
        assemble_features(enriched, FEATURES).select(*join_keys, "features", "label")
    )


def audiences(actions: DataFrame) -> DataFrame:
    """Return the top decile of each category's prospects for the log's last week, with a conversion flag.

    A prospect is a user with prior activity but no prior purchase in the category. The model is trained on the
    week before the campaign, so data from the campaign week never leaks into the scores.
    """
    actions = actions.filter("user_id IS NOT NULL")
    activity = materialize(weekly_activity(actions, get_latest_date(actions)))
    scored_df = (
        Logistic()
        .fit(prospects(activity, weeks_ago=1))
        .transform(prospects(activity, weeks_ago=0))
    )
    ranked_df = with_group_position(
        scored_df.drop("features"), "category", [desc("score"), "user_id"]
    )
    return ranked_df.filter("10 * position < group_size").selectExpr(
        "category",
        "int(position + 1) AS rank_no",
        "user_id",
        "score",
        "label AS converted",
        "group_size AS n_prospects",
    )


def run_targeting(spark: SparkSession, folder: str, output: str) -> dict:
    """Write each category's audience for an acquisition campaign.

    ``audiences.parquet`` is partitioned by category, and the ``report`` includes the conversion rate.
    """
    audience_df = audiences(read_actions(spark, folder)).hint("rebalance", "category")
    publish(
        spark,
        table_path(output, "audiences"),
        audience_df.write.partitionBy("category").parquet,
    )
    aggs = [
        "count(DISTINCT category) AS n_categories",
        "count(*) AS n_listed",
        "avg(converted) AS converted_share",
    ]
    return write_report(
        spark, output, figures(read_audiences(spark, output).selectExpr(*aggs))
    )


def read_audiences(spark: SparkSession, output: str) -> DataFrame:
    audience_df = spark.read.schema(AUDIENCE_SCHEMA).parquet(
        table_path(output, "audiences")
    )
    return audience_df.select("category", *audience_df.drop("category").columns)


def category_prospect_targeting(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`run_targeting` and return each category's ranked audience."""
    output = scratch_folder(spark, "audiences")
    run_targeting(spark, folder, output)
    return read_audiences(spark, output)
