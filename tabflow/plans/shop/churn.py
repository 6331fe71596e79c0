"""Predict shopper churn (a week of inactivity), with a backtest on the last week and a forecast for the next."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_diff,
    explode,
    expr,
    lit,
    to_date,
    when,
)

from tabflow.models.mllib import Logistic
from tabflow.operators.metrics import roc_auc
from tabflow.operators.unions import union_all
from tabflow.operators.vectors import assemble_features
from tabflow.plans.reports import figures, write_report
from tabflow.plans.shop.actions import WEEK, get_latest_date, read_actions
from tabflow.runtime.session import run_concurrently
from tabflow.runtime.storage import materialize, scratch_folder
from tabflow.sources.csv import csv_sink
from tabflow.sources.tables import read_table, write_table

# The lookback window is capped at two weeks so that features are comparable regardless of the log's length.
FEATURES = {
    "recent_days": "ln(1 + count_if(days_before BETWEEN 0 AND 13))",
    "recent_actions": "ln(1 + sum(if(days_before BETWEEN 0 AND 13, n, 0)))",
    "recency": "least(min(days_before) FILTER (WHERE days_before >= 0), 14)",
}
SUMMARY_AGGREGATES = {
    "n_actions": "sum(n) FILTER (WHERE days_before >= 0)",
    "n_active_days": "int(count_if(days_before >= 0))",
    "days_idle": "min(days_before) FILTER (WHERE days_before >= 0)",
    "churned": "int(count_if(days_before BETWEEN -7 AND -1) = 0)",
}


def build_user_snapshots(actions: DataFrame, as_of_dates: list[date]) -> DataFrame:
    """Build point-in-time ``features`` and a next-week churn label per ``as_of`` date and user seen by that date."""
    snapshots = (
        actions.groupBy("user_id", to_date("acted_at").alias("day"))
        .agg(count_distinct("action_id").alias("n"))
        .withColumn("as_of", explode(lit(as_of_dates)))
        .withColumn("days_before", date_diff("as_of", "day"))
        .groupBy("as_of", "user_id")
        .agg(
            *[
                expr(sql).alias(name)
                for name, sql in (SUMMARY_AGGREGATES | FEATURES).items()
            ]
        )
        .filter("n_active_days > 0")
    )
    return assemble_features(snapshots, FEATURES, label="churned").drop(*FEATURES)


def churn_scores(actions: DataFrame) -> DataFrame:
    """Return each user's churn ``prob`` as of the latest date (where ``churned`` is null) and one week earlier.

    Each date has its own model, trained on labels from the week ending on that date to avoid data leakage.
    """
    actions = actions.filter("user_id IS NOT NULL")
    latest_date = get_latest_date(actions)
    snapshots = materialize(
        build_user_snapshots(
            actions, [latest_date - 2 * WEEK, latest_date - WEEK, latest_date]
        )
    )

    def fit_and_score(as_of: date) -> DataFrame:
        model = Logistic().fit(snapshots.filter(col("as_of") == as_of - WEEK))
        return model.transform(snapshots.filter(col("as_of") == as_of))

    scored_df = union_all(
        run_concurrently(
            actions.sparkSession, fit_and_score, [latest_date - WEEK, latest_date]
        )
    )
    scored_df = scored_df.withColumn(
        "churned", when(col("as_of") < latest_date, col("churned"))
    )
    return scored_df.select(
        "as_of", "user_id", *SUMMARY_AGGREGATES, col("score").alias("prob")
    )


def run_churn_scoring(
    spark: SparkSession, folder: str, output: str, single_file: bool = False
) -> dict:
    """Forecast next week's shopper churn and backtest on the last week.

    Writes ``forecast`` (CSV, one row per user), ``churn.parquet`` with both as-of dates, and a backtest ``report``.
    """
    write_table(churn_scores(read_actions(spark, folder)), output, "churn")
    scores = read_table(spark, output, "churn")
    csv_sink(
        scores.filter("churned IS NULL"),
        f"{output}/forecast",
        ["user_id", "prob"],
        single_file,
    )
    backtest = roc_auc(scores, "prob", "churned").selectExpr(
        "n_pos + n_neg AS n_users",
        "try_divide(n_pos, n_pos + n_neg) AS churned_share",
        "auc",
    )
    return write_report(spark, output, {"backtest": figures(backtest)})


def shopper_churn_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`run_churn_scoring` and return each user's activity and churn probability for both as-of dates."""
    output = scratch_folder(spark, "churn")
    run_churn_scoring(spark, folder, output)
    return read_table(spark, output, "churn")
