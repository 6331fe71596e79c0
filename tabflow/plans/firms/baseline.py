"""Baseline for the risk model: score each firm by its industry's failure rate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    row_number,
    try_divide,
)

from tabflow.operators.joins import lookup_join
from tabflow.operators.metrics import threshold_sweep
from tabflow.operators.unions import union_all
from tabflow.plans.firms.submission import flag_firms, read_scores, write_scores
from tabflow.plans.firms.tables import (
    MISSING_ATTRIBUTE_SENTINEL,
    EVAL,
    REGISTER,
    TRAIN,
    UNKNOWN_FIRM_SENTINEL,
)
from tabflow.plans.reports import write_report
from tabflow.runtime.storage import materialize, scratch_folder


def industry_scores(spark: SparkSession, folder: str) -> tuple[DataFrame, int, int]:
    """Return ``prob`` for each evaluation firm, plus the positive and total training row counts.

    Industries without training rows fall back to the overall failure rate.
    """
    tables = [
        TRAIN.read(spark, folder).select("eid", "target"),
        EVAL.read(spark, folder).select("eid", lit(True).alias("listed")),
        REGISTER.read(spark, folder)
        .select("eid", "row_no", "industry")
        .fillna(MISSING_ATTRIBUTE_SENTINEL),
    ]
    # One aggregation over all three tables replaces two joins and a deduplication.
    firms = materialize(
        union_all(tables)
        .groupBy("eid")
        .agg(
            coalesce(min_by("industry", "row_no"), lit(UNKNOWN_FIRM_SENTINEL)).alias(
                "industry"
            ),
            expr("count_if(target = 1) AS n_pos"),
            expr("count_if(target IN (0, 1)) AS n_rows"),
            bool_or("listed").alias("listed"),
        )
    )
    totals = [coalesce(F.sum(name), lit(0)) for name in ("n_pos", "n_rows")]
    n_pos, n_rows = firms.agg(*totals).first()
    rates = materialize(
        firms.groupBy("industry").agg(try_divide(*totals).alias("rate"))
    )
    prob = coalesce("rate", try_divide(lit(n_pos), lit(n_rows))).alias("prob")
    return (
        lookup_join(firms.filter("listed"), rates, "industry").select("eid", prob),
        n_pos,
        n_rows,
    )


def run_baseline(
    spark: SparkSession, folder: str, output: str, single_file: bool = False
) -> dict:
    """Score the evaluation firms by industry and write the scores in the risk model's output format."""
    scores, _, _ = industry_scores(spark, folder)
    return write_report(
        spark,
        output,
        {"written": write_scores(flag_firms(scores), output, single_file)},
    )


def firm_rate_baseline_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each evaluation firm's industry failure rate and flag, as written by :func:`run_baseline`."""
    output = scratch_folder(spark, "firm-baseline")
    run_baseline(spark, folder, output)
    return read_scores(spark, output)


def firm_threshold_for_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of firms flagged per threshold; ``chosen`` marks the closest to the training failure rate."""
    scores, n_pos, n_rows = industry_scores(spark, folder)
    sweep = threshold_sweep(scores.fillna(0.0, "prob"), "prob", n_flagged=lit(True))
    sweep = sweep.withColumn("n_firms", F.max("n_flagged").over(Window.partitionBy()))
    # Cross-multiply to avoid rounding errors, so shares equidistant from the rate tie exactly.
    n_flagged, n_firms = (
        col(name).cast("decimal(19,0)") for name in ("n_flagged", "n_firms")
    )
    distance_window = Window.orderBy(
        F.abs(n_flagged * n_rows - n_firms * n_pos), "threshold_pct"
    )
    return sweep.filter("threshold_pct >= 0").select(
        "threshold_pct",
        "n_flagged",
        try_divide("n_flagged", "n_firms").alias("flagged_share"),
        try_divide(lit(n_pos), lit(n_rows)).alias("train_share"),
        (row_number().over(distance_window) == 1).alias("chosen"),
    )
