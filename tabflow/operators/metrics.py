"""Evaluation metrics for binary classification scores."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    desc,
    greatest,
    least,
    lit,
    rint,
    spark_partition_id,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from tabflow.functions.missing import nan_as_null
from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.operators.histograms import (
    Slice,
    subdivide_ranges,
    unpivot_to_series,
    compute_initial_slices,
)
from tabflow.runtime.session import literal_table
from tabflow.runtime.storage import ship_package

# Score arrays are ranked in ranges of about RANGE_ROWS rows. Bounds come from RANGE_SAMPLE sampled rows per range.
RANGE_ROWS = 1 << 17
RANGE_SAMPLE = 32
_SCORE_COUNTS_DTYPE = np.dtype([("score", "f8"), ("pos", "u4"), ("neg", "u4")])


def roc_auc(df: DataFrame, score: str, label: str, by: ColumnNames = ()) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ROC AUC for each group.

    Tied pairs count as half. Rows with a missing score or a label other than 0 or 1 are ignored.
    The AUC is null if either class is absent.

    ``score`` may hold equal-length arrays, such as a booster's margins by round. Each array index is then a group,
    returned as ``stage``. Array input is scanned three times and does not support ``by``.
    """
    if isinstance(df.schema[score].dataType, ArrayType):
        if as_list(by):
            raise ValueError("arrays of scores are grouped by position alone")
        return _partitioned_roc_auc_by_stage(
            df.select(column(score).alias("scores"), column(label).cast("double"))
        )
    class_indicators = {
        "_pos": (column(label) == 1).cast("int"),
        "_neg": (column(label) == 0).cast("int"),
    }
    return weighted_roc_auc(df.withColumns(class_indicators), score, "_pos", "_neg", by)


def weighted_roc_auc(
    df: DataFrame, score: str, pos: str, neg: str, by: ColumnNames = ()
) -> DataFrame:
    """Compute :func:`roc_auc` where each row represents ``pos`` positives and ``neg`` negatives.

    Distinct scores are range-partitioned, so a large group spans many tasks. Pairs within a partition
    are counted locally; pairs across partitions are derived from per-partition totals.
    """
    keys = as_list(by)
    score_col = nan_as_null(df, score)
    per_score = df.groupBy(*keys, score_col.alias("_score")).agg(
        _sum_where(score_col.isNotNull(), pos).alias("n_pos"),
        _sum_where(score_col.isNotNull(), neg).alias("n_neg"),
    )
    partitioned = per_score.repartitionByRange(*keys, "_score").withColumns(
        {"_range": spark_partition_id(), "_wins": F.col("n_pos") * (F.col("n_neg") / 2)}
    )
    return _compute_auc_from_ranges(
        _merge_sorted_runs(partitioned, [*keys, "_range"], "_score"), keys
    )


def approx_roc_auc(
    df: DataFrame, cols: ColumnNames, pos: str, neg: str, tolerance: float = 0.005
) -> DataFrame:
    """Return one row per column with exact class counts and the ROC AUC to within ``tolerance``.

    Only histograms are sorted or shuffled. All error comes from pairs in the same slice, so dense
    slices are subdivided until the error bound is within ``tolerance``. ``df`` is scanned a few times.
    """
    series_df = unpivot_to_series(df, cols, keep=[pos, neg])
    count_exprs = [F.sum(pos), F.sum(neg)]
    histograms = {s.series: [s] for s in compute_initial_slices(series_df, count_exprs)}
    while to_refine := [
        s
        for slices in histograms.values()
        for s in _select_slices_to_refine(slices, tolerance)
    ]:
        refined = subdivide_ranges(series_df, to_refine, count_exprs)
        for name, slices in histograms.items():
            histograms[name] = [
                child for parent in slices for child in refined.get(parent, [parent])
            ]
    rows = [(name, *_histogram_auc(histograms.get(name, []))) for name in as_list(cols)]
    schema = "column_name string, n_pos bigint, n_neg bigint, approx_auc double"
    return literal_table(df.sparkSession, rows, schema)


def score_summary(
    scores: DataFrame, col: str = "auc", by: ColumnNames = ()
) -> DataFrame:
    """Add each group's mean and population standard deviation of fold scores to its rows."""
    window = Window.partitionBy(*as_list(by))
    return scores.withColumns(
        {
            f"mean_{col}": avg(col).over(window),
            f"std_{col}": stddev_pop(col).over(window),
        }
    )


def threshold_sweep(df: DataFrame, score: str, **counts: Column) -> DataFrame:
    """For each ``threshold_pct`` from 0 to 100, count the rows that score strictly above it.

    Each keyword maps an output column to the condition it counts. ``threshold_pct`` -1 covers all
    rows with a score. Rows are aggregated per threshold before the cumulative sums are computed.
    """
    score_col = nan_as_null(df, score)
    # Scaling by 100 can introduce rounding error, so compare directly against the nearest threshold.
    nearest_pct = rint(least(greatest(score_col, lit(0.0)), lit(1.0)) * 100).cast("int")
    highest_exceeded = when(score_col > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    per_threshold = (
        df.filter(score_col.isNotNull())
        .groupBy(highest_exceeded.alias("threshold_pct"))
        .agg(*[count_if(condition).alias(name) for name, condition in counts.items()])
    )
    thresholds = df.sparkSession.range(-1, 101, 1, 1).select(
        F.col("id").cast("int").alias("threshold_pct")
    )
    descending_window = Window.orderBy(desc("threshold_pct"))
    return thresholds.join(per_threshold, "threshold_pct", "left").withColumns(
        {name: coalesce(F.sum(name).over(descending_window), lit(0)) for name in counts}
    )


def _partitioned_roc_auc_by_stage(df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per stage, shuffling sorted runs instead of one row per score.

    Sampling is used only to balance the ranges; the AUC is computed over all rows.
    """
    ship_package(df.sparkSession)
    df = df.filter("scores IS NOT NULL")
    n_rows = max(df.count(), 1)
    n_ranges = max(2, math.ceil(n_rows / RANGE_ROWS))
    sampled_rows = (
        df.select("scores")
        .sample(min(1.0, RANGE_SAMPLE * n_ranges / n_rows), seed=0)
        .collect()
    )
    bounds = np.sort(np.array([row.scores for row in sampled_rows], float), axis=0)[
        RANGE_SAMPLE::RANGE_SAMPLE
    ].T
    per_range = (
        df.mapInArrow(
            partial(_build_sorted_runs, bounds),
            "stage bigint, _range bigint, run binary",
        )
        .groupBy("stage", "_range")
        .applyInArrow(
            _aggregate_range,
            "stage bigint, _range bigint, n_pos bigint, n_neg bigint, _wins double",
        )
    )
    return _compute_auc_from_ranges(
        per_range.withColumn("stage", F.col("stage").cast("int")), ["stage"]
    )


def _build_sorted_runs(
    bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize the sorted distinct scores and their class counts for each batch, stage and range."""
    for scores, labels in (batch.columns for batch in batches if len(batch)):
        matrix = (
            scores.flatten().to_numpy(zero_copy_only=False).reshape(len(scores), -1)
        )
        labels = labels.to_numpy(zero_copy_only=False)
        for stage, values in enumerate(matrix.T):
            has_score = ~np.isnan(values)
            run = np.rec.fromarrays(
                _count_labels_by_score(
                    values[has_score], labels[has_score] == 1, labels[has_score] == 0
                ),
                _SCORE_COUNTS_DTYPE,
            )
            parts = np.split(
                np.asarray(run),
                run.score.searchsorted(bounds[stage]) if len(bounds) else [],
            )
            runs = [part.tobytes() for part in parts]
            yield pa.record_batch(
                {
                    "stage": [stage] * len(runs),
                    "_range": np.arange(len(runs)),
                    "run": runs,
                }
            )


def _aggregate_range(key: tuple, runs: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(runs["run"].to_pylist()), _SCORE_COUNTS_DTYPE)
    _, pos, neg = _count_labels_by_score(
        entries["score"], entries["pos"], entries["neg"]
    )
    u_statistic = float((pos * (neg.cumsum() - neg / 2)).sum())
    totals = {
        "n_pos": [int(pos.sum())],
        "n_neg": [int(neg.sum())],
        "_wins": [u_statistic],
    }
    return pa.table({"stage": [key[0].as_py()], "_range": [key[1].as_py()], **totals})


def _count_labels_by_score(
    scores: np.ndarray, pos: np.ndarray, neg: np.ndarray
) -> list[np.ndarray]:
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    return [unique_scores, np.bincount(inverse, pos), np.bincount(inverse, neg)]


def _compute_auc_from_ranges(per_range: DataFrame, keys: list[str]) -> DataFrame:
    totals = _merge_sorted_runs(per_range, keys, "_range")
    auc = try_divide("_wins", F.col("n_pos").cast("double") * F.col("n_neg"))
    return totals.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def _sum_where(condition: Column, name: str) -> Column:
    return coalesce(F.sum(when(condition, column(name))), lit(0))


def _merge_sorted_runs(runs: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Combine the class counts and Mann-Whitney U statistics (``_wins``) of ordered score runs.

    Each run's positives also outrank the negatives of all preceding runs.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    neg_below = (F.sum("n_neg").over(cumulative_window) - F.col("n_neg")).cast("double")
    return (
        runs.withColumn("_wins", F.col("_wins") + F.col("n_pos") * neg_below)
        .groupBy(*keys)
        .agg(
            *[coalesce(F.sum(c), lit(0)).alias(c) for c in ("n_pos", "n_neg", "_wins")]
        )
    )


def _class_totals(slices: Sequence[Slice]) -> tuple[int, int]:
    return sum(s.counts[0] for s in slices), sum(s.counts[1] for s in slices)


def _select_slices_to_refine(slices: Sequence[Slice], tolerance: float) -> list[Slice]:
    """Return the slices to subdivide, or none if treating same-slice pairs as ties meets ``tolerance``.

    If no slice holds more than a ``tolerance`` fraction of both classes, the error is within it. So at
    least one slice qualifies while the error may be larger, and at most ``1 / tolerance`` do.
    """
    n_pos, n_neg = _class_totals(slices)
    splittable = [s for s in slices if s.low < s.high]
    if (
        sum(s.counts[0] * s.counts[1] for s in splittable)
        <= 2 * tolerance * n_pos * n_neg
    ):
        return []
    return [
        s
        for s in splittable
        if min(s.counts[0] / n_pos, s.counts[1] / n_neg) > tolerance
    ]


def _histogram_auc(slices: Sequence[Slice]) -> tuple[int, int, float | None]:
    n_pos, n_neg = _class_totals(slices)
    u_statistic = neg_below = 0
    for pos, neg in (s.counts for s in slices):
        u_statistic += pos * (neg_below + neg / 2)
        neg_below += neg
    return n_pos, n_neg, u_statistic / (n_pos * n_neg) if n_pos and n_neg else None
