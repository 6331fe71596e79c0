"""Rolling counts and time gaps between events, per key.

To handle skew, rows are pre-aggregated by key and timestamp, and windows are partitioned by key and time
bucket. Even a key with a third of all rows is spread across many tasks. Timestamps use wall-clock time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    when,
)

from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.operators.joins import lookup_join

_MICROS_PER_SECOND = 1_000_000


def trailing_counts(
    df: DataFrame, by: ColumnNames, ts_col: str, seconds: int, out: str
) -> DataFrame:
    """Add a rolling row count per key over a trailing window of ``seconds``, inclusive of both bounds."""
    keys = as_list(by)
    window_micros = seconds * _MICROS_PER_SECOND
    events = df.withColumn("_time", _to_micros(ts_col))
    period_start = _period(window_micros)
    # A timestamp can contribute to windows ending in its own period or the next.
    ts_counts = events.groupBy(*keys, "_time").agg(count("*").alias("_n"))
    ts_counts = ts_counts.withColumn(
        "_period", explode(array(period_start, period_start + window_micros))
    )
    period_window = Window.partitionBy(*keys, "_period").orderBy("_time")
    running_count, expired_count = (
        F.sum("_n").over(period_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -window_micros - 1)
    )
    counts = ts_counts.withColumn(
        out, running_count - coalesce(expired_count, lit(0))
    ).filter(col("_period") == period_start)
    return lookup_join(
        events, counts.select(*keys, "_time", out), [*keys, "_time"]
    ).drop("_time")


def lag_lead_gaps(
    df: DataFrame,
    by: ColumnNames,
    ts_col: str,
    tiebreaker: str,
    out: tuple[str, str],
    period_seconds: int = 3600,
) -> DataFrame:
    """Add the whole seconds since the previous row and until the next row per key, or null if there is none.

    Rows with equal timestamps are ordered by the unique column ``tiebreaker``. Null is treated as a regular key.
    """
    keys = as_list(by)
    events = df.withColumn("_time", _to_micros(ts_col))
    timestamps = events.groupBy(*keys, "_time").agg(
        F.min(tiebreaker).alias("_first"), F.max(tiebreaker).alias("_last")
    )
    timestamps = timestamps.withColumn(
        "_period", _period(period_seconds * _MICROS_PER_SECOND)
    )
    key_window = Window.partitionBy(*keys).orderBy("_period")
    periods = timestamps.groupBy(*keys, "_period").agg(
        lag(F.max("_time")).over(key_window).alias("_before"),
        lead(F.min("_time")).over(key_window).alias("_after"),
    )
    period_window = Window.partitionBy(*keys, "_period").orderBy("_time")
    timestamps = lookup_join(timestamps, periods, [*keys, "_period"]).withColumns(
        {
            "_before": coalesce(lag("_time").over(period_window), "_before"),
            "_after": coalesce(lead("_time").over(period_window), "_after"),
        }
    )
    lag_gap = when(column(tiebreaker) > col("_first"), 0).otherwise(
        expr(f"(_time - _before) div {_MICROS_PER_SECOND}")
    )
    lead_gap = when(column(tiebreaker) < col("_last"), 0).otherwise(
        expr(f"(_after - _time) div {_MICROS_PER_SECOND}")
    )
    joined = lookup_join(events, timestamps, [*keys, "_time"])
    return joined.select(
        *map(column, df.columns), lag_gap.alias(out[0]), lead_gap.alias(out[1])
    )


def _to_micros(ts_col: str) -> Column:
    since_epoch = column(ts_col).cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return (since_epoch.cast("decimal(20, 6)") * _MICROS_PER_SECOND).cast("bigint")


def _period(period_micros: int) -> Column:
    return col("_time") - pmod("_time", lit(period_micros))
