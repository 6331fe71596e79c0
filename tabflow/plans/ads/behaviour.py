"""Tap volume and velocity features per IP address, for detecting click farms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tabflow.operators.joins import lookup_join
from tabflow.operators.timelines import lag_lead_gaps, trailing_counts
from tabflow.sources.tables import read_table

# Taps that share these keys are assumed to come from the same device and app.
SERIES_KEYS = ["ip", "app", "device", "os"]
GAP_COLUMNS = ("secs_since_previous", "secs_to_next")


def tap_behaviour(taps: DataFrame) -> DataFrame:
    """Compute per-tap features: the IP's total taps, distinct apps and past-hour taps, plus time gaps per series."""
    ip_totals = taps.groupBy("ip").agg(
        count("*").alias("ip_taps"), count_distinct("app").alias("ip_apps")
    )
    rolling_counts = trailing_counts(
        taps.select("tap_id", "ip", "tapped_at"),
        "ip",
        "tapped_at",
        3600,
        "ip_taps_past_hour",
    )
    gaps = lag_lead_gaps(
        taps.select("tap_id", *SERIES_KEYS, "tapped_at"),
        SERIES_KEYS,
        "tapped_at",
        "tap_id",
        GAP_COLUMNS,
    )
    features_df = lookup_join(rolling_counts, ip_totals, "ip").join(
        gaps.select("tap_id", *GAP_COLUMNS), "tap_id"
    )
    return features_df.select(
        "tap_id", "ip_taps", "ip_apps", "ip_taps_past_hour", *GAP_COLUMNS
    )


def ad_tap_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`tap_behaviour` for every tap in the log, including duplicate and late-arriving taps."""
    return tap_behaviour(read_table(spark, folder, "ad_taps"))
