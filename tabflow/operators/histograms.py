"""Iteratively refined histograms for rank queries that would otherwise need a sort.

The input is a long-format table of ``(series, value)``. The first scan finds each series' range.
Each later scan splits only the ranges still of interest into equal-width slices (bins). Every scan
is one partial aggregation of bounded size, so neither row counts nor ties overload a single task.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import IntegralType

from tabflow.functions.missing import nan_as_null_sql
from tabflow.functions.names import ColumnNames, as_list, quote_literal
from tabflow.runtime.session import literal_table

MAX_SERIES = 1024
MAX_SLICES_PER_RANGE = 4096
SLICES_PER_SCAN = 1 << 17


class Slice(NamedTuple):
    """A histogram bin of one series: its observed minimum ``low``, maximum ``high`` and counts."""

    series: Hashable
    low: float
    high: float
    counts: tuple[int, ...]


def unpivot_to_series(
    df: DataFrame, cols: ColumnNames, keep: ColumnNames = ()
) -> DataFrame:
    """Unpivot numeric columns into ``(series, value)`` rows. Missing values become null."""
    struct_exprs = [
        f"struct({quote_literal(name)} AS series, double({nan_as_null_sql(df, name)}) AS value)"
        for name in as_list(cols)
    ]
    return df.select(*as_list(keep), expr(f"inline(array({', '.join(struct_exprs)}))"))


def compute_initial_slices(df: DataFrame, count_exprs: Sequence[Column]) -> list[Slice]:
    """Return one full-range slice for each series that has non-null values."""
    ranges = (
        df.filter(col("value").isNotNull())
        .groupBy("series")
        .agg(F.min("value"), F.max("value"), *count_exprs)
        .limit(MAX_SERIES + 1)
        .collect()
    )
    if len(ranges) > MAX_SERIES:
        raise ValueError(
            f"at most {MAX_SERIES} columns or classes can be ranked at once"
        )
    return [
        Slice(series, low, high, tuple(counts)) for series, low, high, *counts in ranges
    ]


def subdivide_ranges(
    df: DataFrame, ranges: Sequence[Slice], count_exprs: Sequence[Column]
) -> dict[Slice, list[Slice]]:
    """Split each range into narrower, non-empty slices in ascending order, using a single scan."""
    n_slices = max(16, min(MAX_SLICES_PER_RANGE, SLICES_PER_SCAN // len(ranges)))
    if isinstance(df.schema["value"].dataType, IntegralType):
        value_type = "bigint"
        slice_index = expr("value div width")
        widths = [(parent.high - parent.low) // n_slices + 1 for parent in ranges]
    else:
        value_type = "double"
        slice_index = expr("rint(value / width)")
        widths = [
            _power_of_two_width(parent.low, parent.high, n_slices) for parent in ranges
        ]
    series_type = df.schema["series"].dataType.simpleString()
    bounds = literal_table(
        df.sparkSession,
        [
            (i, *parent[:3], width)
            for i, (parent, width) in enumerate(zip(ranges, widths))
        ],
        f"span int, of {series_type}, low {value_type}, high {value_type}, width {value_type}",
    )
    histogram = (
        df.join(
            broadcast(bounds), expr("series <=> of AND value >= low AND value <= high")
        )
        .groupBy("span", slice_index)
        .agg(F.min("value"), F.max("value"), *count_exprs)
        .toArrow()
    )
    slices = defaultdict(list)
    for i, _, low, high, *counts in sorted(
        zip(*(field.to_pylist() for field in histogram.columns))
    ):
        slices[ranges[i]].append(Slice(ranges[i].series, low, high, tuple(counts)))
    return slices


def _power_of_two_width(low: float, high: float, n_slices: int) -> float:
    """Return a power-of-two slice width, so division is exact and separates even adjacent doubles."""
    low = max(low, -sys.float_info.max)
    high = min(high, sys.float_info.max)
    width = max(high / n_slices - low / n_slices, math.ulp(max(abs(low), abs(high))))
    return math.ldexp(0.5, math.frexp(width)[1])
