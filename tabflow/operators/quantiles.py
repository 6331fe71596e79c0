"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects all distinct values of a column in one task. This module finds
exact ranks with a few histogram scans instead: about five for a trillion uniformly distributed values.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, percentile_approx, struct

from tabflow.functions.missing import nan_as_null
from tabflow.functions.names import ColumnNames, as_list
from tabflow.operators.histograms import (
    Slice,
    subdivide_ranges,
    unpivot_to_series,
    compute_initial_slices,
)
from tabflow.runtime.session import literal_table


@dataclass
class OrderStatistics:
    """The size of a series and its values at the requested zero-based ranks."""

    size: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def quantile(self, prob: float) -> float | None:
        """Return the linearly interpolated value at position ``prob * (size - 1)``."""
        if not self.size:
            return None
        position = prob * (self.size - 1)
        lower = self.values[math.floor(position)]
        upper = self.values[math.ceil(position)]
        if lower == upper or math.isinf(lower):
            return lower
        return lower + (upper - lower) * (position - math.floor(position))


def order_statistics(
    df: DataFrame, get_ranks: Callable[[Hashable, int], Iterable[int]]
) -> dict[Hashable, OrderStatistics]:
    """Compute exact order statistics for a table of ``(series, value)``, ignoring null values.

    ``get_ranks(series, size)`` returns the ranks to compute. Out-of-range ranks are ignored.
    """
    count_exprs = [count("*")]
    initial_slices = compute_initial_slices(df, count_exprs)
    series_stats = {s.series: OrderStatistics(s.counts[0]) for s in initial_slices}
    target_ranks = {
        series: set(get_ranks(series, stats.size))
        for series, stats in series_stats.items()
    }

    # Map each slice to the rank of its lowest value.
    start_ranks: dict[Slice, int] = dict.fromkeys(initial_slices, 0)
    while True:
        to_refine = {}
        for slice_, first_rank in start_ranks.items():
            last_rank = first_rank + slice_.counts[0] - 1
            for rank in (
                rank
                for rank in target_ranks[slice_.series]
                if first_rank <= rank <= last_rank
            ):
                if rank == first_rank or slice_.low == slice_.high:
                    series_stats[slice_.series].values[rank] = slice_.low
                elif rank == last_rank:
                    series_stats[slice_.series].values[rank] = slice_.high
                else:
                    to_refine[slice_] = first_rank
        if not to_refine:
            return series_stats
        start_ranks = {}
        for parent, children in subdivide_ranges(
            df, list(to_refine), count_exprs
        ).items():
            first_rank = to_refine[parent]
            for slice_ in children:
                start_ranks[slice_] = first_rank
                first_rank += slice_.counts[0]


def column_order_statistics(
    df: DataFrame, cols: ColumnNames, probs: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Compute the order statistics for each column's quantiles at ``probs``. All columns share the scans."""
    if not all(0 <= prob <= 1 for prob in probs):
        raise ValueError("quantiles lie between 0 and 1")

    def get_bounding_ranks(_, size: int) -> list[int]:
        return [
            round_fn(prob * (size - 1))
            for prob in probs
            for round_fn in (math.floor, math.ceil)
        ]

    column_stats = order_statistics(unpivot_to_series(df, cols), get_bounding_ranks)
    return {name: column_stats.get(name, OrderStatistics()) for name in as_list(cols)}


def exact_quantiles(
    df: DataFrame, cols: ColumnNames, probs: Sequence[float]
) -> DataFrame:
    """Return one row per column with its non-missing count and exact quantiles (null if it has no values)."""
    rows = [
        (name, stats.size, [stats.quantile(prob) for prob in probs])
        for name, stats in column_order_statistics(df, cols, probs).items()
    ]
    schema = "column_name string, n_values bigint, quantiles array<double>"
    return literal_table(df.sparkSession, rows, schema)


def approx_quantiles(
    df: DataFrame, cols: ColumnNames, probs: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single scan. Each estimate is a value from the column."""
    # Merging many partial sketches can loosen the nominal error bound, so add a safety margin.
    accuracy = math.ceil(4 / rank_error)
    summaries = []
    for name in as_list(cols):
        value = nan_as_null(df, name).cast("double")
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("n_values"),
                percentile_approx(value, list(probs), accuracy).alias("quantiles"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
