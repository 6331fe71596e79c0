"""Binning, rounding and deterministic pseudorandom values."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, rint, when, xxhash64

from tabflow.functions.names import ColumnNames, as_list, column


def sum_columns(cols: Iterable[Column]) -> Column:
    """Sum columns row-wise. Returns null if any value is null, and 0 if there are no columns."""
    return reduce(add, list(cols) or [lit(0)])


def array_sum(values: Column, initial: Column) -> Column:
    """Sum the elements of an array, starting from ``initial``."""
    return aggregate(values, initial, lambda acc, x: acc + x)


def band(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of edges strictly below the value. Edge values go in the lower bin."""
    return when(
        value.isNotNull(), sum_columns((value > edge).cast("int") for edge in edges)
    )


def round_half_even(value: Column, digits: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def seeded_hash(key: ColumnNames, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and the row's key.

    Unlike ``rand``, it is stable across repartitioning and task retries.
    """
    key_cols = [column(name) for name in as_list(key)]
    # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    return xxhash64(lit(seed), *[key_col.isNull() for key_col in key_cols], *key_cols)
