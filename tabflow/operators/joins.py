"""Joins structured so that adaptive query execution can split a skewed key across tasks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.operators.cleaning import fill_constant
from tabflow.operators.columns import select_columns


def lookup_join(
    facts: DataFrame, lookup_df: DataFrame, on: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table with one row per key, using null-safe equality.

    Spark splits a skewed join only if both sides come directly from the join's own shuffle. A table
    just aggregated by the join key would reuse that shuffle and leave the hot key in one task.
    Null-safe keys hash differently, so this join always gets its own shuffle.
    """
    key_aliases = {
        name: f"_lookup_{position}" for position, name in enumerate(as_list(on))
    }
    conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return facts.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def exclude_rows(df: DataFrame, other: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other`` (a null-safe anti join)."""
    return lookup_join(df, select_columns(other, key).distinct(), key, "left_anti")


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join two DataFrames, tolerating skew on either side. Null keys never match.

    Non-key columns present on both sides get ``suffixes``. Spark can split a left outer join only on
    its left side, so this is implemented as the union of an inner join and the unmatched rows.
    """
    keys = as_list(on)
    shared_cols = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    left = left.withColumnsRenamed({name: name + suffixes[0] for name in shared_cols})
    right = right.withColumnsRenamed({name: name + suffixes[1] for name in shared_cols})
    for name in keys:
        right = right.filter(column(name).isNotNull())
    return exclude_rows(left, right, keys).unionByName(left.join(right, keys), True)


def enrich_with_sentinels(
    facts: DataFrame,
    dim: DataFrame,
    on: ColumnNames,
    missing: float = 0,
    unmatched: float = -7,
    keep: ColumnNames = (),
) -> DataFrame:
    """Join dimension attributes, with sentinels that distinguish missing values from unmatched keys.

    Missing values in ``dim`` are filled with ``missing``. Any left after the join, including those in
    fact columns, are filled with ``unmatched``. Join keys and columns in ``keep`` are not filled.
    """
    excluded_cols = {*as_list(on), *as_list(keep)}
    dim = fill_constant(
        dim, missing, [name for name in dim.columns if name not in excluded_cols]
    )
    joined = left_join(facts, dim, on)
    return fill_constant(
        joined, unmatched, [c for c in joined.columns if c not in excluded_cols]
    )


def attach_columns(dfs: Sequence[DataFrame], key: ColumnNames) -> DataFrame:
    """Left join each subsequent DataFrame to the first on a unique key."""
    return reduce(lambda acc, df: lookup_join(acc, df, key), dfs)


def join_fanout(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Compute fan-out statistics for :func:`left_join` from key counts, without running the join."""
    keys = as_list(on)
    left_counts = left.groupBy(*keys).agg(count("*").alias("_rows"))
    right_counts = right.groupBy(*keys).agg(count("*").alias("_matches"))
    n_rows = col("_rows")
    n_matches = coalesce("_matches", lit(0))
    stats = left_counts.join(right_counts, keys, "left").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(n_rows * greatest(n_matches, lit(1))).alias("n_joined"),
        F.sum(when(n_matches == 0, n_rows)).alias("n_unmatched"),
        F.sum(when(n_matches > 1, n_rows)).alias("n_multiplied"),
        F.max(n_matches).alias("max_matches"),
    )
    return stats.fillna(0)
