"""Holdout and k-fold splits with exact sizes.

Ranking every row would require a global sort. These operators compute only the split boundaries and
assign rows by comparing against them, without shuffling the rows. Random splits order rows by a hash
of their unique key, so they are reproducible regardless of partitioning or row order.
"""

from collections.abc import Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import IntegralType

from tabflow.functions.evaluation import with_optimizer_barrier
from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.functions.numeric import band, seeded_hash
from tabflow.operators.ordering import with_row_index
from tabflow.operators.quantiles import OrderStatistics, order_statistics


def stratified_holdout(
    df: DataFrame,
    label: str,
    fractions: Mapping[Hashable, float],
    key: ColumnNames,
    seed: int = 70,
    out: str = "held_out",
) -> DataFrame:
    """Flag a random fraction of each listed class as held out. Rows of other classes are dropped.

    Each holdout size is rounded to the nearest integer, with ties to even.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("holdout fractions lie between 0 and 1")

    def get_cutoff_ranks(label_value: Hashable, size: int) -> list[int]:
        return [round(Fraction(str(fractions[label_value])) * size) - 1]

    filtered_df = df.filter(column(label).isin(*fractions))
    key_hash = seeded_hash(key, seed)
    is_held_out = lit(False)
    for label_value, stats in order_statistics(
        _select_series_values(filtered_df, column(label), key_hash), get_cutoff_ranks
    ).items():
        for cutoff_hash in stats.values.values():
            is_held_out |= (column(label) == label_value) & (key_hash <= cutoff_hash)
    return filtered_df.withColumn(out, is_held_out)


def kfold(
    df: DataFrame, order_by: ColumnNames, k: int = 5, out: str = "fold"
) -> DataFrame:
    """Assign rows to ``k`` contiguous folds by a unique key. The first ``n mod k`` folds get an extra row."""
    _validate_fold_count(k)
    first_col, *other_cols = sort_cols = as_list(order_by)
    if other_cols or not isinstance(df.schema[first_col].dataType, IntegralType):
        return kfold(
            with_row_index(df, sort_cols, "_position"), "_position", k, out
        ).drop("_position")
    stats = order_statistics(
        _select_series_values(df, lit(0), column(first_col)),
        lambda _, n: _fold_end_ranks(n, k),
    )
    return df.withColumn(out, _fold(column(first_col), stats.get(0, OrderStatistics())))


def stratified_kfold(
    df: DataFrame,
    label: str,
    key: ColumnNames,
    k: int = 5,
    seed: int = 42,
    out: str = "fold",
) -> DataFrame:
    """Randomly split each class evenly into ``k`` folds. Remainder rows go to the lowest-numbered folds."""
    _validate_fold_count(k)
    key_hash = seeded_hash(key, seed)
    class_stats = order_statistics(
        _select_series_values(df, column(label), key_hash),
        lambda _, n: _fold_end_ranks(n, k),
    )
    fold_exprs = [
        when(column(label).eqNullSafe(label_value), _fold(key_hash, stats))
        for label_value, stats in class_stats.items()
    ]
    return df.withColumn(out, coalesce(*fold_exprs, lit(None).cast("int")))


def _validate_fold_count(k: int) -> None:
    if k < 2:
        raise ValueError("at least two folds are needed")


def _select_series_values(df: DataFrame, series: Column, value: Column) -> DataFrame:
    # Without the barrier, the optimizer would turn a join on a constant series into a nested loop join.
    return df.select(
        with_optimizer_barrier(series).alias("series"), value.alias("value")
    )


def _fold_end_ranks(n: int, k: int) -> list[int]:
    """Return the rank of the last row in each fold, excluding the final fold."""
    return [i * (n // k) + min(i, n % k) - 1 for i in range(1, k)]


def _fold(value: Column, boundaries: OrderStatistics) -> Column:
    return band(value, sorted(boundaries.values.values()))
