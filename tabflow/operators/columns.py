"""Projections, filters and derived columns. None of these triggers a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, when

from tabflow.functions.missing import is_floating, nan_as_null
from tabflow.functions.names import ColumnNames, as_list, column, require_columns
from tabflow.functions.numeric import round_half_even, sum_columns


def select_columns(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(*map(column, require_columns(df, cols)))


def drop_columns(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Drop columns. Unknown names raise an error, so a typo cannot leak a label into the features."""
    return df.drop(*require_columns(df, cols))


def filter_rows(
    df: DataFrame, condition: Column, keep_unknown: bool = False
) -> DataFrame:
    """Return the rows that satisfy ``condition``.

    With ``keep_unknown``, rows where the condition is null are also kept, so ``x != 1`` keeps a null ``x``.
    """
    return df.filter(condition | condition.isNull() if keep_unknown else condition)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: nan_as_null(df, name) for name in df.columns if is_floating(df, name)}
    )


def derive_sum(
    df: DataFrame, cols: ColumnNames, offset: float, output_col: str
) -> DataFrame:
    """Add a column with the sum of ``cols`` and ``offset``. The sum is null if any input is missing."""
    return df.withColumn(
        output_col,
        sum_columns(nan_as_null(df, name) for name in as_list(cols)) + offset,
    )


def flag_when(df: DataFrame, condition: Column, output_col: str) -> DataFrame:
    """Add an indicator column: 1 where the condition is true, 0 where it is false or null."""
    return df.withColumn(output_col, when(condition, 1).otherwise(0))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Integer casts truncate toward zero and missing values stay missing."""
    return df.withColumns(
        {name: nan_as_null(df, name).cast(dtype) for name, dtype in types.items()}
    )


def threshold_scores(
    df: DataFrame,
    col: str,
    threshold: float = 0.26,
    digits: int = 8,
    output_col: str = "flag",
) -> DataFrame:
    """Round a score, then flag it if it is strictly above the threshold.

    The flag is computed from the rounded score so that the two output columns are always consistent.
    """
    rounded = df.withColumn(col, round_half_even(nan_as_null(df, col), digits))
    return flag_when(rounded, column(col) > threshold, output_col)


def extract_token(df: DataFrame, col: str, pattern: str, output_col: str) -> DataFrame:
    """Extract the first capture group of the first regex match, or an empty string if there is no match."""
    return df.withColumn(output_col, regexp_extract(column(col), pattern, 1))
