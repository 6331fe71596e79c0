"""Consistent handling of missing values.

Spark sorts NaN above every number and does not treat it as null. Operators read their inputs
through :func:`nan_as_null` so that null and NaN are handled the same way everywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType

from tabflow.functions.names import quote_identifier


def is_floating(df: DataFrame, col_name: str) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))


def nan_as_null(df: DataFrame, col_name: str) -> Column:
    """Return the column with NaN replaced by null."""
    return expr(nan_as_null_sql(df, col_name))


def nan_as_null_sql(df: DataFrame, col_name: str) -> str:
    """Return :func:`nan_as_null` as a SQL expression string.

    Every ``Column`` operation is a round trip to the JVM, which adds up to seconds on a wide
    table. Expressions that span many columns are therefore built as SQL strings.
    """
    return (
        f"nanvl({quote_identifier(col_name)}, NULL)"
        if is_floating(df, col_name)
        else quote_identifier(col_name)
    )
