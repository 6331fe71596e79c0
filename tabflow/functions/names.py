"""Quoting and validation helpers for arbitrary column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnNames = str | Iterable[str]


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def require_columns(df: DataFrame, names: ColumnNames) -> list[str]:
    """Return ``names`` as a list, or raise a KeyError listing the columns missing from ``df``."""
    names, existing_cols = as_list(names), set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise KeyError(f"no such columns: {', '.join(missing_cols)}")
    return names
