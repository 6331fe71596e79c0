"""Feature vectors: ``array<double>`` columns with feature names stored in column metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from tabflow.functions.evaluation import with_optimizer_barrier
from tabflow.functions.missing import nan_as_null_sql
from tabflow.functions.names import ColumnNames, column, require_columns, quote_literal
from tabflow.functions.polynomial import list_terms, term_values

ALL_NUMERIC = "all"
_NAMES_KEY = "feature_names"


def select_feature_columns(df: DataFrame, cols: ColumnNames = ALL_NUMERIC) -> list[str]:
    """Return the names in ``cols``, which must be numeric, or every numeric column for ``"all"``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    selected_cols = numeric_cols if cols == ALL_NUMERIC else require_columns(df, cols)
    if not selected_cols or not set(selected_cols) <= set(numeric_cols):
        raise ValueError(
            f"features are one or more of the numeric columns: {', '.join(numeric_cols)}"
        )
    return selected_cols


def assemble_features(
    df: DataFrame, cols: ColumnNames, label: str | None = None, out: str = "features"
) -> DataFrame:
    """Assemble ``cols`` into a feature vector and copy ``label``, if given, to the column estimators expect.

    The models do not support missing values, so one fails the job with an error naming its column.
    """
    cols = require_columns(df, cols)

    def build_feature_sql(name: str) -> str:
        error_message = quote_literal(f"feature {name} has a gap")
        return f"coalesce(double({nan_as_null_sql(df, name)}), raise_error({error_message}))"

    vector = with_optimizer_barrier(
        expr(f"array({', '.join(map(build_feature_sql, cols))})")
    )
    assembled = _with_vector(df, out, vector, cols)
    return assembled if label is None else assembled.withColumn("label", column(label))


def polynomial_features(
    df: DataFrame,
    cols: ColumnNames,
    degree: int = 2,
    interaction_only: bool = False,
    include_bias: bool = True,
    out: str = "features",
) -> DataFrame:
    """Add a vector of an optional bias term, the input columns, and their products up to ``degree``."""
    cols = require_columns(df, cols)
    terms = list_terms(len(cols), degree, interaction_only, include_bias)
    names = ["*".join(cols[i] for i in term) or "1" for term in terms]
    return _with_vector(
        assemble_features(df, cols, out=out), out, term_values(out, terms), names
    )


def feature_names(df: DataFrame, col: str = "features") -> list[str]:
    """Return the ordered feature names from a vector column's metadata."""
    metadata = df.schema[col].metadata
    if _NAMES_KEY not in metadata:
        raise ValueError(f"column {col} was not built by assemble_features")
    return list(metadata[_NAMES_KEY])


def validate_feature_names(df: DataFrame, expected_names: Sequence[str]) -> None:
    """Raise if feature names or order differ, since a model would silently score mismatched vectors."""
    if feature_names(df) != list(expected_names):
        raise ValueError("the model was fitted on other features, or in another order")


def _with_vector(
    df: DataFrame, out: str, vector: Column, names: Sequence[str]
) -> DataFrame:
    return df.withColumn(out, vector).withMetadata(out, {_NAMES_KEY: list(names)})
