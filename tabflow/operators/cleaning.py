"""Count and impute missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, ifnull, lit, pmod, stddev_samp
from pyspark.sql.types import NumericType, StringType

from tabflow.functions.missing import nan_as_null, nan_as_null_sql
from tabflow.functions.names import ColumnNames, as_list, require_columns
from tabflow.functions.numeric import seeded_hash
from tabflow.operators.quantiles import column_order_statistics


def fill_constant(
    df: DataFrame, value: float | str, cols: ColumnNames | None = None
) -> DataFrame:
    """Fill missing values with a constant, by default in every column of a compatible type.

    Unlike ``fillna``, this never silently skips a requested column: integer columns are widened for a
    float value, numbers are converted to strings for string columns, and any other mismatch raises ``TypeError``.
    """
    compatible_types = (
        StringType if isinstance(value, str) else (StringType, NumericType)
    )
    fillable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, compatible_types)
    ]
    fill_exprs = {}
    for name in fillable_cols if cols is None else require_columns(df, cols):
        if name not in fillable_cols:
            raise TypeError(f"{value!r} cannot fill column {name}")
        is_string = isinstance(df.schema[name].dataType, StringType)
        fill_exprs[name] = ifnull(
            nan_as_null(df, name), lit(str(value) if is_string else value)
        )
    return df.withColumns(fill_exprs)


@dataclass(frozen=True)
class MedianFill:
    """Imputes missing values with exact medians computed from training data."""

    medians: Mapping[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, cols: ColumnNames) -> "MedianFill":
        order_stats = column_order_statistics(train, cols, [0.5])
        return cls({name: stats.quantile(0.5) for name, stats in order_stats.items()})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: ifnull(nan_as_null(df, name), lit(median).cast("double"))
                for name, median in self.medians.items()
            }
        )


def impute_median(train: DataFrame, df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Fill missing values in ``df`` with the medians of ``train``. Columns with no training values are not imputed."""
    return MedianFill.fit(train, cols).transform(df)


def impute_random(
    df: DataFrame, col: str, key: ColumnNames, seed: int = 0
) -> DataFrame:
    """Truncate a column to integers and impute random values within one standard deviation of the mean.

    Values are sampled uniformly between the truncated bounds ``<col>_low`` (inclusive) and ``<col>_high``
    (exclusive), and depend only on the seed and key. If that range is empty or undefined, the truncated
    mean is used instead. ``<col>_imputed`` flags the rows that were missing.
    """
    value = nan_as_null(df, col)
    mean, stddev = avg(value), stddev_samp(value)
    bounds = [mean - stddev, mean, mean + stddev]
    low, truncated_mean, high = df.agg(
        *[bound.try_cast("int") for bound in bounds]
    ).first()
    if low is not None and high is not None and low < high:
        fill_value = pmod(seeded_hash(key, seed), lit(high - low)) + low
    else:
        fill_value = lit(truncated_mean)
    return df.withColumns(
        {
            f"{col}_imputed": value.isNull(),
            f"{col}_low": lit(low).cast("int"),
            f"{col}_high": lit(high).cast("int"),
            col: coalesce(value.cast("int"), fill_value.cast("int")),
        }
    )


def add_missing_counts(
    df: DataFrame, groups: Sequence[ColumnNames], prefix: str = "miss_"
) -> DataFrame:
    """Add a per-row missing-value count for each column group. Output columns are numbered from 0."""
    count_exprs = [
        " + ".join(_missing_indicator_sql(df, name) for name in as_list(group)) or "0"
        for group in groups
    ]
    return df.withColumns(
        {f"{prefix}{i}": F.expr(expr) for i, expr in enumerate(count_exprs)}
    )


def missing_pattern(
    df: DataFrame, cols: ColumnNames, output_col: str = "missing_pattern"
) -> DataFrame:
    """Add a string column with one character per input column: 1 if the value is missing, otherwise 0."""
    return df.withColumn(
        output_col,
        F.expr(
            " || ".join(
                f"string({_missing_indicator_sql(df, name)})" for name in as_list(cols)
            )
        ),
    )


def _missing_indicator_sql(df: DataFrame, name: str) -> str:
    return f"int({nan_as_null_sql(df, name)} IS NULL)"
