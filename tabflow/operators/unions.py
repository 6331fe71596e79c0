"""Union DataFrames by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str = "source_set"
) -> DataFrame:
    """Apply :func:`union_all`, prepending a column that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def union_unlabeled(
    train: DataFrame, test: DataFrame, label: str, sentinel: int = -1
) -> DataFrame:
    """Append test rows with a sentinel label, so features are computed once for both sets."""
    return union_tagged({"train": train, "test": test.withColumn(label, lit(sentinel))})
