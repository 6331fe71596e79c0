"""Comparison helpers and brute-force reference implementations shared across test modules."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NAN = float("nan")


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return ordered(map(tuple, df.collect()))


def ordered(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, col: str, order_by: str | None = None) -> list:
    """Collect one column as a list, optionally sorted by the ``order_by`` column."""
    return [
        row[0]
        for row in (df.orderBy(order_by) if order_by else df).select(col).collect()
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = ordered(actual)
    expected = ordered(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in (
            path for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            # Load into a table instead of a view: DuckDB relies on Parquet statistics, which exclude NaN.
            connection.execute(
                f"CREATE TABLE {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_frame(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def save_table(
    data_dir: Path, name: str, data: DataFrame | pa.Table, part_idx: int | None = None
) -> None:
    """Write an input table as a single Parquet file, or add a numbered part file to its directory."""
    path = data_dir / f"{name}.parquet"
    path = path if part_idx is None else path / f"part-{part_idx}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(data if isinstance(data, pa.Table) else data.toArrow(), path)


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[labels == 0]
    return float(
        (pos_scores > neg_scores).mean() + (pos_scores == neg_scores).mean() / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which includes the final adaptive plan once an action has run on ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()
