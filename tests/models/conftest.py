from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tabflow.operators.vectors import assemble_features
from tabflow.runtime.storage import materialize


class Sample(NamedTuple):
    """A dataset held both as NumPy features and labels and as a DataFrame with ``id`` and ``fold`` columns."""

    x: np.ndarray
    y: np.ndarray
    df: DataFrame

    def scores(self, model) -> np.ndarray:
        return (
            model.transform(self.df)
            .select("id", "score")
            .toPandas()
            .sort_values("id")
            .score.to_numpy()
        )


@pytest.fixture(scope="session")
def sample(table):
    def build_sample(x: np.ndarray, y: np.ndarray) -> Sample:
        feature_cols = [f"x{i}" for i in range(x.shape[1])]
        schema = ", ".join(
            [
                "id int",
                "fold int",
                "label int",
                *(f"{name} double" for name in feature_cols),
            ]
        )
        df = table(
            schema,
            [
                (i, i % 3, int(y[i]), *x[i].astype(float).tolist())
                for i in range(len(y))
            ],
        )
        return Sample(
            x,
            y,
            materialize(
                assemble_features(df, feature_cols).drop(*feature_cols).coalesce(2)
            ),
        )

    return build_sample


@pytest.fixture(scope="session")
def coded(sample) -> Sample:
    """Return a sample with three low-cardinality features, so many rows are duplicates."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, [6, 4, 3], (900, 3))
    return sample(
        x, (x[:, 0] - 2 * (x[:, 1] == 2) + rng.normal(0, 1.5, 900) > 2).astype(int)
    )


@pytest.fixture(scope="session")
def continuous(sample) -> Sample:
    """Return a sample with five continuous features, of which the first three are informative."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 5))
    return sample(
        x,
        (2 * x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(0, 0.7, 1500) > 0.5).astype(int),
    )
