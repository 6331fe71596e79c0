"""Fitted tree models: scoring, leaf indices and split-count feature importance."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from tabflow.models.base import with_score
from tabflow.operators.vectors import feature_names, validate_feature_names
from tabflow.runtime.session import literal_table
from tabflow.runtime.storage import ship_package


class Tree(NamedTuple):
    """A binary tree stored as parallel arrays indexed by node; the root is node 0.

    A row is routed to ``left``, or to ``left + 1`` if its ``feature`` value exceeds the threshold ``cut``.
    A leaf is its own left child and has an infinite threshold.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def route(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf, given a matrix of shape ``(n_features, n_rows)``."""
        return self.descend(features, np.zeros(features.shape[1], np.intp), self.depth)

    def descend(
        self, features: np.ndarray, node: np.ndarray, levels: int
    ) -> np.ndarray:
        """Return each row's node after traversing the given number of ``levels`` from ``node``."""
        rows = np.arange(features.shape[1])
        flat_features = features.ravel()
        offsets = self.feature * len(rows)
        for _ in range(levels):
            # All indices are in range, and mode="wrap" is faster than bounds checking.
            values = flat_features.take(
                offsets.take(node, mode="wrap") + rows, mode="wrap"
            )
            node = self.left.take(node, mode="wrap") + (
                values > self.cut.take(node, mode="wrap")
            )
        return node

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.value[self.route(features)]


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble whose raw prediction is a bias plus each tree's leaf value.

    ``output`` specifies the scale of that prediction. Log-odds are converted to a probability score;
    probabilities and margins are used unchanged.
    """

    trees: Sequence[Tree]
    feature_names: Sequence[str]
    bias: float = 0.0
    output: Literal["log_odds", "probability", "margin"] = "log_odds"

    def transform(self, df: DataFrame) -> DataFrame:
        def predict_raw(features: np.ndarray) -> np.ndarray:
            base_score = np.full(features.shape[1], self.bias)
            return sum((tree.predict(features) for tree in self.trees), base_score)

        return with_score(df, self._evaluate(df, predict_raw, "double"), self.output)

    def first(self, n_trees: int) -> "TreeEnsemble":
        """Return a boosted model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def staged_margins(self, df: DataFrame, base_margin: Column) -> Column:
        """Return an array column of the cumulative margin after each tree, starting from ``base_margin``."""

        def accumulate_margins(features: np.ndarray, margin: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [margin, *(tree.predict(features) for tree in self.trees)]
            ).cumsum(axis=1)[:, 1:]

        return self._evaluate(df, accumulate_margins, "array<double>", base_margin)

    @property
    def n_leaves(self) -> int:
        return sum(int(tree.is_leaf.sum()) for tree in self.trees)

    def leaf_slots(self, df: DataFrame) -> Column:
        """Return the row's leaf index in each tree, with leaves numbered from 0 across the whole ensemble."""
        return self._evaluate(df, self._slots, "array<int>")

    def leaf_vectors(self, df: DataFrame) -> Column:
        """Return the row's :meth:`leaf_slots` as a multi-hot sparse MLlib vector."""

        def encode_leaves(features: np.ndarray) -> pa.Array:
            indices = self._slots(features)
            sparse_type = np.zeros(len(indices), np.int8)
            size = np.full(len(indices), self.n_leaves, np.int32)
            fields = [
                sparse_type,
                size,
                _to_list_array(indices),
                _to_list_array(np.ones(indices.shape)),
            ]
            return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)

        return self._evaluate(df, encode_leaves, VectorUDT())

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's split count, fraction of all splits, and rank by split count."""
        split_features = np.concatenate(
            [tree.feature[~tree.is_leaf] for tree in self.trees]
        )
        counts = np.bincount(split_features, minlength=len(self.feature_names)).tolist()
        ranked = sorted(
            zip(self.feature_names, counts), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [
            (name, n, n / max(len(split_features), 1), rank)
            for rank, (name, n) in enumerate(ranked, 1)
        ]
        schema = "feature string, n_splits bigint, importance double, rank_no int"
        return literal_table(spark, rows, schema)

    def _slots(self, features: np.ndarray) -> np.ndarray:
        last_index, leaf_indices = -1, []
        for tree in self.trees:
            node_to_leaf_index = last_index + np.cumsum(tree.is_leaf)
            leaf_indices.append(node_to_leaf_index[tree.route(features)])
            last_index = node_to_leaf_index[-1]
        return np.stack(leaf_indices, axis=1).astype(np.int32)

    def _evaluate(
        self,
        df: DataFrame,
        batch_fn: Callable,
        result_type: str | DataType,
        *extra_cols: Column
    ) -> Column:
        validate_feature_names(df, self.feature_names)
        return map_features(df, batch_fn, result_type, *extra_cols)


def map_features(
    df: DataFrame, batch_fn: Callable, result_type: str | DataType, *extra_cols: Column
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to the ``(n_features, n_rows)`` matrix and any numeric ``extra_cols``.

    ``batch_fn`` returns a 1-D array for scalar results, a 2-D array for array or binary results, or an Arrow array.
    """
    ship_package(df.sparkSession)
    n_features = len(feature_names(df))

    @arrow_udf(result_type)
    def evaluate(vectors: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), n_features)
        result = batch_fn(
            np.ascontiguousarray(matrix.T),
            *(column.to_numpy() for column in extra_arrays)
        )
        if isinstance(result, pa.Array):
            return result
        if result.ndim == 1:
            return pa.array(result)
        if result_type == "binary":
            buffers = [
                None,
                pa.py_buffer(_row_offsets(result)),
                pa.py_buffer(result.ravel()),
            ]
            return pa.Array.from_buffers(pa.binary(), len(result), buffers)
        return _to_list_array(result)

    return evaluate("features", *extra_cols)


def score_probability(
    model: TreeEnsemble, df: DataFrame, n_trees: int | None = None
) -> DataFrame:
    """Add ``prob``, the positive-class probability from a boosted model's first ``n_trees`` trees."""
    scoring_model = model if n_trees is None else model.first(n_trees)
    return (
        scoring_model.transform(df).withColumnRenamed("score", "prob").drop("predicted")
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(_row_offsets(matrix), matrix.ravel())


def _row_offsets(matrix: np.ndarray) -> np.ndarray:
    return np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
