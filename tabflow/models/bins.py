"""Discretise features into one-byte bins, fitted on all rows.

Each task builds a quantile sketch per feature: cells of adjacent values and their counts. Distinct values get
their own cells up to the size limit; beyond that, values with the same leading bits are merged (Epicoco et al. 2020).
Merging the sketches gives the same result regardless of how the table is partitioned.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tabflow.models.base import row_weight
from tabflow.models.trees import Tree, map_features
from tabflow.operators.vectors import feature_names
from tabflow.runtime.storage import ship_package

MAX_BINS = 255
SUMMARY_CELLS = 4096


class _Summary(NamedTuple):
    """Mergeable quantile sketch: a (min, max, count) column per cell, and the number of low-order bits ignored."""

    cells: np.ndarray
    merged_bits: int = 0

    def add(self, other: "_Summary") -> "_Summary":
        cells = np.hstack([self.cells, other.cells])
        mins, maxs, counts = cells.take(np.argsort(cells[0]), axis=1)
        bit_diffs = mins[1:].view(np.uint64) ^ mins[:-1].view(np.uint64)
        cutoff = (
            int(np.partition(bit_diffs, -SUMMARY_CELLS)[-SUMMARY_CELLS])
            if len(mins) > SUMMARY_CELLS
            else 0
        )
        shift = max(self.merged_bits, other.merged_bits, cutoff.bit_length())
        starts = np.flatnonzero(np.append(True, bit_diffs >> shift > 0))
        reductions = zip((np.minimum, np.maximum, np.add), (mins, maxs, counts))
        return _Summary(
            np.array([ufunc.reduceat(values, starts) for ufunc, values in reductions]),
            shift,
        )


class FeatureBins(NamedTuple):
    """Per-feature bins: the minimum value in each bin and the edges midway between adjacent bins."""

    names: list[str]
    lows: list[np.ndarray]
    edges: list[np.ndarray]

    @classmethod
    def learn(cls, train: DataFrame, max_bins: int = MAX_BINS) -> "FeatureBins":
        """Fit bins for each feature, using one bin per distinct value if ``max_bins`` allows.

        Otherwise, frequent values get their own bins and the rest go into equal-frequency bins.
        """
        if not 2 <= max_bins <= 256:
            raise ValueError("max_bins lies between 2 and 256")
        ship_package(train.sparkSession)
        names = feature_names(train)

        def compute_bins(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            summaries = (
                _Summary(np.frombuffer(row["cells"]).reshape(3, -1), row["merged_bits"])
                for row in rows
            )
            mins, maxs, counts = reduce(_Summary.add, summaries).cells
            starts = _bin_starts(counts, max_bins)
            edges = maxs[starts[1:] - 1] / 2 + mins[starts[1:]] / 2
            yield pa.record_batch(
                {"feature": [key[0].as_py()], "lows": [mins[starts]], "edges": [edges]}
            )

        bin_rows = sorted(
            train.select("features", row_weight(train).cast("double"))
            .mapInArrow(_summarise, "feature bigint, merged_bits bigint, cells binary")
            .groupBy("feature")
            .applyInArrow(
                compute_bins, "feature bigint, lows array<double>, edges array<double>"
            )
            .collect()
        )
        return cls(
            names,
            [np.array(row.lows) for row in bin_rows],
            [np.array(row.edges) for row in bin_rows],
        )

    @property
    def widths(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(lows) for lows in self.lows])

    def encode(self, df: DataFrame) -> Column:
        """Return a binary column of bin indices, one byte per feature."""

        def to_bins(columns: np.ndarray) -> np.ndarray:
            return np.array(list(map(np.searchsorted, self.edges, columns)), np.uint8).T

        return map_features(df, to_bins, "binary")

    def unbin(self, trees: Iterable[Tree]) -> list[Tree]:
        """Convert the trees' split thresholds from bin indices to feature values."""
        max_width = max(map(len, self.lows))
        lookup = np.full((len(self.lows), max_width + 1), np.inf)
        for row, edges in zip(lookup, self.edges):
            row[: len(edges)] = edges
        return [
            t._replace(cut=lookup[t.feature, np.minimum(t.cut, max_width).astype(int)])
            for t in trees
        ]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = {}
    empty_summary = _Summary(np.empty((3, 0)))
    for vectors, weights in (batch.columns for batch in batches):
        # Add zero to normalise -0.0 to 0.0, since their bit patterns differ.
        matrix = (
            np.nan_to_num(vectors.flatten().to_numpy().reshape(len(vectors), -1)) + 0.0
        )
        for feature, values in enumerate(matrix.T):
            batch_summary = _Summary(np.array([values, values, weights.to_numpy()]))
            summaries[feature] = summaries.get(feature, empty_summary).add(
                batch_summary
            )
    for feature, (cells, merged_bits) in summaries.items():
        yield pa.record_batch(
            {
                "feature": [feature],
                "merged_bits": [merged_bits],
                "cells": [cells.tobytes()],
            }
        )


def _bin_starts(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the index of the first cell in each bin."""
    if len(counts) <= max_bins:
        return np.arange(len(counts))
    # Target row count per bin, after giving each cell that exceeds the target its own bin.
    top_counts = np.sort(counts)[::-1][:max_bins]
    target_size = (
        (counts.sum() - top_counts.cumsum() + top_counts) / np.arange(max_bins, 0, -1)
    ).min()
    frequent = np.append(np.flatnonzero(counts >= target_size), len(counts))
    cum_counts = np.append(0, np.minimum(counts, target_size).cumsum())
    starts = [0]
    for bins_left in range(max_bins, 1, -1):
        start = starts[-1]
        end = cum_counts.searchsorted(
            cum_counts[start] + (cum_counts[-1] - cum_counts[start]) / bins_left
        )
        starts.append(
            max(
                min(
                    end,
                    frequent[frequent.searchsorted(start)],
                    len(counts) - bins_left + 1,
                ),
                start + 1,
            )
        )
    return np.array(starts)
