import gc
import time
from dataclasses import replace

import pytest
from pyspark import RDD, SparkContext
from pyspark.sql.functions import lit

from tabflow.models import binned, boosting, branches
from tabflow.models.base import fit_folds
from tabflow.models.boosting import GradientBoosting
from tabflow.operators.vectors import assemble_features

SUBSAMPLED_LEARNER = GradientBoosting(
    rounds=2, max_leaves=8, row_share=0.9, feature_share=0.8
)


@pytest.fixture
def rounds(monkeypatch) -> list[int]:
    """Record the number of trees added in each boosting round."""
    tree_counts = []
    add_trees = binned.ClusterBlocks.add_trees

    def spy_add_trees(blocks, trees):
        tree_counts.append(len(trees))
        add_trees(blocks, trees)

    monkeypatch.setattr(binned.ClusterBlocks, "add_trees", spy_add_trees)
    return tree_counts


def test_workers_freeze_library_objects_to_avoid_gc_scans(coded):
    with binned.BinnedRows.of(coded.df, 255).distributed() as blocks:
        n_tracked, n_frozen = blocks.per_fit(
            lambda _: (len(gc.get_objects()), gc.get_freeze_count())
        )[0]
    assert n_tracked < n_frozen / 10


def test_fit_folds_caps_tasks_per_stage_at_default_parallelism(continuous, monkeypatch):
    task_counts, partition_by = [], RDD.partitionBy

    def spy_partition_by(rdd, n_partitions, *args):
        task_counts.extend([rdd.getNumPartitions(), n_partitions])
        return partition_by(rdd, n_partitions, *args)

    monkeypatch.setattr(binned, "BLOCK_ROWS", 200)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    SUBSAMPLED_LEARNER.fit_folds(continuous.df, "fold", 3)
    assert max(task_counts) == 4


def test_training_overlaps_holdout_evaluation_and_early_stop_drops_extra_trees(
    coded, rounds, monkeypatch
):
    auc_by_round = boosting._auc_by_round

    def evaluate_after_five_rounds(scored):
        deadline = time.monotonic() + 60
        while len(rounds) < 5 and time.monotonic() < deadline:
            time.sleep(0.05)
        return auc_by_round(scored)

    monkeypatch.setattr(boosting, "_auc_by_round", evaluate_after_five_rounds)
    result = replace(SUBSAMPLED_LEARNER, rounds=50).fit_with_holdout(
        coded.df, coded.df.filter("label = 1"), patience=2
    )
    assert (len(rounds), result.curve.count(), len(result.model.trees)) == (5, 3, 1)


def test_narrow_table_needs_no_extra_pass_when_nodes_fit_in_one_task(
    spark, monkeypatch
):
    levels, next_level = [], branches._next_level
    grid = spark.range(1_100_000).selectExpr(
        "id % 100 AS x", "id div 100 % 100 AS y", "id div 10000 AS z"
    )
    train = assemble_features(
        grid.selectExpr("*", "int(x < 50 AND y < 90) AS label"), ["x", "y", "z"]
    )
    monkeypatch.setattr(
        branches, "_next_level", lambda *args: levels.append(next_level(*args))
    )
    (tree,) = GradientBoosting(rounds=1, max_leaves=3).fit(train).trees
    assert list(tree.cut[~tree.is_leaf]) == [49.5, 89.5]
    assert len(levels) == 1


@pytest.mark.parametrize(("weight", "n_bytes"), [(127, 1), (128, 2)])
def test_blocks_store_weights_in_smallest_lossless_dtype(continuous, weight, n_bytes):
    with binned.BinnedRows.of(
        continuous.df.withColumn("weight", lit(weight)), 255
    ).distributed() as blocks:
        (stored_weights,) = blocks.rdd.map(lambda block: block.weight).collect()
    assert (set(stored_weights), stored_weights.itemsize) == ({weight}, n_bytes)
