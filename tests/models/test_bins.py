import numpy as np

from tabflow.models.bins import FeatureBins
from tabflow.models.boosting import GradientBoosting
from tabflow.operators.vectors import assemble_features


def test_tree_splits_on_rare_binary_feature(spark):
    df = spark.range(1_000_000).selectExpr("id", "int(id % 20000 = 7) AS flag")
    model = GradientBoosting(rounds=1, max_leaves=2).fit(
        assemble_features(df, ["id", "flag"], label="flag")
    )
    assert (model.trees[0].feature[0], model.trees[0].cut[0]) == (1, 0.5)


def test_binning_preserves_discrete_values_and_assigns_dominant_value_one_bin(spark):
    columns = {
        "code": "if(id < 200, id, 0)",
        "mostly_zero": "if(id % 3 = 0, id - 30000, 0)",
        "constant": "-0.0d",
    }
    df = assemble_features(
        spark.range(60_000).selectExpr(*columns.values()).toDF(*columns), columns
    )
    bins = FeatureBins.learn(df)
    assert list(bins.lows[0]) == list(range(200))
    assert len(bins.edges[2]) == 0

    values = np.where(np.arange(60_000) % 3 == 0, np.arange(60_000) - 30_000, 0)
    bin_counts = np.sort(np.bincount(np.searchsorted(bins.edges[1], values)))
    assert (len(bin_counts), bin_counts[-1]) == (255, (values == 0).sum())
    assert bin_counts[-2] < 1.3 * 20_000 / 254
    assert np.array_equal(FeatureBins.learn(df.repartition(3)).edges[1], bins.edges[1])
