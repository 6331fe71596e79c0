import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabflow.operators import metrics, quantiles
from tests.support import NAN, pairwise_auc, get_physical_plan, rows

RNG = np.random.default_rng(0)
EDGE_CASE_COLUMNS = {
    "smooth": RNG.normal(size=3000),
    "tied": RNG.choice([0.0, 0.0, 1.0, 7.5], 3000),
    "outlier": np.append(RNG.random(2999), 1e300),
    "many_scales": np.exp(RNG.uniform(-60, 60, 3000)) * RNG.choice([-1, 1], 3000),
    "neighbouring": 1.9 + RNG.integers(0, 50, 3000) * math.ulp(1.9),
    "subnormal": RNG.integers(-40, 40, 3000) * 5e-324,
}


@pytest.fixture(scope="module")
def awkward(table):
    schema = ", ".join(f"{name} double" for name in EDGE_CASE_COLUMNS)
    return table(
        schema, list(zip(*(column.tolist() for column in EDGE_CASE_COLUMNS.values())))
    )


def test_quantiles_are_exact_for_edge_case_distributions(awkward):
    probs = [0, 0.001, 0.25, 0.5, 0.9, 1]
    for name, n_values, actual in rows(
        quantiles.exact_quantiles(awkward, EDGE_CASE_COLUMNS, probs)
    ):
        assert n_values == 3000
        assert actual == pytest.approx(
            np.quantile(EDGE_CASE_COLUMNS[name], probs), rel=1e-12, abs=5e-324
        )


def test_quantiles_include_infinite_values(table):
    df = table("x double", [-math.inf, -math.inf, 1.0, 2.0, 4.0, math.inf, math.inf])
    assert rows(quantiles.exact_quantiles(df, "x", [0.1, 0.5, 0.9]))[0][2] == [
        -math.inf,
        2,
        math.inf,
    ]


def test_order_statistics_preserve_bigint_precision(table):
    ids = [-(2**63), *range(2**62, 2**62 + 9), 2**63 - 1]
    series_df = table("series int, value bigint", [(0, value) for value in ids])
    assert quantiles.order_statistics(series_df, lambda _, n: range(n))[
        0
    ].values == dict(enumerate(ids))


def test_auc_counts_ties_as_half_and_is_null_for_single_class(table):
    scores = [
        (0.1, 0),
        (0.4, 0),
        (0.4, 1),
        (0.8, 1),
        (NAN, 1),
        (None, 0),
        (0.9, None),
        (0.9, -1),
    ]
    df = table(
        "g string, s double, y int",
        [("both", *row) for row in scores] + [(None, 0.5, 1)],
    )
    assert rows(metrics.roc_auc(df, "s", "y", by="g")) == [
        (None, 1, 0, None),
        ("both", 2, 2, 0.875),
    ]
    assert rows(metrics.roc_auc(df.limit(0), "s", "y")) == [(0, 0, None)]


def test_auc_is_exact_when_group_spans_multiple_partitions(table, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(1)
    group = rng.choice([0, 0, 0, 1, 2], 4000)
    label = rng.integers(0, 2, 4000)
    score = (rng.normal(size=4000) + label).round(2)
    df = table(
        "g int, s double, y int",
        list(zip(group.tolist(), score.tolist(), label.tolist())),
    )
    auc_df = metrics.roc_auc(df, "s", "y", by="g")
    expected = [pairwise_auc(score[group == g], label[group == g]) for g in range(3)]
    assert [row[-1] for row in rows(auc_df)] == pytest.approx(expected, rel=1e-12)
    assert "SinglePartition" not in get_physical_plan(auc_df)
    assert metrics.roc_auc(df, "s", "y").first().auc == pytest.approx(
        pairwise_auc(score, label), rel=1e-12
    )


@pytest.mark.parametrize("name", ["outlier", "many_scales", "neighbouring"])
def test_approx_auc_is_within_tolerance_on_skewed_values(awkward, name):
    scores = EDGE_CASE_COLUMNS[name]
    low, high = np.quantile(scores, [0.5, 0.8]).tolist()
    is_positive = col(name).between(low, high)
    labelled_df = awkward.withColumns(
        {"pos": is_positive.cast("int"), "neg": (~is_positive).cast("int")}
    )
    auc = (
        metrics.approx_roc_auc(labelled_df, name, "pos", "neg", tolerance=0.001)
        .first()
        .approx_auc
    )
    assert auc == pytest.approx(
        pairwise_auc(scores, (low <= scores) & (scores <= high)), abs=0.001
    )


def test_threshold_sweep_is_exact_at_boundaries(table):
    scores = [-1.0, 0.0, 0.07, 0.29, 0.57, math.nextafter(0.57, 1), 0.995, 1.0, 2.0]
    sweep_df = metrics.threshold_sweep(
        table("p double", [*scores, None]), "p", n=lit(True)
    )
    expected = [(pct, sum(score > pct / 100 for score in scores)) for pct in range(101)]
    assert rows(sweep_df) == [(-1, len(scores)), *expected]
