import numpy as np
import pytest
from pyspark.sql.functions import posexplode

from tabflow.operators import metrics
from tests.support import rows


@pytest.mark.parametrize("kept", ["true", "label = 1", "false"])
def test_auc_of_score_arrays_matches_auc_of_exploded_rows(table, kept, monkeypatch):
    rng = np.random.default_rng(0)
    edge_case_scores = [None, float("nan"), float("inf"), -float("inf"), 0.0, -0.0, 1.5]
    labels = [0, 1, 0, 1, None, 2]
    scored_rows = [
        (
            labels[i % 6],
            [rng.normal() + i % 2, float(i % 5), 0.25, edge_case_scores[i % 7], None],
        )
        for i in range(900)
    ]
    df = table("label int, scores array<double>", [*scored_rows, (1, None)]).filter(
        kept
    )
    exploded_df = df.select("label", posexplode("scores").alias("stage", "score"))
    monkeypatch.setattr(metrics, "RANGE_ROWS", 100)
    assert rows(metrics.roc_auc(df, "scores", "label")) == rows(
        metrics.roc_auc(exploded_df, "score", "label", "stage")
    )
