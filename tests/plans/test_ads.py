import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tabflow.plans.ads import attribution, rates
from tabflow.sources.tables import read_table
from tests.support import pairwise_auc, read_frame, rows, values


@pytest.mark.slow
def test_consecutively_tapped_apps_have_similar_embeddings(spark, medium):
    taps = read_frame(medium, "ad_taps").sort_values(["ip", "tapped_at", "tap_id"])
    apps = attribution.ad_app_embeddings(spark, medium).toPandas().set_index("app")
    assert apps.n_taps.to_dict() == {
        app: n for app, n in taps.app.value_counts().items() if n >= 5
    }
    embeddings = np.stack(apps.embedding)
    assert embeddings.shape[1] == 16

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    cosine_similarity = unit_vectors @ unit_vectors.T
    current_idx, next_idx = (
        apps.index.get_indexer(app)
        for app in (taps.app, taps.groupby("ip").app.shift(-1))
    )
    consecutive_similarity = cosine_similarity[current_idx, next_idx][
        (current_idx >= 0) & (next_idx >= 0) & (current_idx != next_idx)
    ]
    assert (
        consecutive_similarity.mean()
        > cosine_similarity[np.triu_indices(len(apps), 1)].mean() + 0.05
    )


@pytest.mark.slow
def test_attribution_model_meets_minimum_auc_on_latest_day(spark, medium):
    taps = read_frame(medium, "ad_taps")
    latest_taps = taps[taps.tapped_at.dt.date == taps.tapped_at.max().date()]
    predictions = attribution.ad_attribution_model(spark, medium).toPandas()
    assert sorted(zip(predictions.tap_id, predictions.attributed)) == sorted(
        zip(latest_taps.tap_id, latest_taps.attributed)
    )
    assert predictions.prob.between(0, 1).all()
    assert pairwise_auc(predictions.prob, predictions.attributed) > 0.65


@pytest.mark.slow
def test_latest_day_labels_do_not_leak_into_scores(spark, small):
    taps_df = read_table(spark, small, "ad_taps")
    is_latest_day = to_date("tapped_at") == lit(
        read_frame(small, "ad_taps").tapped_at.max().date()
    )
    flipped_df = taps_df.withColumn(
        "attributed", F.abs(col("attributed") - is_latest_day.cast("int"))
    ).repartition(3)
    before, after = (
        rows(attribution.score_latest_day(df).drop("attributed"))
        for df in (taps_df, flipped_df)
    )
    assert len({prob for _, prob in before}) > 1
    assert before == after


def test_taps_with_null_and_unseen_categories_are_scored(spark, odd):
    probs = values(attribution.ad_attribution_model(spark, odd), "prob")
    assert probs
    assert all(0 <= prob <= 1 for prob in probs)


def test_single_day_input_gets_default_probability(spark, odd):
    single_day_df = read_table(spark, odd, "ad_taps").where("day(tapped_at) = 3")
    assert set(values(attribution.score_latest_day(single_day_df), "prob")) == {0.5}


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_approx_distinct_ip_counts_are_within_tolerance(spark, request, source):
    input_dir = request.getfixturevalue(source)
    exact_counts = (
        read_frame(input_dir, "ad_taps").groupby("channel").ip.agg(["size", "nunique"])
    )
    estimates = (
        rates.approx_distinct_ad_sources(spark, input_dir)
        .toPandas()
        .sort_values("channel")
    )
    assert list(estimates.channel) == list(exact_counts.index)
    assert list(estimates.n_taps) == list(exact_counts["size"])
    assert np.allclose(estimates.approx_ips, exact_counts["nunique"], rtol=0.05)


def test_high_cardinality_ip_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    taps = pd.DataFrame(
        {"ip": np.arange(150_000) * 7, "channel": np.int32(np.arange(150_000) < 20_000)}
    )
    estimates = []
    for name, parts in (("once", [taps]), ("again", [taps[::-1], taps[::3]])):
        (tmp_path / name / "ad_taps.parquet").mkdir(parents=True)
        for part_idx, part in enumerate(parts):
            part.to_parquet(
                tmp_path / name / "ad_taps.parquet" / f"{part_idx}.parquet", index=False
            )
        channels_df = rates.approx_distinct_ad_sources(spark, f"{tmp_path}/{name}")
        estimates.append(values(channels_df, "approx_ips", "channel"))
    assert estimates[0] == estimates[1] == pytest.approx([130_000, 20_000], rel=0.05)
