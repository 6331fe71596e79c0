import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, to_date, when

from tabflow.plans.shop import churn, evaluation, prospects, recommend, rerank
from tabflow.plans.shop.actions import read_actions
from tests.support import pairwise_auc, rows

USER_ITEM_KEY = ["user_id", "item_id"]


def read_identified_actions(input_dir: str) -> pd.DataFrame:
    actions = pd.read_parquet(
        f"{input_dir}/shop_actions.parquet", dtype_backend="numpy_nullable"
    )
    actions = actions.drop_duplicates("action_id").dropna(subset=USER_ITEM_KEY)
    action_date = actions.acted_at.dt.normalize()
    return actions.astype(dict.fromkeys(USER_ITEM_KEY, int)).assign(
        recent=action_date > action_date.max() - pd.Timedelta(days=7)
    )


def pairs(df: pd.DataFrame) -> set:
    return set(zip(df.user_id, df.item_id))


def assert_valid_ranking(ranked: pd.DataFrame, candidate_counts: pd.Series) -> None:
    ranked = ranked.sort_values(
        ["user_id", "score", "item_id"], ascending=[True, False, True]
    )
    assert list(ranked.rank_no) == list(ranked.groupby("user_id").cumcount() + 1)
    assert (
        ranked.groupby("user_id").size().to_dict()
        == candidate_counts[candidate_counts > 0].clip(upper=10).to_dict()
    )


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_als_recommends_top_ten_unseen_items(spark, request, source):
    input_dir = request.getfixturevalue(source)
    actions = read_identified_actions(input_dir).query(
        "kind in ('view', 'cart', 'buy')"
    )
    ranked = recommend.als_recommend(spark, input_dir).toPandas()
    assert_valid_ranking(
        ranked, actions.item_id.nunique() - actions.groupby("user_id").item_id.nunique()
    )
    assert not pairs(ranked) & pairs(actions)
    if source == "medium":
        top_category_by_user = (
            actions.dropna(subset="category")
            .groupby("user_id")
            .category.agg(lambda c: c.mode()[0])
        )
        category_by_item = actions.groupby("item_id").category.max()
        assert (
            ranked.item_id.map(category_by_item)
            == ranked.user_id.map(top_category_by_user)
        ).sum() > len(ranked) / 4


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_reranking_orders_recent_views_by_purchase_probability(spark, request, source):
    input_dir = request.getfixturevalue(source)
    recent_actions = read_identified_actions(input_dir).query("recent")
    views = recent_actions.query("kind == 'view'")
    purchased_pairs = pairs(recent_actions.query("kind == 'buy'"))
    ranked = rerank.rerank_candidates(spark, input_dir).toPandas()
    assert_valid_ranking(ranked, views.groupby("user_id").item_id.nunique())
    assert pairs(ranked) <= pairs(views)
    assert ranked.score.between(0, 1).all()
    if source == "medium":
        labels = [
            int(pair in purchased_pairs) for pair in zip(ranked.user_id, ranked.item_id)
        ]
        assert pairwise_auc(ranked.score, labels) > 0.6


def test_reranking_ignores_recent_purchases_and_duplicate_events(spark, small):
    actions_df = read_actions(spark, small)
    is_recent = to_date("acted_at") >= lit(
        read_identified_actions(small).query("recent").acted_at.min().date()
    )
    masked_kind = when(is_recent & (col("kind") == "buy"), "cart").otherwise(
        col("kind")
    )
    masked_df = actions_df.withColumn("kind", masked_kind)
    assert rows(rerank.viewed_pairs(masked_df.union(masked_df))) == rows(
        rerank.viewed_pairs(actions_df)
    )


def user_actions(input_dir: str) -> pd.DataFrame:
    actions = pd.read_parquet(
        f"{input_dir}/shop_actions.parquet", dtype_backend="numpy_nullable"
    )
    actions = (
        actions.drop_duplicates("action_id")
        .dropna(subset="user_id")
        .astype({"user_id": int})
    )
    action_date = actions.acted_at.dt.normalize()
    return actions.assign(days_ago=(action_date.max() - action_date).dt.days)


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_hit_rates_match_reference_implementation(spark, request, source):
    input_dir = request.getfixturevalue(source)
    actions = read_identified_actions(input_dir).query(
        "kind in ('view', 'cart', 'buy')"
    )
    history = actions.query("not recent")
    seen = history.groupby("user_id").item_id.agg(set).to_dict()
    holdout_pairs = {
        (user, item) for user, item in pairs(actions) - pairs(history) if user in seen
    }
    sales = history.query("kind == 'buy'").item_id.value_counts()
    best_sellers = sorted(sales.index, key=lambda item: (-sales[item], item))
    hits = sum(
        item
        in [candidate for candidate in best_sellers if candidate not in seen[user]][:10]
        for user, item in holdout_pairs
    )

    (rates,) = evaluation.recommendation_hit_rate(spark, input_dir).collect()
    assert (rates.n_users, rates.n_pairs) == (
        len(dict(holdout_pairs)),
        len(holdout_pairs),
    )
    assert (rates.best_sellers_hits, rates.best_sellers_rate) == (
        hits,
        hits / len(holdout_pairs),
    )
    if source == "medium":
        assert 0.1 < rates.als_rate < 0.3
        assert (
            rates.also_viewed_rate == rates.also_viewed_hits / len(holdout_pairs) > 0.1
        )


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_audiences_are_top_decile_of_prospects_per_category(spark, request, source):
    input_dir = request.getfixturevalue(source)
    actions = user_actions(input_dir)
    history = actions.query("days_ago >= 7")
    purchases = actions.dropna(subset="category").query("kind == 'buy'")
    prior_purchases, recent_purchases = (
        set(zip(df.category, df.user_id))
        for df in map(purchases.query, ["days_ago >= 7", "days_ago < 7"])
    )
    eligible_pairs = {
        (c, user)
        for c in set(history.category.dropna())
        for user in set(history.user_id)
    } - prior_purchases

    audiences = prospects.category_prospect_targeting(spark, input_dir).toPandas()
    assert set(audiences.category) == {category for category, _ in eligible_pairs}
    for category, audience in audiences.sort_values(
        ["score", "user_id"], ascending=[False, True]
    ).groupby("category"):
        (n_prospects,) = set(audience.n_prospects)
        assert n_prospects == sum(
            pair_category == category for pair_category, _ in eligible_pairs
        )
        assert list(audience.rank_no) == list(range(1, (n_prospects + 9) // 10 + 1))
    targeted_pairs = list(zip(audiences.category, audiences.user_id))
    assert set(targeted_pairs) <= eligible_pairs
    assert list(audiences.converted) == [
        int(pair in recent_purchases) for pair in targeted_pairs
    ]
    if source == "medium":
        assert audiences.converted.mean() >= 2 * len(
            eligible_pairs & recent_purchases
        ) / len(eligible_pairs)


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_churn_snapshots_and_backtest(spark, request, source):
    input_dir = request.getfixturevalue(source)
    actions = user_actions(input_dir)
    scores = churn.shopper_churn_scoring(spark, input_dir).toPandas()
    (_, backtest), (_, forecast) = (
        scores.set_index("user_id").sort_index().groupby("as_of")
    )
    for days_ago, snapshot in ((7, backtest), (0, forecast)):
        expected = (
            actions[actions.days_ago >= days_ago]
            .groupby("user_id")
            .days_ago.agg(["size", "nunique", "min"])
        )
        assert list(snapshot.index) == list(expected.index)
        counts = snapshot[["n_actions", "n_active_days", "days_idle"]]
        assert (counts.values == expected.values - [0, 0, days_ago]).all()
    assert list(backtest.churned == 0) == list(
        backtest.index.isin(actions.query("days_ago < 7").user_id)
    )
    assert forecast.churned.isna().all()
    assert scores.prob.between(0, 1).all()
    if source == "medium":
        assert 0.54 < pairwise_auc(backtest.prob, backtest.churned) < 0.75
        assert backtest.prob.mean() == pytest.approx(backtest.churned.mean(), abs=0.1)


def test_backtest_scores_ignore_holdout_week_and_duplicate_events(spark, small):
    actions_df = read_actions(spark, small)
    is_last_week = to_date("acted_at") >= lit(
        user_actions(small).query("days_ago == 6").acted_at.min().date()
    )
    downsampled_df = actions_df.where(~is_last_week | (col("user_id") % 2 == 0))

    def collect_scores(df):
        backtest_df = (
            churn.churn_scores(df).where("churned IS NOT NULL").drop("churned")
        )
        return rows(backtest_df), rows(prospects.audiences(df).drop("converted"))

    assert collect_scores(downsampled_df.union(downsampled_df)) == collect_scores(
        actions_df
    )


def test_churn_job_writes_one_row_per_user(spark, odd, tmp_path):
    report = churn.run_churn_scoring(spark, odd, str(tmp_path), single_file=True)
    (csv_path,) = tmp_path.glob("forecast/*.csv")
    assert sorted(pd.read_csv(csv_path).user_id) == sorted(
        set(user_actions(odd).user_id)
    )
    assert set(report["backtest"]) == {"n_users", "churned_share", "auc"}
