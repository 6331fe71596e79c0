import random
from dataclasses import replace

import pytest
from tabflow.plans import expected_sql
from tabflow.plans.firms.tables import EVAL, REGISTER, TRAIN
from tabflow.plans.shop import actions, live
from tabflow.streaming.files import read_stream, start_to_folder
from tabflow.streaming.recommend import build_recommendation_lookup, recommend_events
from tests.odd_tables import arrow_table, shop_actions
from tests.support import assert_same_rows, rows, run_sql, save_table


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one of three part files of an action log.

    The log is shuffled so that baskets and duplicate events span multiple files.
    """
    rng = random.Random(2)
    action_rows = shop_actions(rng, 600)
    rng.shuffle(action_rows)
    return lambda part_idx: save_table(
        tmp_path,
        actions.TABLE,
        arrow_table(actions.SCHEMA, action_rows[part_idx::3]),
        part_idx,
    )


def test_views_are_processed_exactly_once_across_restarts(spark, tmp_path, deliver):
    output_dir = f"{tmp_path}/out"
    deliver(0)
    _, neighbours = run_sql(str(tmp_path), expected_sql("shop", "also_viewed"))
    live.start_recommending(spark, str(tmp_path), output_dir).awaitTermination()
    deliver(1)
    deliver(2)
    live.start_recommending(
        spark, str(tmp_path), output_dir, files_per_batch=1
    ).awaitTermination()

    actions_df = actions.read_actions(spark, str(tmp_path))
    views_df = actions.filter_views(actions_df).select(
        "action_id", "user_id", "item_id"
    )
    expected = [
        (*view, rank, neighbour, n)
        for view in set(rows(views_df))
        for item, neighbour, n, rank in neighbours
        if item == view[2] and rank <= 3
    ]
    assert_same_rows(
        rows(spark.read.parquet(f"{output_dir}/recommendations")), expected
    )


def test_items_beyond_broadcast_limit_get_recommendations(spark, table, tmp_path):
    events_df = table("id bigint, item bigint", list(enumerate([1, 1, 1, 2, 3, 4])))
    neighbour_rows = [(1, 1, 2, 5), (2, 1, 1, 5), (2, 2, 3, 1), (3, 1, 2, 1)]
    neighbours_df = table(
        "item bigint, rank_no int, neighbour_id bigint, n_together bigint",
        neighbour_rows,
    )
    save_table(tmp_path, "events", events_df)
    stream_df = read_stream(
        spark, f"{tmp_path}/events.parquet", "id bigint, item bigint"
    )
    lookup_df = build_recommendation_lookup(neighbours_df, events_df, "item")
    recommendations_df = recommend_events(
        stream_df, lookup_df, "id", "item", max_broadcast=1
    )
    start_to_folder(
        recommendations_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    expected_df = events_df.join(neighbours_df, "item").select(
        recommendations_df.columns
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(expected_df)
