import pytest
from pyspark.sql.functions import desc

from tabflow.operators import joins, ordering
from tests.support import NAN, get_physical_plan, rows, values

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one key, with AQE configured to treat it as skewed."""
    settings(SKEW_JOIN_SETTINGS)
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )


def test_left_join_fans_out_and_suffixes_overlapping_columns(table):
    left = table("k int, v string", [(1, "a"), (2, "b"), (None, "c")])
    right = table("k int, v string", [(1, "x"), (1, "y"), (3, "z"), (None, "n")])
    joined = joins.left_join(left, right, "k")
    assert joined.columns == ["k", "v_x", "v_y"]
    assert rows(joined) == [
        (None, "c", None),
        (1, "a", "x"),
        (1, "a", "y"),
        (2, "b", None),
    ]
    assert rows(joins.join_fanout(left, right, "k")) == [(3, 4, 2, 1, 2)]
    assert rows(joins.join_fanout(left.limit(0), right, "k")) == [(0, 0, 0, 0, 0)]


def test_sentinels_distinguish_missing_attribute_from_unmatched_key(table):
    facts = table("k int", [1, 2, 3, 4])
    dim = table("k int, x double", [(1, 5.0), (2, None), (3, NAN)])
    assert rows(joins.enrich_with_sentinels(facts, dim, "k")) == [
        (1, 5),
        (2, 0),
        (3, 0),
        (4, -7),
    ]


def test_exclude_rows_preserves_duplicates(table):
    remaining = joins.exclude_rows(
        table("k int", [1, 1, 2, None]), table("k int", [2, 2, None]), "k"
    )
    assert values(remaining, "k") == [1, 1]


def test_attach_columns_joins_by_key_not_position(table):
    ids = table("k int", [1, 2])
    dfs = [
        ids,
        table("k int, a int", [(2, 20), (1, 10)]),
        table("k int, b int", [(2, 7)]),
    ]
    assert rows(joins.attach_columns(dfs, "k")) == [(1, 10, None), (2, 20, 7)]


def test_lookup_join_handles_skew_with_aggregated_lookup_table(skewed):
    joined = joins.lookup_join(skewed, skewed.groupBy("k").count(), "k")
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_left_join_handles_skew_on_right_side(spark, skewed):
    joined = joins.left_join(spark.range(30_000).toDF("k"), skewed, "k")
    assert len(joined.collect()) == 39_999
    assert "skew=true" in get_physical_plan(joined)


def test_dedup_keeps_entire_first_row_and_prunes_before_shuffle(table):
    df = table(
        "k int, n int, v string",
        [(1, 2, "late"), (1, 1, None), (None, 4, "b"), (None, 3, "a")],
    )
    deduplicated = ordering.dedup_keep_first(df, "k", "n")
    assert rows(deduplicated) == [(None, 3, "a"), (1, 1, None)]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated)


def test_preview_uses_top_k_plan(spark):
    preview_df = ordering.preview(spark.range(100).repartition(4), desc("id"), 2)
    assert [row.id for row in preview_df.collect()] == [99, 98]
    assert "TakeOrderedAndProject" in get_physical_plan(preview_df)


def test_row_index_is_contiguous_across_range_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_pdf = ordering.with_row_index(skewed, ["k", desc("payload")]).toPandas()
    sorted_pdf = indexed_pdf.sort_values(["k", "payload"], ascending=[True, False])
    assert list(sorted_pdf.position) == list(range(30_000))
