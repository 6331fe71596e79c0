import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tabflow.llm import queries
from tabflow.llm.sharding import SlotMap, rebalance, shard_records, write_shards
from tests.support import get_physical_plan, read_frame, rows


def test_resharding_keeps_data_movement_near_minimum():
    rng = random.Random(0)
    sizes = np.array([int(rng.lognormvariate(8, 1)) for _ in range(4096)])
    before = np.array(rebalance([-1] * 4096, sizes, 16))
    for n_shards, min_moved_fraction in ((16, 0), (17, 1 / 17), (12, 4 / 16)):
        after = np.array(rebalance(before, sizes, n_shards))
        assert np.bincount(after, sizes) == pytest.approx(
            [sizes.sum() / n_shards] * n_shards, rel=0.01
        )
        assert sizes[after != before].sum() <= 1.01 * min_moved_fraction * sizes.sum()


def test_new_version_is_saved_only_when_slot_map_changes(spark, tmp_path):
    df = spark.range(5000).selectExpr("id", "id % 97 AS size")
    map_dir = f"{tmp_path}/map"
    first_df, rerun_df, scaled_df = (
        shard_records(df, "id", col("size"), map_dir, n, n_slots=512) for n in (4, 4, 5)
    )
    old_map = SlotMap.load(spark, map_dir, version=1)
    new_map = SlotMap.load(spark, map_dir)
    assert (old_map.n_shards, new_map.n_shards, new_map.version) == (4, 5, 2)
    assert rows(first_df) == rows(rerun_df)
    moved_slots = {
        a[2]: (a[3], b[3])
        for a, b in zip(rows(first_df), rows(scaled_df))
        if a[3] != b[3]
    }
    assert moved_slots == new_map.moves_since(old_map)
    assert {target for _, target in moved_slots.values()} == {4}

    write_shards(scaled_df, f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5
    assert rows(
        spark.read.parquet(f"{tmp_path}/shards").select(scaled_df.columns)
    ) == rows(scaled_df)


def test_handles_nulls_duplicates_and_column_name_collisions(table, tmp_path):
    df = table(
        "id int, size int, shard string",
        [(None, 5, "a"), (1, None, "b"), *[(2, 10**9, "c")] * 3],
    )
    result = shard_records(df, "id", col("size"), str(tmp_path), 2).toPandas()
    assert list(result) == ["id", "size", "shard", "virtual_slot", "position"]
    assert (len(result), result[result.id == 2].shard.nunique()) == (5, 1)
    assert all(
        sorted(shard.position) == list(range(len(shard)))
        for _, shard in result.groupby("shard")
    )


def test_row_numbering_for_skewed_key_is_distributed_across_tasks(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id AS size")
    sharded_df = shard_records(df, "key", col("size"), str(tmp_path), 2, n_slots=16)
    result = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    assert all(
        sorted(shard.position) == list(range(len(shard)))
        for _, shard in result.groupby("shard")
    )
    assert all(
        np.ptp(slot.position) == len(slot) - 1
        for _, slot in result.groupby("virtual_slot")
    )
    assert result[result.key.isna()].task.value_counts().max() < 1000


def test_empty_table_produces_balanced_slot_map(spark, tmp_path):
    assert shard_records(spark.range(0), "id", lit(1), str(tmp_path), 8).count() == 0
    assert list(np.bincount(SlotMap.load(spark, str(tmp_path)).shard_of)) == [512] * 8


def test_query_balances_shard_sizes_without_python_udfs(spark, medium):
    sharded_df = queries.document_shards(spark, medium)
    docs = read_frame(medium, "documents")
    result = sharded_df.toPandas().merge(docs, validate="1:1")
    assert len(result) == len(docs)
    expected = [
        (len(text) + 1, zlib.crc32(text)) for text in map(str.encode, result.text)
    ]
    assert list(zip(result["size"], result.text_crc32)) == expected
    assert list(result.groupby("shard")["size"].sum()) == pytest.approx(
        [result["size"].sum() / 16] * 16, rel=0.01
    )
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in result.groupby("shard")
    )
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("Python", "Arrow", "ExistingRDD")
    )
