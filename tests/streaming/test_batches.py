from tabflow.streaming.files import (
    deduplicate_stream,
    read_stream,
    start_batches_to_folder,
)
from tests.support import values


def test_small_micro_batch_partition_count_does_not_exceed_core_count(
    spark, settings, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def count_by_key(batch_df):
        counts_df = batch_df.groupBy("id").count()
        partition_counts.extend(
            [len(batch_df.inputFiles()), counts_df.rdd.getNumPartitions()]
        )
        return counts_df

    settings({"spark.sql.shuffle.partitions": str(2 * n_cores)})
    spark.range(1000).selectExpr("id % 500 AS id").write.parquet(f"{tmp_path}/in")
    stream_df = deduplicate_stream(
        read_stream(spark, f"{tmp_path}/in", "id bigint"), "id"
    )
    start_batches_to_folder(
        stream_df, count_by_key, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert values(spark.read.parquet(f"{tmp_path}/out"), "count") == [1] * 500
    assert max(partition_counts) <= n_cores
