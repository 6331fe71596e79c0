"""Skip-gram embeddings with negative sampling (Mikolov et al. 2013), trained on co-occurrence counts.

The objective depends on the sequences only through their token co-occurrence counts (Levy and
Goldberg 2014). Spark computes these once, and each epoch is one distributed pass over the counts. MLlib's
Word2Vec is not used because its tasks race on shared vectors, making it nondeterministic. This implementation
produces the same embeddings regardless of cluster or partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    sequence,
    struct,
)

from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.models.growth import round_to_fixed_point
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import with_row_index
from tabflow.runtime.storage import materialize, ship_package
from tabflow.runtime.workers import with_gc_freeze

# Limit on vocabulary size times embedding width, because the vectors are broadcast.
MAX_VALUES = 1 << 24
PART_TOKENS = 1000
# NEGATIVES negative samples per positive pair, approximated by NOISE_DRAWS weighted samples per token and epoch.
NEGATIVES, NOISE_DRAWS = 5, 64
_GOLDEN_RATIO = (5**0.5 - 1) / 2


def context_pairs(
    df: DataFrame,
    entity: str,
    token: str,
    order_by: ColumnNames,
    context: int,
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """Count co-occurrences (``n``) of ``centre`` and ``neighbour`` within ``context`` positions in an entity's sequence.

    Sequences are split into chunks that overlap by ``context`` tokens, to distribute long sequences across tasks.
    """
    sort_cols = [entity, *as_list(order_by)]
    indexed = with_row_index(
        df.select(*sort_cols, column(token).alias("centre")), sort_cols
    )
    part_ids = expr(
        f"sequence(position div {part_tokens}, (position + {context}) div {part_tokens})"
    )
    window = Window.partitionBy("part", entity).orderBy("position")
    pairs = (
        indexed.withColumn("part", explode(part_ids))
        .withColumn(
            "before",
            array(
                *[
                    lag("centre", offset).over(window)
                    for offset in range(1, context + 1)
                ]
            ),
        )
        .filter(f"part = position div {part_tokens}")
        .select("centre", explode("before").alias("neighbour"))
        .filter("neighbour IS NOT NULL")
        .groupBy("centre", "neighbour")
        .agg(count("*").alias("n"))
    )
    reversed_pair = struct(
        col("neighbour").alias("centre"), col("centre").alias("neighbour")
    )
    symmetric_pairs = pairs.select(
        inline(array(struct("centre", "neighbour"), reversed_pair)), "n"
    )
    return symmetric_pairs.groupBy("centre", "neighbour").agg(F.sum("n").alias("n"))


def sequence_embeddings(
    df: DataFrame,
    entity: str,
    token: str,
    order_by: ColumnNames,
    width: int = 16,
    context: int = 5,
    min_count: int = 5,
    epochs: int = 40,
    rate: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return each ``token`` with its count ``n`` and ``embedding``. Hyperparameters are independent of table size.

    Tokens that occur fewer than ``min_count`` times are removed from the sequences and get no embedding.
    """
    spark = df.sparkSession
    df = df.dropna(subset=token)
    frequent_tokens = (
        df.groupBy(token).agg(count("*").alias("n")).filter(col("n") >= min_count)
    )
    vocabulary = with_row_index(frequent_tokens, token, "_number")
    if vocabulary.count() * width > MAX_VALUES:
        raise ValueError(f"more than {MAX_VALUES // width} tokens reach min_count")
    counts = (
        vocabulary.select("_number", "n").toArrow().sort_by("_number")["n"].to_numpy()
    )

    # Spark overestimates the vocabulary size. Without the hint, it would broadcast the input or shuffle it by token.
    encoded = lookup_join(df, broadcast(vocabulary.drop("n")), token, "inner")
    pairs = materialize(context_pairs(encoded, entity, "_number", order_by, context))
    blocks = _weighted_pairs(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = _train(blocks, counts, width, epochs, rate, seed)
    finally:
        blocks.unpersist()
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    embeddings_df = spark.createDataFrame(
        pa.table({"_number": np.arange(len(vectors)), "embedding": embeddings})
    )
    return vocabulary.join(embeddings_df, "_number").drop("_number")


def _weighted_pairs(pairs: DataFrame) -> RDD:
    """Return an RDD of matrices with centre, neighbour and weight rows. A neighbour below 0 marks a negative sample."""
    ship_package(pairs.sparkSession)
    negatives = pairs.groupBy("centre").agg(
        (F.sum("n") * NEGATIVES / NOISE_DRAWS).alias("n")
    )
    negatives = negatives.withColumn(
        "neighbour", explode(sequence(lit(-NOISE_DRAWS), lit(-1)))
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"matrix": [np.array(batch.columns, float).tobytes()]}
            )

    packed = pairs.unionByName(negatives).mapInArrow(pack_batches, "matrix binary")
    return packed.rdd.map(lambda row: np.frombuffer(row.matrix).reshape(3, -1))


def _train(
    blocks: RDD, counts: np.ndarray, width: int, epochs: int, rate: float, seed: int
) -> np.ndarray:
    """Maximise the likelihood with AdaGrad, starting from small random centre and neighbour vectors per token."""
    vectors = np.random.default_rng(seed).normal(0, 0.1, (2, len(counts), width))
    noise_cdf = np.cumsum(counts**0.75) / np.sum(counts**0.75)
    squared_grad_sum = 1e-8
    for epoch in range(epochs):
        shared = blocks.context.broadcast((vectors, noise_cdf))
        gradients = with_gc_freeze(blocks).map(
            partial(_compute_gradient, shared, epoch)
        )
        gradient = gradients.treeAggregate(0.0, np.add, np.add)
        shared.destroy()
        squared_grad_sum = squared_grad_sum + gradient**2
        vectors = vectors + rate * gradient / np.sqrt(squared_grad_sum)
    return vectors[0]


def _compute_gradient(shared: Broadcast, epoch: int, block: np.ndarray) -> np.ndarray:
    (vectors, noise_cdf), (centre, neighbour), weight = (
        shared.value,
        block[:2].astype(np.int64),
        block[2],
    )
    # Each token's negative samples are evenly spaced quantiles of the noise distribution, shifted every epoch.
    quantiles = (
        neighbour + NOISE_DRAWS + (centre + epoch) * _GOLDEN_RATIO % 1
    ) / NOISE_DRAWS
    context_ids = np.where(
        neighbour >= 0, neighbour, noise_cdf[:-1].searchsorted(quantiles)
    )
    centre_vectors = vectors[0, centre]
    context_vectors = vectors[1, context_ids]
    error = weight * (
        (neighbour >= 0)
        - 0.5
        - 0.5 * np.tanh((centre_vectors * context_vectors).sum(axis=1) / 2)
    )
    gradient = np.zeros_like(vectors)
    np.add.at(
        gradient[0],
        centre,
        round_to_fixed_point(error[:, None] * context_vectors, bits=12),
    )
    np.add.at(
        gradient[1],
        context_ids,
        round_to_fixed_point(error[:, None] * centre_vectors, bits=12),
    )
    return gradient
