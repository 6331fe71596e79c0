"""Pack documents into fixed-length training sequences with little padding and few splits.

Documents longer than a sequence are split into pieces. Spark aggregates the piece lengths into a histogram,
a cutting-stock solver turns the histogram into packing patterns, and each piece is assigned a slot in a pattern
by its rank among pieces of the same length. Pieces are split further only if even the best patterns would
need too much padding, for example when a third of the corpus has one length that packs poorly.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    struct,
    substring,
    when,
    xxhash64,
)

from tabflow.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_segment_ids,
    concat_ranges,
)
from tabflow.llm.cutting_stock import plan_cuts, plan_patterns, quantize_lengths
from tabflow.llm.frames import select_id_and_text, integers, store
from tabflow.llm.ranks import rank_in_groups
from tabflow.llm.tokens import ID_TYPE, Encoding
from tabflow.runtime.session import literal_table, repartition_if_needed

CAPACITY = 2048
LENGTH_BITS = 7
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "size bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint"


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    max_padding: float = 0.01,
    content: Column | str = "ids",
) -> DataFrame:
    """Tokenize, split and pack documents. See :func:`cut_pieces` and :func:`place_pieces` for columns and rules.

    Pieces are split further if their lengths would push the padding fraction above ``max_padding``.
    ``content`` is the payload derived from each piece's ``ids``; pass a checksum to avoid shuffling the token ids.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding is at least 0 and below 1")
    size_by_length = quantize_lengths(capacity, LENGTH_BITS)
    stored_pieces = store(
        cut_pieces(docs, encoding, id_col, text_col, capacity).select("*", _row_id())
    )
    split_plan = plan_cuts(
        dict(stored_pieces.groupBy("length").count().collect()),
        size_by_length,
        max_padding,
    )
    splits = [
        (length, end - part, part)
        for length, parts in split_plan.items()
        for part, end in zip(parts, accumulate(parts))
    ]
    splits = literal_table(
        docs.sparkSession, splits, "length bigint, skipped bigint, part bigint"
    )
    ids = substring(
        "ids", col("skipped") * ID_TYPE.itemsize + 1, col("part") * ID_TYPE.itemsize
    )
    pieces = stored_pieces.join(broadcast(splits), "length").withColumns(
        {
            "row": struct("row", "skipped"),
            "start": expr("start + skipped"),
            "length": col("part"),
            "ids": ids,
        }
    )
    piece = struct("doc_id", "start", "length", content, "doc_tokens").alias("piece")
    return _assign_slots(pieces.select(piece, "row"), size_by_length)


def cut_pieces(
    docs: DataFrame,
    encoding: Encoding,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each full text and split it every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    A null or empty text yields one piece containing only the end token. Every input row is treated as a separate
    document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        for doc_ids, ids, offsets in encoding.encode(batches):
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = lengths_to_segment_ids(n_pieces)
            start = concat_ranges(0, n_pieces) * capacity
            bounds = np.append(offsets[doc_idx] + start, len(ids))
            columns = [
                doc_ids.take(doc_idx),
                start,
                np.diff(bounds),
                doc_tokens[doc_idx],
                binary_array(ids, bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return repartition_if_needed(select_id_and_text(docs, id_col, text_col)).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, length_bits: int = LENGTH_BITS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    For planning, lengths are rounded up to ``length_bits`` significant bits. This bounds the solver's input
    (384 sizes by default) and wastes less than 1 part in ``2 ** (length_bits - 1)``. Pieces of the same size
    are ranked by a hash of ``doc_id`` and ``start``, so the result does not depend on partitioning.
    Input columns are preserved, except that ``sequence_id`` and ``offset`` are overwritten. Empty input yields no rows.
    """
    stored_pieces = store(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), _row_id()
        )
    )
    return _assign_slots(stored_pieces, quantize_lengths(capacity, length_bits))


def build_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, padded ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _row_id() -> Column:
    """Return a surrogate key that distinguishes duplicate pieces. It is only stable once materialized."""
    return monotonically_increasing_id().alias("row")


def _assign_slots(pieces: DataFrame, size_by_length: np.ndarray) -> DataFrame:
    """Flatten ``piece`` and add ``sequence_id`` and ``offset``. Planning reads only piece keys, lengths and ``row``."""
    capacity = len(size_by_length) - 1
    length = col("length")
    length_error = raise_error(
        lit(f"the length of a piece lies between 1 and {capacity}")
    )
    size = when(
        length.between(1, capacity), integers(size_by_length, "bigint")[length]
    ).otherwise(length_error)
    lengths = pieces.select(
        "row", "piece.doc_id", "piece.start", "piece.length"
    ).withColumn("size", size)
    histogram = dict(sorted(lengths.groupBy("size").count().collect()))

    slots = literal_table(
        pieces.sparkSession, _plan_slots(histogram, capacity), _SLOT_SCHEMA
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        length.desc(), "doc_id", "start", "row"
    )
    bucket_hash = xxhash64("doc_id", "start")
    order_by = ["doc_id", "start", "length", "row"]
    assignments = (
        rank_in_groups(lengths, "size", histogram, bucket_hash, order_by, "rank")
        .join(broadcast(slots), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .select(
            "row",
            "sequence_id",
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )
    return pieces.join(assignments, "row").select("piece.*", "sequence_id", "offset")


def _plan_slots(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield one row per size in each pattern, mapping a range of piece ranks to the sequences they fill."""
    if not histogram:
        return
    sizes = list(histogram)
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan_patterns(
        np.array(sizes), np.array(list(histogram.values())), capacity
    ):
        for index in np.flatnonzero(pattern):
            size = sizes[index]
            per_sequence = int(pattern[index])
            yield size, next_rank[size], next_rank[
                size
            ] + n_sequences * per_sequence, per_sequence, first_sequence
            next_rank[size] += n_sequences * per_sequence
        first_sequence += n_sequences
