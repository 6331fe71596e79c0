"""Exact substring deduplication across documents, using run-length BWT indexes.

A *window* is a substring of ``min_bytes`` bytes. An index of the whole corpus would not fit in one task,
so the corpus is partitioned such that identical windows are co-located:

1. A window's *anchor* is its minimizer: the minimum hash over its substrings of about half its length.
   Consecutive windows with the same anchor form a *fragment*.
2. The anchors are shuffled without the text to find those shared by multiple documents. Only their
   fragments can contain duplicates, so only these are shuffled, by anchor, into buckets of bounded size.
3. Each bucket builds a run-length index of its distinct fragments and streams their matching
   statistics. Matches of at least ``min_bytes`` link identical windows, and all occurrences outside
   the earliest document are marked as duplicates.
4. Hot anchors, which occur in very many documents, are salted across several buckets. The windows that
   were the earliest in their own bucket go through a second index pass, partitioned by the whole window.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sqrt,
    unhex,
    when,
    xxhash64,
)

from tabflow.functions.names import column
from tabflow.llm.arrays import (
    Batches,
    binary_array,
    run_start_mask,
    sliding_uint64,
    flatten_strings,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    text_ranges,
    text_slices,
)
from tabflow.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    prepare_executors,
    store,
    materialize_with_cleanup,
    temp_column_name,
    sanitize_text,
)
from tabflow.llm.run_index import RunLengthIndex
from tabflow.operators.joins import lookup_join
from tabflow.runtime.session import parallelism, repartition_if_needed

# Bytes of text per chunk when emitting anchors, and per partition when comparing them.
_CHUNK_BYTES, _PART_BYTES = 5 << 20, 16 << 20
# Anchors found in more than this many documents of a chunk are pre-aggregated before the shuffle.
_LARGE_GROUP_SIZE = 8
_FRAGMENT_SCHEMA = "anchor int, doc_id bigint, fragment binary, starts array<int>"
_MATCH_SCHEMA = "doc_id bigint, starts array<int>, length int, fragment binary"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "repeats": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


class _Fragments(NamedTuple):
    """Parallel arrays of each fragment's source row, start offset in the text, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class RepeatRemoval:
    """Removes every byte covered by a window that also occurs in a document with a smaller id.

    Texts are treated as UTF-8 bytes, and null as empty. Windows never cross document boundaries and are
    matched against the original input, not the deduplicated output. Repeats within a single document are
    kept. Rows are deduplicated by id, keeping the greatest text. Rows with a null id are excluded from
    matching and pass through unchanged. Empty input produces an empty result.

    ``bucket_fragments`` is the mean number of fragments per index. It affects performance, never the result.
    """

    min_bytes: int = 50
    bucket_fragments: int = 16_384

    def __post_init__(self):
        if self.min_bytes < 8:
            raise ValueError("min_bytes is at least 8")

    def mark(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``repeats`` (maximal duplicate byte ranges, as ``start`` and ``end``) and ``kept`` (remaining bytes).

        Existing columns with those names are overwritten.
        """
        marked, result_col = self._with_cuts(
            docs, id_col, text_col, whole_characters=False
        )
        return marked.withColumns(
            {"repeats": col(result_col).repeats, "kept": col(result_col).kept}
        ).drop(result_col)

    def remove(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove duplicate spans from the text column, returning the same columns as the input.

        Partially covered characters are removed entirely. A document is dropped if removal leaves only whitespace.
        """
        marked, result_col = self._with_cuts(
            docs, id_col, text_col, whole_characters=True
        )
        is_unchanged = size(col(result_col).repeats) == 0
        kept_text = col(result_col).kept.cast("string")
        deduped_text = when(is_unchanged, column(text_col)).otherwise(kept_text)
        return (
            marked.filter(is_unchanged | kept_text.rlike(r"\S"))
            .withColumn(text_col, deduped_text)
            .drop(result_col)
        )

    def _with_cuts(
        self, docs: DataFrame, id_col: str, text_col: str, whole_characters: bool
    ) -> tuple[DataFrame, str]:
        """Add a temporary struct column of ``repeats`` and ``kept``; return the DataFrame and the column name."""
        prepare_executors(docs.sparkSession)
        docs, temp_col = deduplicate_by_id(docs, id_col, text_col), temp_column_name(
            docs
        )
        marks = materialize_with_cleanup(
            docs.sparkSession,
            partial(self._marks, select_id_and_text(docs, id_col, text_col)),
        )
        marks = marks.groupBy(col("doc_id").alias(f"{temp_col}id")).agg(
            collect_list("mark").alias(temp_col)
        )

        @arrow_udf(
            "struct<repeats array<struct<start bigint, end bigint>>, kept binary>"
        )
        def remove_ranges(texts: pa.Array, doc_marks: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _remove_marked_ranges(texts[r], doc_marks[r], whole_characters)
                    for r in text_ranges(texts)
                ]
            )

        joined = docs.join(marks, column(id_col) == col(f"{temp_col}id"), "left").drop(
            f"{temp_col}id"
        )
        # Declare the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
        return (
            joined.withColumn(
                temp_col,
                remove_ranges.asNondeterministic()(sanitize_text(text_col), temp_col),
            ),
            temp_col,
        )

    def _marks(self, texts: DataFrame) -> DataFrame:
        """Find duplicate byte ranges, which may overlap. Each ``mark`` packs a range as ``start << 32 | end``."""
        n_bytes = octet_length("text").cast("bigint")
        texts = texts.filter(col("doc_id").isNotNull())
        digests = texts.select(
            "doc_id", unhex(sha2("text", 256)).alias("digest"), n_bytes.alias("n_bytes")
        )
        digests = store(digests).filter(col("n_bytes") >= self.min_bytes)
        total_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0

        # Index identical texts only once: every window of a later copy also occurs in the first.
        first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        duplicates = store(
            lookup_join(digests, first_ids, "digest")
            .filter("doc_id > first_id")
            .select("doc_id", "n_bytes")
        )
        originals = texts.join(
            broadcast_if_small(duplicates.select("doc_id"), row_bytes=32),
            "doc_id",
            "left_anti",
        )

        anchors = store(self._shared_anchors(originals, total_bytes))
        first_pass = self._index_pass(*self._fragments_by_anchor(texts, anchors))
        unresolved = first_pass.filter(col("fragment").isNotNull()).withColumn(
            "is_spread", lit(False)
        )
        second_pass = self._index_pass(
            unresolved.withColumn("key", xxhash64("fragment")), unresolved.count()
        )
        matches = first_pass.union(second_pass).filter(col("fragment").isNull())
        matches = matches.select(
            "doc_id",
            explode(col("starts").cast("array<bigint>")).alias("start"),
            "length",
        )
        return matches.selectExpr(
            "doc_id", "shiftleft(start, 32) + start + length AS mark"
        ).union(duplicates)

    def _shared_anchors(self, texts: DataFrame, total_bytes: int) -> DataFrame:
        """Return two kinds of rows: a ``doc_id`` with its shared ``anchors``, and a hot anchor with its ``n_docs``."""
        n_partitions = max(
            parallelism(texts.sparkSession), math.ceil(total_bytes / _PART_BYTES)
        )
        packed_anchors = repartition_if_needed(texts).mapInArrow(
            partial(self._send_anchors, n_partitions),
            "part bigint, anchors binary, doc_ids binary, n_docs binary",
        )
        schema = "doc_id bigint, anchors array<int>, n_docs bigint"
        return packed_anchors.groupBy("part").applyInArrow(
            lambda partition: self._compare_anchors(partition), schema
        )

    def _fragments_by_anchor(
        self, texts: DataFrame, anchors: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the fragments with a shared anchor, each with its bucketing ``key``, and their estimated count."""
        shared = anchors.filter(col("doc_id").isNotNull())
        doc_anchors = shared.groupBy("doc_id").agg(
            flatten(collect_list("anchors")).alias("anchors")
        )
        fragments = texts.join(doc_anchors, "doc_id").mapInArrow(
            self._cut_fragments, _FRAGMENT_SCHEMA
        )

        # With at most sqrt(n) salts, neither pass groups much more than sqrt(n) of an anchor's n documents.
        n_salts = ceil(least(F.sum("n_docs") / self._hot_docs, sqrt(F.sum("n_docs"))))
        hot_anchors = anchors.filter(col("doc_id").isNull()).groupBy(
            col("anchors")[0].alias("anchor")
        )
        hot_anchors = broadcast_if_small(
            store(hot_anchors.agg(n_salts.alias("n_shares"))), row_bytes=32
        )
        keyed = fragments.join(hot_anchors, "anchor", "left").withColumns(
            {
                "key": xxhash64("anchor", pmod(xxhash64("doc_id"), "n_shares")),
                "is_spread": col("n_shares").isNotNull(),
            }
        )
        return keyed, shared.agg(F.sum(size("anchors"))).first()[0] or 0

    def _index_pass(self, fragments: DataFrame, n_fragments: int) -> DataFrame:
        n_buckets = max(
            parallelism(fragments.sparkSession),
            math.ceil(n_fragments / self.bucket_fragments),
        )
        bucket = pmod("key", lit(n_buckets)).alias("bucket")
        buckets = fragments.select(
            bucket, "doc_id", "fragment", "starts", "is_spread"
        ).groupBy("bucket")
        return store(
            buckets.applyInArrow(lambda rows: self._mark_bucket(rows), _MATCH_SCHEMA)
        )

    @property
    def _hot_docs(self) -> int:
        return max(1, self.bucket_fragments // 4)

    def _fragments(self, texts: pa.Array) -> _Fragments:
        """Group each text's consecutive windows into fragments by anchor."""
        parts = []
        for rows in text_ranges(texts):
            data, offsets = flatten_strings(texts[rows])
            anchors = _window_minimizers(data, self.min_bytes)
            window_ends = offsets[1:] - self.min_bytes + 1
            boundaries = np.concatenate([offsets, window_ends])
            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[(boundaries >= 0) & (boundaries < len(anchors))]
            ] = True
            starts, lengths = find_runs(is_run_start)
            row = np.searchsorted(offsets, starts, "right") - 1
            # Periodic text produces long runs of one anchor; split them to bound the fragment length.
            n_fragments = -(-lengths // self.min_bytes) * (starts < window_ends[row])
            run = lengths_to_segment_ids(n_fragments)
            run_offset = concat_ranges(0, n_fragments) * self.min_bytes
            start = starts[run] + run_offset - offsets[row[run]]
            n_windows = np.minimum(lengths[run] - run_offset, self.min_bytes)
            parts.append(
                (row[run] + rows.start, start, n_windows, mix64(anchors[starts[run]]))
            )
        return _Fragments(*map(np.concatenate, zip(*parts)))

    def _send_anchors(self, n_partitions: int, batches: Batches) -> Batches:
        """Pack each document's distinct anchors by target partition.

        The high 32 bits select the partition and the low 32 are shuffled. Collisions only add candidate fragments.
        """
        for chunk in text_slices(batches, _CHUNK_BYTES):
            row, _, _, anchor = self._fragments(chunk["text"])
            order = np.argsort(anchor, kind="stable")
            order = order[run_start_mask(anchor[order]) | run_start_mask(row[order])]
            run_starts, sizes = find_runs(run_start_mask(anchor[order]))
            n_docs = np.zeros(len(anchor), np.int32)
            in_large_group = np.repeat(sizes > _LARGE_GROUP_SIZE, sizes)
            n_docs[order[~in_large_group]] = 1
            n_docs[order[run_starts[sizes > _LARGE_GROUP_SIZE]]] = sizes[
                sizes > _LARGE_GROUP_SIZE
            ]
            # One representative carries a large group's count. Its members are co-located in an arbitrary partition.
            emitted = np.flatnonzero(n_docs)
            members = np.sort(order[in_large_group])
            doc_ids = chunk["doc_id"].to_numpy()
            partition_ids = (
                np.append(
                    (anchor[emitted] >> 32).view(np.int64),
                    np.full(len(members), doc_ids[0]),
                )
                % n_partitions
            )
            n_docs = np.append(n_docs[emitted], np.zeros(len(members), np.int32))
            emitted = np.append(emitted, members)
            by_partition = np.argsort(
                partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
            )
            starts, sizes = find_runs(run_start_mask(partition_ids[by_partition]))
            columns = {
                "anchors": anchor[emitted].astype(np.int32),
                "doc_ids": doc_ids[row[emitted]],
                "n_docs": n_docs,
            }
            packed = {
                name: binary_array(values[by_partition], lengths_to_offsets(sizes))
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {"part": partition_ids[by_partition[starts]], **packed}
            )

    def _compare_anchors(self, partition: pa.Table) -> pa.Table:
        anchors, doc_ids, n_docs = (
            flatten_strings(partition[name].combine_chunks())[0].view(dtype)
            for name, dtype in (
                ("anchors", np.int32),
                ("doc_ids", np.int64),
                ("n_docs", np.int32),
            )
        )
        order = np.argsort(anchors)
        run_starts, sizes = find_runs(run_start_mask(anchors[order]))
        totals = np.add.reduceat(n_docs[order], run_starts, dtype=np.int64)
        is_hot = totals > self._hot_docs
        hot_anchors = {
            "anchors": list_array(anchors[order[run_starts[is_hot]]], is_hot[is_hot]),
            "n_docs": totals[is_hot],
        }
        shared = np.sort(order[np.repeat(sizes > 1, sizes)])
        run_starts, sizes = find_runs(run_start_mask(doc_ids[shared]))
        doc_anchors = {
            "doc_id": doc_ids[shared[run_starts]],
            "anchors": list_array(anchors[shared], sizes),
        }
        return pa.concat_tables(
            [pa.table(doc_anchors), pa.table(hot_anchors)], promote_options="default"
        )

    def _cut_fragments(self, batches: Batches) -> Batches:
        """Emit one row per distinct fragment of each document whose anchor is in that document's ``anchors``."""
        for chunk in text_slices(batches, _CHUNK_BYTES // 4):
            candidates = self._fragments(chunk["text"])
            shared_keys = chunk["anchors"].flatten().to_numpy().view(np.uint32)
            shared_keys = (
                lengths_to_segment_ids(chunk["anchors"].value_lengths().to_numpy())
                << 32
                | shared_keys
            )
            is_shared = np.array(
                pc.is_in(
                    candidates.row << 32 | candidates.anchor.astype(np.uint32),
                    pa.array(shared_keys),
                )
            )
            row, start, n_windows, anchor = (values[is_shared] for values in candidates)
            data, offsets = flatten_strings(chunk["text"])
            fragments = _substrings(
                data, offsets[row] + start, n_windows + self.min_bytes - 1
            )
            dedup_keys = row << 32 | fragments.dictionary_encode().indices.to_numpy()
            order = np.argsort(dedup_keys, kind="stable")
            run_starts, sizes = find_runs(run_start_mask(dedup_keys[order]))
            yield pa.record_batch(
                {
                    "anchor": anchor[order[run_starts]].astype(np.int32),
                    "doc_id": chunk["doc_id"].take(row[order[run_starts]]),
                    "fragment": fragments.take(order[run_starts]),
                    "starts": list_array(start[order].astype(np.int32), sizes),
                }
            )

    def _mark_bucket(self, bucket: pa.Table) -> pa.Table:
        """Return the duplicate spans in a bucket's fragments, plus individual windows that need a second pass."""
        fragments = bucket["fragment"].combine_chunks().dictionary_encode()
        fragment_ids = fragments.indices.to_numpy()
        doc_ids = bucket["doc_id"].to_numpy()
        index = RunLengthIndex(fragments.dictionary)
        lengths, sources = index.matching_statistics()
        n_windows = pc.binary_length(bucket["fragment"]).to_numpy() - self.min_bytes + 1
        row = lengths_to_segment_ids(n_windows)
        window_offset = concat_ranges(0, n_windows)
        position = index.starts[fragment_ids][row] + window_offset

        roots = _find_chain_roots(np.flatnonzero(lengths >= self.min_bytes), sources)[
            position
        ]
        min_doc_ids = np.full(len(index.text), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, roots, doc_ids[row])
        is_duplicate = min_doc_ids[roots] < doc_ids[row]

        def build_match_table(
            window_ids: np.ndarray, **extra_columns: np.ndarray | pa.Array
        ) -> pa.Table:
            starts = bucket["starts"].take(row[window_ids]).combine_chunks()
            counts = starts.value_lengths().to_numpy()
            window_starts = starts.flatten().to_numpy() + np.repeat(
                window_offset[window_ids], counts
            ).astype(np.int32)
            return pa.table(
                {
                    "doc_id": doc_ids[row[window_ids]],
                    "starts": list_array(window_starts, counts),
                    **extra_columns,
                }
            )

        run_starts, sizes = find_runs(
            run_start_mask(is_duplicate) | (window_offset == 0)
        )
        length = (sizes[is_duplicate[run_starts]] + self.min_bytes - 1).astype(np.int32)
        unresolved = np.flatnonzero(~is_duplicate & bucket["is_spread"].to_numpy()[row])
        windows = _substrings(
            index.text - 1,
            position[unresolved],
            np.full(len(unresolved), self.min_bytes),
        )
        tables = [
            build_match_table(run_starts[is_duplicate[run_starts]], length=length),
            build_match_table(unresolved, fragment=windows),
        ]
        return pa.concat_tables(tables, promote_options="default")


def _window_minimizers(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's minimizer: the minimum hash over its substrings of about half its length."""
    if len(data) < min_bytes:
        return np.empty(0, np.uint64)
    anchor_bytes = 8 * max(1, min_bytes // 16)
    words = sliding_uint64(data).copy()
    hashes = np.full(len(data) - anchor_bytes + 1, 0x2545F4914F6CDD1D, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + len(hashes)]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    covered = 1
    while step := min(covered, min_bytes - anchor_bytes + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    max_length = lengths.max(initial=1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    return binary_array(
        windows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _find_chain_roots(matched: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Find each position's root by pointer jumping, where each ``matched`` position points to its source."""
    parent = np.arange(len(sources))
    parent[matched] = sources[matched]
    while len(matched := matched[parent[parent[matched]] != parent[matched]]):
        parent[matched] = parent[parent[matched]]
    return parent


def _remove_marked_ranges(
    texts: pa.Array, marks: pa.Array, whole_characters: bool
) -> pa.Array:
    """Merge each text's marks into maximal ranges and concatenate the bytes outside them."""
    data, offsets = flatten_strings(texts)
    row = lengths_to_segment_ids(marks.value_lengths().fill_null(0).to_numpy())
    packed = marks.flatten().to_numpy()
    start = offsets[row] + (packed >> 32)
    end = offsets[row] + (packed & 0xFFFFFFFF)
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]
    order = np.argsort(start)
    start = start[order]
    end = np.maximum.accumulate(end[order])
    run_starts, sizes = find_runs(run_start_mask(row) | (start > np.roll(end, 1)))
    row = row[run_starts]
    start = start[run_starts]
    end = end[run_starts + sizes - 1]

    boundaries = np.column_stack([start, end]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    n_removed = np.bincount(row, end - start, len(texts)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    kept_bytes = binary_array(data[keep_mask], offsets - lengths_to_offsets(n_removed))
    return pa.StructArray.from_arrays(
        [list_array(spans, np.bincount(row, minlength=len(texts))), kept_bytes],
        type=_REMOVAL_RESULT_TYPE,
    )
