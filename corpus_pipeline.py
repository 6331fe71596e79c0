"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the ``documents`` schema. ``sf_dir`` is the directory containing the input tables.

Usage: ``corpus_pipeline.py INPUT OUTPUT`` writes ``OUTPUT/sequences.parquet``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabflow.llm.decontamination import Decontamination
from tabflow.llm.frames import materialize_with_cleanup
from tabflow.llm.jaccard import JaccardJoin
from tabflow.llm.language import calibrate, fit_profiles, keep_known_languages
from tabflow.llm.packing import build_sequences, pack_documents
from tabflow.llm.queries import packing_encoding, read
from tabflow.llm.repeats import RepeatRemoval
from tabflow.runtime.session import build_session, repartition_if_needed
from tabflow.runtime.storage import scratch_scope
from tabflow.sources.tables import write_table


def reject_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus."""
    return keep_known_languages(
        repartition_if_needed(docs), calibrate(fit_profiles(docs), docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return JaccardJoin().keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and update ``n_chars``."""
    return (
        RepeatRemoval()
        .remove(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the ``benchmark`` table."""
    return Decontamination().drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    return pack_documents(docs, packing_encoding(spark))


STAGES = [
    ("language_id", reject_unknown_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder to write to")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    parser.add_argument(
        "--master", help="a Spark master URL; not needed under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        write_table(
            build_sequences(run(spark, args.input), args.pad_id),
            args.output,
            "sequences",
        )


if __name__ == "__main__":
    main()
