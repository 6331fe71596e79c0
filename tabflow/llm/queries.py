"""Queries that run each corpus operator on its full input table. Every query takes ``(spark, folder)``."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    crc32,
    length,
    lit,
    min_by,
    sha2,
    size,
    struct,
)

from tabflow.llm.decontamination import Decontamination
from tabflow.llm.frames import sanitize_text
from tabflow.llm.jaccard import JaccardJoin
from tabflow.llm.language import fit_profiles, identify_language
from tabflow.llm.neighbours import VectorIndex
from tabflow.llm.packing import pack_documents
from tabflow.llm.repeats import RepeatRemoval
from tabflow.llm.sharding import shard_records
from tabflow.llm.token_files import read_token_files, write_token_files
from tabflow.llm.tokens import Encoding
from tabflow.llm.url_filter import apply_url_rules, create_rule_table
from tabflow.llm.warc import read_warc, write_warc
from tabflow.runtime.session import repartition_if_needed
from tabflow.runtime.storage import scratch_folder
from tabflow.sources.tables import table_path

N_SHARDS = 16
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def expected_sql(query: str) -> str:
    """Load the DuckDB SQL for a query's expected result. It reads views named after the input tables."""
    return (files(__package__) / "sql" / f"{query}.sql").read_text(encoding="utf-8")


def packing_encoding(spark: SparkSession) -> Encoding:
    """Load the tokenizer and end token id used for training sequences."""
    return Encoding.from_file(spark, "word_bpe_49k.json", end_id=1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards of similar byte size; ``slot`` is its position in the shard."""
    text = sanitize_text("text").cast("binary")
    doc_sizes = read(spark, folder, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return shard_records(
        doc_sizes, "doc_id", col("size"), scratch_folder(spark, "slot-map"), N_SHARDS
    ).select(
        *doc_sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(
        read(spark, folder, "documents"), packing_encoding(spark), content=checksum
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles fitted without the ``held_out`` third of the data."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    profiles = fit_profiles(docs.filter(~col("held_out")))
    return identify_language(repartition_if_needed(docs.drop("lang")), profiles).drop(
        "text"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked benchmark item count, and highest-coverage item."""
    docs = read(spark, folder, "documents")
    leaks = Decontamination().find_leaks(docs, read(spark, folder, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_stats = (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return doc_stats.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding self-matches, for each id divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at word 5-gram Jaccard similarity >= 0.8."""
    return JaccardJoin().classes(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the URL rule applied to it, and whether it is allowed."""
    urls = read(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(urls, create_rule_table(spark, URL_RULES)).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    archive_path = scratch_folder(spark, "warc")
    write_warc(read(spark, folder, "pages"), archive_path)
    records = read_warc(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte repeats of earlier documents, and return per-document stats and a digest of the remaining text."""
    marked = RepeatRemoval().mark(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "repeats",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return marked.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, token count and checksum."""
    dataset_path = scratch_folder(spark, "tokens")
    encoding = Encoding.from_file(spark, "byte_bpe_50k.json", end_id=2)
    write_token_files(read(spark, folder, "documents"), dataset_path, encoding)
    documents = read_token_files(spark, dataset_path)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
