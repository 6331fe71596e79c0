"""Ingest CSV deliveries: many small files, each with its own header, encoding and data quality issues.

A deliveries table has ``file_id``, ``feed``, ``file_name``, ``encoding`` and the raw bytes in
``content``. Each file is decoded and split into records by the task that reads it, which avoids a shuffle.
"""

import codecs
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    posexplode_outer,
    replace,
    size,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tabflow.functions.csv_text import (
    BYTE_ORDER_MARK,
    infer_field_type,
    parse_field,
    split_fields,
    split_records,
    null_if_missing,
)
from tabflow.functions.evaluation import with_optimizer_barrier
from tabflow.functions.names import quote_identifier, quote_literal
from tabflow.functions.text import lookup_value, romanize
from tabflow.runtime.session import literal_table
from tabflow.runtime.storage import materialize, ship_package

_FILE = ("file_id", "feed", "file_name")


class Ingested(NamedTuple):
    """Ingestion result with one row per record or rejected file; ``reason`` is null for accepted records."""

    outcomes: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.outcomes.filter("reason IS NULL").drop("record", "reason")

    @property
    def rejected(self) -> DataFrame:
        """Rejected records with their raw text, and rejected files, whose ``record_no`` is null."""
        return self.outcomes.filter("reason IS NOT NULL").select(
            *_FILE, "record_no", "reason", "record"
        )

    def stored(self) -> "Ingested":
        """Materialize the outcomes so that multiple consumers do not parse the files again."""
        return Ingested(materialize(self.outcomes))


def read_delivery_folder(
    spark: SparkSession, folder: str, encodings: Mapping[str, str]
) -> DataFrame:
    """Read a directory's ``<feed>*.csv`` files into a deliveries table, given each feed's encoding."""
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    nonempty_df = _with_file_name(
        binary_files.select(col("_metadata.file_path").alias("path"), "content")
    )
    # Spark lists zero-byte files but returns no rows for them.
    paths = literal_table(
        spark, [(path,) for path in binary_files.inputFiles()], "path string"
    )
    empty_df = (
        _with_file_name(paths)
        .join(nonempty_df, "file_name", "left_anti")
        .withColumn("content", lit(b""))
    )

    file_name = col("file_name")
    feeds_longest_first = sorted(encodings, key=len, reverse=True)
    feed = coalesce(
        *[when(file_name.startswith(feed), feed) for feed in feeds_longest_first]
    )
    files = nonempty_df.unionByName(empty_df).filter(feed.isNotNull())
    encoding = lookup_value(feed, encodings).alias("encoding")
    return files.select(
        xxhash64(file_name).alias("file_id"),
        feed.alias("feed"),
        file_name,
        encoding,
        "content",
    )


def audit(files: DataFrame) -> DataFrame:
    """Return each file's status and, if readable, its counts of columns, records, and short and long records."""
    field_counts = transform("records", lambda record: size(split_fields(record)))
    parsed_df = _parse_files(files).withColumns(
        {"n_columns": array_size("header"), "widths": field_counts}
    )

    def count_records(field_counts: Column) -> Column:
        return array_size(field_counts).cast("bigint")

    return parsed_df.select(
        "file_id",
        "feed",
        "status",
        "n_columns",
        count_records(col("widths")).alias("n_records"),
        count_records(
            F.filter("widths", lambda n_fields: n_fields < col("n_columns"))
        ).alias("n_short"),
        count_records(
            F.filter("widths", lambda n_fields: n_fields > col("n_columns"))
        ).alias("n_long"),
    )


def infer_schemas(files: DataFrame, readings: Mapping[str, str]) -> DataFrame:
    """Return the name, inferred type and null count per file and column. Records with extra fields are ignored."""
    records = _parse_files(files).select(
        "file_id", "header", explode_outer("records").alias("record")
    )
    fields = records.select(
        "file_id", "header", split_fields(col("record")).alias("fields")
    )
    cells = fields.select(
        "file_id",
        "fields",
        (array_size("fields") <= size("header")).alias("counts"),
        posexplode_outer("header").alias("position", "name"),
    ).filter("position IS NOT NULL")
    value = when(col("counts"), null_if_missing(get("fields", "position")))
    column_stats = cells.groupBy("file_id", "position", "name").agg(
        infer_field_type(value).alias("inferred_type"),
        count_if(col("counts") & value.isNull()).alias("n_missing"),
    )
    return column_stats.select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        col("name").alias("header"),
        romanize(col("name"), readings).alias("column_name"),
        "inferred_type",
        "n_missing",
    )


def ingest(
    files: DataFrame,
    schema: str,
    id_column: str,
    readings: Mapping[str, str] | None = None,
) -> Ingested:
    """Match each file's headers to ``schema`` case-insensitively, then parse and validate its records.

    ``record_no`` is 1-based within each file. A file is rejected if it cannot be decoded, has no
    header, or has two headers that map to the same name. A record is rejected if it has more fields than
    the header, a value that is invalid for its column type, or a null id.
    """
    target_schema = StructType.fromDDL(schema)
    records = _bind_records_to_columns(files, target_schema.names, readings or {})
    raw_values = transform(
        "places", lambda position: null_if_missing(get("fields", position))
    )

    # Parse columns of the same type in a loop, so the generated code does not grow with the column count.
    indices_by_type = defaultdict(list)
    for index, field in enumerate(target_schema):
        indices_by_type[field.dataType].append(index)
    parsed_arrays, value_exprs = {}, {}
    for data_type, indices in indices_by_type.items():
        array_name = f"_values{len(parsed_arrays)}"
        parsed_arrays[array_name] = _parse_fields(col("texts"), indices, data_type)
        value_exprs |= {index: f"{array_name}[{i}]" for i, index in enumerate(indices)}

    rejection_rules = {"size(fields) > width": "too many fields"}
    for i, name in enumerate(target_schema.names):
        rejection_rules[f"texts[{i}] IS NOT NULL AND {value_exprs[i]} IS NULL"] = (
            f"bad value in {name}"
        )
    rejection_rules[f"{value_exprs[target_schema.names.index(id_column)]} IS NULL"] = (
        f"no {id_column}"
    )
    cases = " ".join(
        f"WHEN {condition} THEN {quote_literal(reason)}"
        for condition, reason in rejection_rules.items()
    )
    outcomes = (
        records.withColumn("texts", raw_values)
        .withColumns(parsed_arrays)
        .withColumn(
            "reason",
            with_optimizer_barrier(expr(f"coalesce(refusal, CASE {cases} END)")),
        )
    )
    typed_exprs = [
        f"{value_exprs[i]} AS {quote_identifier(name)}"
        for i, name in enumerate(target_schema.names)
    ]
    rejected_record_expr = "if(reason IS NULL, NULL, record) AS record"
    return Ingested(
        outcomes.selectExpr(
            *_FILE, "record_no", *typed_exprs, rejected_record_expr, "reason"
        )
    )


def _parse_fields(
    raw_values: Column, indices: list[int], data_type: DataType
) -> Column:
    return transform(
        lit(indices), lambda index: parse_field(raw_values[index], data_type)
    )


def _bind_records_to_columns(
    files: DataFrame, target_cols: list[str], readings: Mapping[str, str]
) -> DataFrame:
    """Return one row per record, with its ``fields`` and the target columns' field indices in ``places``.

    A rejected file yields a single row with the rejection reason in ``refusal``.
    """
    rejection_reason = when(col("status") != "ok", concat("status", lit(" file"))).when(
        size(array_distinct("names")) < size("names"), "two headers with one name"
    )
    positions = [
        array_position("names", name.lower()).cast("int") - 1 for name in target_cols
    ]
    usable_records = when(col("refusal").isNull(), col("records"))
    return (
        _parse_files(files)
        .withColumn(
            "names", transform("header", lambda header: romanize(header, readings))
        )
        .withColumns(
            {
                "refusal": rejection_reason,
                "width": size("header"),
                "places": array(*positions),
            }
        )
        .select(
            *_FILE,
            "refusal",
            "width",
            "places",
            posexplode_outer(usable_records).alias("i", "record"),
        )
        .filter("record IS NOT NULL OR refusal IS NOT NULL")
        .withColumns(
            {
                "record_no": col("i").cast("bigint") + 1,
                "fields": split_fields(col("record")),
            }
        )
    )


def _parse_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if that is ``ok``, its ``header`` fields and ``records``."""
    ship_package(files.sparkSession)
    text = arrow_udf(_decode_all, "string")("content", "encoding")
    lines = col("lines")
    status = (
        when(lines.isNull(), "undecodable")
        .when(size(lines) == 0, "empty")
        .otherwise("ok")
    )
    return files.select(
        *_FILE, with_optimizer_barrier(split_records(text)).alias("lines")
    ).select(
        *_FILE,
        status.alias("status"),
        split_fields(get(lines, 0)).alias("header"),
        when(size(lines) > 0, F.slice(lines, 2, size(lines))).alias("records"),
    )


def _with_file_name(files: DataFrame) -> DataFrame:
    encoded_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    return files.withColumn("file_name", url_decode(encoded_name)).drop("path")


def _decode_all(contents: pa.Array, encodings: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_decode, contents.to_pylist(), encodings.to_pylist())), pa.string()
    )


def _decode(content: bytes, encoding: str) -> str | None:
    """Decode bytes, or return None on failure. Spark's ``decode`` can only fail the job or mask invalid bytes."""
    try:
        return (
            content.removeprefix(codecs.BOM_UTF8)
            .decode(encoding)
            .removeprefix(BYTE_ORDER_MARK)
        )
    except (UnicodeDecodeError, LookupError):
        return None
