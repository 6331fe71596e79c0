"""Read and write CSV files with headers using Spark's built-in CSV data source.

Use this module for inputs of any size where malformed data should fail the job.
For many small files of varying quality, see :mod:`tabflow.sources.deliveries`.
"""

import codecs
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tabflow.functions.csv_text import (
    BYTE_ORDER_MARK,
    infer_field_type,
    parse_field,
    split_fields,
    null_if_missing,
)
from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.operators.columns import nan_to_null, select_columns
from tabflow.operators.ordering import with_row_index
from tabflow.operators.unions import union_all
from tabflow.runtime.storage import publish

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MALFORMED_RECORD_COLUMN = "_uneven_record"
_POSITION_COLUMN = "_place"
_REPLACEMENT_CHAR = "\ufffd"


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str | None = None,
    encoding: str = "utf-8",
    readings: Mapping[str, str] | None = None,
    overrides: Mapping[str, str] | None = None,
    multiline: bool = True,
    row_number: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Read CSV files or directories, matching columns by name. Missing-value tokens become null.

    With ``schema``, headers match its columns case-insensitively; missing columns are null, and extra columns
    are read only with ``all_columns``. One extra scan infers undeclared columns as bigint, double or string.
    The job fails on a record with too many fields, a value that is invalid for its type, or undecodable bytes.
    It also fails on the replacement character U+FFFD, which is indistinguishable from a decoding error.

    ``overrides`` renames whole headers; ``readings`` romanizes and lowercases the others.
    ``row_number`` names a column of 1-based record numbers in file order. Disable ``multiline``
    if no field contains a line break, so that Spark can split a single large file across tasks.
    """
    dfs = []
    for files in (
        group
        for input_path in as_list(path)
        for group in _group_files_by_header(spark, input_path)
    ):
        records = _read_fields(spark, files, encoding, multiline)
        dfs.append(
            records.toDF(
                _POSITION_COLUMN,
                *_column_names(records.columns[1:], readings, overrides or {}),
            )
        )
    raw_df = union_all(dfs)
    if row_number:
        raw_df = with_row_index(raw_df, _POSITION_COLUMN, row_number).withColumn(
            row_number, column(row_number) + 1
        )
    return _apply_schema(
        raw_df.drop(_POSITION_COLUMN),
        schema,
        all_columns or not schema,
        keep=[row_number] if row_number else [],
    )


def csv_scan_encoded(
    spark: SparkSession, path: str, encoding: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files in a legacy encoding such as GBK, with inferred types. Large files are split."""
    return csv_scan(spark, path, encoding=encoding, multiline=multiline)


def ingest_romanized(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str,
    readings: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Union CSV files, romanizing their Chinese headers to ASCII column names. Large files are split."""
    return csv_scan(spark, paths, None, encoding, readings, overrides, multiline)


def csv_sink(
    df: DataFrame, path: str, cols: ColumnNames | None = None, single_file: bool = False
) -> None:
    """Write columns to a directory of UTF-8 CSV files with headers, replacing any previous output.

    Null, NaN and empty strings are written as empty fields. ``single_file`` runs only the final write
    in a single task, for consumers that cannot read a directory.
    """
    output_df = nan_to_null(df if cols is None else select_columns(df, cols))
    writer = (output_df.repartition(1) if single_file else output_df).write
    # In a single-column file, an unquoted empty field would be a blank line, which readers skip.
    empty_value = '""' if len(output_df.columns) == 1 else ""
    publish(
        df.sparkSession,
        path,
        writer.options(**_DIALECT, emptyValue=empty_value, nullValue=empty_value).csv,
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`csv_sink`. Only empty fields become null, so strings like ``NA`` are preserved."""
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**_DIALECT, **options).csv(path, schema)


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files under a path by header line. Collects only the listed paths and their header hashes."""
    lines = spark.read.text(path)
    if len(lines.inputFiles()) <= 1:
        return [[path]]
    header_hashes = (
        lines.filter("_metadata.file_block_start = 0 AND value != ''")
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
        )
        .groupBy("file_path")
        .agg(min_by(xxhash64("value"), "line").alias("header"))
    )
    groups = defaultdict(list)
    for file_path, header_hash in sorted(header_hashes.collect()):
        groups[header_hash].append(re.sub(r"([][{}*?\\])", r"\\\1", unquote(file_path)))
    return list(groups.values()) if len(groups) > 1 else [[path]]


def _read_fields(
    spark: SparkSession, files: list[str], encoding: str, multiline: bool
) -> DataFrame:
    """Read files that share a header, returning each record's position in file order and its fields as strings."""
    if codecs.lookup(encoding).name not in ("utf-8", "ascii", "iso8859-1"):
        # Spark checks this again whenever the scan runs, so it has to stay set.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.options(
        **_DIALECT, encoding=encoding, multiLine=multiline, enforceSchema=False
    )
    headers = reader.csv(files).columns
    decode_error_prefix = f"bytes that are not {encoding} in "
    if any(_REPLACEMENT_CHAR in header for header in headers):
        raise ValueError(decode_error_prefix + files[0])
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*headers, _MALFORMED_RECORD_COLUMN]
        ]
    )
    records = reader.csv(
        files, string_schema, columnNameOfCorruptRecord=_MALFORMED_RECORD_COLUMN
    )

    record_text = concat_ws(",", *map(column, headers))
    file_path = col("_metadata.file_path")
    has_extra_fields = size(split_fields(col(_MALFORMED_RECORD_COLUMN))) > len(headers)
    records = records.filter(
        when(
            record_text.contains(_REPLACEMENT_CHAR),
            raise_error(concat(lit(decode_error_prefix), file_path)),
        )
        .when(
            has_extra_fields,
            raise_error(
                format_string("too many fields in %s after: %s", file_path, record_text)
            ),
        )
        .otherwise(True)
    )
    position = struct(
        file_path, "_metadata.file_block_start", monotonically_increasing_id()
    )
    return records.select(
        position, *[null_if_missing(column(name)).alias(name) for name in headers]
    )


def _column_names(
    headers: Sequence[str],
    readings: Mapping[str, str] | None,
    overrides: Mapping[str, str],
) -> list[str]:
    def normalize_header(header: str) -> str:
        if header.startswith(BYTE_ORDER_MARK):
            header = header[1:].strip('"')
        if header in overrides or readings is None:
            return overrides.get(header, header)
        return "".join(
            readings.get(character, character) for character in header
        ).lower()

    names = [normalize_header(header) for header in headers]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"several headers give the column name {duplicates[0]}")
    return names


def _apply_schema(
    raw_df: DataFrame, schema: str | None, all_columns: bool, keep: list[str]
) -> DataFrame:
    headers = [name for name in raw_df.columns if name not in keep]
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    undeclared_cols = [
        name for name in headers if name.lower() not in map(str.lower, types)
    ]
    if all_columns and undeclared_cols:
        inferred_types = raw_df.agg(
            *[infer_field_type(column(name)) for name in undeclared_cols]
        ).first()
        types |= dict(zip(undeclared_cols, map(DataType.fromDDL, inferred_types)))
    cols_by_name = {name.lower(): column(name) for name in headers}
    null_col = lit(None).cast("string")
    typed_cols = [
        _cast_strict(cols_by_name.get(name.lower(), null_col), name, dtype)
        for name, dtype in types.items()
    ]
    return raw_df.select(*keep, *typed_cols)


def _cast_strict(field: Column, name: str, data_type: DataType) -> Column:
    error_message = format_string(
        f"'%s' is no {data_type.simpleString()} in column %s", field, lit(name)
    )
    value = coalesce(parse_field(field, data_type), raise_error(error_message))
    return when(field.isNotNull(), value).alias(name)
