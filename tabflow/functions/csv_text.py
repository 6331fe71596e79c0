"""Split a column of CSV text into records and fields, and parse numeric fields.

Deliveries need per-file headers and record numbers. Spark's CSV reader supports neither, so they
are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Field values treated as missing, whether or not they are quoted.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")
BYTE_ORDER_MARK = chr(0xFEFF)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?+(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?+[0-9]++))?+ *+\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping blank lines and preserving quoted line breaks."""
    lines = array_remove(split(text, r"\r?\n"), "")
    return when(
        text.contains('"'), regexp_extract_all(text, lit(_RECORD), 0)
    ).otherwise(lines)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, preserving a trailing empty field."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def is_number(field: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return field.rlike(_NUMBER)


def infer_field_type(field: Column) -> Column:
    """Aggregate to the narrowest type (bigint, double or string) that fits all non-null fields.

    ``3.0`` is inferred as double, and an all-null column as string.
    """
    is_bigint = field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull()
    max_type_rank = F.max(
        when(is_bigint, 0).when(is_number(field), 1).when(field.isNotNull(), 2)
    )
    return (
        when(max_type_rank == 0, "bigint")
        .when(max_type_rank == 1, "double")
        .otherwise("string")
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``, returning null if it is invalid or out of range.

    Integral types accept any whole number, such as ``3.0`` or ``1e3``. There is no intermediate
    cast to double, so long ids do not lose precision.
    """
    type_name = data_type.simpleString()
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, IntegralType):
        return when(field.rlike(_INTEGER), field.try_cast(type_name)).when(
            is_number(field), _parse_whole_number(field).try_cast(type_name)
        )
    if isinstance(data_type, FractionalType):
        value = field.try_cast(type_name)
        return when(is_number(field) & (F.abs(value) < float("inf")), value)
    return field.try_cast(type_name)


def _parse_whole_number(number: Column) -> Column:
    integer_part, fractional_part, exponent = (
        regexp_extract(number, _NUMBER, group) for group in (1, 2, 3)
    )
    n_significant = length(rtrim(concat(integer_part, fractional_part), lit("0")))
    shift = when(exponent == "", 0.0).otherwise(exponent.cast("double"))
    return when(n_significant == 0, lit(0)).when(
        n_significant <= length(integer_part) + shift, number.try_cast("decimal(20,0)")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
