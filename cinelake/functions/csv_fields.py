"""Strict CSV line parsing.

Spark's CSV source repairs malformed quoting and accepts numbers such as ' 7' or 'NaN'. Ingestion must
reject those lines instead, so lines are split and cast with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

# One RFC 4180 field: quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_NUMBER_PATTERNS = {
    LongType(): r"\A[+-]?\d++\z",
    DoubleType(): r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z",
}


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"),
        F.transform(fields, _unquote),
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as a long, double or string, returning null if it is empty or invalid for that type."""
    if data_type in _NUMBER_PATTERNS:
        return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    return F.when(text != "", text)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
