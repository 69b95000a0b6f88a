"""Strict JSON payload parsing using Spark's variant type.

Typed `from_json` returns partial results for truncated input and coerces numbers to strings. That is
unsafe for a document that overwrites a stored one, so here a malformed payload is rejected entirely,
and a field of the wrong type is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

FETCHED_AT = "_fetched_at"

_ROOT_PATH = "$"
_ESCAPED_LETTER = r"\\u00[5-7]"
# Accept only standard JSON, of any size that fits in a row.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Spark variant type names mapped to JSON types. Any other type is a number.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

# SQL predicates for the variant types that each family of column types accepts.
_TYPE_PREDICATES = {
    IntegralType: "= 'BIGINT'",
    FractionalType: "NOT IN ('STRING', 'BOOLEAN')",
    StringType: "= 'STRING'",
    BooleanType: "= 'BOOLEAN'",
}

# Single-line encoding of tab, line feed and carriage return. The replacements are valid JSON
# whitespace and preserve sort order, so encoded lines compare exactly like the original payloads.
_WHITESPACE_ENCODING = {"\t": "\t\t\t", "\n": "\t\t ", "\r": "\t "}


def with_payload(df: DataFrame, column: str) -> DataFrame:
    """Parse `column` into the `payload` column read by `member`; null unless it is exactly one JSON object.

    For duplicate keys, the last value is used. Spark only supports this through a session config, which
    is enabled here; its only effect is that objects with duplicate keys are no longer rejected.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(column)
    # The parser stops after the first value, so wrap the text in an array with a sentinel that is only
    # reached if there is no trailing content. The explode prevents downstream filters from re-parsing.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    values = F.explode(F.array(F.from_json(wrapped, "array<variant>", _PARSER_OPTIONS)))
    has_sentinel = F.try_variant_get(F.get("payload", 1), "$", "long") == sentinel
    is_single_object = (
        F.expr(_is_object_sql("get(payload, 0)", _ROOT_PATH)) & has_sentinel
    )
    return df.withColumn("payload", values).withColumn(
        "payload", F.when(is_single_object, F.get("payload", 0))
    )


def payload_fields() -> Column:
    """Return all top-level fields of `payload` as a map from name to variant value."""
    return F.try_variant_get("payload", _ROOT_PATH, "map<string, variant>")


def unknown_fields_json(known_fields: Column) -> Column:
    """Return the non-null `payload` fields not in the `known_fields` array as a JSON object, or null if none."""
    unknown_fields = F.map_filter(
        payload_fields(),
        lambda name, value: ~F.array_contains(known_fields, name)
        & ~F.is_variant_null(value),
    )
    return F.get(F.array_remove(F.array(F.to_json(unknown_fields)), "{}"), 0)


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or SQL null for a missing value."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_expr = F.when(value.isNull(), None)
    for spark_name, json_name in _JSON_TYPES.items():
        type_expr = type_expr.when(spark_type == spark_name, json_name)
    return type_expr.otherwise("number")


def member(name: str, data_type: DataType) -> Column:
    """Extract a `payload` field by exact name. Values of the wrong type become null, at any nesting depth."""
    return F.expr(
        _typed_field_sql("payload", _inside(_ROOT_PATH, name), data_type)
    ).alias(name)


def members(schema: StructType) -> list[Column]:
    """Extract one column from `payload` for each field in `schema`."""
    return [member(field.name, field.dataType) for field in schema]


def _typed_field_sql(root: str, path: str, data_type: DataType) -> str:
    """Build the SQL that extracts the value at `path`, so an entire nested schema is sent to Spark in one call."""
    if isinstance(data_type, StructType):
        fields = (
            f"{_sql_literal(f.name)}, {_typed_field_sql(root, _inside(path, f.name), f.dataType)}"
            for f in data_type
        )
        return (
            f"IF({_is_object_sql(root, path)}, named_struct({', '.join(fields)}), NULL)"
        )
    if isinstance(data_type, ArrayType):
        return f"transform({_variant_get_sql(root, path, 'array<variant>')}, item -> {_typed_field_sql('item', '$', data_type.elementType)})"
    value = _variant_get_sql(root, path, data_type.simpleString())
    for base_type, predicate in _TYPE_PREDICATES.items():
        if isinstance(data_type, base_type):
            return f"IF(schema_of_variant({_variant_get_sql(root, path, 'variant')}) {predicate}, {value}, NULL)"
    return value


def _is_object_sql(root: str, path: str) -> str:
    return f"{_variant_get_sql(root, path, 'struct<_: variant>')} IS NOT NULL"


def _variant_get_sql(root: str, path: str, type_name: str) -> str:
    return f"try_variant_get({root}, {_sql_literal(path)}, {_sql_literal(type_name)})"


def _inside(path: str, name: str) -> str:
    return f'{path}["{name}"]'


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_timestamped_json_line(content: Column, fetched_at: Column) -> Column:
    """Convert a well-formed JSON object to a single line, with the fetch timestamp prepended as a field.

    The text is edited rather than re-serialised, to preserve unknown fields and number formats. If it
    may already contain a fetch timestamp, the new one is also appended so that it takes precedence.
    """
    line = content
    for original, replacement in _WHITESPACE_ENCODING.items():
        line = F.replace(line, F.lit(original), F.lit(replacement))
    timestamp_json = F.to_json(
        F.struct(fetched_at.alias(FETCHED_AT)),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    timestamp_json = F.btrim(timestamp_json, F.lit("{}"))
    with_trailing_timestamp = F.regexp_replace(
        line, F.lit(r"(?=\}\s*+\z)"), F.concat(F.lit(","), timestamp_json)
    )
    may_have_timestamp = content.contains(FETCHED_AT) | content.rlike(_ESCAPED_LETTER)
    brace_pos = F.instr(line, "{")
    comma = F.when(content.rlike(r"\A\s*+\{\s*+\}"), "").otherwise(",")
    rest = F.substr(
        F.when(may_have_timestamp, with_trailing_timestamp).otherwise(line),
        brace_pos + 1,
    )
    return F.concat(F.left(line, brace_pos), timestamp_json, comma, rest)
