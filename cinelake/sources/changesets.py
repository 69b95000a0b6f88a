"""Read and write changesets: JSON Lines files of full documents, named by date.

A changeset folder may contain date-prefixed files or folders (`2024-03-01.json`) from external tools,
as well as `day=2024-03-01` partitions from the log export. A record may include its version in
`_fetched_at` or `_line_id`.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cinelake import storage
from cinelake.functions.payloads import (
    FETCHED_AT,
    member,
    unknown_fields_json,
    with_payload,
)
from cinelake.schemas import DOCUMENT_SCHEMA, DOUBLE, LONG, TEXT, make_struct
from cinelake.sources.tables import literal_table

LINE_ID = "_line_id"
# Column that stores any document fields not in the schema as a JSON object.
EXTRAS = "extras"
# Sort columns for document versions, in order of precedence.
VERSION_COLUMNS = ("file_day", "fetched_at", "line_id")

_DAY_NAME_PATTERN = r"(?:day=)?(\d{4}-\d{2}-\d{2})"


def append_changesets(changes: DataFrame, folder: str) -> None:
    """Append the documents in `changes` to `folder` as one new changeset per `file_day`.

    Each changeset is written to a staging folder and then renamed, so readers never see a partial write.
    """
    spark = changes.sparkSession
    columns = changes.drop("file_day", "arrived_at").columns
    line = F.to_json(
        F.struct(
            *(
                F.col(name).alias(LINE_ID if name == "line_id" else name)
                for name in columns
            )
        )
    )
    staging_dir = f"{storage.temporary_folder(spark, folder, '_incoming')}/days"
    changes.select("file_day", line).hint("rebalance", "file_day").write.partitionBy(
        "file_day"
    ).text(staging_dir)
    batch_id = uuid4().hex[:8]
    for name in storage.list_names(spark, staging_dir):
        day = name.removeprefix("file_day=")
        storage.rename(
            spark, f"{staging_dir}/{name}", f"{folder}/{day}.{batch_id}.json"
        )


def list_changesets(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the paths of changesets whose date starts with `prefix`: a day, a month, or '' for all."""
    return [
        f"{folder}/{name}"
        for name in storage.list_names(spark, folder)
        if re.match(_DAY_NAME_PATTERN, name)
        and name.removeprefix("day=").startswith(prefix)
    ]


def read_lines(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read raw (file_day, line) rows, scanning only the changesets that match `prefix`."""
    paths = list_changesets(spark, folder, prefix)
    if not paths:
        return _with_file_day(
            literal_table(
                spark,
                [],
                make_struct(value=TEXT, _metadata=make_struct(file_path=TEXT)),
            )
        )
    return _with_file_day(spark.read.text(paths, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream raw (file_day, line) rows from all changesets as files arrive."""
    lines = _with_file_day(
        spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    )
    return lines.filter(F.col("file_day").isNotNull())


def _with_file_day(raw_lines: DataFrame) -> DataFrame:
    day = F.regexp_extract(
        "_metadata.file_path", f".*/{_DAY_NAME_PATTERN}", 1
    ).try_cast("date")
    return raw_lines.select(day.alias("file_day"), F.col("value").alias("line")).filter(
        F.trim("line") != ""
    )


def parse_lines(lines: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Parse lines into document, extras and version columns, keeping the raw text. Truncated lines parse to nulls."""
    fetched_at = member(FETCHED_AT, TEXT)
    # A line without a fetch timestamp was serialized from a table rather than exported from a payload.
    is_from_table = fetched_at.isNull()
    known_keys = F.array(
        *map(F.lit, [*schema.names, FETCHED_AT]),
        F.when(is_from_table, LINE_ID).otherwise(FETCHED_AT),
    )
    return with_payload(lines, "line").select(
        *(_parse_field(field, is_from_table) for field in schema),
        unknown_fields_json(known_keys).alias(EXTRAS),
        "file_day",
        fetched_at.try_cast("timestamp_ntz").alias("fetched_at"),
        F.when(is_from_table, member(LINE_ID, LONG)).alias("line_id"),
        "line",
    )


def _parse_field(field: StructField, is_from_table: Column) -> Column:
    """Parse a typed field. JSON has no NaN or infinity, so table rows restore those values from strings."""
    value = member(field.name, field.dataType)
    text = member(field.name, TEXT)
    if field.dataType != DOUBLE:
        return value
    non_finite_value = F.when(
        is_from_table & text.isin("NaN", "Infinity", "-Infinity"), text.try_cast(DOUBLE)
    )
    return F.coalesce(value, non_finite_value).alias(field.name)


def read_changesets(
    spark: SparkSession,
    folder: str,
    prefix: str = "",
    schema: StructType | None = DOCUMENT_SCHEMA,
) -> DataFrame:
    """Read the changesets matching `prefix` (empty if none). `schema=None` infers the schema in an extra pass."""
    lines = read_lines(spark, folder, prefix)
    if schema is None:
        paths = list_changesets(spark, folder, prefix)
        inferred = (
            spark.read.json(
                paths, recursiveFileLookup=True, mode="DROPMALFORMED"
            ).schema
            if paths
            else DOCUMENT_SCHEMA
        )
        reserved = {FETCHED_AT, LINE_ID, EXTRAS, *VERSION_COLUMNS, "line"}
        schema = StructType([field for field in inferred if field.name not in reserved])
    return parse_lines(lines, schema)
