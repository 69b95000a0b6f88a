"""Read and write rating site deliveries: CSV files with headers for ratings, tags, movies and links.

Each table is delivered as a single `<name>.csv` file or as any number of files in a `<name>` folder.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake import storage
from cinelake.functions.csv_fields import (
    split_fields,
    cast_field,
    strip_carriage_return,
)
from cinelake.operators.joins import skew_safe_join
from cinelake.schemas import BOOLEAN, TABLE_SCHEMAS, TEXT, make_struct
from cinelake.sources.tables import literal_table

# Maps each source table name to its name in the raw zone.
RAW_TABLES = {
    "ratings": "ratings",
    "tags": "user_tags",
    "movies": "movie_catalog",
    "links": "movie_links",
}
ACCEPTED = "accepted"
SKIPPED = "skipped"
LINES_PER_FILE = 2_000_000


def table_name_from_path() -> Column:
    """Extract the table name from the first path segment of `file_name`."""
    return F.substring_index("file_name", "/", 1)


def write_delivery(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write (file_name, line_no, line) rows as the CSV files of a new delivery.

    Large files are split into chunks, each with the header, so no single task has to write the whole file.
    """
    spark = lines.sparkSession
    lines = lines.filter(table_name_from_path().isin(*RAW_TABLES))
    chunks = lines.withColumn(
        "piece", F.floor(F.greatest("line_no", F.lit(2)) / lines_per_file)
    )
    data_lines = chunks.filter(F.col("line_no") != 1)
    headers = (
        chunks.select("file_name", "piece")
        .distinct()
        .join(lines.filter(F.col("line_no") == 1), "file_name")
    )
    partition_columns = ["table", "file", "piece"]
    staging_dir = f"{storage.temporary_folder(spark, folder, '_incoming')}/tables"
    (
        data_lines.unionByName(headers)
        .withColumns(
            {
                "table": table_name_from_path(),
                "file": F.regexp_replace("file_name", r"\A[^/]*/", ""),
            }
        )
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line")
        .write.partitionBy(*partition_columns)
        .text(staging_dir)
    )
    for name in storage.list_names(spark, staging_dir):
        storage.rename(
            spark, f"{staging_dir}/{name}", f"{folder}/{name.removeprefix('table=')}"
        )


def list_delivery_paths(spark: SparkSession, folder: str, table: str) -> list[str]:
    """List the existing file and folder paths for `table` in a delivery."""
    return [
        path
        for path in (f"{folder}/{table}.csv", f"{folder}/{table}")
        if storage.exists(spark, path)
    ]


def read_delivered_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all of a table's files in parallel splits as (file_name, line, in_first_split) rows."""
    paths = list_delivery_paths(spark, folder, table)
    if not paths:
        return literal_table(
            spark, [], make_struct(file_name=TEXT, line=TEXT, in_first_split=BOOLEAN)
        )
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )


def read_delivered_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Parse and validate every line of a table, returning its typed columns, file_name, line and `outcome`.

    The first line of each file is the header and determines column positions. If it is missing a
    column, the whole file is rejected. The outcome is 'accepted', 'skipped' for headers and empty
    lines, or the rejection reason.
    """
    schema = TABLE_SCHEMAS[RAW_TABLES[table]]
    lines = read_delivered_lines(spark, folder, table).withColumn(
        "line", strip_carriage_return(F.col("line"))
    )
    headers = storage.materialize(_parse_headers(lines, schema), "headers")
    raw_values = {
        field.name: F.get("fields", F.col(f"{field.name}_index")) for field in schema
    }
    typed_values = F.struct(
        *(
            cast_field(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
    has_cast_error = reduce(
        or_, ((text != "") & F.col(name).isNull() for name, text in raw_values.items())
    )
    outcome = (
        F.when(F.col("line") == "", SKIPPED)
        .when(F.col("header").isNull(), "no_header")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.array_size("fields") != F.col("n_fields"), "wrong_field_count")
        .when(has_cast_error, "not_a_number")
        .otherwise(ACCEPTED)
    )
    # The single-row generators block predicate pushdown, so filtering on outcome does not re-parse the line.
    records = (
        skew_safe_join(lines, headers, "file_name", "left")
        .filter(~F.col("line").eqNullSafe(F.col("header")))
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
        .select("*", F.inline(F.array(typed_values)))
        .select(*schema.names, "file_name", "line", outcome.alias("outcome"))
    )
    return records.unionByName(
        _classify_header_lines(lines, headers), allowMissingColumns=True
    )


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Return the typed columns of the lines accepted by `read_delivered_table`."""
    return lines.filter(F.col("outcome") == ACCEPTED).drop(
        "file_name", "line", "outcome"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return (file_name, line, reason) for each line rejected by `read_delivered_table`."""
    outcome = F.col("outcome")
    return lines.filter(~outcome.isin(ACCEPTED, SKIPPED)).select(
        "file_name", "line", outcome.alias("reason")
    )


def _parse_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the header, field count and column indices of each file whose first line has all schema columns."""
    indices = {
        f"{name}_index": (F.array_position("names", name) - 1).cast("int")
        for name in schema.names
    }
    return (
        lines.filter("in_first_split")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.min_by("line", "position").alias("header"))
        .withColumn("names", split_fields(F.lower("header")))
        .withColumns({"n_fields": F.array_size("names"), **indices})
        .filter(F.least(*indices) >= 0)
        .drop("names")
    )


def _classify_header_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Mark one header line per file as skipped and reject its duplicates."""
    matches = skew_safe_join(
        lines, headers, "file_name", "semi", F.col("line") == F.col("header")
    )
    outcomes = F.array_prepend(
        F.array_repeat(F.lit("repeated_header"), F.col("count").cast("int") - 1),
        SKIPPED,
    )
    return (
        matches.groupBy("file_name", "line")
        .count()
        .select("file_name", "line", F.explode(outcomes).alias("outcome"))
    )
