"""Read and write Parquet and CSV tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake import storage
from cinelake.schemas import TABLE_SCHEMAS

# RFC 4180 with a header. An explicit line separator preserves CRLF inside fields.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
# Matches the names of data files and partition directories written by Spark.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=")


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order of `names`."""
    return [read_table(spark, folder, name) for name in names]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of parameters or report metrics whose size is known to the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read a Parquet table with its columns in `schema` order.

    If the table is missing, raise FileNotFoundError, or return an empty DataFrame when `missing_ok` is set.
    """
    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    if missing_ok:
        return literal_table(spark, [], schema)
    raise FileNotFoundError(f"there is no table at {path}")


def write_and_swap_table(
    spark: SparkSession, path: str, write_fn: Callable[[str], int]
) -> int:
    """Call `write_fn` on a staging directory, rename it to `path`, and return the result of `write_fn`.

    A failed write leaves the existing table unchanged. The previous table is moved to a sibling
    `_replaced` directory, where it remains until the storage retention policy expires it.
    """
    _validate_overwrite_target(spark, path)
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    staging_path = f"{storage.temporary_folder(spark, parent, '_incoming')}/{name}"
    n_rows = write_fn(staging_path)
    if storage.exists(spark, path):
        storage.make_folder(spark, f"{parent}/_replaced")
        storage.rename(spark, path, f"{parent}/_replaced/{name}-{uuid4().hex}")
    storage.rename(spark, staging_path, path)
    return n_rows


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    unexpected_entries = [
        name
        for name in storage.list_names(spark, path)
        if not _TABLE_ENTRY_PATTERN.match(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, so it is not a table that may be replaced"
        )


def replace_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> int:
    """Overwrite the table at `path` and return the row count observed during the write.

    Directories containing non-table files are rejected to prevent data loss from a mistyped path.
    Partitioned tables are rebalanced first, so small partitions get one file and large ones are split.
    """
    _validate_overwrite_target(rows.sparkSession, path)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("n_rows")).write
    writer.save(
        path,
        file_format,
        "overwrite",
        list(partition_by),
        partitionOverwriteMode="static",
        **options,
    )
    return observation.get["n_rows"]


def replace_partitions(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    rows.write.save(
        path,
        file_format,
        "overwrite",
        list(partition_by),
        partitionOverwriteMode="dynamic",
    )


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a Parquet table and return the number of rows written."""
    return replace_files(rows, path, "parquet", partition_by)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    write_parquet(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite a CSV table, with a header in each file, and return the number of rows written.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return replace_files(rows, path, "csv", **_CSV_OPTIONS, **whitespace_options)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read the output of `write_csv` losslessly.

    `path` can be a directory, a file or a glob, but globs are not supported with `missing_ok`.
    Only strings can contain line breaks, so files without string columns remain splittable.
    """
    if missing_ok and not storage.exists(spark, path):
        return literal_table(spark, [], schema)
    has_strings = any(field.dataType.typeName() == "string" for field in schema)
    # Spark reads any field equal to `nullValue` as null. A random sentinel preserves empty strings.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=has_strings,
        nullValue=uuid4().hex,
        mode="FAILFAST",
        enforceSchema=False,
    )
