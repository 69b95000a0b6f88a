"""Read and write document id lists: the service's gzipped export and the crawler's CSV fetch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schemas import DATE, LONG, make_struct
from cinelake.sources.tables import replace_files, replace_partitions

ID_LIST_SCHEMA = make_struct(id=LONG)


def write_id_export(export: DataFrame, path: str) -> None:
    """Write the id export as gzipped JSON Lines, matching the service's published format."""
    replace_files(export, path, "json", compression="gzip")


def read_id_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the `id` from each line of an export; null if the line is malformed or has no id."""
    records = spark.read.schema("id long, _corrupt_record string").json(path)
    return records.select(
        F.when(F.col("_corrupt_record").isNull(), F.col("id")).alias("id")
    )


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ids, to avoid duplicate fetches."""
    return df.select("id").dropna().distinct()


def write_id_list(df: DataFrame, path: str) -> None:
    """Overwrite an id list as headerless CSV with one id per line."""
    replace_files(df.select("id").dropna(), path, "csv")


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an id list, including duplicates."""
    return spark.read.schema(ID_LIST_SCHEMA).csv(path)


def write_daily_id_lists(df: DataFrame, folder: str) -> None:
    """Overwrite the id list for each `feed_day` in `df`, leaving other partitions unchanged."""
    replace_partitions(
        df.select("feed_day", "id").hint("rebalance", "feed_day"),
        folder,
        "csv",
        ["feed_day"],
    )


def read_daily_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read (id, feed_day) rows from all daily lists, including duplicates."""
    return spark.read.schema(make_struct(id=LONG, feed_day=DATE)).csv(folder)
