"""Ingest delivered files from both sources into data lake tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.responses import succeeded, success_time_bounds
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import upsert
from cinelake.plans.folders import DocumentFolder
from cinelake.plans.ratings import merge_rating_delivery
from cinelake.schemas import TABLE_SCHEMAS
from cinelake.sources import delivery, id_lists, response_log
from cinelake.sources.changesets import read_lines
from cinelake.sources.tables import (
    read_table,
    write_and_swap_table,
    table_path,
    write_parquet,
)
from cinelake.sources.versioned import Commit, VersionedTable
from cinelake.storage import exists, materialize, run_concurrently

# Delivered tables that have a merge key.
MERGEABLE_TABLES = ("ratings", "movies", "links")


@dataclass(frozen=True)
class IngestionCounts:
    """Line counts by ingestion outcome for one table. They sum to the number of input lines."""

    accepted: int
    rejected: int
    skipped: int


def ingest_delivery(
    spark: SparkSession, delivery_folder: str, raw_folder: str
) -> dict[str, IngestionCounts]:
    """Overwrite the typed raw-zone tables from a CSV delivery and return line counts per table.

    Rejected lines go to `<raw_folder>/quarantine` with their file name and rejection reason. A table
    missing from the delivery is left unchanged, or created empty if it does not exist yet.
    """
    if not exists(spark, delivery_folder):
        raise FileNotFoundError(f"there is no delivery in {delivery_folder}")
    tables = [
        table
        for table, name in delivery.RAW_TABLES.items()
        if delivery.list_delivery_paths(spark, delivery_folder, table)
        or not exists(spark, table_path(raw_folder, name))
    ]
    jobs = (
        partial(_ingest_table, spark, delivery_folder, raw_folder, table)
        for table in tables
    )
    return dict(zip(tables, run_concurrently(spark, *jobs)))


def _ingest_table(
    spark: SparkSession, delivery_folder: str, raw_folder: str, table: str
) -> IngestionCounts:
    """Ingest one table, materializing the parsed lines because copying them is cheaper than reparsing."""
    name = delivery.RAW_TABLES[table]
    path = table_path(raw_folder, name)
    outcome = F.col("outcome")
    audit_columns = {
        column: F.when(outcome != delivery.ACCEPTED, F.col(column))
        for column in ("file_name", "line")
    }
    lines = materialize(
        delivery.read_delivered_table(spark, delivery_folder, table).withColumns(
            audit_columns
        ),
        "lines",
    )
    counts = run_concurrently(
        spark,
        lambda: write_and_swap_table(
            spark, path, partial(write_parquet, delivery.accepted_rows(lines))
        ),
        lambda: write_parquet(
            delivery.rejected_lines(lines), table_path(f"{raw_folder}/quarantine", name)
        ),
        lines.filter(outcome == delivery.SKIPPED).count,
    )
    versioned_table = get_versioned_table(spark, raw_folder, name)
    if versioned_table.latest():
        versioned_table.adopt(path)
    return IngestionCounts(*counts)


def get_versioned_table(
    spark: SparkSession, raw_folder: str, name: str
) -> VersionedTable:
    """Return the versioned raw table that deliveries are merged into."""
    return VersionedTable(spark, f"{raw_folder}/{name}")


def read_current_table(spark: SparkSession, raw_folder: str, name: str) -> DataFrame:
    """Read the latest version of a raw table for a build, or the landed table if it has no versions."""
    versioned_table = get_versioned_table(spark, raw_folder, name)
    return (
        versioned_table.read().select(*TABLE_SCHEMAS[name].names)
        if versioned_table.latest()
        else read_table(spark, raw_folder, name)
    )


def upsert_delivery_table(
    table: VersionedTable, delivery_folder: str, source_table: str
) -> Commit:
    """Upsert the 'ratings', 'movies' or 'links' of a delivery into a versioned table."""
    if not delivery.list_delivery_paths(table.spark, delivery_folder, source_table):
        raise FileNotFoundError(f"there are no {source_table} in {delivery_folder}")
    if source_table == "ratings":
        return merge_rating_delivery(
            table,
            delivery.read_delivered_lines(table.spark, delivery_folder, source_table),
        )
    return upsert_movie_rows(
        table, delivery.read_delivered_table(table.spark, delivery_folder, source_table)
    )


def merge_delivery(
    spark: SparkSession, delivery_folder: str, raw_folder: str
) -> dict[str, Commit]:
    """Upsert any ratings, movies and links present in a delivery into the raw-zone tables."""
    if not exists(spark, delivery_folder):
        raise FileNotFoundError(f"there is no delivery in {delivery_folder}")

    def merge_table(source_table: str) -> Commit:
        name = delivery.RAW_TABLES[source_table]
        table = get_versioned_table(spark, raw_folder, name)
        if table.latest() is None and exists(spark, table_path(raw_folder, name)):
            table.adopt(table_path(raw_folder, name))
        return upsert_delivery_table(table, delivery_folder, source_table)

    source_tables = [
        source_table
        for source_table in MERGEABLE_TABLES
        if delivery.list_delivery_paths(spark, delivery_folder, source_table)
    ]
    return dict(
        zip(
            source_tables,
            run_concurrently(
                spark,
                *(partial(merge_table, source_table) for source_table in source_tables),
            ),
        )
    )


def upsert_movie_rows(table: VersionedTable, lines: DataFrame) -> Commit:
    """Upsert parsed delivery lines into the catalog or links table, keeping one row per movie.

    Conflicting rows for the same `movieid` are ambiguous, so the existing row is kept. They go to the
    version's quarantine, along with rejected lines and rows with a null `movieid`.
    """
    parent = table.latest()
    lines = materialize(lines, "delivered")
    incoming = delivery.accepted_rows(lines).distinct()
    unambiguous_ids = (
        incoming.groupBy("movieid")
        .count()
        .filter(F.col("count") == 1)
        .select("movieid")
    )
    existing = table.read(parent) if parent else incoming.limit(0)
    merged = upsert(
        existing,
        skew_safe_join(incoming, unambiguous_ids, "movieid", "semi"),
        "movieid",
    )
    reason = F.when(F.col("movieid").isNull(), "no_movie").otherwise("ambiguous")
    quarantined = skew_safe_join(
        incoming, unambiguous_ids, "movieid", "anti"
    ).withColumn("reason", reason)
    return table.commit(
        merged,
        parent,
        quarantined.unionByName(
            delivery.rejected_lines(lines), allowMissingColumns=True
        ),
    )


def prepare_fetch_list(
    spark: SparkSession, export_path: str, id_list_path: str
) -> DataFrame:
    """Write the distinct ids in the service's export as the crawler's fetch list and return it."""
    id_lists.write_id_list(
        id_lists.distinct_ids(id_lists.read_id_export(spark, export_path)), id_list_path
    )
    return id_lists.read_id_list(spark, id_list_path)


def initial_document_load(
    responses: DataFrame, export_path: str, log_path: str, folder: DocumentFolder
) -> DataFrame:
    """Run the initial load of the service's documents and return a summary per loaded day.

    Overwrites the log with the responses for the exported ids, then replaces all previously exported changesets.
    """
    spark = folder.spark
    fetch_ids = prepare_fetch_list(spark, export_path, folder.fetch_list).toDF(
        "tmdb_id"
    )
    response_log.append_to_log(
        skew_safe_join(responses, fetch_ids, "tmdb_id", "semi"), log_path, reset=True
    )
    log = response_log.read_log(spark, log_path)
    response_log.export_changesets(
        log, folder.changesets, folder.unusable_payloads, date.min, date.max
    )

    response_stats = log.groupBy("day").agg(
        F.count("*").alias("n_responses"),
        F.count_distinct("tmdb_id").alias("n_ids"),
        F.count_if(~succeeded()).alias("n_failed"),
        *success_time_bounds(),
    )
    export_counts = (
        read_lines(spark, folder.changesets)
        .groupBy("file_day")
        .count()
        .toDF("day", "n_exported")
    )
    return (
        response_stats.join(export_counts, "day", "left")
        .fillna({"n_exported": 0})
        .select(
            "day",
            "n_responses",
            "n_ids",
            "n_failed",
            "n_exported",
            "first_success",
            "last_success",
        )
    )
