"""Data lake job entry points. Each reads a folder of input tables and writes to a new working folder."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.documents import flatten_document
from cinelake.plans import builds, changes, landing, ratings, snapshot, star
from cinelake.schemas import RESULT_SCHEMAS
from cinelake.sources import delivery
from cinelake.sources.changesets import append_changesets, read_lines
from cinelake.sources.id_lists import write_id_export
from cinelake.sources.response_log import export_changesets, last_success_day
from cinelake.sources.tables import read_table, read_tables, replace_table, table_path
from cinelake.sources.versioned import VersionedTable
from cinelake.storage import run_concurrently, scratch_folder
from cinelake.workspace import (
    KNOWN_MOVIES,
    build_results,
    publish_result,
    publish_all_results,
    create_raw_folder,
    create_snapshot_folder,
    stage_pending_deliveries,
)


def land_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating site's CSV delivery into four typed tables and return all their rows."""
    work_folder = scratch_folder(spark, "landing")
    delivery.write_delivery(
        read_table(spark, data_dir, "csv_lines"), f"{work_folder}/delivery"
    )
    landing.ingest_delivery(spark, f"{work_folder}/delivery", f"{work_folder}/raw")
    raw_tables = (
        read_table(spark, f"{work_folder}/raw", name).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, name in delivery.RAW_TABLES.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), raw_tables
    )


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changesets, build and validate the four result tables, and return their sizes and the snapshot's."""
    folder = create_snapshot_folder(spark, data_dir)
    append_changesets(read_table(spark, data_dir, "doc_changes"), folder.changesets)
    results_folder = f"{folder.root}/results"
    builds.full_build(folder, data_dir, results_folder, KNOWN_MOVIES)
    tables = {"snapshot": folder.snapshot.read()} | {
        name: star.read_result(spark, results_folder, name) for name in RESULT_SCHEMAS
    }
    return builds.table_sizes(tables)


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily update for the log's last successful day, and return the rebuilt movie dimension."""
    folder = create_snapshot_folder(spark, data_dir)
    log = read_table(spark, data_dir, "fetch_log")
    results_folder = f"{folder.root}/results"
    builds.daily_update(
        folder,
        log,
        last_success_day(log) or date.today(),
        data_dir,
        results_folder,
        KNOWN_MOVIES,
    )
    return star.read_result(spark, results_folder, "movies")


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest day's changeset by id without comparing versions, and return the new snapshot."""
    table = create_snapshot_folder(spark, data_dir).snapshot
    doc_changes = spark.read.parquet(table_path(data_dir, "doc_changes"))
    latest_changes = doc_changes.filter(
        F.col("file_day") == F.lit(changes.get_change_date_range(doc_changes)[1])
    )
    snapshot.merge_without_versions(
        table, latest_changes.drop("line_id", "file_day", "arrived_at")
    )
    return table.read().select(flatten_document())


def upsert_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all changesets, keeping the latest version of each id, and return the new snapshot."""
    table = create_snapshot_folder(spark, data_dir).snapshot
    snapshot.merge_changes(
        table, spark.read.parquet(table_path(data_dir, "doc_changes"))
    )
    return table.read().select(*flatten_document(), "file_day", "line_id")


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the changesets day by day, stopping halfway and resuming, and return the ledger."""
    folder = create_snapshot_folder(spark, data_dir)
    doc_changes = read_table(spark, data_dir, "doc_changes")
    start_date, end_date = changes.get_change_date_range(doc_changes)
    if start_date is not None:
        for run_end_date in (start_date + (end_date - start_date) // 2, end_date):
            snapshot.backfill(folder.snapshot, doc_changes, start_date, run_end_date)
    return snapshot.ledger(folder.snapshot)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movie dimension, which joins the site's catalog to the service's documents."""
    tables = read_tables(spark, data_dir, "movie_links", "movie_docs", "movie_catalog")
    return publish_result("movies", star.movies(*tables))


def rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating fact table."""
    return publish_result("rating", star.rating(read_table(spark, data_dir, "ratings")))


def rating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating time dimension, partitioned by year."""
    return publish_result(
        "rating_time", star.rating_time(read_table(spark, data_dir, "ratings"))
    )


def movie_for_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the search feed with the text fields of every document that has keywords."""
    return publish_result(
        "movie_for_search",
        star.movie_for_search(read_table(spark, data_dir, "movie_docs")),
    )


def keyword_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concatenated keyword names for each document id that has keywords."""
    return star.aggregate_keywords(read_table(spark, data_dir, "movie_docs"))


def movie_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' keywords as a child table."""
    return star.movie_keywords(read_table(spark, data_dir, "movie_docs"))


def movie_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' reviews as a child table."""
    return star.movie_reviews(read_table(spark, data_dir, "movie_docs"))


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rating timestamps (in seconds) per year, i.e. the rows in each time dimension partition."""
    return (
        star.rating_time(read_table(spark, data_dir, "ratings"))
        .groupBy("year")
        .agg(F.count("*").alias("n_seconds"))
    )


def rating_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rating, denormalized with its time and movie attributes."""
    return star.denormalize_ratings(
        *read_tables(
            spark, data_dir, "ratings", "movie_links", "movie_docs", "movie_catalog"
        )
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four result tables as CSV with headers and read back the search feed."""
    folder = scratch_folder(spark, "csv")
    star.publish_csv(spark, build_results(spark, data_dir), folder)
    return star.read_csv_result(spark, folder, "movie_for_search")


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the four result tables to SQL and query ratings by hour of week."""
    return star.ask(
        spark, publish_all_results(spark, data_dir), star.RATINGS_BY_HOUR_OF_WEEK
    )


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 document history for point-in-time queries and return it flattened."""
    history = _write_history_table(spark, data_dir)
    return history.select(
        "id", "version_no", "valid_from", "valid_to", *flatten_document()[1:]
    )


def snapshot_week_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the snapshot from history as of a week before the last changeset, to reproduce a past build."""
    documents, doc_changes = read_tables(spark, data_dir, "movie_docs", "doc_changes")
    as_of_date = (
        changes.get_change_date_range(doc_changes)[1] or date.today()
    ) - timedelta(weeks=1)
    return changes.get_snapshot_as_of(
        documents, _write_history_table(spark, data_dir), as_of_date
    ).select(*flatten_document(), "valid_from")


def _write_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    history = changes.document_history(read_table(spark, data_dir, "doc_changes"))
    return replace_table(history, f"{scratch_folder(spark, 'history')}/versions")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ids and fields would change if the pending changesets were merged."""
    return changes.snapshot_diff(
        *read_tables(spark, data_dir, "movie_docs", "doc_changes")
    )


def search_feed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index additions, updates and deletions for the pending changesets."""
    return changes.search_feed_delta(
        *read_tables(spark, data_dir, "movie_docs", "doc_changes")
    )


def late_changeset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving changesets and how many documents an arrival-order merge would overwrite with stale data."""
    return changes.count_late_changes(read_table(spark, data_dir, "doc_changes"))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current ratings, quarantine all other rows, and return counts per verdict."""
    work_folder = scratch_folder(spark, "validation")
    return ratings.validate_ratings(
        read_table(spark, data_dir, "ratings"),
        f"{work_folder}/clean",
        f"{work_folder}/quarantine",
    )


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next CSV delivery into the existing ratings, keeping one per user and movie."""
    table = VersionedTable(spark, scratch_folder(spark, "current-ratings"))
    table.adopt(table_path(data_dir, "ratings"))
    lines = read_table(spark, data_dir, "csv_lines").filter(
        delivery.table_name_from_path() == "ratings"
    )
    return table.read(ratings.merge_rating_delivery(table, lines))


def merge_catalog_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending CSV deliveries into the catalog and links tables and return their full outer join."""
    raw_folder = create_raw_folder(spark, data_dir)
    for delivery_folder in stage_pending_deliveries(spark, data_dir, "movies", "links"):
        landing.merge_delivery(spark, delivery_folder, raw_folder)
    catalog, links = (
        landing.read_current_table(spark, raw_folder, name)
        for name in ("movie_catalog", "movie_links")
    )
    return catalog.join(links, "movieid", "full")


def rebuild_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending deliveries, rebuild the star schema in New York time, and aggregate ratings by local hour."""
    document_folder = create_snapshot_folder(spark, data_dir)
    results_folder = scratch_folder(spark, "results")
    delivery_folders = stage_pending_deliveries(
        spark, data_dir, *landing.MERGEABLE_TABLES
    )
    raw_folder = create_raw_folder(spark, data_dir)
    builds.rebuild_after_deliveries(
        delivery_folders,
        document_folder,
        raw_folder,
        results_folder,
        KNOWN_MOVIES,
        "America/New_York",
    )
    return star.aggregate_hourly_ratings(spark, results_folder)


def merge_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as changesets, merge them day by day, and return the snapshot's extra JSON fields."""
    folder = create_snapshot_folder(spark, data_dir)
    export_changesets(
        read_table(spark, data_dir, "fetch_log"),
        folder.changesets,
        folder.unusable_payloads,
    )
    start_date, end_date = changes.get_change_date_range(
        read_lines(spark, folder.changesets)
    )
    if start_date is not None:
        snapshot.backfill(folder.snapshot, folder.read_changes(), start_date, end_date)
    snapshot.normalize_imported_snapshot(folder.snapshot)
    return snapshot.explode_extra_fields(folder.snapshot.read())
