"""End-to-end pipelines: the full build, the daily update and the rebuild after deliveries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.plans import star
from cinelake.plans.folders import DocumentFolder
from cinelake.plans.landing import read_current_table, merge_delivery
from cinelake.plans.snapshot import refresh_snapshot, normalize_imported_snapshot
from cinelake.quality import checks
from cinelake.quality.checks import KnownMovie
from cinelake.sources.response_log import export_changesets
from cinelake.storage import run_concurrently

_BRIDGE_TABLES = ("movie_links", "movie_catalog")
_TABLE_KEYS = {
    "snapshot": "id",
    "movies": "ml_movie_id",
    "rating": "user_id",
    "rating_time": "timestamp",
    "movie_for_search": "tmdb_id",
}


@dataclass(frozen=True)
class BuildReport:
    """The row count written to each result table, and one message per failed data quality check."""

    n_rows: Mapping[str, int]
    failures: Sequence[str]


def full_build(
    documents: DocumentFolder,
    raw_folder: str,
    result_folder: str,
    known_movies: Sequence[KnownMovie] = (),
    timezone: str = "UTC",
) -> BuildReport:
    """Merge all changesets, then overwrite and validate all four result tables, with calendar fields in `timezone`.

    The rating tables do not depend on the snapshot, so they are built concurrently with its merge.
    """
    spark = documents.spark
    rating_results = star.build_rating_results(
        read_current_table(spark, raw_folder, "ratings"), timezone
    )
    document_row_counts, rating_row_counts = run_concurrently(
        spark,
        lambda: _merge_and_publish_documents(documents, "", raw_folder, result_folder),
        lambda: star.publish(spark, rating_results, result_folder),
    )
    row_counts = document_row_counts | rating_row_counts
    return BuildReport(
        row_counts,
        checks.failures(
            spark, raw_folder, result_folder, list(row_counts), known_movies
        ),
    )


def daily_update(
    documents: DocumentFolder,
    response_log: DataFrame,
    run_date: date,
    raw_folder: str,
    result_folder: str,
    known_movies: Sequence[KnownMovie] = (),
) -> BuildReport:
    """Export and merge the responses fetched on `run_date`, then overwrite and validate the document result tables.

    The previous day is also re-exported to pick up late-arriving responses that its own run missed.
    """
    one_day = timedelta(days=1)
    export_changesets(
        response_log,
        documents.changesets,
        documents.unusable_payloads,
        run_date - one_day,
        run_date + one_day,
    )
    row_counts = _merge_and_publish_documents(
        documents, run_date.isoformat(), raw_folder, result_folder
    )
    failures = checks.failures(
        documents.spark, raw_folder, result_folder, list(row_counts), known_movies
    )
    return BuildReport(row_counts, failures)


def rebuild_after_deliveries(
    delivery_folders: Sequence[str],
    documents: DocumentFolder,
    raw_folder: str,
    result_folder: str,
    known_movies: Sequence[KnownMovie] = (),
    timezone: str = "UTC",
) -> BuildReport:
    """Merge the rating site's delivery folders in order, then overwrite and validate the star schema."""
    spark = documents.spark
    snapshot = documents.snapshot.read()
    for folder in delivery_folders:
        merge_delivery(spark, folder, raw_folder)
    links, catalog, ratings = (
        read_current_table(spark, raw_folder, name)
        for name in (*_BRIDGE_TABLES, "ratings")
    )
    results = {
        "movies": star.movies(links, snapshot, catalog)
    } | star.build_rating_results(ratings, timezone)
    row_counts = star.publish(spark, results, result_folder)
    return BuildReport(
        row_counts,
        checks.failures(
            spark, raw_folder, result_folder, list(row_counts), known_movies
        ),
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct keys and title characters in the snapshot and result tables, for comparing builds."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        title = F.col("title") if "title" in df.columns else F.lit("")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(_TABLE_KEYS[name]).alias("n_keys"),
            F.zeroifnull(F.sum(F.length(title))).alias("title_chars"),
        )

    sizes = reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )
    return sizes.withColumn("passed", F.col("n_rows") > 0)


def _merge_and_publish_documents(
    documents: DocumentFolder, prefix: str, raw_folder: str, result_folder: str
) -> dict[str, int]:
    spark = documents.spark
    snapshot = documents.snapshot
    refresh_snapshot(documents, prefix)
    normalize_imported_snapshot(snapshot)
    links, catalog = (
        read_current_table(spark, raw_folder, name) for name in _BRIDGE_TABLES
    )
    return star.publish(
        spark,
        star.build_document_results(links, snapshot.read(), catalog),
        result_folder,
    )
