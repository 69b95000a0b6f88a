"""Replay input tables through the streaming jobs in batches, restarting the stream after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.documents import flatten_document
from cinelake.sources.changesets import append_changesets
from cinelake.sources.tables import read_table
from cinelake.storage import scratch_folder
from cinelake.streaming import documents, ratings
from cinelake.streaming.replay import split_into_deliveries, replay
from cinelake.workspace import create_snapshot_folder


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changesets in arrival order, including late arrivals, and return the final snapshot."""
    folder = create_snapshot_folder(spark, data_dir)
    arrival_day = F.unix_date(F.col("arrived_at").cast("date"))
    for changes in split_into_deliveries(
        read_table(spark, data_dir, "doc_changes"), arrival_day
    ):
        append_changesets(changes, folder.changesets)
        documents.apply_changesets(folder)
    return folder.snapshot.read().select(*flatten_document(), "file_day")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute crawl failure metrics over a one-hour sliding window."""
    health = documents.FetchHealth(spark, scratch_folder(spark, "health"))
    replay(spark, data_dir, ["fetch_log"], health.run)
    return health.read()


def stream_change_fetch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each change feed entry to its fetch response, regardless of arrival order."""
    matches = documents.ChangeMatches(spark, scratch_folder(spark, "matches"))
    replay(spark, data_dir, ["change_pages", "fetch_log"], matches.run)
    return matches.read()


def stream_rating_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the rating fact table and its time dimension, and return monthly counts for both."""
    rating_star = ratings.RatingStar(spark, scratch_folder(spark, "star"))
    replay(spark, data_dir, ["ratings"], rating_star.run)
    return rating_star.monthly_sizes()


def stream_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the rating count and mean per movie, using each user's latest rating."""
    scores = ratings.MovieScores(spark, scratch_folder(spark, "scores"))
    replay(spark, data_dir, ["ratings"], scores.run)
    return scores.read()


def stream_genre_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute weekly rating metrics for each genre."""
    weekly_metrics = ratings.GenreWeeks(spark, scratch_folder(spark, "weeks"))
    catalog = read_table(spark, data_dir, "movie_catalog")
    replay(
        spark,
        data_dir,
        ["ratings"],
        lambda rating_stream: weekly_metrics.run(rating_stream, catalog),
    )
    return weekly_metrics.read()
