"""Single-step queries over full input tables: filters, joins and aggregations, then derived columns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import csv_fields, dates, text
from cinelake.functions.documents import (
    KEYWORD_LIST,
    REVIEW_LIST,
    flatten_document,
    keyword_text,
)
from cinelake.functions.responses import fetch_date, success_time_bounds
from cinelake.operators import merge
from cinelake.operators.ranking import top_k
from cinelake.plans import star
from cinelake.schemas import DOCUMENT_FIELDS, LONG
from cinelake.sources import change_feed, id_lists, response_log
from cinelake.sources.tables import read_table, read_tables


def filter_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalog to movies with at least one user tag."""
    catalog, tags = read_tables(spark, data_dir, "movie_catalog", "user_tags")
    return catalog.join(tags.select("movieid").distinct(), "movieid", "semi")


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first movie dimension row for each movie, ordered by all columns."""
    movies = star.movies(
        *read_tables(spark, data_dir, "movie_links", "movie_docs", "movie_catalog")
    )
    return top_k(
        movies, ["ml_movie_id"], [*map(F.asc_nulls_last, movies.columns)], 1
    ).drop("rank")


def filter_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses with their fetch date."""
    return response_log.filter_successful_responses(
        read_table(spark, data_dir, "fetch_log")
    )


def filter_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests from the two full calendar days that the daily update exports."""
    log = read_table(spark, data_dir, "fetch_log")
    day = response_log.last_success_day(log) or date.today()
    one_day = timedelta(days=1)
    return log.filter(
        dates.in_date_range(fetch_date(), day - one_day, day + one_day)
    ).drop("content")


def join_links_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join links to documents on TMDB ID and return the title of each match."""
    links, documents = read_tables(spark, data_dir, "movie_links", "movie_docs")
    return links.join(documents, F.col("tmdbid") == F.col("id")).select(
        "movieid", "tmdbid", "title"
    )


def join_links_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join links to the catalog on movie ID."""
    links, catalog = read_tables(spark, data_dir, "movie_links", "movie_catalog")
    return links.join(catalog, "movieid")


def join_documents_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document row's title with the aggregated keywords for its ID."""
    return star.with_aggregated_keywords(
        read_table(spark, data_dir, "movie_docs").select("id", "title", "keywords")
    )


def anti_join_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored documents that have no pending changes."""
    return merge.exclude_updated_keys(
        *read_tables(spark, data_dir, "movie_docs", "doc_changes")
    ).select(flatten_document())


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the ratings table."""
    return read_table(spark, data_dir, "ratings").agg(F.count("*").alias("n_rows"))


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct keyword names for each document ID into a sorted, pipe-delimited string."""
    keywords = (
        star.movie_keywords(read_table(spark, data_dir, "movie_docs"))
        .select("movie_id", "name")
        .dropna()
    )
    return keywords.groupBy("movie_id").agg(
        F.array_join(F.sort_array(F.collect_set("name")), "|").alias("names")
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with duplicate rows removed."""
    return read_table(spark, data_dir, "ratings").distinct()


def min_max_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of the earliest and latest successful fetches."""
    return response_log.filter_successful_responses(
        read_table(spark, data_dir, "fetch_log")
    ).agg(*success_time_bounds())


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs in the movie service's export."""
    return id_lists.distinct_ids(read_table(spark, data_dir, "id_export"))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored documents with pending changes and deduplicate on all fields, including nested arrays."""
    documents, changes = read_tables(spark, data_dir, "movie_docs", "doc_changes")
    return (
        documents.unionByName(changes.select(*DOCUMENT_FIELDS))
        .distinct()
        .select(flatten_document())
    )


def union_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs from all pages reached by each change feed poll, including duplicates."""
    return change_feed.extract_paginated_ids(
        read_table(spark, data_dir, "change_pages")
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the link ID columns and rename them to match the star schema."""
    links = read_table(spark, data_dir, "movie_links")
    return links.select(
        F.col("movieid").alias("ml_movie_id"), F.col("tmdbid").alias("tmdb_movie_id")
    )


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with name and year columns parsed from the title."""
    title = F.col("title")
    title_parts = {
        "name": text.title_name(title),
        "year": text.title_year(title).cast("int"),
    }
    return read_table(spark, data_dir, "movie_catalog").withColumns(title_parts)


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip and explode each document's keyword names and review authors, reading no other nested fields."""
    arrays = read_table(spark, data_dir, "movie_docs").select(
        "id",
        F.coalesce(F.col(KEYWORD_LIST)["name"], F.array()).alias("keyword"),
        F.coalesce(F.col(REVIEW_LIST)["author"], F.array()).alias("author"),
    )
    exploded = arrays.select(
        "id",
        F.posexplode_outer(F.arrays_zip("keyword", "author")).alias(
            "position", "element"
        ),
    )
    return exploded.select("id", "position", "element.*")


def null_unless_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert responses to log rows, setting the body to null for unsuccessful requests."""
    return response_log.to_log_rows(read_table(spark, data_dir, "fetch_log"))


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's release date. Invalid or incomplete dates become null."""
    parsed_date = dates.parse_date(F.col("release_date")).alias("released")
    return read_table(spark, data_dir, "movie_docs").select(
        "id", "release_date", parsed_date
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's release year, month and day."""
    return read_table(spark, data_dir, "movie_docs").select(
        "id", *dates.release_parts(F.col("release_date"))
    )


def epoch_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each rating's epoch timestamp as a UTC string."""
    return read_table(spark, data_dir, "ratings").select(
        "timestamp", dates.format_epoch(F.col("timestamp")).alias("ts")
    )


def day_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each rating's day of the month and hour in UTC."""
    return _rating_calendar(spark, data_dir, "day", "hour")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each rating's ISO week and calendar year, which can differ from the ISO year around New Year."""
    return _rating_calendar(spark, data_dir, "year", "week")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each rating's day of the week in UTC (1 = Sunday, 7 = Saturday)."""
    return _rating_calendar(spark, data_dir, "weekday")


def _rating_calendar(spark: SparkSession, data_dir: str, *part_names: str) -> DataFrame:
    parts = dates.calendar_parts(F.col("timestamp"))
    return read_table(spark, data_dir, "ratings").select(
        "timestamp", *(parts[name].alias(name) for name in part_names)
    )


def join_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document row's keyword names into a space-delimited string."""
    return read_table(spark, data_dir, "movie_docs").select(
        "id", keyword_text().alias("keywords")
    )


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's keywords into one row per keyword, with its zero-based position."""
    exploded_keywords = F.posexplode(F.col(KEYWORD_LIST)["name"]).alias(
        "position", "name"
    )
    return read_table(spark, data_dir, "movie_docs").select("id", exploded_keywords)


def format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with the day key that identifies its changeset."""
    return read_table(spark, data_dir, "fetch_log").select(
        "tmdb_id", "ts", dates.day_key(F.col("ts")).alias("day_key")
    )


def serialize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each well-formed payload of a successful response as one timestamped changeset line."""
    lines, _ = response_log.split_exportable(
        response_log.filter_successful_responses(
            read_table(spark, data_dir, "fetch_log")
        )
    )
    return lines


def cast_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each link's zero-padded IMDb ID to a long. Invalid values become null."""
    imdb_number = csv_fields.cast_field(F.col("imdbid"), LONG).alias("imdb_number")
    return read_table(spark, data_dir, "movie_links").select(
        "movieid", "imdbid", imdb_number
    )
