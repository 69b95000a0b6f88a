"""Named queries that run the analytics reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.analytics import movies, opinions, sketches, users
from cinelake.sources.tables import read_table, read_tables, replace_table
from cinelake.storage import scratch_folder


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the current ratings for every catalogue movie."""
    return movies.rating_stats(
        *read_tables(spark, data_dir, "ratings", "movie_catalog")
    )


def monthly_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per month by growth in distinct raters."""
    return movies.monthly_trending(
        *read_tables(spark, data_dir, "ratings", "movie_catalog")
    )


def movie_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative and rolling 30-day rating count and mean per movie and day."""
    return movies.rating_timeline(read_table(spark, data_dir, "ratings"))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most rated genres, with their per-genre and overall mean ratings."""
    return users.genre_affinity(
        *read_tables(spark, data_dir, "ratings", "movie_catalog")
    )


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after a gap of more than 30 minutes."""
    return users.rating_sessions(read_table(spark, data_dir, "ratings"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate by month for each monthly cohort of new users."""
    return users.cohort_retention(read_table(spark, data_dir, "ratings"))


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five most used tags, flagging those that are already keywords."""
    return opinions.top_tags(
        *read_tables(spark, data_dir, "user_tags", "movie_links", "movie_docs")
    )


def tag_rating_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag with the user's rating of the movie as of the tag's timestamp."""
    return opinions.rating_at_tag_time(
        *read_tables(spark, data_dir, "user_tags", "ratings")
    )


def review_author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review count and length statistics per author."""
    return opinions.author_stats(read_table(spark, data_dir, "movie_docs"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per genre and year, and use them to estimate yearly and all-time distinct raters."""
    user_sketches = sketches.build_audience_sketches(
        *read_tables(spark, data_dir, "ratings", "movie_catalog")
    )
    return sketches.audiences(
        replace_table(user_sketches, f"{scratch_folder(spark, 'audiences')}/sketches")
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 28-day active users for each day with ratings."""
    return sketches.rolling_active_users(read_table(spark, data_dir, "ratings"))


def approx_rating_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the days from release to rating, per rating year."""
    return sketches.rating_delay_quantiles(
        *read_tables(spark, data_dir, "ratings", "movie_links", "movie_docs")
    )


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which movies account for at least 1% of a year's ratings."""
    return sketches.find_heavy_hitter_movies(read_table(spark, data_dir, "ratings"))
