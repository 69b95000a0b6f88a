"""Entry points that run the document and genre models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.learning import genres, regression, sentiment, tastes, topics
from cinelake.sources.tables import read_table, read_tables, write_parquet
from cinelake.storage import scratch_folder


def cold_start_movie_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean rating of held-out movies using only their documents."""
    return regression.predict_cold_start_scores(
        *read_tables(spark, data_dir, "ratings", "movie_links", "movie_docs")
    )


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for movies with a known budget."""
    return regression.estimate_revenue(read_table(spark, data_dir, "movie_docs"))


def genre_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from document text for each unlabelled or held-out movie."""
    return genres.predict_genres(
        *read_tables(spark, data_dir, "movie_catalog", "movie_links", "movie_docs")
    )


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the genres they watch, and write the cluster centres to Parquet."""
    assignments, centres = tastes.cluster_users_by_genre(
        *read_tables(spark, data_dir, "ratings", "movie_catalog")
    )
    write_parquet(centres, f"{scratch_folder(spark, 'segments')}/centres")
    return assignments


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's topic distribution from its overviews and reviews."""
    return topics.extract_movie_topics(read_table(spark, data_dir, "movie_docs"))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each review, using the movie service's vote averages as training labels."""
    return sentiment.score_review_sentiment(read_table(spark, data_dir, "movie_docs"))
