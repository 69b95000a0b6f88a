"""Entry points that build the recommendation tables and models from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.ratings import current_ratings
from cinelake.recommend import backtest, graphs
from cinelake.sources.tables import read_table, read_tables, replace_table
from cinelake.storage import materialize, scratch_folder


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the graph of consecutively rated movies."""
    return graphs.movie_pagerank(read_table(spark, data_dir, "ratings"))


def rating_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of users and movies, which is dense enough for collaborative filtering."""
    return graphs.compute_k_core(read_table(spark, data_dir, "ratings"))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest prior-year popularity against each year's likes, as a baseline for other recommenders."""
    history = backtest.get_earliest_ratings(read_table(spark, data_dir, "ratings"))
    return backtest.evaluate_recommendations(
        backtest.recommend_prior_year_popular(history), history
    )
