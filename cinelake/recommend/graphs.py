"""Graph algorithms on the ratings data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.graphs import bipartite_core, pagerank
from cinelake.operators.ordering import consecutive_pairs
from cinelake.plans.ratings import current_ratings
from cinelake.storage import materialize


def movie_pagerank(
    ratings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each rated movie's PageRank, weighting edge A -> B by the number of users who rated B right after A."""
    latest_ratings = materialize(current_ratings(ratings), "ratings")
    transitions = consecutive_pairs(
        latest_ratings, ["userid"], ["timestamp", "movieid"], "movieid"
    )
    edges = materialize(
        transitions.groupBy("earlier", "later")
        .count()
        .toDF("source", "target", "weight"),
        "edges",
    )
    scores = pagerank(
        latest_ratings.select(F.col("movieid").alias("node")).distinct(),
        edges,
        iterations,
        damping,
    )
    in_degrees = edges.groupBy("target").count().toDF("movieid", "n_sources")
    return (
        scores.toDF("movieid", "pagerank")
        .join(in_degrees, "movieid", "left")
        .fillna({"n_sources": 0})
    )


def compute_k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Return the k-core of the user-movie graph: the subgraph where every node has at least `min_degree` neighbors."""
    return bipartite_core(
        ratings.select("userid", "movieid").toDF("user", "movie"), min_degree
    )
