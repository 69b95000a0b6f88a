"""User segmentation by genre preference."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.analytics.genres import by_genre
from cinelake.operators.hot_keys import in_bounded_tasks
from cinelake.operators.joins import lookup_join, skew_safe_join
from cinelake.operators.ordering import add_row_numbers
from cinelake.schemas import make_struct
from cinelake.storage import materialize


class UserSegments(NamedTuple):
    """Clustering result: `members` (userid, n_movies, cluster) and `centres` (cluster, genre, share, n_users)."""

    members: DataFrame
    centres: DataFrame


def cluster_users_by_genre(
    ratings: DataFrame,
    catalog: DataFrame,
    n_clusters: int = 8,
    min_movies: int = 5,
    seed: int = 0,
) -> UserSegments:
    """Cluster users with k-means on the genre distribution of the movies they have seen.

    Profiles are sparse, so any number of genres is supported. Centres list only genres with a non-zero share.
    """
    genres = materialize(
        add_row_numbers(
            by_genre(catalog).select("genre").distinct(), [], ["genre"], "number"
        ),
        "genres",
    )
    profiles = materialize(
        _build_genre_profiles(ratings, catalog, genres, min_movies), "profiles"
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        features = _sparse_vector(F.col("profile"), genres.count())
        user_features = materialize(profiles.withColumn("features", features), "points")
        kmeans = KMeans(
            k=n_clusters, maxIter=50, tol=1e-3, seed=seed, predictionCol="cluster"
        )
        assignments = kmeans.fit(user_features).transform(user_features)
    cluster_sizes = assignments.groupBy("cluster").agg(F.count("*").alias("n_users"))
    totals = (
        assignments.select("cluster", F.inline("profile"))
        .groupBy("cluster", "number")
        .sum("share")
    )
    share = (F.col("sum(share)") / F.col("n_users")).alias("share")
    centres = (
        totals.join(genres, "number")
        .join(cluster_sizes, "cluster")
        .select("cluster", "genre", share, "n_users")
    )
    return UserSegments(assignments.select("userid", "n_movies", "cluster"), centres)


def _build_genre_profiles(
    ratings: DataFrame, catalog: DataFrame, genres: DataFrame, min_movies: int
) -> DataFrame:
    """Return n_movies and a sorted genre `profile` of (number, share) for users with at least `min_movies` movies."""
    indexed_genres = skew_safe_join(
        by_genre(catalog).select("movieid", "genre"), genres, "genre"
    )
    movies = indexed_genres.groupBy("movieid").agg(
        F.collect_list("number").alias("numbers")
    )
    seen = lookup_join(
        ratings.select("userid", "movieid"), materialize(movies, "movies"), "movieid"
    )
    users = in_bounded_tasks(seen, "userid", _count_genres, ratings)
    normalized = F.transform(
        "profile",
        lambda entry: entry.withField("share", entry["share"] / F.col("total")),
    )
    return users.filter(F.col("n_movies") >= min_movies).select(
        "userid", "n_movies", normalized.alias("profile")
    )


def _count_genres(seen: DataFrame) -> DataFrame:
    counts = (
        seen.distinct()
        .select("userid", F.posexplode("numbers").alias("position", "number"))
        .groupBy("userid", "number")
        .agg(
            F.count("*").alias("share"),
            F.count_if(F.col("position") == 0).alias("n_movies"),
        )
    )
    return counts.groupBy("userid").agg(
        F.sum("n_movies").alias("n_movies"),
        F.sum("share").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "share"))).alias("profile"),
    )


def _sparse_vector(profile: Column, size: int) -> Column:
    """Build a sparse MLlib vector from its serialized struct, because Spark has no SQL function to create one."""
    indices = F.transform(profile["number"], lambda number: number - 1).alias("indices")
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices,
        profile["share"].alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        make_struct(vector=VectorUDT()),
    )["vector"]
