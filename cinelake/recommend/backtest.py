"""Offline evaluation of ranked recommendations by year, against the movies users subsequently liked."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import epoch_year
from cinelake.functions.ratings import LIKED_RATING, is_valid
from cinelake.operators.hot_keys import hot_keys, in_bounded_tasks, per_key, task_count
from cinelake.operators.joins import lookup_join
from cinelake.operators.ordering import explode_range, add_row_numbers
from cinelake.operators.ranking import top_k
from cinelake.storage import materialize

_EVALUATION_KEYS = ["year", "userid"]


def get_earliest_ratings(ratings: DataFrame) -> DataFrame:
    """Return (userid, movieid, year, liked) from each pair's first valid rating, so re-ratings never alter history."""

    def select_earliest(df: DataFrame) -> DataFrame:
        return top_k(df, ["userid", "movieid"], ["timestamp", F.desc("rating")], 1)

    first_ratings = in_bounded_tasks(
        ratings.filter(is_valid()), "userid", select_earliest, ratings
    )
    year = epoch_year(F.col("timestamp"))
    is_liked = F.col("rating") >= LIKED_RATING
    return materialize(
        first_ratings.select(
            "userid", "movieid", year.alias("year"), is_liked.alias("liked")
        ),
        "history",
    )


def recommend_prior_year_popular(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the popularity baseline as (year, userid, rank, movieid): the prior year's `k` most liked unseen movies.

    For a user who has already rated n movies, only the top n + k of the ranking need to be considered.
    """
    like_counts = (
        history.filter("liked")
        .groupBy((F.col("year") + 1).alias("year"), "movieid")
        .count()
    )
    popularity_ranking = add_row_numbers(
        like_counts, ["year"], [F.desc("count"), "movieid"], "place"
    ).drop("count")
    user_years = history.groupBy(*_EVALUATION_KEYS).agg(
        F.count("*").alias("n"), F.bool_or("liked").alias("is_tested")
    )
    n_prior_ratings = F.sum("n").over(
        Window.partitionBy("userid").orderBy("year")
    ) - F.col("n")
    test_users = materialize(
        user_years.withColumn("depth", n_prior_ratings + k).filter("is_tested"),
        "tested",
    )
    (n_candidates,) = test_users.agg(F.zeroifnull(F.sum("depth"))).first()
    ranks = explode_range(
        test_users, F.col("depth"), "place", task_count(test_users, n_candidates)
    ).select(*_EVALUATION_KEYS, "place")
    candidates = lookup_join(
        ranks, materialize(popularity_ranking, "chart"), ["year", "place"]
    )
    # Union in the seen movies as rows with a null `place` to avoid an anti-join.
    seen_movies = history.select(
        "userid", "movieid", F.col("year").alias("seen_in")
    ).dropna()

    def rank_unseen(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "seen_in", F.min("seen_in").over(Window.partitionBy("userid", "movieid"))
        )
        is_unseen = F.isnotnull("place") & (
            F.isnull("seen_in") | (F.col("seen_in") >= F.col("year"))
        )
        return top_k(df.filter(is_unseen), _EVALUATION_KEYS, ["place"], k).select(
            *_EVALUATION_KEYS, "rank", "movieid"
        )

    combined = candidates.unionByName(seen_movies, allowMissingColumns=True)
    return per_key(
        combined,
        hot_keys(history, "userid"),
        rank_unseen,
        rank_unseen,
        n_candidates + history.count(),
    )


def evaluate_recommendations(
    recommendations: DataFrame, history: DataFrame, k: int = 10
) -> DataFrame:
    """Compute yearly ranking metrics at `k` for any recommender's (year, userid, rank, movieid) rows.

    A user is evaluated in every year in which they like a movie, even without recommendations. Precision,
    recall and NDCG are averaged over those users, and `n_movies` counts the distinct movies recommended to them.
    """
    item_keys = [*_EVALUATION_KEYS, "movieid"]
    likes = history.filter("liked").select(*item_keys, "liked")
    top_k_recs = materialize(
        recommendations.filter(F.col("rank") <= k).select(*item_keys, "rank").dropna(),
        "lists",
    )

    def score_users(df: DataFrame) -> DataFrame:
        user_movies = df.groupBy(*item_keys).agg(
            F.min("rank").alias("rank"), F.count("liked").alias("n")
        )
        hit_rank = F.when(F.col("n") > 0, F.col("rank"))
        return user_movies.groupBy(*_EVALUATION_KEYS).agg(
            F.sum("n").alias("n_likes"),
            F.count(hit_rank).alias("hits"),
            F.zeroifnull(F.sum(1 / F.log2(hit_rank + 1))).alias("gain"),
            F.collect_list(F.when(F.isnotnull("rank"), F.col("movieid"))).alias(
                "listed"
            ),
        )

    combined = top_k_recs.unionByName(likes, allowMissingColumns=True)
    user_metrics = materialize(
        in_bounded_tasks(combined, "userid", score_users, combined).filter(
            "n_likes > 0"
        ),
        "tested",
    )
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    metrics = user_metrics.groupBy("year").agg(
        F.count("*").alias("n_users"),
        F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("n_likes")).alias("recall"),
        F.avg(F.col("gain") / ideal_dcg[F.least("n_likes", F.lit(k)) - 1]).alias(
            "ndcg"
        ),
    )
    coverage = user_metrics.select("year", F.explode("listed").alias("movieid"))
    coverage = coverage.groupBy("year").agg(
        F.count_distinct("movieid").alias("n_movies")
    )
    n_movies = F.zeroifnull("n_movies").alias("n_movies")
    return metrics.join(coverage, "year", "left").select(
        "year", "n_users", n_movies, "precision", "recall", "ndcg"
    )
