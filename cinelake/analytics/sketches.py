"""Approximate aggregations using fixed-size sketches, which tasks build and merge instead of shuffling ratings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.analytics.genres import genre_lists
from cinelake.functions.dates import epoch_date, epoch_year, parse_date
from cinelake.functions.ratings import has_valid_timestamp
from cinelake.operators.joins import skew_safe_join
from cinelake.storage import materialize

# 2^14 HyperLogLog buckets take at most 16 kB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1_000
# Number of counters in a frequent-items sketch; the count error is less than 0.1% of all rows.
MAX_TRACKED_MOVIES = 4_000


def _user_sketch() -> Column:
    return F.hll_sketch_agg("userid", HLL_LG_CONFIG_K).alias("users")


def build_audience_sketches(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct `users` per genre and year."""
    with_genres = skew_safe_join(
        ratings.filter(has_valid_timestamp()), genre_lists(catalog), "movieid"
    )
    return (
        with_genres.select(
            F.explode("genres").alias("genre"),
            epoch_year(F.col("timestamp")).alias("year"),
            "userid",
        )
        .groupBy("genre", "year")
        .agg(_user_sketch())
    )


def audiences(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct users per year and across 'all' years, using only the sketches."""
    return (
        sketches.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    )


def rolling_active_users(ratings: DataFrame) -> DataFrame:
    """Return the exact daily rating count and estimated rolling 28-day active users for each day with ratings.

    Daily sketches are merged into trailing weeks, then four weeks are merged, taking 11 merges instead of 28.
    """
    sketches = (
        ratings.filter(has_valid_timestamp())
        .groupBy(epoch_date(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("n_ratings"), _user_sketch())
    )
    for offsets in (range(7), range(0, 28, 7)):
        sketches = (
            sketches.withColumn("offset", F.explode(F.lit(list(offsets))))
            .groupBy(F.date_add("day", "offset").alias("day"))
            .agg(
                F.max(F.when(F.col("offset") == 0, F.col("n_ratings"))).alias(
                    "n_ratings"
                ),
                F.hll_union_agg("users").alias("users"),
            )
        )
    estimate = F.hll_sketch_estimate("users").alias("approx_users_28d")
    return sketches.filter(F.col("n_ratings").isNotNull()).select(
        "day", "n_ratings", estimate
    )


def rating_delay_quantiles(
    ratings: DataFrame, links: DataFrame, documents: DataFrame
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the days from release to rating, per rating year."""
    releases = (
        documents.groupBy(F.col("id").alias("tmdbid"))
        .agg(F.min(parse_date(F.col("release_date"))).alias("released"))
        .dropna()
    )
    movies = materialize(
        skew_safe_join(links, releases, "tmdbid").select("movieid", "released"),
        "releases",
    )
    rating_date = epoch_date(F.col("timestamp"))
    percentiles = [50, 90, 99]
    delay_days = F.datediff(rating_date, "released").cast("long")
    quantiles = F.percentile_approx(
        delay_days, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        skew_safe_join(ratings.filter(has_valid_timestamp()), movies, "movieid")
        .groupBy(F.year(rating_date).alias("year"))
        .agg(F.count("*").alias("n_ratings"), quantiles.alias("quantiles"))
        .select(
            "year",
            "n_ratings",
            *(F.col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the movies with at least `min_share` of a year's ratings, with estimated counts.

    The threshold is set 25% below `min_share` so that estimation error causes no false negatives.
    """
    threshold = min_share * 0.75
    max_candidates = math.ceil(1 / threshold)
    max_tracked = max(MAX_TRACKED_MOVIES, 30 * max_candidates)
    top_movies = F.call_function(
        "approx_top_k", F.col("movieid"), F.lit(max_candidates), F.lit(max_tracked)
    )
    return (
        ratings.filter(has_valid_timestamp())
        .groupBy(epoch_year(F.col("timestamp")).alias("year"))
        .agg(top_movies.alias("leaders"), F.count("*").alias("n_year"))
        .select("year", F.inline("leaders").alias("movieid", "approx_count"), "n_year")
        .filter(F.col("approx_count") >= threshold * F.col("n_year"))
    )
