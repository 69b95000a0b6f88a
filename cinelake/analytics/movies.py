"""Movie-level reports. Ratings are aggregated before windowing to avoid skew from popular movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import epoch_date, epoch_month
from cinelake.functions.ratings import is_valid
from cinelake.operators.hot_keys import in_bounded_tasks
from cinelake.operators.ordering import histogram_median
from cinelake.operators.ranking import top_k
from cinelake.plans.ratings import current_ratings


def aggregate_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Return the count (n_ratings) and sum (total) of current ratings for each rated movie."""
    current = current_ratings(ratings)
    return current.groupBy("movieid").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )


def rating_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, exact median and time span of current ratings per catalogue movie.

    All statistics are derived from a histogram with one row per movie and rating value.
    """
    histogram = (
        current_ratings(ratings)
        .groupBy("movieid", "rating")
        .agg(
            F.count("*").alias("n"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    movie_window = Window.partitionBy("movieid")
    n, rating = F.col("n"), F.col("rating")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum(n).over(movie_window.orderBy(rating)),
            "n_all": F.sum(n).over(movie_window),
            "mean": F.sum(n * rating).over(movie_window) / F.sum(n).over(movie_window),
        }
    )
    stats = cumulative_histogram.groupBy("movieid").agg(
        F.sum(n).alias("n_ratings"),
        F.max("mean").alias("mean_rating"),
        F.sqrt(
            F.try_divide(F.sum(n * (rating - F.col("mean")) ** 2), F.sum(n) - 1)
        ).alias("stddev_rating"),
        histogram_median("rating", "n", "so_far", "n_all").alias("median_rating"),
        F.min("first").alias("first_timestamp"),
        F.max("last").alias("last_timestamp"),
    )
    return (
        catalog.select("movieid", "title")
        .join(stats, "movieid", "left")
        .fillna({"n_ratings": 0})
    )


def monthly_trending(ratings: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` movies per month by growth in distinct raters over the previous calendar month."""
    activity = ratings.filter(is_valid()).select(
        "userid", "movieid", epoch_month(F.col("timestamp")).alias("month")
    )
    activity = in_bounded_tasks(activity, "userid", lambda df: df.distinct(), ratings)
    rater_counts = activity.groupBy("movieid", "month").agg(
        F.count("userid").alias("n_users")
    )
    prev_month = (
        Window.partitionBy("movieid")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-1, -1)
    )
    gains = (
        rater_counts.withColumn(
            "n_users_before", F.coalesce(F.sum("n_users").over(prev_month), F.lit(0))
        )
        .withColumn("gain", F.col("n_users") - F.col("n_users_before"))
        .filter(F.col("gain") > 0)
    )
    return (
        top_k(gains, ["month"], [F.desc("gain"), "movieid"], k)
        .join(catalog, "movieid", "left")
        .select(
            "month", "rank", "movieid", "title", "n_users", "n_users_before", "gain"
        )
    )


def rating_timeline(ratings: DataFrame) -> DataFrame:
    """Compute each movie's cumulative and rolling 30-day rating count and mean for every day it was rated."""
    daily_totals = (
        ratings.filter(is_valid())
        .distinct()
        .groupBy("movieid", epoch_date(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("n_day"), F.sum("rating").alias("total"))
        .withColumn("day_number", F.unix_date("day"))
    )
    cumulative_window = Window.partitionBy("movieid").orderBy("day_number")
    metrics = []
    for suffix, window in {
        "total": cumulative_window,
        "30d": cumulative_window.rangeBetween(-29, 0),
    }.items():
        count = F.sum("n_day").over(window)
        metrics += [
            count.alias(f"n_{suffix}"),
            (F.sum("total").over(window) / count).alias(f"mean_{suffix}"),
        ]
    return daily_totals.select("movieid", "day", "n_day", *metrics)
