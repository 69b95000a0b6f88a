"""User-level reports. To avoid skew, a very active user's ratings are never shuffled to a single task."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.analytics.genres import genre_lists
from cinelake.functions.dates import epoch_month
from cinelake.functions.ratings import has_valid_timestamp, is_rating_in_range
from cinelake.operators.hot_keys import hot_keys, per_key
from cinelake.operators.joins import lookup_join, skew_safe_join
from cinelake.operators.ordering import running_total
from cinelake.operators.ranking import top_k
from cinelake.plans.ratings import current_ratings


def genre_affinity(ratings: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's `k` most rated genres, with the genre's share and mean and the user's overall mean."""
    hot = hot_keys(ratings, "userid")
    n_rows = ratings.count()
    top_genres = partial(_top_genres, k=k)
    current = per_key(ratings, hot, current_ratings, current_ratings, n_rows)
    return per_key(
        lookup_join(current, genre_lists(catalog), "movieid", "left"),
        hot,
        top_genres,
        top_genres,
        n_rows,
    )


def _top_genres(rated: DataFrame, k: int) -> DataFrame:
    # Append a null genre to every rating so one aggregation gives both per-genre and per-user totals.
    exploded_genre = F.explode(
        F.array_append(F.coalesce("genres", F.array()), F.lit(None).cast("string"))
    )
    totals = (
        rated.withColumn("genre", exploded_genre)
        .groupBy("userid", "genre")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    )
    user_window = Window.partitionBy("userid")
    genre_totals = totals.withColumns(
        {
            "user_count": F.max("n_ratings").over(user_window),
            "user_total": F.max("total").over(user_window),
        }
    ).filter(F.col("genre").isNotNull())
    return top_k(
        genre_totals, ["userid"], [F.desc("n_ratings"), F.desc("total"), "genre"], k
    ).select(
        "userid",
        "rank",
        "genre",
        "n_ratings",
        (F.col("n_ratings") / F.col("user_count")).alias("share"),
        (F.col("total") / F.col("n_ratings")).alias("genre_mean"),
        (F.col("user_total") / F.col("user_count")).alias("user_mean"),
    )


def rating_sessions(ratings: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Group each user's distinct ratings into numbered sessions, splitting on gaps over `max_gap` seconds."""
    events = ratings.filter(has_valid_timestamp())

    def sessionize(df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("userid").orderBy("timestamp")
        start_flag = _session_start_flag(
            F.col("timestamp") - F.lag("timestamp").over(user_window), max_gap
        )
        return _aggregate_sessions(
            df.distinct().withColumn("session_no", F.sum(start_flag).over(user_window))
        )

    def sessionize_skewed(df: DataFrame) -> DataFrame:
        # Ratings in one `max_gap`-second time slot share a session, which can only continue from the preceding slot.
        df = df.withColumn("slot", F.floor(F.col("timestamp") / max_gap))
        slots = df.groupBy("userid", "slot").agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        )
        prev_slots = slots.select(
            "userid", (F.col("slot") + 1).alias("slot"), F.col("last").alias("previous")
        )
        start_flag = _session_start_flag(F.col("first") - F.col("previous"), max_gap)
        slots = slots.join(prev_slots, ["userid", "slot"], "left")
        slot_sessions = running_total(
            slots, ["userid"], ["slot"], start_flag, "session_no"
        )
        return _aggregate_sessions(
            skew_safe_join(df.distinct(), slot_sessions, ["userid", "slot"])
        )

    return per_key(
        events,
        hot_keys(events, "userid"),
        together=sessionize,
        spread=sessionize_skewed,
        n_rows=ratings.count(),
    )


def _session_start_flag(gap: Column, max_gap: int) -> Column:
    return F.when(gap <= max_gap, 0).otherwise(1)


def _aggregate_sessions(sessionized_ratings: DataFrame) -> DataFrame:
    return sessionized_ratings.groupBy(
        "userid", F.col("session_no").cast("int").alias("session_no")
    ).agg(
        F.min("timestamp").alias("start_timestamp"),
        F.max("timestamp").alias("end_timestamp"),
        F.count("*").alias("n_ratings"),
        F.count_distinct("movieid").alias("n_movies"),
        F.avg(F.when(is_rating_in_range(), F.col("rating"))).alias("mean_rating"),
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly active users and retention per cohort, defined by the month of a user's first rating."""
    active = (
        ratings.filter(has_valid_timestamp())
        .select("userid", epoch_month(F.col("timestamp")).alias("month"))
        .distinct()
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    return (
        active.withColumn("cohort", F.min("month").over(Window.partitionBy("userid")))
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", F.max("n_active").over(Window.partitionBy("cohort")))
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )
