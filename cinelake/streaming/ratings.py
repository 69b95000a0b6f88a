"""Streaming jobs for ratings. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.analytics.genres import with_genres
from cinelake.functions.dates import epoch_date, epoch_year
from cinelake.functions.ratings import is_valid
from cinelake.plans import star
from cinelake.schemas import DATE, DOUBLE, LONG, RESULT_SCHEMAS, TEXT, make_struct
from cinelake.sources.tables import literal_table, table_path
from cinelake.sources.versioned import Commit, VersionedTable
from cinelake.storage import materialize, run_concurrently
from cinelake.streaming.corrections import (
    STATE_BUCKETS,
    TOTALS_SCHEMA,
    score_corrections,
)
from cinelake.streaming.runner import (
    BatchTable,
    filter_matching_partitions,
    run_available_now,
)


class RatingStar:
    """Incremental loader for the rating fact table and its time dimension."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self.rating = BatchTable(
            spark, table_path(folder, "rating"), RESULT_SCHEMAS["rating"]
        )
        self.rating_time = BatchTable(
            spark,
            table_path(folder, "rating_time"),
            RESULT_SCHEMAS["rating_time"],
            ["year"],
        )

    def run(self, ratings: DataFrame) -> None:
        """Append available rows of the `ratings` stream to the fact table and new timestamps to the dimension."""
        run_available_now(ratings, self._checkpoint, self.add)

    def add(self, ratings: DataFrame, batch_id: int) -> None:
        """Load one micro-batch. This operation is idempotent."""

        def update_time_dimension() -> None:
            join_key = F.struct("timestamp").alias("second")
            batch_keys = materialize(ratings.select(join_key).distinct(), "seconds")
            years = batch_keys.select(
                epoch_year(F.col("second.timestamp")).alias("year")
            )
            stored_keys = filter_matching_partitions(
                self.rating_time.read(before=batch_id), years, "year"
            ).select(join_key)
            # Filter stored timestamps to this batch's keys at read time to avoid shuffling historical data.
            matched_keys = materialize(
                stored_keys.join(batch_keys, "second", "semi"), "known"
            )
            new_timestamps = batch_keys.join(matched_keys, "second", "anti").select(
                "second.timestamp"
            )
            self.rating_time.write(star.rating_time(new_timestamps), batch_id)

        run_concurrently(
            self._spark,
            update_time_dimension,
            lambda: self.rating.write(star.rating(ratings), batch_id),
        )

    def monthly_sizes(self) -> DataFrame:
        """Count fact rows, distinct users and time dimension rows by month."""
        day = epoch_date(F.col("timestamp"))
        facts = self.rating.read().select(
            F.year(day).alias("year"), F.month(day).alias("month"), "user_id"
        )
        return (
            facts.withColumn("is_fact", F.lit(True))
            .unionByName(
                self.rating_time.read().select("year", "month"),
                allowMissingColumns=True,
            )
            .groupBy("year", "month")
            .agg(
                F.count("is_fact").alias("n_ratings"),
                F.count_distinct("user_id").alias("n_users"),
                F.count_if(F.col("is_fact").isNull()).alias("n_time_rows"),
            )
        )


class MovieScores:
    """Running rating count and mean per movie, based on each user's latest rating.

    The streaming state tracks which rating a new one replaces. Each batch therefore yields exact
    deltas for the score table, without rescanning or reaggregating historical ratings.
    """

    def __init__(self, spark: SparkSession, folder: str, n_cells: int = STATE_BUCKETS):
        self._spark = spark
        self._n_cells = n_cells
        self._checkpoint = f"{folder}/checkpoint"
        self._scores = VersionedTable(spark, f"{folder}/scores")

    def run(self, ratings: DataFrame) -> None:
        """Update the scores with the available rows in the `ratings` stream."""
        run_available_now(
            score_corrections(ratings, self._n_cells), self._checkpoint, self._correct
        )

    def read(self) -> DataFrame:
        """Return the scores as of the last committed batch."""
        mean_rating = (F.col("total") / F.col("n_users")).alias("mean_rating")
        return self._totals(self._scores.latest()).select(
            "movieid", "n_users", mean_rating, "last_timestamp"
        )

    def _totals(self, commit: Commit | None) -> DataFrame:
        return (
            self._scores.read(commit)
            if commit
            else literal_table(self._spark, [], TOTALS_SCHEMA)
        )

    def _correct(self, deltas: DataFrame, batch_id: int) -> None:
        parent = self._scores.latest()
        if parent and parent.notes["batch"] >= batch_id:
            # This batch is already committed, but Spark saves its streaming state only if the batch is executed.
            deltas.write.format("noop").mode("append").save()
            return
        totals = (
            deltas.union(self._totals(parent))
            .groupBy("movieid")
            .agg(F.sum("n_users"), F.sum("total"), F.max("last_timestamp"))
        )
        self._scores.commit(
            totals.toDF(*TOTALS_SCHEMA.names), parent, notes={"batch": batch_id}
        )


class GenreWeeks:
    """Count and mean of valid ratings by genre and week (Monday to Sunday, UTC).

    Each batch stores partial counts and sums, so late ratings update their week without streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        schema = make_struct(week_start=DATE, genre=TEXT, n_ratings=LONG, total=DOUBLE)
        self._sums = BatchTable(spark, f"{folder}/sums", schema)

    def run(self, ratings: DataFrame, catalog: DataFrame) -> None:
        """Aggregate the available rows in the `ratings` stream, looking up genres in the static `catalog`."""

        def aggregate_batch(valid_ratings: DataFrame, batch_id: int) -> None:
            week_start = F.trunc(epoch_date(F.col("timestamp")), "week").alias(
                "week_start"
            )
            movie_totals = valid_ratings.groupBy("movieid", week_start).agg(
                F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
            )
            movie_genre_totals = with_genres(movie_totals, catalog).withColumn(
                "genre", F.explode("genres")
            )
            self._sums.write(self._combine(movie_genre_totals), batch_id)

        run_available_now(ratings.filter(is_valid()), self._checkpoint, aggregate_batch)

    def read(self) -> DataFrame:
        """Return the current rating count and mean for each week and genre."""
        mean_rating = (F.col("total") / F.col("n_ratings")).alias("mean_rating")
        return self._combine(self._sums.read()).select(
            "week_start", "genre", "n_ratings", mean_rating
        )

    @staticmethod
    def _combine(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("week_start", "genre").agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total")
        )
