"""Build and publish the result tables: a ratings star schema, a search feed, and document child tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.dates import calendar_parts, release_parts
from cinelake.functions.documents import (
    KEYWORD_LIST,
    REVIEW_LIST,
    has_keywords,
    keyword_names,
    keyword_text,
)
from cinelake.operators.joins import lookup_join, skew_safe_join, spread
from cinelake.operators.merge import drop_null_keys
from cinelake.operators.ranking import max_row_per_key
from cinelake.schemas import RESULT_SCHEMAS
from cinelake.sources.tables import (
    read_csv,
    read_parquet,
    write_and_swap_table,
    table_path,
    write_csv,
    write_parquet,
)
from cinelake.storage import exists, materialize, run_concurrently

KEYWORD_CHARS_PER_TASK = 16_000_000

_PARTITION_COLUMNS = {"rating_time": ["year"]}


def join_movie_sources(
    links: DataFrame, documents: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join each link to its catalog row (title renamed to `catalog_title`) and all matching document rows."""
    linked_movies = links.join(
        catalog.withColumnRenamed("title", "catalog_title"), "movieid"
    )
    # Documents may have extra fields, so the link and catalog columns take precedence on name conflicts.
    return skew_safe_join(
        linked_movies.withColumnRenamed("tmdbid", "id"),
        documents.drop(*linked_movies.columns),
        "id",
    )


def movies(links: DataFrame, documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the movie dimension from MovieLens ids and genres and TMDB attributes. Duplicates are kept."""
    return join_movie_sources(links, documents, catalog).select(
        F.col("movieid").alias("ml_movie_id"),
        F.col("id").alias("tmdb_movie_id"),
        F.col("genres").alias("ml_genre"),
        *release_parts(F.col("release_date")),
        "budget",
        "revenue",
        "title",
        "vote_average",
        "vote_count",
    )


def rating(ratings: DataFrame) -> DataFrame:
    """Build the fact table, with one row per source rating event."""
    return ratings.select("userid", "movieid", "timestamp", "rating").toDF(
        *RESULT_SCHEMAS["rating"].names
    )


def rating_time(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Build the time dimension from distinct timestamps and their calendar parts. Only the key is shuffled."""
    return (
        ratings.select("timestamp")
        .distinct()
        .withColumns(calendar_parts(F.col("timestamp"), time_zone))
    )


def aggregate_keywords(documents: DataFrame) -> DataFrame:
    """Sort and concatenate the keyword text of each id's rows into `keywords`, skipping ids without keywords.

    Identical texts are pre-aggregated into counts, so the list collected per id is bounded by its output size.
    """
    text = F.when(F.size(keyword_names()) > 0, keyword_text())
    text_counts = (
        drop_null_keys(documents)
        .filter(has_keywords())
        .groupBy("id", text.alias("text"))
        .count()
    )
    repeated_texts = F.transform(
        F.sort_array(F.collect_list(F.struct("text", "count"))),
        lambda entry: F.array_repeat(entry["text"], entry["count"].cast("int")),
    )
    return text_counts.groupBy("id").agg(
        F.concat_ws(" ", F.flatten(repeated_texts)).alias("keywords")
    )


def with_aggregated_keywords(
    documents: DataFrame, chars_per_task: int = KEYWORD_CHARS_PER_TASK
) -> DataFrame:
    """Replace each row's `keywords` with the aggregated text for its id, dropping ids without keywords.

    The output per id is quadratic in its row count, while the input stays too small for Spark to
    split. Each id's rows are therefore salted into as many buckets as its output size requires.
    """
    docs = materialize(
        drop_null_keys(documents).withColumn("_draw", F.monotonically_increasing_id()),
        "rows",
    )
    n_buckets = F.least(
        "count", F.floor(F.col("count") * F.length("keywords") / chars_per_task) + 1
    )
    texts = aggregate_keywords(docs).join(docs.groupBy("id").count(), "id")
    texts = materialize(
        texts.select("id", "keywords", n_buckets.alias("_parts")), "texts"
    )
    salted_docs = skew_safe_join(docs.drop("keywords"), texts.drop("keywords"), "id")
    salted_docs = spread(
        salted_docs.withColumn("_part", F.pmod(F.xxhash64("_draw"), "_parts")),
        "id",
        "_part",
    )
    salted_texts = texts.select(
        "id",
        "keywords",
        F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"),
    )
    return salted_docs.join(salted_texts.hint("merge"), ["id", "_part"]).select(
        *documents.columns
    )


def movie_for_search(documents: DataFrame) -> DataFrame:
    """Build the search feed from the text fields of every document with keywords, linked or not.

    Documents with a unique id are transformed map-side. Only ids are shuffled to find the few
    duplicates, whose keywords are aggregated across their rows.
    """
    dup_ids = materialize(
        drop_null_keys(documents)
        .groupBy("id")
        .count()
        .filter("count > 1")
        .select("id"),
        "repeated",
    )
    unique_docs = skew_safe_join(
        drop_null_keys(documents).filter(has_keywords()), dup_ids, "id", "anti"
    )
    dup_docs = skew_safe_join(documents, dup_ids, "id", "semi")
    aggregated_docs = with_aggregated_keywords(
        dup_docs.select("id", "title", "keywords", "tagline", "overview")
    )
    feed = unique_docs.select(
        "id", "title", keyword_text().alias("keywords"), "tagline", "overview"
    )
    return feed.union(aggregated_docs.select(feed.columns)).withColumnRenamed(
        "id", "tmdb_id"
    )


def movie_keywords(documents: DataFrame) -> DataFrame:
    """Explode each document's keyword list into one row per keyword."""
    exploded = documents.select(
        F.col("id").alias("movie_id"), F.explode(KEYWORD_LIST).alias("keyword")
    )
    return exploded.select(
        "movie_id", F.col("keyword.id").alias("keyword_id"), "keyword.name"
    )


def movie_reviews(documents: DataFrame) -> DataFrame:
    """Explode each document's review list into one row per review, without truncating the content."""
    exploded = documents.select(
        F.col("id").alias("movie_id"), F.explode(REVIEW_LIST).alias("review")
    )
    return exploded.select(
        "movie_id",
        F.col("review.id").alias("review_id"),
        "review.author",
        "review.content",
    )


def denormalize_ratings(
    ratings: DataFrame, links: DataFrame, documents: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per rating with movie and time attributes, as input for recommenders.

    Documents are deduplicated by highest vote count to prevent join fan-out. Calendar parts are
    computed inline to avoid a join with the time dimension.
    """
    order_by = ["vote_count", "title", "release_date"]
    deduplicated_docs = max_row_per_key(drop_null_keys(documents), ["id"], order_by)
    movie_dim = movies(links, deduplicated_docs, catalog).select(
        "ml_movie_id",
        "tmdb_movie_id",
        "ml_genre",
        "title",
        "vote_count",
        "release_year",
    )
    calendar_columns = calendar_parts(F.col("timestamp"))
    facts = rating(ratings).withColumns(
        {name: calendar_columns[name] for name in ("year", "weekday")}
    )
    return lookup_join(
        facts, materialize(movie_dim, "dimension"), "ml_movie_id", "left"
    )


def build_document_results(
    links: DataFrame, documents: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Build the two result tables that depend on documents, keyed by table name."""
    return {
        "movies": movies(links, documents, catalog),
        "movie_for_search": movie_for_search(documents),
    }


def build_rating_results(
    ratings: DataFrame, time_zone: str = "UTC"
) -> dict[str, DataFrame]:
    """Build the two result tables that depend on ratings, keyed by table name. Calendar parts use `time_zone`."""
    return {"rating": rating(ratings), "rating_time": rating_time(ratings, time_zone)}


def publish(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Overwrite the Parquet result tables concurrently and return the number of rows written to each."""

    def publish_table(name: str) -> int:
        write_fn = partial(
            write_parquet, results[name], partition_by=_PARTITION_COLUMNS.get(name, ())
        )
        return write_and_swap_table(spark, table_path(folder, name), write_fn)

    return dict(
        zip(
            results,
            run_concurrently(
                spark, *(partial(publish_table, name) for name in results)
            ),
        )
    )


def read_result(
    spark: SparkSession, folder: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a result table published as Parquet."""
    return read_parquet(
        spark, table_path(folder, name), RESULT_SCHEMAS[name], missing_ok
    )


def publish_csv(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Overwrite the CSV tables and return their row counts, each verified by a read-back before the swap."""

    def write_and_verify(df: DataFrame, path: str) -> int:
        n_written = write_csv(df, path)
        n_read = read_csv(spark, path, df.schema).count()
        if n_read != n_written:
            raise OSError(f"wrote {n_written} rows to {path} but read {n_read} back")
        return n_written

    def publish_table(name: str) -> int:
        return write_and_swap_table(
            spark, f"{folder}/{name}.csv", partial(write_and_verify, results[name])
        )

    return dict(
        zip(
            results,
            run_concurrently(
                spark, *(partial(publish_table, name) for name in results)
            ),
        )
    )


def read_csv_result(
    spark: SparkSession, folder: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a result table published as CSV."""
    return read_csv(spark, f"{folder}/{name}.csv", RESULT_SCHEMAS[name], missing_ok)


def register_views(spark: SparkSession, folder: str) -> None:
    """Register a temp view for each result table published in `folder` and drop the views of missing ones."""
    published_names = [
        name for name in RESULT_SCHEMAS if exists(spark, table_path(folder, name))
    ]
    if not published_names:
        raise FileNotFoundError(f"there are no results in {folder}")
    for name in RESULT_SCHEMAS:
        if name in published_names:
            read_result(spark, folder, name).createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)


def ask(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against the result tables published in `folder`."""
    register_views(spark, folder)
    return spark.sql(sql)


def aggregate_hourly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate published ratings by calendar hour: distinct seconds, count, mean, and count with a matching movie."""
    facts, time_dim, movie_dim = (
        read_result(spark, folder, name) for name in ("rating", "rating_time", "movies")
    )
    movie_ids = movie_dim.select(
        "ml_movie_id", F.lit(True).alias("has_movie")
    ).distinct()
    per_second_totals = (
        skew_safe_join(facts, movie_ids, "ml_movie_id", "left")
        .groupBy("timestamp")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.count("has_movie").alias("n_known"),
        )
    )
    return (
        time_dim.join(per_second_totals, "timestamp")
        .groupBy(*time_dim.drop("timestamp").columns)
        .agg(
            F.count("*").alias("n_seconds"),
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            F.sum("n_known").alias("n_with_movie"),
        )
    )


# Rating activity by weekday and hour. Dimensions are deduplicated first to avoid double-counting ratings.
RATINGS_BY_HOUR_OF_WEEK = """
WITH linked AS (
    SELECT DISTINCT ml_movie_id, tmdb_movie_id AS tmdb_id FROM movies
), known AS (
    SELECT ml_movie_id, true AS searchable FROM linked SEMI JOIN movie_for_search USING (tmdb_id)
    UNION ALL
    SELECT ml_movie_id, false AS searchable FROM linked ANTI JOIN movie_for_search USING (tmdb_id)
)
SELECT weekday, hour,
       count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       avg(CASE WHEN rating BETWEEN 0.5 AND 5 THEN rating END) AS mean_rating,
       count(searchable) AS n_with_movie,
       count_if(searchable) AS n_searchable
FROM rating
JOIN rating_time USING (timestamp)
LEFT JOIN known USING (ml_movie_id)
GROUP BY weekday, hour
"""
