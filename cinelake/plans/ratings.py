"""Validate, deduplicate and merge rating events into the current rating per user and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.csv_fields import cast_field, strip_carriage_return
from cinelake.functions.ratings import LIKED_RATING, invalid_reason, is_valid
from cinelake.operators.hot_keys import hot_keys, per_key
from cinelake.operators.ordering import explode_range
from cinelake.operators.ranking import max_row_per_key
from cinelake.schemas import TABLE_SCHEMAS
from cinelake.sources.tables import replace_table
from cinelake.sources.versioned import Commit, VersionedTable

_RATING_SCHEMA = TABLE_SCHEMAS["ratings"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking timestamp ties by highest rating."""
    return max_row_per_key(
        ratings.filter(is_valid()), ["userid", "movieid"], ["timestamp", "rating"]
    )


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the (userid, movieid) pairs whose current rating is at least `LIKED_RATING`."""
    return (
        current_ratings(ratings)
        .filter(F.col("rating") >= LIKED_RATING)
        .select("userid", "movieid")
    )


def validate_ratings(
    ratings: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write current ratings to `clean_path` and all other rows, with their verdict, to `quarantine_path`.

    Returns row, user and movie counts per verdict from the written tables. Row counts sum to the input row count.
    """
    hot_users = hot_keys(ratings, "userid")
    n_rows = ratings.count()
    clean_ratings = replace_table(
        per_key(ratings, hot_users, current_ratings, current_ratings, n_rows),
        clean_path,
    )
    invalid_ratings = ratings.withColumn("verdict", invalid_reason()).filter(
        F.col("verdict").isNotNull()
    )
    quarantined = replace_table(
        invalid_ratings.unionByName(
            _find_superseded_and_duplicates(ratings, clean_ratings, hot_users, n_rows)
        ),
        quarantine_path,
    )
    return (
        quarantined.unionByName(clean_ratings.withColumn("verdict", F.lit("current")))
        .groupBy("verdict")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("userid").alias("n_users"),
            F.count_distinct("movieid").alias("n_movies"),
        )
    )


def _find_superseded_and_duplicates(
    ratings: DataFrame, clean_ratings: DataFrame, hot_users: DataFrame, n_rows: int
) -> DataFrame:
    """Return valid non-current rows, labeling each distinct outdated row 'superseded' and all duplicates 'repeated'."""

    def aggregate_net_counts(deltas: DataFrame) -> DataFrame:
        aggregations = F.sum("change").alias("n_left"), (F.min("change") < 0).alias(
            "is_current"
        )
        return deltas.groupBy(*_RATING_SCHEMA.names).agg(*aggregations)

    increments = ratings.filter(is_valid()).withColumn("change", F.lit(1))
    decrements = clean_ratings.withColumn("change", F.lit(-1))
    net_counts = per_key(
        increments.unionByName(decrements),
        hot_users,
        aggregate_net_counts,
        aggregate_net_counts,
        2 * n_rows,
    )
    verdict = F.when(F.col("is_current") | (F.col("copy") > 1), "repeated").otherwise(
        "superseded"
    )
    return explode_range(net_counts, F.col("n_left"), "copy").select(
        *_RATING_SCHEMA.names, verdict.alias("verdict")
    )


def merge_rating_delivery(table: VersionedTable, lines: DataFrame) -> Commit:
    """Upsert a delivery of (file_name, line) rows into the current ratings and commit the result.

    Keeps the latest rating per user and movie. Ties prefer the higher rating, then the existing row.
    `outcome` records whether each row was inserted, updated or kept. Lines that do not have exactly
    four numeric fields, or that fail rating validation, go to the version's quarantine.
    """
    parent = table.latest()
    parsed = _parse_rating_lines(lines)
    candidates = parsed.filter(F.col("verdict").isNull()).select(
        *_RATING_SCHEMA.names, F.lit(False).alias("stored")
    )
    if parent:
        candidates = candidates.union(
            table.read(parent)
            .filter(is_valid())
            .select(*_RATING_SCHEMA.names, F.lit(True))
        )
    outcome = (
        F.when(F.col("winner.stored"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    merged = (
        candidates.groupBy("userid", "movieid")
        .agg(
            F.max(F.struct("timestamp", "rating", "stored")).alias("winner"),
            F.max("stored").alias("was_stored"),
        )
        .select(
            "userid",
            "movieid",
            "winner.rating",
            "winner.timestamp",
            outcome.alias("outcome"),
        )
    )
    rejected = parsed.filter(F.col("verdict").isNotNull()).select(
        "file_name", "line", "verdict"
    )
    return table.commit(merged, parent, rejected)


def _parse_rating_lines(lines: DataFrame) -> DataFrame:
    line = strip_carriage_return(F.col("line"))
    typed_columns = [
        cast_field(F.get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(_RATING_SCHEMA)
    ]
    n_parsed_fields = F.array_size(F.array_compact(F.array(*_RATING_SCHEMA.names)))
    is_malformed = (F.array_size("fields") != len(_RATING_SCHEMA)) | (
        n_parsed_fields != len(_RATING_SCHEMA)
    )
    return (
        lines.filter(~F.lower(line).isin("", ",".join(_RATING_SCHEMA.names)))
        .withColumn("fields", F.split(line, ","))
        .select(
            "file_name", "line", "fields", F.inline(F.array(F.struct(*typed_columns)))
        )
        .withColumn(
            "verdict", F.when(is_malformed, "malformed").otherwise(invalid_reason())
        )
    )
