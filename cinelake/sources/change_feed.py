"""Extract changed ids from the movie service's paginated change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from cinelake.functions.payloads import members, with_payload
from cinelake.functions.responses import succeeded
from cinelake.operators.joins import skew_safe_join
from cinelake.schemas import LONG, make_struct
from cinelake.sources.id_lists import read_daily_id_lists, write_daily_id_lists
from cinelake.storage import materialize

_PAGE_SCHEMA = make_struct(
    total_pages=LONG, results=ArrayType(make_struct(id=VariantType()))
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the valid `ids` and `total_pages` from each successful page that has a results array."""
    parsed = with_payload(pages.filter(succeeded()), "body").select(
        "walk_id", "feed_day", "page", *members(_PAGE_SCHEMA)
    )
    ids = F.array_compact(F.transform("results.id", _parse_id))
    return (
        parsed.filter(F.col("results").isNotNull())
        .withColumn("ids", ids)
        .drop("results")
    )


def _parse_id(value: Column) -> Column:
    """Cast a variant holding an integer or a string of digits to long; return null otherwise."""
    variant_type = F.schema_of_variant(value)
    is_valid = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & value.cast("string").rlike(r"\A\d+\z")
    )
    return F.when(is_valid, value.try_cast("long"))


def extract_paginated_ids(pages: DataFrame) -> DataFrame:
    """Return (walk_id, feed_day, id) rows from each poll's reachable pages, including duplicates.

    Pagination starts at page 1 and continues while the current page is valid and reports more pages.
    Two aggregations find the first page where it stops, which avoids sorting each poll's pages.
    """
    valid_pages = parse_pages(pages.filter(F.col("page") >= 1).distinct()).filter(
        F.col("total_pages").isNotNull()
    )
    page = F.col("page").cast("long")
    has_next_page = (F.col("stop") == page) & (F.col("total_pages") > page)
    last_pages = (
        valid_pages.withColumn("stop", F.explode(F.array(F.lit(1), page, page + 1)))
        .groupBy("walk_id", "stop")
        .agg(F.bool_or(has_next_page).alias("leads_on"))
        .filter(~F.col("leads_on"))
        .groupBy("walk_id")
        .agg(F.min("stop").alias("last_page"))
    )
    reachable_pages = skew_safe_join(
        valid_pages, last_pages, "walk_id", condition=page <= F.col("last_page")
    )
    return reachable_pages.select("walk_id", "feed_day", F.explode("ids").alias("id"))


def write_changed_ids(
    pages: DataFrame, folder: str, day: date | None = None
) -> DataFrame:
    """Write the id list for `day` (all days by default) and return one row per day and id.

    `n_mentions` counts the id's occurrences in the written list; `n_walks` counts the polls that returned it.
    """
    day_filter = F.lit(True) if day is None else F.col("feed_day") == F.lit(day)
    changed_ids = materialize(
        extract_paginated_ids(pages).filter(day_filter), "mentions"
    )
    write_daily_id_lists(changed_ids, folder)
    written_ids = read_daily_id_lists(pages.sparkSession, folder).filter(day_filter)
    id_counts = written_ids.groupBy("feed_day", "id").agg(
        F.count("*").alias("n_mentions")
    )
    poll_counts = changed_ids.groupBy("feed_day", "id").agg(
        F.count_distinct("walk_id").alias("n_walks")
    )
    return id_counts.join(poll_counts, ["feed_day", "id"])
