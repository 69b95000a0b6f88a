"""Analyze pending changesets: version history, merge impact and late arrivals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.documents import has_keywords, keyword_text
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import (
    drop_null_keys,
    get_latest_versions,
    exclude_updated_keys,
)
from cinelake.schemas import DOCUMENT_FIELDS
from cinelake.sources.changesets import VERSION_COLUMNS
from cinelake.storage import materialize


def get_change_date_range(changes: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest `file_day` in the changes."""
    return tuple(changes.agg(F.min("file_day"), F.max("file_day")).first())


def document_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 document history, with inclusive `valid_from` and exclusive `valid_to`.

    Only the latest record per id and day is used, and unchanged content does not create a new
    version. Each window partition therefore has at most one row per day, even for a hot key.
    """
    history_window = Window.partitionBy("id").orderBy("file_day")
    content = F.struct(*DOCUMENT_FIELDS)
    return (
        get_latest_versions(changes, ["id", "file_day"], _version_columns(changes))
        .withColumn("is_new", ~content.eqNullSafe(F.lag(content).over(history_window)))
        .filter("is_new")
        .select(
            "id",
            F.row_number().over(history_window).alias("version_no"),
            F.col("file_day").alias("valid_from"),
            F.lead("file_day").over(history_window).alias("valid_to"),
            *DOCUMENT_FIELDS[1:],
        )
    )


def get_snapshot_as_of(
    documents: DataFrame, history: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the versions valid at the end of `as_of_date`, falling back to `documents` for ids without one."""
    is_expired = F.coalesce(F.col("valid_to") <= F.lit(as_of_date), F.lit(False))
    active_versions = history.filter(
        (F.col("valid_from") <= F.lit(as_of_date)) & ~is_expired
    ).drop("version_no", "valid_to")
    return (
        exclude_updated_keys(documents, active_versions)
        .distinct()
        .unionByName(active_versions, allowMissingColumns=True)
    )


def snapshot_diff(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Dry-run the merge and return the change type and changed fields for each incoming id."""
    content = F.struct(*DOCUMENT_FIELDS)
    incoming = (
        drop_null_keys(changes)
        .groupBy("id")
        .agg(F.count("*").alias("n_lines"), _latest_by_version(changes, content))
    )
    existing = (
        _filter_affected_documents(documents, changes)
        .distinct()
        .groupBy("id")
        .agg(F.count("*").alias("n_stored"), F.first(content).alias("old"))
    )
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.col("new")[name].eqNullSafe(F.col("old")[name]), name)
            for name in DOCUMENT_FIELDS
        ),
    )
    change_type = (
        F.when(F.col("n_stored") == 0, "inserted")
        .when(F.col("n_stored") > 1, "conflict")
        .when(F.col("changed_fields") == "", "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(existing, "id", "left")
        .fillna({"n_stored": 0})
        .withColumn("changed_fields", changed_fields)
        .select(
            "id",
            "n_lines",
            "n_stored",
            change_type.alias("change_type"),
            "changed_fields",
        )
        .withColumn(
            "changed_fields",
            F.when(F.col("change_type") == "updated", F.col("changed_fields")),
        )
    )


def search_feed_delta(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the search index entries to add, update or delete once the changes are merged."""
    search_entry = F.when(
        has_keywords(),
        F.struct("title", keyword_text().alias("keywords"), "tagline", "overview"),
    )
    incoming = (
        drop_null_keys(changes)
        .groupBy("id")
        .agg(_latest_by_version(changes, search_entry))
    )
    # All existing entries equal the new one if and only if both the min and the max do.
    existing = (
        _filter_affected_documents(documents, changes)
        .groupBy("id")
        .agg(F.min(search_entry).alias("least"), F.max(search_entry).alias("greatest"))
    )
    new_entry = F.col("new")
    min_entry = F.col("least")
    max_entry = F.col("greatest")
    action = (
        F.when(new_entry.isNotNull() & min_entry.isNull(), "add")
        .when(new_entry.isNull() & min_entry.isNotNull(), "delete")
        .when((new_entry != min_entry) | (new_entry != max_entry), "update")
    )
    return (
        incoming.join(existing, "id", "left")
        .select(F.col("id").alias("tmdb_id"), action.alias("action"), "new.*")
        .filter(F.col("action").isNotNull())
    )


def count_late_changes(changes: DataFrame) -> DataFrame:
    """Count, per day, lines that arrived after any later-dated line (late) or after one with the same id (stale)."""
    arrivals = materialize(
        changes.groupBy("file_day", "id", "arrived_at").count(), "arrivals"
    )
    with_cutoffs = skew_safe_join(
        arrivals, _earliest_later_day_arrivals(arrivals, [], "late_after"), "file_day"
    )
    with_cutoffs = skew_safe_join(
        with_cutoffs,
        _earliest_later_day_arrivals(arrivals, ["id"], "stale_after"),
        ["id", "file_day"],
        "left",
    )
    is_late = F.col("arrived_at") > F.col("late_after")
    is_stale = F.col("arrived_at") > F.col("stale_after")
    return with_cutoffs.groupBy("file_day").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.sum("count").alias("n_lines"),
        F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("n_late"),
        F.sum(F.when(is_stale, F.col("count")).otherwise(0)).alias("n_stale"),
        F.count_distinct(F.when(is_stale, F.col("id"))).alias("n_stale_ids"),
    )


def _earliest_later_day_arrivals(
    arrivals: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Return the earliest arrival of any later day, per group and day. Window partitions have one row per day."""
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("file_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_arrivals = arrivals.groupBy(*keys, "file_day").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    return daily_arrivals.select(
        *keys,
        "file_day",
        F.min("first_arrival").over(later_days_window).alias(output_column),
    )


def _version_columns(changes: DataFrame) -> list[str]:
    return [
        column for column in (*VERSION_COLUMNS, "line") if column in changes.columns
    ]


def _latest_by_version(changes: DataFrame, value: Column) -> Column:
    return F.max_by(value, F.struct(*_version_columns(changes))).alias("new")


def _filter_affected_documents(documents: DataFrame, changes: DataFrame) -> DataFrame:
    changed_ids = materialize(
        drop_null_keys(changes).select("id").distinct(), "changed"
    )
    return skew_safe_join(documents.select(*DOCUMENT_FIELDS), changed_ids, "id", "semi")
