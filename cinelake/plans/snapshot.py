"""Merge and backfill changesets into the document snapshot.

Every merge commits a new snapshot version. Rows with a null id are counted and written to that
version's quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.payloads import payload_fields, json_type, with_payload
from cinelake.operators import merge
from cinelake.plans.folders import DocumentFolder
from cinelake.schemas import DATE, LONG, TEXT, TIME, make_struct
from cinelake.sources.changesets import EXTRAS, VERSION_COLUMNS
from cinelake.sources.tables import literal_table, read_parquet, write_parquet
from cinelake.sources.versioned import Commit, VersionedTable
from cinelake.storage import (
    materialize,
    run_concurrently,
    scratch_folder,
    working_tables,
)

STATUS_MERGED = "merged"
STATUS_KEPT = "kept"
STATUS_BOOTSTRAPPED = "bootstrapped"
LEDGER_SCHEMA = make_struct(
    file_day=DATE,
    n_lines=LONG,
    n_rejected=LONG,
    n_inserted=LONG,
    n_replaced=LONG,
    n_ids_after=LONG,
)

# Break version ties by choosing the lexicographically greatest line.
_TIEBREAK_COLUMNS = ["line"]
_OPTIONAL_COLUMNS = {"fetched_at": TIME, "line_id": LONG, "line": TEXT}


def merge_changes(snapshot: VersionedTable, changes: DataFrame) -> Commit:
    """Merge `changes` into the snapshot and commit, keeping only the latest version of each changed id.

    `changes` are documents with a `file_day` and optionally `fetched_at` and `line_id`. The
    snapshot stores each row's version, so the merge is idempotent and safe for late-arriving changesets.
    """
    parent = snapshot.latest()
    with working_tables():
        # Materialize documents parsed from text to avoid parsing them for both the merge and the quarantine.
        changes = _with_version_columns(
            materialize(changes, "changes") if "line" in changes.columns else changes
        )
        existing = (
            snapshot.read(parent)
            if parent
            else changes.drop(*_TIEBREAK_COLUMNS).limit(0)
        )
        merged = merge.upsert_versioned(
            _normalize_snapshot(existing, parent),
            changes,
            VERSION_COLUMNS,
            ties=_TIEBREAK_COLUMNS,
        )
        return _commit_snapshot(snapshot, parent, merged, changes)


def merge_without_versions(snapshot: VersionedTable, documents: DataFrame) -> Commit:
    """Upsert all distinct rows of `documents` by id without comparing versions, and commit the snapshot."""
    parent = snapshot.latest()
    existing = snapshot.read(parent) if parent else documents.limit(0)
    return _commit_snapshot(
        snapshot,
        parent,
        merge.upsert(_normalize_snapshot(existing, parent), documents),
        documents,
    )


def normalize_imported_snapshot(snapshot: VersionedTable) -> None:
    """Normalize an imported snapshot that has never been merged by applying an empty changeset."""
    if _needs_normalization(snapshot.latest()):
        merge_changes(
            snapshot,
            literal_table(snapshot.spark, [], make_struct(id=LONG, file_day=DATE)),
        )


def refresh_snapshot(folder: DocumentFolder, prefix: str | None = None) -> str:
    """Merge the changesets under `prefix` into the snapshot and return the refresh status.

    A prefix of None selects no changesets and '' selects all. If none match, nothing is written. A missing
    snapshot is bootstrapped from the changesets. Raises FileNotFoundError if neither is available.
    """
    has_snapshot = folder.snapshot.latest() is not None
    if prefix is not None and folder.has_changes(prefix):
        merge_changes(folder.snapshot, folder.read_changes(prefix))
        return STATUS_MERGED if has_snapshot else STATUS_BOOTSTRAPPED
    if has_snapshot:
        return STATUS_KEPT
    raise FileNotFoundError(
        f"{folder.root} has no snapshot and no changesets with the prefix {prefix!r}"
    )


def explode_extra_fields(documents: DataFrame) -> DataFrame:
    """Explode extra JSON fields into one row each, with type and value. Documents without extras keep one row."""
    if EXTRAS not in documents.columns:
        documents = documents.withColumn(EXTRAS, F.lit(None).cast(TEXT))
    extra_fields = F.explode_outer(payload_fields()).alias("member", "value")
    typed_fields = (
        with_payload(documents, EXTRAS)
        .select("id", "title", extra_fields)
        .withColumn("kind", json_type(F.col("value")))
    )

    def cast_value(data_type: str, *json_types: str) -> Column:
        return F.when(
            F.col("kind").isin(*json_types), F.try_variant_get("value", "$", data_type)
        )

    items = F.coalesce(
        cast_value("array<variant>", "array"),
        F.map_values(cast_value("map<string, variant>", "object")),
    )
    return typed_fields.select(
        "id",
        "title",
        "member",
        F.col("kind").alias("json_type"),
        cast_value("string", "string", "boolean").alias("text_value"),
        cast_value("double", "number").alias("number_value"),
        F.array_size(items).alias("n_items"),
    )


def snapshot_size(snapshot: VersionedTable) -> DataFrame:
    """Return one row with the row count, distinct id count and total votes; all null if there is no snapshot."""
    stats_schema = make_struct(n_rows=LONG, n_ids=LONG, total_votes=LONG)
    if snapshot.latest() is None:
        return literal_table(snapshot.spark, [(None, None, None)], stats_schema)
    total_votes = F.zeroifnull(F.sum("vote_count"))
    return (
        snapshot.read()
        .agg(F.count("*"), F.count_distinct("id"), total_votes)
        .toDF(*stats_schema.names)
    )


def backfill(
    snapshot: VersionedTable, changes: DataFrame, start_date: date, end_date: date
) -> list[date]:
    """Merge the unprocessed days from `start_date` through `end_date` in order and return their dates.

    Each day's ledger entry is committed atomically with its snapshot, so an interrupted run can
    safely be restarted.
    """
    spark = snapshot.spark
    parent = snapshot.latest()
    completed_days = [entry.file_day for entry in ledger(snapshot).collect()]
    file_day = F.col("file_day")
    changes = _with_version_columns(changes).filter(
        file_day.between(F.lit(start_date), F.lit(end_date))
        & ~file_day.isin(completed_days)
    )
    changes = materialize(changes, "changes")
    latest_versions = merge.get_latest_versions(
        changes, ["file_day", "id"], VERSION_COLUMNS, _TIEBREAK_COLUMNS
    )
    existing = snapshot.read(parent) if parent else latest_versions.limit(0)

    # Deduplicate the changes once and partition them by day so that each merge reads only one partition.
    staging_folder = scratch_folder(spark, "backfill")
    staged_changes = latest_versions.unionByName(
        changes.filter(F.col("id").isNull()), allowMissingColumns=True
    )
    entries, _ = run_concurrently(
        spark,
        lambda: _compute_ledger_entries(existing, changes),
        lambda: write_parquet(
            staged_changes.withColumn("_day", file_day),
            f"{staging_folder}/days",
            ["_day"],
        ),
    )
    for entry in entries:
        daily_changes = read_parquet(
            spark,
            f"{staging_folder}/days/_day={entry['file_day']}",
            staged_changes.schema,
        )
        merged = merge.apply_latest_versions(
            _normalize_snapshot(existing, parent),
            merge.drop_null_keys(daily_changes).drop(*_TIEBREAK_COLUMNS),
            VERSION_COLUMNS,
        )
        parent = _commit_snapshot(
            snapshot, parent, merged, daily_changes, {"ledger": entry}
        )
        existing = snapshot.read(parent)
    return [entry["file_day"] for entry in entries]


def ledger(snapshot: VersionedTable) -> DataFrame:
    """Return one row for each day that `backfill` has completed."""
    return snapshot.notes("ledger", LEDGER_SCHEMA)


def _compute_ledger_entries(
    existing: DataFrame, changes: DataFrame
) -> list[dict[str, Any]]:
    """Precompute each day's merge counts in one pass over the ids, assuming days are merged in order."""
    daily_counts = changes.groupBy("file_day").agg(
        F.count("*"), F.count("id"), F.count_distinct("id")
    )
    id_occurrences = merge.drop_null_keys(
        changes.select("id", "file_day").union(existing.select("id", F.lit(None)))
    )
    insert_day = F.when(F.bool_and(F.col("file_day").isNotNull()), F.min("file_day"))
    insert_days_by_id = id_occurrences.groupBy("id").agg(insert_day.alias("day"))
    daily_count_rows, insert_count_rows = run_concurrently(
        existing.sparkSession,
        daily_counts.collect,
        insert_days_by_id.groupBy("day").count().collect,
    )
    inserts_by_day = dict(insert_count_rows)
    n_ids = inserts_by_day.get(None, 0)
    entries = []
    for day, n_lines, n_lines_with_id, n_distinct_ids in sorted(daily_count_rows):
        n_inserted = inserts_by_day.get(day, 0)
        n_ids += n_inserted
        entry_values = (
            day,
            n_lines,
            n_lines - n_lines_with_id,
            n_inserted,
            n_distinct_ids - n_inserted,
            n_ids,
        )
        entries.append(dict(zip(LEDGER_SCHEMA.names, entry_values)))
    return entries


def _with_version_columns(changes: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name not in changes.columns
    }
    return changes.drop("arrived_at").withColumns(missing_columns)


def _needs_normalization(commit: Commit | None) -> bool:
    return commit is not None and not commit.notes.get("tidy")


def _normalize_snapshot(existing: DataFrame, commit: Commit | None) -> DataFrame:
    """Deduplicate an imported snapshot. Only imports can contain duplicates, so later merges skip this full shuffle."""
    return existing.distinct() if _needs_normalization(commit) else existing


def _commit_snapshot(
    snapshot: VersionedTable,
    parent: Commit | None,
    merged: DataFrame,
    changes: DataFrame,
    metadata: Mapping[str, Any] | None = None,
) -> Commit:
    inputs = [changes.withColumn("origin", F.lit("changeset"))]
    if _needs_normalization(parent):
        inputs.append(snapshot.read(parent).withColumn("origin", F.lit("snapshot")))
    combined_inputs = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs
    )
    return snapshot.commit(
        merged,
        parent,
        combined_inputs.filter(F.col("id").isNull()),
        {"tidy": True, **(metadata or {})},
    )
