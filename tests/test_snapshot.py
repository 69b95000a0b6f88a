"""Tests for merging changes into the snapshot."""

from __future__ import annotations

from datetime import date

import pytest

from cinelake.operators import merge
from cinelake.plans import snapshot
from cinelake.sources.versioned import VersionedTable
from tests.support import assert_rows

ROW_SCHEMA = "id long, title string, version long"
CHANGE_SCHEMA = "id long, title string, file_day date, line_id long"


def day(day_of_month):
    return date(2024, 3, day_of_month)


@pytest.mark.parametrize(
    ("update", "without_versions", "with_versions"),
    [
        (
            [(2, "c", 6), (3, "d", 6)],
            [(2, "c", 6), (3, "d", 6)],
            [(2, "c", 6), (3, "d", 6)],
        ),
        (
            [(2, "c", 6), (2, "c", 6), (2, "d", 7)],
            [(2, "c", 6), (2, "d", 7)],
            [(2, "d", 7)],
        ),
        ([(2, "old", 4)], [(2, "old", 4)], [(2, "b", 5)]),
        ([(2, None, 6), (None, "x", 6)], [(2, None, 6)], [(2, None, 6)]),
        ([], [(2, "b", 5)], [(2, "b", 5)]),
    ],
    ids=["replace and insert", "several versions", "older version", "nulls", "nothing"],
)
def test_upserts(spark, update, without_versions, with_versions):
    target_df = spark.createDataFrame([(1, "a", 5), (2, "b", 5)], ROW_SCHEMA)
    update = spark.createDataFrame(update, ROW_SCHEMA)
    assert_rows(merge.upsert(target_df, update), [(1, "a", 5), *without_versions])
    assert_rows(
        merge.upsert_versioned(target_df, update, ["version"]),
        [(1, "a", 5), *with_versions],
    )


def test_late_and_replayed_changesets_do_not_overwrite_newer_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    newer_df = spark.createDataFrame([(1, "new", day(2), 1)], CHANGE_SCHEMA)
    older_df = spark.createDataFrame(
        [(1, "old", day(1), 9), (2, "only", day(1), 8)], CHANGE_SCHEMA
    )
    for changes_df in (newer_df, older_df, older_df):
        snapshot.merge_changes(table, changes_df)
    assert_rows(table.read().select("id", "title"), [(1, "new"), (2, "only")])


def test_merge_preserves_extra_columns_and_quarantines_null_ids(spark, tmp_path):
    existing_rows = [(1, "a", 90), (1, "a", 90), (None, "lost", 1)]
    spark.createDataFrame(
        existing_rows, "id long, title string, runtime int"
    ).write.parquet(str(tmp_path / "imported"))
    table = VersionedTable(spark, str(tmp_path / "snapshot"))
    table.adopt(str(tmp_path / "imported"))
    updates_df = spark.createDataFrame(
        [("fi", "b", 2), ("sv", "cut", None)], "language string, title string, id long"
    )

    commit = snapshot.merge_without_versions(table, updates_df)
    assert commit.n_rejected == 2
    rejected_df = table.read_rejected(commit).select("title", "origin")
    assert_rows(rejected_df, [("cut", "changeset"), ("lost", "snapshot")])
    snapshot.merge_without_versions(table, updates_df)
    assert_rows(table.read(), [(1, "a", 90, None), (2, "b", None, "fi")])


class CrashingTable(VersionedTable):
    """Simulate a crash after the second version's rows are written but before they are committed."""

    def _publish(self, commit):
        if commit.number == 2:
            raise InterruptedError
        return super()._publish(commit)


def test_backfill_resumes_after_crash(spark, tmp_path):
    rows = [
        (1, "a", day(1), 1),
        (1, "b", day(2), 2),
        (2, "c", day(2), 3),
        (None, None, day(2), 4),
    ]
    changes_df = spark.createDataFrame(
        [*rows, (2, "d", day(4), 0), (3, "beyond", day(5), 9)], CHANGE_SCHEMA
    )
    with pytest.raises(InterruptedError):
        snapshot.backfill(
            CrashingTable(spark, str(tmp_path)), changes_df, day(1), day(4)
        )
    table = VersionedTable(spark, str(tmp_path))
    assert_rows(table.read().select("id", "title"), [(1, "a")])

    assert snapshot.backfill(table, changes_df, day(1), day(4)) == [day(2), day(4)]
    assert_rows(table.read().select("id", "title"), [(1, "b"), (2, "d")])
    assert_rows(
        snapshot.ledger(table),
        [(day(1), 1, 0, 1, 0, 1), (day(2), 3, 1, 1, 1, 2), (day(4), 1, 0, 0, 1, 2)],
    )

    last_commit = table.latest()
    assert snapshot.backfill(table, changes_df, day(1), day(4)) == []
    assert table.latest() == last_commit
