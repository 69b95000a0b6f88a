"""Tests for readers and writers. The malformed lines and payloads are synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinelake.plans.landing import IngestionCounts, ingest_delivery
from cinelake.schemas import DOCUMENT_SCHEMA, LONG, TEXT, make_struct
from cinelake.sources import change_feed, changesets, delivery, id_lists, response_log
from cinelake.sources.jdbc import LogDatabase, database_url
from cinelake.sources.tables import literal_table, read_csv, read_table, write_csv
from cinelake.sources.versioned import VersionedTable
from tests.support import assert_rows, final_plan, table, write_files


def test_csv_round_trips_all_values_and_overwrites_existing_files(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a\r\nb",
        "a\nb",
        "\r",
        '"',
        '""',
        "a\\",
        '\\"',
        ",",
        "#x",
        "\\N",
        "null",
        "é🎬",
        "text",
    ]
    rows = [(text, number) for number, text in enumerate(texts)] + [(None, None)]
    schema = make_struct(text=TEXT, number=LONG)
    path = str(tmp_path / "table")
    write_csv(literal_table(spark, [("old", 0)], schema), path)
    assert write_csv(literal_table(spark, rows, schema), path) == len(rows)
    assert_rows(read_csv(spark, f"{path}/*.csv", schema), rows)


def test_non_table_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), write_files(tmp_path, {"notes.txt": "keep me"}))
    assert (tmp_path / "notes.txt").exists()


def test_ingestion_counts_every_line_and_overwrites_only_delivered_tables(
    spark, tmp_path
):
    first_delivery = {
        "links.csv": "movieId,imdbId,tmdbId\n1,007,5\n",
        "tags.csv": "userId,movieId,tag,timestamp\n9,9,old,9\n",
    }
    second_delivery = {
        "tags/a.csv": '\ufeffuserId,movieId,tag,timestamp\r\n1,2,"x,y",3\r\n\r\n1,2,"x,3\r\n1,2\r\n1,two,x,3',
        "tags/headless.csv": "1,2,x,3\n",
    }
    raw_dir = str(tmp_path / "raw")
    assert ingest_delivery(
        spark, write_files(tmp_path / "first", first_delivery), raw_dir
    )["links"] == IngestionCounts(1, 0, 1)
    assert_rows(read_table(spark, raw_dir, "user_tags"), [(9, 9, "old", 9)])
    with pytest.raises(FileNotFoundError):
        ingest_delivery(spark, str(tmp_path / "mistyped"), raw_dir)

    assert ingest_delivery(
        spark, write_files(tmp_path / "second", second_delivery), raw_dir
    )["tags"] == IngestionCounts(1, 4, 2)
    assert_rows(read_table(spark, raw_dir, "movie_links"), [(1, "007", 5)])
    assert_rows(read_table(spark, raw_dir, "user_tags"), [(1, 2, "x,y", 3)])
    quarantine_df = spark.read.parquet(f"{raw_dir}/quarantine/user_tags.parquet")
    assert_rows(
        quarantine_df.select(F.substring_index("file_name", "/", -1), "line", "reason"),
        [
            ("a.csv", '1,2,"x,3', "broken_quoting"),
            ("a.csv", "1,2", "wrong_field_count"),
            ("a.csv", "1,two,x,3", "not_a_number"),
            ("headless.csv", "1,2,x,3", "no_header"),
        ],
    )


def test_large_file_is_split_into_part_files_with_headers(spark, tmp_path):
    lines = [
        "tmdbId,movieId,imdbId",
        *(f"{movie + 100},{movie}," for movie in range(10)),
    ]
    lines_df = table(
        spark,
        "csv_lines",
        [
            ("links/all.csv", line_number, line)
            for line_number, line in enumerate(lines, 1)
        ],
    )
    delivery.write_delivery(lines_df, str(tmp_path), lines_per_file=4)
    assert len(list((tmp_path / "links").rglob("part-*"))) == 3
    accepted_df = delivery.accepted_rows(
        delivery.read_delivered_table(spark, str(tmp_path), "links")
    )
    assert_rows(accepted_df, [(movie, None, movie + 100) for movie in range(10)])


def test_changesets_are_selected_by_date_prefix_in_flat_and_partitioned_layouts(
    spark, tmp_path
):
    files = {
        "2024-02-29.json": '{"id": 1}\n',
        "2024-03-01.json": '{"id": 2, "keywords": {"keywords": []}}\n\n{"id": 3, "title": "cu',
        "day=2024-03-02/part-0.txt": '{"_fetched_at": "2024-03-02T02:00:00.000001", "id": 4}\n',
        "notes.txt": "not a changeset",
    }
    changesets_dir = write_files(tmp_path / "2020-01-01", files)
    march_df = changesets.read_changesets(spark, changesets_dir, "2024-03")
    assert len(march_df.inputFiles()) == 2
    assert_rows(
        march_df.select("id", F.dayofmonth("file_day"), "fetched_at"),
        [(2, 1, None), (None, 1, None), (4, 2, datetime(2024, 3, 2, 2, 0, 0, 1))],
    )
    assert changesets.read_changesets(spark, changesets_dir).count() == 4
    empty_df = changesets.read_changesets(spark, changesets_dir, "2025")
    assert empty_df.isEmpty()
    assert (
        empty_df.select(DOCUMENT_SCHEMA.names).schema.simpleString()
        == DOCUMENT_SCHEMA.simpleString()
    )


def test_reexport_overwrites_only_requested_day(spark, tmp_path):
    log_dir, changesets_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("log", "changesets", "quarantine")
    )
    evening = datetime(2024, 3, 1, 23)
    midnight = datetime(2024, 3, 2)
    response_log.append_to_log(
        table(spark, "fetch_log", [(9, 200, datetime(2020, 1, 1), '{"id": 9}')]),
        log_dir,
    )
    responses = [
        (1, 200, evening, '{"id": 1}'),
        (2, 200, midnight, '{"id": 2}'),
        (3, 404, midnight, '{"id": 3}'),
    ]
    response_log.append_to_log(
        table(spark, "fetch_log", responses), log_dir, reset=True
    )
    response_log.export_changesets(
        response_log.read_log(spark, log_dir), changesets_dir, quarantine_dir
    )

    late_responses = [
        (4, 200, evening, '{"id": 4}'),
        (5, 200, midnight, '{"id": 5}'),
        (6, 200, midnight, '{"id'),
    ]
    response_log.append_to_log(table(spark, "fetch_log", late_responses), log_dir)
    second_day_range = date(2024, 3, 2), date(2024, 3, 3)
    response_log.export_changesets(
        response_log.read_log(spark, log_dir),
        changesets_dir,
        quarantine_dir,
        *second_day_range,
    )

    exported_df = changesets.read_changesets(spark, changesets_dir)
    assert_rows(
        exported_df.select("id", F.dayofmonth("file_day")), [(1, 1), (2, 2), (5, 2)]
    )
    assert_rows(
        spark.read.parquet(quarantine_dir).select("tmdb_id", "content"), [(6, '{"id')]
    )
    assert_rows(
        response_log.read_log(spark, log_dir)
        .filter("content is null")
        .select("tmdb_id"),
        [(3,)],
    )


def test_failed_page_stops_feed_pagination(spark, tmp_path):
    def make_page(poll_id, day, page_number, status, *ids):
        results = ",".join(f'{{"id": {value}}}' for value in ids)
        return (
            poll_id,
            date(2024, 3, day),
            page_number,
            status,
            f'{{"results": [{results}], "total_pages": 4}}',
        )

    pages = [
        make_page(1, 1, 1, 200, 1, 2),
        make_page(1, 1, 2, 200, 2, 3),
        make_page(1, 1, 3, 500),
        make_page(1, 1, 4, 200, 4),
    ]
    pages_df = table(spark, "change_pages", [*pages, make_page(2, 2, 1, 200, 5)])
    changed_ids_df = change_feed.write_changed_ids(
        pages_df, str(tmp_path), date(2024, 3, 1)
    )
    assert_rows(changed_ids_df.drop("feed_day"), [(1, 1, 1), (2, 2, 1), (3, 1, 1)])
    assert sorted(
        "".join(path.read_text() for path in tmp_path.rglob("*.csv")).split()
    ) == ["1", "2", "2", "3"]


def test_truncated_line_in_id_export_is_ignored(spark, tmp_path):
    path = tmp_path / "ids.json.gz"
    path.write_bytes(
        gzip.compress(b'{"id": 1, "adult": false}\n{"id": 1}\n{"id": 23, "ad')
    )
    assert_rows(
        id_lists.distinct_ids(id_lists.read_id_export(spark, str(path))), [(1,)]
    )


def test_jdbc_read_pushes_down_status_and_half_open_date_range(spark):
    timestamps = [
        datetime(2024, 3, 9, 23, 59, 59, 999999),
        datetime(2024, 3, 10),
        datetime(2024, 3, 10, 3),
    ]
    responses = [
        (1, status, ts, "é" * 40_000)
        for ts in [*timestamps, datetime(2024, 3, 11)]
        for status in (200, 404)
    ]
    database = LogDatabase.new_table(database_url(spark))
    database.load(table(spark, "fetch_log", responses[2:3]))
    database.load(table(spark, "fetch_log", responses))
    result_df = database.read_successes(spark, date(2024, 3, 10), date(2024, 3, 11))
    assert_rows(result_df, [responses[2], responses[4]])
    assert "Filter (" not in final_plan(result_df)


def test_jdbc_read_balances_skewed_timestamps_across_partitions(spark):
    responses = [
        (1, 200, datetime(2024, 3, 10, 3, 0, i % 40), "{}") for i in range(400)
    ]
    database = LogDatabase.new_table(database_url(spark))
    database.load(table(spark, "fetch_log", responses))
    result_df = database.read_successes(spark, date(2024, 3, 1), date(2024, 4, 1))
    assert_rows(
        result_df.groupBy(F.spark_partition_id()).count(),
        [(partition_id, 50) for partition_id in range(8)],
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    first_commit = versioned_table.commit(spark.range(3), None)
    with pytest.raises(PySparkException):
        versioned_table.commit(
            versioned_table.read().select((F.col("id") % 0).alias("id")), first_commit
        )
    assert_rows(versioned_table.read(), [(0,), (1,), (2,)])
    versioned_table.commit(versioned_table.read().filter("id > 1"), first_commit)
    assert_rows(versioned_table.read(), [(2,)])
    assert versioned_table.read(first_commit).count() == 3


def test_versioned_table_can_be_moved(spark, tmp_path):
    VersionedTable(spark, str(tmp_path / "here")).commit(spark.range(2), None)
    new_path = (tmp_path / "here").rename(tmp_path / "over there")
    assert VersionedTable(spark, str(new_path)).read().count() == 2


def test_commit_from_stale_base_version_fails(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.commit(spark.range(1), None)
    with pytest.raises(FileExistsError):
        versioned_table.commit(spark.range(2), None)
    assert versioned_table.read().count() == 1
