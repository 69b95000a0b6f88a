"""End-to-end tests that build a small data lake from files and update it using only the CLI."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from cinelake.cli import main
from cinelake.plans import star
from cinelake.sources.id_lists import read_id_list
from cinelake.sources.versioned import VersionedTable
from cinelake.streaming.documents import ChangeMatches
from cinelake.streaming.ratings import MovieScores
from tests.support import ask, assert_rows, table, write_files

DELIVERY = {
    "movies.csv": 'movieId,title,genres\n1,"Tolvane, Too (1999)",Drama|War\n2,Quolth (2004),Comedy\n',
    "links.csv": "movieId,imdbId,tmdbId\n1,001,101\n2,002,102\n",
    "ratings.csv": "userId,movieId,rating,timestamp\n7,1,4.5,1546214400\n8,2,3.0,0\n",
}
KNOWN_MOVIE = ["--expect", "2", "Quolth (2004)", "Quolth"]


def run(command, *more, **options):
    return main(
        [command, *(f"--{name}={value}" for name, value in options.items()), *more]
    )


def responses(spark, path, day, titles_by_id):
    rows = [
        (
            tmdb_id,
            200,
            datetime(2024, 3, day),
            json.dumps({"id": tmdb_id, "title": title, "keywords": {"keywords": [{}]}}),
        )
        for tmdb_id, title in titles_by_id.items()
    ]
    table(spark, "fetch_log", rows).write.parquet(str(path))
    return path


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Return the root of a data lake after an initial load, a full build and one daily update."""
    root = tmp_path_factory.mktemp("lake")
    lake_dirs = {name: root / name for name in ("documents", "raw", "results")}
    export_dir = write_files(
        root / "export", {"ids.json": '{"id": 101}\n{"id": 102}\n'}
    )
    first_batch_dir = responses(
        spark, root / "first", 1, {101: "Working title", 999: "Not exported"}
    )
    second_batch_dir = responses(
        spark, root / "second", 2, {101: "Tolvane, Too", 102: "Quolth"}
    )

    assert (
        run("land", delivery=write_files(root / "delivery", DELIVERY), raw=root / "raw")
        == 0
    )
    assert (
        run(
            "initial-load",
            export=export_dir,
            responses=first_batch_dir,
            log=root / "log",
            documents=root / "documents",
        )
        == 0
    )
    assert run("full-build", *KNOWN_MOVIE, **lake_dirs) == 1
    assert run("append-log", responses=second_batch_dir, log=root / "log") == 0
    assert (
        run(
            "daily-update",
            *KNOWN_MOVIE,
            day="2024-03-02",
            log=root / "log",
            **lake_dirs,
        )
        == 0
    )
    return root


def test_daily_update_refreshes_result_tables(spark, lake):
    movies_df = star.read_result(spark, str(lake / "results"), "movies")
    assert_rows(
        movies_df.select("ml_movie_id", "title"), [(1, "Tolvane, Too"), (2, "Quolth")]
    )
    assert_rows(
        star.read_result(spark, str(lake / "results"), "movie_for_search").select(
            "tmdb_id"
        ),
        [(101,), (102,)],
    )
    assert {
        path.name for path in (lake / "results/rating_time.parquet").glob("year=*")
    } == {"year=1970", "year=2018"}


def test_check_not_empty_fails_for_missing_tables(lake, capsys):
    assert run("check-not-empty", results=lake / "results") == 0
    assert (
        run(
            "check-not-empty",
            "--tables",
            "movies",
            "rating",
            results=lake / "elsewhere",
        )
        == 1
    )
    assert capsys.readouterr().err.splitlines() == [
        "FAILED: movies has no rows",
        "FAILED: rating has no rows",
    ]


def test_check_titles_fails_on_mismatch_and_reports_movie_id(lake, capsys):
    assert (
        run(
            "check-titles",
            *KNOWN_MOVIE[:-1],
            "quolth",
            raw=lake / "raw",
            results=lake / "results",
        )
        == 1
    )
    assert "movie 2: expected the result title 'quolth'" in capsys.readouterr().err


def test_ask_runs_sql_on_result_tables(spark, lake, tmp_path):
    sql = "SELECT title, year FROM rating JOIN movies USING (ml_movie_id) JOIN rating_time USING (timestamp)"
    assert run("ask", results=lake / "results", sql=sql, output=tmp_path) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path)), [("Quolth", 1970), ("Tolvane, Too", 2018)]
    )


def test_publish_csv_exports_result_tables(spark, lake, tmp_path):
    assert run("publish-csv", results=lake / "results", output=tmp_path) == 0
    assert_rows(
        star.read_csv_result(spark, str(tmp_path), "rating"),
        [(7, 1, 1546214400, 4.5), (8, 2, 0, 3.0)],
    )


def test_named_query_runs_on_raw_zone(spark, lake, tmp_path):
    assert run("query", name="count_by_year", raw=lake / "raw", output=tmp_path) == 0
    assert_rows(spark.read.parquet(str(tmp_path)), [(1970, 1), (2018, 1)])


def test_merge_delivery_is_idempotent_for_ratings(spark, lake, tmp_path):
    ratings_table = VersionedTable(spark, str(tmp_path))
    for outcome in ("inserted", "kept"):
        assert (
            run(
                "merge-delivery",
                delivery=lake / "delivery",
                part="ratings",
                output=tmp_path,
            )
            == 0
        )
        assert_rows(ratings_table.read(), [(7, 1, 4.5, 1546214400, outcome)])
    rejected_df = ratings_table.read_rejected(ratings_table.latest())
    assert_rows(rejected_df.select("line", "verdict"), [("8,2,3.0,0", "bad_time")])


def test_backfills_new_snapshot_from_log(lake, tmp_path, capsys):
    assert run("refresh", documents=tmp_path) == 1
    assert run("export", log=lake / "log", documents=tmp_path) == 0
    assert (
        run("backfill", documents=tmp_path, first="2024-03-01", last="2024-03-31") == 0
    )
    assert run("refresh", documents=tmp_path) == 0
    assert capsys.readouterr().out.splitlines() == [
        "merged 2024-03-01",
        "merged 2024-03-02",
        "kept",
    ]


def test_change_feed_ids_are_listed_and_joined_to_fetches(spark, lake, tmp_path):
    day = date(2024, 3, 2)
    pages_dir = tmp_path / "pages"
    body = '{"results": [{"id": 101}, {"id": 103}], "total_pages": 1}'
    table(spark, "change_pages", [(1, day, 1, 200, body)]).write.parquet(str(pages_dir))
    assert run("changed-ids", pages=pages_dir, output=tmp_path / "ids", day=day) == 0
    assert_rows(read_id_list(spark, f"{tmp_path}/ids/feed_day={day}"), [(101,), (103,)])
    assert (
        run("stream-crawl", inbox=lake / "second", pages=pages_dir, output=tmp_path)
        == 0
    )
    matches_df = ChangeMatches(spark, f"{tmp_path}/matches").read()
    assert_rows(matches_df.select("id", "http_status"), [(101, 200), (103, None)])


def test_stream_ratings_updates_movie_scores(spark, lake, tmp_path):
    assert (
        run(
            "stream-ratings",
            inbox=lake / "raw/ratings.parquet",
            raw=lake / "raw",
            output=tmp_path,
        )
        == 0
    )
    assert_rows(
        MovieScores(spark, f"{tmp_path}/scores").read(), [(1, 1, 4.5, 1546214400)]
    )
    assert star.read_result(spark, f"{tmp_path}/star", "rating_time").count() == 2


def test_check_csv_validates_published_files(lake, tmp_path, capsys):
    paths = {"results": tmp_path, "catalog": lake / "delivery/movies.csv"}
    star_table_args = "--tables", "movies", "rating", "rating_time"
    assert (
        run("publish-csv", *star_table_args, results=lake / "results", output=tmp_path)
        == 0
    )
    assert run("check-csv", *KNOWN_MOVIE, **paths) == 1
    assert capsys.readouterr().err.splitlines() == [
        "FAILED: not_empty of movie_for_search, with 0 rows"
    ]
    assert run("publish-csv", results=lake / "results", output=tmp_path) == 0
    assert run("check-csv", *KNOWN_MOVIE, **paths) == 0


def test_builds_use_merged_deliveries_and_configured_time_zone(spark, lake, tmp_path):
    lake_dirs = {
        "documents": lake / "documents",
        "raw": tmp_path / "raw",
        "results": tmp_path / "results",
    }
    extra_delivery = {
        "ratings.csv": "userId,movieId,rating,timestamp\n9,2,1.0,1530403200\n",
        "movies.csv": "movieId,title,genres\n1,T,War\n",
    }
    assert run("land", delivery=lake / "delivery", raw=lake_dirs["raw"]) == 0
    assert (
        run(
            "rebuild",
            *KNOWN_MOVIE,
            deliveries=write_files(tmp_path / "more", extra_delivery),
            **lake_dirs,
        )
        == 0
    )
    assert run("full-build", *KNOWN_MOVIE, zone="America/New_York", **lake_dirs) == 0
    results_dir = str(lake_dirs["results"])
    assert_rows(
        star.read_result(spark, results_dir, "movies").select("ml_genre"),
        [("Comedy",), ("War",)],
    )
    summer_row = (2018, 6, 30, 20, 26, 7, 1, 1, 1.0, 1)
    winter_row = (2018, 12, 30, 19, 52, 1, 1, 1, 4.5, 1)
    assert_rows(
        star.aggregate_hourly_ratings(spark, results_dir), [summer_row, winter_row]
    )
