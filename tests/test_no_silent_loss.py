"""Tests that guard against silent data loss and stale data. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinelake.cli import main
from cinelake.plans import landing, star
from cinelake.sources import delivery
from cinelake.sources.versioned import VersionedTable
from tests.support import assert_rows, table, write_files


def test_ingestion_counts_every_line_and_treats_only_first_line_as_header(
    spark, tmp_path
):
    header = "movieId,title,genres"
    files = {
        "movies/empty.csv": [header],
        "movies/again.csv": [header, "1,A,War", header],
        "movies/late.csv": ["2,B,War", header, "3,C,War"],
        "ratings/misnamed.csv": ["user,movieId,score,time", "1,2,3.0,4"],
    }
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    delivery.write_delivery(table(spark, "csv_lines", rows), f"{tmp_path}/in")
    counts = landing.ingest_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/raw")
    assert counts["movies"] == landing.IngestionCounts(
        accepted=1, rejected=4, skipped=2
    )
    assert counts["ratings"] == landing.IngestionCounts(
        accepted=0, rejected=2, skipped=0
    )


def test_upsert_quarantines_malformed_lines(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"links.csv": 'movieId,imdbId,tmdbId\n1,01,5\n2,"open,6\nx,03,7\n4\n'},
    )
    links_table = VersionedTable(spark, f"{tmp_path}/links")
    rejected_df = links_table.read_rejected(
        landing.upsert_delivery_table(links_table, input_dir, "links")
    )
    assert_rows(links_table.read(), [(1, "01", 5)])
    assert_rows(
        rejected_df.select("reason"),
        [("broken_quoting",), ("not_a_number",), ("wrong_field_count",)],
    )


@pytest.mark.parametrize(
    "command",
    [
        "export --log {0}/typo --documents {0}/documents",
        "ask --results {0}/typo --sql select(1)",
        "publish-csv --results {0}/typo --output {0}/csv",
        "append-log --responses {0}/typo --log {0}/log",
        "merge-delivery --delivery {0}/typo --part links --output {0}/links",
    ],
)
def test_command_fails_on_missing_input_path(spark, tmp_path, capsys, command):
    assert main(command.format(tmp_path).split()) == 1
    assert "typo" in capsys.readouterr().err


@pytest.mark.parametrize(
    "publish, read",
    [(star.publish, star.read_result), (star.publish_csv, star.read_csv_result)],
)
def test_failed_publish_preserves_existing_table(spark, tmp_path, publish, read):
    facts_df = star.rating(table(spark, "ratings", [(1, 2, 3.0, 4)]))
    output_dir = str(tmp_path)
    publish(spark, {"rating": facts_df}, output_dir)
    with pytest.raises(PySparkException):
        publish(
            spark,
            {"rating": facts_df.withColumn("user_id", F.col("user_id") % 0)},
            output_dir,
        )
    assert_rows(read(spark, output_dir, "rating"), [(1, 2, 4, 3.0)])
    publish(
        spark,
        {"rating": read(spark, output_dir, "rating").withColumn("rating", F.lit(5.0))},
        output_dir,
    )
    assert_rows(read(spark, output_dir, "rating"), [(1, 2, 4, 5.0)])
