"""Tests for the run report, whose schema strings have no SQL reference query."""

from __future__ import annotations

from cinelake.quality import queries
from cinelake.schemas import RESULT_SCHEMAS, TABLE_SCHEMAS
from tests.support import ask, assert_rows


def test_run_report_includes_size_and_schema_of_every_dataset(spark, odd_dir):
    inputs = [
        (
            name,
            "input",
            ask(odd_dir, f"SELECT count(*) FROM {name}")[0][0],
            TABLE_SCHEMAS[name],
        )
        for name in ("movie_docs", "movie_links", "movie_catalog", "ratings")
    ]
    outputs = [
        (name, "output", n_rows, RESULT_SCHEMAS[name])
        for name, n_rows in ask(odd_dir, "FROM result_sizes")
    ]
    expected = [
        (*metadata, len(schema), schema.simpleString())
        for *metadata, schema in inputs + outputs
    ]
    assert_rows(queries.run_report(spark, odd_dir), expected)
