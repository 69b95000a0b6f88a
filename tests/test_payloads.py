"""Tests for well-formed JSON edge cases in the log-to-snapshot pipeline. The payloads are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cinelake.plans import snapshot
from cinelake.sources import change_feed, changesets, response_log
from cinelake.streaming.documents import apply_changesets
from tests.support import assert_rows, table, write_files

DAY = date(2024, 3, 1)
NOON = datetime(2024, 3, 1, 12)
DUPLICATE_KEYS_JSON = '{"id":2,"title":"old","x":{"k":1,"k":2},"title":"new"}'


def make_fetch_log(spark, *payloads, fetched_at=NOON):
    return table(
        spark,
        "fetch_log",
        [
            (tmdb_id, 200, fetched_at, payload)
            for tmdb_id, payload in enumerate(payloads)
        ],
    )


def test_duplicate_json_key_keeps_last_value_in_new_session(spark):
    parsed_df = response_log.parse_payloads(
        make_fetch_log(
            spark.newSession(), DUPLICATE_KEYS_JSON, "{'id':1}", '{"id":1,"x":NaN}'
        )
    )
    assert_rows(
        parsed_df.select("verdict", "title"),
        [("ok", "new"), ("malformed", None), ("malformed", None)],
    )


def test_duplicate_json_key_does_not_stop_feed_pagination(spark, tmp_path):
    pages_df = table(
        spark,
        "change_pages",
        [(1, DAY, 1, 200, '{"results":[{"id":7,"a":1,"a":2}],"total_pages":1}')],
    )
    assert_rows(
        change_feed.write_changed_ids(pages_df, str(tmp_path)).select("id"), [(7,)]
    )


def test_very_long_string_is_not_truncated(spark):
    content = F.concat(
        F.lit('{"id":1,"overview":"'), F.repeat("content", 21_000_000), F.lit('"}')
    )
    parsed_df = response_log.parse_payloads(
        make_fetch_log(spark, "x").withColumn("content", content)
    )
    assert_rows(parsed_df.select("verdict", F.length("overview")), [("ok", 21_000_000)])


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    changesets_dir = write_files(
        tmp_path,
        {
            "2024-03-01.json": '{"id":1,"crew":[{"job":"cut"}]}\n{"id":2,"runtime":9.5}\n{"i'
        },
    )
    inferred_df = changesets.read_changesets(spark, changesets_dir, schema=None)
    assert_rows(
        inferred_df.select("id", "crew.job", "runtime"),
        [(1, ["cut"], None), (2, None, 9.5), (None, None, None)],
    )
