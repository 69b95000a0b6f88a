"""Test that a single-process session can use the embedded database regardless of the working directory's file system."""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

import pytest

from cinelake import storage
from cinelake.sources import queries
from tests.support import assert_rows, table

# Synthetic responses; one payload is intentionally truncated.
RESPONSES = [
    (1, 200, datetime(2024, 3, 1, 9), '{"id": 1, "overview": "abc"}'),
    (2, 404, datetime(2024, 3, 3, 10), "gone"),
    (3, 200, datetime(2024, 3, 3, 15, 0, 0, 7), '{"id": 3, "overview": "é"}'),
    (4, 200, datetime(2024, 3, 3, 16), '{"id": 4, "over'),
]


@pytest.fixture
def log_dir(spark, tmp_path):
    table(spark, "fetch_log", RESPONSES).write.parquet(f"{tmp_path}/fetch_log.parquet")
    return str(tmp_path)


@pytest.fixture(params=["file", "viewfs"], autouse=True)
def working_folder_as_uri(request, spark, tmp_path_factory, monkeypatch):
    """Set the working directory to a file:// URI, or a viewfs:// URI that only Hadoop can open."""
    local_uri = tmp_path_factory.mktemp("work").as_uri()
    mount_table = f"mount{uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./work"
    hadoop_conf.set(link_key, local_uri)
    uri = {"file": local_uri, "viewfs": f"viewfs://{mount_table}/work"}[request.param]
    monkeypatch.setattr(storage, "shared_folder", lambda _: uri)
    yield
    hadoop_conf.unset(link_key)


def test_jdbc_scan_reads_last_two_days(spark, log_dir):
    expected = [
        (tmdb_id, fetched_at, content)
        for tmdb_id, _, fetched_at, content in RESPONSES[2:]
    ]
    assert_rows(queries.scan_log_jdbc(spark, log_dir), expected)
