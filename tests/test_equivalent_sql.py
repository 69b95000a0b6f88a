"""Test that each query matches its reference SQL on the sample and edge-case datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cinelake.catalog import load_reference_sql, discover_queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if load_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Yield futures for the selected comparisons, run concurrently because small Spark jobs are mostly idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dirs[tables]),
            load_reference_sql(QUERIES_WITH_SQL[name]),
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
