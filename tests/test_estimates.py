"""Test that sketch estimates are within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from cinelake.analytics import queries
from tests.support import ask, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_distinct_raters_per_genre_are_within_tolerance(spark, data_dir):
    exact_rows = ask(
        data_dir,
        """SELECT genre, coalesce(year(rated)::VARCHAR, 'all'), count(DISTINCT userid)
           FROM timed_ratings JOIN movie_genres USING (movieid) WHERE timestamp > 0
           GROUP BY genre, ROLLUP (year(rated))""",
    )
    estimates = collect_sorted_rows(queries.approx_distinct_raters(spark, data_dir))
    assert_close_counts(
        {row[:2]: row[2] for row in estimates}, {row[:2]: row[2] for row in exact_rows}
    )


def test_rolling_active_users_are_within_tolerance(spark, data_dir):
    exact_rows = ask(
        data_dir,
        """WITH visits AS (SELECT rated::DATE AS day, userid FROM timed_ratings WHERE timestamp > 0)
           SELECT day + later::INT, count(*) FILTER (later = 0) AS n, count(DISTINCT userid)
           FROM visits, range(28) days(later) GROUP BY 1 HAVING n > 0""",
    )
    estimates = collect_sorted_rows(
        queries.approx_rolling_active_users(spark, data_dir)
    )
    assert_close_counts(
        {row[:2]: row[2] for row in estimates}, {row[:2]: row[2] for row in exact_rows}
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_by_year = dict(
        ask(
            data_dir,
            """SELECT year(rated), list_sort(list(rated::DATE - released))
               FROM timed_ratings JOIN movie_links USING (movieid)
               JOIN (SELECT id, min(released) AS released FROM dated_documents GROUP BY id) ON id = tmdbid
               WHERE timestamp > 0 AND released IS NOT NULL GROUP BY 1""",
        )
    )
    estimates = collect_sorted_rows(
        queries.approx_rating_delay_quantiles(spark, data_dir)
    )
    assert {row[0]: row[1] for row in estimates} == {
        year: len(delays) for year, delays in delays_by_year.items()
    }
    for year, count, *quantiles in estimates:
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            lower_rank = bisect_left(delays_by_year[year], estimate)
            upper_rank = bisect_right(delays_by_year[year], estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.005) * count + 1
            assert upper_rank >= (probability - 0.005) * count - 1


def test_heavy_hitters_include_frequent_and_exclude_infrequent_movies(spark, data_dir):
    exact_rows = ask(
        data_dir,
        """SELECT year(rated) AS year, movieid, count(*), sum(count(*)) OVER (PARTITION BY year)
           FROM timed_ratings WHERE timestamp > 0 GROUP BY 1, 2""",
    )
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_heavy_movies(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, (estimate, reported_total) in estimates.items():
        count, total = exact_counts[key]
        assert reported_total == total
        assert count >= 0.005 * total >= abs(estimate - count)
