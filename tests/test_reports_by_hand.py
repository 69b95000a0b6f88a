"""Test each report on small boundary-case inputs against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from cinelake.catalog import discover_queries
from tests.odd_tables import write_tables
from tests.support import assert_rows

SECONDS_PER_DAY = 86_400
MIDNIGHT = datetime(2024, 3, 10)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given rows, leaving all other tables empty."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def make_document_with_keywords(tmdb_id, *keywords, **fields):
    return {
        "id": tmdb_id,
        "keywords": {"keywords": [{"name": keyword} for keyword in keywords]},
        **fields,
    }


def change(line_id, day, document, arrived_at=MIDNIGHT):
    return {
        "line_id": line_id,
        "file_day": date(2024, 3, day),
        "arrived_at": arrived_at,
        **document,
    }


def test_rating_statistics_use_each_users_current_rating(report):
    ratings = [
        (1, 7, 5.0, 1),
        (1, 7, 1.0, 9),
        (1, 7, 2.0, 9),
        (2, 7, 5.0, 4),
        (3, 7, 5.5, 4),
        (3, 9, 3.0, 4),
    ]
    result_df = report(
        "movie_rating_stats",
        ratings=ratings,
        movie_catalog=[(7, "A", None), (8, "B", None)],
    )
    assert_rows(
        result_df,
        [
            (7, "A", 2, 3.5, math.sqrt(4.5), 3.5, 4, 9),
            (8, "B", 0, None, None, None, None, None),
        ],
    )


def test_genre_affinity_breaks_ties_by_sum_then_name(report):
    ratings = [(1, 7, 2.0, 1), (1, 8, 4.0, 1), (1, 99, 3.0, 1)]
    result_df = report(
        "user_genre_affinity",
        ratings=ratings,
        movie_catalog=[(7, "", "a|B|C"), (8, "", "z")],
    )
    expected = [(1, "z", 4.0, 3.0), (2, "B", 2.0, 3.0), (3, "C", 2.0, 3.0)]
    assert_rows(result_df.select("rank", "genre", "genre_mean", "user_mean"), expected)


def test_gap_of_exactly_30_minutes_does_not_split_session(report):
    ratings = [
        (1, 7, 4.0, 10),
        (1, 7, 4.0, 10),
        (1, 8, 9.0, 1810),
        (1, 8, None, 3611),
        (1, 9, 1.0, 0),
    ]
    expected = [(1, 1, 10, 1810, 2, 2, 4.0), (1, 2, 3611, 3611, 1, 1, None)]
    assert_rows(report("rating_sessions", ratings=ratings), expected)


def test_cohorts_use_calendar_month_boundaries(report):
    ratings = [
        (1, 7, None, 31 * SECONDS_PER_DAY - 1),
        (1, 7, None, 31 * SECONDS_PER_DAY),
        (2, 7, 3.0, 1),
        (3, 7, 3.0, 31 * SECONDS_PER_DAY),
    ]
    january = date(1970, 1, 1)
    february = date(1970, 2, 1)
    expected = [
        (january, 0, 2, 2, 1.0),
        (january, 1, 1, 2, 0.5),
        (february, 0, 1, 1, 1.0),
    ]
    assert_rows(report("cohort_retention", ratings=ratings), expected)


def test_trends_compare_only_with_previous_calendar_month(report):
    ratings = [
        (1, 7, 3.0, 1),
        (2, 7, 3.0, 1),
        (3, 7, 3.0, 31 * SECONDS_PER_DAY),
        (1, 7, 3.0, 95 * SECONDS_PER_DAY),
    ]
    expected = [
        (date(1970, 1, 1), 1, 7, None, 2, 0, 2),
        (date(1970, 4, 1), 1, 7, None, 1, 0, 1),
    ]
    assert_rows(report("monthly_trending_movies", ratings=ratings), expected)


def test_timeline_rolling_window_includes_29_preceding_days(report):
    result_df = report(
        "movie_rating_timeline",
        ratings=[
            (1, 7, 1.0, 1),
            (1, 7, 2.0, 29 * SECONDS_PER_DAY),
            (1, 7, 4.5, 30 * SECONDS_PER_DAY),
        ],
    )
    assert_rows(
        result_df.drop("movieid", "day"),
        [(1, 1, 1.0, 1, 1.0), (1, 2, 1.5, 2, 1.5), (1, 3, 2.5, 2, 3.25)],
    )


def test_tags_are_lowercased_and_trimmed(report):
    tags = [
        (1, 7, " Sea ", 1),
        (1, 7, "sea", 2),
        (2, 7, "SEA", None),
        (2, 7, "s ea", 1),
        (2, 7, " ", 1),
    ]
    result_df = report(
        "top_tags_per_movie",
        user_tags=tags,
        movie_links=[(7, "", 1)],
        movie_docs=[make_document_with_keywords(1, "Sea ")],
    )
    assert_rows(result_df, [(7, 1, "sea", 2, True), (7, 2, "s ea", 1, False)])


def test_tag_asof_join_matches_rating_with_equal_timestamp(report):
    tags = [(1, 7, "t", ts) for ts in (4, 5, 8, None)]
    result_df = report(
        "tag_rating_asof",
        user_tags=tags,
        ratings=[(1, 7, 2.0, 5), (1, 7, 3.0, 5), (1, 7, 5.0, 9)],
    )
    expected = [(4, None, None), (5, 3.0, 5), (8, 3.0, 5), (None, None, None)]
    assert_rows(result_df.select("timestamp", "rating", "rated_at"), expected)


def test_author_stats_deduplicate_reviews(report):
    reviews = [{"author": "ann", "content": "It's 2 good"}] * 2 + [
        {"author": "ann"},
        {"author": "", "content": "x"},
    ]
    result_df = report(
        "review_author_stats",
        movie_docs=[{"id": 1, "reviews": {"results": reviews}}] * 2,
    )
    assert_rows(result_df, [("ann", 2, 1, 2.0, 4)])


def test_autocomplete_prefixes_are_limited_to_ten_characters(report):
    documents = [
        {"id": 1, "title": " Abcdefghijk", "vote_count": None},
        {"id": 2, "title": "A", "vote_count": 3},
    ]
    result_df = report("title_autocomplete", movie_docs=documents).filter(
        "length(prefix) not between 2 and 9"
    )
    assert_rows(
        result_df.drop("title"),
        [("a", 1, 2, 3), ("a", 2, 1, 0), ("abcdefghij", 1, 1, 0)],
    )


def test_keyword_cooccurrence_requires_at_least_two_documents(report):
    documents = [
        make_document_with_keywords(1, "a"),
        make_document_with_keywords(1, "B", "a"),
        make_document_with_keywords(2, "a", "B", "c"),
        make_document_with_keywords(3, "a"),
        make_document_with_keywords(4, "c"),
    ]
    assert_rows(
        report(
            "keyword_cooccurrence",
            movie_docs=[*documents, make_document_with_keywords(5)],
        ),
        [("B", "a", 2, 2, 3, 4 / 3)],
    )


def test_dense_core_prunes_until_all_nodes_meet_min_degree(report):
    core_edges = [(user, movie) for user in range(10) for movie in range(10)]
    peripheral_edges = [
        (user, movie) for user in range(20, 29) for movie in (*range(9), 50)
    ]
    result_df = report(
        "rating_dense_core",
        ratings=[(*pair, None, None) for pair in core_edges * 2 + peripheral_edges],
    )
    assert_rows(
        result_df,
        [
            (node_type, node_id, 10)
            for node_type in ("user", "movie")
            for node_id in range(10)
        ],
    )


def test_unmatched_movies_report_first_applicable_reason(report):
    links = [(1, "", None), (3, "", None), (4, "", 40), (5, "", 50)]
    catalog = [(n, "", "") for n in (2, 3, 4, 5)]
    result_df = report(
        "unmatched_movies",
        movie_links=links,
        movie_catalog=catalog,
        movie_docs=[{"id": 50}],
    )
    expected = [
        (1, "no_catalog_row"),
        (2, "no_link"),
        (3, "blank_link"),
        (4, "no_document"),
    ]
    assert_rows(result_df.select("movieid", "reason"), expected)


def test_identity_clusters_are_transitive_but_do_not_match_across_id_types(report):
    links = [(1, "", 10), (2, "07", 10), (3, "07", None), (4, "10", 7), (5, "", None)]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert_rows(report("movie_identity_clusters", movie_links=links), expected)


def test_rating_validation_applies_first_matching_rule(report):
    ratings = [(1, 7, None, 0), (1, 7, 0.0, 0), (1, 7, 0.5, 0)] + [
        (1, 7, 5.0, 1),
        (1, 7, 1.0, 2),
    ] * 2
    expected = [
        ("missing_rating", 1),
        ("off_scale", 1),
        ("bad_time", 1),
        ("repeated", 2),
        ("superseded", 1),
    ]
    assert_rows(
        report("validate_ratings", ratings=ratings).select("verdict", "n_rows"),
        [*expected, ("current", 1)],
    )


def test_reverting_to_previous_content_creates_new_version(report):
    titles = [(1, "draft"), (1, "a"), (2, "a"), (3, "b"), (5, "a")]
    changes = [
        change(line_id, day, {"id": 1, "title": title})
        for line_id, (day, title) in enumerate(titles)
    ]
    result_df = report("document_history", doc_changes=changes)
    versions_df = result_df.selectExpr(
        "version_no", "day(valid_from)", "day(valid_to)", "title"
    )
    assert_rows(versions_df, [(1, 1, 3, "a"), (2, 3, 5, "b"), (3, 5, None, "a")])


def test_change_is_late_only_if_newer_changeset_arrived_strictly_earlier(report):
    changes = [change(1, 2, {"id": 1}), change(2, 1, {"id": 1})]
    changes += [
        change(line_id, 1, {"id": tmdb_id}, MIDNIGHT + ONE_MICROSECOND)
        for line_id, tmdb_id in enumerate((1, 1, 2), 3)
    ]
    result_df = report("late_changeset_report", doc_changes=changes)
    assert_rows(
        result_df.select("n_lines", "n_late", "n_stale", "n_stale_ids"),
        [(4, 3, 2, 1), (1, 0, 0, 0)],
    )


def test_search_feed_delta_ignores_vote_only_changes(report):
    updated_docs = [
        make_document_with_keywords(1, "k", vote_count=9),
        make_document_with_keywords(2),
        make_document_with_keywords(3, "k", title="T"),
        make_document_with_keywords(4, "a", None, "b"),
    ]
    changes = [
        change(line_id, 1, document) for line_id, document in enumerate(updated_docs)
    ]
    result_df = report(
        "search_feed_delta",
        movie_docs=[make_document_with_keywords(n, "k") for n in (1, 2, 3)],
        doc_changes=changes,
    )
    expected = [(2, "delete", None), (3, "update", "k"), (4, "add", "a b")]
    assert_rows(result_df.select("tmdb_id", "action", "keywords"), expected)
