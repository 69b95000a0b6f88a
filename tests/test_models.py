"""Models outperform simple baselines on held-out data and handle edge-case rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.learning import queries as learning
from cinelake.learning.sentiment import score_review_sentiment
from cinelake.learning.tastes import cluster_users_by_genre
from cinelake.learning.topics import extract_movie_topics
from cinelake.recommend import backtest
from tests.support import ask, assert_rows, collect_sorted_rows, table

SPLIT_SQL = """
SELECT userid, movieid, rating,
       count(*) OVER (PARTITION BY userid) >= 5
       AND row_number() OVER (PARTITION BY userid ORDER BY timestamp DESC, movieid DESC) = 1 AS held_out
FROM current_ratings
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, sample_dir):
    """Only the sample dataset has learnable patterns. On edge-case data, models only need to produce valid output."""
    return data_dir == sample_dir


def relative_rmse(labels, predictions, baseline):
    labels = np.array(labels)
    return math.sqrt(
        ((labels - predictions) ** 2).sum() / ((labels - baseline) ** 2).sum()
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_ranked(entries, length):
    assert [rank for rank, *_ in entries] == list(range(1, length + 1))
    assert len({entry[1] for entry in entries}) == length
    scores = [entry[2] for entry in entries]
    assert all(map(math.isfinite, scores))
    assert scores == sorted(scores, reverse=True)


def test_cold_start_scores(spark, data_dir, learnable):
    examples = ask(
        data_dir,
        """SELECT movieid, avg(rating) FROM current_ratings JOIN movie_links USING (movieid)
           WHERE tmdbid IN (SELECT id FROM movie_docs) GROUP BY 1 HAVING count(*) >= 10""",
    )
    predictions_df = learning.cold_start_movie_score(spark, data_dir)
    assert_rows(
        predictions_df.drop("prediction"), [row for row in examples if row[0] % 5 == 0]
    )
    _, labels, predictions = zip(*collect_sorted_rows(predictions_df))
    assert all(0.5 <= prediction <= 5 for prediction in predictions)
    if learnable:
        assert (
            relative_rmse(
                labels,
                predictions,
                np.mean([label for movie, label in examples if movie % 5]),
            )
            <= 0.9
        )


def test_revenue_estimates(spark, data_dir, learnable):
    examples = ask(
        data_dir,
        """SELECT id, CASE WHEN coalesce(revenue, 0) <= 0 THEN 'unknown' WHEN id % 5 = 0 THEN 'held_out' END,
                  budget, CASE WHEN revenue > 0 THEN revenue END
           FROM movie_docs WHERE id IS NOT NULL AND budget > 0
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY revenue DESC NULLS LAST, budget DESC) = 1""",
    )
    rows = collect_sorted_rows(learning.revenue_model(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(row for row in examples if row[1])
    assert all(0 < row[4] < math.inf for row in rows)
    if learnable:
        labels, predictions = np.log(
            [row[3:] for row in rows if row[1] == "held_out"]
        ).T
        assert (
            relative_rmse(
                labels,
                predictions,
                np.log([row[3] for row in examples if not row[1]]).mean(),
            )
            <= 0.75
        )


def test_genre_predictions(spark, data_dir, learnable):
    movies = ask(data_dir, "SELECT DISTINCT ml_movie_id, ml_genre FROM movie_dimension")
    genres = group_by_key(
        ask(
            data_dir,
            "SELECT movieid, genre FROM movie_genres WHERE genre <> '(no genres listed)'",
        )
    )
    train_genre_counts = Counter(
        genre for movie, _ in movies if movie % 5 for genre in genres[movie]
    )
    expected = [
        (movie, "held_out" if genres[movie] else "unlabelled", text)
        for movie, text in movies
        if movie % 5 == 0 or not genres[movie]
    ]
    rows = collect_sorted_rows(learning.genre_from_text(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(expected)
    assert all(row[3] in train_genre_counts for row in rows)
    if learnable:
        top_genre = max(train_genre_counts, key=train_genre_counts.get)
        gains = [
            (row[3] in genres[row[0]]) - (top_genre in genres[row[0]])
            for row in rows
            if row[1] == "held_out"
        ]
        assert np.mean(gains) >= 0.15


def test_taste_clusters(spark, data_dir, learnable):
    counts = ask(
        data_dir,
        """WITH seen AS (SELECT DISTINCT userid, movieid, genre FROM ratings JOIN movie_genres USING (movieid)),
           regulars AS (SELECT userid, count(DISTINCT movieid) AS n FROM seen GROUP BY 1 HAVING n >= 5)
           SELECT userid, n, histogram(genre) FROM seen JOIN regulars USING (userid) GROUP BY ALL ORDER BY userid""",
    )
    rows = collect_sorted_rows(learning.user_taste_clusters(spark, data_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in counts]
    assert {row[2] for row in rows} <= set(range(8))

    genres = sorted({genre for row in counts for genre in row[2]})
    profiles = np.array(
        [
            [row[2].get(genre, 0) / sum(row[2].values()) for genre in genres]
            for row in counts
        ]
    )
    cluster_ids, assignments = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [
            profiles[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    if learnable:
        assert (
            assigned_distances.sum() / ((profiles - profiles.mean(axis=0)) ** 2).sum()
            <= 0.7
        )


def test_topic_shares_sum_to_one_for_every_movie_with_text(spark, odd_dir):
    movies_with_text = ask(
        odd_dir,
        r"""SELECT DISTINCT id FROM movie_docs
            WHERE id IS NOT NULL AND regexp_matches(concat(overview, reviews.results[1].content), '\w')""",
    )
    totals_df = learning.review_topics(spark, odd_dir).groupBy("tmdb_id").sum("share")
    assert_rows(totals_df, [(movie, 1.0) for (movie,) in movies_with_text])


def test_topics_align_with_genres_better_than_chance(spark, sample_dir):
    genres = group_by_key(
        ask(
            sample_dir,
            "SELECT DISTINCT tmdbid, genre FROM movie_links NATURAL JOIN movie_genres",
        )
    )
    top_topics_df = (
        learning.review_topics(spark, sample_dir)
        .groupBy("tmdb_id")
        .agg(F.max_by("topic", "share"))
    )
    movies, topics = zip(
        *(row for row in collect_sorted_rows(top_topics_df) if genres[row[0]])
    )

    def score_agreement(topics):
        topic_genres = group_by_key(
            (topic, genre)
            for topic, movie in zip(topics, movies)
            for genre in genres[movie]
        )
        return sum(max(Counter(names).values()) for names in topic_genres.values())

    rng = np.random.default_rng(0)
    assert score_agreement(topics) > max(
        score_agreement(rng.permutation(topics)) for _ in range(100)
    )


def test_topics_separate_synthetic_themes(spark):
    rng = np.random.default_rng(0)
    themes = ["sea", "war"]
    documents = [
        {
            "id": movie,
            "overview": " ".join(
                f"{themes[movie % 2]}{word}" for word in rng.integers(600, size=30)
            ),
        }
        for movie in range(600)
    ]
    rows = collect_sorted_rows(
        extract_movie_topics(table(spark, "movie_docs", documents), n_topics=2).filter(
            "share > 0.5"
        )
    )
    assert len(rows) == len(documents)
    assert (
        np.mean([terms.startswith(themes[movie % 2]) for movie, _, _, terms in rows])
        >= 0.95
    )


def test_finds_rare_term_topic_in_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    common = rng.permutation(np.arange(52_000).repeat(13)).reshape(-1, 260)
    rare = rng.permutation(np.arange(30).repeat(12)).reshape(-1, 12)
    texts = [
        " ".join(f"{prefix}{n}" for n in row)
        for prefix, rows in (("rare", rare), ("w", common))
        for row in rows
    ]
    documents_df = table(
        spark,
        "movie_docs",
        [{"id": movie, "overview": text} for movie, text in enumerate(texts)],
    )
    rows = collect_sorted_rows(
        extract_movie_topics(documents_df, n_topics=2).filter(
            f"share > 0.5 and tmdb_id < {len(rare)}"
        )
    )
    assert len(rows) == len(rare)
    assert all(terms.startswith("rare") for *_, terms in rows)


def test_taste_clusters_with_thousands_of_genres(spark):
    catalog_df = table(
        spark,
        "movie_catalog",
        [(movie, "", f"Camp{movie % 2}|Own{movie}") for movie in range(2500)],
    )
    ratings = [
        (user, (user + 2 * step) % 2500, 3.0, 1)
        for user in range(0, 2500, 25)
        for step in range(20)
    ]
    assignments_df, centroids_df = cluster_users_by_genre(
        table(spark, "ratings", ratings), catalog_df, n_clusters=2
    )
    assert assignments_df.selectExpr("userid % 2", "cluster").distinct().count() == 2
    assert_rows(centroids_df.groupBy("cluster").sum("share"), [(0, 1.0), (1, 1.0)])


def test_sentiment_uses_review_text_and_ignores_held_out_votes(spark):
    def make_doc(movie, vote, content):
        return {
            "id": movie,
            "vote_count": 1,
            "vote_average": vote,
            "reviews": {"results": [{"content": content}] * 2},
        }

    train_docs = [
        make_doc(1, 9.0, "A fine film"),
        make_doc(2, 2.0, "A dull film"),
        make_doc(3, 8.0, ""),
    ]
    eval_docs = [
        make_doc(5, 1.0, "Fine!"),
        make_doc(10, 9.0, "dull"),
        make_doc(15, 9.0, "new"),
        make_doc(6, 11.0, "dull"),
    ]
    scored_df = score_review_sentiment(
        table(spark, "movie_docs", train_docs + eval_docs)
    ).filter("role != 'train'")
    expected = [
        (5, "held_out", 1.0),
        (10, "held_out", -1.0),
        (15, "held_out", 0.0),
        (6, "unlabelled", -1.0),
    ]
    assert_rows(scored_df.select("movie_id", "role", F.signum("sentiment")), expected)


def test_backtest_metrics_match_hand_computed_values(spark):
    last_year, this_year = 10, 366 * 86_400
    ratings = [
        (1, 7, 5.0, last_year),
        (2, 7, 4.0, last_year),
        (2, 8, 4.0, last_year),
        (3, 7, 1.0, last_year),
    ]
    ratings += [
        (1, 8, 4.0, this_year),
        (3, 7, 5.0, this_year),
        (4, 8, 4.0, this_year),
        (4, 9, 4.0, this_year),
    ]
    history_df = backtest.get_earliest_ratings(table(spark, "ratings", ratings))
    rank_2_discount = 1 / math.log2(3)
    assert_rows(
        backtest.evaluate_recommendations(
            backtest.recommend_prior_year_popular(history_df), history_df
        ),
        [
            (1970, 2, 0, 0.0, 0.0, 0.0),
            (1971, 2, 2, 0.1, 0.75, (1 + rank_2_discount / (1 + rank_2_discount)) / 2),
        ],
    )
