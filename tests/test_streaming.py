"""Tests that streaming jobs are idempotent when a micro-batch is replayed after a failure."""

from __future__ import annotations

from datetime import datetime
from random import Random
from statistics import fmean
from cinelake.sources.changesets import read_changesets
from cinelake.streaming import documents, ratings
from cinelake.streaming.corrections import score_corrections
from cinelake.streaming.runner import run_available_now, stream_table
from tests.support import assert_rows, collect_sorted_rows, settings, table

FIRST_RATINGS = [(1, 7, 2.0, 100), (2, 7, 4.0, 100), (3, 7, None, None)]
SECOND_RATINGS = [
    (1, 7, 5.0, 200),
    (2, 7, 1.0, 50),
    (2, 7, 4.0, 100),
    (3, 7, None, None),
]


def run_with_lost_commit(spark, base_dir, table_name, batches, job):
    """Run `job` after writing each batch, then delete the last commit and rerun to simulate crash recovery."""
    input_dir = str(base_dir / "inbox")
    for rows in batches:
        table(spark, table_name, rows).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        job(stream_table(spark, input_dir, table_name))
    (commit_file,) = base_dir.rglob(f"commits/{len(batches) - 1}")
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
    job(stream_table(spark, input_dir, table_name))
    assert commit_file.exists()


def test_rating_star_schema_is_idempotent_on_replay(spark, tmp_path):
    star_schema = ratings.RatingStar(spark, str(tmp_path))
    run_with_lost_commit(
        spark, tmp_path, "ratings", [FIRST_RATINGS, SECOND_RATINGS], star_schema.run
    )
    assert star_schema.rating.read().count() == 7
    assert_rows(
        star_schema.rating_time.read().select("timestamp"),
        [(50,), (100,), (200,), (None,)],
    )


def test_movie_scores_are_idempotent_on_replay(spark, tmp_path):
    scores = ratings.MovieScores(spark, str(tmp_path))
    run_with_lost_commit(
        spark, tmp_path, "ratings", [FIRST_RATINGS, SECOND_RATINGS], scores.run
    )
    assert_rows(scores.read(), [(7, 2, 4.5, 200)])


def test_movie_scores_are_independent_of_batching_and_state_bucketing(spark, tmp_path):
    rng = Random(1)
    ids = [-(2**63), -1, 0, 127, 128, 16_383, 16_384, 2**63 - 2, 2**63 - 1]
    rows = [
        (*rng.choices(ids, k=2), rng.choice([0.5, 3.3, 5.0]), rng.randint(1, 6))
        for _ in range(400)
    ]
    scores = ratings.MovieScores(spark, str(tmp_path))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        run_with_lost_commit(
            spark, tmp_path, "ratings", [rows[:100], [], rows[100:]], scores.run
        )
    latest_rows = {
        row[:2]: row for row in sorted(rows, key=lambda row: (row[3], row[2]))
    }.values()
    by_movie = {
        movie_id: list(zip(*(row[2:] for row in latest_rows if row[1] == movie_id)))
        for movie_id in ids
    }
    expected = [
        (movie_id, len(values), fmean(values), max(times))
        for movie_id, (values, times) in by_movie.items()
    ]
    assert_rows(scores.read(), expected)


def test_micro_batch_emits_only_incremental_corrections(spark, tmp_path):
    outputs = []

    def job(stream):
        run_available_now(
            score_corrections(stream),
            f"{tmp_path}/checkpoint",
            lambda df, _: outputs.append(collect_sorted_rows(df)),
        )

    initial_ratings = FIRST_RATINGS + [
        (user_id, 7, 3.0, 100) for user_id in range(4, 1000)
    ]
    run_with_lost_commit(
        spark, tmp_path, "ratings", [initial_ratings, SECOND_RATINGS * 50], job
    )
    assert outputs[1:] == [[(7, -1, -2.0, 100), (7, 1, 5.0, 200)]] * 2


def test_sparse_ids_share_compressed_state_buckets(spark, tmp_path):
    rows = [
        (user_idx << 20, movie_idx << 20, 3.0, 100)
        for user_idx in range(100)
        for movie_idx in range(20)
    ]
    scores = ratings.MovieScores(spark, str(tmp_path), n_cells=4)
    run_with_lost_commit(
        spark, tmp_path, "ratings", [rows[:1500], rows[500:]], scores.run
    )
    assert_rows(
        scores.read(), [(movie_idx << 20, 100, 3.0, 100) for movie_idx in range(20)]
    )
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    n_buckets, n_bytes = state_df.selectExpr(
        "count(*)", "sum(length(value.groupState.ratings))"
    ).first()
    assert n_buckets == 4 and n_bytes < 16 * len(rows)


def test_weekly_genre_stats_are_idempotent_on_replay(spark, tmp_path):
    weekly_stats = ratings.GenreWeeks(spark, str(tmp_path))
    catalog_df = table(spark, "movie_catalog", [(7, "Seven", "War")])
    batches = [FIRST_RATINGS, SECOND_RATINGS]
    run_with_lost_commit(
        spark,
        tmp_path,
        "ratings",
        batches,
        lambda stream: weekly_stats.run(stream, catalog_df),
    )
    assert_rows(weekly_stats.read().drop("week_start"), [("War", 5, 3.2)])


def test_fetch_health_is_idempotent_and_uses_fixed_state_partitions(spark, tmp_path):
    health = documents.FetchHealth(spark, str(tmp_path))
    noon = datetime(2024, 3, 9, 12)
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        run_with_lost_commit(
            spark,
            tmp_path,
            "fetch_log",
            [[(1, 200, noon, "")], [(1, 503, noon, None)]],
            health.run,
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
    assert_rows(health.read().drop("window_start"), [(2, 1, 0, 1, True)] * 4)
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == documents.WINDOW_STATE_PARTITIONS
    )
