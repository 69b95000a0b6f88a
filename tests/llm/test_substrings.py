"""Test substring deduplication against a brute-force reference implementation."""

from __future__ import annotations

import pytest

from cinelake import storage
from cinelake.llm import substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    remove_repeated_windows,
    words,
)
from tests.support import assert_rows


def assert_matches_brute_force(spark, texts, min_words, first_words):
    deduped_df = substrings.remove_repeats(
        make_df(spark, list(enumerate(texts))), min_words, first_words
    )
    actual = [
        (words(row.text), row.n_words, row.n_removed)
        for row in sorted(deduped_df.collect())
    ]
    word_counts = [len(words(text)) for text in texts]
    assert actual == [
        (kept_words, n_words, n_words - len(kept_words))
        for kept_words, n_words in zip(
            remove_repeated_windows(texts, min_words), word_counts
        )
    ]


def test_deduplicates_passages_at_window_size_boundary(spark):
    at_threshold = random_text(1, 35)
    below_threshold = random_text(2, 34)
    window_words = words(random_text(3, 35))
    texts = [
        f"{at_threshold} {random_text(4, 9)} {below_threshold}",
        f"{below_threshold} {random_text(5, 9)} " + at_threshold.replace(" ", "\n\t"),
        at_threshold.upper(),
        " ".join(window_words),
        " ".join([*window_words[:-1], "other"]),
        " ".join(["other", *window_words[1:]]),
        f"{random_text(6, 50)} between {random_text(6, 50)}",
        "la " * 35,
        "lo " * 36,
        f"{'y' * 100}a {random_text(8, 34)}",
        f"{'y' * 100}b {random_text(8, 34)}",
        f"{random_text(7, 60_000)} {at_threshold}",
    ]
    assert_matches_brute_force(
        spark, texts + EDGE_CASE_TEXTS * 2, min_words=35, first_words=9
    )


def test_removes_dense_overlapping_repeats_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 900)
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 10)
    assert_matches_brute_force(
        spark,
        [random_text(seed, seed * 3, vocabulary=3) for seed in range(70)],
        9,
        first_words=3,
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a b c", 7, 8)] * 2 + [
        (None, " x\na b\tc  y\n", 7, 8),
        (None, None, None, None),
        (1, "a b", 7, 8),
    ]
    deduped_df = substrings.remove_repeats(
        make_df(spark, rows, "doc_id long, text string, key int, n_words int"), 3
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "key",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    expected = [(1, "", 7, 3, 3)] * 2 + [
        (None, " x\ny\n", 7, 5, 3),
        (None, None, None, 0, 0),
        (1, "a b", 7, 2, 0),
    ]
    assert_rows(deduped_df.drop("removed_spans"), expected)


def test_window_size_doubles_until_no_candidates_remain(spark):
    texts = [
        random_text(1, 31),
        random_text(1, 40),
        random_text(2, 8),
        random_text(2, 20),
        random_text(3, 99),
        None,
    ]
    longest_repeats_df = substrings.longest_repeats(
        make_df(spark, list(enumerate(texts)))
    )
    assert_rows(longest_repeats_df, list(enumerate([16, 16, 8, 8, 0, 0])))


def test_shared_folder_retains_only_final_spans(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    deduped_df = substrings.remove_repeats(
        make_df(spark, [(1, random_text(1, 40)), (2, random_text(1, 50))])
    )
    assert len(list(tmp_path.iterdir())) == 1
    assert_rows(deduped_df.select("doc_id", "n_removed"), [(1, 40), (2, 40)])


def test_accepts_empty_input_and_rejects_invalid_min_words(spark):
    assert substrings.remove_repeats(make_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        substrings.remove_repeats(make_df(spark, []), min_words=1)
