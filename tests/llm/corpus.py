"""Synthetic test documents and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\u00a0b\u2003c",
    "Ünï 漢字 🎬\x00 it's",
    "x" * 5000,
]


def make_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from `rows` and a DDL schema."""
    return literal_table(spark, rows, StructType.fromDDL(schema)).repartition(3)


def random_text(seed: int, n_words: int, vocabulary: int = 1_000_000) -> str:
    """Generate `n_words` random words. With the default vocabulary size, different seeds share no bigrams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split()
    for i in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{seed}-{i}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(tokens: Sequence[str], length: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def remove_repeated_windows(
    texts: Sequence[str | None], length: int
) -> list[list[str]]:
    """Return each text's words, excluding those in any window that occurs more than once in the corpus."""
    window_counts = Counter(
        window for text in texts for window in sliding_windows(words(text), length)
    )
    remaining_words = []
    for tokens in map(words, texts):
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(tokens, length))
            if window_counts[window] > 1
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        remaining_words.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
    return remaining_words


def shingles(text: str | None, length: int) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return set(sliding_windows(tokens, length)) or (
        {tuple(tokens)} if tokens else set()
    )


def near_duplicate_clusters(texts: Sequence[str | None], length: int) -> list[int]:
    """Label each text with the lowest index in its connected component, linking pairs with Jaccard similarity >= 80%."""
    shingle_sets, cluster_ids = [shingles(text, length) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        n_shared = (
            len(shingle_sets[i] & shingle_sets[j])
            if cluster_ids[i] != cluster_ids[j]
            else 0
        )
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return (
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
        is not None
    )
