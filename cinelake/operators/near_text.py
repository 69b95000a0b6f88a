"""An exact similarity join for strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_safe_join

NUM_SEGMENTS = 8


def match_within_one_edit(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Match two (block, text) tables within one edit, returning distinct (block, wanted, known, distance) rows.

    A single edit affects only one segment of the reference text, leaving the prefix and suffix around
    it unchanged. Candidates are found by joining on a hash of that prefix and suffix, seven eighths of
    the text, and Levenshtein distance is computed only for those candidates.
    """
    reference = (
        reference.toDF("block", "known")
        .distinct()
        .withColumn("length", F.length("known"))
    )
    candidate_lengths = F.sequence(F.length("wanted") - 1, F.length("wanted") + 1)
    queries = (
        queries.toDF("block", "wanted")
        .distinct()
        .withColumn("length", F.explode(candidate_lengths))
    )
    candidates = skew_safe_join(
        reference.withColumn("remainder", _segment_deletion_hashes("known")),
        queries.withColumn("remainder", _segment_deletion_hashes("wanted")),
        ["block", "length", "remainder"],
    )
    return (
        candidates.select(
            "block",
            "wanted",
            "known",
            F.levenshtein("wanted", "known", 1).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _segment_deletion_hashes(text_col: str) -> Column:
    """Hash the prefix and suffix around each segment of `text_col`, with boundaries based on the `length` column."""
    length = F.col("length")
    boundaries = [
        F.floor(length * (segment / NUM_SEGMENTS)).cast("int")
        for segment in range(NUM_SEGMENTS + 1)
    ]
    hashes = [
        F.xxhash64(start, end, F.left(text_col, start), F.right(text_col, length - end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return F.explode(F.array_distinct(F.array(*hashes)))
