"""An exact Jaccard similarity join that avoids comparing all pairs or collecting a set into one row."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ordering import add_row_numbers
from cinelake.storage import materialize

BITMAP_WORDS = 4
# Sets that share an item are salted into buckets (`lane`) of about this size before they are compared.
SETS_PER_LANE = 5_000
# For every this many items in a set, one extra prefix match is required before a pair is verified.
ITEMS_PER_EXTRA_MATCH = 32

_BITMAPS = [f"bits_{word}" for word in range(BITMAP_WORDS)]


class SimilarSets(NamedTuple):
    """The result of a set similarity join.

    `owners` (owner, set_id) maps each owner to its set. The set ID is the set's minimum owner, so
    duplicate sets are compared only once.

    `pairs` (set_a, set_b, n_shared, jaccard) contains each pair of similar sets once, plus a self-pair
    for each set with multiple owners.
    """

    owners: DataFrame
    pairs: DataFrame


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_shared: int = 1, min_size: int = 1
) -> SimilarSets:
    """Find all pairs of sets, given as (owner, item) rows, that meet both `min_jaccard` and `min_shared`.

    Two similar sets must share one of their rarest items (prefix filtering, Xiao et al. 2008), and
    their item bitmaps can differ in only a few bits (Sandes et al. 2020). Candidates that pass are
    verified by exact overlap. Identical sets are deduplicated by size and a 128-bit digest.
    """
    threshold = Fraction(str(min_jaccard))
    members = materialize(members.select("owner", "item").distinct(), "members")
    summaries = materialize(
        _summarize_sets(members).filter(F.col("size") >= max(min_size, min_shared)),
        "summaries",
    )
    dedup_keys = ["size", "digest_0", "digest_1"]
    sets = materialize(
        summaries.groupBy(*dedup_keys, *_BITMAPS).agg(
            F.min("owner").alias("set_id"), F.count("*").alias("n_owners")
        ),
        "sets",
    )
    owners = skew_safe_join(
        summaries, sets.select(*dedup_keys, "set_id"), dedup_keys
    ).select("owner", "set_id")

    members = members.withColumnRenamed("owner", "set_id")
    candidates = _generate_candidates(
        _ranked_items(members, sets), threshold, min_shared
    )
    verified = _verify_candidates(
        materialize(candidates, "candidates"), members, threshold, min_shared
    )
    self_pairs = sets.filter(F.col("n_owners") > 1).select(
        "set_id", "set_id", "size", F.lit(1.0)
    )
    return SimilarSets(owners, verified.union(self_pairs))


def _summarize_sets(members: DataFrame) -> DataFrame:
    bit = F.pmod(F.hash("item"), 64 * BITMAP_WORDS)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    return members.groupBy("owner").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"digest_{seed}")
            for seed in (0, 1)
        ),
        *(
            F.bit_xor(F.when(F.shiftright(bit, 6) == word, mask).otherwise(0)).alias(
                name
            )
            for word, name in enumerate(_BITMAPS)
        ),
    )


def _ranked_items(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each distinct set's items with their `position` by ascending frequency, plus the set's size and bitmap."""
    set_items = skew_safe_join(members, sets.select("set_id"), "set_id", "semi")
    frequencies = materialize(
        set_items.groupBy("item").agg(F.count("*").alias("frequency")), "frequencies"
    )
    ranked = add_row_numbers(
        skew_safe_join(set_items, frequencies, "item"),
        ["set_id"],
        ["frequency", "item"],
        "position",
    )
    return skew_safe_join(ranked, sets.select("set_id", "size", *_BITMAPS), "set_id")


def _min_overlap(share: Fraction, size: Column, min_shared: int) -> Column:
    return F.greatest(
        F.ceil(size * share.numerator / share.denominator), F.lit(min_shared)
    )


def _in_prefix(side: str, required_overlap: Column, extra_matches: Column) -> Column:
    """Return whether an item can be among the first 1 + `extra_matches` of `required_overlap` shared items."""
    return (
        F.col(f"position_{side}")
        <= F.col(f"size_{side}") - required_overlap + 1 + extra_matches
    )


def _generate_candidates(
    ranked: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return pairs (set_id_a, set_id_b) that pass the size, prefix and bitmap filters, with size_a <= size_b."""
    size_a, size_b = F.col("size_a"), F.col("size_b")
    overlap_share = threshold / (1 + threshold)

    def get_extra_matches(size: Column) -> Column:
        return F.least(
            F.floor(size / ITEMS_PER_EXTRA_MATCH), _min_overlap(threshold, size, 1) - 1
        )

    def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
        set_cols = ["set_id", "size", "position", *_BITMAPS]
        return df.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in set_cols}
        )

    size = F.col("size")
    max_prefix_length = (
        size - _min_overlap(threshold, size, min_shared) + 1 + get_extra_matches(size)
    )
    prefixes = materialize(
        ranked.filter(F.col("position") <= max_prefix_length), "prefixes"
    )
    n_salt_buckets = F.ceil(F.col("frequency") / SETS_PER_LANE)
    larger = suffix_columns(prefixes, "b").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
    )
    smaller = (
        suffix_columns(prefixes, "a")
        .filter(
            _in_prefix(
                "a",
                _min_overlap(overlap_share, 2 * size_a, min_shared),
                get_extra_matches(size_a),
            )
        )
        .withColumn("lane", F.pmod(F.xxhash64("set_id_a"), n_salt_buckets))
    )

    required_overlap = _min_overlap(overlap_share, size_a + size_b, min_shared)
    hamming_distance = sum(
        F.bit_count(F.col(f"{bits}_a").bitwiseXOR(F.col(f"{bits}_b")))
        for bits in _BITMAPS
    )
    is_candidate = (
        (
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("set_id_a") < F.col("set_id_b")))
        )
        & (hamming_distance <= size_a + size_b - 2 * required_overlap)
        & (required_overlap <= size_a)
        & _in_prefix("a", required_overlap, get_extra_matches(size_a))
        & _in_prefix("b", required_overlap, get_extra_matches(size_a))
    )
    return (
        skew_safe_join(
            larger, smaller.drop("frequency"), ["item", "lane"], condition=is_candidate
        )
        .groupBy("set_id_a", "set_id_b", "size_a", "size_b")
        .count()
        .filter(F.col("count") > get_extra_matches(size_a))
        .drop("count")
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    items_of_a = skew_safe_join(
        members.toDF("set_id_a", "item"), candidates, "set_id_a"
    )
    shared_items = skew_safe_join(
        items_of_a, members.toDF("set_id_b", "item"), ["set_id_b", "item"], "semi"
    )
    n_shared = F.col("n_shared")
    union_size = F.col("size_a") + F.col("size_b") - n_shared
    return (
        shared_items.groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .filter(n_shared >= _min_overlap(threshold, union_size, min_shared))
        .select("set_id_a", "set_id_b", n_shared, n_shared / union_size)
        .toDF("set_a", "set_b", "n_shared", "jaccard")
    )
