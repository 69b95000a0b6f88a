"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

1. Compute LSH band keys and a packed b-bit signature from each text's MinHash values.
   Exact duplicates are collapsed into a single node.
2. Estimate the similarity of texts that share a band key from the bitwise difference of their signatures.
   Pairs that could still meet the threshold form candidate clusters.
3. Shuffle only the texts in those clusters, and verify each match against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm import batches
from cinelake.llm.batches import WordBatch
from cinelake.llm.columns import null_to_empty
from cinelake.llm.linking import find_matching_components
from cinelake.llm.working import prevent_broadcast, settle
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ranking import top_k
from cinelake.storage import materialize, release

# Approximate upper limit on the text in one block, which is compared by a single task.
BLOCK_BYTES = 4 << 20
# Number of shingles permuted per batch, sized to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `percent`. With the defaults, the LSH false negative rate is about 3e-6 at exactly 80%
    similarity and 2e-9 at 85%; a lower `percent` needs fewer `band_rows`. The signature filter drops
    a pair only if its estimated similarity is `safety` standard deviations below the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    band_rows: int = 6
    bits: int = 2
    safety: float = 5.5
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if self.permutations % 64 or not 0 < self.band_rows <= self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64 and fill at least one band"
            )
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.bits <= 8
        ):
            raise ValueError(
                "shingle_words must be positive, percent from 1 to 100 and bits from 1 to 8"
            )

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the lowest `bits` bits of each row's MinHash values into a signature, ordered by bit plane."""
        bit_planes = (
            minhashes.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
            & 1
        )
        return np.packbits(np.ascontiguousarray(bit_planes), axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random low-bit collisions."""
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / self.permutations / (1 - 0.5**self.bits)

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity at which a pair goes on to exact verification."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        return (
            self.percent / 100
            - self.safety
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )


def find_near_duplicates(
    documents: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (id, n_shingles, component_id, kept) for every row; other columns are ignored.

    `component_id` is the smallest id in the row's connected component, and `kept` flags the row with
    that id. A-Z is lowercased and texts are not truncated. A text shorter than a shingle becomes a
    single shingle; a null text or one without words has no shingles and never matches. Null ids sort
    last. Rows that share an id are evaluated on their own texts, and duplicate rows get the same result.
    """
    classes = _build_duplicate_classes(documents, method, id_column, text)
    return classes.select(
        F.col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns, deduplicated by id and text."""
    kept_keys = (
        _build_duplicate_classes(documents, method, id_column, text)
        .filter("kept")
        .select("key")
        .distinct()
    )
    rows = documents.select(
        F.struct("*").alias("row"), _row_key(id_column, text).alias("key")
    )
    tiebreaker = F.struct(
        *(F.col("row")[name] for name in documents.columns if name != text)
    )
    return _join_first_per_key(rows, kept_keys, tiebreaker.cast("string")).select(
        "row.*"
    )


def _join_first_per_key(
    rows: DataFrame, selected_keys: DataFrame, order: Column
) -> DataFrame:
    """Join the first row per `key` to `selected_keys`, deduplicating before the shuffle to avoid skew."""
    return top_k(rows, ["key"], [order], 1).join(
        prevent_broadcast(selected_keys), "key"
    )


def _row_key(id_column: str, text: str) -> Column:
    """Build a composite row key that handles null or duplicate ids and sorts by id with nulls last.

    All fields are nullable to match stored tables. Otherwise, joining to one would cast the key and reshuffle the text.
    """
    is_null_id = F.isnull(id_column)
    digest = F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32)).alias(
        "digest"
    )
    return F.struct(
        F.when(is_null_id, True).alias("no_id"),
        F.when(~is_null_id, F.col(id_column)).alias("id"),
        digest,
    )


def _build_duplicate_classes(
    documents: DataFrame, method: MinHashConfig, id_column: str, text: str
) -> DataFrame:
    rows = documents.select(
        _row_key(id_column, text).alias("key"), F.col(text).alias("text")
    )
    schema = f"{rows.select('key').schema.toDDL()}, n_shingles long, n_bytes long, bands array<long>, signature binary"
    signatures = materialize(
        rows.mapInArrow(partial(_compute_signatures, method=method), schema),
        "signatures",
    )
    with_digest = signatures.withColumn("digest", F.col("key.digest"))
    deduplicated = top_k(
        with_digest.filter(F.col("n_shingles") > 0), ["digest"], ["key"], 1
    )
    nodes = settle(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    components = _verify_candidates(
        _candidate_clusters(nodes, method), nodes, rows, method
    )
    labelled = nodes.join(prevent_broadcast(components), "node", "left").withColumn(
        "root", F.coalesce("component", "node")
    )
    canonical_keys = labelled.groupBy("root").agg(F.min("key").alias("leader"))
    canonical_by_digest = skew_safe_join(
        labelled, prevent_broadcast(canonical_keys), "root"
    ).select("digest", "leader")
    canonical_key = F.coalesce("leader", "key")
    classes = skew_safe_join(
        with_digest, prevent_broadcast(canonical_by_digest), "digest", "left"
    ).select(
        "key",
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )
    classes = settle(classes, "classes")
    release(signatures, nodes)
    return classes


def _candidate_clusters(nodes: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return (node, group) for nodes that match another node on a band key and pass the signature filter."""
    buckets = nodes.select(
        F.explode("bands").alias("group"), "node", F.lit(1).alias("weight")
    )
    signatures = nodes.select("node", F.col("signature").alias("payload"))
    make_matcher = partial(_make_signature_matcher, column="payload", method=method)
    clusters = find_matching_components(
        buckets, signatures, make_matcher, method.block_rows
    )
    roots = clusters.select("component").distinct().select("component", "component")
    return clusters.union(roots).toDF("node", "group")


def _verify_candidates(
    clusters: DataFrame, nodes: DataFrame, rows: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Verify matches within each candidate cluster by exact Jaccard similarity and return (node, component)."""
    weight = F.greatest("n_bytes", F.lit(BLOCK_BYTES // method.block_rows)).alias(
        "weight"
    )
    members = nodes.join(prevent_broadcast(clusters), "node").select(
        "key", "node", "group", weight, "signature"
    )
    texts = _join_first_per_key(rows, members, F.isnull("text"))
    texts = settle(
        texts.select(
            "node", "group", "weight", "signature", F.col("text").alias("payload")
        ),
        "texts",
    )
    payloads = texts.select("node", "payload", "signature")
    make_matcher = partial(_make_jaccard_matcher, method=method)
    components = find_matching_components(
        texts.select("group", "node", "weight"), payloads, make_matcher, BLOCK_BYTES
    )
    release(texts)
    return components


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit fingerprints of each text's distinct shingles, and per-text offsets."""
    words = WordBatch(texts, lower_ascii=True)
    # Zero-pad each text so that a short text yields one shingle and no shingle crosses a text boundary.
    text_starts = words.first[:-1] + np.arange(len(texts)) * length
    padded = np.zeros(len(words.starts) + len(texts) * length, np.uint64)
    padded[batches.ranges(text_starts, words.counts)] = words.prints()
    counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
    shingles = batches.window_fingerprints(padded, length)[
        batches.ranges(text_starts, counts)
    ]
    offsets = batches.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], batches.lengths_to_offsets(is_new[:-1])[offsets]


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Compute each set's minimum under each permutation, rehashed so that its low bits are independent."""
    multipliers = (
        batches.mix64(np.arange(1, permutations + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    minhashes = np.full(
        (len(offsets) - 1, permutations), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
        batch = slice(start, start + SHINGLE_BATCH_SIZE)
        values, set_starts = (
            shingles[batch].astype(np.uint32),
            batches.run_offsets(set_ids[batch])[:-1],
        )
        batch_minima = np.array(
            [
                np.minimum.reduceat(values * multiplier, set_starts)
                for multiplier in multipliers
            ]
        )
        batch_set_ids = set_ids[batch][set_starts]
        minhashes[batch_set_ids] = np.minimum(minhashes[batch_set_ids], batch_minima.T)
    return batches.mix64(minhashes.astype(np.uint64))


@batches.frees_memory
def _compute_signatures(
    rows: Iterable[pa.RecordBatch], method: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    n_bands = method.permutations // method.band_rows
    for batch in batches.split_batches(rows, "text", BLOCK_BYTES):
        shingles, offsets = shingle_sets(batch["text"], method.shingle_words)
        minhashes = compute_minhashes(shingles, offsets, method.permutations)
        bands = np.arange(1, n_bands + 1, dtype=np.uint64)
        for row in range(method.band_rows):
            bands = batches.combine_fingerprints(
                bands, minhashes[:, row * n_bands : (row + 1) * n_bands]
            )
        signatures = method.pack(minhashes)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": np.diff(offsets),
                "n_bytes": np.diff(batches.unpack(batch["text"])[1]),
                "bands": pa.ListArray.from_arrays(
                    row_offsets * n_bands, bands.ravel().view(np.int64)
                ),
                "signature": batches.pack(
                    signatures.ravel(), row_offsets * signatures[0].size
                ),
            }
        )


def _make_signature_matcher(
    table: pa.Table, column: str, method: MinHashConfig
) -> Callable:
    signatures = (
        batches.unpack(table[column])[0]
        .view(np.uint64)
        .reshape(len(table), method.bits, -1)
    )
    min_estimate = method.least_estimate()
    return (
        lambda left, right: method.estimate(signatures[left], signatures[right])
        >= min_estimate
    )


def _make_jaccard_matcher(table: pa.Table, method: MinHashConfig) -> Callable:
    signatures_match = _make_signature_matcher(table, "signature", method)
    shingles, offsets = shingle_sets(table["payload"], method.shingle_words)
    codes = batches.factorize(shingles)
    sizes = np.diff(offsets)
    in_left_set = np.zeros(len(codes), bool)

    def count_shared_shingles(left_row: int, right_rows: np.ndarray) -> np.ndarray:
        left_codes = codes[offsets[left_row] : offsets[left_row + 1]]
        in_left_set[left_codes] = True
        is_shared = in_left_set[
            codes[batches.ranges(offsets[right_rows], sizes[right_rows])]
        ]
        in_left_set[left_codes] = False
        return np.add.reduceat(
            is_shared,
            batches.lengths_to_offsets(sizes[right_rows])[:-1],
            dtype=np.int64,
        )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = np.flatnonzero(signatures_match(left, right))
        n_shared = np.zeros(len(left), np.int64)
        for start, end in pairwise(batches.run_offsets(left[pairs])):
            n_shared[pairs[start:end]] = count_shared_shingles(
                left[pairs[start]], right[pairs[start:end]]
            )
        return 100 * n_shared >= method.percent * (
            sizes[left] + sizes[right] - n_shared
        )

    return is_similar
