"""Substring deduplication: find and remove repeated passages by doubling the window length at each level.

A window of words can only repeat if all the shorter windows inside it do. The first level therefore
counts every short window in the corpus. Each later level counts windows of twice the length, but only
within the repeated spans found by the previous level, until no candidates remain or the target
length is reached.

Each level takes two shuffles. A block of documents sends each bucket one packed message with its distinct
fingerprints, so even a passage found in a third of all documents costs one entry per block. The buckets
then return the positions whose fingerprints occur more than once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, takewhile
from random import Random

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm import batches
from cinelake.llm.batches import WordBatch
from cinelake.llm.working import prevent_broadcast, settle
from cinelake.storage import release

# Per-task memory budget: bytes of text per block, or the approximate number of fingerprints per bucket.
BLOCK_BYTES = 4 << 20
BUCKET_WINDOWS = 500_000
BYTES_PER_WORD = 6
# Buckets are hash-partitioned, so use several per partition to limit skew.
BUCKETS_PER_PARTITION = 4

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_KEY_TYPE = "struct<id: long, text: long>"
# One message per block also carries the metadata needed to convert the block's positions back into spans.
_LAYOUT_TYPE = f"struct<keys: array<{_KEY_TYPE}>, first: binary, repeated: binary>"


def remove_repeats(
    documents: DataFrame,
    min_words: int = 35,
    first_words: int = 9,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document. Repeats are detected on the original
    input. Returns all rows and columns, with `text` deduplicated, plus n_words, n_removed and removed_spans
    (zero-based word positions, end exclusive; spans may overlap), replacing columns with those names.
    Each word is removed along with its trailing whitespace; everything else is preserved.

    Null and empty texts have no words and pass through. Ids may be null or duplicated, and duplicate rows
    count as repeats of each other. Texts are never truncated. The last level compares 64-bit fingerprints
    within buckets chosen by separate hash bits, giving fewer than one false positive per 10^13 windows.
    """
    lengths = [
        *takewhile(lambda length: length < min_words, _doubling_lengths(first_words)),
        min_words,
    ]
    *intermediate_spans, spans = dict(
        _iter_spans_by_length(documents, lengths, min_words, id_column, text)
    ).values()
    release(*intermediate_spans)
    row_without_text = F.struct("*").withField(
        text, F.when(F.col(text).isNotNull(), "")
    )
    keyed = documents.select(
        row_without_text.alias("row"),
        F.col(text).alias("text"),
        _row_key(id_column, text).alias("key"),
    )
    with_spans = keyed.join(prevent_broadcast(spans), "key", "left")
    with_spans = with_spans.select(
        "row", F.coalesce("spans", F.array()).alias("spans"), "text"
    )
    deduplicated = with_spans.mapInArrow(
        _remove_spans, f"{with_spans.schema.toDDL()}, n_words long, n_removed long"
    )
    row = (
        F.col("row")
        .withField(text, F.when(F.col("row")[text].isNotNull(), F.col("text")))
        .withField("n_words", F.col("n_words"))
        .withField("n_removed", F.col("n_removed"))
        .withField("removed_spans", F.col("spans"))
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def longest_repeats(
    documents: DataFrame,
    first_words: int = 8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (id, repeat_words) for every row, to help tune `min_words`.

    Doubles the window length from `first_words` until no candidates remain. repeat_words is the largest
    of these lengths at which the text has a window that also occurs elsewhere, or 0 if there is none.
    """
    levels = _iter_spans_by_length(
        documents, _doubling_lengths(first_words), first_words, id_column, text
    )
    repeat_lengths = reduce(
        DataFrame.union,
        (
            spans.select("key", F.lit(length).alias("length"))
            for length, spans in levels
        ),
    )
    max_lengths = repeat_lengths.groupBy("key").agg(F.max("length").alias("length"))
    keyed = documents.select(
        F.col(id_column).alias("id"), _row_key(id_column, text).alias("key")
    )
    return (
        keyed.join(max_lengths, "key", "left")
        .select("id", F.zeroifnull("length"))
        .toDF(id_column, "repeat_words")
    )


def _doubling_lengths(first: int) -> Iterator[int]:
    return (max(first, 1) << level for level in count())


def _row_key(id_column: str, text: str) -> Column:
    """Build a join key that handles null or duplicate ids and distributes identical texts across tasks."""
    return F.struct(F.xxhash64(id_column).alias("id"), F.xxhash64(text).alias("text"))


def _iter_spans_by_length(
    documents: DataFrame,
    lengths: Iterable[int],
    min_words: int,
    id_column: str,
    text: str,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its (key, spans): spans of at least `min_words` words in which all windows repeat.

    Levels below `min_words` are prefilters, whose short fingerprints allow a few false positives
    but no false negatives. Stops after the first level that finds no spans.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = documents.select(
        _row_key(id_column, text).alias("key"), F.col(text).alias("text")
    )
    n_words = (
        candidates.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / BYTES_PER_WORD
    spans = None
    for length in lengths:
        if length < 2:
            raise ValueError("a window needs at least two words")
        if spans is not None:
            next_candidates = settle(
                candidates.select("key", "text").join(prevent_broadcast(spans), "key"),
                "candidates",
            )
            release(candidates)
            candidates = next_candidates
        buckets = max(
            BUCKETS_PER_PARTITION * n_partitions, math.ceil(n_words / BUCKET_WINDOWS)
        )
        spans = settle(_repeated_spans(candidates, length, min_words, buckets), "spans")
        yield length, spans
        n_words = (
            spans.select(F.inline("spans"))
            .agg(F.sum(F.col("end") - F.col("start")))
            .first()[0]
        )
        if not n_words:
            break
    release(candidates)


def _repeated_spans(
    candidates: DataFrame, length: int, min_words: int, buckets: int
) -> DataFrame:
    entry_dtype = np.dtype(
        [("print", "<u8" if length >= min_words else "<u4"), ("place", "<u4")]
    )
    emit_fingerprints = partial(
        _emit_window_fingerprints, length=length, buckets=buckets, entry=entry_dtype
    )
    # Positions are relative to the start of a block, so sort to ensure a retried task builds the same blocks.
    return (
        candidates.sortWithinPartitions("key.id", "key.text")
        .mapInArrow(
            emit_fingerprints,
            f"bucket long, block long, entries binary, layout {_LAYOUT_TYPE}",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _find_repeated_positions(messages, entry_dtype),
            f"block long, places binary, layout {_LAYOUT_TYPE}",
        )
        .groupBy("block")
        .applyInArrow(
            lambda matches: _merge_windows_into_spans(matches, length, min_words),
            f"key {_KEY_TYPE}, spans {_SPANS_TYPE}",
        )
        .distinct()
    )


def _span_bounds(spans: pa.Array, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of all spans as batch-relative word offsets."""
    doc_offsets = np.repeat(words.first[:-1], spans.value_lengths().to_numpy())
    starts, ends = spans.flatten().flatten()
    return doc_offsets + starts.to_numpy(), doc_offsets + ends.to_numpy()


@batches.frees_memory
def _emit_window_fingerprints(
    rows: Iterable[pa.RecordBatch], length: int, buckets: int, entry: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Emit one message per block and bucket with each distinct candidate window's fingerprint and first position."""
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(
        batches.split_batches(rows, "text", BLOCK_BYTES)
    ):
        words = WordBatch(block["text"])
        doc_bounds = words.first[:-1], words.first[1:]
        starts, ends = (
            _span_bounds(block["spans"], words)
            if "spans" in block.schema.names
            else doc_bounds
        )
        positions = batches.ranges(starts, np.maximum(ends - starts - length + 1, 0))
        if not len(positions):
            continue
        word_fingerprints = words.prints()
        fingerprints = batches.window_fingerprints(word_fingerprints, length)
        codes = batches.factorize(fingerprints[positions])
        is_repeated = np.zeros(len(word_fingerprints), bool)
        is_repeated[positions] = np.bincount(codes)[codes] > 1
        positions = positions[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]

        bucket_ids = (
            (fingerprints[positions] >> np.uint64(32)) % np.uint64(buckets)
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        positions = positions[order]
        if entry["print"].itemsize == 8:
            fingerprints = batches.window_fingerprints(
                batches.mix64(word_fingerprints), length
            )
        entries = np.empty(len(positions), entry)
        entries["print"], entries["place"] = fingerprints[positions], positions

        offsets = batches.run_offsets(bucket_ids)
        message_ids = np.arange(len(offsets) - 1)
        block_id = partition_id << 32 | block_index
        layout_indices = pa.array(
            np.zeros_like(message_ids),
            mask=message_ids != Random(block_id).randrange(len(message_ids)),
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int64),
                "block": np.full(len(message_ids), block_id),
                "entries": batches.pack(entries, offsets),
                "layout": _build_block_layout(block["key"], words, is_repeated).take(
                    layout_indices
                ),
            }
        )


def _build_block_layout(
    keys: pa.Array, words: WordBatch, is_repeated: np.ndarray
) -> pa.StructArray:
    """Pack a block's row keys, per-document word offsets, and a bitmap of the windows that repeat within it."""
    all_keys = pa.ListArray.from_arrays([0, len(keys)], keys)
    fields = [all_keys, [words.first.tobytes()], [np.packbits(is_repeated).tobytes()]]
    return pa.StructArray.from_arrays(fields, ["keys", "first", "repeated"])


def _find_repeated_positions(messages: pa.Table, entry: np.dtype) -> pa.Table:
    """For each message, return the positions whose fingerprint occurs more than once in the bucket."""
    data, offsets = batches.unpack(messages["entries"])
    entries = data.view(entry)
    codes = batches.factorize(entries["print"])
    is_repeated = np.bincount(codes)[codes] > 1
    positions = batches.pack(
        entries["place"][is_repeated],
        batches.lengths_to_offsets(is_repeated)[offsets // entry.itemsize],
    )
    return pa.table(
        {"block": messages["block"], "places": positions, "layout": messages["layout"]}
    )


def _merge_windows_into_spans(
    matches: pa.Table, length: int, min_words: int
) -> pa.Table:
    """Merge a block's consecutive repeated windows into spans, grouped by document."""
    layout = matches["layout"].drop_null()[0]
    doc_offsets = np.frombuffer(layout["first"].as_py(), np.int64)
    is_repeated = np.unpackbits(
        np.frombuffer(layout["repeated"].as_py(), np.uint8)
    ).view(bool)
    is_repeated[batches.unpack(matches["places"])[0].view("<u4")] = True
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    bounds = np.stack([edges[0::2], edges[1::2] + length - 1])
    bounds = bounds[:, bounds[1] - bounds[0] >= min_words]
    doc_indices = np.searchsorted(doc_offsets, bounds[0], "right") - 1
    spans = pa.StructArray.from_arrays(
        list((bounds - doc_offsets[doc_indices]).astype(np.int32, order="C")),
        ["start", "end"],
    )
    offsets = batches.run_offsets(doc_indices)
    keys = layout["keys"].values.take(doc_indices[offsets[:-1]])
    return pa.table({"key": keys, "spans": pa.ListArray.from_arrays(offsets, spans)})


@batches.frees_memory
def _remove_spans(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by each text's spans, and report the original and removed word counts."""
    for block in batches.split_batches(rows, "text", BLOCK_BYTES):
        words = WordBatch(block["text"])
        starts, ends = _span_bounds(block["spans"], words)
        n_bins = len(words.starts) + 1
        removed = np.flatnonzero(
            np.cumsum(
                np.bincount(starts, minlength=n_bins)
                - np.bincount(ends, minlength=n_bins)
            )
        )
        text_ends = words.text_offsets[np.searchsorted(words.first, removed, "right")]
        next_word_starts = np.append(words.starts, len(words.data))[removed + 1]
        removed_bytes = np.minimum(next_word_starts, text_ends) - words.starts[removed]
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[batches.ranges(words.starts[removed], removed_bytes)] = False
        removed_before = np.searchsorted(removed, words.first)
        offsets = (
            words.text_offsets
            - batches.lengths_to_offsets(removed_bytes)[removed_before]
        )
        yield pa.record_batch(
            {
                "row": block["row"],
                "spans": block["spans"],
                "text": batches.pack(words.data[keep_mask], offsets, pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(removed_before),
            }
        )
