"""Store a tokenized corpus as directly addressable codes, allowing random access to any token.

A store is a directory of two Parquet tables, so Spark's writers can commit it on any file system.
`segments` has one uncompressed file per shard (a range of ids). Each row holds consecutive whole documents:
their ids and lengths, the segment's offset in the shard, and the `addressable` levels. `shards` holds
each shard's global token offset; it is written last and marks the store as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import addressable, batches
from cinelake.llm.columns import null_to_empty
from cinelake.llm.tokenizing import CachingTokenizer
from cinelake.operators.joins import skew_safe_join

BATCH_BYTES = 6 << 20
# Positions are matched to segments with an equi-join on pages of this many tokens.
TOKENS_PER_PAGE = 1 << 16

_LEVELS_TYPE = pa.list_(
    pa.struct(
        {
            "width": pa.int32(),
            "chunks": pa.binary(),
            "more": pa.binary(),
            "ranks": pa.binary(),
        }
    )
)
_SEGMENT_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<width: int, chunks: binary, more: binary, ranks: binary>>"
)
# Use small row groups and pages, since each row is a few hundred kilobytes.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = 80 << 20,
    segment_bytes: int = 256 << 10,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize every text with a local `tokenizers` file, append `end_id`, and write a new store in id order.

    `shard_bytes` and `segment_bytes` are approximate text sizes; documents are never split. A null or
    empty text encodes to just `end_id`, and invalid UTF-8 is replaced with U+FFFD. Null ids sort last,
    ties on id are broken by a hash of the text, and duplicate rows are all written. Other columns
    are ignored. Empty input produces an empty store. Fails if the store already exists.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.make_valid_utf8(null_to_empty(text)).alias("text"),
    )
    n_bytes = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = texts.withColumn("tie", F.xxhash64("text"))
    sort_keys = (F.asc_nulls_last("id"), "tie")
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encode = partial(
        _encode_shard, definition=definition, end_id=end_id, segment_bytes=segment_bytes
    )
    sorted_texts.mapInArrow(encode, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{folder}/segments")

    shard_sizes = (
        _read_segments(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for every document, with token ids packed as little-endian uint32."""
    segments = _read_segments_with_offsets(spark, folder).select(
        "start", "doc_ids", "lengths", "levels"
    )
    return segments.mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return (position, token_id) for each distinct `position` found in the store, decoding only those tokens."""
    segments = _read_segments_with_offsets(positions.sparkSession, folder)
    last_position = F.col("start") + F.col("n_tokens") - 1
    pages = F.explode(
        F.sequence(
            F.floor(F.col("start") / TOKENS_PER_PAGE),
            F.floor(last_position / TOKENS_PER_PAGE),
        )
    )
    page_index = segments.select(
        "start", last_position.alias("last"), pages.alias("page")
    )
    position = F.col("position").cast("long")
    requested = positions.select(
        position, F.floor(position / TOKENS_PER_PAGE).alias("page")
    )
    matched = skew_safe_join(
        requested,
        page_index,
        "page",
        condition=position.between(F.col("start"), F.col("last")),
    )
    segment_positions = matched.groupBy("start").agg(
        F.collect_set("position").alias("positions")
    )
    return (
        segments.select("start", "levels")
        .join(segment_positions, "start")
        .mapInArrow(_lookup_token_batches, "position long, token_id long")
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segments and add their global token offset as `start`. Broadcasts 12 bytes per shard file."""
    shards = F.broadcast(
        spark.read.schema("shard int, shard_start long").parquet(f"{folder}/shards")
    )
    return (
        _read_segments(spark, folder)
        .join(shards, "shard")
        .withColumn("start", F.col("shard_start") + F.col("offset"))
    )


@batches.frees_memory
def _encode_shard(
    rows: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    segment_bytes: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer, tokens_written = None, 0
    for batch in batches.split_batches(rows, "text", BATCH_BYTES):
        tokenizer = tokenizer or CachingTokenizer(definition.value)
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        for doc_slice in batches.slices_by_bytes(batch["text"], segment_bytes):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            list_offsets = [0, doc_slice.stop - doc_slice.start]
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [tokens_written + bounds[0]],
                    "n_tokens": [bounds[-1] - bounds[0]],
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["id"][doc_slice]
                    ),
                    "lengths": pa.ListArray.from_arrays(list_offsets, np.diff(bounds)),
                    "levels": pa.array(
                        [
                            list(
                                map(
                                    tuple,
                                    addressable.encode(ids[bounds[0] : bounds[-1]]),
                                )
                            )
                        ],
                        _LEVELS_TYPE,
                    ),
                }
            )
        tokens_written += len(ids)


def _parse_levels(segments: pa.RecordBatch, row_index: int) -> list[addressable.Level]:
    return [
        addressable.Level(**level) for level in segments["levels"][row_index].as_py()
    ]


@batches.frees_memory
def _decode_segments(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segments in rows:
        for row_index, start in enumerate(segments["start"].to_pylist()):
            lengths = segments["lengths"][row_index].values.to_numpy()
            offsets = batches.lengths_to_offsets(lengths)
            ids = batches.pack(
                addressable.decode(
                    _parse_levels(segments, row_index), offsets[-1]
                ).astype("<u4"),
                offsets,
            )
            doc_ids = segments["doc_ids"][row_index].values
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )


def _lookup_token_batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segments in rows:
        for row_index, start in enumerate(segments["start"].to_pylist()):
            positions = segments["positions"][row_index].values.to_numpy()
            ids = addressable.lookup_ids(
                _parse_levels(segments, row_index), positions - start
            )
            yield pa.record_batch(
                {"position": positions, "token_id": ids.astype(np.int64)}
            )
