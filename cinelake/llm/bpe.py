"""Byte-level BPE encoding and decoding, parallelised over overlapping chunks.

Long texts are split into overlapping chunks that are pre-tokenised in separate tasks. A chunk that
starts mid-word may be split incorrectly at first, but once it shares a pre-token boundary with the
previous chunk, the two agree from there on. Adjacent chunks derive the same split point (seam) from
their overlap and verify that it is one of their own pre-token boundaries. Each chunk then encodes
the pre-tokens between its split points. On a boundary mismatch, e.g. inside a word longer than the
overlap, the text is re-encoded as a single chunk, so token ids never depend on the chunking.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import batches
from cinelake.llm.columns import null_to_empty

# Pre-tokenisation pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 2 << 20
DECODE_BATCH_SIZE = 1 << 19
MAX_CACHED_PIECES = 300_000
# Unicode has no unassigned code point below U+0378, and will never assign U+FFFF.
_POSSIBLY_NEW_CHARS = re.compile(r"[\u0378-\U0010ffff]+")
_UNASSIGNED_CODE_POINT = 0xFFFF

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast token ranks and a pre-tokenisation pattern, which must not use lookbehind."""

    rank_file: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read and broadcast a local file of 'base64 rank' lines. Only the driver needs access to it."""
        return cls(spark.sparkContext.broadcast(Path(path).read_bytes()), pattern)

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its id, which is also its merge rank."""
        fields = self.rank_file.value.split()
        return dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))

    def tokens(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks().items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (id, token_ids) for every row, without special tokens; other columns are ignored.

    `with_decoded` adds the result of `decode` as a `decoded` column, without a second Python worker.
    Null or empty text yields no tokens, and invalid UTF-8 is read as U+FFFD. Document ids may be null
    or non-unique, and duplicate rows are preserved. Single-chunk texts are not shuffled.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    input_df = documents.select(
        F.col(id_column).alias("id"),
        F.make_valid_utf8(null_to_empty(text)).alias("text"),
    )
    schema = f"{input_df.select('id').schema.toDDL()}, token_ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )

    def apply_encoder(
        texts: DataFrame, encode_fn: Callable[[Batches], Batches]
    ) -> DataFrame:
        @batches.frees_memory
        def encode_partition(input_batches: Batches) -> Batches:
            get_tokens = cache(vocabulary.tokens)
            for batch in encode_fn(input_batches):
                batch = batch.select(["id", "token_ids"])
                yield (
                    batch.append_column(
                        "decoded", _decode_token_ids(batch["token_ids"], get_tokens())
                    )
                    if with_decoded
                    else batch
                )

        return texts.mapInArrow(encode_partition, schema)

    is_long = F.length("text") > chunk_chars + overlap_chars
    single_chunk_df = input_df.filter(~is_long).withColumns(
        {"number": F.lit(0), "is_last": F.lit(True)}
    )
    short_df = apply_encoder(
        single_chunk_df,
        partial(_encode_batches, vocabulary=vocabulary, overlap=overlap_chars),
    )
    chunks = _encode_chunks(
        _distribute_chunks(input_df.filter(is_long), chunk_chars, overlap_chars),
        vocabulary,
        overlap_chars,
    )
    long_df = apply_encoder(
        _merge_chunks(chunks),
        partial(_reencode_boundary_mismatches, vocabulary=vocabulary),
    )
    return short_df.union(long_df).withColumnRenamed("id", id_column)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. A null array yields empty bytes; a null or unknown id raises an error."""

    @batches.frees_memory
    def decode_batches(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary.tokens()
        return (_decode_token_ids(id_lists, tokens) for id_lists in id_batches)

    return F.arrow_udf(decode_batches, "binary")(token_ids)


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    decoded = [pa.array([], pa.binary())]
    for batch_slice in batches.slices_by_size(lengths, DECODE_BATCH_SIZE):
        token_bytes = tokens.take(id_lists[batch_slice].flatten())
        if token_bytes.null_count:
            raise ValueError("the ids hold one that the vocabulary lacks")
        data, offsets = batches.unpack(token_bytes)
        decoded.append(
            batches.pack(
                data, offsets[batches.lengths_to_offsets(lengths[batch_slice])]
            )
        )
    return pa.concat_arrays(decoded)


def _distribute_chunks(df: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split rows into numbered chunks and shuffle them across tasks, collapsing duplicates into a `copies` count."""

    def split_into_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + chunk_chars + overlap]
                for start in range(0, len(text) - overlap, chunk_chars)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    chunked_df = df.withColumns(
        {
            "digest": F.sha2("text", 256),
            "chunks": F.arrow_udf(split_into_chunks, "array<string>")("text"),
        }
    )
    exploded_chunks = F.posexplode_outer("chunks").alias("number", "text")
    chunks = chunked_df.withColumn("n", F.size("chunks")).select(
        "id", "digest", "n", exploded_chunks
    )
    is_last = (F.col("number") == F.col("n") - 1).alias("is_last")
    return chunks.groupBy("id", "digest", "number", is_last, "text").agg(
        F.count("*").alias("copies")
    )


class _UnknownCharMap(dict):
    """A translation table that masks characters unknown to tiktoken.

    `regex` may use a newer Unicode version and match letters and digits that tiktoken treats as unassigned.
    """

    def __init__(self):
        super().__init__()
        ranks = {bytes([byte]): byte for byte in range(256)}
        self.unassigned = tiktoken.Encoding(
            "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, code_point: int) -> int:
        self[code_point] = (
            _UNASSIGNED_CODE_POINT
            if self.unassigned.encode_ordinary(chr(code_point))
            else code_point
        )
        return self[code_point]


class _PreTokenCache(dict):
    """A bounded cache from pre-tokens to packed token ids. BPE merges run on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.pattern = regex.compile(vocabulary.pattern)
        self.stand_ins = _UnknownCharMap()
        self.merges = tiktoken.Encoding(
            "one piece",
            pat_str="(?s).+",
            mergeable_ranks=vocabulary.ranks(),
            special_tokens={},
        )

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        ids = self[pre_token] = array(
            "i", self.merges.encode_ordinary(pre_token)
        ).tobytes()
        return ids

    def split(self, text: str) -> list[str]:
        """Split a text into the same pre-tokens as tiktoken."""
        masked_text = (
            text
            if text.isascii()
            else _POSSIBLY_NEW_CHARS.sub(
                lambda match: match[0].translate(self.stand_ins), text
            )
        )
        pre_tokens = self.pattern.findall(masked_text)
        if masked_text == text:
            return pre_tokens
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pre_tokens), initial=0))
        ]

    def encode(self, pre_tokens: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, pre_tokens))

    def between_seams(
        self, chunk: str, is_first: bool, is_last: bool, overlap: int
    ) -> tuple[list[str], bool]:
        """Return the pre-tokens between the chunk's split points, and whether both are pre-token boundaries."""
        pre_tokens = self.split(chunk)
        if is_first and is_last:
            return pre_tokens, True
        start = 0 if is_first else self._seam(chunk[:overlap])
        end = (
            len(chunk)
            if is_last
            else len(chunk) - overlap + self._seam(chunk[-overlap:])
        )
        boundaries = list(accumulate(map(len, pre_tokens), initial=0))
        if (is_first or start) and start in boundaries and end in boundaries:
            return pre_tokens[boundaries.index(start) : boundaries.index(end)], True
        return self.split(chunk[start:end]), False

    def _seam(self, overlap: str) -> int:
        """Return the last boundary in the overlap that later text cannot affect, or 0 if there is none."""
        return sum(map(len, self.split(overlap)[:-2]))


def _unpack_id_lists(packed_ids: list[bytes]) -> pa.Array:
    offsets = batches.lengths_to_offsets([len(ids) // 4 for ids in packed_ids])
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_ids), np.int32)
    )


def _encode_batches(chunks: Batches, vocabulary: Vocabulary, overlap: int) -> Batches:
    """Replace each chunk's text with the token_ids between its split points, and flag whether they align."""
    tokenizer = None
    for batch in batches.split_batches(chunks, "text", BATCH_BYTES):
        tokenizer = _PreTokenCache(vocabulary) if tokenizer is None else tokenizer
        ids, aligned_flags = [], []
        for chunk, chunk_index, is_last in zip(
            *(batch[name].to_pylist() for name in ("text", "number", "is_last"))
        ):
            pre_tokens, is_aligned = tokenizer.between_seams(
                chunk, chunk_index == 0, is_last, overlap
            )
            ids.append(tokenizer.encode(pre_tokens))
            aligned_flags.append(is_aligned)
        encoded = batch.drop_columns("text").append_column(
            "token_ids", _unpack_id_lists(ids)
        )
        yield encoded.append_column("seams_hold", pa.array(aligned_flags))


def _encode_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, overlap: int
) -> DataFrame:
    schema = f"{chunks.drop('text').schema.toDDL()}, token_ids array<int>, seams_hold boolean"
    encode_partition = partial(
        batches.frees_memory(_encode_batches), vocabulary=vocabulary, overlap=overlap
    )
    return chunks.mapInArrow(encode_partition, schema)


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate encoded chunks in order and return (id, token_ids, seams_hold) for each original row."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "token_ids")))
    merged_df = chunks.groupBy("id", "digest", "copies").agg(
        F.flatten(sorted_chunks["token_ids"]).alias("token_ids"),
        F.bool_and("seams_hold").alias("seams_hold"),
    )
    return merged_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("id", "token_ids", "seams_hold")


def _reencode_boundary_mismatches(texts: Batches, vocabulary: Vocabulary) -> Batches:
    """Re-encode texts with a boundary mismatch. Decoding the ids recovers the text without re-reading the source."""
    tokenizer = None
    for batch in texts:
        yield batch.filter(batch["seams_hold"])
        for row_index in np.flatnonzero(
            ~batch["seams_hold"].to_numpy(zero_copy_only=False)
        ):
            tokenizer = _PreTokenCache(vocabulary) if tokenizer is None else tokenizer
            ids = tokenizer.encode(
                tokenizer.split(
                    tokenizer.merges.decode(batch["token_ids"][row_index].as_py())
                )
            )
            column_index = batch.schema.get_field_index("token_ids")
            yield batch.slice(row_index, 1).set_column(
                column_index, "token_ids", _unpack_id_lists([ids])
            ).cast(batch.schema)
