"""Test BPE encoding and the token store for round trips and parity with the reference tokenizers."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import addressable, bpe, token_store
from cinelake.llm.tables import tokenizer_path
from cinelake.llm.tokenizing import CachingTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text
from tests.support import assert_rows

# Fragments whose pre-tokenization depends on the adjacent text.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'ll",
    "re",
    "a",
    "the",
    "é",
    "漢",
    "🎬",
]
FRAGMENTS += ["7", "42", ".", ",", "!", "<|endoftext|>"]


def make_edge_case_texts(n_texts):
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(spark, tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(16_384, 256), (23, 17), (3, 3)]
)
def test_chunking_preserves_token_ids(spark, vocabulary, chunk_chars, overlap_chars):
    ranks = vocabulary.ranks()
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        *make_edge_case_texts(300),
        *EDGE_CASE_TEXTS,
        random_text(1, 5000),
        "ab" * 9000,
        " " * 17_000 + "x",
    ]
    rows = [
        *enumerate(texts),
        *[(None, random_text(1, 5000))] * 2,
        (0, "same id"),
        (0, "same id"),
    ]
    documents_df = make_df(spark, rows).withColumn("token_ids", F.lit("clash"))
    encoded_df = bpe.encode(documents_df, vocabulary, chunk_chars, overlap_chars)
    assert_rows(
        encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary)),
        [
            (
                doc_id,
                reference_tokenizer.encode_ordinary(text or ""),
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )


def test_unicode_pre_tokenization_matches_tiktoken(spark, vocabulary):
    ranks = vocabulary.ranks()
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # After a letter or digit, the apostrophe groups with the "s"; otherwise it groups with the preceding character.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 8000]) for start in range(0, len(probes), 8000)
    ]
    encoded_df = bpe.encode(make_df(spark, list(enumerate(texts))), vocabulary)
    assert_rows(
        encoded_df, list(enumerate(reference_tokenizer.encode_ordinary_batch(texts)))
    )


def test_ordinary_text_chunks_merge_without_reencoding(spark, vocabulary):
    chunks_df = bpe._distribute_chunks(
        make_df(spark, [(1, random_text(1, 3000))], "id long, text string"), 500, 64
    )
    boundaries_valid = [
        row.seams_hold
        for row in bpe._encode_chunks(chunks_df, vocabulary, 64).collect()
    ]
    assert len(boundaries_valid) > 40 and all(boundaries_valid)


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, vocabulary):
    ids_df = make_df(
        spark, [([vocabulary.ranks()[b"\xf0"]],), (None,)], "ids array<int>"
    )
    assert_rows(ids_df.select(bpe.decode("ids", vocabulary)), [(b"",), (b"\xf0",)])
    with pytest.raises(PySparkException):
        spark.range(1).select(bpe.decode(F.lit([60_000]), vocabulary)).collect()
    assert bpe.encode(make_df(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    caching_tokenizer = CachingTokenizer(tokenizer_json)
    for texts in (
        make_edge_case_texts(300),
        EDGE_CASE_TEXTS[1:] + make_edge_case_texts(900),
        [""],
    ):
        ids, offsets = caching_tokenizer.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 3000), st.integers(0, 32), st.integers(0, 99))
def test_addressable_codes_round_trip_and_support_random_access(n_ids, n_bits, seed):
    rng = np.random.default_rng(seed)
    ids = (
        rng.integers(0, 1 << n_bits, n_ids) >> rng.integers(0, n_bits + 1, n_ids)
    ).astype(np.uint32)
    levels = addressable.encode(ids)
    positions = rng.permutation(n_ids)
    assert np.array_equal(addressable.decode(levels, n_ids), ids)
    assert np.array_equal(addressable.lookup_ids(levels, positions), ids[positions])


def test_small_ids_are_encoded_compactly():
    levels = addressable.encode(np.array([3] * 9990 + [50_000] * 10, np.uint32))
    assert [level.width for level in levels] == [2, 14]
    assert sum(len(buffer) for level in levels for buffer in level[1:]) < 4000


def test_token_store_supports_document_reads_and_token_lookups(spark, tmp_path):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    store_dir = str(tmp_path / "store")
    texts = [*make_edge_case_texts(60), *EDGE_CASE_TEXTS, random_text(1, 40_000)]
    rows = [*enumerate(texts, -5), (99, "twice"), (99, "twice"), (None, "no id")]
    documents_df = make_df(spark, rows).withColumn("shard", F.lit("clash"))
    token_store.write_store(
        documents_df, store_dir, tokenizer_file, end_id=7, segment_bytes=300
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    token_stream = np.concatenate(sequences).tolist()
    packed_ids = [np.array(ids, "<u4").tobytes() for ids in sequences]
    expected = list(
        zip((doc_id for doc_id, _ in rows), offsets, map(len, sequences), packed_ids)
    )
    assert_rows(token_store.read_documents(spark, store_dir), expected)
    positions_df = spark.range(-14, len(token_stream) + 14, 7).toDF("position")
    assert_rows(
        token_store.lookup_tokens(positions_df, store_dir),
        list(enumerate(token_stream))[::7],
    )
    with pytest.raises(PySparkException):
        token_store.write_store(documents_df, store_dir, tokenizer_file)


def test_token_store_handles_empty_input(spark, tmp_path):
    token_store.write_store(
        make_df(spark, []), str(tmp_path), tokenizer_path("byte_bpe_50k.json")
    )
    assert token_store.read_documents(spark, str(tmp_path)).isEmpty()
