"""Tests for the named corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelake.catalog import load_reference_sql
from cinelake.llm import queries
from cinelake.llm.tables import read_table, tokenizer_path
from tests.llm.corpus import words
from tests.support import SPARK_TYPES, assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.exact_top_k, queries.minhash_dedup]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.register(
                table_name, read_table(spark, sample_dir, table_name).toArrow()
            )
        expected = connection.sql(load_reference_sql(query))
        actual_df = query(spark, sample_dir)
        assert actual_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows(actual_df, expected.fetchall())


def test_token_files(spark, sample_dir, texts, token_ids):
    lengths = [len(ids) + 1 for ids in token_ids]
    checksums = [zlib.crc32(np.array([*ids, 0], "<u4")) for ids in token_ids]
    assert_rows(
        queries.token_files(spark, sample_dir),
        list(zip(texts, accumulate([0, *lengths]), lengths, checksums)),
    )


def test_bpe_round_trip(spark, sample_dir, texts, token_ids):
    digests = [sha256(" ".join(map(str, ids))) for ids in token_ids]
    expected = zip(texts, map(len, token_ids), digests, map(sha256, texts.values()))
    assert_rows(queries.bpe_round_trip(spark, sample_dir), list(expected))


def test_quality_rules_reject_more_than_base_rules(spark, sample_dir, texts):
    rows = queries.quality_rules(spark, sample_dir).collect()
    assert {row.doc_id: row.n_words for row in rows} == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    assert {(row.base_failed, row.kept) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_source_mix(spark, sample_dir, texts):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert (
            row.size == len(words(texts[row.doc_id])) and 0 <= row.taken <= 3 * row.size
        )
        rows_by_source[row.source].append(row)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        len(words(" ".join(texts.values())))
    )
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_balanced_shards(spark, sample_dir, texts):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in rows) / 8, rel=0.01
        )
