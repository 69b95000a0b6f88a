"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
stages but the last preserve their input columns, including extra columns with any name.
Null IDs and sources pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, minhash, mixing, quality, substrings
from cinelake.llm.columns import word_count
from cinelake.llm.tables import read_table, tokenizer_path
from cinelake.llm.working import settle

SOURCE_WEIGHTS = (5, 2, 1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or empty text, or that fail the base rules or the rules learned from `labels`."""
    return quality.drop_rejected(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping one row with the lowest ID per cluster."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=5, percent=80)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word window that occurs more than once, and drop documents that lose all their words."""
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = substrings.remove_repeats(packed_df, min_words=35).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    row_struct = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row_struct = row_struct.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, n_chars).otherwise(F.col("row.n_chars")),
        )
    return deduped_df.select(row_struct.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so that per-source word counts follow the weights. Copies keep their ID."""
    size = word_count("text")
    targets = mixing.compute_target_sizes(
        mixing.assign_weights_round_robin(
            mixing.measure_sources(docs, size), SOURCE_WEIGHTS
        )
    )
    return mixing.explode_copies(mixing.plan_copies(docs, targets, size))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return (doc_id, token_ids, n_tokens, round_trips).

    `round_trips` is true when the token IDs decode back to the original text.
    """
    vocabulary = bpe.Vocabulary.load(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    key = F.struct(
        "doc_id",
        F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("checksum"),
    )
    encoded_df = bpe.encode(
        docs.select(key.alias("key"), "text"),
        vocabulary,
        with_decoded=True,
        id_column="key",
    )
    return encoded_df.select(
        "key.doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("key.checksum")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
