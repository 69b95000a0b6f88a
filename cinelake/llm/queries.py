"""Named queries that apply a corpus operator to a whole table and return a digest of its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (
    bpe,
    minhash,
    mixing,
    mtree,
    quality,
    sharding,
    substrings,
    token_store,
)
from cinelake.llm.columns import null_to_empty, word_count, words
from cinelake.llm.tables import read_table, tokenizer_path
from cinelake.sources.versioned import VersionedTable
from cinelake.storage import materialize, scratch_folder


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows; return each document's word counts and a hash of its remaining words."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=35
    )
    kept_sha256 = F.sha2(F.concat_ws(" ", words("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five other embeddings by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), mtree.quantize("embedding", 256).alias("vector")
    )
    neighbors = mtree.search(
        mtree.build_index(vectors), vectors.filter(F.col("id") % 50 == 0), k=5
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read it back; return each document's offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    token_store.write_store(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenizer_path("byte_bpe_50k.json"),
    )
    stored = token_store.read_documents(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.load(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the labels; return each document's metrics and its result under the base and learned rules."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality.learn_quality_rules(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality.apply_quality_rules(documents, rules).drop("text")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking documents transitively at 80% word-bigram similarity."""
    return minhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.MinHashConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    targets = mixing.compute_target_sizes(
        mixing.assign_weights_round_robin(
            mixing.measure_sources(doc_sizes, F.col("size")), (5, 2, 1)
        )
    )
    plan = mixing.plan_copies(doc_sizes, targets, F.col("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and position across eight size-balanced shards, co-locating identical texts."""
    text = null_to_empty("text")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    map_table = VersionedTable(spark, scratch_folder(spark, "slot-map"))
    slot_map = sharding.rebalance(
        doc_sizes, map_table, 8, F.col("size"), group="text_hash"
    )
    sharded = sharding.with_positions(
        sharding.assign_shards(doc_sizes, slot_map), slot_map, "slot"
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "virtual_slot",
    )
