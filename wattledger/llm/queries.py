"""Queries that apply each operator to a full table in a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import (
    exact_dedup,
    extraction,
    packing,
    recipe,
    repeats,
    search,
    sharding,
    simhash,
    toxicity,
)
from wattledger.llm.corpus import read_corpus_table, to_utf8_bytes
from wattledger.llm.tokens import Vocabulary
from wattledger.operators.checkpoints import pin_columnar


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Held-out labels are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = recipe.train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    ).score(documents)
    held_out = toxicity.is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select(
        "doc_id",
        held_out,
        "score",
        "predicted",
        F.array_join("offending", "\n").alias("offending"),
    )


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return each document's removal counts and remaining-text digest."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "cast(size(removed) as long) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group, linking hashes within Hamming distance 4."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches among all embeddings for every 50th id, with vectors quantized in steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = pin_columnar(
        embeddings.select(
            "vec_id", search.quantize(F.col("embedding"), 256).alias("vector")
        )
    )
    return search.find_top_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many tokens as the corpus contains at the target weights, using each document at most twice."""
    return recipe.sample_target_mix(
        read_corpus_table(spark, data_dir, "documents"), share=1.0, max_epochs=2
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each segment with a checksum of its token ids."""
    segments = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary(spark)
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keyed by text hash so that duplicates are adjacent."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.length(to_utf8_bytes()).cast("long") + 1
    sharded = sharding.assign_shards(
        documents, F.xxhash64(to_utf8_bytes()), F.col("doc_id"), size, shards=8
    )
    return sharded.withColumns(
        {"size": size, "text_crc32": F.crc32(to_utf8_bytes())}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_exact_copies(
        read_corpus_table(spark, data_dir, "documents")
    )
