"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last filter documents
without changing the schema. Rows with a null doc_id are dropped and the rest are deduplicated by doc_id
(see ``deduplicate_by_id``). Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import exact_dedup, packing, recipe, simhash
from wattledger.llm.corpus import deduplicate_by_id, read_corpus_table
from wattledger.llm.tokens import Vocabulary
from wattledger.operators.checkpoints import pin_columnar

# Documents are sampled without replacement, so the mix can only approach the target weights by downsampling.
MIX_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop the documents it predicts are toxic."""
    documents = deduplicate_by_id(docs)
    model = recipe.train_toxicity_model(
        documents, read_corpus_table(spark, sf_dir, "labels")
    )
    scored_df = model.score(documents.select("text", F.struct("*").alias("document")))
    return scored_df.where("predicted = 0").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest doc_id."""
    documents = deduplicate_by_id(docs)
    return _filter_by_doc_ids(
        documents, exact_dedup.find_exact_copies(documents).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id in each connected component of SimHash near-duplicates."""
    documents = deduplicate_by_id(docs)
    groups_df = simhash.find_near_duplicate_groups(
        documents, shingle_words=4, max_distance=4
    )
    return _filter_by_doc_ids(documents, groups_df.where("doc_id = component_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the target mix. A document that crosses a token budget is not truncated."""
    documents = deduplicate_by_id(docs)
    return _filter_by_doc_ids(
        documents, recipe.sample_target_mix(documents, MIX_SHARE, max_epochs=1)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token IDs and their checksum."""
    return packing.pack_documents(
        deduplicate_by_id(docs), Vocabulary(spark)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_columnar(stage(spark, docs, sf_dir))
    return docs


def _filter_by_doc_ids(documents: DataFrame, selected_df: DataFrame) -> DataFrame:
    ids_df = selected_df.select(F.col("doc_id").alias("chosen"))
    return documents.join(ids_df, documents["doc_id"] == ids_df["chosen"], "semi")
