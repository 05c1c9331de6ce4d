"""From raw documents to token ids: a pipeline of corpus operators.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of the documents table; the last returns token ids. ``run``
writes every stage's result as Parquet to the shared checkpoint folder, and the
next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import byte_bpe, decontaminate, jobs, near_dups, passage_quality, pii
from snapfold.llm.common import stored


def reject_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under the threshold."""
    return passage_quality.keep_good_documents(docs, jobs.quality_model(spark, docs, data_dir), jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_dups.near_duplicate_groups(docs)
    return docs.join(stored(groups.where("doc_id != component_id").select("doc_id"), "duplicates"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_benchmark_items(docs, jobs.read(spark, data_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring n_chars up to date."""
    masked = pii.mask_personal_data(docs, pii.train_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers)."""
    encoded = byte_bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", F.expr("bigint(octet_length(ids)) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("quality", reject_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
