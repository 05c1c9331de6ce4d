"""Ready-made corpus jobs: each reads tables from a data folder and returns its result.

A folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as
Parquet. Tokenizer files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import attention_lm, byte_bpe, decontaminate, near_dups, page_diff, passage_quality, pii, repeated_passages, sharding, syncmers
from snapfold.llm import target_sampling, token_alignment, token_files
from snapfold.session import new_workspace

QUALITY_THRESHOLD = 0.3
SHARDS = 24


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(parts: int, id_col: str = "doc_id") -> Column:
    """A fixed split of documents into ``parts`` by the CRC-32 of their id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches and all spans."""
    docs = read(spark, data_dir, "documents")
    found = pii.tag_personal_data(docs, pii.train_tagger(docs))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def token_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and read them back: position, length and checksum of each."""
    folder = new_workspace(spark, "tokens")
    token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the place and similarity of each."""
    return decontaminate.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    groups = near_dups.near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it that ends like the next document.

    near_edited and near_next say how much of a fingerprint survives the edit,
    and how much the next document shares with it.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = syncmers.with_next_row(syncmers.with_anchors(docs, "text", "anchors"), "doc_id", ["text", "anchors"])
    edited = near.withColumn("n_chars", F.length("text").cast("bigint")).withColumn(
        "edited", F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))"))
    return syncmers.with_anchors(edited, "edited", "edited_anchors").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint(F.col("anchors")).alias("fingerprint"),
        syncmers.fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        syncmers.likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = byte_bpe.decode_documents(byte_bpe.encode_documents(read(spark, data_dir, "documents"), ranks), ranks)
    return both.select("doc_id", F.expr("bigint(octet_length(ids)) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document; shards have equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    placed = sharding.interleave_shards(read(spark, data_dir, "documents"), SHARDS, keep={
        "size": F.octet_length(text).cast("bigint") + 8, "text_crc32": F.crc32(text.cast("binary"))})
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return page_diff.extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> passage_quality.AttentionPooling:
    """The quality classifier, trained on the four fifths of the labels that are not held out."""
    return passage_quality.train_quality_model(docs, read(spark, data_dir, "labels").where(id_remainder(5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read(spark, data_dir, "documents")
    scored = passage_quality.score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by word counts and by the attention model; one tenth of the documents is held out."""
    docs = read(spark, data_dir, "documents")
    scores = attention_lm.score_texts(docs, docs.where(id_remainder(10) != 0), tokenizer_file("byte_bpe_50k.tiktoken"))
    return scores.select("doc_id", (id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents with at least 20 words, favouring those whose words are usual in the benchmark."""
    return target_sampling.resample_to_target(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = token_alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return token_alignment.rate_alignments(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that occur more than once."""
    cleaned = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
