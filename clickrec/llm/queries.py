"""The corpus operators applied to the tables below ``root``, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrec.llm.common import documents
from clickrec.llm.compression import judge_compression
from clickrec.llm.conversations import conversation_trie
from clickrec.llm.decontamination import benchmark_matches
from clickrec.llm.language import fit_languages, fold, identify_language, vocabulary_path
from clickrec.llm.mixing import mix_sources
from clickrec.llm.negatives import mine_hard_negatives
from clickrec.llm.packing import pack_documents
from clickrec.llm.pseudonyms import pseudonymise
from clickrec.llm.scoring import score_texts
from clickrec.llm.sharding import interleave_shards
from clickrec.llm.simhash import simhash_groups
from clickrec.llm.templates import extract_main_text
from clickrec.llm.vectors import similar_vectors

# Whoever knows the key can undo the pseudonyms. The default is public, for trials only.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "clickrec")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(documents(spark, root))


def mixture_shares(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mixture takes."""
    return mix_sources(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Eight equal shards, each with the corpus' mixture of sources."""
    return interleave_shards(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in 1024-token training sequences."""
    return pack_documents(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four of five labelled folds."""
    docs = documents(spark, root)
    model = fit_languages(docs.where(fold("doc_id") != 0), vocabulary_path())
    return identify_language(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"),
        "lang_pred", "score")


def compression_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether it compresses like prose."""
    return judge_compression(documents(spark, root))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every text with its personal values replaced by pseudonyms."""
    return pseudonymise(documents(spark, root), PSEUDONYM_KEY).select("doc_id", "text", "n_found")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of at least 0.9."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from four of five folds."""
    return score_texts(documents(spark, root), fold("doc_id") != 1).select(
        "doc_id", F.coalesce(fold("doc_id") == 1, F.lit(False)).alias("held_out"), "n_tokens",
        "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and how much of them."""
    found = benchmark_matches(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefixes that conversations share, and what sharing them saves."""
    return conversation_trie(spark.read.parquet(f"{root}/conversations.parquet"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of another label that lie nearly as close to an anchor as its positives.

    Every hundredth vector is an anchor. Labels of every seventh are moved on by one,
    as wrong labels that mining has to live with.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(spark.read.parquet(f"{root}/embeddings.parquet"),
                               F.col("id") % 100 == 0, label)
