"""The operators applied to the stored tables: functions of (session, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.decontaminate import benchmark_passages
from affinity.llm.divergence import source_divergence
from affinity.llm.minhash import overlapping_documents
from affinity.llm.mixing import mix_sources
from affinity.llm.quality import score_quality
from affinity.llm.rules import apply_quality_rules
from affinity.llm.simhash import near_duplicates
from affinity.llm.substrings import repeated_passages
from affinity.llm.tokens import count_tokens
from affinity.llm.toxicity import fit_toxicity, score_toxicity
from affinity.llm.warc import read_archive, resolve_revisits, write_archive
from affinity.sources.tables import read_table
from affinity.sources.workspace import new_work_dir


def warc_revisits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a web archive that holds each payload once, and read it back."""
    path = f"{new_work_dir(spark, 'archive')}/pages"
    write_archive(read_table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload")), path)
    return resolve_revisits(read_archive(spark, path))


def quality_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document holds already."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("id_key", "text_key")


def toxicity_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a lexicon learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source", "id_key", "text_key")


def benchmark_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Form counts of every document and whether the quality rules keep it."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def overlapping_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: sets of three-word shingles that overlap in 85 % of their union."""
    return overlapping_documents(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def source_divergence_query(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words diverge from the other sources of its language, and in which terms."""
    return source_divergence(read_table(spark, folder, "documents"))
