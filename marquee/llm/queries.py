"""Corpus jobs over the stored tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import pii
from marquee.llm.bpe import bpe_encode, read_definition
from marquee.llm.decontamination import find_contamination
from marquee.llm.filter_audit import audit_filters
from marquee.llm.licenses import find_licenses
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.quality import classify_quality
from marquee.llm.quality_rules import judge_quality
from marquee.llm.token_counts import count_tokens
from marquee.llm.tokenizer_alignment import align_tokenizers, read_tokenizers
from marquee.llm.toxicity import classify_toxicity
from marquee.sources.tables import read_table

CONTEXT_TOKENS = 2048


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, copied or edited."""
    return find_contamination(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that occurred earlier in the corpus."""
    return remove_repeated_lines(_documents(spark, folder)).select("doc_id", "text", "removed_lines")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = pii.find_personal_data(_documents(spark, folder))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(pii.spans_text(*pii.KINDS), 256).alias("base_sha256"),
        pii.spans_text(*pii.KINDS, "secret").alias("spans"),
        F.size("secret").cast("long").alias("n_secret"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    judged = judge_quality(_documents(spark, folder)).drop("text")
    return judged.select(*[c for c in judged.columns if c != "lost_percent"], "lost_percent")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2048 tokens."""
    counted = count_tokens(_documents(spark, folder), read_definition())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a network trained on the labelled ones."""
    return classify_toxicity(_documents(spark, folder), read_table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_documents(spark, folder), shingle=3, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by embeddings trained on the labelled ones."""
    return classify_quality(_documents(spark, folder), read_table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the decoded text."""
    encoded = bpe_encode(_documents(spark, folder).select("doc_id", "text"), read_definition())
    return encoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names or quotes, and where."""
    return find_licenses(_documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five cleaning filters remove in every order, per language."""
    return audit_filters(_documents(spark, folder), read_table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    return align_tokenizers(_documents(spark, folder), *read_tokenizers())
