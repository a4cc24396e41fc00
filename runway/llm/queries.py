"""Corpus operators applied to whole tables: each function takes (spark, data_dir).

``data_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import (decontamination, language_id, license_scan, lm_scoring, mixing, near_dedup,
                        nearest_neighbours, personal_data, quality_rules, secret_scan, url_filter)
from runway.llm.columns import id_remainder
from runway.llm.url_filter import ALLOW, BLOCK, UrlRule
from runway.sources.tables import read_table

URL_RULES = [UrlRule("net/", BLOCK), UrlRule("example.net/en/", ALLOW),
             UrlRule("example.com/de/", BLOCK), UrlRule("org/fr/", ALLOW)]
# Hosts named after typical spam, where no rule applies.
SPAM_HOSTS = [UrlRule(f"*{word}*", BLOCK) for word in ("spam", "pills", "casino", "payday", "viagra")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, SPAM_HOSTS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaked credentials in every document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that damps large sources (square root of their size)."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.in_mixed_order(mixing.mix_sources(documents, mixing.tempered_weights(documents)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds of the ids that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = language_id.fit_language_model(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by at least four fifths."""
    groups = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of ten words from a benchmark."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = decontamination.words_hit("hits")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from the four fifths of the ids not held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 1
    scored = lm_scoring.score_texts(documents, training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the strict matches, all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [personal_data.count_kind("spans", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("spans")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.concat("spans", "added")).alias("spans"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every 20th embedding."""
    return nearest_neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is unlike the others of its language and source."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
