"""From raw documents to a training mix: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import decontamination, language_id, mixing, near_dedup, personal_data
from runway.llm.columns import id_remainder
from runway.operators.joins import with_size_checked
from runway.session import work_dir
from runway.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts, those without letters and those in none of the languages that ``lang`` names.

    A text's language counts as told when the prediction is about as sure as for held-out texts of
    known language. Without any labels to learn from, every text with letters stays.
    """
    held_out = id_remainder("doc_id", 5) == 1
    model = language_id.fit_language_model(docs.filter(~held_out))
    if not model.families.names:
        return docs.select(*COLUMNS).filter(language_id.has_letters("text"))
    least = language_id.least_clean_score(model, docs.filter(held_out))
    found = language_id.predict_language(model)
    return docs.select(*COLUMNS).filter((found["language"] != language_id.UNDETERMINED) & (found["score"] >= least))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs)
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.select(*COLUMNS).join(with_size_checked(copies), "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold any passage of ten words from the benchmark."""
    finder = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), shortest=8)
    hit = finder.filter(F.size("items") > 0).select("doc_id")
    return docs.select(*COLUMNS).join(with_size_checked(hit), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data.find_personal_data(docs).select("doc_id", F.concat("spans", "added").alias("found")).filter(F.size("found") > 0)
    masked = docs.select(*COLUMNS).join(found, "doc_id", "left").withColumn(
        "text", F.when(F.col("found").isNotNull(), personal_data.mask_spans(F.col("text"), F.col("found"))).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.when(F.col("found").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds every source at its target weight throughout."""
    return mixing.in_mixed_order(mixing.mix_sources(docs.select(*COLUMNS), mixing.tempered_weights(docs)))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
