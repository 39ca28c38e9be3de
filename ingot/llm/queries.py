"""The operators applied to the tables of a folder; each function takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm import (decontaminate, divergence, language_id, language_model, lexical_search, minhash, mixing, pii,
                       quality, simhash, url_filter)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _held_out(folds: int, fold: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    documents = _read(spark, folder, "documents")
    verdict = quality.judge(F.col("text"), quality.learn_references(documents))
    return documents.select("doc_id", verdict.alias("v")).select("doc_id", "v.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"),
                                   ("example.com", "/de/", "block"), ("org", "/fr/", "allow")],
                                  "host string, path string, verdict string")
    return url_filter.judge_urls(_read(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = _read(spark, folder, "documents").withColumn("held_out", _held_out(3, 1))
    pieces = language_id.training_pieces(documents.where("not held_out"))
    model = language_id.train(pieces) if pieces else None
    return (documents.select("doc_id", "held_out", language_id.predict(documents, model).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    documents = _read(spark, folder, "documents")
    found = pii.find_spans(F.col("text"), pii.learn_patterns(documents))
    return (documents.select("doc_id", found.alias("f"))
            .select("doc_id", *[f"f.n_{kind}" for kind in pii.KINDS], F.sha2("f.base", 256).alias("base_sha256"), "f.spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix(_read(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them."""
    documents = _read(spark, folder, "documents").withColumn("held_out", _held_out(10, 0))
    model = language_model.learn(documents.where("not held_out"))
    return (documents.select("doc_id", "held_out", language_model.score(F.col("text"), model).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "s.base_score", "s.score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    documents = _read(spark, folder, "documents")
    hits = decontaminate.search(documents, _read(spark, folder, "benchmark"))
    return documents.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return minhash.near_duplicates(_read(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge in their words."""
    return divergence.source_divergence(_read(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return lexical_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
