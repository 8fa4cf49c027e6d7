"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollwatch.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    html_extraction,
    language_id,
    license_scan,
    near_dedup,
    passage_dedup,
    secret_scan,
    suffix_dedup,
    toxicity,
    whitening,
)
from tollwatch.session import table_path

RANKS = "byte_bpe_50k.tiktoken"
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 4) = 2"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_scan.scan_licenses(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secret_scan.scan_secrets(read(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages learned from three quarters of the documents, predicted for all."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return byte_bpe.token_digests(read(spark, tables_dir, "documents"), ranks_path())


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), percent=85)


def toxic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity learned from three quarters of the labelled documents, scored for all."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_documents(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suffix_dedup.strip_repeats(read(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints.fingerprint_documents(read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_extraction.extract_main_text(read(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passage_dedup.strip_repeated_passages(read(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whitening.whiten(read(spark, tables_dir, "embeddings"))
