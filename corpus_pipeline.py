"""Corpus preparation: from raw documents to token ids, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollwatch.llm import byte_bpe, decontamination, jobs, language_id, near_dedup, secret_scan
from tollwatch.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told; texts without a letter go."""
    whole = docs.select("text", F.struct("*").alias("document"))  # whose own columns may have a prediction's names
    found = language_id.identify(whole, language_id.fit(docs))
    return found.where(found.lang_pred != language_id.UNKNOWN).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.keep_one_of_each(docs, percent=80)


def no_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaking(docs, jobs.read(spark, sf_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.redact_secrets(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.encode_documents(docs, jobs.ranks_path())


STAGES = [("language", known_language), ("near copies", one_of_each), ("test items", no_test_items),
          ("secrets", no_secrets), ("tokens", token_ids)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again.

    Texts that are null, empty or without a letter go with the first stage.  Of
    repeated rows, and of near copies, the one with the smallest id stays.
    Further columns pass through, except ``token_ids``, which is replaced.  An
    empty table gives an empty result.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
