"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary documents each have a model of how many documents hold a
word.  Both models give a discount of each count, and a constant, to a shared
mass, which is split between them as the counts of the word's stem are.  So
rare words speak as their stems do, and rare stems speak for neither class.
The two log-likelihoods are compared per word in every passage of a document,
and the most toxic passage gives the score.

An empty or null text has ratio 0, like a text without any telling word.
"""

from __future__ import annotations

import re
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
STEMS = (4, 6, 64)  # letters of a word's stems, up to the word itself
DISCOUNT, SHARED = 2, 4
PASSAGE = 8  # words
SAMPLE = 4_000  # labelled documents of each class that the models are fitted on, at most
CUT = 0.3  # score from which a document counts as toxic
ALARM_COST = 3  # misses that weigh as much as one false alarm


class KneserNey(dict):
    """Log-likelihood ratio of each word, and the scale that turns a passage's mean into a score."""

    def __init__(self, counts: pd.DataFrame, n_ordinary: int, n_toxic: int) -> None:
        super().__init__()
        self.counts = dict(zip(counts["stem"], zip(counts["ordinary"].astype(int), counts["toxic"].astype(int))))
        self.prior = max(1, n_toxic) / (max(1, n_toxic) + max(1, n_ordinary))
        self.middle, self.scale = 0.5, 0.1

    def __missing__(self, word: str) -> float:
        share = self.prior  # of the toxic model in the likelihood of the stem
        for size in STEMS:
            ordinary, toxic = self.counts.get(f"{size}:{word[:size]}", (0, 0))
            given = min(ordinary, DISCOUNT) + min(toxic, DISCOUNT) + SHARED
            share = (max(toxic - DISCOUNT, 0) + given * share) / (ordinary + toxic + SHARED)
        if len(self) > 300_000:
            self.clear()
        self[word] = ratio = log(share / (1 - share) * (1 - self.prior) / self.prior)
        return ratio

    def ratio(self, text: str | None) -> float:
        """Log-likelihood ratio per word, toxic against ordinary, of the most toxic passage."""
        words = WORD.findall(text.lower()) if isinstance(text, str) else []
        if not words:
            return 0.0
        total = np.cumsum([0.0, *map(self.__getitem__, words)])
        size = min(PASSAGE, len(words))
        return float((total[size:] - total[:-size]).max()) / PASSAGE

    def calibrate(self, ordinary: np.ndarray, toxic: np.ndarray) -> None:
        """Put ``CUT`` where the two classes are told apart at the lowest cost."""
        if not len(ordinary) or not len(toxic):
            return
        edges = np.unique(np.concatenate([ordinary, toxic]))
        edges = (edges[1:] + edges[:-1]) / 2 if len(edges) > 1 else edges
        cost = np.searchsorted(np.sort(toxic), edges) + ALARM_COST * (
            len(ordinary) - np.searchsorted(np.sort(ordinary), edges))
        best = edges[cost == cost.min()]
        self.middle = float(best[len(best) // 2])
        self.scale = max(1e-6, float(np.median(toxic) - np.median(ordinary)) / 8)

    def score(self, text: str | None) -> float:
        x = (self.ratio(text) - self.middle) / self.scale + log(CUT / (1 - CUT))
        return 1 / (1 + exp(-max(-500.0, min(500.0, x))))


def fit(docs: DataFrame, labels: DataFrame) -> KneserNey:
    """Learn from labelled documents; three quarters of the sample fit counts, the rest the scale."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 0").orderBy(order).limit(SAMPLE).union(
        known.where("toxic = 1").orderBy(order).limit(SAMPLE))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null").withColumn(
        "part", F.pmod(F.hash("doc_id", F.lit("part")), F.lit(4))).checkpoint()
    words = F.expr(r"array_distinct(regexp_extract_all(lower(text), '(?U)\\w+', 0))")
    held = texts.where("part > 0")
    stems = held.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat(*[
        F.expr(f"transform(words, word -> concat('{size}:', left(word, {size})))") for size in STEMS]))).alias("stem"))
    counts = stems.groupBy("stem").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")).where(
        F.greatest("ordinary", "toxic") > DISCOUNT)  # the others' counts are all shared, which changes no ratio
    sizes = {r["toxic"]: r["count"] for r in held.groupBy("toxic").count().collect()}
    model = KneserNey(counts.toPandas(), sizes.get(0, 0), sizes.get(1, 0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.ratio).astype(float)

    rest = texts.where("part = 0").select("toxic", ratio("text").alias("ratio")).toPandas()
    model.calibrate(rest.ratio[rest.toxic == 0].to_numpy(), rest.ratio[rest.toxic == 1].to_numpy())
    return model


def score_documents(docs: DataFrame, model: KneserNey) -> DataFrame:
    """The documents with score and predicted; columns of these names are replaced."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(held.value.score).astype(float)

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= CUT).cast("int"))
