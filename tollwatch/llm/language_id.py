"""Language identification by prediction by partial matching over bytes.

One context tree of up to three preceding bytes holds, for every language,
how often each byte followed each context.  A byte costs -log2 of its
probability under the longest known context; a byte not seen there costs an
escape and is then predicted by the next shorter context, without the bytes
already excluded.  The statistics are frozen, so that code lengths are looked
up.  The language with the shortest code is predicted.

A text that is null or has no letter gets ``und`` with score 0.  Ties go to
the language first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
TABLE_BYTES = 24 << 20  # bound of the cost table; contexts beyond it are the rarest ones
STEP = 1 << 20  # strings counted, or bytes of probabilities worked out, at a time


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of every four-byte string per language and batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            raw = np.frombuffer(("   " + "   ".join(texts)).encode(), np.uint8)
            found = []
            for start in range(0, len(raw) - 3, STEP):
                data = raw[start:start + STEP + 3].astype(np.uint32)
                keys = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
                found.append(np.unique(keys, return_counts=True))
            grams, counts = map(np.concatenate, zip(*found))
            gram, at = np.unique(grams, return_inverse=True)
            n = np.bincount(at, counts).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n) over all labelled documents."""
    counts = labelled.where("lang is not null and length(text) > 0").select("lang", "text").mapInPandas(
        _grams, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class PpmModel:
    """Frozen code lengths: ``costs[context, byte, language]`` in bits."""

    def __init__(self, counts: pd.DataFrame) -> None:
        self.langs = sorted(counts["lang"].unique())
        n_langs = max(1, len(self.langs))
        rows = TABLE_BYTES // (256 * 4 * n_langs)
        lang = np.searchsorted(self.langs, counts["lang"]) if len(counts) else np.zeros(0, int)
        gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        self.keys = [np.zeros(1, np.int64)]
        for order in (1, 2, 3):
            key, at = np.unique(gram >> 8 & (1 << 8 * order) - 1, return_inverse=True)
            total = np.bincount(at, n, len(key))
            room = max(1, rows - sum(map(len, self.keys)))
            kept = np.flatnonzero(total >= 2)
            self.keys.append(key[np.sort(kept[np.argsort(-total[kept], kind="stable")[:room]])])
        size = sum(map(len, self.keys))
        self.costs = np.empty((size, 256, n_langs), np.float32)
        probs = np.empty((size - len(self.keys[3]), 256, n_langs))  # the longest contexts have none below them
        probs[0] = 1 / 256
        step = max(1, STEP // (8 * 256 * n_langs))  # a few contexts at a time, which bounds the memory
        first = 0
        for order, keys in enumerate(self.keys):
            context = gram >> 8 & (1 << 8 * order) - 1
            use = np.flatnonzero(np.isin(context, keys))
            use = use[np.argsort(context[use], kind="stable")]
            place = np.searchsorted(keys, context[use])
            parent = self._find(keys & (1 << 8 * max(0, order - 1)) - 1, order - 1)
            for start in range(0, len(keys), step):
                own = slice(*np.searchsorted(place, [start, start + step]))
                i = use[own]
                found = self._follow(place[own] - start, gram[i] & 255, lang[i], n[i], probs[parent[start:start + step]])
                part = slice(first + start, first + start + len(found))
                self.costs[part] = -np.log2(found)
                if order < 3:
                    probs[part] = found
            first += len(keys)
        self.lookup: np.ndarray | None = None

    def _find(self, key: np.ndarray, order: int) -> np.ndarray:
        """Row of the longest known context for ``order`` preceding bytes."""
        out = np.zeros(len(key), np.int64)
        first = 1
        for k in range(1, order + 1):
            known, part = self.keys[k], key & (1 << 8 * k) - 1
            if len(known):
                at = np.minimum(np.searchsorted(known, part), len(known) - 1)
                out = np.where(known[at] == part, first + at, out)
            first += len(known)
        return out

    @staticmethod
    def _follow(ctx: np.ndarray, byte: np.ndarray, lang: np.ndarray, n: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Probabilities after each context, given those after its parent; unseen bytes share the escape probability."""
        seen = np.bincount((ctx * 256 + byte) * base.shape[2] + lang, n, base.size).reshape(base.shape)
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        free = np.where(seen > 0, 0, base)
        left = free.sum(1, keepdims=True)
        escape = np.where(kinds == 256, 0, kinds / np.maximum(total + kinds, 1))
        out = np.where(seen > 0, seen / np.maximum(total, 1) * (1 - escape),
                       escape * free / np.maximum(left, 1e-300))
        return np.where(total > 0, out, base)

    def bits(self, text: str) -> np.ndarray:
        """Exact code length of the whole text under each language."""
        if self.lookup is None:  # row of the longest context for every three bytes
            self.lookup = np.zeros(1 << 24, np.min_scalar_type(len(self.costs)))
            first = 1
            for order in (1, 2, 3):
                grid = self.lookup.reshape(-1, 1 << 8 * order)
                grid[:, self.keys[order]] = np.arange(first, first + len(self.keys[order]))
                first += len(self.keys[order])
        data = np.frombuffer(("   " + text).encode(), np.uint8).astype(np.int32)
        context = self.lookup[data[:-3] << 16 | data[1:-2] << 8 | data[2:-1]].astype(np.int64)
        return self.costs.reshape(-1, self.costs.shape[2])[context * 256 + data[3:]].sum(0, dtype=np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language, and its share of belief if all languages are equally likely beforehand."""
        if not isinstance(text, str) or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.bits(text)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def fit(labelled: DataFrame) -> PpmModel:
    """Learn from the columns text and lang.

    The driver gets the counts of four-byte strings, at most one row per
    language and string seen at least twice, never texts.
    """
    return PpmModel(count_grams(labelled).where("n > 1").orderBy("lang", "gram").toArrow().to_pandas())


def identify(docs: DataFrame, model: PpmModel) -> DataFrame:
    """The documents with lang_pred and score; columns of these names are replaced."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(held.value.predict, texts)), columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score").withColumn("_language", predict("text"))
    return kept.select(*[f"`{c}`" for c in kept.columns if c != "_language"], "_language.*")
