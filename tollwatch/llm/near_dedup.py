"""Near-duplicate detection with SetSketch registers and exact verification.

A document's set holds its distinct five-word shingles.  Each register keeps
the exponent of a truncated minimum; bands of equal registers bring similar
documents together.  Similarity is first estimated by maximum likelihood from
the registers that are greater, smaller and equal, then confirmed on the full
sets.  Documents with equal sets are handled as one until the end.

Instead of all pairs of a bucket, each member is compared with the bucket's
most central one.  Only members that are still in different components after
that are compared with each other.  In crowded buckets, which a passage that
many texts share can fill, only those are compared whose rarest shingles leave
room for enough common ones, as all similar sets do.

Null, empty and white-space texts have an empty set and link with nothing.
Rows with the same doc_id count as one document, which links where any of its
texts does; each row is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType

REGISTERS = 120
MISSED = 1e-6  # chance that a pair at the threshold has no equal band
BASE = 1.005
PERCENT = 85  # similarity from which documents link, if not given
CROWD = 32  # members of a bucket that are still compared pair by pair
ESTIMATE_MARGIN = 0.17  # four standard errors of an estimate near the threshold

_rng = np.random.default_rng(7)
_POWER = np.uint64(0x9E3779B97F4A7C15)
_MIX = _rng.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = _rng.integers(1, 2**31, (REGISTERS, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * _POWER
    return x ^ x >> np.uint64(32)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z is lower-cased, ASCII white space splits."""
    data = np.frombuffer(text.encode().lower() if isinstance(text, str) else b"", np.uint8)
    word = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Eight bytes at a time, so that a word's hash depends on every byte and its place.
    place = np.arange(len(data)) - np.repeat(np.append(starts, len(data)), np.diff(np.concatenate([[0], starts[1:], [len(data), len(data)]])))
    spread = _scramble((data.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
    total = np.concatenate([[np.uint64(0)], np.cumsum(spread, dtype=np.uint64)])
    words = _scramble(total[ends] - total[starts])
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out += words[k:len(words) - n + 1 + k] * _MIX[k]
    return np.unique(_scramble(out))


def registers(items: np.ndarray) -> np.ndarray:
    """SetSketch registers: larger values stand for exponentially smaller minima."""
    low = items.astype(np.uint32)
    least = np.array([((low ^ a) * b).min() for a, b in _SEEDS], np.float64)
    hazard = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(hazard) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, n_a: float, n_b: float) -> float:
    """Most likely Jaccard similarity given two sketches and set sizes."""
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    grid = np.linspace(0, min(u / v, v / u), 101)
    chance = [-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
              for x in (u - v * grid, v - u * grid)]
    more, less = (a > b).sum(), (a < b).sum()
    logs = [np.log(np.maximum(p, 1e-12)) for p in (*chance, 1 - chance[0] - chance[1])]
    return float(grid[np.argmax(more * logs[0] + less * logs[1] + (len(a) - more - less) * logs[2])])


def band_rows(percent: int) -> int:
    """The most registers a band can have to miss a pair at the threshold once in a million at most."""
    return max((n for n in range(1, len(_MIX) + 1) if REGISTERS % n == 0
                and (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED), default=1)


def _sketch(n: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                items = shingles(text)
                key = int((items * _MIX[5] ^ items >> np.uint64(7)).sum(dtype=np.uint64).astype(np.int64))
                regs = registers(items) if len(items) else np.zeros(0, np.uint16)
                bands = [int(x) for x in _scramble((regs.reshape(-1, n).astype(np.uint64) * _MIX[:n])
                                                   .sum(1, dtype=np.uint64) + np.arange(len(regs) // n, dtype=np.uint64)
                                                   ).astype(np.int64)]
                rows.append((doc_id, len(items), key, regs.tobytes(), bands))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "regs", "bands"])
    return sketch


@F.pandas_udf(DoubleType())
def _estimated(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    return pd.Series([estimate(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16), m, n)
                      for x, y, m, n in zip(a, b, n_a, n_b)], dtype=float)


@F.pandas_udf(BinaryType())
def _shingle_bytes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text).tobytes())


@F.pandas_udf(ArrayType(LongType()))
def _shingle_list(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text).view(np.int64))


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series, percent: pd.Series) -> pd.Series:
    def similar(x: bytes, y: bytes, least: int) -> bool:
        one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(one, two, assume_unique=True))
        return 100 * both >= least * (len(one) + len(two) - both)
    return pd.Series([similar(*x) for x in zip(a, b, percent)], dtype=bool)


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over undirected links (a, b)."""
    edges = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = labels.checkpoint()
    while True:
        near = edges.join(labels, edges.b == labels.id).groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near"))
        moved = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        step = moved.join(jump, "next").select("id", F.col("component").alias("old"), F.col("far").alias("component"))
        step = step.checkpoint()
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels


def _verify(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("regs").alias(f"r{c}"), F.col("n_shingles").alias(f"n{c}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").where(
        F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent).where(
        _estimated("ra", "rb", "na", "nb") >= percent / 100 - ESTIMATE_MARGIN).select("a", "b").checkpoint()
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = docs.join(wanted, "doc_id", "left_semi").select("doc_id", _shingle_bytes("text").alias("items")).checkpoint()
    return likely.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("ia")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("items").alias("ib")), "b").where(
        _linked("ia", "ib", F.lit(percent))).select("a", "b")


def _sharing_rare_shingles(members: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (doc_id, other_id) of members (doc_id, component) that can be similar, each from another component.

    If two sets are similar enough, the rarest shingles of both, as many as
    may be missing and one more, have a shingle in common.  The first such
    shingle also bounds the intersection by what follows it in either set.
    """
    texts = docs.join(members, "doc_id").select("doc_id", "component", "text").distinct()  # a repeated row counts once
    items = texts.select(
        "doc_id", "component", F.xxhash64("text").alias("text_key"), F.explode(_shingle_list("text")).alias("item")).checkpoint()
    common = items.groupBy("item").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    text = Window.partitionBy("doc_id", "text_key")
    ranked = items.join(common, "item").withColumn("rank", F.row_number().over(text.orderBy("n", "item"))).withColumn(
        "size", F.max("rank").over(text))
    rare = ranked.where((F.col("rank") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1) & (F.col("low") < F.col("high"))).select(
        "item", "doc_id", "component", "size", (F.col("size") - F.col("rank") + 1).alias("rest")).checkpoint()
    can_match = (F.least("rest", "other_rest") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent) & (
        F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent)
    # Copies of one text fall into few kinds of (size, rest), so a member without any partner goes before members meet.
    kinds = rare.groupBy(F.col("item").alias("other_item"), F.col("size").alias("other_size"), F.col("rest").alias("other_rest")).agg(
        F.min("component").alias("least"), F.max("component").alias("greatest"))
    open_ = rare.join(kinds, (F.col("item") == F.col("other_item")) & can_match & (
        (F.col("least") < F.col("component")) | (F.col("greatest") > F.col("component"))), "left_semi").checkpoint()
    other = open_.select("item", F.col("doc_id").alias("other_id"), F.col("component").alias("other"),
                         F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))
    return open_.join(other, "item").where(can_match & (F.col("component") < F.col("other"))).select("doc_id", "other_id")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per document.

    Documents link if their sets have a Jaccard similarity of at least ``percent``.
    """
    docs = docs.select("doc_id", "text")
    sketches = docs.mapInPandas(
        _sketch(band_rows(percent)), "doc_id long, n_shingles long, set_key long, regs binary, bands array<long>").checkpoint()
    sets = sketches.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    one = sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = one.select("doc_id", F.explode("bands").alias("band"))
    shared = members.join(members.groupBy("band").count().where("count > 1"), "band").checkpoint()
    central = shared.groupBy("doc_id").agg(F.sum("count").alias("mates"))
    ranked = shared.join(central, "doc_id").select("band", "doc_id", "mates")
    pivots = ranked.groupBy("band").agg(F.max(F.struct("mates", -F.col("doc_id"))).alias("top")).select(
        "band", (-F.col("top.col2")).alias("pivot"))
    pairs = lambda rows, a, b: rows.where(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    links = _verify(pairs(shared.join(pivots, "band"), "doc_id", "pivot"), one, docs, percent).checkpoint()
    found = components(links)
    placed = shared.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("members")).where("low < high")
    rest = placed.join(mixed.select("band", "members"), "band").checkpoint()
    few = rest.where(F.col("members") <= CROWD)
    other = few.select("band", F.col("doc_id").alias("other_id"), F.col("component").alias("other"))
    crowd = rest.where(F.col("members") > CROWD).select("doc_id", "component").distinct()
    more = pairs(few.join(other, "band").where("component < other").select("doc_id", "other_id").union(
        _sharing_rare_shingles(crowd, docs, percent)), "doc_id", "other_id")
    found = components(links.union(_verify(more, one, docs, percent)))
    classes = sets.join(found, sets.first_id == found.id, "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies of a document with a smaller id.

    Of rows that repeat an id and its text one stays; rows without an id all stay.
    """
    copies = near_duplicates(docs, percent).where("not kept and doc_id is not null").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not again.isEmpty():
        kept = kept.join(again, "doc_id", "left_anti").union(
            kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(docs.columns)
