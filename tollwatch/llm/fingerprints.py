"""Similarity digests from improbable byte windows.

Each window of 64 bytes has an entropy; the rarer that entropy is over the
whole corpus, the lower the window ranks.  A window that ranks lowest among
enough of its neighbours is a feature.  Features go into chained Bloom
filters of 2,048 bits.  Two digests are as alike as their filters overlap
beyond what chance gives.

Texts shorter than a window, and texts without a feature, have their whole
text as the only feature; null counts as empty.  Equal texts have equal
digests.  The next document follows in descending doc_id, null last.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW, POPULAR = 64, 16
FILTER_BITS, FEATURES, HASHES = 2048, 160, 5
LEVELS = 1001
PART_ROWS = 4_000
UNIT = 1 << 24  # whole numbers keep sums equal in any order
_LOG = np.rint(UNIT * np.concatenate([[0], np.arange(1, WINDOW + 2) * np.log2(np.arange(1, WINDOW + 2))])).astype(np.int64)


def entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of every window, from 0 to LEVELS - 1."""
    n = len(data) - WINDOW + 1
    after, before = np.ones(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        after[:-step] += same
        before[step:] += same
    first = _LOG[np.bincount(data[:WINDOW], minlength=256)].sum()
    gone, come = after[:n - 1], before[WINDOW:]
    # A byte that leaves was counted with its equals; one that comes joins those that stay.
    come = come.astype(np.int64)
    change = _LOG[gone - 1] - _LOG[gone] + _LOG[come + 1] - _LOG[come]
    total = first + np.concatenate([[0], np.cumsum(change)])
    return np.clip(np.rint((6 - total / (WINDOW * UNIT)) / 6 * (LEVELS - 1)), 0, LEVELS - 1).astype(np.int64)


def window_levels(data: bytes) -> np.ndarray:
    """Entropies of a text's windows; none if it is shorter than a window."""
    return entropies(np.frombuffer(data, np.uint8)) if len(data) >= WINDOW else np.zeros(0, np.int64)


def joined_levels(data: bytes, at: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Entropies of a text whose first ``at`` bytes begin one text and whose other bytes begin another.

    ``left`` and ``right`` are the entropies of these two texts; only windows across the seam are new.
    """
    inner = WINDOW - 1
    seam = window_levels(data[max(0, at - inner):at + inner])
    return np.concatenate([left[:max(0, at - inner)], seam, right[:max(0, len(data) - at - inner)]])


def features(data: bytes, levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """64-bit hashes of the selected windows, in order of place."""
    raw = np.frombuffer(data, np.uint8)
    whole = np.frombuffer(hashlib.blake2b(data, digest_size=8).digest(), np.uint64)
    if len(raw) < 2 * WINDOW:
        return whole
    rank = ranks[levels]
    low, width = rank * (1 << 40) + np.arange(len(rank)), 1
    while width < WINDOW:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    place, votes = np.unique(low & (1 << 40) - 1, return_counts=True)
    place = place[votes >= POPULAR]
    if not len(place):
        return whole
    out = np.zeros(len(place), np.uint64)
    for at in range(WINDOW):
        out = (out ^ raw[place + at]) * np.uint64(0x100000001B3)
    return (out ^ out >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


def digest(data: bytes, levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Chained Bloom filters, one row of bits each."""
    found = features(data, levels, ranks)
    chain = np.zeros((-(-len(found) // FEATURES), FILTER_BITS), np.uint8)
    for k in range(HASHES):
        chain[np.arange(len(found)) // FEATURES, (found >> np.uint64(9 + 11 * k)) % np.uint64(FILTER_BITS)] = 1
    return chain


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: mean of each filter's best overlap, less the overlap expected by chance."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = a.sum(1, dtype=float)[:, None], b.sum(1, dtype=float)[None]
    common = a.astype(np.float32) @ b.astype(np.float32).T
    chance, most = ones_a * ones_b / FILTER_BITS, np.minimum(ones_a, ones_b)
    alike = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    return float(np.average(alike.max(1), weights=ones_a[:, 0]))


def encode(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain).tobytes()).decode()


def _histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    count = np.zeros(LEVELS, np.int64)
    for batch in batches:
        for text in batch["text"].dropna():
            raw = np.frombuffer(text.encode(), np.uint8)
            if len(raw) >= 2 * WINDOW:
                count += np.bincount(entropies(raw), minlength=LEVELS)
    yield pd.DataFrame({"level": np.arange(LEVELS), "n": count})


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how rare it is over all texts; levels never seen come last."""
    rows = docs.select("text").mapInPandas(_histogram, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    count = np.zeros(LEVELS, np.int64)
    for row in rows:
        count[row["level"]] = row["n"]
    order = np.lexsort((np.arange(LEVELS), np.where(count > 0, count, np.iinfo(np.int64).max)))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): neighbours in descending doc_id; the first follows the last.

    Ranges of ids form parts of bounded size.  Each part also gets the first
    document of the part after it, so no part needs another one's rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = docs.count()
    parts = n // PART_ROWS + 1
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<long>")
    part = F.when(F.col("doc_id").isNull(), 1).otherwise(-F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    placed = docs.withColumn("part", part)
    first = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()  # a row for each part
    heads = [(r["part"], r["doc_id"], first[k - 1]["part"]) for k, r in enumerate(first)]
    guests = placed.sparkSession.createDataFrame(heads, "part int, top long, guest_of int")
    guest = placed.join(F.broadcast(guests), "part").where(F.col("doc_id").eqNullSafe(F.col("top"))).groupBy("guest_of").agg(
        F.min("text").alias("head"))
    near = placed.select("*", F.lead("text").over(Window.partitionBy("part").orderBy(*order)).alias("next_text"))
    return near.join(guest, near.part == guest.guest_of, "left").select(
        "doc_id", "text", F.coalesce("next_text", "head").alias("next_text"))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of the following one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Digest of each text and of its edited form, and how alike they and the next text are."""
    ranks = entropy_ranks(docs)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def known(text: str) -> tuple[str, np.ndarray, np.ndarray]:
            levels = window_levels(text.encode())
            return text, levels, digest(text.encode(), levels, ranks)

        after = known("")
        for batch in batches:
            rows = []
            for doc_id, text, following in zip(batch["doc_id"], batch["text"], batch["next_text"]):
                own = after if text == after[0] else known(text)
                after = known(following)
                changed = edited(text, following).encode()
                seam = len(text[:len(text) - len(text) // 3].encode())
                other = digest(changed, joined_levels(changed, seam, own[1], after[1]), ranks)
                rows.append((doc_id, len(text), hashlib.sha256(changed).hexdigest(), encode(own[2]), encode(other),
                             likeness(own[2], other), likeness(own[2], after[2])))
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                              "near_edited", "near_next"]).astype({"doc_id": "Int64"})

    return with_next_text(docs).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
