"""Removal of passages that already stand in an earlier document.

A window is ``WINDOW`` consecutive words.  Every window has an anchor: the half
of it with the lowest hash.  Equal windows have equal anchors, and neighbours
mostly share theirs, so a text has about one anchor for 13 words.

1. Tasks count the anchors of their documents in count-min sketches, which
   Spark merges.  A sketch never counts too low, so an anchor that it has seen
   once stands in one document only, and its windows can't repeat.
2. All other anchors are grouped exactly.  Neighbouring windows with one anchor
   are a run, and equal runs are compared as one.  Only where an anchor has
   different runs are windows compared one by one, by anchor and window hash,
   which together have 128 bits.

The sketch has a fixed size.  With more text it lets more anchors through to the
exact groups, whose keys take a small part of the text's size; it never hides
one.  A window stays in the document with the smallest id and goes everywhere
else.  No row is ever matched to all holders of a window: holders are compared
by document, so a passage that stands everywhere burdens no task.

Words are runs of bytes other than ASCII white space, unchanged.  A null text
has none.  A null id counts as larger than all others.  Rows that share an id
never take words from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.llm.sketch import CELLS, count_keys, may_repeat, stretch_hashes
from tollwatch.session import new_work_dir

WINDOW, HALF = 50, 25
LAST = 2**63 - 1  # stands for a null id


def words(text: str | None) -> list[bytes]:
    return text.encode().split() if isinstance(text, str) else []


def windows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and hash of every window of a text."""
    found = words(text)
    if len(found) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(b" ".join(found), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    low = stretch_hashes(0, data, starts[:len(starts) - HALF + 1], ends[HALF - 1:])
    span, width = WINDOW - HALF + 1, 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    return low.view(np.int64), stretch_hashes(1, data, starts[:len(low)], ends[WINDOW - 1:]).view(np.int64)


def anchors(text: str | None) -> np.ndarray:
    return np.unique(windows(text)[0])


def _list_repeatable(sketch):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, cells = sketch.value.bits(), sketch.value.cells
        for batch in batches:
            rows = []
            for doc, text_key, text in zip(batch["doc"], batch["text_key"], batch["text"]):
                found, hashes = windows(text)
                first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
                last = np.append(first[1:], len(found))
                seen = may_repeat(bits, cells, found[first])
                rows += [(int(found[a]), doc, text_key, int(a), hashes[a:b]) for a, b in zip(first[seen], last[seen])]
            yield pd.DataFrame(rows, columns=["anchor", "doc", "text_key", "first", "hashes"])
    return run


def _strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            found = words(text)
            gone = np.zeros(len(found) + 1, np.int32)
            for span in spans if spans is not None else ():
                gone[span["first"]] += 1
                gone[span["first"] + span["windows"] + WINDOW - 1] -= 1
            cover = np.cumsum(gone[:-1]) > 0
            kept = b" ".join(w for w, c in zip(found, cover.tolist()) if not c)
            rows.append((doc_id, len(found), int(cover.sum()), hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"]).astype({"doc_id": "Int64"})


def strip_repeated_passages(docs: DataFrame, cells: int = CELLS) -> DataFrame:
    """Per document: words, words removed, and a digest of the kept words joined by spaces."""
    # An id and a hash tell texts apart, also where ids repeat.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.hash("text").alias("text_key"))
    sketch = docs.sparkSession.sparkContext.broadcast(count_keys(docs, anchors, cells))
    # A written table takes half the room of a checkpoint.
    path = new_work_dir(docs.sparkSession, "passages")
    docs.select("doc", "text_key", "text").mapInPandas(
        _list_repeatable(sketch), "anchor long, doc long, text_key int, first int, hashes array<long>").write.parquet(path)
    runs = docs.sparkSession.read.parquet(path).withColumn("run", F.xxhash64("hashes"))
    kinds = runs.groupBy("anchor", "run").agg(F.min("doc").alias("doc"))
    later = runs.select("anchor", "run", "doc", "text_key", "first", F.size("hashes").alias("windows")).join(
        kinds, ["anchor", "run", "doc"], "left_anti").select("doc", "text_key", "first", "windows")
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    compared = runs.join(kinds.join(mixed, "anchor"), ["anchor", "run", "doc"], "left_semi").select(
        "anchor", "doc", "text_key", "first", F.posexplode("hashes").alias("nth", "hash"))
    holders = compared.groupBy("anchor", "hash").agg(F.min("doc").alias("doc"))
    single = compared.join(holders, ["anchor", "hash", "doc"], "left_anti").select(
        "doc", "text_key", (F.col("first") + F.col("nth")).alias("first"), F.lit(1).alias("windows"))
    spans = later.union(single).groupBy("doc", "text_key").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
    return docs.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans").mapInPandas(
        _strip, "doc_id long, n_words long, n_removed long, kept_sha256 string")
