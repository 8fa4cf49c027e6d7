"""Removal of byte strings that repeat anywhere in a corpus, with suffix arrays.

A string of ``LENGTH`` bytes is removed wherever it stands if it starts at
two places or more.  Every window of that length has an anchor, the lowest hash
of its short strings, and reaches far to the left or far to the right of it.
The bytes that all such windows share with their anchor are their key, so equal
windows have equal keys.

1. A count-min sketch of all keys tells which may stand at two places; windows
   with another key can't repeat and are never looked at again.
2. Windows around one anchor with one key are a part.  Parts with equal bytes
   repeat as a whole; they are counted, and no text moves for them.
3. Where a key has different parts, one of each kind is dealt by key to shards.
   Each shard builds a suffix array by induced sorting and compares neighbours
   by permuted common prefixes.  A key with very many kinds, such as the edge of
   a passage that stands in a large share of all texts, would not fit a shard:
   its windows are grouped by 128-bit hashes over all tasks instead.

Texts are UTF-8 bytes; null counts as empty.  Repeated rows are copies of each
other like all equal texts, so whatever is long enough goes from all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.llm.sketch import CELLS, count_keys, may_repeat, stretch_hashes

LENGTH, GRAM = 400, 32
HALF = (LENGTH - GRAM) // 2  # bytes beside the anchor that belong to a key
CHUNK = 4 << 20  # bytes of one text handled at a time
SHARD_BYTES, FEW_KINDS = 1 << 20, 1_000
SYMBOLS = 258  # an end mark, 256 bytes, and a mark between texts


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The suffix order that follows from sorted leftmost-smaller suffixes, bucket by bucket."""
    size = np.bincount(text, minlength=SYMBOLS)
    ends = np.cumsum(size)
    heads = ends - size
    order = np.full(len(text), -1, np.int64)
    seeds = np.split(lms, np.cumsum(np.bincount(text[lms], minlength=SYMBOLS))[:-1])

    def before(batch: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = batch[batch > 0] - 1
        at = at[small[at] == kind]
        at = at[np.argsort(text[at], kind="stable")]
        count = np.bincount(text[at], minlength=SYMBOLS)
        return at, count, np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)

    free = heads.copy()
    for symbol in np.flatnonzero(size):
        done = heads[symbol]
        while done < free[symbol]:
            batch, done = order[done:free[symbol]], free[symbol]
            at, count, nth = before(batch, False)
            order[free[text[at]] + nth] = at
            free += count
        at, count, nth = before(seeds[symbol], False)
        order[free[text[at]] + nth] = at
        free += count
    last = ends.copy()
    for symbol in np.flatnonzero(size)[::-1]:
        done = ends[symbol]
        while done > last[symbol]:
            batch, done = order[last[symbol]:done][::-1], last[symbol]
            at, count, nth = before(batch, True)
            order[last[text[at]] - 1 - nth] = at
            last -= count
        at, count, nth = before(order[heads[symbol]:free[symbol]][::-1], True)
        order[last[text[at]] - 1 - nth] = at
        last -= count
    order[0] = len(text) - 1
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order; the last symbol must be the only 0."""
    n = len(text)
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    following = change[np.searchsorted(change, np.arange(n))]  # end of each run of one symbol
    small = np.append(text, 0)[np.minimum(following + 1, n - 1)] > text
    small[-1] = True
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) < 2:
        return _induce(text, small, lms)
    mark = np.zeros(n, bool)
    mark[lms] = True
    order = _induce(text, small, lms[np.argsort(text[lms], kind="stable")])
    order = order[mark[order]]
    # Equal leftmost-smaller strings get equal names.
    power = np.multiply.accumulate(np.full(n + 1, 0x9E3779B97F4A7C15, np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(7)) * power[:n], dtype=np.uint64)])
    stop = np.full(n, n)
    stop[lms[:-1]] = lms[1:] + 1
    one, two = order[:-1], order[1:]
    low, high = np.minimum(one, two), np.maximum(one, two)
    same = (stop[one] - one == stop[two] - two) & (
        (total[stop[low]] - total[low]) * power[high - low - 1] == total[stop[high]] - total[high])
    names = np.zeros(n, np.int64)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    rank = names[lms]
    step = 1
    while rank.max() < len(lms) - 1:  # names still repeat: sort them by what follows
        key = rank * (len(lms) + 1) + np.append(rank[step:] + 1, np.zeros(min(step, len(lms)), np.int64))
        _, rank = np.unique(key, return_inverse=True)
        step *= 2
    return _induce(text, small, lms[np.argsort(rank)])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """By place in the text: length of the prefix shared with the next smaller suffix."""
    n = len(text)
    smaller = np.full(n, -1, np.int64)
    smaller[order[1:]] = order[:-1]
    at = np.arange(n)
    # One less than at the place before, unless the symbols before differ.
    start = (at == 0) | (smaller <= 0) | (text[at - 1] != text[smaller - 1])
    mine = np.flatnonzero(start & (smaller >= 0))
    shared = np.zeros(n, np.int64)
    raw, live, step = text.astype(np.uint16).tobytes(), mine, 0
    while len(live) and step < 32:
        live = live[text[live + step] == text[smaller[live] + step]]
        shared[live] += 1
        step += 1
    for i in live:
        a, b, width = int(i) + step, int(smaller[i]) + step, 64
        while width:
            if raw[2 * a:2 * (a + width)] == raw[2 * b:2 * (b + width)] and max(a, b) + width <= n:
                a, b, width = a + width, b + width, width * 2
            else:
                width //= 2
        shared[i] = a - i
    origin = np.maximum.accumulate(np.where(start, at, 0))
    return np.maximum(shared[origin] - (at - origin), 0)


def repeated(parts: list[bytes]) -> list[np.ndarray]:
    """For each part: which of its windows also start elsewhere in the parts."""
    text = np.frombuffer(b"\xff".join(parts), np.uint8).astype(np.int64) + 1
    text = np.append(text, 0)
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    long = shared[order] >= LENGTH
    twice = np.zeros(len(text), bool)
    twice[order[long]] = True
    twice[order[np.flatnonzero(long) - 1]] = True
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return [twice[s:s + len(p) - LENGTH + 1] for s, p in zip(starts, parts)]


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each anchor, and the first and last window that it stands for."""
    low, width = raw.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:  # hashes of twice the length from pairs of hashes
        low = low[:-width] * np.uint64(0xD6E8FEB86659FD93) + low[width:]
        low = (low ^ low >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        width *= 2
    low = (low >> np.uint64(24) << np.uint64(24)) | np.arange(len(low), dtype=np.uint64)  # the first of equal hashes
    span, width = LENGTH - GRAM + 1, 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    return (low[first] & np.uint64((1 << 24) - 1)).astype(np.int64), first, np.append(first[1:], len(low)) - 1


def _bytes(text: str | None) -> bytes:
    return text.encode() if isinstance(text, str) else b""


def parts(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Chunks of a text: its bytes, and key, start and end of each part in them; last, where the chunk starts."""
    data = np.frombuffer(_bytes(text), np.uint8)
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        raw = data[start:start + CHUNK + LENGTH - 1]
        place, first, last = anchors(raw)
        middle = place - HALF  # the last window that reaches far to the left
        left, right = first <= middle, last > middle
        keys = np.concatenate([
            stretch_hashes(0, raw, place[left] - HALF, place[left] + GRAM),
            stretch_hashes(1, raw, place[right], place[right] + GRAM + HALF)]).view(np.int64)
        begin = np.concatenate([first[left], np.maximum(first, middle + 1)[right]])
        end = np.concatenate([np.minimum(last, middle)[left], last[right]]) + LENGTH
        yield raw, keys, begin, end, start


def part_keys(text: str | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(keys for _, keys, _, _, _ in parts(text))])


PART = "key long, doc long, text_key long, first int, size int, one long, two long"


def _list_repeatable(sketch):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, cells = sketch.value.bits(), sketch.value.cells
        for batch in batches:
            for doc, text_key, text in zip(batch["doc"], batch["text_key"], batch["text"]):
                for raw, keys, begin, end, start in parts(text):
                    seen = may_repeat(bits, cells, keys)
                    if seen.any():
                        begin, end = begin[seen], end[seen]
                        yield pd.DataFrame({
                            "key": keys[seen], "doc": doc, "text_key": text_key, "first": begin + start, "size": end - begin,
                            "one": stretch_hashes(0, raw, begin, end).view(np.int64),
                            "two": stretch_hashes(1, raw, begin, end).view(np.int64)})
    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text_key, text, places in zip(batch["doc"], batch["text_key"], batch["text"], batch["places"]):
            data = _bytes(text)
            rows += [(p["key"], p["kinds"], doc, text_key, p["first"], data[p["first"]:p["first"] + p["size"]]) for p in places]
        yield pd.DataFrame(rows, columns=["key", "kinds", "doc", "text_key", "first", "part"])


def _repeats_within(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Repeated stretches among the parts of some keys, about ``SHARD_BYTES`` at a time."""
    before = rows["part"].str.len().groupby(rows["key"]).sum().cumsum()
    for _, shard in rows.groupby(rows["key"].map(before // SHARD_BYTES)):
        out = []
        for doc, text_key, first, twice in zip(shard["doc"], shard["text_key"], shard["first"], repeated(list(shard["part"]))):
            edge = np.flatnonzero(np.diff(np.concatenate([[0], twice.astype(np.int8), [0]])))
            out += [(doc, text_key, first + int(a), int(b - a - 1 + LENGTH)) for a, b in zip(edge[::2], edge[1::2])]
        yield pd.DataFrame(out, columns=["doc", "text_key", "first", "size"])


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by key; the last key of a batch may go on in the next."""
    rest = pd.DataFrame(columns=["key"])
    for batch in batches:
        rows = pd.concat([rest, batch]) if len(rest) else batch
        open_ = rows["key"] == rows["key"].iloc[-1] if len(rows) else []
        rest = rows[open_]
        yield from _repeats_within(rows[~open_]) if len(rest) < len(rows) else ()
    if len(rest):
        yield from _repeats_within(rest)


def _hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, text_key, first, part in zip(batch["doc"], batch["text_key"], batch["first"], batch["part"]):
            raw = np.frombuffer(part, np.uint8)
            begin = np.arange(len(raw) - LENGTH + 1)
            yield pd.DataFrame({"one": stretch_hashes(0, raw, begin, begin + LENGTH).view(np.int64),
                                "two": stretch_hashes(1, raw, begin, begin + LENGTH).view(np.int64),
                                "doc": doc, "text_key": text_key, "first": first + begin})


def _strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data = _bytes(text)
            gone = np.zeros(len(data) + 1, np.int32)
            for span in spans if spans is not None else ():
                gone[span["first"]] += 1
                gone[span["first"] + span["size"]] -= 1
            cover = np.cumsum(gone[:-1]) > 0
            runs = int((np.diff(np.append(0, cover.astype(np.int8))) == 1).sum())
            kept = np.frombuffer(data, np.uint8)[~cover].tobytes()
            rows.append((doc_id, len(data), int(cover.sum()), runs, hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype(
            {"doc_id": "Int64"})


def strip_repeats(docs: DataFrame, few_kinds: int = FEW_KINDS, cells: int = CELLS) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of the remaining bytes."""
    # An id and a hash tell texts apart, also where ids repeat or are null.
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-1)).alias("doc"), F.xxhash64("text").alias("text_key"))
    text, place = ["doc", "text_key"], ["doc", "text_key", "first"]
    sketch = docs.sparkSession.sparkContext.broadcast(count_keys(docs, part_keys, cells))
    found = docs.mapInPandas(_list_repeatable(sketch), PART).checkpoint()
    kinds = found.groupBy("key", "one", "two").agg(F.count("*").alias("n"), F.min(F.struct(*place, "size")).alias("at"))
    whole = found.join(kinds.where("n > 1"), ["key", "one", "two"], "left_semi").select(*place, "size")
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    places = kinds.join(mixed, "key").select("key", "kinds", "at.*").groupBy(*text).agg(
        F.collect_list(F.struct("key", "kinds", "first", "size")).alias("places"))
    cut = docs.join(places, text).mapInPandas(
        _cut, "key long, kinds long, doc long, text_key long, first int, part binary").checkpoint()
    shards = (cut.agg(F.sum(F.length("part"))).first()[0] or 0) // SHARD_BYTES + 1
    within = cut.where(F.col("kinds") <= few_kinds).repartition(shards, "key").sortWithinPartitions("key").mapInPandas(
        _search, "doc long, text_key long, first int, size int")
    windows = cut.where(F.col("kinds") > few_kinds).mapInPandas(
        _hash_windows, "one long, two long, doc long, text_key long, first int")
    lone = windows.groupBy("one", "two").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("at")).where("n = 1")
    crowded = windows.join(lone.select("at.*"), place, "left_anti").select(*place, F.lit(LENGTH).alias("size"))
    spans = whole.union(within).union(crowded).groupBy(*text).agg(F.collect_list(F.struct("first", "size")).alias("spans"))
    return docs.join(spans, text, "left").mapInPandas(
        _strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
