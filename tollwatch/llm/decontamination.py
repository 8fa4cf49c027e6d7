"""Benchmark decontamination: find training documents that hold test items.

The items form a BM25 inverted index whose weights are divided by each item's
own score, so that a passage holding all its words scores 1.  Every passage
of every document is a query.  Block-max WAND skips items whose upper bound
stays below the threshold, and loses none above it; it starts only if some
range of items can reach the threshold.  A found item counts as
leaked if the document also holds enough of the word runs of its question
(all but the last sentence) and of its answer (the last sentence).  A run has
five words; a shorter question or answer is one run of its own length.

Null and empty texts neither leak nor match.  Items are handled in blocks of
bounded size; documents are never collected or shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SEGMENT = 64  # words of an item's parts, and the step between passages twice as long
THRESHOLD, OVERLAP = 0.6, 0.6
RUN = 5  # words
BLOCK_CHARS = 8 << 20
POSTINGS = 16  # items in a block of a posting list
TABLE_CELLS = 1 << 24  # greatest weights by word and range of segments, four bytes each


def _runs(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _parts(text: str) -> tuple[list[str], list[str]]:
    """The words of the question and of the answer; a single sentence is both."""
    words = WORD.findall(text.lower())
    for end in reversed([m.end() for m in re.finditer(r"[.!?]\s+", text)]):
        if answer := WORD.findall(text[end:].lower()):
            return words[:len(words) - len(answer)] or words, answer
    return words, words


class ItemIndex:
    """BM25 postings of item segments with the greatest weight of each posting block."""

    def __init__(self, items: list[tuple[int, str]], frequency: dict[str, int], n_items: int,
                 mean_words: float, k1: float = 1.2, b: float = 0.75) -> None:
        self.runs, self.owner = {}, []
        postings = defaultdict(list)
        for item_id, text in items:
            words = WORD.findall(text.lower())
            self.runs[item_id] = [(size := min(RUN, len(part)), _runs(part, size)) for part in _parts(text)]
            for at in range(0, len(words), SEGMENT):
                counts = Counter(words[at:at + SEGMENT])
                size = sum(counts.values())
                weight = {w: log(1 + (n_items - min(frequency[w], n_items) + 0.5) / (frequency[w] + 0.5))
                          * n * (k1 + 1) / (n + k1 * (1 - b + b * size / mean_words))
                          for w, n in counts.items()}
                own = sum(weight.values())
                for w, x in weight.items():
                    postings[w].append((len(self.owner), x / own))
                self.owner.append(item_id)
        self.ids = {w: i + 1 for i, w in enumerate(postings)}
        self.items = [[], *([p[0] for p in x] for x in postings.values())]
        self.weights = [[], *([p[1] for p in x] for x in postings.values())]
        self.block_max = [[max(x[i:i + POSTINGS]) for i in range(0, len(x), POSTINGS)] for x in self.weights]
        self.most = np.array([max(x, default=0.0) for x in self.weights])
        # The same ranges of segments for all words, so that one sum bounds every segment of a range.
        width = ceil(max(1, len(self.owner)) / max(1, TABLE_CELLS // len(self.items)))
        self.range_max = np.zeros((len(self.items), ceil(max(1, len(self.owner)) / width)), np.float32)
        for row, segments, weights in zip(self.range_max, self.items, self.weights):
            np.maximum.at(row, np.array(segments, int) // width, np.array(weights, np.float32))

    def retrieve(self, terms: list[int], threshold: float) -> list[int]:
        """All segments that score at least ``threshold`` for a set of terms."""
        at = dict.fromkeys(terms, 0)
        found = []
        while at:
            order = sorted(at, key=lambda t: self.items[t][at[t]])
            bound, pivot = 0.0, None
            for k, t in enumerate(order):
                bound += self.most[t]
                if bound >= threshold - 1e-9:
                    pivot = self.items[t][at[t]]
                    break
            if pivot is None:
                return found
            while k + 1 < len(order) and self.items[order[k + 1]][at[order[k + 1]]] == pivot:
                k += 1
            places = {t: bisect_left(self.items[t], pivot, at[t]) for t in order[:k + 1]}
            if sum(self.block_max[t][p // POSTINGS] for t, p in places.items()
                   if p < len(self.items[t])) >= threshold - 1e-9:
                score = sum(self.weights[t][p] for t, p in places.items()
                            if p < len(self.items[t]) and self.items[t][p] == pivot)
                if score >= threshold - 1e-9:
                    found.append(pivot)
            for t, p in places.items():
                at[t] = p + (p < len(self.items[t]) and self.items[t][p] == pivot)
                if at[t] >= len(self.items[t]):
                    del at[t]
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float]]:
        """(item_id, question overlap, answer overlap) of each item that the text holds."""
        words = WORD.findall(text.lower()) if isinstance(text, str) else []
        if not words:
            return []
        get = self.ids.get
        ids = np.array([get(w, 0) for w in words])
        # No passage can score more than the greatest weights of its words.
        total = np.concatenate([[0], np.cumsum(self.most[ids])])
        starts = np.arange(0, len(words), SEGMENT)
        ends = np.minimum(starts + 2 * SEGMENT, len(words))
        segments = set()
        for i in np.flatnonzero(total[ends] - total[starts] >= THRESHOLD - 1e-9):
            terms = list(set(ids[starts[i]:ends[i]].tolist()) - {0})
            if self.range_max[terms].sum(0).max() >= THRESHOLD - 1e-4:
                segments.update(self.retrieve(terms, THRESHOLD))
        if not segments:
            return []
        runs = {size: _runs(words, size) for size in {size for s in segments for size, _ in self.runs[self.owner[s]]}}
        out = []
        for item in sorted({self.owner[s] for s in segments}):
            question, answer = (len(part & runs[size]) / len(part) for size, part in self.runs[item])
            if question >= OVERLAP and answer >= OVERLAP:
                out.append((item, question, answer))
        return out


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, question_overlap, answer_overlap) for each leak found.

    Statistics cover all items.  Blocks of items of a bounded size are sent to
    the tasks one after another.
    """
    items = items.where("length(text) > 0 and item_id is not null").select("item_id", "text").distinct()
    size = items.agg(F.count("*"), F.sum(F.length("text"))).first()
    blocks = ceil((size[1] or 0) / BLOCK_CHARS) or 1
    words = items.select("item_id", F.explode(F.expr(r"regexp_extract_all(lower(text), '(?U)\\w+', 0)")).alias("word"))
    n_words = words.count()
    frequency = words.distinct().groupBy("word").count()

    def scan(index) -> DataFrame:
        def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(d, *x) for d, t in zip(batch["doc_id"], batch["text"])
                                    for x in index.value.leaks(t)],
                                   columns=["doc_id", "item_id", "question_overlap", "answer_overlap"]
                                   ).astype({"doc_id": "Int64", "item_id": "Int64", "question_overlap": float,
                                             "answer_overlap": float})
        return docs.select("doc_id", "text").mapInPandas(
            leaks, "doc_id long, item_id long, question_overlap double, answer_overlap double")

    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        own = frequency.join(words.join(part.select("item_id"), "item_id").select("word").distinct(), "word")
        counts = defaultdict(lambda: 1, {r["word"]: r["count"] for r in own.collect()})
        index = ItemIndex([tuple(r) for r in part.orderBy("item_id").collect()], counts, size[0],
                          min(SEGMENT, n_words / max(1, size[0])) or 1)
        leaks = scan(docs.sparkSession.sparkContext.broadcast(index))
        found = leaks if found is None else found.unionAll(leaks)
    return found


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item; a null doc_id stays."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
