"""Removal of repeated passages against a comparison of all windows."""

import hashlib
import random
import re

import pytest

from tollwatch.llm import passage_dedup
from tollwatch.llm.sketch import CELLS, count_keys

random.seed(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n))


SHARED, BORDER = prose(80), prose(50)
ROWS = [
    (9, f"{prose(30)} {SHARED} {prose(40)}"), (2, f"{prose(5)}\t{SHARED.replace(' ', chr(10))}"), (4, SHARED), (4, SHARED),
    (5, f"{BORDER} {prose(9)}"), (6, f"{prose(9)} {BORDER}"), (7, f"{prose(9)} {BORDER[:-1]}"),
    (8, " ".join(["same"] * 120)), (10, " ".join(["same"] * 49)), (11, " ".join(["same"] * 51)),
    (12, None), (13, ""), (14, " \n"), (None, f"no id {BORDER}"), (None, f"nor here {BORDER}"),
    (15, f"{SHARED} {prose(3)} {SHARED}"), (16, "é ü " * 60), (17, "é ü " * 70),
    (18, f"{prose(20)} {BORDER}"), (18, f"{prose(25)} {BORDER}"), *[(100 + i, SHARED) for i in range(30)]]


def all_windows(rows):
    """Expected rows, from every window of every text."""
    place = lambda doc_id: float("inf") if doc_id is None else doc_id
    texts = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            first[window] = min(first.get(window, place(doc_id)), place(doc_id))
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < place(doc_id):
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("cells", [CELLS, 1024, 2])  # the last sketch is full and lets all through
def test_equals_all_windows(spark, cells):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, doc string").repartition(3)
    found = [tuple(r) for r in passage_dedup.strip_repeated_passages(docs, cells).collect()]
    assert sorted(found, key=str) == sorted(all_windows(ROWS), key=str)
    assert sum(r[2] for r in found) > 2000


def test_sketch_lets_only_repeated_anchors_through(spark):
    once = spark.createDataFrame([(prose(200),) for _ in range(20)], "text string")
    assert count_keys(once, passage_dedup.anchors).bits().sum() == 0
    assert count_keys(once.union(once), passage_dedup.anchors).bits().sum() > 0


def test_empty_table(spark):
    assert passage_dedup.strip_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
