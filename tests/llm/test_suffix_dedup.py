"""Suffix arrays, common prefixes and removal of repeats against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tollwatch.llm import suffix_dedup


def _text(data: bytes) -> np.ndarray:
    return np.append(np.frombuffer(data, np.uint8).astype(np.int64) + 1, 0)


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_and_prefixes(seed):
    rng = random.Random(seed)
    data = bytes(rng.choice(b"abc"[:1 + seed % 3]) for _ in range(rng.randint(0, 300)))
    data += data[:seed * 3]
    order = suffix_dedup.suffix_array(_text(data))
    assert order.tolist() == sorted(range(len(data) + 1), key=lambda i: data[i:])
    shared = suffix_dedup.common_prefixes(_text(data), order)
    for a, b in zip(order[:-1], order[1:]):
        n = 0
        while max(a, b) + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        assert shared[b] == n


def test_repeats_are_removed_everywhere(spark):
    rng = random.Random(5)
    words = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage = words(450)
    texts = [words(500) + passage + words(30), passage + words(700), words(900), "x" * 1000, None, "", words(600)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[6]), (None, "short")]
    got = {r.doc_id: r for r in suffix_dedup.strip_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    size = len(passage.encode())
    assert [got[i].n_removed for i in range(7)] == [size, size, 0, 1000, 0, 0, len(texts[6].encode())]
    assert got[7].n_spans == 1 and got[None].n_removed == 0


def all_strings(rows):
    """Expected rows, from every string of the given length."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    length = suffix_dedup.LENGTH
    count = Counter(data[i:i + length] for _, data in texts for i in range(len(data) - length + 1))
    for doc_id, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if count[data[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(data) else 0
        yield doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("few_kinds", [suffix_dedup.FEW_KINDS, 3])  # crowded keys take another way
def test_equals_all_strings(spark, few_kinds):
    """A passage with other neighbours in each text, copies, edits, periods and odd rows."""
    rng = random.Random(6)
    words = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, period = words(700), words(7)
    rows = [(i, words(rng.randint(0, 300)) + passage[rng.choice([0, 0, 150]):] + words(rng.randint(0, 300))) for i in range(25)]
    rows += [(30, passage[:350] + "!" + passage[350:]), (31, period * 90), (32, words(20) + period * 70), (33, words(399)),
             (34, rows[0][1]), (34, rows[0][1]), (34, rows[1][1]), (None, words(900)), (None, None), (35, ""), (36, "x" * 400)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string").repartition(3)
    got = [tuple(r) for r in suffix_dedup.strip_repeats(table, few_kinds).collect()]
    assert sorted(got, key=str) == sorted(all_strings(rows), key=str)


def test_empty_table(spark):
    assert suffix_dedup.strip_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
