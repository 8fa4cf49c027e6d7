"""Hard negatives against a comparison of each anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollwatch.llm import hard_negatives


def rows_with_ties():
    """Made-up vectors near their label's centre, with copies, ties and rows that take no part."""
    random = np.random.default_rng(8)
    centres = random.normal(size=(3, 6))
    vectors = [(i, i % 3, (centres[i % 3] + random.normal(size=6) * 0.7).round(1).tolist()) for i in range(900)]
    copies = [(1000 + i, i % 2, vectors[4][2]) for i in range(300)]
    odd = [(None, 1, [1.0] * 6), (2000, None, [1.0] * 6), (2001, 1, None), (2002, 1, []), (2003, 1, [1.0]),
           (2004, 1, [None] * 6), (2005, 1, [float("nan")] * 6), (2006, 1, [float("inf")] * 6), (2010, 2, [0.0] * 6)]
    return vectors + copies + odd + vectors[:40]


def compare_all(rows):
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and len(vector) == 6 and None not in vector and np.isfinite(vector).all():
            usable[vec_id] = label, np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int)
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-int(vector @ v), i) for i, (_, v) in usable.items())
        for positive, pid in [(-s, i) for s, i in scores if usable[i][0] == label and i != anchor][:5]:
            hard = [(i, -s) for s, i in scores if usable[i][0] != label and 30 * positive <= -100 * s <= 90 * positive]
            for nth, (i, score) in enumerate(hard[:10]):
                yield anchor, pid, nth + 1, i, positive, score


@pytest.mark.parametrize("tile_rows", [hard_negatives.TILE_ROWS, 200])  # one tile, several
def test_equals_comparison_of_all_rows(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows)
    rows = rows_with_ties()
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    found = hard_negatives.mine(table, F.expr("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(compare_all(rows))


def test_packed_nodes_hold_every_row_once():
    vectors = np.random.default_rng(1).integers(-50, 50, (500, 3))
    nodes = hard_negatives.packed_order(vectors, 16)
    assert sorted(np.concatenate(nodes)) == list(range(500)) and max(map(len, nodes)) <= 16
    spread = sum(np.prod(np.ptp(vectors[n], axis=0) / 100) for n in nodes) / len(nodes)
    assert spread < 0.1


def test_closed_nodes_hold_nothing_wanted():
    """Boxes outside the windows stay closed, whatever they hold."""
    tile = hard_negatives.Tile()
    near, far = np.array([[5, 5], [6, 6]]), np.array([[-9, -9], [-8, -8]])
    for ids, box in (([1, 2], near), ([3, 4], far)):
        tile.add(np.array(ids).tobytes(), np.zeros(2, np.int64).tobytes(), box.tobytes(), box.min(0).tobytes(), box.max(0).tobytes())
    tile.nodes[1] = None  # opening it would fail
    found = tile.best(np.array([9]), np.array([1]), np.array([[1, 1]]), np.array([[0]]), np.array([[11]]), False, 5)
    assert [x.tolist() for x in found] == [[0], [1], [10]]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
