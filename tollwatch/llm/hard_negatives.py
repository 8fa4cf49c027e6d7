"""Hard negatives by inner product, found through a packed R-tree.

A row's score is its inner product with an anchor.  Positives are an anchor's
best rows of the same label; hard negatives are rows of another label that
score within a share of a positive's score.

The index is a table.  Rows are dealt to tiles by their first coordinate, and
each tile is packed by sorting into slabs along one coordinate after another,
until a node is small.  A node keeps the bounding box of its vectors, which
bounds every inner product with them from both sides.  Blocks of anchors visit
each tile and open its nodes best bound first; boxes outside the score windows,
or strictly below the worst score still wanted, stay closed.  Only the best
rows of each tile travel on, so a tile's memory is bounded and nothing is lost:
results equal a comparison with every row.

Vectors are integers, so scores are exact.  Rows without id, label or vector,
or with a null or non-finite entry, take no part; nor do vectors shorter than
the longest.  Of several rows with one id, the least (label, vector) counts.
Equal scores are ranked by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
TILE_ROWS, NODE_ROWS, SLABS = 250_000, 1024, 4
ANCHORS = 1024  # anchors that visit a tile together
POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # percent of the positive's score
FARTHEST = 2**62
USABLE = ("vec_id is not null and label is not null and size(embedding) > 0 and "
          "forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('inf'))")
NODE = "tile int, anchors boolean, ids binary, labels binary, vectors binary, least binary, most binary"


def usable_rows(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, embedding): one row per id, entries as integers."""
    rows = embeddings.where(USABLE).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("embedding"))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*").checkpoint()
    longest = one.agg(F.max(F.size("embedding"))).first()[0] or 0
    return one.where(F.size("embedding") == longest)


def packed_order(vectors: np.ndarray, node_rows: int = NODE_ROWS) -> list[np.ndarray]:
    """Rows of each node: slabs along the widest coordinates, sorted one after another."""
    widest = np.argsort(-vectors.var(axis=0), kind="stable")
    nodes, depth = [np.arange(len(vectors))], 0
    while len(nodes[0]) > node_rows:
        by = vectors[:, widest[depth % len(widest)]]
        nodes = [slab for node in nodes for slab in np.array_split(node[np.argsort(by[node], kind="stable")], SLABS)]
        depth += 1
    return nodes


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kept = [b for b in batches if len(b)]
    if not kept:
        return
    rows = pd.concat(kept)
    vectors = np.stack(rows["embedding"].to_numpy())
    ids, labels, tile = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), int(rows["tile"].iloc[0])
    for node in packed_order(vectors):
        inside = vectors[node]
        yield pd.DataFrame([(tile, False, ids[node].tobytes(), labels[node].tobytes(), inside.tobytes(),
                             inside.min(axis=0).tobytes(), inside.max(axis=0).tobytes())],
                           columns=["tile", "anchors", "ids", "labels", "vectors", "least", "most"])


def build_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """The nodes of all tiles, and how many tiles there are."""
    tiles = rows.count() // TILE_ROWS + 1
    dealt = rows.repartitionByRange(tiles, F.col("embedding")[0], "vec_id").withColumn("tile", F.spark_partition_id())
    return dealt.mapInPandas(_pack, NODE).checkpoint(), tiles


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


class Tile:
    """The nodes of one tile and the search through them."""

    def __init__(self) -> None:
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.least: list[np.ndarray] = []
        self.most: list[np.ndarray] = []
        self.reach = 1

    def add(self, ids: bytes, labels: bytes, vectors: bytes, least: bytes, most: bytes) -> None:
        low, high = _numbers(least), _numbers(most)
        self.reach = max(self.reach, -int(low.min()), int(high.max()))
        small = self.reach < 1 << 15
        self.nodes.append((_numbers(ids), _numbers(labels), _numbers(vectors).reshape(-1, len(low)).astype(
            np.int16 if small else np.int64)))
        self.least.append(low)
        self.most.append(high)

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
             same: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor place, row id, score) of the best ``count`` rows in each anchor's score windows.

        ``low`` and ``high`` have a row per anchor and a column per window.
        """
        # Inner products of this size are exact in doubles, others in integers.
        exact = vectors.shape[1] * self.reach * int(abs(vectors).max()) < 1 << 53
        kind = np.float64 if exact else object
        query, worst = vectors.astype(kind), low.copy()
        least, most = np.array(self.least).astype(kind), np.array(self.most).astype(kind)
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        upper, lower = up @ most.T + down @ least.T, up @ least.T + down @ most.T
        found = [pd.DataFrame({"window": [], "anchor": [], "id": [], "score": []}, dtype=np.int64)]
        for at in np.argsort(-upper.max(axis=0), kind="stable"):
            open_ = np.flatnonzero(((upper[:, at, None] >= worst) & (lower[:, at, None] <= high)).any(axis=1))
            if not len(open_):
                continue
            row_ids, row_labels, rows = self.nodes[at]
            scores = query[open_] @ rows.T.astype(kind)
            fits = (row_labels == labels[open_, None]) == same
            if same:
                fits &= row_ids != ids[open_, None]
            scores = np.where(fits, scores, -np.inf)
            for window in range(low.shape[1]):
                within = np.where(scores <= high[open_, window, None], scores, -np.inf)
                floor = worst[open_, window]
                if len(row_ids) > count:
                    floor = np.maximum(floor, np.partition(within, -count, axis=1)[:, -count])
                anchor, row = np.nonzero((within >= floor[:, None]) & (within > -np.inf))
                if not len(anchor):
                    continue
                new = pd.DataFrame({"window": window, "anchor": open_[anchor], "id": row_ids[row],
                                    "score": within[anchor, row].astype(np.int64)})
                old = found[window] if window < len(found) else found[0].iloc[:0]
                both = pd.concat([old, new]).sort_values(["anchor", "score", "id"], ascending=[True, False, True])
                nth = both.groupby("anchor").cumcount()
                both = both[nth < count]
                found += [both.iloc[:0]] * (window + 1 - len(found))
                found[window] = both
                last = both[nth[nth < count] == count - 1]
                worst[last["anchor"], window] = last["score"]
        out = pd.concat(found)[["anchor", "id", "score"]].drop_duplicates()
        return out["anchor"].to_numpy(), out["id"].to_numpy(), out["score"].to_numpy()


def _visit(same: bool, count: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, place = Tile(), -1
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.tile != place:
                    tile, place = Tile(), row.tile
                if not row.anchors:
                    tile.add(row.ids, row.labels, row.vectors, row.least, row.most)
                    continue
                ids = _numbers(row.ids)
                anchor, found, score = tile.best(
                    ids, _numbers(row.labels), _numbers(row.vectors).reshape(len(ids), -1),
                    _numbers(row.least).reshape(len(ids), -1), _numbers(row.most).reshape(len(ids), -1), same, count)
                yield pd.DataFrame({"anchor_id": ids[anchor], "id": found, "score": score})
    return search


def _block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in (b.iloc[i:i + ANCHORS] for b in batches for i in range(0, len(b), ANCHORS)):
        packed = [np.stack(batch[c].to_numpy()).astype(np.int64).tobytes() for c in ("embedding", "low", "high")]
        yield pd.DataFrame([(0, True, batch["vec_id"].to_numpy().tobytes(), batch["label"].to_numpy().tobytes(), *packed)],
                           columns=["tile", "anchors", "ids", "labels", "vectors", "least", "most"])


def search(index: DataFrame, tiles: int, anchors: DataFrame, same: bool, count: int) -> DataFrame:
    """(anchor_id, id, score): per tile the best rows in the windows ``low`` to ``high`` of each anchor."""
    blocks = anchors.select("vec_id", "label", "embedding", "low", "high").mapInPandas(_block, NODE)
    visits = blocks.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    return index.unionByName(visits).repartition(tiles, "tile").sortWithinPartitions("tile", "anchors").mapInPandas(
        _visit(same, count), "anchor_id long, id long, score long")


def mine(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores."""
    rows = usable_rows(embeddings)
    index, tiles = build_index(rows)
    anchors = rows.where(is_anchor)
    best = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    everything = anchors.withColumn("low", F.array(F.lit(-FARTHEST))).withColumn("high", F.array(F.lit(FARTHEST)))
    positives = search(index, tiles, everything, True, POSITIVES).withColumn(
        "nth", F.row_number().over(best("anchor_id"))).where(F.col("nth") <= POSITIVES).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Whole scores s with LOWEST * positive <= 100 * s <= HIGHEST * positive.
    share = lambda percent: F.col("positive_score") * percent
    windows = positives.groupBy("anchor_id").agg(
        F.collect_list(F.struct((-F.floor(-share(LOWEST) / 100)).alias("low"), F.floor(share(HIGHEST) / 100).alias("high"))).alias("w"))
    # Every anchor has as many windows; those it lacks are empty.
    padded = lambda side, empty: F.slice(F.concat(F.col(f"w.{side}"), F.array_repeat(F.lit(empty), POSITIVES)), 1, POSITIVES)
    wanted = anchors.join(windows, anchors.vec_id == windows.anchor_id).withColumn(
        "low", padded("low", FARTHEST)).withColumn("high", padded("high", -FARTHEST))
    found = search(index, tiles, wanted, False, NEGATIVES)
    scores = found.join(positives, "anchor_id").where(
        (share(LOWEST) <= F.col("score") * 100) & (F.col("score") * 100 <= share(HIGHEST)))
    ranked = scores.withColumn("rank", F.row_number().over(best("anchor_id", "positive_id"))).where(F.col("rank") <= NEGATIVES)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score"))
