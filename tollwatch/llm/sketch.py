"""Count-min sketches of the keys in texts, and hashes of stretches of bytes.

A sketch tells which keys may stand in the texts more than once.  It never
counts too low: a key that it has seen once is left out safely.  It has a
fixed size, so with more text it lets more keys through, and the exact
comparison that follows has more to do.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ROWS, CELLS, SEGMENT = 2, 1 << 26, 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers = [np.ones(1, np.uint64) for _ in range(4)]


def _power(which: int, count: int) -> np.ndarray:
    """Powers 0 to ``count`` of a base (0, 1) or of its inverse modulo 2**64 (2, 3)."""
    if len(_powers[which]) <= count:
        base = BASES[which % 2] if which < 2 else pow(BASES[which % 2], -1, 1 << 64)
        factors = np.full(2 * count + 1, base, np.uint64)
        factors[0] = 1
        _powers[which] = np.multiply.accumulate(factors)
    return _powers[which][:count + 1]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def stretch_hashes(which: int, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash (0 or 1) of each stretch of ``data`` from ``first`` to before ``last``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(which, len(data))[:-1], out=total[1:])
    return mix((total[last] - total[first]) * _power(which + 2, len(data))[first])


def _places(keys: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The place of each key in every row of a sketch with ``cells`` places a row."""
    for row in range(ROWS):
        mixed = mix(keys.view(np.uint64) * np.uint64(2 * row + 1) + np.uint64(row))
        yield (mixed & np.uint64(cells - 1)).astype(np.int64) + row * cells


@dataclass(frozen=True)
class Sketch:
    """A bit for each place that was counted twice or more; 16 MB at most."""

    cells: int
    segments: dict[int, bytes]

    def bits(self) -> np.ndarray:
        empty = bytes(SEGMENT // 8)
        return np.frombuffer(b"".join(
            zlib.decompress(self.segments[i]) if i in self.segments else empty
            for i in range(max(1, ROWS * self.cells // SEGMENT))), np.uint8)


def may_repeat(bits: np.ndarray, cells: int, keys: np.ndarray) -> np.ndarray:
    """For each key: whether the texts may hold it more than once."""
    seen = np.ones(len(keys), bool)
    for places in _places(keys, cells):
        seen &= (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
    return seen


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, places in zip(batch["segment"], batch["places"]):
            found = np.cumsum(np.frombuffer(zlib.decompress(places), np.int32))
            total = counts.setdefault(segment, np.zeros(SEGMENT, np.uint8))
            total[found >> 1] = np.minimum(total[found >> 1] + 1 + (found & 1), 2)
    for segment, total in counts.items():
        yield pd.DataFrame({"segment": [segment], "bits": [zlib.compress(np.packbits(total > 1).tobytes(), 1)]})


def count_keys(texts: DataFrame, keys_of: Callable[[str | None], np.ndarray], cells: int = CELLS) -> Sketch:
    """Count ``keys_of`` each row's ``text``: tasks fill sketches of their own, which Spark merges."""
    def summed(keys: list[np.ndarray]) -> pd.DataFrame:
        places, counts = np.unique(np.concatenate(list(_places(np.concatenate(keys), cells))), return_counts=True)
        edges = np.flatnonzero(np.diff(places // SEGMENT, prepend=-1))[1:]
        packed = lambda rising: zlib.compress(np.diff(rising, prepend=0).astype(np.int32).tobytes(), 1)
        return pd.DataFrame([(int(p[0] // SEGMENT), packed(p % SEGMENT * 2 + (n > 1)))
                             for p, n in zip(np.split(places, edges), np.split(counts, edges)) if len(p)],
                            columns=["segment", "places"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(keys_of(text))
                size += len(waiting[-1])
                if size > 1_000_000:
                    yield summed(waiting)
                    waiting, size = [], 0
        if size:
            yield summed(waiting)

    parts = texts.select("text").mapInPandas(count, "segment int, places binary")
    merged = parts.repartition("segment").mapInPandas(_merge, "segment int, bits binary")
    return Sketch(cells, {r.segment: bytes(r.bits) for r in merged.collect()})
