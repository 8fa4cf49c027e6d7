"""Byte-level BPE by replaying merges over all distinct pieces of a batch of texts.

Each batch is treated as a corpus: its distinct pieces lie one after another
in one array, an inverted index leads from a token pair's rank to the places
where that pair stands, and ranks are replayed lowest first.  A merge happens
at all places at once and touches only their neighbours.  The result is that of
merging each piece alone.

A worker remembers the ids of pieces, as packed bytes; lists of numbers would
take several times the memory.

A null or empty text gives no ids.  Texts are never cut.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 200_000  # pieces that a worker remembers, and as many older ones
SLICE = 500  # documents handled together, which bounds a task's memory
PACKED = np.dtype("<i4")  # how the ids of a piece are kept
GAP = -1  # stands between pieces
SHIFT, NEVER = 31, 2**62


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.names = list(map(str, range(len(self.tokens))))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # Two neighbours, packed into one number, and the token they become.
        merges = sorted((ranks[token[:i]] << SHIFT | ranks[token[i:]], rank) for token, rank in ranks.items()
                        for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array([*merges, (NEVER, NEVER)]).T.copy()
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours; NEVER if they don't merge."""
        pair = left << SHIFT | right  # negative beside a gap
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece."""
        size = np.array([len(p) for p in pieces], np.int64)
        starts = np.cumsum(size + 1) - size  # a gap stands before each piece and after the last
        parts = np.append(self.bytes[np.frombuffer(b"\0" + b"\0".join(pieces), np.uint8)], GAP)
        parts[starts - 1] = GAP
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
        rank = self.ranks_of(parts[:-1], parts[1:])
        order = np.argsort(rank, kind="stable")[:np.count_nonzero(rank != NEVER)]
        found, first = np.unique(rank[order], return_index=True)
        places = dict(zip(found.tolist(), map(np.ndarray.tolist, np.split(order, first[1:]))))
        queue, apart = list(places), set()
        while queue:
            rank = heapq.heappop(queue)
            at = np.array(sorted(set(places.pop(rank))))
            at = at[self.ranks_of(parts[at], parts[after[at]]) == rank]
            if len(at) > 1:  # of overlapping places every second one merges, from the left
                open_ = np.append(True, after[at[:-1]] != at[1:])
                nth = np.arange(len(at))
                at = at[(nth - np.maximum.accumulate(np.where(open_, nth, 0))) % 2 == 0]
            gone = after[at]
            end = after[gone]
            parts[at], parts[gone] = rank, GAP
            after[at], before[end] = end, at
            touched = np.concatenate([before[at], at])
            new = self.ranks_of(parts[touched], parts[after[touched]])
            if (new < rank).any() and len(at) > 1:
                # The lower rank goes first, so in these pieces later places were merged too early.
                lower, merged = (np.searchsorted(starts, x, "right") for x in (touched[new < rank], at))
                apart.update(set(lower.tolist()).intersection(merged[1:][merged[1:] == merged[:-1]].tolist()))
            for place, rank in zip(touched.tolist(), new.tolist()):
                if rank == NEVER:
                    continue
                if rank in places:
                    places[rank].append(place)
                else:
                    places[rank] = [place]
                    heapq.heappush(queue, rank)
        left = parts >= 0
        count = np.append(0, np.cumsum(left)) * PACKED.itemsize
        ids = parts[left].astype(PACKED).tobytes()
        out = [ids[a:b] for a, b in zip(count[starts].tolist(), count[starts + size].tolist())]
        for i in apart:
            out[i - 1] = self.replay_one(pieces[i - 1])
        return out

    def replay_one(self, piece: bytes) -> bytes:
        """The packed ids of one piece, by one merge after another."""
        parts = self.bytes[np.frombuffer(piece, np.uint8)]
        while len(parts) > 1:
            ranks = self.ranks_of(parts[:-1], parts[1:])
            at = int(ranks.argmin())
            if ranks[at] == NEVER:
                break
            parts = np.concatenate([parts[:at], ranks[at:at + 1], parts[at + 2:]])
        return parts.astype(PACKED).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Make sure that the ids of all these pieces are known."""
        if len(self.known) > KNOWN_PIECES:
            self.known, self.older = {}, self.known
        missing = pieces.difference(self.known)
        self.known.update((piece, self.older[piece]) for piece in missing.intersection(self.older))
        new = list(missing.difference(self.older))
        data = [piece.encode() for piece in new]
        self.known.update((piece, self.ranks[raw].to_bytes(PACKED.itemsize, "little")) for piece, raw in zip(new, data) if raw in self.ranks)
        rest = [(piece, raw) for piece, raw in zip(new, data) if raw not in self.ranks]
        if rest:
            self.known.update(zip([piece for piece, _ in rest], self.replay([raw for _, raw in rest])))

    def encode_arrays(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.split(text) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), PACKED) for pieces in split]

    def encode_batch(self, texts: list[str | None]) -> list[list[int]]:
        return [ids.tolist() for ids in self.encode_arrays(texts)]

    def digest(self, found: np.ndarray) -> tuple[int, str, str]:
        """Number of ids, and digests of the ids and of the bytes they decode to."""
        ids = found.tolist()
        written = " ".join(map(self.names.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(self.decode(ids)).hexdigest()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)  # later tasks of a worker go on with the pieces it knows
def _on_worker(ranks_path: str) -> ByteBpe:
    with open(ranks_path) as lines:
        return ByteBpe(read_ranks(lines))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The documents with a column ``token_ids``; a column of that name is replaced."""
    return _with_ids(docs, ranks_path, digest=False)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the bytes they decode to."""
    return _with_ids(docs.select("doc_id", "text"), ranks_path, digest=True)


def _with_ids(docs: DataFrame, ranks_path: str, digest: bool) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(ranks_path)  # the vocabulary has a fixed size
    ranks_file = ranks_path.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _on_worker(SparkFiles.get(ranks_file))
        for batch in (b.iloc[i:i + SLICE] for b in batches for i in range(0, len(b), SLICE)):
            texts = [t if isinstance(t, str) else None for t in batch["text"]]
            ids = bpe.encode_arrays(texts)
            if not digest:
                yield batch.assign(token_ids=ids)
                continue
            found = pd.DataFrame(map(bpe.digest, ids), columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield found

    if digest:
        return docs.mapInPandas(
            encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
    kept = docs.drop("token_ids")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInPandas(encode, f"{columns}, token_ids array<int>")
