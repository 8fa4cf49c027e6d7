"""Secret scan: fixed credential patterns, and hard-to-guess values near credential words.

The guess cost of a value is the cheapest way to write it as a chain of
dictionary words, dates, repeats, keyboard walks and brute-force characters,
found by dynamic programming and given as log10 of the guesses needed.  A
value that stands in a credential context and costs at least
``MIN_GUESSES_LOG10`` is reported whole as kind ``guess``, unless the pattern
for assignments covers it already.

A null or empty text has no spans.  Every row gives one row, repeated rows too.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
MIN_GUESSES_LOG10 = 10.0

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A value in quotes ends at the same quote, any other at white space, a quote, a comma or a semicolon.
CONTEXT = re.compile(r"""(?:password|passwd|secret|token|api_?key|pwd|passphrase|credentials?|private_?key|auth|bearer|login)"""
                     r"""["']?\x20*[:=]\x20*(?:"((?:\\\S|[^\s"\\]){6,})"|'((?:\\\S|[^\s'\\]){6,})'|["']?([^\s"',;]{6,}))""",
                     re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CONTEXT_HINTS = (*ASSIGN_HINTS, "pwd", "passphrase", "credential", "private", "auth", "bearer", "login")

# Common password words, most common first; the rank is the number of guesses.
WORDS = ("password", "welcome", "admin", "login", "dragon", "monkey", "letmein", "master", "secret",
         "sunshine", "princess", "football", "baseball", "shadow", "summer", "winter", "spring",
         "autumn", "hello", "test", "user", "guest", "root", "changeme", "default", "example",
         "your", "my", "the", "token", "key", "pass", "word", "love", "home", "work", "company")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")
_RANKS = {word: rank for rank, word in enumerate(WORDS, start=2)}
_NEXT_KEYS = {a + b for row in KEY_ROWS for s in (row, row[::-1]) for a, b in zip(s, s[1:])}
_LONGEST_WORD = max(map(len, WORDS))
_LONGEST_DATE = 10


def _alphabet(ch: str) -> int:
    return 10 if ch.isdigit() else 26 if ch.isalpha() else 33


def guess_cost(value: str, enough: float = math.inf) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``, or ``enough`` if it is not below that."""
    low, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    cheap = same = 0  # last place reached for less than enough; start of the equal characters around i
    walk = 0  # start of the keyboard walk around i
    for i in range(n):
        if i > cheap:
            return enough

        def offer(end: int, guesses: float, start: int = i) -> None:
            nonlocal cheap
            best[end] = min(best[end], best[start] + math.log10(guesses))
            if best[end] < enough:
                cheap = max(cheap, end)

        offer(i + 1, _alphabet(value[i]))
        for end in range(i + 2, min(n, i + _LONGEST_WORD) + 1):
            if low[i:end] in _RANKS:
                offer(end, _RANKS[low[i:end]] * (1 if value[i:end] == low[i:end] else 2))
        if date := DATE.match(value, i):
            offer(date.end(), 365 * 100 if date.end() - i > 4 else 100)
        # No word or date ends deeper in a repeat or walk, so that one from its start is cheaper there.
        same = same if low[i] == low[same] else i
        if i - same <= max(_LONGEST_WORD, _LONGEST_DATE):
            end = i + 1
            while end < n and low[end] == low[i]:
                end += 1
                offer(end, _alphabet(value[i]) * (end - i))
        walk = walk if i and low[i - 1:i + 1] in _NEXT_KEYS else i
        if i - walk <= max(_LONGEST_WORD, _LONGEST_DATE):
            end = i + 1
            while end < n and low[end - 1:end + 1] in _NEXT_KEYS:
                end += 1
                if end - i >= 3:
                    offer(end, 40 * 2 * (end - i))
    return min(best[n], enough)


def _values(text: str) -> Iterator[tuple[int, int, bool]]:
    """(start, end, whether it is hard to guess) of each value in a credential context."""
    at = 0
    while found := CONTEXT.search(text, at):
        start, end = found.span(found.lastindex)
        hard = guess_cost(text[start:end], MIN_GUESSES_LOG10) >= MIN_GUESSES_LOG10
        yield start, end, hard
        at = end if hard else start  # an easy value can be the next context


def find_secrets(text: str | None, whole: bool = False) -> list[tuple[int, int, int]]:
    """Spans (start, end, index into KINDS) in code points, in order of start and kind.

    With ``whole``, values of which the pattern for assignments covers only the
    first part are included even if they are easy to guess.
    """
    if not text:
        return []
    low = text.lower()
    spans = []
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    starts, ends = [s[0] for s in spans], [0, *(s[1] for s in spans)]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if any(hint in low for hint in CONTEXT_HINTS):
        for start, end, hard in _values(text):
            covered = ends[bisect_right(starts, start)]  # end of the last assignment that starts before the value
            if end > covered and (hard or whole and start < covered):
                spans.append((start, end, 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind, all spans and a digest of the pattern spans."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                spans = find_secrets(text)
                counts = [sum(s[2] == kind for s in spans) for kind in range(3)]
                base = _join([s for s in spans if s[2] < 3])
                rows.append((doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), _join(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex",
                                              "base_sha256", "spans"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every found span replaced by ``mask``; other columns stay as they are."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for start, end, _ in find_secrets(text, whole=True):
                if end <= at:
                    continue
                if start >= at:
                    parts += [text[at:start], mask]
                at = end
            return "".join([*parts, text[at:]]) if parts else text
        return texts.map(clean, na_action="ignore")

    return docs.withColumn("text", redact("text"))
