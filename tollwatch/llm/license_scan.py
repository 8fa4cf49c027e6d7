"""License scan: phrases at word positions, and lines that contain a license statement.

A line matches a template if it holds at least ``CONTAINMENT`` of the
template's distinct words.  Template words are ordered by how many documents
hold them, rarest first.  A matching line must hold one of the first words of
that order (prefix filter), enough words (length filter), and enough of them
from the first match on (positional filter).

Only texts that hold one of these words, or a phrase's last word, are lower-cased
and split into words; in all others words are merely counted.

A null text is empty: no words, no labels, score 0.  Each row gives one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters, digits and everything beyond ASCII; A-Z is lower-cased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same before lower-casing.  Single characters are looked up in a table, ranges are compared one by one.
ANY_CASE_WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Statements by which texts name their license.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by": "creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mpl": "subject to the terms of the mozilla public license v 2 0",
}
CONTAINMENT = 0.9


def _lower(column: str):
    return F.translate(F.coalesce(F.col(column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return F.regexp_extract_all(text, F.lit(f"({WORD})"))


def _mentions(text, words: Iterable[str]):
    """Whether one of the words stands in the text, be it within another word; A-Z equals a-z."""
    return F.coalesce(text, F.lit("")).rlike(f"(?i:{'|'.join(map(re.escape, sorted(set(words))))})")


def _places(words: str, phrase: list[str]):
    """Indexes in the array column ``words`` where the phrase's words stand one after another."""
    starts = F.filter(F.transform(words, lambda w, i: F.when(w == phrase[0], i)), lambda i: i.isNotNull())
    return F.filter(starts, lambda i: reduce(lambda a, b: a & b, [
        F.get(words, i + k).eqNullSafe(F.lit(word)) for k, word in enumerate(phrase)]))


def matching_lines(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """(text_key, label, containment) of each text with a line that matches a template."""
    terms = sorted({w for t in templates.values() for w in t.split()})
    lower = docs.select(F.lower("text").alias("text"))
    frequency = lower.agg(*[F.count_if(F.contains("text", F.lit(w))).alias(f"n{k}") for k, w in enumerate(terms)]).first()
    frequency = dict(zip(terms, frequency))
    prefixes = []
    for label, text in templates.items():
        order = sorted(set(text.split()), key=lambda w: (frequency[w], w))
        need = -int(-CONTAINMENT * len(order) // 1)
        prefixes += [(word, label, at, need, order) for at, word in enumerate(order[:len(order) - need + 1])]
    index = docs.sparkSession.createDataFrame(
        prefixes, "term string, label string, place int, need int, template array<string>")
    first = {p[0] for p in prefixes}
    lines = docs.where(_mentions(F.col("text"), first)).select(
        F.xxhash64("text").alias("text_key"), F.explode(F.split("text", "\n")).alias("line")).where(_mentions(F.col("line"), first))
    lines = lines.select("text_key", F.array_intersect(_words(_lower("line")), F.array(*map(F.lit, terms))).alias("held"))
    shortest = min(p[3] for p in prefixes)
    candidates = lines.where(F.size("held") >= shortest).withColumn("term", F.explode("held")).join(
        F.broadcast(index), "term")  # as small as the templates
    common = F.size(F.array_intersect("held", "template"))
    return candidates.where((F.size("held") >= F.col("need")) & (F.size("template") - F.col("place") >= F.col("need"))
                            ).where(common >= F.col("need")).groupBy("text_key", "label").agg(
        F.max(common / F.size("template")).alias("containment"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Per document: word and phrase counts, first and last place, labels and score."""
    last = [p.split()[-1] for p in phrases]
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
                        F.when(_mentions(F.col("text"), last), _words(_lower("text"))).otherwise(F.array().cast("array<string>")).alias("words"))
    stands = {phrase: _places("words", phrase.split()) for phrase in phrases}
    places = words.select("doc_id", "text_key", "n_words",
                          *[F.when(F.array_contains("words", p), s).otherwise(F.array().cast("array<int>")).alias(f"p{k}")
                            for k, (p, s) in enumerate(zip(last, stands.values()))])
    every = F.concat(*[f"p{k}" for k in range(len(phrases))])
    base = F.array_distinct(F.filter(F.array(*[F.when(F.size(f"p{k}") > 0, F.lit(label)) for k, label in enumerate(phrases.values())]),
                                     lambda x: x.isNotNull()))
    found = matching_lines(docs, templates).groupBy("text_key").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    none = F.array().cast("array<string>")
    return places.select("doc_id", "text_key", "n_words", F.size(every).cast("long").alias("n_base"),
                         F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
                         base.alias("base")).join(found, "text_key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
