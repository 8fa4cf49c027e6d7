"""License scan: texts without a license word are not split, and results equal a plain computation."""

import re

from tollwatch.llm import license_scan

WORDS = ["MIT", "License", "license", "apache", "GENERAL", "public", "é", "x1", "İ", "K", "licensed", "sublicense"]


def plain(text):
    words = re.findall(license_scan.WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    starts = sorted(i for phrase in license_scan.PHRASES for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    labels = {label for phrase, label in license_scan.PHRASES.items()
              if any(words[i:i + len(phrase.split())] == phrase.split() for i in starts)}
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_equals_a_plain_computation(spark):
    texts = [" ".join(WORDS[(i * 7 + k * k * (i % 5 + 1)) % len(WORDS)] + "-."[k % 2] for k in range(i % 40)) for i in range(200)]
    texts += [None, "", "The MIT\tLicense, the mit-license: Apache LICENSE", "GNU general PUBLIC license\n_license_", "mitlicense mit licensee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_only_texts_that_can_match_are_split(spark):
    docs = spark.createDataFrame([(1, "a b\nc d"), (2, "Released under the MIT License\nend")], "doc_id long, text string")
    lines = license_scan.matching_lines(docs)
    assert [(r.label, r.containment) for r in lines.collect()] == [("mit", 1.0)]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    split = plan.rindex("Generate explode(split(")
    assert "RLIKE" in plan[split:]  # below the split, so before it
