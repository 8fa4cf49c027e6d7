"""Large groups of edited copies against a comparison of all pairs; the texts are made up for the test."""

import random

from tollwatch.llm.near_dedup import CROWD, near_duplicates


def _components(sets):
    found = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and found[a] != found[b]:
                    found[a] = found[b] = min(found[a], found[b])
                    changed = True
    return found


def test_edited_copies_of_one_text_link_as_in_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for doc_id in range(3 * CROWD):
        words = list(base)
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(150)] = f"x{rng.randrange(4)}"
        rows.append((doc_id, " ".join(words)))
    sets = {d: {tuple(t.split()[i:i + 5]) for i in range(146)} for d, t in rows}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == _components(sets)
    assert 1 < len(set(found.values())) < len(rows)
