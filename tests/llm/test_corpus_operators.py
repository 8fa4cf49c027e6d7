"""Corpus operators on small made-up texts: odd rows, exact round trips and brute force."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken

import corpus_pipeline
from tollwatch.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    html_extraction,
    language_id,
    license_scan,
    near_dedup,
    secret_scan,
    toxicity,
)

# The credentials below are made up for this test.
ROWS = [(1, "Released under the MIT License.\nLicensed under CC BY-NC 4.0."), (2, None), (3, ""), (4, " \n "),
        (5, "token=secret=abcdef password: abc login: x9$Kq!v7Zp#2mW"), (5, "same id, other text"), (None, "no id"),
        (6, "aaaa" * 500), (7, "é" * 300), (7, "é" * 300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, score string").cache()


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_every_row_gets_a_row(spark, docs):
    for run in (license_scan.scan_licenses, secret_scan.scan_secrets, near_dedup.near_duplicates,
                fingerprints.fingerprint_documents, lambda d: byte_bpe.token_digests(d, ranks())):
        assert run(docs).count() == len(ROWS)
        assert run(docs.limit(0)).count() == 0


def test_licenses(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs.where("doc_id < 3")).collect()}
    assert (found[1].base_labels, found[1].labels) == ("mit", "cc-by-nc,mit")
    assert (found[1].n_words, found[1].first_word, found[2].n_words, found[2].score) == (12, 3, 0, 0.0)


def test_secrets():
    spans = secret_scan.find_secrets(ROWS[4][1])
    assert [ROWS[4][1][a:b] for a, b, _ in spans] == ["token=secret=abcdef", "x9$Kq!v7Zp#2mW"]
    cost = secret_scan.guess_cost
    assert cost("password1990") < cost("qwertyuiop7x") < cost("x9$Kq!v7Zp#2")


# The credentials in the next test are made up for it.
@pytest.mark.parametrize(("text", "masked"), [
    ("auth=" + "x9$Kq!v7Zp#2" * 50 + " end", "auth=[SECRET] end"),
    ('password: "x9$Kq!v7Zp#2mW" end', 'password: "[SECRET]" end'),
    ('{"api_key": "x9,K;q\\"v7Zp#2mW"}', '{"api_key": "[SECRET]"}'),
    ("token=abcdef$Kq!v7Zp#2mW end", "[SECRET] end"),
    ("passwd=summer$1 end", "[SECRET] end"),
    ("password: login: x9$Kq!v7Zp#2mW end", "password: login: [SECRET] end"),
    ("secret: $ummer end", "secret: $ummer end")])
def test_values_are_masked_whole(spark, text, masked):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secret_scan.redact_secrets(docs).first().text == masked


def test_long_values_take_linear_time():
    for part in ("a", "qw", "x9$K"):
        assert secret_scan.guess_cost(part * 20_000, 10) <= 10


def test_tokens_equal_the_public_library():
    with open(ranks()) as lines:
        table = byte_bpe.read_ranks(lines)
    own = byte_bpe.ByteBpe(table)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choice("aabbeinst 0!é\n漢") for _ in range(rng.randint(0, 200))) for _ in range(300)]
    for text, ids in zip(texts, own.encode_batch(texts)):
        assert ids == other.encode_ordinary(text)
        assert own.decode(ids).decode() == text


def memory_of(run):
    """What ``run`` returns, the bytes it leaves, and the most it takes at once."""
    tracemalloc.start()
    try:
        return run(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_remembered_pieces_are_small():
    with open(ranks()) as lines:
        bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(lines))
    pieces = {f"{i:x}{i * 7919:x}" for i in range(20_000)}
    _, left, _ = memory_of(lambda: bpe.learn(pieces))
    assert len(bpe.known) == len(pieces) and left < 150 * len(pieces)


def test_counting_strings_takes_little_more_memory_than_the_texts():
    text = "the cat and the dog ran past the old mill " * 80
    docs = pd.DataFrame({"lang": "en", "text": [text] * 8_000})
    (counts,), _, most = memory_of(lambda: list(language_id._grams(iter([docs]))))
    assert counts["n"].sum() == 8_000 * (len(text) + 3) - 3
    assert most < 6 * 8_000 * len(text)


def test_strings_are_counted_across_steps(monkeypatch):
    monkeypatch.setattr(language_id, "STEP", 5)
    texts = ["the cat, the hat", "", "é", "that cat"]
    raw = ("   " + "   ".join(texts)).encode()
    (counts,) = language_id._grams(iter([pd.DataFrame({"lang": "en", "text": texts})]))
    assert dict(zip(counts["gram"], counts["n"])) == Counter(int.from_bytes(raw[i:i + 4]) for i in range(len(raw) - 3))


def test_building_a_language_model_takes_little_more_memory_than_its_table():
    grams = np.sort(np.random.default_rng(1).integers(0, 2**32, 4_000))
    counts = pd.DataFrame({"lang": np.repeat(list("abcdefgh"), len(grams)), "gram": np.tile(grams, 8), "n": 2})
    model, _, most = memory_of(lambda: language_id.PpmModel(counts))
    assert model.costs.nbytes > 0.9 * language_id.TABLE_BYTES
    assert most < 4 * model.costs.nbytes


def test_language_probabilities_sum_to_one(spark):
    rows = [("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de"), (None, "en"), ("x", None)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert np.allclose(np.exp2(-model.costs.astype(float)).reshape(-1, 256, 2).sum(1), 1, atol=1e-4)
    assert model.predict("the dog")[0] == "en" and model.predict("die katze")[0] == "de"
    assert model.predict("12 34") == model.predict(None) == ("und", 0.0)


def test_leaks(spark):
    words = [f"word{i}" for i in range(400)]
    items = [(i, " ".join(words[i * 20:i * 20 + 14]) + ". " + " ".join(words[i * 20 + 14:i * 20 + 20])) for i in range(20)]
    texts = [(1, "some lead " * 70 + items[4][1] + " and more" * 50), (2, " ".join(words[::7])), (3, None), (4, "")]
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                       spark.createDataFrame([*items, (99, None)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 4)]


@pytest.mark.parametrize("item", [
    "Which river flows through the old town of Basel and Cologne? Rhine", "Complete. The quick brown fox jumps over the lazy dog",
    "Name the largest moon of the planet Saturn. It is Titan.\n", "What is the capital city of Australia? Canberra! ..."])
def test_leaks_of_items_with_short_questions_or_answers(item):
    index = decontamination.ItemIndex([(1, item)], defaultdict(lambda: 1), 100, 12)
    assert [x[0] for x in index.leaks(f"some lead {item} and more")] == [1]
    assert not index.leaks(" ".join(reversed(item.split())))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_against_brute_force(spark, percent):
    rng = random.Random(1)
    base = [[str(rng.random()) for _ in range(200)] for _ in range(4)]
    texts = []
    for i in range(80):
        words = list(base[i % 4])
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(200)] = str(rng.random())
        texts.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(196)} for _, t in texts]
    links = [(i, j) for i in range(80) for j in range(80)
             if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    label, before = list(range(80)), None
    while label != before:
        before = list(label)
        for i, j in links:
            label[i] = min(label[i], label[j])
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), percent).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]
    other = [*words[:94], *(f"x{k}" for k in range(10))]  # 90 of 110 shingles in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()] == [1]
    assert (1 - 0.8 ** near_dedup.band_rows(80)) ** (near_dedup.REGISTERS // near_dedup.band_rows(80)) < 1e-6


def test_crowded_buckets_give_pairs_with_common_rare_shingles(spark):
    rng = random.Random(5)
    shared = [f"s{k}" for k in range(60)]  # a passage that all texts hold
    texts = []
    for i in range(40):
        words = shared + [f"w{i}x{k}" for k in range(60)]
        texts += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:rng.randrange(112, 120)]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    members = docs.selectExpr("doc_id", "doc_id as component")
    for rows in (docs, docs.union(docs.where("doc_id % 4 = 0"))):  # once with repeated rows
        found = near_dedup._sharing_rare_shingles(members, rows).distinct().collect()
        assert {tuple(r) for r in found} == {(2 * i, 2 * i + 1) for i in range(40)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    def text(toxic):
        return " ".join(rng.choice(["blorkish", "blorkent", "zugg"]) if toxic and k % 20 == 0 else f"w{rng.randrange(300)}"
                        for k in range(200))
    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string"),
                         spark.createDataFrame([(r[0], int(r[2])) for r in rows], "doc_id long, toxic int"))
    right = [(model.score(text(toxic)) >= toxicity.CUT) == toxic for toxic in (True, False) * 50]
    assert sum(right) >= 95 and 0 <= model.score(None) <= 1


def test_main_text(spark):
    page = ("<html><nav><a>menu</a></nav><div>Same line</div><div class='ad'>buy</div><div><p>First &amp;\n {0}<br>x"
            "<p><b>second</b></div><section id=comments>me too</section><footer>f</footer></html>")
    rows = [(i, f"http://a.example/{i}", page.replace("{0}", str(i))) for i in range(4)] + [(9, None, None)]
    got = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()}[2] == "First & 2 x"  # "second" is on every page


def test_entropies_of_joined_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdé \n", k=size)) for size in (0, 1, 62, 63, 64, 65, 130, 900)]
    for text in texts:
        for following in texts:
            changed, head = fingerprints.edited(text, following).encode(), text[:len(text) - len(text) // 3].encode()
            got = fingerprints.joined_levels(changed, len(head), *[fingerprints.window_levels(t.encode()) for t in (text, following)])
            assert got.tolist() == fingerprints.window_levels(changed).tolist()
