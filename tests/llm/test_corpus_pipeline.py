"""The whole corpus pipeline on a few made-up documents, with odd rows."""

import os

import tiktoken
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline

RIVER = "The river runs past the old mill and turns north below the wooden bridge near town"
ITEM = "Which metal is liquid at room temperature and was once used in thermometers? Mercury is the liquid metal used there"
# The credential is made up for this test.
DOCS = [(1, RIVER), (1, RIVER), (2, RIVER), (3, None), (4, ""), (5, "12 345 -- 6"), (6, f"Notes from a quiz. {ITEM} End of notes."),
        (7, "Write down password=Zr8kQw91xTbv before you go to the garden and feed the birds"),
        (8, "Bread needs flour, water, salt and a warm place to rise for several hours"), (None, "A text without any number stays here")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string"


def tables(spark, folder, docs):
    rows = [(doc_id, text, "en", "s", len(text or ""), "own score", "own language") for doc_id, text in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tmp_dir):
    got = corpus_pipeline.run(spark, tables(spark, tmp_dir, DOCS)).collect()
    want = dict(DOCS)
    want[7] = want[7].replace("password=Zr8kQw91xTbv", "[SECRET]")
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, want[None])] + [(i, want[i]) for i in (1, 7, 8)]
    assert {(r.score, r.lang_pred) for r in got} == {("own score", "own language")}
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
    assert all(plain.decode(r.token_ids) == r.text for r in got)


def test_empty_tables(spark, tmp_dir):
    got = corpus_pipeline.run(spark, tables(spark, tmp_dir, []))
    assert got.count() == 0 and {"doc_id", "text", "token_ids"} <= set(got.columns)
