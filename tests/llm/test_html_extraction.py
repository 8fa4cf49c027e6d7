"""Main text of made-up pages: templates of hosts, noise inside text, and odd markup."""

import pytest

from tollwatch.llm.html_extraction import extract_main_text, induce_template, main_text

SCHEMA = "page_id long, url string, html string, text int"
STORY = "<body class='has-sidebar'><article><h1>Day {0}</h1>{1}<p>Sign up for our letters</p></article></body>"
LIST = "<div class=list><p>All prices in euros</p>{0}</div>"


def text_of(spark, rows):
    got = extract_main_text(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA))
    return {(r.page_id, r.url): r.text for r in got.collect()}


def test_template_of_each_layout(spark):
    stories = [(i, "http://a.example/s", STORY.format(i, f"<p>News of day {i}, told at length</p>" * (1 + i % 3))) for i in range(9)]
    lists = [(i, "http://a.example/l", LIST.format(f"<p>Item {i} costs {i * 7}, sent by post</p>")) for i in range(9)]
    got = text_of(spark, stories + lists)
    for i in range(9):
        assert got[i, "http://a.example/s"].split("\n\n") == [f"Day {i}"] + [f"News of day {i}, told at length"] * (1 + i % 3)
        assert got[i, "http://a.example/l"] == f"Item {i} costs {i * 7}, sent by post"


def test_copies_of_one_article_are_no_template(spark):
    page = "<article><p>{}</p><p>edited {}</p></article>"
    rows = [(i, "http://b.example/", page.format("The same long story, published again. " * 5, i)) for i in range(8)]
    assert all("published again" in text for text in text_of(spark, rows).values())
    assert induce_template(["<p>one</p><p>same</p>", "<p>two</p><p>same</p>"]) == []


def test_same_text_elsewhere_stays():
    pages = [f"<p>Story number {i} of this week</p><div><p>Read on</p></div>" for i in range(4)]
    template = set(induce_template(pages))
    assert main_text(pages[0], template) == "Story number 0 of this week"
    assert main_text("<p>Read on</p><div><p>Read on</p></div>", template) == "Read on"


@pytest.mark.parametrize(("html", "blocks"), [
    ("<p>One <button>Share</button>two<img class=banner> three<span class=share>no</span>.</p>", ["One two three."]),
    ("<p>a<span class=ad>x<p>b", ["a", "b"]),
    ("<body class=sidebar><main id=menu>a<script>b</script>c</main><div class='x ads'>d</div>", ["ac"]),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", ["deep", "after"]),
    ("<nav>" + "<div>" * 3000 + "menu" + "</div>" * 3000 + "</nav>after", ["after"]),
    ("<ul><li>a<li>b &amp;\n c</ul></p>d", ["a", "b & c", "d"]), ("", [""]), (None, [""])])
def test_blocks(html, blocks):
    assert main_text(html, set()).split("\n\n") == blocks


def test_odd_tables(spark):
    assert text_of(spark, []) == {}
    rows = [(None, None, None), (1, None, "<p>x"), (1, None, "<p>x"), (2, "no address", "")]
    got = extract_main_text(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA))
    assert sorted((r.text, r.n_chars) for r in got.collect()) == [("", 0), ("", 0), ("x", 1), ("x", 1)]
