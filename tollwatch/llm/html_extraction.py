"""Main text of web pages by wrapper induction.

The element trees of a few different pages of each host and layout are aligned
by simple tree matching.  A text that stays the same at its place on all of
them belongs to the template; what varies there is a slot.  The slots outside
menus, headers, footers, side bars, notices, adverts, forms and comments hold
the main text.  If a page marks its article, only that part counts.

Pages that hardly differ are copies of one article, and fewer than three
different pages prove nothing: both give no template.  A null or empty page,
and a page without main text, gives an empty string.  Repeated rows each get
their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollwatch.session import new_work_dir

SAMPLE_PAGES = 6  # pages of each layout from which its template is induced, at most
LEAST_PAGES = 3
COPIES = 0.8  # share of constant text from which pages count as copies of one another
DEPTH = 200  # elements nested deeper become siblings, as in browsers
LAYOUT = r"<((?:main|article|section|aside|header|footer|nav|div)\b(?:\s+class=[\"']?[a-z _-]+)?)"
SKIPPED = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "head",
           "iframe", "svg", "button", "select", "dialog", "menu"}
NOISE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "cookie", "cookies", "consent", "notice", "comment",
         "comments", "sidebar", "menu", "nav", "navbar", "navigation", "footer", "header", "promo", "sponsored", "related",
         "share", "social", "popup", "newsletter"}  # whole class names, ids and roles
WHOLE = {"html", "body", "main"}  # hold the article whatever their classes say
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
WITHIN_TEXT = INLINE | {"button", "select", "svg", "script", "style", "noscript", "template", "iframe"}
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element with its children, or a block of text (``tag`` empty)."""

    __slots__ = ("before", "children", "noise", "tag", "text")

    def __init__(self, tag: str, noise: bool = False, text: str = "") -> None:
        self.tag, self.noise, self.text, self.children = tag, noise, text, []
        self.before: list[str] = []  # words of the block that the element interrupts


class TreeBuilder(HTMLParser):
    """Builds the tree of block elements; inline markup joins the text around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.words: list[str] = []

    def _add(self, node: Node) -> None:
        node.noise = node.noise or self.open[-1].noise
        self.open[min(len(self.open), DEPTH) - 1].children.append(node)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self._add(Node("", text=text))
        self.words = []

    def _close(self) -> str:
        self._end_block()
        node = self.open.pop()
        self.words = node.before
        return node.tag

    def _close_paragraph(self) -> None:
        """A block element ends the paragraph before it, and noise left open in that."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == "p":
                while len(self.open) > at:
                    self._close()
                return
            if self.open[at].tag not in INLINE:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = {name for k, v in attrs if k in ("class", "id", "role") for name in (v or "").lower().split()}
        noise = tag in SKIPPED or (tag not in WHOLE and not NOISE.isdisjoint(names))
        if tag in VOID and tag in INLINE or tag in INLINE and not noise:
            self.words += [" "] * (tag == "br")
            return
        node = Node(tag, noise)
        if tag in WITHIN_TEXT:
            node.before, self.words = self.words, []
        else:
            self._close_paragraph()
            self._end_block()
            if self.open[-1].tag in CLOSED_BY.get(tag, ()):
                self._close()
        if tag not in VOID:
            self._add(node)
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if any(node.tag == tag for node in self.open[1:]):
            while self._close() != tag:
                pass
        elif tag not in INLINE:
            self._end_block()

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def parse(html: str | None) -> Node:
    builder = TreeBuilder()
    if isinstance(html, str):
        builder.feed(html)
        builder.close()
        while len(builder.open) > 1:
            builder._close()
        builder._end_block()
    return builder.root


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-keeping match of two trees.

    Equal texts count twice, so that a text meets its like among its neighbours.
    """
    if a.tag != b.tag:
        return 0, []
    if not a.tag:
        return 1 + (a.text == b.text), [(a, b)]
    one, two, pairs = a.children, b.children, [(a, b)]
    size = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    match = {}
    for i, x in enumerate(one):
        for j, y in enumerate(two):
            if x.tag == y.tag:
                match[i, j] = align(x, y)
            size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + match.get((i, j), (0,))[0])
    i, j = len(one), len(two)
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += match[i, j][1]
    return size[-1][-1] + 1, pairs


def _blocks(node: Node, path: str = "") -> Iterator[tuple[str, Node]]:
    """Blocks of text outside noise, in page order, each with the elements around it."""
    for child in node.children:
        if child.noise:
            continue
        if child.text:
            yield path, child
        else:
            yield from _blocks(child, f"{path}/{child.tag}")


def _article_blocks(root: Node) -> list[tuple[str, Node]]:
    """The blocks of marked articles, or of the whole page if it marks none."""
    blocks = list(_blocks(root))
    return [b for b in blocks if "article" in b[0].split("/")] or blocks


def _shared(node: Node, texts: set[str]) -> Node:
    """The tree of those blocks whose text every page has; no other can be constant."""
    out = Node(node.tag, text=node.text)
    out.children = [c for c in (_shared(c, texts) for c in node.children if not c.noise) if c.children or c.text in texts]
    return out


def induce_template(pages: list[str | None]) -> list[str]:
    """Texts that stand at the same place on every page, each after the elements around it."""
    trees = [parse(page) for page in pages]
    if len(trees) < LEAST_PAGES:
        return []
    blocks = [[block.text for _, block in _article_blocks(tree)] for tree in trees]
    texts = set.intersection(*({block.text for _, block in _blocks(tree)} for tree in trees))
    if not texts:
        return []
    for page in blocks:
        if sum(len(t) for t in page if t in texts) > COPIES * sum(map(len, page)):
            return []
    trees = [_shared(tree, texts) for tree in trees]
    same = [{id(a) for a, b in align(trees[0], tree)[1] if a.text and a.text == b.text} for tree in trees[1:]]
    constant = set.intersection(*same)
    return sorted({f"{path}\t{block.text}" for path, block in _blocks(trees[0]) if id(block) in constant})


def main_text(html: str | None, template: set[str]) -> str:
    """The blocks of the article in page order, with an empty line between them."""
    return "\n\n".join(block.text for path, block in _article_blocks(parse(html)) if f"{path}\t{block.text}" not in template)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows as a written table, whose size tells Spark whether it may be sent to every task."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars), one row for each page.

    Only the pages that templates are induced from are shuffled.  The others
    meet their template where they are read, unless the table of templates is
    too large to send.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    kinds = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("html"), F.lit(LAYOUT), F.lit(1))))
    pages = pages.select("page_id", "url", "html", F.xxhash64(host, kinds).alias("layout"))
    folder = new_work_dir(pages.sparkSession, "templates")
    page = F.xxhash64("html")
    # The smallest hash of each bucket: different pages, however many copies a host has.
    chosen = _stored(pages.where("html is not null").groupBy("layout", F.pmod(page, F.lit(SAMPLE_PAGES)).alias("bucket")).agg(
        F.min(page).alias("page")).select("layout", "page"), f"{folder}/pages")

    def induce(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"layout": [rows["layout"].iloc[0]], "template": [induce_template(list(rows["html"]))]})

    sample = pages.select("layout", "html", page.alias("page")).join(chosen, ["layout", "page"], "left_semi")
    found = sample.groupBy("layout", "page").agg(F.first("html").alias("html")).groupBy("layout").applyInPandas(
        induce, "layout long, template array<string>")
    templates = _stored(found.where(F.size("template") > 0), f"{folder}/templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(h, set(t) if t is not None else set()) for h, t in zip(batch["html"], batch["template"])]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": text,
                                "n_chars": [len(t) for t in text]})

    return pages.join(templates, "layout", "left").select("page_id", "url", "html", "template").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
