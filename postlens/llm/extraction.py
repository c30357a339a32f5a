"""Main text of web pages by inference on their element trees.

The nodes of a page are its block elements and its runs of text.  Each is
either content or not.  Features of a node (element, words in its class, id
and role, length, share of linked text) and the state of its parent both speak
for one or the other, with weights learned from labelled pages.  Messages
passed from the leaves up and from the root down give each run of text the
exact probability that it is content.

Labelled pages are made from at most PAGES of the given ones, of up to
PAGE_SIZE characters, and from a few plain ones that are always there: in
them, article elements are content and the rest is not.  So that the model
also knows other layouts, copies of them get their article under other
elements and names, and blocks of side matter inside and around it.

Defined cases: a null or empty page gives an empty text; pages cut off in the
middle are read as far as they go.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import about

PAGES, PAGE_SIZE = 300, 200_000
MARK = "own-label"  # attribute that labels an element of a training page
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
IN_HEAD = set("title meta link base script style noscript template".split())
HIDDEN = set("head title script style noscript template svg select option textarea button iframe object".split())
CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
ELEMENTS = ("article main section div p h li table blockquote pre figure nav header footer aside form menu body html").split()
SIDE_NAMES = ("ad ads advert advertisement banner breadcrumb comment comments reply cookie consent notice alert popup modal "
              "footer header menu nav navigation newsletter subscribe promo related share social sidebar sponsor widget "
              "login search pagination disqus copyright toolbar masthead").split()
MAIN_NAMES = "article content entry main post story text body".split()
NAMES = {n: i for i, n in enumerate([*ELEMENTS, "side", "main_name", "leaf", "short", "long", "linked", "root"])}
TEXT = re.compile(r"[^\W_]+")


class Page(HTMLParser):
    """Nodes of a page in order: parent, features, label, and text of leaves.
    Only a training page is ``marked``; elsewhere the attribute means nothing."""

    def __init__(self, html: str, marked: bool = False):
        super().__init__(convert_charrefs=True)
        self.marked = marked
        self.parents, self.features, self.labels, self.texts = [-1], [[NAMES["root"]]], [0], [None]
        self.open: list[tuple[str, int]] = [("", 0)]  # element and the node it belongs to
        self.run: list[str] = []
        self.linked = self.hidden = 0
        self.feed(html)
        self.close()
        self.end_run()

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        self.run = []
        if text:
            size = ["leaf"] + ["short"] * (len(text) < 40) + ["long"] * (len(text) > 150) + ["linked"] * (2 * self.linked > len(text))
            self.add([NAMES[x] for x in size], self.labels[self.open[-1][1]], text)
        self.linked = 0

    def add(self, features: list[int], label: int, text: str | None = None) -> int:
        self.parents.append(self.open[-1][1])
        self.features.append(features)
        self.labels.append(label)
        self.texts.append(text)
        return len(self.parents) - 1

    def pop_to(self, depth: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[depth:]):
            self.end_run()
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[depth:])
        del self.open[depth:]

    def last_open(self, tags: set[str], within: set[str] = frozenset()) -> int:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return depth
            if self.open[depth][0] in within:
                break
        return 0

    def end_head(self) -> None:
        """The end tag may be missing: whatever does not belong there ends it."""
        if self.open[-1][0] == "head":
            self.pop_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.run.append(" ")
        if tag in INLINE or tag in VOID:
            if tag not in VOID:
                self.open.append((tag, self.open[-1][1]))
            return
        closed = CLOSES.get(tag, set()) | {"p"} if tag not in HIDDEN else set()
        if depth := self.last_open(closed, {"article", "div", "section", "table", "ul", "ol", "td", "body"} - closed):
            self.pop_to(depth)
        self.end_run()
        own = dict(attrs)
        words = set(TEXT.findall(" ".join(own.get(k) or "" for k in ("class", "id", "role")).lower()))
        kind = "h" if re.fullmatch("h[1-6]", tag) else tag
        features = [NAMES[kind]] if kind in ELEMENTS else []
        features += [NAMES["side"]] * bool(words & set(SIDE_NAMES)) + [NAMES["main_name"]] * bool(words & set(MAIN_NAMES))
        label = int(tag == "article" or self.labels[self.open[-1][1]])
        if self.marked and MARK in own:
            label = int(own[MARK])
        self.open.append((tag, self.add(features, label)))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if depth := self.last_open({tag}):
            self.pop_to(depth)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.run.append(data)
            if any(tag == "a" for tag, _ in self.open[-3:]):
                self.linked += len(data)


class Forest:
    """The trees of several pages as arrays, level by level."""

    def __init__(self, pages: list[Page]):
        offsets = np.cumsum([0] + [len(p.parents) for p in pages])
        self.parents = np.concatenate([np.array(p.parents) + np.where(np.array(p.parents) < 0, 0, o) for p, o in zip(pages, offsets)])
        self.rows = np.repeat(np.arange(offsets[-1]), [len(f) for p in pages for f in p.features])
        self.columns = np.array([x for p in pages for f in p.features for x in f], np.int64)
        depth = np.zeros(len(self.parents), np.int64)
        for i, parent in enumerate(self.parents.tolist()):  # parents come before their children
            depth[i] = depth[parent] + 1 if parent >= 0 else 0
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))

    def marginals(self, unary: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(content) of each node, and the expected counts of (parent state,
        own state) over all edges, by sum-product message passing."""
        n = len(self.parents)
        own = np.zeros((n, 2))
        own[:, 1] = np.bincount(self.rows, unary[self.columns], n)
        up = np.zeros((n, 2))
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp(pair[:, 0] + own[level, :1], pair[:, 1] + own[level, 1:])
            np.add.at(own, self.parents[level], up[level])
        belief, edges = own.copy(), np.zeros((2, 2))
        for level in self.levels[1:]:
            above = belief[self.parents[level]] - up[level]
            joint = above[:, :, None] + pair + own[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            edges += joint.sum(axis=0)
            belief[level] = np.log(joint.sum(axis=1) + 1e-300)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700))), edges


def plain_pages(rng: random.Random, count: int = 40) -> list[str]:
    """Made-up pages with an article between a menu and a footer."""

    def words(n: int) -> str:
        return " ".join(["words"] * n)

    out = []
    for _ in range(count):
        article = "".join(f"<p>{words(rng.choice([4, 15, 60, 120]))}</p>" for _ in range(rng.randint(2, 8)))
        menu = "".join(f"<li><a href='/'>{words(rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(2, 9)))
        out.append(
            f"<html><head><title>{words(4)}</title></head><body><header>{words(3)}</header><nav><ul>{menu}</ul></nav>"
            f"<article><h1>{words(6)}</h1>{article}</article><footer><p>{words(9)}</p></footer></body></html>"
        )
    return out


def labelled_pages(pages: list[str], seed: int = 5) -> list[str]:
    """The pages and plain ones, and copies of them in made-up layouts."""
    rng = random.Random(seed)
    pages = pages + plain_pages(rng)
    out = list(pages)
    holders = ["<div class='{0}'>", "<main>", "<section id='{0}'>", "<div id='{0}'>", "<article>", "<div role='main'>"]
    sides = ["<aside>{}</aside>", "<form><p>{}</form>", "<header>{}</header>", "<footer>{}</footer>", "<nav><ul><li>{}</ul></nav>"]
    for page in pages * 2:
        found = re.search(r"(?s)<article[^>]*>(.*?)(</article>|$)", page)
        if not found:
            continue

        def side() -> str:
            text = "<p>" + " ".join(rng.sample(TEXT.findall(page)[:300] or ["x"], 1) * rng.choice([2, 8, 40]))
            block = rng.choice(sides + ["<div class='" + rng.choice(SIDE_NAMES) + "'>{}</div>"] * 6).format(text)
            return block.replace(">", f" {MARK}=0>", 1)

        holder = rng.choice(holders).format(rng.choice(MAIN_NAMES))
        close = "</" + re.match(r"<(\w+)", holder)[1] + ">"
        parts = re.split(r"(?=<p\b|<h\d)", found[1])
        text = "".join(rng.sample(parts, rng.randint(1, len(parts))))
        inner = rng.choice([text, text + side(), side() + text])
        body = holder.replace(">", f" {MARK}=1>", 1) + inner + close
        out.append(f"<html><body>{side()}{side()}{body}{side()}</body></html>")
    return out


def train(pages: list[str], steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and parent-child weights of highest likelihood."""
    parsed = [Page(p, marked=True) for p in labelled_pages(pages)]
    size = len(NAMES)
    values, first, second = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    forest = Forest(parsed)
    labels = np.array([x for p in parsed for x in p.labels])
    child = forest.parents >= 0
    seen = np.bincount(2 * labels[forest.parents[child]] + labels[child], minlength=4)
    for step in range(1, steps + 1):
        content, edges = forest.marginals(values[:size], values[size:].reshape(2, 2))
        missing = np.bincount(forest.columns, (labels - content)[forest.rows], size)
        gradient = np.append(missing, seen - edges.ravel()) / len(labels) - 1e-5 * values
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        values += 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return values[:size], values[size:].reshape(2, 2)


def main_texts(pages: list[str | None], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    parsed = [Page(p or "") for p in pages]
    if not parsed:
        return []
    content, _ = Forest(parsed).marginals(*model)
    out, start = [], 0
    for p in parsed:
        out.append("\n".join(t for t, c in zip(p.texts, content[start : start + len(p.texts)]) if t and c > 0.5))
        start += len(p.texts)
    return out


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``."""
    usable = pages.where(F.col("html").contains("<article") & (F.length("html") <= PAGE_SIZE))
    model = train(about(usable, PAGES, "page_id").select("html").toPandas()["html"].to_list())

    def text_of(html: Column) -> Column:
        @F.pandas_udf("string")
        def text(found: pd.Series) -> pd.Series:
            parts = [main_texts(found[i : i + 200].to_list(), model) for i in range(0, len(found), 200)]
            return pd.Series([t for part in parts for t in part], dtype=object)

        return text(html)

    out = pages.select("page_id", "url", text_of(F.coalesce("html", F.lit(""))).alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
