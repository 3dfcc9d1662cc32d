"""Main text of web pages by boosted trees over DOM nodes.

Each element of a page is described by its tag, the words of its attributes and
those of its ancestors, its depth, its place among its siblings, its share of the
page's prose, and the amount of text, links and elements below it.
Gradient-boosted trees, trained here, give the chance that the element belongs to
the article.

Elements are then decided together.  An element under a dropped one is dropped
too, so of all choices that keep this rule the likeliest is taken, in one pass
up the tree and one down.

Words such as "sidebar" name the surroundings of an article, but also wrappers that
hold both.  So they count only where most of the prose lies elsewhere.

The trees learn from the place of the prose: elements inside an ``article`` or
``main`` element, or else those inside the smallest element that holds most of it
whose text no other page of the host repeats.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 600
PAGES_OF_A_HOST = 4
LONGEST_SAMPLED = 60_000
TREES = 24
DEPTH = 3
RATE = 0.3

# Elements whose content is never text to read.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "select", "textarea", "button"}
# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements for the surroundings of an article.
SURROUNDING = {"nav", "footer", "header", "aside", "form", "menu", "dialog", "fieldset"}
ALWAYS_SURROUNDING = {"nav", "footer", "aside", "menu", "dialog"}
CONTENT = {"article", "main"}
WHOLE_PAGE = {"", "html", "body"}  # these hold the article and its surroundings alike
HEADINGS = {"h1", "h2", "h3"}
# Elements that end an open one of the kind, unless an element of the second set lies between them.
IMPLIED_ENDS = {
    "p": {"div", "article", "section", "main", "td", "li", "body", "blockquote", *SURROUNDING},
    **{tag: {"ul", "ol", "table", "dl", "select"} for tag in ("li", "tr", "td", "th", "dt", "dd", "option")},
}
# Words in class, id and role attributes that name surroundings of an article.
SURROUNDING_WORDS = set("""ad ads advert advertisement banner breadcrumb comment comments consent cookie cookies disqus footer header
    login menu modal nav navbar navigation newsletter notice popup promo related reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
COMMENT_WORDS = {"comment", "comments", "disqus", "reply"}
CONTENT_WORDS = set("article body content entry main post story text".split())
_WORD = re.compile(r"[a-z]+")


class Node:
    """One element with its children and the text between them."""

    __slots__ = ("tag", "words", "parent", "parts", "depth", "near", "text", "links", "below", "heading", "outside")

    def __init__(self, tag: str, words: set[str], parent: Node | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.parts: list[Node | str] = []
        self.depth = parent.depth + 1 if parent else 0
        self.text = self.links = self.below = 0
        self.heading = self.outside = False
        near = parent.near if parent else {}  # by kind, the open element that a new one of the kind would end
        if tag in IMPLIED_ENDS or any(tag in IMPLIED_ENDS[kind] for kind in near):
            near = {kind: node for kind, node in near.items() if tag not in IMPLIED_ENDS[kind]}
            if tag in IMPLIED_ENDS:
                near[tag] = self
        self.near: dict[str, Node] = near


class _Builder(HTMLParser):
    """Builds a tree from markup as found: missing end tags are implied, stray ones ignored.

    Open elements are found by their tag, so the time grows with the length of the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("", set(), None)
        self.nodes, self.open = [self.root], defaultdict(list)

    def _end(self, node: Node | None) -> None:
        while node and self.at is not node.parent:
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def _begin(self, tag: str, words: set[str]) -> None:
        node = Node(tag, words, self.at)
        self.at.parts.append(node)
        if tag not in VOID:
            self.nodes.append(node)
            self.open[tag].append(node)
            self.at = node

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.open[tag]:
            return
        if tag not in INLINE:
            self._end(self.at.near.get("p"))
        elif self.at.tag in WHOLE_PAGE:
            self._begin("p", set())
        if tag != "p" and tag in IMPLIED_ENDS:
            self._end(self.at.near.get(tag))
        self._begin(tag, {w for k, v in attributes if k in ("class", "id", "role") and v for w in _WORD.findall(v.lower())})

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID and tag not in ("p", "div"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            self._end(self.open[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.at.tag in WHOLE_PAGE and data.strip():  # loose text is a paragraph
            self._begin("p", set())
        self.at.parts.append(data)


def parse(html: str | None) -> list[Node]:
    """All elements that can hold content in page order, the root first; a parent precedes its children."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    for node in reversed(builder.nodes):
        if node.tag not in SILENT:
            node.text += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
            node.heading = node.heading or node.tag in HEADINGS
            if node.parent:
                node.parent.text += node.text
                node.parent.links += node.text if node.tag == "a" else node.links
                node.parent.below += node.below + 1
                node.parent.heading = node.parent.heading or node.heading
    _mark_surroundings(builder.nodes)
    return builder.nodes


def _mark_surroundings(nodes: list[Node]) -> None:
    """Set ``outside`` for elements that surround the article by their tag or words.

    The elements that look so are taken by their prose, most first.  One whose prose
    outweighs by far all that lies outside of such elements holds the article itself.
    """
    def looks_so(node: Node, in_content: bool) -> bool:
        if node.tag == "header" and in_content and node.heading:
            return False  # the article's own title
        return node.tag in SURROUNDING or bool(node.words & SURROUNDING_WORDS)

    prose = lambda node: node.text - node.links
    free, around, content = {}, {}, {}  # by element: prose outside of inner surroundings, the next surrounding above, in article
    for node in nodes:
        content[id(node)] = node.tag in CONTENT or bool(node.parent) and content[id(node.parent)]
        above = node.parent and (node.parent if node.parent.outside else around[id(node.parent)])
        around[id(node)] = above
        node.outside = node.tag not in WHOLE_PAGE and node.tag not in SILENT and looks_so(node, content[id(node)])
    for node in reversed(nodes):
        free[id(node)] = free.get(id(node), 0) + prose(node) - sum(
            prose(part) for part in node.parts if isinstance(part, Node) and part.tag not in SILENT)
        if node.parent and not node.outside and node.tag not in SILENT:
            free[id(node.parent)] = free.get(id(node.parent), 0) + free[id(node)]
    elsewhere = free[id(nodes[0])]
    for node in sorted((n for n in nodes if n.outside), key=prose, reverse=True):
        above = around[id(node)]
        while above and not above.outside:
            above = around[id(node)] = around[id(above)]
        if above or node.tag in ALWAYS_SURROUNDING:
            continue
        comments = bool(node.words & COMMENT_WORDS)
        plain = node.tag in CONTENT and not comments
        if prose(node) > (20 if comments else 1 if plain else 4) * elsewhere + (0 if plain else 200):
            node.outside = False
            elsewhere += free[id(node)]


def describe(nodes: list[Node]) -> np.ndarray:
    """One row of small whole-number features for each element."""
    rows, inherited, places = np.zeros((len(nodes), 15), np.uint8), {}, {}
    prose = max(1, nodes[0].text - nodes[0].links)
    for row, node in zip(rows, nodes):
        over = inherited.get(id(node.parent), (0, 0, 0))
        own = (node.outside, node.tag in CONTENT, bool(node.words & CONTENT_WORDS))
        inherited[id(node)] = all_over = tuple(a or b for a, b in zip(own, over))
        place = places[id(node.parent)] = places.get(id(node.parent), -1) + 1
        siblings = len(node.parent.parts) if node.parent else 1
        row[:] = (*all_over, node.outside, node.tag in SURROUNDING, min(node.depth, 15), min(node.text, 4095).bit_length(),
                  10 * node.links // max(node.text, 1), min(15, 200 * node.below // max(node.text, 1)), min(place, 15),
                  min(siblings, 15), node.tag == "p", node.tag in INLINE, node.heading, 15 * (node.text - node.links) // prose)
    return rows


class BoostedTrees:
    """Trees of fixed depth for a yes-or-no target, with second-order leaf values."""

    def __init__(self, features: np.ndarray, target: np.ndarray):
        self.trees, scores = [], np.zeros(len(target))
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-scores))
            gradient, weight = target - chance, chance * (1 - chance)
            leaf, splits = np.zeros(len(target), np.int64), []
            for level in range(DEPTH):
                size, best = 1 << level, None
                gains = []
                for f in range(features.shape[1]):
                    cell = leaf * 16 + features[:, f]
                    g, h = (np.bincount(cell, x, size * 16).reshape(size, 16).cumsum(1) for x in (gradient, weight))
                    gains.append(g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1))
                best = np.stack(gains, 1).reshape(size, -1).argmax(1)
                splits.append((best // 16, best % 16))
                leaf = leaf * 2 + (features[np.arange(len(leaf)), splits[-1][0][leaf]] > splits[-1][1][leaf])
            g, h = (np.bincount(leaf, x, 1 << DEPTH) for x in (gradient, weight))
            values = RATE * g / (h + 1)
            self.trees.append((splits, values))
            scores += values[leaf]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Log odds for each row."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for splits, values in self.trees:
            leaf = np.zeros(len(features), np.int64)
            for feature, most in splits:
                leaf = leaf * 2 + (features[rows, feature[leaf]] > most[leaf])
            total += values[leaf]
        return total


def decide(nodes: list[Node], scores: np.ndarray) -> set[int]:
    """The elements to keep: of all sets without a kept element under a dropped one, the likeliest.

    What runs on within a line, such as a link or bold text, stays with its line.
    """
    follows = lambda node: node.tag in INLINE and not node.outside
    gain: dict[int, float] = {}
    for node, score in zip(reversed(nodes), reversed(scores.tolist())):
        total = gain.get(id(node), 0.0) + (0.0 if node.tag in WHOLE_PAGE or follows(node) else score)
        gain[id(node)] = total
        if node.parent and total > 0:
            gain[id(node.parent)] = gain.get(id(node.parent), 0.0) + total
    kept: set[int] = set()
    for node in nodes:
        if node.tag not in SILENT and (node.parent is None or id(node.parent) in kept and (gain[id(node)] > 0 or follows(node))):
            kept.add(id(node))
    return kept


def blocks(nodes: list[Node], kept: set[int]) -> list[str]:
    """The kept text in page order, one string for each block."""
    found, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()

    waiting: list[Node | str | None] = [nodes[0]]
    while waiting:
        part = waiting.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag in ("br", "wbr", "img"):
            line.append(" " if part.tag == "br" else "")
        elif id(part) in kept:
            if part.tag not in INLINE:
                end()
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    end()
    return found


def _labelled(nodes: list[Node], repeated: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a page's elements.

    Each element comes five times: as it is, as on a page without ``article`` and
    ``main`` elements, as on one whose article element wraps the whole page, as on one
    where no tag or word names the surroundings, and as on one whose article lies loose
    among them.  So the trees also learn to tell by the other features.
    """
    rows = describe(nodes)
    inside = rows[:, 1] > 0
    if not (inside & (rows[:, 0] == 0)).any():
        most = [n for n in nodes if 10 * (n.text - n.links) >= 6 * (nodes[0].text - nodes[0].links)]
        core = {id(max(most, key=lambda n: n.depth))}
        for i, node in enumerate(nodes):
            if id(node) in core or id(node.parent) in core:
                core.add(id(node))
                inside[i] = _own_text(node) not in repeated
    inside &= rows[:, 0] == 0
    known = np.array([n.tag not in WHOLE_PAGE and n.tag not in SILENT for n in nodes])
    copies = np.tile(rows[known], (5, 1, 1))
    copies[1, :, 1], copies[2, :, 1] = 0, 1
    copies[3][:, [0, 1, 3, 4]] = 0
    copies[4][:, [1, 2]] = 0
    depth = copies[4, :, 5]
    copies[4, :, 5] = np.where(inside[known], np.maximum(depth, 2) - 2, depth)
    return copies.reshape(-1, rows.shape[1]), np.tile(inside[known], 5)


def _own_text(node: Node) -> str:
    return " ".join(" ".join(p for p in node.parts if isinstance(p, str)).split())


def _sample(pages: DataFrame, size: int) -> list[tuple[str, str]]:
    """Host and markup of at most ``size`` pages, drawn by hashes: some hosts, and a few pages of each."""
    short = pages.filter(f"length(html) <= {LONGEST_SAMPLED}")
    hosts = short.selectExpr("page_id", r"coalesce(regexp_extract(url, '//([^/]*)', 1), '') AS host")
    few = hosts.selectExpr("*", "row_number() OVER (PARTITION BY host ORDER BY xxhash64(page_id), page_id) AS turn").filter(
        F.col("turn") <= PAGES_OF_A_HOST)
    drawn = few.orderBy(F.xxhash64("host"), "turn").limit(size)
    found = short.join(F.broadcast(drawn), "page_id").select("host", "html")
    return sorted(tuple(row) for row in found.limit(size).collect())


def fit(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BoostedTrees | None:
    """Train on the elements of at most ``sample`` pages with prose; None if there are none."""
    parsed = [(host, parse(html)) for host, html in _sample(pages, sample)]
    holders: dict[tuple[str, str], set[int]] = defaultdict(set)
    for i, (host, nodes) in enumerate(parsed):
        for node in nodes:
            holders[host, _own_text(node)].add(i)
    repeated: dict[str, set[str]] = defaultdict(set)
    for (host, text), some in holders.items():
        if text and len(some) > 1:
            repeated[host].add(text)
    found = [_labelled(nodes, repeated[host]) for host, nodes in parsed if nodes[0].text > nodes[0].links]
    features, target = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros((0, 15)), np.zeros(0))
    return BoostedTrees(features, target.astype(float)) if len(target) else None


def extract_text(pages: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """``page_id, url, text`` for every page.

    Blocks are joined by line feeds, with one space for each run of white space
    inside them.  A NULL or empty page, or one without an article, has empty
    text.  Without trees everything but silent elements is kept.  Very long pages
    are read whole, in time proportional to their length.  Other columns are not read.
    """
    def extract(pages: pd.Series) -> pd.Series:
        texts = []
        for html in pages:
            nodes = parse(html)
            scores = trees.scores(describe(nodes)) if trees else np.ones(len(nodes))
            texts.append("\n".join(blocks(nodes, decide(nodes, scores))))
        return pd.Series(texts, dtype=object)

    return pages.select("page_id", "url", F.pandas_udf(extract, "string").asNondeterministic()("html").alias("text"))
