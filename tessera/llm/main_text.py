"""The main text of web pages, by boosted trees over the nodes of their document trees.

A page is read into a tree of its blocks. For every node, from the page's body
down to single blocks of text, gradient-boosted trees estimate whether it holds
main text, from how much text and how many links are below it, how dense both
are, its depth, its siblings, and the words in its tag, class and id and in
those of the nodes around it.

Taken one by one, the answers could contradict each other: a comment can read
like an article. So a page is decided as a whole. A node can only be kept with
all nodes around it, and of all choices that obey this, the one with the best
sum of estimates is taken, which one pass up the tree and one down it find.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.batches import by_size, string_array
from tessera.llm.page_layouts import made_up_page
from tessera.sources.tables import read_table

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>=]++|=)*+)(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Their content is no markup; it ends with their end tag alone.
_RAW = frozenset("script style title textarea xmp iframe noframes".split())
# What is in these is not part of a page's text.
_UNSEEN = frozenset("template noscript svg math object canvas video audio select button datalist".split())
_EMPTY = frozenset("area base basefont br col embed hr img input keygen link meta param source track wbr".split())
# These belong to the block of text they stand in.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# A new element of the first kind ends an open one of these, unless one of the last kind is between them.
_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
}


@dataclass
class Nodes:
    """The nodes of some pages, parents first; blocks of text are nodes without children.

    ``last`` is the number of the last node below each, ``words`` the words of its
    tag and names, and ``text`` what a block of text holds.
    """

    page: list[int] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    last: list[int] = field(default_factory=list)
    words: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    pages: int = 0

    def add(self, parent: int, words: tuple[str, ...], text: str | None = None, linked: int = 0) -> int:
        number = len(self.parent)
        self.page.append(self.pages - 1)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.last.append(number)
        self.words.append(words)
        self.text.append(text)
        self.linked.append(linked)
        return number

    def read(self, source: str) -> None:
        """Add the nodes of one page, however broken its markup is."""
        self.pages += 1
        open_nodes = [(self.add(-1, ("<body",)), "body", False)]
        open_tags: Counter[str] = Counter()
        pieces: list[str] = []
        linked, link_depth, unseen, pos = 0, 0, 0, 0

        def finish_text() -> None:
            nonlocal linked
            text = " ".join("".join(pieces).split()) if pieces else ""
            if text:
                self.add(open_nodes[-1][0], ("<text",), text, min(linked, len(text)))
            pieces.clear()
            linked = 0

        def close() -> None:
            nonlocal unseen, link_depth
            number, tag, hides = open_nodes.pop()
            self.last[number] = len(self.parent) - 1
            open_tags[tag] -= 1
            unseen -= hides
            if link_depth > len(open_nodes):
                link_depth = 0

        def take(end: int) -> None:
            nonlocal linked
            if end > pos and not unseen:
                piece = source[pos:end]
                piece = html.unescape(piece) if "&" in piece else piece
                pieces.append(piece)
                linked += len(piece) if link_depth else 0

        while found := _TAG.search(source, pos):
            take(found.start())
            pos = found.end()
            ending, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if ending:
                if tag == "a":
                    link_depth = 0
                elif tag not in _INLINE and open_tags[tag] > 0:
                    finish_text()
                    while open_nodes[-1][1] != tag:
                        close()
                    close()
                continue
            if tag in _RAW:
                end = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.IGNORECASE).search(source, pos)
                pos = end.end() if end else len(source)
            elif tag == "br":
                pieces.append(" ")
            elif tag == "a":
                link_depth = len(open_nodes)
            elif tag not in _INLINE and tag not in ("html", "head", "body"):
                finish_text()
                if open_nodes[-1][1] == "p":
                    close()
                ends, bounds = _ENDS.get(tag, ((), ()))
                if any(open_tags[t] > 0 for t in ends):
                    depth = len(open_nodes) - 1
                    while depth and open_nodes[depth][1] not in ends and open_nodes[depth][1] not in bounds:
                        depth -= 1
                    if open_nodes[depth][1] in ends:
                        while len(open_nodes) > depth:
                            close()
                words = (f"<{tag}", *_name_words(attributes)) if attributes else (f"<{tag}",)
                number = self.add(open_nodes[-1][0], words)
                if tag not in _EMPTY and not attributes.endswith("/"):
                    hides = tag in _UNSEEN or bool(attributes and _HIDDEN.search(attributes))
                    open_nodes.append((number, tag, hides))
                    open_tags[tag] += 1
                    unseen += hides
        take(len(source))
        finish_text()
        while open_nodes:
            close()


def _name_words(attributes: str) -> list[str]:
    """The words of an element's class, id and role, in lower case and without a final s."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    words = (w.lower() for w in _NAME_WORD.findall(names))
    return [w[:-1] if len(w) > 2 and w.endswith("s") else w for w in words]


def features(nodes: Nodes, signs: dict[str, float]) -> np.ndarray:
    """One row for each node; ``signs`` tells how much a word in a tag or name speaks for main text."""
    parent, last = np.array(nodes.parent), np.array(nodes.last)
    count, roots = len(parent), parent < 0
    above = np.where(roots, np.arange(count), parent)
    own = np.array([(signs.get(w[0], 0.0), *_least_and_most([signs[x] for x in w[1:] if x in signs])) for w in nodes.words])
    around = np.zeros((count, 2))
    for i, p in enumerate(nodes.parent):
        if p >= 0:
            low, high = around[p]
            around[i] = min(low, own[p, 0], own[p, 1]), max(high, own[p, 0], own[p, 2])
    chars = np.array([len(t) if t else 0 for t in nodes.text])
    marks = np.array([sum(map(t.count, ".,;!?。、")) if t else 0 for t in nodes.text])
    fields = np.array([w[0] in ("<input", "<form", "<label") for w in nodes.words])
    below = []
    for values in (chars, np.array(nodes.linked), marks, chars > 0, fields, np.ones(count), chars.astype(np.float64) ** 2):
        total = np.concatenate([[0], np.cumsum(values)])
        below.append(total[last + 1] - total[:count])
    size, links, marks, blocks, fields, elements, squares = below
    root = np.maximum.accumulate(np.where(roots, np.arange(count), 0))
    before = np.cumsum(chars) - chars
    # Siblings, and those with the same tag and names.
    siblings = np.bincount(above, minlength=count)[above]
    kinds = {w: i for i, w in enumerate(dict.fromkeys(nodes.words))}
    pairs = above * len(kinds) + np.array([kinds[w] for w in nodes.words])
    _, kind, same = np.unique(pairs, return_inverse=True, return_counts=True)
    # A short paragraph is judged with those beside it.
    alike, alike_links, alike_marks = (np.bincount(kind, values)[kind] for values in (size, links, marks))
    some, page = np.maximum(size, 1), np.maximum(size[root], 1)
    return np.column_stack([
        own, around, nodes.depth, np.log1p(size), np.log1p(size[root]), size / page, size / np.maximum(size[above], 1),
        links / some, np.log1p(size / elements), np.log1p(blocks), np.log1p(squares / some), (before - before[root]) / page,
        np.log1p(siblings), same[kind] / siblings, fields / elements, alike / page, np.log1p(alike / same[kind]),
        alike_links / np.maximum(alike, 1), np.minimum(alike_marks / np.maximum(alike, 1), 0.1),
    ]).astype(np.float32)


def _least_and_most(values: list[float]) -> tuple[float, float]:
    return (min(values), max(values)) if values else (0.0, 0.0)


@dataclass
class BoostedTrees:
    """Trees of one depth: which ``feature`` each inner node looks at, its ``bound``, and the leaves' ``values``."""

    feature: np.ndarray
    bound: np.ndarray
    values: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, lines = np.zeros(len(rows)), np.arange(len(rows))
        for feature, bound, values in zip(self.feature, self.bound, self.values, strict=True):
            at = np.zeros(len(rows), np.int64)
            while at.size and at[0] < len(feature):
                at = 2 * at + 1 + (rows[lines, feature[at]] > bound[at])
            total += values[at - len(feature)]
        return total


def boost(rows: np.ndarray, truth: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Fit trees one after the other, each to what those before it miss in ``truth`` (0 or 1)."""
    bounds = [np.unique(np.quantile(column, np.linspace(0, 1, 32)[1:-1])).astype(np.float32) for column in rows.T]
    codes = [np.searchsorted(b, column, "left") for b, column in zip(bounds, rows.T, strict=True)]
    inner, bins = 2**depth - 1, 32
    out = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)))
    score = np.zeros(len(rows))
    for tree in range(trees):
        share = 1 / (1 + np.exp(-score))
        slope, curve = truth - share, share * (1 - share)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            start, width = 2**level - 1, 2**level
            best, node = np.full(width, 1e-3), (at - start) * bins
            for f in range(rows.shape[1]):
                cell = node + codes[f]
                up, weight = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, curve))
                gain = up**2 / (weight + 1) + (up[:, -1:] - up) ** 2 / (weight[:, -1:] - weight + 1)
                gain -= up[:, -1:] ** 2 / (weight[:, -1:] + 1)
                gain = gain[:, : len(bounds[f])]
                if gain.shape[1]:
                    cut = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), cut] > best)
                    best[better] = gain[better, cut[better]]
                    out.feature[tree, start + better], out.bound[tree, start + better] = f, bounds[f][cut[better]]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), out.feature[tree, at]] > out.bound[tree, at])
        leaf = at - inner
        out.values[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        score += out.values[tree, leaf]
    return out


def consistent(nodes: Nodes, scores: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the best sum of ``scores`` of all choices that keep no node without its parent."""
    parent, depth = np.array(nodes.parent), np.array(nodes.depth)
    # A block of text that is all there is in an element goes with it.
    alone = np.array([t is not None for t in nodes.text]) & (np.bincount(parent + 1, minlength=len(parent) + 1)[parent + 1] == 1)
    scores = np.where(alone, 1e-9, scores)
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
    best = scores.astype(np.float64)
    for level in reversed(levels[1:]):
        np.add.at(best, parent[level], np.maximum(best[level], 0))
    keep = best > 0
    for level in levels[1:]:
        keep[level] &= keep[parent[level]]
    return keep


@dataclass
class PageModel:
    """What tells main text from the rest: ``signs`` in tags and names, and the ``trees``."""

    signs: dict[str, float]
    trees: BoostedTrees

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: its kept blocks in order, joined by spaces."""
        nodes = Nodes()
        for page in pages:
            nodes.read(page or "")
        if not pages:
            return []
        keep = consistent(nodes, self.trees.score(features(nodes, self.signs)))
        kept: list[list[str]] = [[] for _ in pages]
        for i in np.flatnonzero(keep).tolist():
            if nodes.text[i]:
                kept[nodes.page[i]].append(nodes.text[i])
        return [" ".join(texts) for texts in kept]


def made_up_nodes(pages: int, seed: int) -> tuple[Nodes, np.ndarray]:
    """Nodes of made-up pages, and whether each holds main text."""
    random, nodes, main = np.random.default_rng(seed), Nodes(), []
    for _ in range(pages):
        page = made_up_page(random)
        nodes.read("".join(page.html))
        main += page.main
    blocks = np.array([t is not None for t in nodes.text])
    held = np.zeros(len(blocks))
    held[blocks] = main
    total = np.concatenate([[0], np.cumsum(held)])
    return nodes, total[np.array(nodes.last) + 1] > total[: len(blocks)]


def fit_page_model(pages: int = 500, seed: int = 5) -> PageModel:
    """Train on so many made-up pages; the same seed gives the same model."""
    nodes, main = made_up_nodes(pages, seed)
    # A word counts once for each page on which it names main text, and once for each on which it names other parts.
    uses = {(w, kept, p) for words, kept, p in zip(nodes.words, main.tolist(), nodes.page, strict=True) for w in words}
    counts = Counter((w, kept) for w, kept, _ in uses)
    signs = {w: float(np.log((counts[w, True] + 0.5) / (counts[w, False] + 0.5))) for w, _ in counts}
    return PageModel(signs, boost(features(nodes, signs), main.astype(np.float64)))


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` with ``text``, the main text of their whole ``html``.

    That is the article, without menus, headers, footers, sidebars, notices,
    adverts, forms and readers' comments. Character references are decoded, and
    white space in a block becomes one space. A missing or empty page has an empty
    text, and so has one without main text. Every row gives a row. Other columns
    stay; one that is named ``text`` is replaced.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "html"):
            yield batch.append_column("text", string_array(model.main_texts(batch["html"].to_pylist())))

    return pages.mapInArrow(extract, StructType([*pages.schema.fields, StructField("text", StringType(), False)]))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and its length, ``n_chars``."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_page_model())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
