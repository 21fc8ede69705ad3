"""Main text of web pages: boosted trees over DOM nodes, decoded from the root down.

Every element gets features of its own and of its surroundings: the text density of its
subtree, the words in its class and id, its depth and its siblings. Gradient-boosted trees
estimate whether its subtree holds main text. The decoder then picks the likeliest set of
elements in which no element is chosen inside one that is dropped.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.dom_pages import MARK, training_pages

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template title head iframe svg select option textarea button".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
CLOSES_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
# An item of the first kind ends an open one of the second kind, up to the container given last.
ITEMS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}

TAG_GROUPS = ("article main", "section", "div", "p blockquote pre", "h1 h2 h3", "h4 h5 h6", "ul ol dl li", "nav menu", "header", "footer", "aside", "form fieldset", "table tr td th tbody")
_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}
MAIN_TOKENS = set("article content entry main post story text body page wrapper".split())
SIDE_TOKENS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie copyright footer header links login menu nav"
    " navbar newsletter notice popup promo related replies reply share sidebar social sponsor subscribe tags widget".split()
)
_TOKEN = re.compile(r"[a-z]+")


class Dom(HTMLParser):
    """The block elements of one page in page order, with their text pieces; forgiving like a browser.

    Inline elements such as ``b`` or ``a`` belong to the block around them. A piece is its
    block's number, the text and whether it stands in a link.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens, self.marked = ["html"], [-1], [set()], [True]
        self.pieces: list[tuple[int, str, bool]] = []
        self.stack, self.linked = [0], False
        self.feed(html)
        self.close()

    def _leave(self, names: set, stop: set) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            tag = self.tags[self.stack[at]]
            if tag in names:
                self._cut(at)
                return
            if tag in stop:
                return

    def _cut(self, at: int) -> None:
        self.pieces.append((self.stack[at], " ", False))
        del self.stack[at:]
        self.linked = False

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.linked |= tag == "a"
        if tag in INLINE or tag in ("html", "body"):
            return
        if tag in CLOSES_P:
            self._leave({"p"}, set("div td th li section article table".split()))
        if tag in ITEMS:
            names, stop = ITEMS[tag]
            self._leave(set(names.split()), set(stop.split()))
        self.pieces.append((self.stack[-1], " ", False))
        if tag in VOID:
            return
        held = dict(attrs)
        words = f"{held.get('class') or ''} {held.get('id') or ''} {held.get('role') or ''}".lower()
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.tokens.append(set(_TOKEN.findall(words)))
        self.marked.append(MARK in held)
        self.stack.append(len(self.tags) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.linked &= tag != "a"
        elif tag not in ("html", "body"):
            self._leave({tag}, set())

    def handle_data(self, data):
        self.pieces.append((self.stack[-1], data, self.linked))


def features(dom: Dom) -> np.ndarray:
    """One row per block element: tag group, attribute words, depth, subtree density and siblings."""
    n = len(dom.tags)
    parent = np.array(dom.parents)
    chars, links, marks, nodes = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    for owner, text, linked in dom.pieces:
        if dom.tags[owner] not in HIDDEN:
            size = len(text.strip())
            chars[owner] += size
            links[owner] += size if linked else 0
            marks[owner] += text.count(",") + text.count(".")
    depth, side, main = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(1, n):
        p = parent[i]
        depth[i] = depth[p] + 1
        side[i] = side[p] or bool(dom.tokens[i] & SIDE_TOKENS)
        main[i] = main[p] or bool(dom.tokens[i] & MAIN_TOKENS) or dom.tags[i] in ("article", "main")
    for i in range(n - 1, 0, -1):
        for total in (chars, links, marks, nodes):
            total[parent[i]] += total[i]
    group = np.array([_GROUP.get(t, len(TAG_GROUPS)) for t in dom.tags])
    up = np.maximum(parent, 0)
    siblings = np.bincount(up, minlength=n)
    columns = [
        *(group == k for k in range(len(TAG_GROUPS))),
        [bool(t & SIDE_TOKENS) for t in dom.tokens],
        [bool(t & MAIN_TOKENS) for t in dom.tokens],
        side,
        main,
        depth,
        np.log1p(chars),
        chars / nodes,
        links / np.maximum(chars, 1),
        marks / np.maximum(chars, 1),
        np.log1p(nodes),
        siblings[up],
        chars / np.maximum(chars[up], 1),
        chars / np.maximum(chars[0], 1),
    ]
    return np.stack([np.asarray(c, np.float64) for c in columns], 1)


def choose_elements(parents: list[int], chance: np.ndarray) -> np.ndarray:
    """The likeliest choice in which every chosen element has a chosen parent; the root always is."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    kept, dropped = np.log(chance), np.log1p(-chance)
    for i in range(len(parents) - 1, 0, -1):
        kept[parents[i]] += max(kept[i], dropped[i])
        dropped[parents[i]] += dropped[i]
    chosen = np.ones(len(parents), bool)
    for i in range(1, len(parents)):
        chosen[i] = chosen[parents[i]] and kept[i] > dropped[i]
    return chosen


def _read_trees(description: str) -> list[tuple[float, list]]:
    """Weights and nodes (feature, threshold, left, right, value) from a trained ensemble's printout."""
    trees = []
    for block in re.split(r"\n\s+Tree \d+ \(weight ", description)[1:]:
        weight, *lines = block.splitlines()
        rows = iter([line.strip() for line in lines if line.strip()])
        nodes: list = []

        def grow():
            at, line = len(nodes), next(rows)
            nodes.append(None)
            if line.startswith("Predict:"):
                nodes[at] = (0, 0.0, at, at, float(line.split()[1]))
                return at
            feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            left = grow()
            next(rows)
            nodes[at] = (int(feature), float(threshold), left, grow(), 0.0)
            return at

        grow()
        trees.append((float(weight.rstrip("):")), [np.array(c) for c in zip(*nodes)]))
    return trees


class PageExtractor:
    def __init__(self, trees: list, depth: int):
        self.trees, self.depth = trees, depth

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Chance per feature row that the element's subtree holds main text."""
        margin = np.zeros(len(x))
        for weight, (feature, threshold, left, right, value) in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = np.where(x[np.arange(len(x)), feature[at]] <= threshold[at], left[at], right[at])
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page."""
        doms = [Dom(html or "") for html in pages]
        if not doms:
            return []
        chance = np.split(self.chances(np.concatenate([features(d) for d in doms])), np.cumsum([len(d.tags) for d in doms])[:-1])
        texts = []
        for dom, own in zip(doms, chance):
            chosen = choose_elements(dom.parents, own)
            texts.append(" ".join("".join(t if chosen[i] and dom.tags[i] not in HIDDEN else " " for i, t, _ in dom.pieces).split()))
        return texts

    def column(self, html: Column) -> Column:
        @F.arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            return pa.array([t for at in range(0, len(pages), 256) for t in self.extract(pages.slice(at, 256).to_pylist())], pa.string())

        return extract.asNondeterministic()(html)


def train_extractor(spark: SparkSession, pages: list[str] | None = None, trees: int = 20, depth: int = 5) -> PageExtractor:
    """Fit the trees on pages whose main elements are marked, made-up ones unless given."""
    rows = []
    for dom in map(Dom, pages or training_pages()):
        rows += [(float(y), Vectors.dense(x)) for x, y, t in zip(features(dom), dom.marked, dom.tags) if t not in HIDDEN]
    data = spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=3).fit(data)
    data.unpersist()
    return PageExtractor(_read_trees(model.toDebugString), depth)


def extract_text(pages: DataFrame, extractor: PageExtractor) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined in page order by one space. A null page, or one without main text, gives an
    empty text. Whole pages are read, however broken their markup.
    """
    texts = pages.select("page_id", "url", extractor.column(F.col("html")).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
