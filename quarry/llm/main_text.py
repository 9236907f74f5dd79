"""The main text of web pages, by a graphical model on the tree of page elements.

Every block element is a node that is either content or not, and so is each run of text that stands in no block but
the page's body. What is seen of a node (its tag, its class names, how
much text and how many links it has) speaks for one or the other, and a node tends to be what its parent is. Both
tendencies are counted on labelled pages. Messages up and down the tree then give each node's chance of being
content, all evidence on the page considered, and the text of the likely ones is the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled_pages import PAGES

#: Elements that flow within a line; their text belongs to the block around them.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that hold the whole page. Text directly in them is judged by itself.
WHOLE = {"page", "html", "body"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never read as text.
SILENT = set("head template noscript iframe object svg canvas select".split())
#: Elements that a following element of the same group closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
NAME = re.compile(r"[a-z]+")
#: A comment, a tag (end mark, name, attributes), a declaration, or a piece of text. Quotes only enclose what follows "=".
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>?|<[!?][^>]*>?|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
#: Elements whose contents hold no tags.
RAW = {tag: re.compile(f"</{tag}[^>]*>", re.I) for tag in ("script", "style", "textarea", "title")}
#: An attribute by which a labelled page marks an element, and all in it, as content ("yes") or not ("no").
MARK = "data-main-text"


@dataclass(slots=True)
class Node:
    parent: int
    tag: str
    names: str
    mark: str | None
    letters: int = 0
    linked: int = 0


@dataclass
class Page:
    """Reads a page into ``nodes``, each after its parent, and ``texts``: pairs of node and text in page order."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "page", "", None)])
    texts: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self):
        self.open = [("page", 0)]
        self.silent: list[str] = []
        self.links = 0
        #: The node of the run of loose text being read.
        self.run: int | None = None

    def read(self, html: str) -> Page:
        at = 0
        while at < len(html):
            token = TOKEN.match(html, at)
            at = token.end()
            tag = token[2]
            if not tag:
                if token[0][0] != "<" or token[0] == "<":
                    self.add_text(token[0])
            elif token[1]:
                self.end_tag(tag.lower())
            elif (tag := tag.lower()) in RAW:
                end = RAW[tag].search(html, at)
                at = end.end() if end else len(html)
            else:
                self.start_tag(tag, token[3])
        return self

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            elif tag != "body":
                return
            else:
                self.silent.clear()
        if tag in SILENT and not self.silent:
            self.silent.append(tag)
        if self.silent:
            return
        if tag == "br" or tag == "hr":
            self.texts.append((self.open[-1][1], []))
        if tag == "hr":
            self.run = None
        if tag in VOID:
            return
        if tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, self.open[-1][1]))
            return
        self.leave({"p"} | CLOSED_BY.get(tag, set()))
        values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".lower()
        self.nodes.append(Node(self.open[-1][1], tag, names, values.get(MARK)))
        self.open.append((tag, len(self.nodes) - 1))
        self.run = None
        self.texts.append((len(self.nodes) - 1, []))

    def leave(self, tags: set[str]) -> None:
        """Close an open element of ``tags`` unless another block stands between."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                self.cut(at)
                return
            if tag not in INLINE:
                return

    def cut(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, _ in self.open[at:])
        if any(tag not in INLINE for tag, _ in self.open[at:]):
            self.texts.append((self.open[at - 1][1], []))
            self.run = None
        del self.open[at:]

    def end_tag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.cut(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def add_text(self, data: str) -> None:
        if self.silent:
            return
        data = unescape(data)
        at = self.open[-1][1]
        if self.nodes[at].tag in WHOLE:
            if self.run is None and not data.isspace():
                self.nodes.append(Node(at, "loose text", "", None))
                self.run = len(self.nodes) - 1
            at = at if self.run is None else self.run
        if not self.texts or self.texts[-1][0] != at:
            self.texts.append((at, []))
        self.texts[-1][1].append(data)
        self.nodes[at].letters += len(data)
        self.nodes[at].linked += len(data) if self.links else 0

    def labels(self) -> list[bool | None]:
        """Whether each node is content, by marks or else by elements that say so; None where nothing does.

        ``article`` holds content; ``nav``, ``aside``, ``footer`` and ``form`` don't, even inside an article. A mark on
        ``body`` speaks for what is in it, as the page is never content as a whole.
        """
        found: list[bool | None] = []
        for node in self.nodes:
            own = {"yes": True, "no": False}.get(node.mark or "")
            if own is None and node.tag in ("article", "nav", "aside", "footer", "form"):
                own = node.tag == "article"
            above = found[node.parent] if node.parent >= 0 else None
            found.append(above if own is None or (above is False and node.mark is None) else own)
        return [bool(x) and node.tag not in WHOLE for x, node in zip(found, self.nodes)] if any(x is not None for x in found) else found


def evidence(node: Node) -> list[str]:
    """What the model sees of a node."""
    size = min(len(str(node.letters)), 4) if node.letters else 0
    links = (3 * node.linked + node.letters - 1) // node.letters if node.letters else 0
    return ["tag " + node.tag, f"size {size}", f"links {links}", *("name " + name for name in set(NAME.findall(node.names)))]


@dataclass(frozen=True)
class Model:
    """``seen``: log-odds of content for each piece of evidence. ``stay``: chance of (a child outside, a child
    inside) an element that is (not content, content) to be content as well. ``first``: that of a page's root."""

    seen: dict[str, float]
    becomes: tuple[float, float]

    def chances(self, nodes: list[Node]) -> list[float]:
        """Each node's chance of being content, by sum-product messages up the tree and down again."""
        edge = [(1 - p, p) for p in self.becomes]
        own = []
        for node in nodes:
            odds = exp(max(-30.0, min(30.0, sum(self.seen.get(e, 0.0) for e in evidence(node)))))
            own.append([1 / (1 + odds), odds / (1 + odds)])
        up = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            no, yes = own[i]
            a, b = (e[0] * no + e[1] * yes for e in edge)
            up[i] = a / (a + b), b / (a + b)
            above = own[nodes[i].parent]
            no, yes = above[0] * up[i][0], above[1] * up[i][1]
            above[0], above[1] = no / (no + yes), yes / (no + yes)
        # own[i] now holds the evidence of i and all below it; the page itself is never content as a whole.
        chances = [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            parent = chances[nodes[i].parent]
            from_no, from_yes = (1 - parent) / up[i][0], parent / up[i][1]
            total = from_no * up[i][0] + from_yes * up[i][1]
            no = own[i][0] * (from_no * edge[0][0] + from_yes * edge[1][0]) / total
            yes = own[i][1] * (from_no * edge[0][1] + from_yes * edge[1][1]) / total
            chances[i] = yes / (no + yes)
        return chances


def main_text(html: str | None, model: Model) -> str:
    page = Page().read(html or "")
    chances = model.chances(page.nodes)
    blocks = [(chances[at], " ".join("".join(parts).split())) for at, parts in page.texts]
    text = " ".join(block for chance, block in blocks if block and chance > 0.5)
    if not text and all(node.tag in WHOLE or node.tag == "loose text" for node in page.nodes):
        # No block sets any text apart, so all of it is the page's text, if it has a word.
        text = " ".join(block for _, block in blocks if block)
        return text if any(map(str.isalnum, text)) else ""
    return text


def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each piece of evidence and each parent-child pair, by label."""
    totals: Counter = Counter()
    for batch in batches:
        for html, weight in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = Page().read(html or "")
            labels = page.labels()
            for node, label in zip(page.nodes[1:], labels[1:]):
                if label is not None:
                    totals["node", label] += weight
                    totals[f"edge {labels[node.parent]}", label] += weight
                    for e in evidence(node):
                        totals[e, label] += weight
    yield pa.record_batch(
        [pa.array([k for k, _ in totals], pa.string()), pa.array([v for _, v in totals], pa.bool_()), pa.array(totals.values(), pa.float64())],
        names=["seen", "label", "n"],
    )


def train(pages: DataFrame, html_column: str = "html", sample: int = 2_000) -> Model:
    """Count evidence on labelled pages.

    Args:
        pages: pages of the kind to read. Those with ``article``, ``nav`` and similar elements label themselves;
            ``sample`` of them are used at most, those with the smallest hashes.

    The labelled pages that come with the library weigh as much as that sample. They show what the sample may
    lack: comments, notices, adverts, forms.
    """
    spark = pages.sparkSession
    html, order = F.col(html_column), F.xxhash64(html_column)
    labelled = pages.where(html.like("%<article%")).select(html.alias("html"), order.alias("order"))
    total = labelled.count()
    # About twice the sample passes the first filter, so no task sends more than its share.
    likely = labelled.where(F.abs(F.col("order") / 2.0**63) <= 2 * sample / total) if 2 * sample < total else labelled
    chosen = likely.orderBy("order").limit(sample).select("html")
    own = spark.createDataFrame([(page, sample / len(PAGES)) for page in PAGES], "html string, weight double")
    counts = chosen.withColumn("weight", F.lit(1.0)).union(own).repartition(8).mapInArrow(count, "seen string, label boolean, n double")
    # Bounded by the evidence on `sample` pages.
    n = {(r.seen, r.label): r.n for r in counts.groupBy("seen", "label").agg(F.sum("n").alias("n")).collect()}
    share = lambda seen, label: (n.get((seen, label), 0.0) + 1) / (n.get(("node", label), 0.0) + 2)
    seen = {e: log(share(e, True) / share(e, False)) for e, _ in n if e != "node" and not e.startswith("edge")}
    becomes = tuple((n.get((f"edge {p}", True), 0.0) + 1) / (n.get((f"edge {p}", True), 0.0) + n.get((f"edge {p}", False), 0.0) + 2) for p in (False, True))
    return Model(seen, becomes)


def extract(html: Column, model: Model) -> Column:
    """The main text of each page: blocks in page order, white space collapsed, joined by one space.

    Null, empty and broken pages give what text they have, or an empty string.
    """

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), model) for page in pages], pa.string())

    return texts(html)
