"""Block structure of web pages, and the features that tell main text from the rest."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

_BLOCKS = set(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption section article main nav header "
    "footer aside form fieldset legend blockquote pre figure figcaption address details summary hr center dialog menu".split()
)
# What these hold is never text of the page. A head needs no entry: all that can stand in it is void or listed here.
_UNSEEN = set("script style title template noscript textarea select button svg math iframe object canvas audio video datalist".split())
# Unlike HTML elements, these are closed by a slash in their start tag.
_FOREIGN = {"svg", "math"}
_VOID = set("hr br img input meta link area base col embed source track wbr".split())
# An open element of the first kind ends where one of the second begins.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
_LISTS = {"ul", "ol", "dl", "table", "menu"}

# Words in element names, classes, ids and roles that speak for and against main text.
MAIN_NAMES = set("article main content post entry story body text prose page single blog hentry news read".split())
OTHER_NAMES = set(
    "nav navigation navbar menu breadcrumb breadcrumbs header masthead banner logo topbar footer bottom copyright aside sidebar side rail "
    "widget related recommended recommendations popular trending more ad ads advert adverts advertisement sponsor sponsored promo promotion "
    "cookie cookies consent gdpr notice alert warning popup modal overlay newsletter subscribe signup login form search comment comments "
    "reply replies respond discussion disqus share sharing social toolbar tags meta pagination pager skip hidden".split()
)

FEATURES = (
    "leaf depth main_names other_names main_above other_above chars link_density parent_share page_share leaves "
    "chars_per_leaf marks list_share heading position siblings parent_links paragraphs region_above "
    "parent_chars parent_paragraphs parent_chars_per_leaf"
).split()


@dataclass
class PageTree:
    """Nodes in page order; the leaves are runs of text, the others block elements."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[tuple[int, int]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, names: tuple[int, int] = (0, 0), text: str | None = None, link_chars: int = 0) -> int:
        for column, value in ((self.parent, parent), (self.tag, tag), (self.names, names), (self.text, text), (self.link_chars, link_chars)):
            column.append(value)
        return len(self.tag) - 1


class _Markup(HTMLParser):
    """Lists the tags and texts of a page as calls to the reader."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.calls: list[tuple] = []
        self.self_closed: set[int] = set()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.calls.append(("start", tag, attrs))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # A slash does not close an HTML element.
        self.self_closed.add(len(self.calls))
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.calls.append(("end", tag))

    def handle_data(self, data: str) -> None:
        self.calls.append(("data", data))

    def unseen_ends(self) -> dict[int, int]:
        """For each start of an unseen element, the call at which the page goes on.

        That is its own end tag. Where it has none before its parent closes,
        it ends at the next block, or else with its parent; one written with a
        slash is then empty.
        """
        ends: dict[int, int] = {}
        blocks = [i for i, (call, tag, *_) in enumerate(self.calls) if call == "start" and tag in _BLOCKS]
        opened: list[tuple[str, int]] = []
        count: Counter[str] = Counter()

        def close_last(at: int, own: bool) -> None:
            tag, start = opened.pop()
            count[tag] -= 1
            if tag in _UNSEEN:
                block = bisect(blocks, start)
                missing = start + 1 if start in self.self_closed else min([at, *blocks[block : block + 1]])
                ends[start] = at if own else missing

        for i, (call, tag, *_) in enumerate(self.calls):
            if call == "start" and tag not in _VOID and not (tag in _FOREIGN and i in self.self_closed):
                opened.append((tag, i))
                count[tag] += 1
            elif call == "end" and count[tag]:
                while opened[-1][0] != tag:
                    close_last(i, own=False)
                close_last(i, own=True)
        while opened:
            close_last(len(self.calls), own=False)
        return ends


class _Reader:
    def __init__(self):
        self.tree = PageTree()
        self.open = [self.tree.add(-1, "page")]
        self.links = 0
        self.run: list[str] = []
        self.run_links = 0

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.tree.add(self.open[-1], self.tree.tag[self.open[-1]], text=text, link_chars=min(self.run_links, len(text)))
        self.run, self.run_links = [], 0

    def close_to(self, depth: int) -> None:
        self.end_run()
        del self.open[depth:]

    def start(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.run.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag in _BLOCKS:
            self.end_run()
            self.links = 0
            tags = self.tree.tag
            if tags[self.open[-1]] == "p":
                self.open.pop()
            for depth in range(len(self.open) - 1, 0, -1):
                inner = tags[self.open[depth]]
                if tag in _CLOSED_BY.get(inner, ()):
                    del self.open[depth:]
                    break
                if inner in _LISTS or tag not in _CLOSED_BY:
                    break
            words = []
            # The names of a whole page tell of its looks, not of its text.
            if tag not in ("html", "body"):
                words = [tag]
                for name, value in attrs:
                    if value and name in ("class", "id", "role"):
                        words += re.findall("[a-z]+", value.lower())
            node = self.tree.add(self.open[-1], tag, (len(MAIN_NAMES.intersection(words)), len(OTHER_NAMES.intersection(words))))
            if tag not in _VOID:
                self.open.append(node)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in _BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tree.tag[self.open[depth]] == tag:
                    self.close_to(depth)
                    break

    def data(self, data: str) -> None:
        self.run.append(data)
        self.run_links += self.links * len(data)


def read_page(html: str) -> PageTree:
    """Parse a page, however broken. A null character cannot occur in HTML text and reads as a space."""
    markup, reader = _Markup(), _Reader()
    markup.feed(html.replace("\0", " "))
    markup.close()
    ends, at = markup.unseen_ends(), 0
    while at < len(markup.calls):
        if at in ends:
            at = ends[at]
        else:
            call, *what = markup.calls[at]
            getattr(reader, call)(*what)
            at += 1
    reader.end_run()
    return reader.tree


class Forest:
    """The nodes of many pages in one set of arrays, with sums along the branches."""

    def __init__(self, trees: list[PageTree]):
        sizes = np.array([len(t.tag) for t in trees])
        self.first = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self.parent = np.concatenate([np.array(t.parent) + at for t, at in zip(trees, self.first)])
        roots = np.zeros(len(self.parent), bool)
        roots[self.first] = True
        self.parent[roots] = -1
        self.text = [text for t in trees for text in t.text]
        self.levels = [np.flatnonzero(roots)]
        children = np.argsort(self.parent, kind="stable")
        begins = np.searchsorted(self.parent[children], np.arange(len(self.parent) + 1))
        while True:
            counts = begins[self.levels[-1] + 1] - begins[self.levels[-1]]
            if not counts.sum():
                break
            starts = np.repeat(begins[self.levels[-1]] - (np.cumsum(counts) - counts), counts)
            self.levels.append(children[starts + np.arange(counts.sum())])

    def sum_up(self, own: np.ndarray) -> np.ndarray:
        """Each node's value plus those of all below it."""
        total = own.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(total, self.parent[level], total[level])
        return total

    def nearest(self, own: np.ndarray) -> np.ndarray:
        """The value of the closest node at or above each node that has one other than 0."""
        found = own.astype(float)
        for level in self.levels[1:]:
            found[level] = np.where(found[level] == 0, found[self.parent[level]], found[level])
        return found

    def sum_down(self, own: np.ndarray) -> np.ndarray:
        """The values of all nodes above each node."""
        total = np.zeros(len(own))
        for level in self.levels[1:]:
            total[level] = total[self.parent[level]] + own[self.parent[level]]
        return total


def node_features(trees: list[PageTree], forest: Forest) -> np.ndarray:
    """One row for each node, in the order of FEATURES."""
    tags = np.array([tag for t in trees for tag in t.tag])
    leaf = np.array([text is not None for text in forest.text])
    names = np.array([n for t in trees for n in t.names], float)
    chars = forest.sum_up(np.array([len(t or "") for t in forest.text]))
    links = forest.sum_up(np.array([n for t in trees for n in t.link_chars]))
    marks = forest.sum_up(np.array([sum(map(t.count, ".,;!?")) if t else 0 for t in forest.text]))
    leaves = forest.sum_up(leaf)
    up = np.where(forest.parent < 0, np.arange(len(leaf)), forest.parent)
    density = links / np.maximum(chars, 1)
    order = np.cumsum(leaf) - leaf
    root = forest.first[forest.page]
    children = np.bincount(up, minlength=len(leaf))
    # An element around most of the page is no part beside the article, whatever its class, unless its tag says so.
    names[(chars > 0.7 * chars[root]) & ~np.isin(tags, ["nav", "header", "footer", "aside"]), 1] = 0
    paragraphs = forest.sum_up(leaf & np.isin(tags, ["p", "blockquote", "pre"])) / np.maximum(leaves, 1)
    chars_per_leaf = np.log1p(chars / np.maximum(leaves, 1))
    # A text's neighbours are those of its element.
    around = np.where(leaf, up[up], up)
    columns = {
        "leaf": leaf,
        "depth": forest.sum_down(np.ones(len(leaf))),
        "main_names": names[:, 0],
        "other_names": names[:, 1],
        "main_above": forest.sum_down(names[:, 0]),
        "other_above": forest.sum_down(names[:, 1]),
        "chars": np.log1p(chars),
        "link_density": density,
        "parent_share": chars / np.maximum(chars[up], 1),
        "page_share": chars / np.maximum(chars[root], 1),
        "leaves": np.log1p(leaves),
        "chars_per_leaf": chars_per_leaf,
        "marks": marks / np.maximum(chars, 1),
        "list_share": forest.sum_up(leaf & np.isin(tags, ["li", "dt", "dd", "td", "th"])) / np.maximum(leaves, 1),
        "heading": np.isin(tags, HEADINGS),
        "position": (order - order[root]) / np.maximum(leaves[root], 1),
        "siblings": np.log1p(children[up]),
        "parent_links": density[up],
        "region_above": forest.nearest(np.sign(names[:, 0] - names[:, 1])),
        "paragraphs": paragraphs,
        "parent_chars": np.log1p(chars[around]),
        "parent_paragraphs": paragraphs[around],
        "parent_chars_per_leaf": chars_per_leaf[around],
    }
    return np.stack([columns[name].astype(float) for name in FEATURES], axis=1)
