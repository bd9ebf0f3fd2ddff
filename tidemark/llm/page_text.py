"""Main text of web pages, by wrapper induction over the pages of each host.

A few pages of ordinary size are the samples of a host. Every page of the host is
aligned with each of them by simple tree matching, which finds the largest set of
node pairs that keep label, order and nesting. A text node whose text stays the
same on most pages is part of the host's template; a node whose text varies is a
slot for content. A page whose whole text equals a sample's is a copy of it and
says nothing about which of its parts are template, so it casts no vote on them.

Slots that the page itself marks as something other than its text (menus,
adverts, footers, forms, reader comments) are left out by element name, class,
id or role. Layout wrappers have such names too (``content-sidebar-wrap``), and
some sites wrap the whole page in a form, so neither hides an article or most of
the page's text. What is named for comments, adverts or related pages stays hidden
whatever it holds. If a page has an ``article`` or ``main`` element, its text comes
from there.

Null and empty pages have an empty text. A null url counts as a host of its own.
Repeated rows each get their result. An empty table gives no rows. Other columns
are ignored. Broken markup is read as browsers do where it matters: a new
paragraph ends the one before it, the body ends an open head, and missing end
tags are supplied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, share_package

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An element that begins ends an open one of these, unless the boundary lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
#: What can stand in a head; anything else ends it.
HEAD_PARTS = set("head base basefont bgsound link meta noframes noscript script style template title".split())
HIDDEN = set(
    "head title script style noscript template iframe object svg math canvas audio video nav aside footer button select "
    "option textarea dialog menu".split()
)
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|nav\w*|menu|breadcrumbs?|"
    r"side-?bar|footer|masthead|site-header|page-header|comments?|disqus|replies|respond|share|sharing|social|newsletter|subscribe|"
    r"related|recommended|popup|modal|search|contentinfo|complementary|navigation)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: What is so named holds comments, adverts or teasers, however long they are. ``has-comments`` names what lies around them.
MINOR = re.compile(
    r"(?:^|[\s_]|(?<!\bhas)(?<!\bwith)(?<!\bno)-)(?:comments?|reply|replies|disqus|related|recommended|promo\w*|sponsor\w*|ads?|adverts?)(?=$|[\s_-])",
    re.IGNORECASE,
)
SHOWN, HIDDEN_BY_NAME, HIDDEN_BY_KIND = range(3)
TEMPLATE_SHARE = 0.8
#: The children of trees whose sizes have a larger product are matched a row at a time, with the same result.
MOST_COMPARED_SINGLY = 10_000
#: The samples of a host are the pages nearest to these quantiles of its page sizes.
SAMPLE_SIZES = (0.4, 0.5, 0.6)
DEEPEST = 200


@dataclass(slots=True)
class Node:
    """An element with its children, or a text node (label ``#text``)."""

    label: str
    text: str = ""
    children: list[Node] = field(default_factory=list)
    path: str = ""
    #: The same for equal trees, and the size of a match between them.
    digest: int = 0
    size: int = 0

    def sum_up(self) -> None:
        """Set ``digest`` and ``size`` here and below."""
        for child in self.children:
            child.sum_up()
        self.digest = hash((self.label, self.text, *[child.digest for child in self.children]))
        self.size = 1 + (self.label == "#text") + sum(child.size for child in self.children)


class PageParser(HTMLParser):
    """Reads a page into a tree of block elements and the text between their tags.

    Elements that are not part of the page's text are left out with all they
    hold. Elements more than ``DEEPEST`` levels down get no node of their own;
    their text belongs to the last one that has. ``wrappers`` are the elements,
    numbered by their start tags, that no name hides.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        #: Open elements: tag, the node their text goes to, and whether and why they are left out.
        self.open: list[tuple[str, Node, int]] = [("#page", self.root, SHOWN)]
        self.words: list[str] = []
        self.wrappers = wrappers
        #: Start tags, characters and articles so far; the last two without what is hidden by kind.
        self.started = self.chars = self.articles = 0
        #: Open elements that a name hides: place in ``open``, number, and characters and articles before them.
        self.named: list[tuple[int, int, int, int]] = []
        #: The same elements once they have ended: number, characters and articles within.
        self.held: list[tuple[int, int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.started += 1
        if tag == "body" or (self.open[-1][0] == "head" and tag not in HEAD_PARTS):
            self._close({"head"}, {"template"})
        if tag in BLOCKS:
            self.end_text()
            self._close({"p"}, {"table", "button"})
            if tag in IMPLIED_ENDS:
                self._close(*IMPLIED_ENDS[tag])
        elif tag == "br":
            self.handle_data("\n")
        if tag in VOID:
            return
        _, above, hidden = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if tag in HIDDEN or (tag == "header" and not any(name in ("article", "main") for name, _, _ in self.open)):
            hidden = HIDDEN_BY_KIND
        if hidden != HIDDEN_BY_KIND:
            if tag not in ("html", "body", "main") and MINOR.search(names):
                hidden = HIDDEN_BY_KIND
            elif tag in ("article", "main"):
                self.articles += 1
            elif tag not in ("html", "body") and self.started not in self.wrappers and (tag == "form" or FURNITURE.search(names)):
                hidden = HIDDEN_BY_NAME
                self.named.append((len(self.open), self.started, self.chars, self.articles))
        if tag in BLOCKS and not hidden and len(self.open) <= DEEPEST:
            node = Node(f"{tag}.{names}" if names else tag, path=f"{above.path}/{tag}")
            above.children.append(node)
            above = node
        self.open.append((tag, above, hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_text()
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close({"head"}, set())
        hidden = self.open[-1][2]
        if hidden != HIDDEN_BY_KIND:
            self.chars += len(data.strip())
        if not hidden:
            self.words.append(data)

    def _close(self, tags: set[str], boundary: set[str]) -> None:
        """End the innermost open element of ``tags`` and all within it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self._end(at)
                return
            if self.open[at][0] in boundary:
                return

    def _end(self, at: int) -> None:
        del self.open[at:]
        while self.named and self.named[-1][0] >= at:
            _, number, chars, articles = self.named.pop()
            self.held.append((number, self.chars - chars, self.articles - articles))

    def end_text(self) -> None:
        if text := " ".join("".join(self.words).split()):
            above = self.open[-1][1]
            above.children.append(Node("#text", text, path=above.path))
        self.words.clear()

    def read(self, html: str) -> Node:
        """The tree of a whole page."""
        self.feed(html)
        self.close()
        self.end_text()
        self._end(1)
        self.root.sum_up()
        return self.root


def parse(html: str | None) -> Node:
    """The tree of a page; an empty one for null."""
    parser = PageParser()
    tree = parser.read(html or "")
    wrappers = frozenset(number for number, chars, articles in parser.held if articles or 2 * chars > parser.chars)
    return PageParser(wrappers).read(html or "") if wrappers else tree


def texts(node: Node) -> Iterator[Node]:
    """The text nodes below ``node``, in page order."""
    waiting = [node]
    while waiting:
        node = waiting.pop()
        if node.label == "#text":
            yield node
        waiting.extend(reversed(node.children))


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most node pairs, with equal texts counted twice, and the text nodes among them."""
    if a.label != b.label:
        return 0, []
    if a.digest == b.digest:
        return a.size, list(zip(texts(a), texts(b)))
    if not a.children or not b.children:
        return 1, [(a, b)] if a.label == "#text" else []
    if len(a.children) == len(b.children) == 1:
        size, pairs = match(a.children[0], b.children[0])
    elif a.size * b.size <= MOST_COMPARED_SINGLY:
        size, pairs = match_between(a.children, b.children)
    else:
        both = [match(x, y) for x, y in align(a.children, b.children)]
        size, pairs = sum(size for size, _ in both), [pair for _, pairs in both for pair in pairs]
    return 1 + size, pairs


def match_between(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """The best match of two lists of trees that keeps their order; among equally good ones, that with the latest pairs."""
    # Equal trees at the end are always among these.
    tail = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x.digest != y.digest), min(len(a), len(b)))
    ending = [match(x, y) for x, y in zip(a[len(a) - tail :], b[len(b) - tail :])]
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    # For each tree of ``b``: the size of the best match up to it, and the chain of pairs found, shared instead of copied.
    sizes, chains = [0] * (len(b) + 1), [None] * (len(b) + 1)
    for x in a:
        before, chain_before = 0, None
        for j, y in enumerate(b, 1):
            size, pairs = match(x, y) if x.label == y.label else (0, None)
            together, above, left = before + size, sizes[j], sizes[j - 1]
            chain, before = chains[j], above
            if together >= above and together >= left:
                sizes[j], chains[j] = together, (chain_before, pairs) if size else chain_before
            elif left > above:
                sizes[j], chains[j] = left, chains[j - 1]
            chain_before = chain
    found, chain = [pairs for _, pairs in reversed(ending)], chains[-1]
    while chain:
        chain, pairs = chain
        found.append(pairs)
    return sizes[-1] + sum(size for size, _ in ending), [pair for pairs in reversed(found) for pair in pairs]


class Forest:
    """A list of trees, held level by level, so that a tree is matched with all of them at once.

    Trees are given by their kinds; ``known`` has the label and the kinds of the children of each.
    Equal trees of a level are held once.
    """

    #: More than the size of any match; keeps the sums below one parent apart from those below the next.
    APART = 1 << 32

    def __init__(self, trees: list[int], known: dict[int, tuple[str, list[int]]]) -> None:
        self.known = known
        #: For each level: the place of each tree among the distinct ones; of these, the labels, the kinds and which have
        #: children; the first and last of the children, and their parents' places times ``APART``.
        self.levels: list[tuple[np.ndarray, ...]] = []
        while trees:
            places = {kind: place for place, kind in enumerate(dict.fromkeys(trees))}
            counts = np.array([len(known[kind][1]) for kind in places])
            parents = np.flatnonzero(counts)
            ends = np.cumsum(counts)[parents]
            own = np.array([places[kind] for kind in trees]), np.array([hash(known[kind][0]) for kind in places]), np.array(list(places))
            self.levels.append((*own, parents, ends - counts[parents], ends - 1, np.repeat(np.arange(len(places)), counts) * self.APART))
            trees = [child for kind in places for child in known[kind][1]]
        self.sizes = lru_cache(maxsize=32)(self._sizes)

    def _sizes(self, tree: int, level: int = 0) -> np.ndarray:
        """The size of the best match of a tree with each one of a level."""
        places, labels, kinds, parents, firsts, lasts, base = self.levels[level]
        label, children = self.known[tree]
        same = (labels == hash(label)).astype(np.int32)
        if label == "#text":
            same += kinds == tree
        elif children and same[parents].any():
            best, before = base, np.empty_like(base)
            for child in children:
                before[1:] = best[:-1]
                before[firsts] = base[firsts]
                best = np.maximum.accumulate(np.maximum(best, before + self.sizes(child, level + 1)))
            same[parents] *= (1 + best[lasts] - base[lasts]).astype(np.int32)
        return same.take(places)


def align(a: list[Node], b: list[Node]) -> list[tuple[Node, Node]]:
    """The trees that the best match of two lists pairs with each other, found a row at a time.

    Only every so many rows of sums are kept. Those between are worked out again on the way back,
    so memory grows with the length of one list times the root of the other's.
    """
    shared = {t.text for x in a for t in texts(x)} & {t.text for y in b for t in texts(y)}
    known: dict[int, tuple[str, list[int]]] = {}

    def kind(node: Node, unshared: str) -> int:
        """The same for trees of one list that match all trees of the other equally well."""
        children = [kind(child, unshared) for child in node.children]
        own = hash((node.label, node.text if not node.text or node.text in shared else unshared, *children))
        known[own] = node.label, children
        return own

    # No text is white space alone, so these stand for texts that the other list lacks.
    kinds = [kind(x, " ") for x in a]
    forest = Forest([kind(y, "  ") for y in b], known)

    def rows(best: np.ndarray, kinds: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree of ``a``: its matches with the trees of ``b``, and the best sums up to each of these."""
        for kind in kinds:
            size = forest.sizes(kind)[: len(best) - 1]
            row = best.copy()
            np.add(best[:-1], size, out=row[1:])
            np.maximum(row, best, out=row)
            best = np.maximum.accumulate(row, out=row)
            yield size, best

    step = isqrt(len(a)) + 1
    kept = [np.zeros(len(b) + 1, np.int32)]
    kept += [best for i, (_, best) in enumerate(rows(kept[0], kinds), 1) if i % step == 0]
    found, j = [], len(b)
    for first in reversed(range(0, len(a), step)):
        above = kept[first // step][: j + 1]
        between = list(rows(above, kinds[first : first + step]))
        for i in reversed(range(len(between))):
            size, best = between[i]
            up = between[i - 1][1] if i else above
            while j and best[j] != up[j - 1] + size[j - 1] and best[j] != up[j]:
                j -= 1
            if j and best[j] == up[j - 1] + size[j - 1]:
                j -= 1
                if size[j]:
                    found.append((a[first + i], b[j]))
    return found[::-1]


def content(page: Node, template: set[str]) -> str:
    """The page's text blocks that are neither template nor marked as something else."""
    kept = [t for t in texts(page) if f"{t.path} {t.text}" not in template]
    inside = [t for t in kept if "/article" in t.path or "/main" in t.path]
    return "\n\n".join(t.text for t in inside or kept)


def votes(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text node of a host's samples: on how many pages it was found, and with the same text."""
    for batch in pages:
        found, same = Counter(), Counter()
        trees: dict[str, list[tuple[Node, list[str]]]] = {}
        for host, html, samples in zip(batch["host"], batch["html"], batch["samples"]):
            if host not in trees:
                trees[host] = [(tree, [t.text for t in texts(tree)]) for tree in map(parse, samples)]
            page = parse(html)
            said = [t.text for t in texts(page)]
            # A page has one vote on a node, however many samples hold it.
            aligned: dict[str, bool] = {}
            for sample, sample_said in trees[host]:
                if sample_said == said:
                    continue
                for a, b in match(sample, page)[1]:
                    node = f"{a.path} {a.text}"
                    aligned[node] = aligned.get(node, False) or a.text == b.text
            for node, equal in aligned.items():
                found[host, node] += 1
                same[host, node] += equal
        yield pd.DataFrame([(host, node, n, same[host, node]) for (host, node), n in found.items()], columns=["host", "node", "found", "same"])


def join_hosts(pages: DataFrame, hosts: DataFrame, how: str, most_bytes: int = 16_000_000) -> DataFrame:
    """Join a table of one row per host, broadcast only if its measured size is small."""
    size = hosts.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return pages.join(F.broadcast(hosts) if size <= most_bytes else hosts, "host", how)


def host_samples(pages: DataFrame, least_pages: int) -> DataFrame:
    """Pages of ordinary size for each host that has enough pages to tell a template."""
    size = F.length("html")
    filled = pages.where(size > 0).select("host", "html")
    sizes = filled.groupBy("host").agg(F.percentile_approx(size, SAMPLE_SIZES).alias("sizes"), F.count("*").alias("n"))
    sizes = sizes.where(F.col("n") > least_pages).select("host", "sizes").checkpoint()

    def nearest(i: int) -> Column:
        # Among pages of one size, the hash gives each quantile a page of its own.
        return F.min_by("html", F.struct(F.abs(size - F.col("sizes")[i]), F.xxhash64("html", F.lit(i))))

    samples = F.array_distinct(F.array(*map(nearest, range(len(SAMPLE_SIZES)))))
    return join_hosts(filled, sizes, "inner").groupBy("host").agg(samples.alias("samples"))


def page_texts(pages: DataFrame, least_pages: int = 4) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html).

    A text is template only if it was aligned on at least ``least_pages`` pages, so hosts with
    no more pages than that have none: what few pages share may well be what they say.
    """
    checkpoint_root(pages.sparkSession)
    share_package(pages.sparkSession)
    own = pages.select("page_id", "url", "html", F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")).alias("host"))
    samples = host_samples(own, least_pages).checkpoint()
    counted = join_hosts(own.select("host", "html"), samples, "inner").mapInPandas(votes, "host string, node string, found long, same long")
    constant = F.sum("same") >= TEMPLATE_SHARE * F.sum("found")
    nodes = counted.groupBy("host", "node").agg(F.sum("found").alias("found"), constant.alias("constant"))
    templates = nodes.where((F.col("found") >= least_pages) & F.col("constant")).groupBy("host").agg(F.collect_list("node").alias("template"))

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([content(parse(h), set(() if t is None else t)) for h, t in zip(html, template)], dtype=object)

    text = join_hosts(own, templates.checkpoint(), "left").select("page_id", "url", extract("html", "template").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_texts(spark.read.parquet(f"{base_dir}/pages.parquet"))
