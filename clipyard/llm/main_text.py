"""The main text of web pages, without the template of their site.

A site repeats its menus, notices and banners on most pages, and an article's own paragraphs on few. Every
block element of a page gets a hash of its whole subtree; Spark counts on how many pages of a host each hash
occurs, and subtrees that most pages of a large enough site share are deleted. What HTML itself or a class
name marks as something other than the article goes as well, so small sites are cleaned too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.components import cut_lineage
from clipyard.tables import read_table

#: A subtree belongs to the site's template from this number and this share of the host's pages on.
LEAST_PAGES, LEAST_SHARE = 20, 0.5
#: Parts into which the pages of one host are dealt while subtrees are counted and looked up.
PARTS = 1024

#: Elements without content of their own.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text, or without text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i iframe ins kbd label mark meter noscript object output "
    "progress q rp rt ruby s samp script select small span strike strong style sub sup svg td template textarea th time tt u var".split()
)
#: Elements that never hold text of the article.
NEVER = set("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea".split())
#: Elements, and names of others, that hold none outside the article, unless the article itself lies in them.
USUALLY_NOT = {"form", "header", "page-header", "site-header", "top-bar"}
#: Last parts of ids, and first or last parts of class names and roles, that mark something other than the article.
NOT_ARTICLE = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "promotion related replies reply respond share sharing sidebar social sponsor sponsored subscribe".split()
)
#: First parts that say what a page has or lacks, not what an element is: ``has-sidebar``, ``no-comments``.
STATES = {"has", "is", "no", "not", "with", "without"}
#: Elements that may stand in a page's head; any other ends it.
HEAD = set("base link meta noscript script style template title".split())
#: Elements that a new one of the key's kind closes, and those that protect elements around them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


def _marked(tag: str, attributes: dict[str, str]) -> bool:
    """Whether a class name, id or role marks an element as something other than the article."""
    if tag in ("html", "body", "h1", "h2", "h3", "h4", "h5", "h6"):
        return False
    for key, value in attributes.items():
        for name in value.lower().split():
            parts = [p for p in re.split(r"[^a-z]+", name) if p]
            if parts and parts[0] not in STATES and (parts[-1] in NOT_ARTICLE or key != "id" and parts[0] in NOT_ARTICLE):
                return True
    return False


class Element(NamedTuple):
    """A block element: its parent's number, its names, and what it may hold."""

    parent: int
    names: str
    never: bool
    usually_not: bool
    article: int  # 2: the article itself, 1: the page's main part


class PageTree(HTMLParser):
    """Block elements of one page in document order, with their text; badly nested markup is accepted."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "", False, False, 0)]
        self.blocks: list[tuple[int, list[str]]] = []
        self.stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, block element, whether text is silent
        self.open: Counter[str] = Counter()
        self.fresh = True
        self.feed(html)
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""  # a tag that the page's end cuts off isn't text
        self.close()

    def _close(self, at: int) -> None:
        """Close the open element at this depth and all within it."""
        for tag, _, _ in self.stack[at:]:
            self.open[tag] -= 1
            self.fresh |= tag not in INLINE
        del self.stack[at:]

    def _close_last(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of these tags, unless one of the limits protects it."""
        if any(self.open[t] for t in tags):
            for at in range(len(self.stack) - 1, 0, -1):
                if self.stack[at][0] in tags:
                    return self._close(at)
                if self.stack[at][0] in limits:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open["head"] and tag not in HEAD:
            self._close_last({"head"}, set())
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            self.fresh |= tag == "hr"
            return
        if tag in CLOSES:
            self._close_last(*CLOSES[tag])
        names = {k: v for k, v in attrs if v and k in ("class", "id", "role")}
        marked = _marked(tag, names)
        if tag in INLINE:
            if tag in ("td", "th"):
                self.handle_data(" ")
            _, node, silent = self.stack[-1]
            self.stack.append((tag, node, silent or marked or tag in NEVER))
        else:
            self._close_last({"p"}, {"table", "td", "th", "button", "object"})
            _, node, silent = self.stack[-1]
            attributes = dict(attrs)
            article = 2 if tag == "article" or attributes.get("itemprop") == "articleBody" else int(tag == "main" or names.get("role") == "main")
            usually_not = bool(USUALLY_NOT.intersection([tag, *" ".join(names.values()).lower().split()]))
            never = tag in NEVER or (marked and article > 0)
            self.elements.append(Element(node, " ".join([tag, *names.values()]), never, usually_not or marked, 0 if marked else article))
            self.stack.append((tag, len(self.elements) - 1, silent))
            self.fresh = True
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            for at in range(len(self.stack) - 1, 0, -1):
                if self.stack[at][0] == tag:
                    return self._close(at)
                if tag in INLINE and self.stack[at][0] not in INLINE:
                    return None  # the end of an inline element doesn't end a block opened in it
        return None

    def handle_data(self, data: str) -> None:
        _, node, silent = self.stack[-1]
        if silent:
            return
        if self.fresh or self.blocks[-1][0] != node:
            self.blocks.append((node, []))
            self.fresh = False
        self.blocks[-1][1].append(data)

    def main_blocks(self) -> list[tuple[int, str]]:
        """Element and text of each block of the article."""
        holds = [e.article for e in self.elements]
        for i in range(len(holds) - 1, 0, -1):
            if not self.elements[i].never:
                holds[self.elements[i].parent] = max(holds[self.elements[i].parent], holds[i])
        gone, level = [False], [0]
        for i, e in enumerate(self.elements[1:], 1):
            # an article's own header holds its title
            title = level[e.parent] == 2 and e.names == "header"
            gone.append(gone[e.parent] or e.never or (e.usually_not and not holds[i] and not title))
            level.append(max(level[e.parent], e.article))
        texts = [(node, " ".join("".join(parts).split())) for node, parts in self.blocks if not gone[node]]
        texts = [(node, text) for node, text in texts if text]
        best = max((level[node] for node, _ in texts), default=0)
        return [(node, text) for node, text in texts if level[node] == best]

    def subtrees(self, texts: list[tuple[int, str]]) -> np.ndarray:
        """A 64-bit hash of every node's subtree: names, structure and text, with any number alike; 0 where there is no text."""
        parts: list[list[bytes]] = [[] for _ in self.elements]
        own: dict[int, list[str]] = {}
        for node, text in texts:
            own.setdefault(node, []).append(re.sub(r"\d+", "0", text))
        hashes = np.zeros(len(self.elements), dtype=np.int64)
        for i in range(len(self.elements) - 1, 0, -1):
            if i in own or parts[i]:
                content = [x.encode("utf-8", "replace") for x in (self.elements[i].names, *own.get(i, []))] + parts[i][::-1]
                digest = blake2b(b"\0".join(content), digest_size=8).digest()
                hashes[i] = int.from_bytes(digest, "little", signed=True) or 1
                parts[self.elements[i].parent].append(digest)
        return hashes


def _page_hashes(html: str | None) -> np.ndarray:
    """Distinct subtree hashes of a page's article."""
    tree = PageTree(html or "")
    hashes = np.unique(tree.subtrees(tree.main_blocks()))
    return hashes[hashes != 0]


def _page_text(html: str | None, template: set[int]) -> str:
    """Blocks of a page's article outside subtrees of the template.

    Where the template would take most of the text, the page is a copy of other pages: it stays whole.
    """
    tree = PageTree(html or "")
    texts = tree.main_blocks()
    kept = texts
    if template:
        gone = [int(h) in template for h in tree.subtrees(texts)]
        for i in range(1, len(gone)):
            gone[i] = gone[i] or gone[tree.elements[i].parent]
        kept = [(node, text) for node, text in texts if not gone[node]]
        if 2 * sum(len(t) for _, t in kept) < sum(len(t) for _, t in texts):
            kept = texts
    return "\n\n".join(text for _, text in kept)


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Subtrees of each page that belong to its site's template, as ``page`` (bigint) and ``template`` (array<bigint>).

    ``pages`` has ``page``, ``host`` and ``html``. Pages without such subtrees are left out. The pages of a
    host are dealt into parts, so that a host with very many of them is counted and looked up by many tasks.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_page_hashes(html) for html in batch["html"].to_pylist()]
            # the value 0 stands for the page itself
            size = [len(f) + 1 for f in found]
            rows = pa.array(np.repeat(np.arange(len(found)), size))
            flat = np.concatenate([np.append(f, 0) for f in found]) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["page"].take(rows), batch["site"].take(rows), pa.array(flat)], ["page", "site", "subtree"])

    pages = pages.filter("host != ''").select("page", F.xxhash64("host").alias("site"), "html")
    trees = cut_lineage(pages.mapInArrow(describe, "page long, site long, subtree long")).withColumn("part", F.pmod("page", F.lit(PARTS)))
    parts = trees.groupBy("site", "subtree", "part").agg(F.count("*").alias("n"))
    counts = parts.groupBy("site", "subtree").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts")).filter(F.col("n") >= least_pages)
    sites = counts.filter("subtree = 0").select("site", F.col("n").alias("pages"))
    common = counts.filter("subtree != 0").join(sites, "site").filter(F.col("n") >= least_share * F.col("pages"))
    common = common.select("site", "subtree", F.explode("parts").alias("part"))
    return trees.join(common, ["site", "subtree", "part"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))


def extract_main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """The article of every page, as ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Text lies in the page's
    ``article`` elements, else in its ``main`` element, else anywhere. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments go by what HTML or their class names say;
    so do subtrees found on ``least_pages`` pages and a share of ``least_share`` of the page's host. White
    space within a block becomes one blank, and blocks are joined by an empty line.

    Null and empty pages have an empty text. Pages whose address names no host belong to no site. Rows that
    repeat are extracted each; a page that mostly consists of what other pages have keeps all of it.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("page"))
    templates = cut_lineage(site_templates(pages, least_pages, least_share))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["template"].to_pylist() if "template" in batch.schema.names else [None] * len(batch)
            texts = [_page_text(h, set(t or ())) for h, t in zip(batch["html"].to_pylist(), known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    if not templates.isEmpty():
        pages = pages.join(templates, "page", "left").drop("host", "page")
    texts = pages.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each crawled page say, without the template of its site?"""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
