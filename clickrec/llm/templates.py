"""Main text of web pages by removing what the pages of a site share.

Every element subtree of a page gets a hash of its structure and text. Subtrees
that recur on many pages of one host belong to the site's template and are cut
out; elements whose tag, role or class says that they are no part of the article
go too, which also covers hosts with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.llm.common import stored

# HTML's own lists: elements without an end tag, elements that flow within a line,
# and elements whose content is never running text or never part of an article.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q rp "
                   "rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head script style template noscript svg math iframe object canvas audio video "
                   "map nav aside footer form button select textarea dialog menu".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer "
                           "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table "
                           "ul".split())
NEXT_OF_KIND = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th",
                "th": "td th", "option": "option"}
CONTENT = frozenset("article main".split())
HIDDEN_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert "
                         "menu menubar toolbar".split())
# Words in a class or id that mark page furniture.
MARKS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal"
         r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|masthead|topbar|site-?header|page-?header"
         r"|footer|comments?|disqus|respond|newsletter|subscribe|signup|login|search|share|sharing|social"
         r"|related|recommended|pagination|pager|widget|skip-?link)")
FURNITURE = re.compile(rf"(?:^|[\s_-]){MARKS}(?:$|[\s_-])", re.I)
# Inside the article an element may be named for its subject. There a class must consist
# of such words and of words for the shape of a part; headings and sections always stay.
SHAPES = r"(?:bar|box|block|buttons?|container|form|icons?|links?|list|posts?|slot|unit|wrapper)"
OWN_CLASS = re.compile(rf"(?:^|\s){MARKS}(?:[_-](?:{MARKS}|{SHAPES}))*(?:$|\s)", re.I)
PARTS_OF_TEXT = frozenset("h1 h2 h3 h4 h5 h6 section p figure blockquote".split())

# Browsers nest elements no deeper than this; further ones become siblings.
DEEPEST = 512

# What text inside the article stands in: no candidate for a template.
ARTICLE: list[int] = []


@dataclass
class Element:
    """An element as a range of the page's text blocks, with the hash of its subtree."""

    tag: str
    parent: "Element | None"
    furniture: bool = False
    holds_content: bool = False
    parts: list = field(default_factory=list)
    digest: int = 0
    depth: int = 0


class PageTree(HTMLParser):
    """Builds the element tree of a page, closing open elements as browsers do."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("", None)
        self.feed(html)
        self.close()
        while self.open is not self.root:
            self._leave()

    def _leave(self) -> None:
        """Close the innermost element; its hash covers its tag, texts and children."""
        element, self.open = self.open, self.open.parent
        text = [p.strip() if isinstance(p, str) else f"{p.digest:x}" for p in element.parts]
        element.digest = xxhash.xxh64_intdigest("\x1f".join([element.tag, *text]))
        self.open.holds_content |= element.holds_content

    def _close_up_to(self, tags: str, within: frozenset | tuple) -> None:
        at = self.open
        while at is not self.root and at.tag not in within:
            if at.tag in tags.split():
                while self.open is not at.parent:
                    self._leave()
                return
            at = at.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ENDS_PARAGRAPH:
            self._close_up_to("p", ENDS_PARAGRAPH - {"p"})
        elif tag in NEXT_OF_KIND:
            self._close_up_to(NEXT_OF_KIND[tag], ("ul", "ol", "dl", "table", "select"))
        if tag in VOID:
            self.open.parts.append("" if tag in INLINE else " ")
            return
        if self.open.depth >= DEEPEST:
            self._leave()
        named = dict(attrs)
        in_content = self._inside_content()
        marks = named.get("class") or ""
        if not in_content:
            marked = FURNITURE.search(f"{marks} {named.get('id') or ''}")
        else:
            marked = tag not in PARTS_OF_TEXT and OWN_CLASS.search(marks)
        furniture = (tag in HIDDEN or tag == "header" and not in_content or "hidden" in named
                     or (named.get("role") or "") in HIDDEN_ROLES
                     or marked and tag not in CONTENT and tag not in ("html", "body"))
        element = Element(tag, self.open, bool(furniture), tag in CONTENT or tag == "h1" and in_content)
        element.depth = self.open.depth + 1
        self.open.parts.append(element)
        self.open = element

    def _inside_content(self) -> bool:
        at = self.open
        while at is not None:
            if at.tag in CONTENT:
                return True
            at = at.parent
        return False

    def handle_endtag(self, tag: str) -> None:
        at = self.open
        while at is not self.root and at.tag != tag:
            at = at.parent
        if at is not self.root:
            while self.open is not at.parent:
                self._leave()

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def text_blocks(tree: PageTree) -> list[tuple[str, list[int]]]:
    """The page's text without furniture, in order, as (text, hashes of what it stands in).

    The hashes are those of the enclosing block elements outside the article: the
    subtrees that may be a site's template. An element around the article is
    none, and inside it nothing is, as copied articles recur like templates do.
    """
    blocks: list[tuple[str, list[int]]] = []
    todo: list = [(part, []) for part in reversed(tree.root.parts)]
    pieces, around = [], []
    while todo:
        part, within = todo.pop()
        if within is not around:
            blocks.append(("".join(pieces), around))
            pieces, around = [], within
        if isinstance(part, str):
            pieces.append(part)
        elif not part.furniture:
            inline = part.tag in INLINE
            if not (inline or part.holds_content or within is ARTICLE):
                within = [*within, part.digest - (1 << 63)]
            if part.tag in CONTENT:
                within = ARTICLE
            edge = [] if inline else [(" ", within)]
            todo.extend([*edge, *((p, within) for p in reversed(part.parts)), *edge])
    blocks.append(("".join(pieces), around))
    cleaned = ((" ".join(text.split()), within) for text, within in blocks)
    return [block for block in cleaned if block[0]]


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html", share: float = 0.1,
                      least_pages: int = 5) -> DataFrame:
    """Extract the article text of every page.

    A block subtree outside the article element is a template part if it occurs
    on at least ``least_pages`` pages and on ``share`` of all pages of its host. So
    a host has a bounded number of template parts, however many pages it has.

    Returns one row per input row: the id, the url, ``text`` (empty if there is
    none) and ``n_chars``. Null and empty pages give empty texts; pages without a
    url belong to no host and lose furniture only; broken markup is read as far
    as it goes; repeated rows, null ids and empty tables are allowed.
    """
    host = F.lower(F.regexp_extract(url_column, r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1))
    slim = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(host, F.lit("")).alias("host"), F.col(html_column).alias("html"))
    block = pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [[{"text": text, "within": within} for text, within
                       in text_blocks(PageTree(html.as_py() or ""))] for html in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(blocks, pa.list_(block))],
                names=["id", "url", "host", "blocks"])

    kind = slim.schema["id"].dataType.simpleString()
    parsed = stored(slim.mapInArrow(
        read, f"id {kind}, url string, host string, "
        "blocks array<struct<text: string, within: array<bigint>>>"), "page-blocks")
    named = parsed.where("host != ''")
    subtrees = (named.select("host", F.explode(F.array_distinct(F.flatten("blocks.within")))
                             .alias("digest")).groupBy("host", "digest").count())
    sizes = named.groupBy("host").agg(F.count("*").alias("n_pages"))
    templates = stored(subtrees.where(F.col("count") >= least_pages).join(sizes, "host")
                       .where(F.col("count") >= share * F.col("n_pages"))
                       .groupBy("host").agg(F.collect_list("digest").alias("template")),
                       "site-templates")
    own = F.filter("blocks", lambda b: ~F.coalesce(
        F.arrays_overlap(b["within"], F.col("template")), F.lit(False)))
    return (parsed.join(templates, "host", "left")
            .select(F.col("id").alias(id_column), F.col("url").alias(url_column),
                    F.array_join(F.transform(own, lambda b: b["text"]), " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
