"""Main text of web pages by removing each site's template.

Menus, notices and footers come from a site's template: the same element
subtree stands on many of its pages.  Every subtree outside the article is
hashed, Spark counts on how many pages of its host each hash occurs, and the
recurring subtrees are deleted.  What the page's own markup names as a menu,
footer, advert, form or comment is deleted too, so that hosts with few pages
come out clean.  A name such as "content-sidebar-wrap" does not count on an
element around the page's main element or article.  Text inside the article is never taken for template, however
often a host repeats it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskflow.session import land, ship_package

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/][^>]*(?:>|\Z)""",
    re.DOTALL)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup td th time tt u var wbr".split())
#: Elements that never hold a page's main text.
_BOILERPLATE = frozenset("head nav footer aside menu dialog button select option object svg canvas audio video".split()) | _RAW
#: Words in an element's class, id or role that name it as something else than main text.
_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|adverts?|advertisements?|sponsored|banner|cookies?|consent|notices?|newsletter|subscribe|promo"""
    r"""|popup|modal|sidebar|menu|nav|navigation|navbar|breadcrumbs?|footer|comments?|disqus|respond|share|sharing|social|related)(?![a-z])""", re.I)
#: Those of them that name reader comments.
_COMMENTS = re.compile(r"(?<![a-z])(?:comments?|disqus|respond)(?![a-z])", re.I)
_CONTENT = frozenset(("article", "main"))
_BREAK = None


def _elements(page: str) -> Iterator[tuple[str, str | None, str]]:
    """Text, start tags and end tags of a page in order, as (kind, name or text, attributes)."""
    at = 0
    while m := _MARKUP.search(page, at):
        if m.start() > at:
            yield "text", page[at : m.start()], ""
        at = m.end()
        if name := m[2]:
            name = name.lower()
            yield ("end" if m[1] else "start"), name, m[3]
            if name in _RAW and not m[1]:  # its content is no markup
                close = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
                at = close.start() if close else len(page)
    if at < len(page):
        yield "text", page[at:], ""


class _Node:
    __slots__ = ("name", "first", "parts", "outside", "boilerplate", "named", "comments", "content")

    def __init__(self, name: str, first: int, outside: bool, boilerplate: bool, named: bool, comments: bool = False):
        self.name, self.first, self.outside, self.boilerplate = name, first, outside, boilerplate
        self.named = named  # as something else than main text
        self.comments = comments
        self.parts: list[str] = []
        self.content = False  # holds an article


def _walk(page: str) -> tuple[list[str | None], list[tuple[int, int, int | None, _Node]], list[_Node]]:
    """Pieces of text with breaks between blocks, the elements as (first piece, end, hash, node), and wrappers.

    Wrappers are the named elements around the first article, if every article stands in such elements.

    Only elements outside the article that hold text but no article get a hash.
    """
    pieces: list[str | None] = []
    found = []
    stack = [_Node("", 0, True, False, False)]
    wrappers: list[_Node] | None = None
    free = False  # an article stands in no named element

    def close() -> None:
        node = stack.pop()
        key = None
        if node.parts and node.outside:
            key = xxh64_intdigest("\0".join([node.name, *node.parts]).encode("utf-8", "replace")) - (1 << 63)
            stack[-1].parts.append(str(key))
        stack[-1].content |= node.content or node.name in _CONTENT
        found.append((node.first, len(pieces), None if node.content or node.name in _CONTENT else key, node))

    for kind, value, attributes in _elements(page):
        if kind == "text":
            pieces.append(value)
            if stack[-1].outside and (own := " ".join(value.split())):
                stack[-1].parts.append(own)
            continue
        if value not in _INLINE:
            pieces.append(_BREAK)
        elif value in ("br", "td", "th"):
            pieces.append(" ")
        if kind == "end":
            if any(node.name == value for node in stack[:0:-1]):
                while stack[-1].name != value:
                    close()
                close()
        elif value not in _VOID:
            if value not in _INLINE:  # a new block ends an open paragraph
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name not in _INLINE), 0)
                if stack[depth].name == "p":
                    while len(stack) > depth:
                        close()
            if value in _CONTENT and not any(node.boilerplate for node in stack):
                around = [node for node in stack if node.named]
                if value == "main":
                    for node in around:
                        node.named = False
                elif not around:
                    free = True
                elif wrappers is None:
                    wrappers = around
            outside = stack[-1].outside and value not in _CONTENT
            site_header = value == "header" and outside
            named = value not in ("html", "body", *_CONTENT) and bool(attributes) and bool(_NAMES.search(attributes))
            stack.append(_Node(value, len(pieces), outside, site_header or value in _BOILERPLATE, named or value == "form",
                               named and bool(_COMMENTS.search(attributes))))
    while len(stack) > 1:
        close()
    return pieces, found, [] if free else wrappers or []


def subtree_hashes(page: str) -> list[int]:
    """Distinct hashes of the element subtrees outside the article."""
    return list({key for _, _, key, _ in _walk(page)[1] if key is not None})


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """Text of a page without boilerplate and without the subtrees whose hash is in ``template``.

    If all articles stand in elements named as something else, as comments do
    but also a story in a wrapper, the first one is the page's text when it is
    more than twice as long as all the rest.  On a page without an article,
    forms and elements with such names are kept if they hold more than two
    thirds of the text, unless they are named as comments.
    """
    pieces, found, wrappers = _walk(page)
    if not any(node.name in _CONTENT and not node.boilerplate for _, _, _, node in found):
        _keep_wide(pieces, found, template)
    text = _kept_text(pieces, found, template)
    if wrappers:
        for node in wrappers:
            node.named = False
        article = _kept_text(pieces, found, template)
        text = article if len(article) > 2 * len(text) else text
    return text


def _keep_wide(pieces: list[str | None], found: list[tuple[int, int, int | None, _Node]], template: frozenset[int]) -> None:
    """Take named elements that hold more than two thirds of the text for wrappers of the page, not for what they are named."""
    if not any(node.named for _, _, _, node in found):
        return
    sizes = [len(" ".join(p.split())) if p else 0 for p in pieces]
    for first, end, key, node in found:
        if node.boilerplate or node.comments or (key in template and not node.named):
            sizes[first:end] = [0] * (end - first)
    before = [0, *accumulate(sizes)]
    for first, end, _, node in found:
        if node.named and not node.comments and 3 * (before[end] - before[first]) > 2 * before[-1]:
            node.named = False


def _kept_text(pieces: list[str | None], found: list[tuple[int, int, int | None, _Node]], template: frozenset[int]) -> str:
    dropped = bytearray(len(pieces))
    article = bytearray(len(pieces))
    for first, end, key, node in found:
        if node.boilerplate or node.named or key in template:
            dropped[first:end] = b"\1" * (end - first)
        elif node.name in _CONTENT:
            article[first:end] = b"\1" * (end - first)
    whole = not any(a and not d and p and p.strip() for a, d, p in zip(article, dropped, pieces))
    blocks, own = [], []
    for piece, inside, gone in zip([*pieces, _BREAK], [*article, 1], [*dropped, 0]):
        if piece is _BREAK:
            if text := " ".join(html.unescape("".join(own)).split()):
                blocks.append(text)
            own = []
        elif not gone and (inside or whole):
            own.append(piece)
    return "\n\n".join(blocks)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without its port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and ``template``, the hashes of subtrees on many of its pages.

    A subtree belongs to the template if it stands on ``min_pages`` pages and
    on ``min_share`` of the host's pages.  Pages with equal HTML count as one.
    The share also bounds the list: a host can't have more such subtrees than
    a few pages have elements.
    """
    ship_package(pages.sparkSession)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subtree_hashes(p.as_py() or "") for p in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int64()))], names=["host", "page", "hashes"])

    named = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col), F.xxhash64(html_col).alias("page"))
    hashed = named.mapInArrow(hashes, "host string, page long, hashes array<long>").dropDuplicates(["host", "page"])
    # The null hash counts the host's pages.
    each = hashed.select("host", F.explode(F.concat("hashes", F.array(F.lit(None).cast("long")))).alias("hash"))
    counts = land(each.groupBy("host", "hash").count().filter(F.col("hash").isNull() | (F.col("count") >= min_pages)), "subtree-counts")
    hosts = counts.filter("hash IS NULL").select("host", F.col("count").alias("_pages"))
    often = counts.filter("hash IS NOT NULL").join(hosts, "host").filter(F.col("count") >= F.col("_pages") * min_share)
    return often.groupBy("host").agg(F.collect_list("hash").alias("template"))


def extract_main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, URL and main ``text`` of every page, with its length ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined by an empty line.  Null or empty HTML gives
    an empty text; pages without a host share one.  Repeated rows each give
    a row.  Other input columns are not carried.
    """
    spark = pages.sparkSession
    # Written, so that Spark knows its size: small tables are broadcast, and pages are not shuffled.
    templates = land(site_templates(pages, min_pages, min_share, url_col, html_col), "site-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", frozenset(template.as_py() or ())) for page, template in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[id_col, url_col, "text", "n_chars"])

    joined = pages.select(id_col, url_col, html_col, host_of(F.col(url_col)).alias("host")).join(templates, "host", "left")
    kind = pages.schema[id_col].dataType.simpleString()
    return joined.select(id_col, url_col, html_col, "template").mapInArrow(extract, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
