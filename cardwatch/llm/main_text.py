"""Main text of web pages, with site templates found by counting element subtrees across the pages of a host.

Every element's subtree is hashed from its tag, its text and the hashes inside it.  A hash that recurs on at least TEMPLATE_PAGES
different pages of a host is a template and its text is deleted, whatever it says and however large the host is.  Some parts
of a page are not left to the count:

* Elements that say what they are go: navigation, forms, scripts, asides and so on by their tag, and others by a word of
  their class, id or role, such as "menu" or "comments".  Words that an article's own parts can have too, such as "alert" or
  "share", say nothing in an article, nor of a paragraph or heading: there the count decides.
* When the page has an article element, only its inside is kept.
* Paragraphs and headings in an article stay, and so do elements with more than MAIN_SHARE of their page's text, because
  copies of an article recur too.

Defined results: a null or empty page has an empty text.  Broken markup is read as browsers do: missing end tags are
implied, stray ones ignored, and an unfinished tag at the end is dropped.  Pages without a host in their url form one site.
Copies of a page count once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored

TEMPLATE_PAGES = 10
MAIN_SHARE = 0.25
DROPPED_TAGS = frozenset("""
    applet aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object script select
    style svg template textarea title video
""".split())
DROPPED_WORDS = frozenset("""
    ad ads advert advertisement breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer
    masthead menu nav navbar navigation newsletter pager pagination promo related sidebar signup sponsor sponsored subscribe
""".split())
# These can also name parts of an article.
UNSURE_WORDS = frozenset("alert banner header notice notification popup search share sharing social toolbar widget".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("""
    a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup
    time tt u var wbr
""".split())
ARTICLE_BLOCKS = frozenset("article blockquote figcaption figure h1 h2 h3 h4 h5 h6 main p pre".split())
# An element that one of these begins ends the open element of the same row.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside blockquote body div dl footer header main nav ol section table td th ul".split())
MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|textarea|title|iframe|noscript)\b.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^"'>]|"[^"]*"|'[^']*')*+)(?:>|["'].*|\Z)
  | <[!?/][^>]*(?:>|\Z)
""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("article", "begin", "content", "dropped", "tag")

    def __init__(self, tag: str, begin: int, dropped: bool, article: bool):
        self.tag, self.begin, self.dropped, self.article = tag, begin, dropped, article
        self.content: list[str] = []


class Subtree(NamedTuple):
    """An element's hash and its pieces of text; undecided if only the count can tell whether it is a template."""

    hash: int
    begin: int
    end: int
    undecided: bool


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    words = {w for found in NAMES.findall(attributes) for w in NAME_PARTS.findall("".join(found).lower())}
    sure = in_article or tag in ARTICLE_BLOCKS
    return not words.isdisjoint(DROPPED_WORDS if sure else DROPPED_WORDS | UNSURE_WORDS)


def read_page(html: str | None) -> tuple[list[str], list[Subtree]]:
    """The page's pieces of text, and its subtrees that have any text.

    Blocks are parted by a piece that is one space.  Pieces that are dropped, or outside an article when there is one, are empty.
    """
    pieces: list[str] = []
    owners: list[Element] = []
    subtrees: list[tuple[int, Element, int]] = []
    stack = [Element("", 0, False, False)]
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag] -= 1
            if element.content:
                content = "\n".join([element.tag, *element.content]).encode("utf-8", "surrogatepass")
                found = int.from_bytes(blake2b(content, digest_size=8).digest(), "big", signed=True)
                stack[-1].content.append(f"<{found}>")
                subtrees.append((found, element, len(pieces)))

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            owners.append(stack[-1])
            if words := text.split():
                stack[-1].content.append(" ".join(words))

    at = 0
    html = html or ""
    for match in MARKUP.finditer(html):
        add(unescape(html[at:match.start()]))
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            add(" ")
        if match["end"]:
            if opened[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
        elif tag not in VOID_TAGS:
            ended = ENDS_OPEN.get(tag) or (set() if tag in INLINE_TAGS else {"p"})
            for depth in range(len(stack) - 1, 0, -1) if any(opened[t] > 0 for t in ended) else ():
                if stack[depth].tag in ended:
                    close(depth)
                    break
                if stack[depth].tag in CONTAINERS:
                    break
            top = stack[-1]
            dropped = top.dropped or _is_dropped(tag, match["attributes"], top.article)
            stack.append(Element(tag, len(pieces), dropped, not dropped and (top.article or tag == "article")))
            opened[tag] += 1
    add(unescape(html[at:]))
    close(1)
    has_article = any(owner.article for owner in owners)
    pieces = ["" if owner.dropped or has_article and not owner.article else piece for piece, owner in zip(pieces, owners)]
    before = list(accumulate(map(len, pieces), initial=0))

    def undecided(element: Element, end: int) -> bool:
        if element.dropped or has_article and not element.article or element.tag in INLINE_TAGS or element.tag in ("html", "body"):
            return False
        if element.article and element.tag in ARTICLE_BLOCKS:
            return False
        return before[end] - before[element.begin] <= MAIN_SHARE * before[-1]

    return pieces, [Subtree(found, element.begin, end, undecided(element, end)) for found, element, end in subtrees]


def main_text(html: str | None, templates: frozenset[int]) -> str:
    """The page's main text without the subtrees whose hash is in templates."""
    pieces, subtrees = read_page(html)
    for subtree in subtrees if templates else ():
        if subtree.undecided and subtree.hash in templates:
            pieces[subtree.begin:subtree.end] = [""] * (subtree.end - subtree.begin)
    return " ".join("".join(pieces).split())


def host(url: Column) -> Column:
    """The url's host in lower case; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def page_templates(pages: DataFrame) -> DataFrame:
    """(site, page, templates): the hashes of the template subtrees in each page that has any.

    pages has the columns site, page (a hash of the html) and html.
    """

    @F.pandas_udf("hashes array<long>, undecided array<long>")
    def subtree_hashes(htmls: pd.Series) -> pd.DataFrame:
        found = [read_page(h)[1] for h in htmls]
        return pd.DataFrame({"hashes": [sorted({s.hash for s in page}) for page in found],
                             "undecided": [sorted({s.hash for s in page if s.undecided}) for page in found]})

    found = pages.select("site", "page", subtree_hashes("html").alias("found")).select("site", "page", "found.*")
    found = stored(found.dropDuplicates(["site", "page"]), "subtrees")
    undecided = found.select("site", "page", F.explode("undecided").alias("hash"))
    counts = (found.select("site", F.explode("hashes").alias("hash")).groupBy("site", "hash").count()
              .where(F.col("count") >= TEMPLATE_PAGES).drop("count"))
    return stored(undecided.join(counts, ["site", "hash"]).groupBy("site", "page").agg(F.collect_list("hash").alias("templates")),
                  "templates")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of pages (page_id, url, html)."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, templates in batches:
            yield pd.Series([main_text(h, frozenset(() if t is None else t)) for h, t in zip(htmls, templates)], dtype=object)

    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("site"), F.xxhash64("html").alias("page"))
    rows = rows.join(page_templates(rows), ["site", "page"], "left")
    return (rows.select("page_id", "url", texts("html", "templates").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
