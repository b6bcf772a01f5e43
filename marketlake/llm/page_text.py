"""The main text of web pages, without the template of their site.

Menus, notices and other parts that a site repeats come out as equal element subtrees on many of its
pages. Every element subtree is hashed, the hashes are counted for each host, and subtrees that a
large share of a host's pages have are deleted. Copies of a page count once, and an article is never
template. Elements whose purpose is plain from their tag or class (navigation, forms, adverts,
comments, ...) go without counting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.url_rules import url_host
from marketlake.plans.workspace import materialize
from marketlake.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
DROPPED = set("aside audio button canvas datalist dialog embed footer form head iframe input map menu nav noscript "
              "object script select style svg template textarea title video".split())
#: Words in a class, id or role that mark such elements.
DROPPED_HINTS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices "
                    "pagination popup promo promoted related replies search share sharing sidebar social sponsor "
                    "sponsored subscribe toolbar widget".split())
MAIN = {"article", "main"}
#: Elements that such words don't make droppable: headings have classes like "entry-header".
NEVER_HINTED = {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6", *MAIN}
WHOLE_PAGE = {"html", "body"}
_BROKEN_TAG = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
_HINT_SPLIT = re.compile(r"[^a-z]+")


class _Element:
    __slots__ = ("tag", "parent", "dropped", "main", "holds_main", "content", "digest")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, main: bool, label: str):
        self.tag, self.parent, self.dropped, self.main = tag, parent, dropped, main
        self.holds_main = False
        self.content: list[str] = [label]
        self.digest = 0

    def may_be_template(self) -> bool:
        """Not the whole page, nor anything around or in an article."""
        return not (self.main or self.holds_main or self.tag in INLINE or self.tag in WHOLE_PAGE)


class PageParser(HTMLParser):
    """Collects a page's text blocks, each with its element, and the digests of element subtrees."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.here = _Element("", None, False, False, "")
        self.blocks: list[tuple[_Element, str]] = []
        self.elements: list[_Element] = []
        self._text: list[str] = []
        self.feed(_BROKEN_TAG.sub("", html))
        self.close()
        while self.here.parent:
            self._leave()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self.here, text))

    def _leave(self) -> None:
        element = self.here
        if element.tag not in INLINE:
            self._flush()
        digest = blake2b("\0".join(element.content).encode("utf-8", "replace"), digest_size=8).digest()
        element.digest = int.from_bytes(digest, "big", signed=True)
        element.content = []
        self.here = element.parent
        self.here.content.append(digest.hex())

    def _open(self, tag: str) -> bool:
        at = self.here
        while at.parent:
            if at.tag == tag:
                return True
            at = at.parent
        return False

    def _end_paragraph(self) -> None:
        """A new block ends an open paragraph, also when inline elements in it are still open."""
        at = self.here
        while at.tag in INLINE:
            at = at.parent
        if at.tag == "p":
            while self.here is not at:
                self._leave()
            self._leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._flush()
            return
        if tag not in INLINE:
            self._flush()
            self._end_paragraph()
            if tag == self.here.tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
                self._leave()
        hints = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        main = self.here.main or tag in MAIN
        hinted = tag not in NEVER_HINTED and not DROPPED_HINTS.isdisjoint(_HINT_SPLIT.split(hints))
        dropped = self.here.dropped or tag in DROPPED or hinted or (tag == "header" and not main)
        self.here = _Element(tag, self.here, dropped, main, f"{tag} {hints}")
        self.elements.append(self.here)
        if tag in MAIN and not dropped:
            at = self.here.parent
            while at and not at.holds_main:
                at.holds_main = True
                at = at.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or not self._open(tag):
            return
        if tag not in INLINE:
            self._flush()
        while self.here.tag != tag:
            self._leave()
        self._leave()

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        self.here.content.append(data)

    def unknown_decl(self, data: str) -> None:
        pass

    def template_candidates(self) -> set[int]:
        """Digests of the subtrees that may be a site's template."""
        return {e.digest for e in self.elements if not e.dropped and e.may_be_template()}

    def main_text(self, template: set[int]) -> str:
        """The blocks outside the template, one on a line; only those in an article, if there is one."""
        def kept(element: _Element) -> bool:
            if element.dropped:
                return False
            at = element
            while at.parent:
                if at.digest in template and at.may_be_template():
                    return False
                at = at.parent
            return True

        blocks = [(e, t) for e, t in self.blocks if kept(e)]
        if any(e.main for e in self.elements if not e.dropped):
            blocks = [(e, t) for e, t in blocks if e.main]
        return "\n".join(t for _, t in blocks)


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html", min_pages: int = 5,
                   min_share: float = 0.25) -> DataFrame:
    """`host` and `template`: the digests of the subtrees on at least `min_pages` pages and `min_share` of
    the pages of a host. Pages with the same text, or the same article, count as one. A host has no more of them than a page has subtrees on average, divided by
    `min_share`."""
    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [PageParser(html) for html in batch.html]
            yield pd.DataFrame({
                "host": batch.host,
                "content": [blake2b(p.main_text(set()).encode("utf-8", "replace"), digest_size=16).digest() for p in parsed],
                "digests": [sorted(p.template_candidates()) for p in parsed]})

    rows = pages.select(url_host(F.col(url_col)).alias("host"), F.coalesce(html_col, F.lit("")).alias("html"))
    contents = rows.mapInPandas(subtrees, "host string, content binary, digests array<bigint>").groupBy("host", "content").agg(
        F.min("digests").alias("digests"))
    counts = contents.select("host", F.explode(F.array_append("digests", F.lit(None).cast("bigint"))).alias("digest")).groupBy(
        "host", "digest").agg(F.count("*").alias("n"))
    # The row without a digest counts the host's different pages.
    totals = counts.where("digest IS NULL").select("host", F.col("n").alias("pages"))
    return counts.where(f"digest IS NOT NULL AND n >= {min_pages}").join(totals, "host").where(
        F.col("n") >= min_share * F.col("pages")).groupBy("host").agg(F.collect_list("digest").alias("template"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", min_pages: int = 5,
                 min_share: float = 0.25) -> DataFrame:
    """Every row of `pages` with its main text in the column `text`, which replaces one of that name.

    Blocks are in page order, one on a line, with single spaces inside. Null html, or a page without
    main text, gives an empty text. Pages without a host share one. Unclosed elements end where
    their parent ends, and a tag that is cut off at the end of the page is ignored."""
    templates = materialize(pages.sparkSession, site_templates(pages, url_col, html_col, min_pages, min_share), "site-templates")
    kept = [c for c in pages.columns if c != "text"]

    @F.pandas_udf("string")
    def main_text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([PageParser(h).main_text(set(t)) for h, t in zip(html, template)], dtype=object)

    template = F.coalesce("t_template", F.array().cast("array<bigint>"))
    known = templates.select(F.col("host").alias("t_host"), F.col("template").alias("t_template"))
    row = F.col("row")  # in a column of its own, the input can have any names
    text = main_text(F.coalesce(row[html_col], F.lit("")), template)
    return pages.select(F.struct("*").alias("row")).join(known, url_host(row[url_col]) == F.col("t_host"), "left").select(
        *[row[c].alias(c) for c in kept], text.alias("text"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"])).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
