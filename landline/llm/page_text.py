"""The main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = frozenset(("article", "main"))
#: Elements that never hold main text.
DROPPED = frozenset((
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
))
#: Whole names in class, id or role that mark the same.
DROPPED_LABELS = frozenset((
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "menu", "navigation", "newsletter", "notice", "promo", "related", "share", "sidebar",
    "social", "sponsored", "ad-banner", "ad-container", "comment-list", "comments-area", "cookie-banner", "cookie-notice", "main-menu",
    "masthead", "related-posts", "share-buttons", "site-footer", "site-header", "social-share",
))
#: Of these, the ones that a paragraph of an article may be dropped for.
AD_LABELS = frozenset(("ad", "ads", "advert", "advertisement", "promo", "sponsored"))
#: Parts of hyphenated names that mark the same, unless the name tells how a page is laid out.
DROPPED_PARTS = frozenset(("advert", "advertisement", "breadcrumb", "breadcrumbs", "comments", "cookie", "menu", "nav", "navbar", "newsletter", "sidebar"))
LAYOUT_PARTS = frozenset(("closed", "has", "layout", "no", "open", "with", "without", "wrap", "wrapper"))
BLOCKS = frozenset((
    "address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tr", "ul",
))
SPACED = frozenset(("br", "td", "th"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
TRACKED = (BLOCKS | DROPPED | {"tbody", "td", "tfoot", "th", "thead"}) - VOID
_AFTER_TEXT = BLOCKS | {"aside", "dialog", "footer", "form", "menu", "nav", "td", "th"}
_AFTER_CELL = frozenset(("tbody", "td", "tfoot", "th", "tr"))
#: Elements whose end tag may be missing, and the start tags that then end them.
IMPLIED_ENDS = {
    "p": _AFTER_TEXT, "head": _AFTER_TEXT, "li": {"li"}, "dt": {"dd", "dt"}, "dd": {"dd", "dt"}, "td": _AFTER_CELL, "th": _AFTER_CELL,
    "tr": _AFTER_CELL - {"td", "th"},
}
#: Inside of these, start tags end nothing further out.
ENCLOSING = frozenset(("button", "dl", "menu", "noscript", "object", "ol", "svg", "table", "template", "ul"))
TEXTS = "page_id bigint, url string, text string, n_chars bigint"


class MainText(HTMLParser):
    """Collects text blocks, those inside an article or main element apart from the rest.

    ``labels`` says whether class, id and role may mark an element as no main text.
    """

    def __init__(self, labels: bool = True):
        super().__init__(convert_charrefs=True)
        self.labels = labels
        self.blocks: dict[bool, list[str]] = {True: [], False: []}
        self.plain = {True: 0, False: 0}  # characters outside of links
        self.open: list[str] = []
        self.elements: list[str] = []
        self.dropped: str | None = None
        self.inside_dropped: list[str] = []
        self.has_main = False

    def inside(self, *tags: str) -> bool:
        return not set(tags).isdisjoint(self.elements)

    def end_block(self) -> None:
        if text := " ".join("".join(self.open).split()):
            self.blocks[self.inside(*MAIN)].append(text)
        self.open = []

    def drops(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element that starts here holds no main text."""
        if tag in DROPPED or tag == "header" and not self.inside(*MAIN) or tag == "article" and self.inside("article"):
            return True
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().replace("_", "-").split()
        if not names or not self.labels or tag in ("html", "body", "main") or tag == "article" and not self.inside(*MAIN):
            return False
        if tag == "p" and self.inside(*MAIN):
            return not AD_LABELS.isdisjoint(names)
        parts = [set(name.split("-")) for name in names]
        return not DROPPED_LABELS.isdisjoint(names) or tag != "article" and any(p & DROPPED_PARTS and not p & LAYOUT_PARTS for p in parts)

    def handle_starttag(self, tag, attrs):
        if self.dropped:
            if tag not in IMPLIED_ENDS.get(self.dropped, ()) or not ENCLOSING.isdisjoint(self.inside_dropped):
                if tag in TRACKED or tag == self.dropped:
                    self.inside_dropped.append(tag)
                return
            self.dropped = None
        if tag not in VOID and self.drops(tag, attrs):
            if tag in BLOCKS or tag in DROPPED:
                self.end_block()
            self.dropped, self.inside_dropped = tag, []
            return
        if tag in BLOCKS:
            self.end_block()
        elif tag in SPACED:
            self.open.append(" ")
        if tag in TRACKED or tag == "a":
            self.elements.append(tag)
            self.has_main |= tag == "main"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.dropped:
            if tag in self.inside_dropped:
                while self.inside_dropped.pop() != tag:
                    pass
                return
            if tag != self.dropped and (tag == "p" or tag not in self.elements):
                return
            ended, self.dropped = self.dropped, None
            if tag == ended:
                return
        if tag in BLOCKS:
            self.end_block()
        if tag in self.elements:
            while self.elements.pop() != tag:
                pass

    def handle_data(self, data):
        if not self.dropped:
            self.open.append(data)
            if not self.inside("a"):
                self.plain[self.inside(*MAIN)] += len(data)

    def text(self) -> str:
        """The blocks of the article, or those outside if they hold more text, as where articles are teasers."""
        main = self.has_main and self.blocks[True] or self.plain[True] >= self.plain[False]
        return "\n\n".join(self.blocks[bool(main)] or self.blocks[not main])


def main_text(html: str) -> str:
    """The text blocks of a page's article, joined by blank lines.

    Without an article or main element that holds most of the text, every block outside of menus,
    headers, footers, sidebars, notices, adverts, forms and comments counts. If that leaves nothing,
    labels were misleading, and only the kind of an element counts.
    """
    for labels in (True, False):
        parser = MainText(labels)
        parser.feed(html)
        parser.close()
        parser.end_block()
        if text := parser.text():
            return text
    return ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page: ``page_id, url, text, n_chars`` (code points).

    Character references are decoded and white space inside a block becomes one space. NULL or empty
    html gives an empty text, NULL ids and urls stay NULL, and rows that repeat give equal rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(extract, TEXTS)
