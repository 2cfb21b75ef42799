"""Main text of web pages, with the templates of each site removed.

Sites repeat their menus, notices and adverts as the same markup on page after
page. Every element subtree that holds text is hashed, Spark counts per host on
how many different pages each hash occurs, and subtrees that recur on a share
of the host's pages are deleted. Near copies of a page count as one page, and a
subtree that makes up most of the text of its pages is their article.
Elements whose tag or class says that they are not the article are left out
from the start, so a host seen once loses its menu too.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.near_duplicates import near_duplicate_groups
from tributary.session import checkpoint_root, ship_package
from tributary.sources.tables import table_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text the page does not show as text.
UNSEEN = frozenset("head script style noscript template iframe svg button select textarea".split())
#: Elements that are not part of the article, unless they contain it.
FURNITURE = frozenset("nav footer aside form dialog".split())
#: Classes, ids and roles that say the same, with hyphens for underscores.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar "
    "signup social sponsored subscribe widget "
    "adsbygoogle cookiebanner cookienotice post-comments reader-comments user-comments "
    "main-menu main-nav main-navigation nav-menu page-footer site-footer site-nav site-navigation top-menu".split()
)
#: Starts of names that do. Names such as has-sidebar or sidebar-left describe the layout around an article.
FURNITURE_STARTS = (
    "ad-", "ads-", "advert-", "breadcrumb-", "comment-", "comments-", "cookie-", "footer-", "newsletter-", "popup-",
    "promo-", "related-", "share-", "social-", "sponsored-", "subscribe-", "widget-",
)
#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
#: Elements within a line that are left out if their class says so. Code marks its own comments that way.
INLINE = frozenset("a b em i ins label small span strong".split())
#: Elements whose subtrees can be a template. Inside an article only the first group counts: a list or a table there is text.
BOXES = frozenset(("div", "section", "header"))
TEMPLATES = BOXES | frozenset(("ul", "ol", "dl", "table", "p", "center"))

#: A subtree on this many different pages of a host, and on this share of them, belongs to the site's template.
LEAST_PAGES = 5
LEAST_SHARE = 0.01


class PageReader(HTMLParser):
    """Collects a page's lines of text and the subtrees that could be templates."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self._line: list[str] = []
        self._open: list[tuple[str, int, bool, bool, str, int | None]] = []
        self._articles = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._line).split())
        self._line.clear()
        if text:
            self.lines.append(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            if self._open and self._open[-1][0] == "p":
                self._close()
        if tag in VOID:
            self._line.append(" " if tag == "br" else "")
            return
        _, _, unseen, inside, _, _ = self._open[-1] if self._open else ("", 0, False, False, "", None)
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        named = any(name == "hidden" for name, _ in attrs) or any(
            n in FURNITURE_NAMES or n.startswith(FURNITURE_STARTS) for n in names.replace("_", "-").split()
        )
        if tag in INLINE:
            # Inside a hidden element the others are kept too, so that their ends are not taken for its end.
            if unseen or (named and all(entry[0] != "pre" for entry in self._open)):
                self._open.append((tag, len(self.lines), True, inside, names, None))
            return
        if tag not in BLOCKS and tag not in UNSEEN:
            return
        article = tag in ("main", "article")
        self._articles += article
        furniture = tag not in ("html", "body") and not article and (
            tag in FURNITURE
            or (tag == "header" and not inside)
            or named
        )
        articles = self._articles if furniture else None
        self._open.append((tag, len(self.lines), unseen or tag in UNSEEN, inside or article, names, articles))

    def _close(self) -> None:
        tag, first, unseen, inside, names, articles = self._open.pop()
        if unseen or first == len(self.lines):
            return
        if articles == self._articles:
            del self.lines[first:]
            while self.subtrees and self.subtrees[-1][1] >= first:
                self.subtrees.pop()
        elif tag in (BOXES if inside else TEMPLATES):
            text = "\n".join((tag, names, *self.lines[first:]))
            self.subtrees.append((xxhash.xxh3_64_intdigest(text) - (1 << 63), first, len(self.lines)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        if any(entry[0] == tag for entry in self._open):
            while self._open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1][2]):
            self._line.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._open:
            self._close()


def read_page(html: str | None) -> PageReader:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader


def main_text(html: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The lines of the page outside the given template subtrees."""
    page = read_page(html)
    gone = {i for digest, first, last in page.subtrees if digest in templates for i in range(first, last)}
    return "\n".join(line for i, line in enumerate(page.lines) if i not in gone)


def text_digest(lines: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(lines)) - (1 << 63)


def page_subtrees(html: str | None) -> tuple[int, dict[int, int], dict[int, int], int]:
    """A digest of the page's text, its smaller and larger subtrees that could be templates, and the text's length.

    Subtrees are given with their lengths; the larger ones have half of the
    text or more, so on this page alone they look like the article.
    """
    page = read_page(html)
    total = sum(map(len, page.lines))
    lengths = {d: sum(map(len, page.lines[first:last])) for d, first, last in page.subtrees}
    small = {d: n for d, n in lengths.items() if 2 * n < total}
    return text_digest(page.lines), small, {d: n for d, n in lengths.items() if d not in small}, total


def site_templates(rows: DataFrame, seen: DataFrame, least_pages: int, least_share: float) -> DataFrame:
    """Host and hash of the subtrees that belong to a site's template.

    ``rows`` has page, host and html, ``seen`` the page, host, content digest,
    length and subtrees of each page.
    """
    contents = seen.select("host", "content").distinct()
    found = (
        seen.select("host", "content", "length", F.explode("subtrees").alias("subtree", "part"))
        .groupBy("host", "subtree", "content")
        .agg(F.max("part").alias("part"), F.max("length").alias("length"))
    )
    frequent = (
        found.groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"), F.sum("part").alias("part"), F.sum("length").alias("whole"))
        .where((F.col("pages") >= least_pages) & (2 * F.col("part") < F.col("whole")))
        .select("host", "subtree")
    )
    holders = found.join(frequent, ["host", "subtree"]).select("host", "content", "subtree").checkpoint()
    if holders.isEmpty():
        return frequent.limit(0)

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [read_page(html.as_py()).lines for html in batch.column("html")]
            digests = pa.array(map(text_digest, lines), pa.int64())
            yield pa.record_batch({"content": digests, "text": pa.array(map("\n".join, lines), pa.string())})

    wanted = holders.select("content").distinct()
    pages = seen.join(wanted, "content").select(F.col("page").alias("holder")).distinct()
    texts = (
        rows.join(pages, F.col("page").eqNullSafe(F.col("holder")), "left_semi")
        .select("html")
        .mapInArrow(texts_of, "content long, text string")
        .join(wanted, "content")
        .dropDuplicates(["content"])
        .checkpoint()
    )
    groups = (
        near_duplicate_groups(texts, "content", words=2)
        .select("content", F.col("component_id").alias("copy_of"))
        .checkpoint()
    )
    distinct_pages = (
        contents.join(groups, "content", "left")
        .select("host", F.coalesce("copy_of", "content").alias("copy_of"))
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("all_pages"))
    )
    return (
        holders.join(groups, "content")
        .select("host", "subtree", "copy_of")
        .distinct()
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .join(distinct_pages, "host")
        .where((F.col("pages") >= least_pages) & (F.col("pages") >= least_share * F.col("all_pages")))
        .select("host", "subtree")
    )


def extract_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_pages: int = LEAST_PAGES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Id, url and main text of every page.

    Null and empty pages have an empty text. Pages without a URL form a host of
    their own. Copies and near copies of a page count once when subtrees are counted.
    """
    ship_package(pages.sparkSession)
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_subtrees(html.as_py()) for html in batch.column("html")]
            yield pa.record_batch(
                {
                    "page": batch.column("page"),
                    "host": batch.column("host"),
                    "content": pa.array([digest for digest, *_ in found], pa.int64()),
                    "length": pa.array([total for *_, total in found], pa.int64()),
                    "subtrees": pa.array(
                        [[*small.items(), *large.items()] for _, small, large, _ in found], pa.map_(pa.int64(), pa.int64())
                    ),
                }
            )

    page_type = rows.schema["page"].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    placed = rows.select("page", host.alias("host"), "html")
    kinds = f"page {page_type}, host string, content long, length long, subtrees map<long,long>"
    seen = placed.mapInArrow(subtrees, kinds).checkpoint()
    templates = site_templates(placed, seen, least_pages, least_share)
    found = (
        seen.select("page", "host", F.explode(F.map_keys("subtrees")).alias("subtree"))
        .join(templates, ["host", "subtree"])
        .groupBy("page")
        .agg(F.collect_set("subtree").alias("templates"))
    )

    @F.arrow_udf("string")
    def text(html: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(h.as_py(), frozenset(g.as_py() or ())) for h, g in zip(html, gone, strict=True)), pa.string()
        )

    return rows.join(found, rows["page"].eqNullSafe(found["page"]), "left").select(
        rows["page"].alias(id_col), rows["url"].alias(url_col), text("html", "templates").alias("text")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    texts = extract_text(spark.read.parquet(table_path(sf_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
