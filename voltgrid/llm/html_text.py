"""Main text of web pages, from the paths on which the pages of a host keep it.

Every page is parsed into blocks of text under a tree of containers.  The
container that holds most of the running text gives its path, tag and class by
tag and class with numbers left out, as the page's vote.  Spark adds up the
votes per host, and every page is then read along the host's winning paths.  A
page on which none of them holds text keeps to its own choice.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.session import materialize, ship_package

# A path wins if it has this share of its host's votes, so a host has ten at most.
LEAST_SHARE = 0.1
# The search goes down into a container as long as it holds this share of the text.
_MOST_OF_TEXT = 0.6
_EMIT_BYTES = 8 << 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|title|select|object)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBERS = re.compile(r"[0-9]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_STYLING = frozenset("b big code del em font i ins kbd mark nobr q s samp small strike strong sub sup tt u var wbr".split())
_INLINE = frozenset("a abbr acronym bdi bdo button cite data dfn label output span time".split())
_CONTAINERS = frozenset("article blockquote body center div html main section table tbody td tr".split())
_CLOSED_BY = {  # elements without an end tag end where one of these starts
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
_DROPPED_TAGS = frozenset("aside button dialog footer form head header menu nav".split())
_DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of class names and ids that mark what is not the article.
_DROPPED_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising advertorial adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination paywall popup promo promotion recommended related replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split())
_LAYOUT_WORDS = frozenset("has no with without".split())
_NEVER_DROPPED = frozenset("article body html main".split())


def _marks_other_content(name: str) -> bool:
    """Whether a class name or id starts or ends with a word for what is not the article."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    return bool(parts) and (parts[0] in _DROPPED_NAMES or parts[-1] in _DROPPED_NAMES) and _LAYOUT_WORDS.isdisjoint(parts)


def _deeper(path: int, step: str) -> int:
    """Hash of a path with one more step, so that deep paths cost no more than short ones."""
    return int.from_bytes(hashlib.blake2b(b"%d>%s" % (path, step.encode(errors="replace")), digest_size=8).digest(), "little", signed=True)


class _Element:
    __slots__ = ("tag", "path", "parent", "dropped", "link", "weight")

    def __init__(self, tag: str, path: int, parent: _Element | None, dropped: bool, link: bool):
        self.tag, self.path, self.parent, self.dropped, self.link = tag, path, parent, dropped, link
        self.weight = 0


class Page:
    """The text blocks of a page, each with the containers it lies in."""

    def __init__(self, source: str):
        self.root = _Element("", 0, None, False, False)
        self.containers: list[_Element] = [self.root]
        self.pieces: list[tuple[_Element, str]] = []  # container, text; a piece that is one space parts two blocks
        self._names: dict[str, tuple[str, bool]] = {}
        self._read(source)

    def _described(self, tag: str, attributes: str) -> tuple[str, bool]:
        """The tag with its classes, numbers left out, and whether the element is dropped."""
        found = self._names.get(tag + " " + attributes)
        if found is None:
            values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
            classes = values.get("class", "").split()
            step = ".".join([tag, *sorted({_NUMBERS.sub("", name) for name in classes} - {""})])
            dropped = tag in _DROPPED_TAGS or (tag not in _NEVER_DROPPED and (
                "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
                or values.get("role", "").lower() in _DROPPED_ROLES or any(map(_marks_other_content, [*classes, values.get("id", "")]))))
            found = self._names[tag + " " + attributes] = (step, dropped)
        return found

    def _read(self, source: str) -> None:
        # ``open_`` holds (element, its container); ``count`` tells whether an end tag has anything to end.
        open_, count, at = [(self.root, self.root)], {}, 0

        def close() -> None:
            count[open_.pop()[0].tag] -= 1

        for match in _TOKEN.finditer(source):
            if match.start() > at:
                self._add(open_[-1], source[at:match.start()])
            at = match.end()
            tag = match["tag"]
            if not tag:
                continue
            tag = tag.lower()
            if tag in _STYLING:
                continue
            inline = tag in _INLINE
            if not inline:
                self.pieces.append((open_[-1][1], " "))
            if match["end"]:
                if count.get(tag):
                    depth = len(open_) - 1
                    while open_[depth][0].tag != tag and not (inline and open_[depth][0].tag not in _INLINE):
                        depth -= 1
                    if open_[depth][0].tag == tag:
                        while len(open_) > depth:
                            close()
                continue
            if tag in _VOID:
                continue
            if not inline and count.get("p") and open_[-1][0].tag == "p":
                close()
            if tag in _CLOSED_BY and open_[-1][0].tag in _CLOSED_BY[tag]:
                close()
            parent, container = open_[-1]
            step, dropped = self._described(tag, match["attrs"])
            path = _deeper(container.path, step) if tag in _CONTAINERS else container.path
            element = _Element(tag, path, container, dropped or parent.dropped, tag == "a" or parent.link)
            if tag in _CONTAINERS and not element.dropped:
                container = element
                self.containers.append(element)
            open_.append((element, container))
            count[tag] = count.get(tag, 0) + 1
        if at < len(source):
            self._add(open_[-1], source[at:])

    def _add(self, inside: tuple[_Element, _Element], text: str) -> None:
        element, container = inside
        if not element.dropped:
            self.pieces.append((container, text))
            if not element.link:
                container.weight += len(text.strip())

    def best_path(self) -> tuple[int, float]:
        """Path of the container with most of the running text, and the weight of its vote."""
        for element in reversed(self.containers[1:]):
            element.parent.weight += element.weight
        children: dict[int, _Element] = {}
        for element in self.containers[1:]:
            largest = children.get(id(element.parent))
            if largest is None or element.weight > largest.weight:
                children[id(element.parent)] = element
        best = self.root
        while (child := children.get(id(best))) and child.weight and child.weight >= _MOST_OF_TEXT * best.weight:
            best = child
        # An article element is the article as a whole, headings outside the text's own container included.
        outer = best
        while outer.parent is not None:
            if outer.tag == "article":
                return outer.path, log1p(best.weight)
            outer = outer.parent
        return best.path, log1p(best.weight)

    def text(self, path: int) -> str:
        """Text of all containers on a path and inside them."""
        inside = {id(self.root)} if path == self.root.path else set()
        for element in self.containers[1:]:
            if element.path == path or id(element.parent) in inside:
                inside.add(id(element))
        return " ".join("".join(html.unescape(text) for container, text in self.pieces if id(container) in inside).split())


def _pages(column: pa.Array) -> Iterator[Page]:
    for source in column:
        yield Page(source.as_py() or "")


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page as plain text.

    One row per page: its id and URL and ``text``, the blocks of the article in
    page order joined by one space, white space within them likewise turned
    into one space and character references decoded.  Menus, headers, footers,
    sidebars, notices, adverts, forms, comments, scripts and styles are left
    out by their tags, roles and class names.

    A null or empty page has an empty text.  Pages without a URL or host, and
    those on which no winning path of the host holds text, are read along their
    own best path.  Repeated rows and null ids are pages like any other, pages
    can be of any length, an empty table gives no rows, and other columns are
    ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    sources = pages.select(F.struct(id_col, url_col).alias("_page"), F.nullif(host, F.lit("")).alias("_host"), F.col(html_col).alias("_html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, weights = zip(*(page.best_path() for page in _pages(batch.column(1)))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.int64()), pa.array(weights, pa.float64())], names=["_host", "path", "votes"])

    votes = sources.filter(F.col("_host").isNotNull()).select("_host", "_html").mapInArrow(vote, "_host string, path long, votes double")
    per_path = materialize(votes.filter("votes > 0").groupBy("_host", "path").agg(F.sum("votes").alias("votes")), spark)
    all_votes = per_path.groupBy("_host").agg(F.sum("votes").alias("all_votes"))
    winners = per_path.join(all_votes, "_host").filter(F.col("votes") >= LEAST_SHARE * F.col("all_votes")).groupBy("_host").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path"))).alias("ranked"))
    winners = materialize(winners.select("_host", F.col("ranked.path").alias("_paths")), spark)

    schema = T.StructType([T.StructField("_page", sources.schema["_page"].dataType), T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, size = 0, [], 0
            for row, (page, paths) in enumerate(zip(_pages(batch.column(1)), batch.column(2).to_pylist())):
                texts.append(next(filter(None, map(page.text, paths or ())), None) or page.text(page.best_path()[0]))
                size += len(texts[-1])
                if size > _EMIT_BYTES or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(texts, pa.string())], names=schema.names)
                    start, texts, size = row + 1, [], 0

    found = sources.join(winners, "_host", "left").select("_page", "_html", "_paths").mapInArrow(extract, schema)
    return found.select("_page.*", "text")
