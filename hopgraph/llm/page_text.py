"""Main text of web pages by deducing the template of each host.

The pages of one host are filled from a template.  Its tokens are the elements of a page and the lines of
text in them, and a token's occurrence vector says on which of the host's pages it stands.  Tokens with
equal vectors form an equivalence class.  If an element and all lines ever seen in it are of one class,
the text comes with the element: a menu, a notice or a call to subscribe, whatever its name.  Classes nest
as their elements do, so a box that only some pages have is judged by those pages.  All other elements
are slots, which the site fills anew for each page, and the main text is what stands in them.

Vectors are never listed.  Each is summed up by the number of its pages and two sums of their hashes,
which can be put together in any order, so a host with a third of all pages costs no task more than another.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored
from hopgraph.session import read_table

# A tag or raw element that never ends reaches to the end of the page, so nothing is read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|select|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements within a line, which don't end a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
_ENDED_BY_NEXT = set("p li dt dd tr td th option".split())
#: Parts of a text.  Without a name of their own they belong to the element around them.
TEXT_PARTS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th tr tbody thead tfoot summary".split())
#: Elements that never hold main text, and words in their class, id or role that hint at the same.
SIDE_ELEMENTS = set("nav aside form footer button head dialog menu".split())
SIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices notification popup promo promotion related "
    "replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: What follows these words tells of another element: ``no-sidebar``, ``has-comments``.
_OTHERS = re.compile(r"(?:^|[-_])(?:no|not|with|without|has|hide)[-_].*")


@dataclass(slots=True)
class Element:
    """A kind of element: all those of a page with the same tag, names and surroundings."""

    tag: str
    parent: int
    number: int
    #: The element that the template is judged by.
    owner: int
    article: bool = False
    main: bool = False
    side: bool = False
    hint: bool = False


@dataclass(slots=True)
class Line:
    """A block of text with single spaces."""

    text: str
    element: Element
    linked: bool


class PageText:
    """The text of a page in order, each piece with the kind of element around it."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("", 0, _number(""), 0)]
        #: ``(element, whether a block ends before the piece, whether it is a link, text)``.
        self.pieces: list[tuple[int, bool, bool, str]] = []
        known: dict[tuple[int, str], int] = {}
        open_, open_tags = [0], Counter()
        at, new_block, linked = 0, True, False

        def close() -> str:
            tag = self.elements[open_.pop()].tag
            open_tags[tag] -= 1
            return tag

        for m in _MARKUP.finditer(source):
            new_block = self._add(open_[-1], new_block, linked, source[at : m.start()])
            at = m.end()
            tag = (m["tag"] or m["raw"] or "").lower()
            if not tag:
                continue
            new_block |= tag not in INLINE
            if tag == "a":
                linked = not m["end"]
            if m["raw"] or tag in VOID:
                continue
            if m["end"]:
                while open_tags[tag] and close() != tag:
                    pass
                continue
            # Names with digits are mostly numbers of the page, not of its template.
            names = sorted({x for found in _NAMES.findall(m["attributes"]) for x in "".join(found).lower().split() if x.isascii() and not re.search(r"[\d/.]", x)})
            if tag in INLINE and not names:
                continue
            while (top := self.elements[open_[-1]].tag) in INLINE and tag not in INLINE or tag in _ENDED_BY_NEXT and top == tag:
                close()
            key = (open_[-1], ".".join([tag, *names]))
            if key not in known:
                known[key] = self._new_element(tag, names, *key)
            open_.append(known[key])
            open_tags[tag] += 1
        self._add(open_[-1], new_block, linked, source[at:])
        self._follow_hints()

    def _add(self, element: int, new_block: bool, linked: bool, text: str) -> bool:
        if text:
            self.pieces.append((element, new_block, linked, html.unescape(text)))
            return False
        return new_block

    def _new_element(self, tag: str, names: list[str], parent: int, label: str) -> int:
        around, place = self.elements[parent], len(self.elements)
        # An article is one slot, whatever it is made of.
        part = around.article or tag in INLINE or tag in TEXT_PARTS and not names
        made = Element(tag, parent, _number(str(around.number), label), around.owner if part else place)
        made.article, made.main = around.article or tag == "article", around.main or tag == "main"
        made.side = around.side or tag in SIDE_ELEMENTS or tag == "header" and not made.article
        made.hint = any(SIDE_NAMES.intersection(re.split(r"[-_]", _OTHERS.sub("", name))) for name in names)
        self.elements.append(made)
        return place

    def _follow_hints(self) -> None:
        """Set aside the elements whose names hint at it, unless they hold most of the text.

        Where a page has articles or a main element, most of their text counts.
        """
        if not any(e.hint for e in self.elements):
            return
        sizes, proper = [0] * len(self.elements), [0] * len(self.elements)
        for place, _, _, text in self.pieces:
            element, size = self.elements[place], len(text.strip())
            if not element.side:
                sizes[place] += size
                proper[place] += size * (element.article or element.main)
        judged = proper if any(proper) else sizes
        for place in range(len(judged) - 1, 0, -1):
            judged[self.elements[place].parent] += judged[place]
        for place, element in enumerate(self.elements):
            element.side |= self.elements[element.parent].side or element.hint and 2 * judged[place] <= judged[0]

    def lines(self) -> list[Line]:
        """Every block of text that isn't blank or aside."""
        found, first, parts, linked = [], 0, [], True
        for place, new_block, is_link, text in [*self.pieces, (0, True, False, "")]:
            if new_block:
                if line := " ".join("".join(parts).split()):
                    found.append(Line(line, self.elements[first], linked))
                first, parts, linked = 0, [], True
            if text.strip() and not self.elements[place].side:
                first = first or place
                linked &= is_link
            parts.append("" if self.elements[place].side else text)
        return found

    def owner(self, line: Line) -> int:
        """Number of the element that the template is judged by for ``line``."""
        return self.elements[line.element.owner].number

    def text(self, fixed: set[int]) -> str:
        """What stands in the slots, which are all elements but the ``fixed`` ones of the template.

        A slot that the page itself marks as an article goes before the others, then one in ``main``.
        """
        lines = [line for line in self.lines() if line.element.article or self.owner(line) not in fixed]
        chosen = [x for x in lines if x.element.article] or [x for x in lines if x.element.main] or lines
        return " ".join(line.text for line in chosen)


def _number(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page outside articles: its elements, with a null line, and their lines."""
    for batch in batches:
        rows = []
        for host, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            read = PageText(source)
            lines = read.lines()
            page = _number(*(line.text for line in lines))
            tokens: dict[tuple[int, int | None], bool] = {}
            for line in lines:
                if not line.element.article:
                    owner = read.owner(line)
                    for token in ((owner, None), (owner, _number(line.text))):
                        tokens[token] = tokens.get(token, True) and line.linked
            rows += [(host, *token, page, linked) for token, linked in tokens.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.string(), *[pa.int64()] * 3, pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "element", "line", "page", "linked"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, fixed)``: numbers of the elements of each host that are no slots.

    ``pages`` has ``host`` and ``html``.  An element is fixed if all its text is of its own equivalence
    class, or if it never holds anything but links.  It takes two different pages to tell.
    """
    tokens = pages.select("host", "html").mapInArrow(_token_rows, "host string, element bigint, line bigint, page bigint, linked boolean")
    # Halves of the hashes, so that no sum overflows below two thousand million pages.
    vector = F.struct(F.count(F.lit(1)), F.sum(F.expr("page & 4294967295")), F.sum(F.shiftright("page", 32)))
    vectors = tokens.groupBy("host", "element", "line").agg(
        vector.alias("vector"), F.min("page").alias("first"), F.max("page").alias("last"), F.bool_and("linked").alias("linked")
    )
    elements = vectors.groupBy("host", "element").agg(
        (F.min("vector") == F.max("vector")).alias("one_class"), F.bool_and("linked").alias("linked"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )
    return elements.where("first != last AND (one_class OR linked)").groupBy("host").agg(F.collect_set("element").alias("fixed"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages (page_id, url, html, ...)``: ``page_id``, ``url`` and ``text``.

    The text is the article without menus, headers, footers, side bars, notices, adverts, forms,
    comments and code.  Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one.  A null or empty page has an empty text; pages without a
    host in their address share a template.  Repeated rows are kept.

    An ``article`` element is kept whole, and nothing beside it counts.  On pages without one, an element
    whose text is the same on all pages of the host that have it is taken for boilerplate, however
    few they are.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][^:/]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = stored(host_templates(rows), "page-templates")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [PageText(h).text(set(t or ())) for h, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return (
        rows.join(templates, "host", "left").select("page_id", "url", "html", "fixed")
        .mapInArrow(texts, f"page_id {id_type}, url string, text string")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table and its length in code points."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
