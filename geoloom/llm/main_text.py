"""Extracts the main text of web pages by comparing each page with its neighbour on the same site.

1. A page is cut into lines, one for each block, and its markup says which lines stand in an article, in
   parts that never belong to it (menus, footers, forms, adverts, comments), or in neither.
2. Pages are ordered by URL path within each host. Each is aligned with the neighbour whose path has the
   longest beginning in common, by a longest common subsequence of lines. Shared lines are the site's
   furniture and are deleted, except inside an article, where sentences may well repeat.
3. What is left is the text: the lines of the article if the page marks one, else of its main element, else
   all lines that are not marked as furniture.

Pages with equal lines are compared with others as one, so copies don't delete each other and a site full
of them is aligned once.

Defined results: null and empty pages have an empty text; pages without a host are compared with none;
repeated rows each get their text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from geoloom.llm.running import running_total
from geoloom.session import cut_lineage, ship_package, write_table

FURNITURE, OPEN, MAIN, ARTICLE = range(4)
#: elements without an end tag
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: elements that don't begin a new line
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: elements whose text is never part of an article
NEVER = frozenset("aside audio button canvas dialog footer form head iframe input menu nav noscript object script select style "
                  "svg template textarea title video".split())
#: words in the class, id or role of an element that say the same
NEVER_WORDS = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
                        "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup "
                        "promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: the head of a site, or within an article the head of that
HEADS = frozenset(("header", "masthead"))
_WORDS = re.compile("[a-z]+")
#: copies of the few rows that many pages may join
SALT = 16


class Lines(HTMLParser):
    """The lines of a page in order, each with the part of the page that it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.part = OPEN
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.lines.append((text, self.part))
            self.pieces.clear()

    def enter(self, part: int) -> None:
        """What follows stands in ``part``; a line never reaches from one part into another."""
        if part != self.part:
            self.end_line()
            self.part = part

    def end(self, tag: str) -> None:
        """Closes the innermost open ``tag``, if any, and all that is open within it."""
        if self.count[tag]:
            name = None
            while name != tag:
                name, outer = self.open.pop()
                self.count[name] -= 1
            self.enter(outer)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self.end_line()
            self.end("p")  # a block ends an open paragraph
        if tag in EMPTY:
            return
        self.open.append((tag, self.part))
        self.count[tag] += 1
        self.enter(self.part_of(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.end(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def part_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if self.part == FURNITURE or tag in NEVER:
            return FURNITURE
        said = dict(attrs)
        words = set(_WORDS.findall(" ".join(said.get(k) or "" for k in ("class", "id", "role")).lower()))
        if tag not in ("html", "body", "main") and words & NEVER_WORDS or "hidden" in said:
            return FURNITURE
        if self.part == OPEN and (tag in HEADS or words & HEADS and tag not in ("html", "body")):
            return FURNITURE
        return ARTICLE if tag == "article" else max(self.part, MAIN) if tag == "main" or "main" in words and tag != "body" else self.part


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Bit-parallel rows of the dynamic programme are whole Python integers; halving ``a`` (Hirschberg) keeps two
    of them in memory, so long pages need no table of their product."""
    def lengths(a: list[int], b: list[int]) -> list[int]:
        """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
        at: dict[int, int] = {}
        for k, line in enumerate(b):
            at[line] = at.get(line, 0) | 1 << k
        every = (1 << len(b)) - 1
        row = every
        for line in a:
            hit = row & at.get(line, 0)
            row = ((row + hit) | (row - hit)) & every
        out, total = [0], 0
        for bit in reversed(bin(row | 1 << len(b))[3:]):
            total += bit == "0"
            out.append(total)
        return out

    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    last = 0
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    found = [*range(first), *range(len(a) - last, len(a))]
    todo = [(first, a[first:len(a) - last], b[first:len(b) - last])]
    while todo:
        start, x, y = todo.pop()
        if not x or not y:
            continue
        if len(x) == 1:
            found += [start] * (x[0] in y)
            continue
        half = len(x) // 2
        before, after = lengths(x[:half], y), lengths(x[:half - 1:-1], y[::-1])
        cut = max(range(len(y) + 1), key=lambda k: before[k] + after[len(y) - k])
        todo += [(start, x[:half], y[:cut]), (start + half, x[half:], y[cut:])]
    return sorted(found)


def page_lines(pages: DataFrame) -> DataFrame:
    """Adds to each page its ``host`` and ``path``, the hashes of all its lines, and the texts that may be part of
    its article (``kept``) with their places among the lines (``places``). ``whole`` says that the page marks one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.slice(at, 256), []
                for html in part.column(2):
                    lines = Lines(html.as_py() or "").lines
                    best = max((p for _, p in lines), default=FURNITURE)
                    places = [k for k, (_, p) in enumerate(lines) if p == best != FURNITURE]
                    hashes = [xxhash.xxh64_intdigest(t) - (1 << 63) for t, _ in lines]
                    rows.append((best == ARTICLE, hashes, places, [lines[k][0] for k in places]))
                whole, hashes, places, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(whole), pa.array(hashes, pa.list_(pa.int64())),
                                                  pa.array(places, pa.list_(pa.int32())), pa.array(kept, pa.list_(pa.string()))],
                                                 ["page_id", "url", "whole", "lines", "places", "kept"])

    kind = pages.schema["page_id"].dataType.simpleString()
    address = F.regexp_extract("url", "://([^/?#]*)([^?#]*)", 1), F.regexp_extract("url", "://([^/?#]*)([^?#]*)", 2)
    return pages.select("page_id", "url", "html") \
        .mapInArrow(cut, f"page_id {kind}, url string, whole boolean, lines array<long>, places array<int>, kept array<string>") \
        .withColumns({"host": F.lower(F.coalesce(address[0], F.lit(""))), "path": F.coalesce(address[1], F.lit(""))})


def _common_beginning(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@F.arrow_udf(ArrayType(IntegerType()))
def _shared_with_nearest(path: pa.Array, lines: pa.Array, path_1: pa.Array, lines_1: pa.Array, path_2: pa.Array, lines_2: pa.Array) -> pa.Array:
    """Places of the lines that a page shares with the nearer of two neighbours, either of which may be missing."""
    out = []
    for k in range(len(path)):
        own = path[k].as_py()
        near = [(_common_beginning(own, p[k].as_py()), -i, n[k]) for i, (p, n) in enumerate(((path_1, lines_1), (path_2, lines_2))) if p[k].is_valid]
        out.append(shared_lines(lines[k].as_py(), max(near)[2].as_py()) if near else [])
    return pa.array(out, pa.list_(pa.int32()))


def furniture(pages: DataFrame) -> DataFrame:
    """(host, print, shared): the places of the lines to delete from pages that mark no article, as their neighbours
    have them too. ``pages`` needs host, path, lines, whole and ``print``, a hash that tells different pages apart."""
    different = pages.where("host != ''").groupBy("host", "print").agg(F.min(F.struct("path", "lines", "whole")).alias("p")) \
        .select("host", "print", "p.*", F.lit(1).alias("one"))
    order = cut_lineage(running_total(different, ["host"], ["path", "print"], "one", "n").drop("one"))
    beside = lambda name, step: order.select("host", (F.col("n") + step).alias("n"), F.col("path").alias(f"path_{name}"), F.col("lines").alias(f"lines_{name}"))
    return order.where("NOT whole").join(beside("before", 1), ["host", "n"], "left").join(beside("after", -1), ["host", "n"], "left") \
        .select("host", "print", _shared_with_nearest("path", "lines", "path_before", "lines_before", "path_after", "lines_after").alias("shared")) \
        .where(F.size("shared") > 0)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each page (page_id, url, html): its main text, one line for each block.

    Pages are cut into lines twice, which takes less than to store all texts in between. What is to be deleted is
    stored, so Spark knows its size and moves the texts only where it is too much to send to every task."""
    spark = pages.sparkSession
    ship_package(spark)
    lines = page_lines(pages).withColumn("print", F.xxhash64("lines", "places", "whole"))
    # many copies of one page may look for the same row: it is there once for each salt
    shared = write_table(furniture(lines), spark, "page_furniture").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALT)).cast("int")
    left = F.filter(F.arrays_zip("kept", "places"), lambda x: F.col("shared").isNull() | ~F.array_contains(F.col("shared"), x["places"]))
    return lines.select("page_id", "url", "host", "print", "kept", "places", salt.alias("salt")).join(shared, ["host", "print", "salt"], "left") \
        .select("page_id", "url", F.array_join(F.transform(left, lambda x: x["kept"]), "\n").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
