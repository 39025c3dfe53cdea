"""The main text of web pages: what a page does not share with its nearest neighbour on the same host.

Pages of one host repeat menus, notices and footers.  Each page is paired with another
of its folder, or else of its host; both are read as lines of text, the lines are aligned
by their longest common subsequence, and shared lines go.

Markup then settles what differencing cannot know.  Lines in elements made for menus,
forms, adverts and the like go even if the neighbour has other ones.  If a page names its
article, that is the main text, also where a copy of the page shares it.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlint.llm.tables import small_batches, written
from ledgerlint.sources.tables import read_table

# Elements whose content is no text of the page.
HIDDEN = "script|style|title|textarea|select|iframe|object|template|noscript|svg|math"

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")

# Elements within a line; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

# Elements, roles and words of class names and ids that mark what surrounds an article.
AROUND_TAGS = frozenset("nav footer aside form dialog menu button".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
EXTRAS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo comment comments reply replies respond disqus"
    " share sharing social related recommended newsletter subscribe cookie cookies consent gdpr notice popup modal".split()
)
FRAME = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead banner toolbar widget login search"
    " pagination pager copyright".split()
)

# How surely a line belongs to the main text.
AROUND, OPEN, MAIN, ARTICLE = range(4)


@lru_cache(maxsize=4096)
def standing(tag: str, attributes: str, outer: int) -> int:
    """How surely the content of an element belongs to the main text, given that of the element around it."""
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
    role = found.get("role", "").lower()
    words = {w.lower() for k in ("class", "id") for w in WORD.findall(found.get(k, ""))}
    if outer == AROUND or tag in AROUND_TAGS or role in AROUND_ROLES:
        return AROUND
    if tag in ("html", "body"):
        return outer
    if tag != "main" and role != "main" and words & EXTRAS:
        return AROUND
    if tag == "article" or role == "article" or found.get("itemprop") == "articleBody":
        return ARTICLE
    if tag == "main" or role == "main":
        return max(outer, MAIN)
    if words & FRAME or (outer == OPEN and (tag == "header" or "header" in words)):
        return AROUND
    return outer


def page_lines(page: str) -> list[tuple[str, int]]:
    """The visible lines of a page, each with its standing: one per block, white space and references resolved."""
    lines, parts, at = [], [], 0
    inside: list[tuple[str, int]] = [("", OPEN)]

    def end_line() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            lines.append((text, inside[-1][1]))
        parts.clear()

    for found in MARKUP.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if tag in ("br", "wbr"):
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        end_line()
        if closing:
            depth = next((d for d in range(len(inside) - 1, 0, -1) if inside[d][0] == tag), None)
            if depth:
                del inside[depth:]
        elif tag not in EMPTY:
            if inside[-1][0] == "p" or (tag in CLOSED_BY_NEXT and inside[-1][0] == tag):
                inside.pop()
            inside.append((tag, standing(tag, found[4], inside[-1][1])))
    parts.append(page[at:])
    end_line()
    return lines


def common_lengths(one: list[int], two: list[int]) -> list[int]:
    """Length of the longest common subsequence of ``one`` and each beginning of ``two``, bits in parallel."""
    places: dict[int, int] = {}
    for k, value in enumerate(two):
        places[value] = places.get(value, 0) | 1 << k
    every = (1 << len(two)) - 1
    free = every
    for value in one:
        hit = free & places.get(value, 0)
        free = ((free + hit) | (free - hit)) & every
    lengths = [0]
    for bit in reversed(f"{free:0{len(two)}b}" if two else ""):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def aligned(one: list[int], two: list[int]) -> list[int]:
    """Places in ``one`` of a longest common subsequence with ``two``, in memory that grows with the lines only."""
    found, work = [], [(0, one, two)]
    while work:
        start, a, b = work.pop()
        same = set(b)
        if not a or not same:
            continue
        if len(a) == 1:
            found += [start] if a[0] in same else []
        elif a == b:
            found += range(start, start + len(a))
        else:
            half = len(a) // 2
            left, right = common_lengths(a[:half], b), common_lengths(a[half:][::-1], b[::-1])[::-1]
            cut = max(range(len(b) + 1), key=lambda k: left[k] + right[k])
            work += [(start, a[:half], b[:cut]), (start + half, a[half:], b[cut:])]
    return sorted(found)


def line_hashes(lines: list[tuple[str, int]]) -> list[int]:
    """A 64-bit hash of each line's text."""
    return [xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63) for text, _ in lines]


def main_text(page: str, neighbour: list[int] | None) -> tuple[str, int]:
    """The main text of a page and how many lines it shares with its neighbour (hashes of lines).

    A neighbour that has all lines of the page is a copy and says nothing about what surrounds the text.
    """
    lines = page_lines(page)
    shared = set(aligned(line_hashes(lines), neighbour)) if neighbour else set()
    if len(shared) == len(lines):
        shared = set()
    best = max((standing for _, standing in lines), default=AROUND)
    if best in (MAIN, ARTICLE):
        kept = [text for text, standing in lines if standing == best]
    else:
        kept = [text for k, (text, standing) in enumerate(lines) if standing == OPEN and k not in shared]
    return "\n".join(kept), len(shared)


def hashed_lines(pages: pa.Array) -> pa.Array:
    return pa.array([line_hashes(page_lines(p or "")) for p in pages.to_pylist()], pa.list_(pa.int64()))


def without_shared(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    found = [main_text(p or "", n) for p, n in zip(pages.to_pylist(), neighbours.to_pylist())]
    return pa.array([{"text": t, "shared": n} for t, n in found], pa.struct([("text", pa.string()), ("shared", pa.int32())]))


def address(url: Column) -> Column:
    """Host, folder and path of a URL; NULL without a URL."""
    rest = F.regexp_replace(F.regexp_replace(url, r"\A[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*", "")
    host, path = F.lower(F.substring_index(rest, "/", 1)), F.regexp_replace(rest, r"\A[^/]*", "")
    folder = F.regexp_replace(path, r"[^/]*/?\z", "")
    return F.when(url.isNotNull(), F.struct(host.alias("host"), folder.alias("folder"), path.alias("path")))


def neighbours(pages: DataFrame) -> DataFrame:
    """Per host and folder the lines to compare its pages with.

    Pages are compared with the folder's first one by path, and that one with the last.
    The page of a folder with one page only is compared with another one of its host.  The
    result has one row per folder, whatever the number of pages.
    """
    place = F.struct("_at.path", "url")
    ends = [F.min(place).alias("first"), F.max(place).alias("last")]
    folders = pages.where("_at IS NOT NULL").groupBy("_at.host", "_at.folder").agg(*ends)
    folders = written(folders, "page-folders")
    hosts = folders.groupBy(F.col("host").alias("_host")).agg(F.min("first").alias("lowest"), F.max("last").alias("highest"))
    pairs = folders.join(hosts, F.col("host") == F.col("_host"))
    others = [F.col(c) for c in ("last", "lowest", "highest")]
    other = F.coalesce(*[F.when(o != F.col("first"), o) for o in others])
    pairs = pairs.select("host", "folder", F.col("first.url").alias("first"), other["url"].alias("other"))
    pairs = written(pairs, "page-pairs")

    wanted = pairs.select(F.explode(F.array("first", "other")).alias("url")).distinct()
    read = pages.join(wanted, "url", "left_semi").groupBy("url").agg(F.min("_page").alias("page"))
    read = written(read.select("url", arrow_udf(hashed_lines, "array<bigint>")("page").alias("lines")), "neighbour-lines")
    for side in ("first", "other"):
        pairs = pairs.join(read.select(F.col("url").alias(side), F.col("lines").alias(f"{side}_lines")), side, "left")
    return written(pairs.select("host", "folder", "first", "first_lines", "other_lines"), "neighbours")


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Adds ``main``: the main ``text`` of each page, and how many of its lines are ``shared`` with its neighbour.

    The text has one line per block.  NULL and empty pages have an empty text.  A page
    without a URL, or alone on its host, has no neighbour.  Copies of a page are
    treated alike.  A column named ``main`` is replaced; all others stay.
    """
    small_batches(pages.sparkSession)
    url = F.col(url_col)
    known = neighbours(pages.select(url.alias("url"), F.col(html_col).alias("_page"), address(url).alias("_at")))
    rows = pages.select(F.struct(*pages.columns).alias("row"), address(url).alias("at"))
    near = (F.col("at.host") == known["host"]) & (F.col("at.folder") == known["folder"])
    is_first = F.col(f"row.{url_col}") == known["first"]
    rows = rows.join(known, near, "left")
    lines = F.when(is_first, F.col("other_lines")).otherwise(F.col("first_lines"))
    others = [c for c in pages.columns if c != "main"]
    main = arrow_udf(without_shared, "struct<text: string, shared: int>")(F.col("row")[html_col], lines)
    return rows.select(*[F.col("row")[c].alias(c) for c in others], main.alias("main"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    done = extract_text(pages)
    return done.select("page_id", "url", "main.text", F.length("main.text").cast("long").alias("n_chars"), "main.shared")
