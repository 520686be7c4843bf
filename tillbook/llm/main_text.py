"""The main text of web pages: the article without what surrounds it.

Every page is told from its site by page differencing.  The pages of a host are put in the order
of their URL paths, the nearest are aligned line by line by a longest common subsequence, and the lines
that two share go, for they belong to the site.  Neighbours that share most of their text are copies
of one article and say nothing about the site, so they delete nothing.

Markup settles what differencing can't.  Menus, footers, forms, adverts and the like go where their
elements or names say what they are, and where a page marks its article, nothing else stays.  Articles may
share lines too, so a line of a marked article only goes if a neighbour has it outside its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch, small_side
from tillbook.llm.words import slices
from tillbook.operators.ordered import number_rows

# As in browsers, a comment, tag or quoted value that is never closed reaches to the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-z]))[^>]*>?|<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)>?""", re.S | re.I
)
ATTRIBUTE = re.compile(r"""(?:^|(?<=[\s"'/]))(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*|'[^']*|[^\s"'>]*))?(?=[\s"'/>]|$)""", re.I)
# Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line; all others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements, roles and names of elements that hold no part of an article.
ASIDE = frozenset("aside audio button canvas dialog footer form head menu nav noscript object select svg template video".split()) | RAW
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# How sure the markup is that a line belongs to the article.
DROPPED, OPEN, MAIN, ARTICLE = -1, 0, 1, 2
# A page is compared with so many pages before it and after it.
NEIGHBOURS = 2
# So many pages, in the order of their URLs, are compared in one group.
BLOCK = 500
# Neighbours that share more of their characters than this are taken for copies.
COPIED = 0.5
# Lines of one page times lines of the other that are aligned in one go; more are halved first.
CELLS = 1 << 30


def _level(tag: str, attributes: str, around: int) -> int:
    """Where the content of an element belongs, given where the element stands."""
    if around == DROPPED or tag in ASIDE or (tag == "header" and around < ARTICLE):
        return DROPPED
    named = {}
    for name, value in ATTRIBUTE.findall(attributes):
        named[name.lower()] = value.strip("\"'")
    role = named.get("role", "").lower()
    if "hidden" in named or role in ASIDE_ROLES:
        return DROPPED
    if tag not in ("html", "body", "main"):
        for name in f"{named.get('class', '')} {named.get('id', '')}".split():
            words = [w.lower() for w in (*re.split(r"[\W\d_]+", name), *WORD.findall(name)) if w]
            # "with-sidebar" names what stands beside an element, not the element.
            if words and words[0] not in ("has", "with", "no", "without") and not ASIDE_NAMES.isdisjoint(words):
                return DROPPED
    if tag == "article" or role == "article" or named.get("itemprop", "").lower() == "articlebody":
        return ARTICLE
    return max(around, MAIN) if tag == "main" or role == "main" else around


def page_lines(page: str) -> list[tuple[int, str]]:
    """The lines of a page that its markup doesn't rule out, each with how sure it is of them."""
    lines: list[tuple[int, str]] = []
    elements, count, pieces = [("", OPEN)], {}, []
    at = 0

    def end_line() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            # The line may end within an element that is left out, such as an advert.
            lines.append((next(level for _, level in reversed(elements) if level != DROPPED), text))
        pieces.clear()

    def close() -> None:
        count[elements.pop()[0]] -= 1

    while at < len(page):
        found = MARKUP.search(page, at)
        if elements[-1][1] != DROPPED:
            text = page[at : found.start() if found else len(page)]
            pieces.append(html.unescape(text) if "&" in text else text)
        if not found:
            break
        at, ends, tag = found.end(), found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_line()
        elif tag == "br":
            pieces.append(" ")
        if ends:
            if count.get(tag):
                while elements[-1][0] != tag:
                    close()
                close()
        elif tag in RAW:
            closing = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            at = closing.start() if closing else len(page)
        elif tag not in VOID:
            if tag not in INLINE and elements[-1][0] == "p" or tag in ("li", "td", "tr") and elements[-1][0] == tag:
                close()
            level = _level(tag, found[3], elements[-1][1])
            if tag not in INLINE or level == DROPPED:
                elements.append((tag, level))
                count[tag] = count.get(tag, 0) + 1
    if elements[-1][1] != DROPPED:
        end_line()
    return lines


def read_lines(page: str) -> tuple[int, list[str]]:
    """The lines of a page that its markup doesn't rule out, of the surest kind it has."""
    lines = page_lines(page)
    best = max((level for level, _ in lines), default=OPEN)
    return best, [text for level, text in lines if level == best]


def _lengths(a: list, b: list) -> list[int]:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    bits = bin(_rows(a, b)[-1] | 1 << len(b))[:2:-1]
    return [0, *accumulate(int(bit == "0") for bit in bits)]


def _rows(a: list, b: list) -> list[int]:
    """One number for each beginning of ``a``: its bit ``j`` is 0 where ``b[j]`` makes the common subsequence longer."""
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        hit = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + hit | rows[-1] - hit) & full)
    return rows


def _align(a: list, b: list) -> list[tuple[int, int]]:
    if not a or not b:
        return []
    if len(a) * len(b) > CELLS and len(a) > 1:
        half = len(a) // 2
        head, tail = _lengths(a[:half], b), _lengths(a[:half - 1 : -1], b[::-1])[::-1]
        cut = max(range(len(b) + 1), key=lambda j: head[j] + tail[j])
        return _align(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in _align(a[half:], b[cut:])]
    rows, pairs, i, j = _rows(a, b), [], len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        elif i > 1 and not rows[i - 1] >> j - 1 & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def common_lines(a: list, b: list) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of a longest common subsequence."""
    both = set(a) & set(b)
    of_a, of_b = ([i for i, line in enumerate(lines) if line in both] for lines in (a, b))
    return [(of_a[i], of_b[j]) for i, j in _align([a[i] for i in of_a], [b[j] for j in of_b])]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "html"):
        pages = [page_lines(page or "") for page in rows.column(2).to_pylist()]
        levels = pa.array([[level for level, _ in lines] for lines in pages], pa.list_(pa.int32()))
        best = pa.array([max((level for level, _ in lines), default=OPEN) for lines in pages], pa.int32())
        lines = pa.array([[text for _, text in lines] for lines in pages], pa.list_(pa.string()))
        yield pa.record_batch([*rows.columns[:2], best, levels, lines], ["page_id", "url", "best", "levels", "lines"])


def site_places(a: list[dict], b: list[dict]) -> tuple[list[int], list[int]]:
    """The places of the lines of two pages that belong to their site; a line is a ``hash``, a ``size`` and a ``level``."""
    met = common_lines(*([(line["hash"], line["size"]) for line in lines] for lines in (a, b)))
    best = [max(line["level"] for line in lines) for lines in (a, b)]
    sizes = [sum(line["size"] for line in lines if line["level"] == top) for lines, top in zip((a, b), best, strict=True)]
    if sum(a[i]["size"] for i, j in met if [a[i]["level"], b[j]["level"]] == best) > COPIED * min(sizes):
        return [], []
    stays = lambda line, other, top: line["level"] == ARTICLE and (other["level"] == ARTICLE or top < ARTICLE)
    return [i for i, j in met if not stays(a[i], b[j], best[1])], [j for i, j in met if not stays(b[j], a[i], best[0])]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, places = [], []
        for row in batch.to_struct_array():
            page = row.as_py()
            for other in page["before"]:
                for one, found in zip((page, other), site_places(page["lines"], other["lines"]), strict=True):
                    if found:
                        levels = [line["level"] for line in one["lines"]]
                        best = max(levels)
                        kept = {i: at for at, i in enumerate(i for i, level in enumerate(levels) if level == best)}
                        digests.append(one["digest"])
                        places.append([kept[i] for i in found if i in kept])
        yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(places, pa.list_(pa.int32()))], ["digest", "places"])


def _site_lines(read: DataFrame, scratch: Scratch) -> DataFrame:
    """What pages share with a neighbour on their host: ``digest`` and ``shared``, places among the lines of the surest kind."""
    lines = F.transform(
        "lines", lambda line, i: F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("size"), F.get("levels", i).alias("level"))
    )
    placed = read.where((F.size("lines") > 0) & (F.col("host") != "")).select(
        "digest", "host", F.struct(_url_part(2).alias("path"), "page_id").alias("place"), lines.alias("lines")
    )
    # Copies of a page would only meet each other, so one of them stands for all.
    firsts = placed.groupBy("digest").agg(F.first("host").alias("host"), F.min("place").alias("place"), F.first("lines").alias("lines"))
    firsts = scratch.save(firsts, "firsts")
    if firsts.isEmpty():
        return firsts.select("digest", F.array().cast("array<int>").alias("shared"))
    with scratch.no_shuffle_files():
        numbered = number_rows(firsts, ["host", "place", "digest"], "at", unique=True)
    scratch.drop("firsts")
    # Pages are compared block by block; the last ones of a block stand before the next one too.
    block = lambda at: F.floor(at / BLOCK)
    blocks = numbered.withColumn("block", F.explode(F.array_distinct(F.array(block(F.col("at")), block(F.col("at") + NEIGHBOURS)))))
    near = Window.partitionBy("block").orderBy("at").rowsBetween(-NEIGHBOURS, -1)
    before = blocks.withColumn("before", F.collect_list(F.struct("digest", "host", "lines")).over(near)).where(block(F.col("at")) == F.col("block"))
    pairs = before.select("digest", "lines", F.filter("before", lambda page: page["host"] == F.col("host")).alias("before"))
    shared = pairs.mapInArrow(_shared, "digest binary, places array<int>").where(F.size("places") > 0)
    return scratch.save(shared.groupBy("digest").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("shared")), "site-lines")


def _url_part(part: int) -> Column:
    """The host of ``url`` (1) or its path (2)."""
    return F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]+)([^?#]*)", part)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns one row per input
    row: ``page_id``, ``url``, ``text`` and ``n_chars``, its length.  Character references are
    decoded, white space within a line becomes one space, and lines (blocks of the page) are joined
    by two line feeds.  A page that is NULL, empty or without an article has an empty text.  A page whose
    URL names no host has no neighbours, so only its markup counts.  Repeated rows are treated alike.

    Pages are read twice, first to compare them and then for their texts, so that no copy of the texts
    has to be kept meanwhile.  What a page shares with its site is found again by a digest of host and lines.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string"), "html")
    read = rows.mapInArrow(_read, f"page_id {id_type}, url string, best int, levels array<int>, lines array<string>")
    read = read.withColumn("host", F.lower(_url_part(1)))
    # Lines hold no line feed, so their number tells where the host begins.
    content = F.concat_ws("\n", F.size("lines").cast("string"), F.col("levels").cast("array<string>"), "lines", "host")
    read = read.withColumn("digest", F.unhex(F.sha2(content, 256)))
    shared = _site_lines(read, Scratch(pages.sparkSession, "main-text"))
    kept = F.filter("lines", lambda _, i: F.get("levels", i) == F.col("best"))
    found = read.select("page_id", "url", "digest", kept.alias("kept")).join(small_side(shared), "digest", "left")
    own = F.when(F.isnull("shared"), F.col("kept")).otherwise(F.filter("kept", lambda _, i: ~F.array_contains("shared", i)))
    return found.select("page_id", "url", F.array_join(own, "\n\n").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
