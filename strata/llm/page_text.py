"""The main text of web pages, by markup and by difference to the nearest page of the host.

Pages are ordered by host and URL path. Each is paired with the neighbour in that order
whose path shares more with its own; their text lines are aligned by longest common
subsequence, and shared lines are deleted as the site's frame. Two things hold whatever
the neighbour says: lines that the markup itself puts outside the main text (menus,
headers, footers, sidebars, notices, adverts, forms, reader comments) never stay, whether
the element's tag or its class, id or role says so, and
lines inside an ``article`` or ``main`` element always do, since copies of an article and
licence lines are shared too. So the comparison decides for pages without such an element.
A ``header`` inside them is the article's own and stays, since it often holds the title.

Pages are dealt out in stretches of that order, and each stretch also gets the page before
it and the page after it, so the result does not depend on the number of partitions. NULL and
empty pages give an empty text and are nobody's neighbour. Repeated rows are each
returned, an empty table gives an empty result, and columns other than the three read
change nothing. The memory an alignment takes grows with the lines of two pages, not with
their product.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
# A head needs no entry: all that may stand in it is skipped by itself or has no text, and
# anything else begins the body, with or without </head>.
SKIPPED = {"script", "style", "template", "noscript", "iframe", "svg", "textarea", "title"}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
MAIN = {"article", "main"}
BLOCKS = ASIDE | MAIN | {
    "div", "section", "ul", "ol", "table", "figure", "details", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr",
    "dt", "dd", "dl", "blockquote", "pre", "hr", "figcaption", "address", "caption", "summary"}
# Elements whose end tag may be left out, with the start tags that end them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
PHRASES = {"a", "b", "em", "font", "i", "label", "mark", "small", "span", "strong", "u"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
SPACE = re.compile(r"\s+")


def _is_aside(attributes: str, inside_main: bool) -> bool:
    names = {part for found in NAMED.findall(attributes) for part in re.split(r"[^a-z0-9]+", "".join(found).lower())} & ASIDE_NAMES
    return bool(names - {"header"} if inside_main else names)


def page_lines(html: str) -> list[tuple[str, str]]:
    """The page's blocks of text in order, each with its zone: ``main``, ``aside`` or ``""``."""
    lines: list[tuple[str, str]] = []
    held: list[str] = []
    boxes: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    zone, at = "", 0
    # An aside within a line: its tag, how often that is open, and how much text came before.
    phrase: tuple[str, int, int] | None = None

    def close(start: int = 0, of: str | None = None) -> None:
        text = SPACE.sub(" ", unescape("".join(held[start:]))).strip()
        if text:
            lines.append((text, of or zone))
        del held[start:]

    def leave() -> tuple[str, str]:
        opened[boxes[-1][0]] -= 1
        return boxes.pop()

    while found := MARKUP.search(html, at):
        held.append(html[at:found.start()])
        at = found.end()
        ends, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in SKIPPED and not ends:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            held.append(" ")
        elif tag in BLOCKS:
            if phrase:
                close(phrase[2], "aside")
                phrase = None
            close()
            if ends:
                while opened[tag]:
                    name, zone = leave()
                    if name == tag:
                        break
                continue
            while boxes and tag in ENDED_BY.get(boxes[-1][0], ()):
                _, zone = leave()
            if tag != "hr" and not attributes.endswith("/"):
                own_header = tag == "header" and zone == "main"
                aside = tag in ASIDE and not own_header or bool(attributes) and tag != "body" and _is_aside(attributes, zone == "main")
                boxes.append((tag, zone))
                opened[tag] += 1
                zone = "aside" if zone == "aside" or aside else "main" if tag in MAIN else zone
        elif tag in PHRASES:
            if phrase and tag == phrase[0]:
                phrase = (tag, phrase[1] + (-1 if ends else 1), phrase[2])
                if not phrase[1]:
                    close(phrase[2], "aside")
                    phrase = None
            elif not phrase and not ends and attributes and zone != "aside" and _is_aside(attributes, zone == "main"):
                phrase = (tag, 1, len(held))
        elif tag in ("br", "td", "th", "img", "option"):
            held.append(" ")
    held.append(html[at:])
    if phrase:
        close(phrase[2], "aside")
    close()
    return lines


def _alignment_rows(own: list[str], other: list[str]) -> Iterator[int]:
    """A row of bits for each start of ``own``, the empty one first. Bit j is 0 where line j
    of ``other`` lengthens the best alignment of that start so far."""
    places: dict[str, list[int]] = defaultdict(list)
    for at, line in enumerate(other):
        places[line].append(at)
    frequent: dict[str, int] = {}

    def bits(line: str) -> int:
        if line in frequent:
            return frequent[line]
        row = bytearray(len(other) // 8 + 1)
        for at in places.get(line, ()):
            row[at >> 3] |= 1 << (at & 7)
        found = int.from_bytes(row, "little")
        if len(places.get(line, ())) > 500:
            frequent[line] = found
        return found

    row = every = (1 << len(other)) - 1
    yield row
    for line in own:
        hit = row & bits(line)
        row = (row + hit | row - hit) & every
        yield row


def _aligned_lengths(own: list[str], other: list[str]) -> np.ndarray:
    """Length of the best alignment of ``own`` with each start of ``other``, the empty one first."""
    for row in _alignment_rows(own, other):
        last = row
    packed = np.frombuffer(last.to_bytes(len(other) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(1 - np.unpackbits(packed, bitorder="little")[:len(other)].astype(np.int64))])


def shared_lines(own: list[str], other: list[str], table_bits: int = 1 << 23) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Pages whose table of bits would exceed ``table_bits`` are cut in two where the best
    alignments of both halves meet, and each part is aligned by itself.
    """
    common = set(own) & set(other)
    places = [at for at, line in enumerate(own) if line in common]
    own, other = [own[at] for at in places], [line for line in other if line in common]
    found, parts = set(), [(0, len(own), 0, len(other))]
    while parts:
        i, i_end, j, j_end = parts.pop()
        while i < i_end and j < j_end and own[i] == other[j]:
            found.add(places[i])
            i, j = i + 1, j + 1
        if i == i_end or j == j_end:
            continue
        a, b = own[i:i_end], other[j:j_end]
        if len(a) > 1 and len(a) * len(b) > table_bits:
            half = len(a) // 2
            cut = int(np.argmax(_aligned_lengths(a[:half], b) + _aligned_lengths(a[half:][::-1], b[::-1])[::-1]))
            parts += [(i, i + half, j, j + cut), (i + half, i_end, j + cut, j_end)]
            continue
        rows = list(_alignment_rows(a, b))
        x, y = len(a), len(b)
        while x and y:
            if rows[x] >> (y - 1) & 1:
                y -= 1
            elif rows[x - 1] >> (y - 1) & 1:
                x, y = x - 1, y - 1
                found.add(places[i + x])
            else:
                x -= 1
    return found


def main_text(lines: list[tuple[str, str]], neighbour: list[tuple[str, str]]) -> str:
    if any(zone == "main" for _, zone in lines):
        return "\n".join(text for text, zone in lines if zone == "main")
    shared = shared_lines([text for text, _ in lines], [text for text, _ in neighbour])
    return "\n".join(text for at, (text, zone) in enumerate(lines) if zone == "" and at not in shared)


def _nearness(a: tuple[str, str], b: tuple[str, str]) -> int:
    """Length of the paths' common start, -1 for another host."""
    if a[0] != b[0]:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a[1], b[1], strict=False)) if x != y), min(len(a[1]), len(b[1])))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages that are a stretch's own, in URL order; three are held at a time."""

    def pages() -> Iterator[tuple]:
        for batch in batches:
            for row in range(len(batch)):
                page, url, host, path, html, stretch, own = (column[row].as_py() for column in batch.columns)
                yield page, url, (host, path), page_lines(html or ""), stretch, own

    def texts() -> Iterator[tuple]:
        before, current = None, None
        for after in _with_end(pages()):
            if current is not None and current[5]:
                near = [(_nearness(current[2], p[2]), p[3]) for p in (before, after) if p is not None and p[3] and p[4] == current[4]]
                best = max(near, key=lambda pair: pair[0], default=(-1, []))
                yield current[0], current[1], main_text(current[3], best[1] if best[0] >= 0 else [])
            before, current = current, after

    rows: list[tuple] = []
    for row in texts():
        rows.append(row)
        if len(rows) == 500:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _with_end(pages: Iterator[tuple]) -> Iterator[tuple | None]:
    yield from pages
    yield None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def _stretches(keys: DataFrame) -> DataFrame:
    """One row with the first and the last ``key`` of stretches of about equal size, in order."""
    spark = keys.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = keys.repartitionByRange(count, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("low"), F.max("key").alias("high"))
    listed = ends.agg(F.sort_array(F.collect_list("low")).alias("lows"), F.sort_array(F.collect_list("high")).alias("highs"))
    # Fixed here, so that every later step sees the same stretches.
    return spark.createDataFrame(listed.collect(), listed.schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``)."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^.*?://[^/?#]*([^?#]*)", 1)
    page = F.col("page_id").cast("long")
    # The whole row decides the order, so that only equal rows can change places.
    key = F.struct(host.alias("host"), path.alias("path"), page.alias("page"), url.alias("address"), F.xxhash64("html").alias("content"))
    rows = pages.select(page.alias("page_id"), "url", "html", key.alias("key"))
    placed = rows.crossJoin(F.broadcast(_stretches(rows.select("key")))).withColumn(
        "home", F.size(F.filter("lows", lambda low: low <= F.col("key"))) - 1)
    home = F.col("home")
    goes = F.array(home, F.when(F.col("key") == F.get("highs", home), home + 1), F.when(F.col("key") == F.get("lows", home), home - 1))
    dealt = placed.select("page_id", "url", "key", "html", "home", F.explode(F.array_compact(goes)).alias("stretch"))
    # Each stretch is a task of its own, so that tasks are as even as the stretches.
    ordered = dealt.repartitionById(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.col("stretch")).sortWithinPartitions(
        "stretch", "key")
    return ordered.select("page_id", "url", "key.host", "key.path", "html", "stretch", (home == F.col("stretch")).alias("own")).mapInArrow(
        _compared, "page_id long, url string, text string")


def page_texts_query(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page under ``root`` and its length in characters."""
    texts = page_texts(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
