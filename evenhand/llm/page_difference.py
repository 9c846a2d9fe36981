"""Main text of web pages: what a page does not share with the page next to it on the same site."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from evenhand.llm.common import named, slices
from evenhand.llm.host_reputation import url_host, url_path

#: Elements whose text is never read.
UNREAD = "script|style|noscript|template|textarea|iframe|object|svg|math|canvas|audio|video|title"
#: Elements that hold a page's frame, not its article.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button"}
#: Words in a class, id or role that say the same of any other element.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "header",
    "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "promotion", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "widget"}
#: Words that only say where or what kind of box something is: the main word of ``ad-box`` is ``ad``.
BOX_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "group", "icons", "inner", "item",
    "items", "left", "links",
    "list", "main", "outer", "panel", "posts", "primary", "right", "secondary", "section", "slot", "top", "unit", "wrap",
    "wrapper"}
#: After these a frame word names no frame: ``no-sidebar``, ``has-sidebar``, ``long-form``.
OTHER_SENSE = {"has", "hide", "long", "no", "not", "short", "show", "with", "without"}
#: Elements that start or end no block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Line:
    """One block's ``text``; ``framed`` in a menu, advert or the like, ``article`` in the page's own article."""

    text: str
    framed: bool
    article: bool


def _named_frame(tag: str, attributes: str) -> bool:
    """Whether a class, id or role has a frame word as its main word."""
    if tag in ("body", "html", "article", "main"):
        return False
    for name in (name for value in _NAMES.findall(attributes) for name in value.strip("\"'").split()):
        words = [word.lower() for word in _WORD.findall(name)]
        main = [word for word in words if word not in BOX_WORDS]
        if main and main[-1] in FRAME_WORDS and not OTHER_SENSE.intersection(words):
            return True
    return False


def _without_false_frames(blocks: list[tuple[str, bool, int, tuple[int, ...]]], around: dict[int, tuple[int, ...]]) -> list[Line]:
    """Lines of blocks (text, in a frame element, article, named frames), given the named frames around each article.

    A named frame is none if it holds most of the page's text, or the longest article when that is longer than
    all text outside frames.
    """
    held: Counter[int] = Counter()
    articles: Counter[int] = Counter()
    total = 0
    for text, framed, article, names in blocks:
        if not framed:
            total += len(text)
            articles[article] += len(text)
            held.update(dict.fromkeys(names, len(text)))
    false = {name for name, size in held.items() if 2 * size > total}
    outside = sum(len(text) for text, framed, _, names in blocks if not framed and false.issuperset(names))
    del articles[0]
    if articles and (longest := articles.most_common(1)[0])[1] > outside:
        false.update(around[longest[0]])
    return [Line(text, framed or not false.issuperset(names), article > 0) for text, framed, article, names in blocks]


def page_lines(page: str) -> list[Line]:
    """The text blocks of a page in order, character references decoded and white space made single blanks.

    Unclosed elements end with the element around them. Broken markup is read as far as it goes.
    """
    blocks: list[tuple[str, bool, int, tuple[int, ...]]] = []
    # Open elements: tag, in a frame element, the article (0: none) and the named frames around, by their place.
    stack: list[tuple[str, bool, int, tuple[int, ...]]] = []
    around: dict[int, tuple[int, ...]] = {}
    texts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            blocks.append((text, *(stack[-1][1:] if stack else (False, 0, ()))))

    at = 0
    for part in _PART.finditer(page):
        texts.append(page[at:part.start()])
        at = part.end()
        if not part[3]:
            continue
        tag = part[3].lower()
        framed, article, names = stack[-1][1:] if stack else (False, 0, ())
        named = not part[2] and tag not in FRAME and _named_frame(tag, part[4])
        if tag not in INLINE or named:
            end_block()
        if part[2]:
            if any(t == tag for t, *_ in stack):
                if (stack[-1][1] or stack[-1][3]) and tag in INLINE:
                    end_block()
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and not part[4].endswith("/"):
            if tag == "p" and stack and "p" in (own := [t for t, *_ in stack]):
                inner = len(own) - 1 - own[::-1].index("p")
                if all(t in INLINE or t == "p" for t in own[inner:]):  # a paragraph ends where the next one starts
                    del stack[inner:]
                    framed, article, names = stack[-1][1:] if stack else (False, 0, ())
            if named:
                names = (*names, at)
            if tag in ("article", "main"):
                article, around[at] = at, names
            stack.append((tag, framed or tag in FRAME, article, names))
    texts.append(page[at:])
    end_block()
    return _without_false_frames(blocks, around)


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence of lines with ``other``.

    A repeated line only matches its counterpart, the first one the first, so each line has one partner and
    the longest rising chain of partners is the answer.
    """
    def counted(lines: list[str]) -> list[tuple[str, int]]:
        seen: dict[str, int] = {}
        out = []
        for line in lines:
            seen[line] = seen.get(line, 0) + 1
            out.append((line, seen[line]))
        return out

    place = {line: k for k, line in enumerate(counted(other))}
    ends: list[int] = []
    tops: list[int] = []
    before: dict[int, int | None] = {}
    for k, line in enumerate(counted(own)):
        if (partner := place.get(line)) is None:
            continue
        rank = bisect_left(ends, partner)
        before[k] = tops[rank - 1] if rank else None
        ends[rank:rank + 1], tops[rank:rank + 1] = [partner], [k]
    chain, k = set(), tops[-1] if tops else None
    while k is not None:
        chain.add(k)
        k = before[k]
    return chain


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """A page's own lines joined by ``\\n``.

    Lines shared with the neighbour are deleted, except inside an article that the page marks as such: articles
    quote the same sentences without being a frame. Menus, adverts and the like go even where their text differs
    from page to page. If a page marks an article, nothing outside it counts.
    """
    marked = any(line.article and not line.framed for line in lines)
    shared = shared_lines([x.text for x in lines], [x.text for x in neighbour]) if neighbour else set()
    return "\n".join(line.text for k, line in enumerate(lines)
                     if not line.framed and (line.article if marked else k not in shared))


def _common(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted by host and path: each is compared with the nearer of the two beside it."""
    last = page = None  # (row, host, path, lines)

    def text_of(page, before, after) -> str:
        sides = [x for x in (before, after) if x and x[1] == page[1]]
        nearest = max(sides, key=lambda x: _common(x[2], page[2]), default=None)
        return main_text(page[3], nearest and nearest[3])

    schema = None
    for batch in slices(batches, "html"):
        schema = schema or pa.schema([batch.schema.field("row"), ("text", pa.string())])
        rows, texts = [], []
        for row, host, path, source in zip(*(batch.column(c).to_pylist() for c in ("row", "host", "path", "html")), strict=True):
            following = (row, host, path, page_lines(source))
            if page:
                rows.append(page[0])
                texts.append(text_of(page, last, following))
            last, page = page, following
        yield pa.RecordBatch.from_arrays([pa.array(rows, schema.field("row").type), pa.array(texts, pa.string())], schema=schema)
    if page:
        yield pa.RecordBatch.from_arrays([pa.array([page[0]], schema.field("row").type),
                                          pa.array([text_of(page, last, None)], pa.string())], schema=schema)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page's other columns and its main ``text``, which takes the place of a column of that name.

    Pages are dealt by ranges of host and path, so that pages with near URLs meet and a host with a third of
    all pages spreads over many tasks. Each page is compared with its nearest neighbour on the same host; a
    page without one keeps all that is no frame.

    A null or empty page has an empty text. A null url belongs to the empty host. Repeated rows each get a
    text. An empty table gives an empty result.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(*map(named, others)).alias("row"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        F.col(id_col).alias("id"))
    near = rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id").drop("id")
    out = StructType([rows.schema["row"]]).add("text", StringType())
    return near.mapInArrow(_extracted, out).select("row.*", "text")
