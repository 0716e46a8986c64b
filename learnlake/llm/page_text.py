"""The main text of web pages, without what a site repeats around it.

Every page is parsed once.  What its articles hold is its text.  A page without
an article keeps all its blocks, each with its place, and hashes of its
elements are counted by host: elements that recur on several different pages of
their host are template, and the blocks inside them go.  Navigation, adverts
and the like that differ from page to page are told by their tag, role or
class, unless they hold the article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.tables import saved

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
# Elements whose content is no markup, by where they end.
_RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I | re.A)
        for tag in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
# Without an end tag these hold nothing; the others hold the rest of the page.
_MAY_STAY_OPEN = {"noscript", "template"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr
ul""".split())
_DROPPED = set("svg head nav header footer aside menu dialog button select input label fieldset".split())
_DRAWINGS = {"svg", "math"}  # the only elements besides the empty ones that a slash in their own tag closes
_MAIN = {"article", "main"}
_TITLED = set("h1 h2 h3 h4 h5 h6 hgroup section".split())  # inside an article their ids repeat words of its headings
# How an element is told to be beside the text: by a name, which an article inside it disproves, or for certain.
_NAMED, _CERTAIN = 1, 2
# Words in class, id or role that name parts of a page beside its text, whatever else the name says.
_ASIDE = re.compile(r"advert\w*|sponsor\w*|promo\w*|nav|navbar|navigation|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|popup|modal"
                    r"|newsletter|subscribe|comments?|disqus|login|pagination|pager|toolbar|contentinfo|complementary")
# Words that do so only beside words of layout: "related-posts", but not "related-work".
_ASIDE_ALONE = re.compile(r"ads?|banner|menu|notice|share|sharing|social|related|recommend\w*|replies|respond|search|widget|alert")
_LAYOUT = re.compile(r"""site|page|top|bottom|left|right|main|posts?|articles?|entry|content|inner|outer|wrap|wrapper|container|box|bar|block|area
|section|list|items?|row|col|group|panel|links?|buttons?|icons?|form|field|input|news|stories|media|slot|unit|leaderboard|\d+(?:x\d+)?""".replace("\n", ""))
_PAGE_HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)  # inside an article this holds its heading
_SPACES = re.compile(r"\s+")
# Elements closed by the start of one of the listed others.
_CLOSES = {"p": _BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
           "option": {"option"}}


class PageText(NamedTuple):
    """A parsed page.

    ``blocks`` and ``elements`` are empty if the page has a main part.
    Otherwise element (mark, first, end) holds the blocks from first to end - 1.
    """

    text: str
    marks: set[int]  # hashes of the block elements outside the main part
    blocks: list[str]
    elements: list[tuple[int, int, int]]


def _names_aside(name: str) -> bool:
    """Whether one class, id, role or label names something beside the text."""
    parts = [p for p in re.split(r"[\s_-]+", name.lower()) if p]
    return any(map(_ASIDE.fullmatch, parts)) or any(map(_ASIDE_ALONE.fullmatch, parts)) and all(
        _ASIDE_ALONE.fullmatch(p) or _LAYOUT.fullmatch(p) for p in parts)


def _is_aside(tag: str, attributes: str, in_main: bool) -> int:
    """Whether an element is something beside the text: 0, _NAMED or _CERTAIN."""
    if tag in _DROPPED and not (tag == "header" and in_main):
        return _CERTAIN
    found = _NAMED if tag == "form" else 0
    if not attributes or tag in ("html", "body", "main"):
        return found
    for name, a, b, c in _ATTRIBUTE.findall(attributes):
        value, name = a or b or c or "", name.lower()
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return _CERTAIN
        if name not in ("class", "id", "role", "aria-label") or name == "id" and in_main and tag in _TITLED:
            continue
        names = [value] if name == "aria-label" else value.split()
        if any(map(_names_aside, names)) or not in_main and _PAGE_HEADER.search(value):
            found = _NAMED
    return found


class _Element:
    """An open element."""

    __slots__ = ("before", "beside", "holds_main", "main", "marked", "named", "start", "tag")

    def __init__(self, tag: str, start: int, beside: int, main: bool, before: int, marked: int, named: bool):
        self.tag, self.start, self.beside, self.main = tag, start, beside, main
        self.before, self.marked = before, marked  # blocks and marked elements that ended before it
        self.named = named  # goes unless it holds a main part
        self.holds_main = False


def read_page(page: str) -> PageText:
    """A page's main text, and its elements outside the main part.

    The main part is what ``article`` and ``main`` elements hold, or the whole
    page if it has none.  Unclosed elements end with their parent; stray end
    tags are ignored.

    Neither its own name nor that of an element or form around it makes an
    article go.  Only articles inside another one, such as readers' comments,
    are judged by names.
    """
    blocks: list[tuple[str, bool]] = []
    elements: list[tuple[int, int, int]] = []
    line: list[str] = []
    marks: set[int] = set()
    stack = [_Element("", 0, 0, False, 0, 0, False)]
    stack[0].holds_main = True
    open_tags: Counter[str] = Counter()
    open_blocks = [0]  # places in the stack
    endless: set[str] = set()

    def flush() -> None:
        text = _SPACES.sub(" ", "".join(line)).strip()
        line.clear()
        if text:
            blocks.append((text, stack[-1].main))

    def close(end: int) -> None:
        e = stack[-1]
        if e.tag in _BLOCK:
            flush()
            open_blocks.pop()
            if e.named and not e.holds_main:
                del blocks[e.before:], elements[e.marked:]
            if not e.main and not e.holds_main:
                mark = int.from_bytes(hashlib.blake2b(page[e.start:end].encode(errors="replace"), digest_size=8).digest(), signed=True)
                marks.add(mark)
                if len(blocks) > e.before:
                    elements.append((mark, e.before, len(blocks)))
        open_tags[e.tag] -= 1
        stack.pop()

    at = 0
    while at < len(page):
        m = _TOKEN.search(page, at)
        end = m.start() if m else len(page)
        if end > at and not stack[-1].beside:
            line.append(html.unescape(page[at:end]))
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if open_tags[tag]:
                while stack[-1].tag != tag:
                    close(m.start())
                close(at)
            continue
        if tag in _CLOSES.get(stack[open_blocks[-1]].tag, ()):
            last = open_blocks[-1]
            while len(stack) > last:
                close(m.start())
        if tag in _BLOCK:
            flush()
        elif tag == "br":
            line.append(" ")
        if tag in _RAW:
            stop = None if tag in endless else _RAW[tag].search(page, at)
            if stop:
                at = page.find(">", stop.end()) + 1 or len(page)
            elif tag in _MAY_STAY_OPEN:
                endless.add(tag)
            else:
                at = len(page)
        elif tag not in _VOID and not (tag in _DRAWINGS and m[3].endswith("/")):
            parent = stack[-1]
            beside, main, own = parent.beside, parent.main, _is_aside(tag, m[3], parent.main)
            if tag in _MAIN and max(beside, own) < _CERTAIN and not open_tags["article"]:
                beside, own, main = 0, 0, True
                for e in stack:
                    e.holds_main = True
            # What a named block holds is only known at its end.
            named = own == _NAMED and tag in _BLOCK
            if tag in _BLOCK:
                open_blocks.append(len(stack))
            open_tags[tag] += 1
            stack.append(_Element(tag, m.start(), beside if named else max(beside, own), main, len(blocks), len(elements), named))
    while len(stack) > 1:
        close(len(page))
    flush()
    if any(main for _, main in blocks):
        return PageText("\n".join(text for text, main in blocks if main), marks, [], [])
    found = [text for text, _ in blocks]
    return PageText("\n".join(found), marks, found, elements)


_PARSED = ("row long, id {}, url string, host string, page long, text string, marks array<long>, blocks array<string>, "
           "elements array<struct<mark: long, first: int, end: int>>")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parsed form of every page in place of its markup."""
    element = pa.struct([("mark", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        read = [read_page(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row", "id", "url", "host", "page")), pa.array([p.text for p in read], pa.string()),
             pa.array([list(p.marks) for p in read], pa.list_(pa.int64())), pa.array([p.blocks for p in read], pa.list_(pa.string())),
             pa.array([[dict(zip(("mark", "first", "end"), e, strict=True)) for e in p.elements] for p in read], pa.list_(element))],
            names=["row", "id", "url", "host", "page", "text", "marks", "blocks", "elements"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = 5) -> DataFrame:
    """The main text of every page.

    Returns (id_col, url_col, text, n_chars), one row per row of ``pages``.
    Blocks are joined by line feeds; white space inside a block is one space.

    An element is site template if ``min_pages`` different pages of its host
    hold it, however large the host is; equal pages count once.  Text inside an
    article is never template, since articles quote each other.

    * Null and empty pages have an empty text; null ids and repeated rows stay.
    * Pages without a readable host share one host, named by an empty text.
    * Other columns are ignored, whatever their names.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        host.alias("host"), F.xxhash64(html_col).alias("page"), F.col(html_col).alias("html"))
    kind = pages.schema[id_col].dataType.simpleString()
    parsed = saved(rows.mapInArrow(_parse, _PARSED.format(kind)), "parsed-pages")

    template = (parsed.select("host", "page", F.explode("marks").alias("mark")).groupBy("host", "mark")
                .agg(F.count_distinct("page").alias("n")).filter(F.col("n") >= min_pages).select("host", "mark"))
    loose = F.size("blocks") > 0
    # A page's own elements bound what is gathered for it.
    gone = (parsed.filter(loose).select("row", "host", F.explode("elements").alias("e")).select("row", "host", "e.*")
            .join(template, ["host", "mark"]).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("gone")))
    left = F.expr("array_join(filter(blocks, (b, i) -> not exists(gone, g -> g.first <= i and i < g.end)), '\n')")
    cut = parsed.filter(loose).join(gone, "row", "left").select("id", "url", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"))
    return parsed.filter(~loose).select("id", "url", "text").union(cut).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
