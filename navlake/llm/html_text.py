"""Extract the main text of web pages by tag-path ratios.

A page is read as blocks of text (paragraphs, headings, list items, cells), each
with its path of enclosing elements. For every path and every enclosing path the
text length and punctuation a block are added up; link text doesn't count. A
path's score is smoothed with those of the paths around it, an enclosing path
counting half as much a level, so a short heading beside long paragraphs scores
with them. Paths that reach a share of the page's best score are content. They only
tell where the article is: the lowest element around all of them is its container,
where every block is kept, however short. Outside it, blocks that are mostly links
are menus and left out; other text is kept.

Elements that are never part of an article by their name, role, class or id
(menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
styles, reader comments, hidden parts) are left out before that. If ``article`` or
``main`` elements hold all content paths and nearly all text, they are the container
and nothing outside them is kept.

A null or empty page gives an empty text. Broken markup is read as browsers do:
unclosed elements end with their parents, and a tag cut off at the end of the page
is dropped. Repeated pages give the same text each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of the best path's score that makes a path content (and of a page's text that makes the text
#: outside an article more than a remark), and what a level up counts.
THRESHOLD = 0.1
LEVEL = 0.5
#: Characters of text that one punctuation mark is worth.
PUNCTUATION = 10

_TOKEN = re.compile(r"""<(?:!--|([/!?]?)([A-Za-z][^\s/>]*)?((?>[^<>"']+|"[^"<]*"|'[^'<]*')*+)(>?))""")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_MARKS = re.compile(r"[.,;:!?]")

_RAW = frozenset("script style noscript template textarea svg title iframe object math".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_NEVER = frozenset("head nav footer aside form button select dialog menu".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
_CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}

#: Words in a class or id that tell what an element is for.
_ASIDE = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|banner|popup|modal|newsletter|subscri\w+"
    r"|sidebar|side-bar|widgets?|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|comments?|disqus|replies|respond"
    r"|footer|masthead|shar(?:e|ing)|social|related|recommended|login|signup|search)(?:$|[-_ ])",
    re.IGNORECASE,
)
_HEADER = re.compile(r"(?:^|[-_ ])header(?:$|[-_ ])", re.IGNORECASE)


def _left_out(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element isn't content; ``inside``: it stands in an article."""
    if tag in _NEVER or tag == "header" and not inside:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    names = f"{values.get('class', '')} {values.get('id', '')}"
    hidden = "display:none" in values.get("style", "").replace(" ", "").lower() or re.search(r"(?:^|\s)hidden(?:\s|/|$)", attributes)
    return bool(values.get("role", "").lower() in _ROLES or hidden or _ASIDE.search(names) or not inside and _HEADER.search(names))


class _Block:
    __slots__ = ("path", "places", "inside", "parts", "linked")

    def __init__(self, path: tuple[str, ...], places: tuple[int, ...], inside: bool):
        self.path, self.places, self.inside, self.parts, self.linked = path, places, inside, [], 0


def blocks_of(html: str) -> list[tuple[tuple[str, ...], tuple[int, ...], bool, str, int]]:
    """Path, where its elements begin, whether in an article, text and length of link text of each block that may be content."""
    stack: list[tuple[str, bool, bool, int]] = []  # element, left out, in an article, where it begins
    blocks: list[_Block] = []
    fresh, link, at = True, False, 0

    def say(text: str) -> None:
        nonlocal fresh
        if stack and stack[-1][1]:
            return
        if fresh:
            if not text.strip():
                return
            around = [x for x in stack if x[0] not in _INLINE]
            blocks.append(_Block(tuple(x[0] for x in around), tuple(x[3] for x in around), bool(stack) and stack[-1][2]))
            fresh = False
        blocks[-1].parts.append(text)
        blocks[-1].linked += len(text) * link

    while at < len(html):
        start = html.find("<", at)
        start = len(html) if start < 0 else start
        if start > at:
            say(html[at:start])
        if start == len(html):
            break
        m = _TOKEN.match(html, start)
        if m[0] == "<!--":
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            continue
        mark, tag, attributes, closed = m.groups()
        if not tag and not mark:  # a plain less-than sign
            say("<")
            at = start + 1
            continue
        end = m.end() if closed else html.find(">", m.end()) + 1
        at = end or len(html)
        tag = (tag or "").lower()
        if mark in ("!", "?") or not tag or not end:
            continue
        if mark == "/":
            if tag == "a":
                link = False
            if tag not in _INLINE:
                fresh = True
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in _RAW:
            if not attributes.endswith("/"):
                close = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
            continue
        if tag in _VOID:
            if tag == "br":
                say(" ")
            fresh |= tag == "hr"
            continue
        if tag == "a":
            link = True
        if tag not in _INLINE:
            fresh = True
            closes = {"p"} if tag in _CLOSES_P else _SAME_LEVEL.get(tag, ())
            for i in range(len(stack) - 1, -1, -1):  # an open paragraph or item ends here
                if stack[i][0] in closes:
                    del stack[i:]
                    break
                if stack[i][0] not in _INLINE and stack[i][0] not in closes and tag not in ("tr",):
                    break
        out, inside = (stack[-1][1], stack[-1][2]) if stack else (False, False)
        stack.append((tag, out or _left_out(tag, attributes, inside), inside or tag in ("article", "main"), start))
    texts = ((b, " ".join(unescape("".join(b.parts)).split())) for b in blocks)
    return [(b.path, b.places, b.inside, text, b.linked) for b, text in texts if text]


def _mostly_links(block: tuple) -> bool:
    return block[4] >= len(block[3]) / 2


def main_text(html: str | None) -> str:
    """The blocks of a page's content, one a line."""
    blocks = blocks_of(html or "")
    weight: dict[tuple, float] = defaultdict(float)
    count: dict[tuple, int] = defaultdict(int)
    for path, _, _, text, linked in blocks:
        value = max(0, len(text) - linked) + PUNCTUATION * len(_MARKS.findall(text)) * (linked < len(text) / 2)
        for depth in range(1, len(path) + 1):
            weight[path[:depth]] += value
            count[path[:depth]] += 1
    general = {("html",), ("body",), ("html", "body")}  # what holds everything says nothing
    ratio = {p: weight[p] / count[p] for p in weight if p not in general}

    def smoothed(path: tuple[str, ...]) -> float:
        return max((ratio[path[:d]] * LEVEL ** (len(path) - d) for d in range(1, len(path) + 1) if path[:d] in ratio), default=0.0)

    score = {path: smoothed(path) for path in {b[0] for b in blocks}}
    least = THRESHOLD * max(score.values(), default=0.0)
    content = [b for b in blocks if score[b[0]] >= least and not _mostly_links(b)]
    outside = sum(len(text) - linked for _, _, inside, text, linked in blocks if not inside)
    if content and all(b[2] for b in content) and outside < THRESHOLD * sum(len(b[3]) - b[4] for b in blocks):
        return "\n".join(b[3] for b in blocks if b[2])
    container = commonprefix([b[1][:-1] for b in content])
    return "\n".join(b[3] for b in blocks if b[1][: len(container)] == container or not _mostly_links(b))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url and the main text of every page (page_id, url, html)."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"{kinds}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
