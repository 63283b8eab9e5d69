"""Extracts the main text of web pages by scoring the page's element tree.

Every paragraph passes points for its length and its commas to the elements
around it, less with each level; an element's points are discounted by the
share of its text that lies in links. The best element is kept, with the
sections beside it, or beside an element around it, that read like more text.
Menus, headers, footers, sidebars, adverts, forms and comments take no part. A
class, id or role that says so counts only where it does not hold most of the
page's text, and one that can also mean layout, such as "widget", only where
little else than links or labels is inside. A notice or advert is left out
unless a third of the article's text is in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, an element whose content is not part of the text, another declaration, or a tag. Of the elements in
#: EMBEDDED, only closed ones are passed over whole.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(iframe|svg|select)\b(?:[^>]*/>|[^>]*>[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Left open, such an element ends with the one around it, or where a block of text begins.
EMBEDDED = frozenset("iframe svg select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = EMBEDDED | frozenset("head nav header footer aside form menu dialog button fieldset object canvas audio video".split())
#: Words in an element's class, id or role that mark it as not part of the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer gdpr masthead menu modal nav navbar navigation newsletter pagination pager "
    "popup sidebar signup skyscraper sponsor sponsored subscribe toolbar".split())
#: Such words that page builders and themes also give to parts of the article.
DOUBTFUL_NAMES = frozenset(
    "alert alerts banner form header notice notices notification notifications promo promoted promotion related replies "
    "reply respond search share sharing social widget".split())
#: Those of them that tell of a notice or an advert. It stays only where it holds much of the article.
NOTICE_NAMES = frozenset("alert alerts banner notice notices notification notifications promo promoted promotion".split())
#: Such words written together with others, as in "commentlist", "topnav" or "adbox".
_GLUED_NAME = re.compile(
    r"(?:top|side|main|site|sub|bottom|foot)(?:nav|menu)|(?:top|side|bottom|foot|cookie)bar"
    r"|(?:ads?|adverts?|comments?|cookies?|footer|newsletter|notice|promo|sidebar|sponsor)"
    r"(?:area|banner|block|body|box|bygoogle|container|form|list|section|sense|slot|unit|wrap|wrapper)")
#: Words that make a name tell of the page's layout, as in "with-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
#: Elements that hold the article whatever their names say.
TRUSTED = frozenset(("html", "body", "main", "article"))
#: Headings are often named after their own words.
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Names of an article element that holds what a reader wrote.
READER_POSTS = frozenset(("comment", "comment-body", "reply"))
#: An opening tag that ends an element of the second kind left open before it.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table html body article section main div".split())
#: Elements of prose. Outside the best element they stay if they are long, or a paragraph of whole sentences without links.
PROSE = frozenset("p pre blockquote ul ol dl table figure".split())
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)]*\Z""")
LEVELS = 5


@lru_cache(maxsize=100_000)
def _telling_words(name: str) -> frozenset[str]:
    """The words of a class, id or role that may mark an element as not part of the article."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if not LAYOUT_WORDS.isdisjoint(words):
        return frozenset()
    return frozenset(word for word in (*words, "".join(words))
                     if word in LEFT_OUT_NAMES or word in DOUBTFUL_NAMES or _GLUED_NAME.fullmatch(word))


def _telling_names(element: str, attributes: str) -> frozenset[str]:
    """Those of its class, id and role that may mark an element as not part of the article."""
    if element in HEADINGS:
        return frozenset()
    names = [name for found in _NAMES.findall(attributes) for name in "".join(found).split()]
    if element in TRUSTED:
        return frozenset(name for name in names if element == "article" and name.lower() in READER_POSTS)
    return frozenset(name for name in names if _telling_words(name))


class _Page:
    """Elements in page order, each with its parent, and the blocks of text they hold."""

    def __init__(self, html: str):
        self.tags, self.parents, self.out, self.names = ["#page"], [-1], [False], [frozenset()]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open, self._text, self._links, self._in_link = [0], [], [], 0
        at = 0
        for found in _MARKUP.finditer(html):
            self._add(html[at:found.start()])
            at = found.end()
            if found[4]:
                self._tag(found[4].lower(), bool(found[3]), found[5])
        self._add(html[at:])
        self._end_block()
        self.doubtful = [False] * len(self.tags)

    def _add(self, text: str) -> None:
        if text:
            self._text.append(text)
            if self._in_link:
                self._links.append(text)

    def _end_block(self) -> None:
        if self._text:
            element = self._open[-1]
            if not self.out[element] and (text := " ".join(unescape("".join(self._text)).split())):
                self.blocks.append((element, text, len(" ".join(unescape("".join(self._links)).split()))))
            self._text, self._links = [], []

    def _close(self, names: frozenset | set, scopes: frozenset = frozenset()) -> None:
        """Close the nearest open element of the given names, and all inside it."""
        for at in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[at]]
            if name in names:
                del self._open[at:]
                return
            if name in scopes:
                return

    def _tag(self, name: str, closing: bool, rest: str) -> None:
        if name in INLINE:
            if name == "a":
                self._in_link = 0 if closing else 1
            return
        if name == "br":
            self._add(" ")
            return
        self._end_block()
        self._in_link = 0
        if closing:
            self._close({name})
            return
        if name in VOID:
            return
        if name in SCOPES or name in PROSE or name in HEADINGS:
            self._close(EMBEDDED, SCOPES)
        if self.tags[self._open[-1]] == "p":
            self._open.pop()  # no block lies inside a paragraph
        if name in ENDS_OPEN:
            self._close(ENDS_OPEN[name], SCOPES)
        parent = self._open[-1]
        self._open.append(len(self.tags))
        self.tags.append(name)
        self.parents.append(parent)
        self.out.append(self.out[parent] or name in LEFT_OUT)
        self.names.append(_telling_names(name, rest) if rest else frozenset())


def _by_readers(name: str) -> bool:
    return any(word.startswith(("comment", "disqus", "repl")) for word in _telling_words(name))


def _leave_out_by_name(page: _Page) -> None:
    """Drop the blocks of elements whose names mark them as not part of the article."""
    if not any(page.names):
        return
    around = [frozenset()]  # the names of each element and of those around it
    titled: set[str] = set()
    article = [False]
    for e in range(1, len(page.tags)):
        around.append(around[page.parents[e]] | page.names[e])
        begins = not page.out[e] and (page.tags[e] == "main" or page.tags[e] == "article" and not page.names[e])
        article.append(begins or article[page.parents[e]])
        if begins or page.tags[e] == "h1" and not page.out[e]:
            titled |= around[e]
    total, held, marked = 0, Counter(), any(article)
    for element, text, links in page.blocks:
        if article[element] == marked and not any(_by_readers(name) and name not in titled for name in around[element]):  # readers may write more than the author
            total += len(text) - links
            held.update(dict.fromkeys(around[element], len(text) - links))
    layout = {name for name, size in held.items() if 3 * size > 2 * total}
    count = len(page.tags)
    doubtful, notice, out = [False] * count, [False] * count, [False] * count
    for e in range(1, count):
        names = page.names[e]
        words = frozenset().union(*map(_telling_words, names)).difference(*map(_telling_words, names & layout))
        doubtful[e] = bool(words)
        notice[e] = not words.isdisjoint(NOTICE_NAMES) and titled.isdisjoint(names)
        out[e] = out[page.parents[e]] or not words <= DOUBTFUL_NAMES or page.tags[e] == "article" and bool(words)
    length, linked, prose = [0] * count, [0] * count, [False] * count
    for element, text, links in page.blocks:
        if not out[element]:
            length[element] += len(text)
            linked[element] += links
            prose[element] |= (page.tags[element] in HEADINGS or page.tags[element] in ("p", "pre", "blockquote", "td")
                               or len(text) > 80 or bool(_SENTENCE_END.search(text)))
    for e in range(count - 1, 0, -1):  # an element comes after its parent
        length[page.parents[e]] += length[e]
        linked[page.parents[e]] += linked[e]
        prose[page.parents[e]] |= prose[e]
    for e in range(1, count):
        out[e] = (out[e] or out[page.parents[e]] or doubtful[e] and not (prose[e] and 3 * linked[e] < length[e])
                  or notice[e] and 3 * (length[e] - linked[e]) < total)
        page.doubtful[e] = doubtful[e] or page.doubtful[page.parents[e]]
    page.blocks = [block for block in page.blocks if not out[block[0]]]


def _keep_around(page: _Page, best: int, kept: list[bool], scores: list[float], length: list[int], linked: list[int]) -> None:
    """Keep what continues the best element's text, beside it and beside every element around it."""
    sentences = {element for element, text, links in page.blocks if not links and _SENTENCE_END.search(text)}
    inside: list[list[int]] = [[] for _ in page.tags]
    prose = [False] * len(page.tags)
    for e in range(len(page.tags) - 1, 0, -1):
        if length[e]:
            inside[page.parents[e]].append(e)  # the last one first
            few_links = linked[e] < length[e] / 4
            prose[e] |= e in sentences or page.tags[e] in PROSE and length[e] > 80 and few_links
            prose[page.parents[e]] |= prose[e]
    around, holder = {best}, page.parents[best]
    while holder >= 0:
        around.add(holder)
        holder = page.parents[holder]
    holders = list(around - {best})
    while holders:
        holder = holders.pop()
        beside, leads_on = holder == page.parents[best], False
        for e in inside[holder]:
            if e in around:
                leads_on = True
            elif page.tags[e] in HEADINGS:
                kept[e] = beside or leads_on
            elif page.tags[e] in PROSE:
                leads_on = kept[e] = prose[e] and (length[e] > 80 and linked[e] < length[e] / 4 or page.tags[e] == "p") or (
                    beside and scores[e] >= scores[best] / 5)
            else:
                text = prose[e] and not page.doubtful[e]
                leads_on = kept[e] = text and linked[e] < length[e] / 4 or beside and scores[e] >= scores[best] / 5
                if text and not kept[e]:  # text among links
                    holders.append(e)


def main_text(html: str | None) -> str:
    """The article's blocks of text in page order, joined by single spaces; empty if there is none."""
    page = _Page(html or "")
    _leave_out_by_name(page)
    if not page.blocks:
        return ""
    count = len(page.tags)
    points, length, linked = [0.0] * count, [0] * count, [0] * count
    for element, text, links in page.blocks:
        length[element] += len(text)
        linked[element] += links
        passed = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, links / len(text))) / (1 + page.doubtful[element])
        holder = page.parents[element] if page.tags[element] in ("p", "pre", "blockquote", "li") and element else element
        for level in range(LEVELS):
            if holder < 0:
                break
            points[holder] += passed / (1 if not level else 2 * level)
            holder = page.parents[holder]
    for element in range(count - 1, 0, -1):  # an element comes after its parent
        length[page.parents[element]] += length[element]
        linked[page.parents[element]] += linked[element]
    scores = [p * (1 - linked[e] / length[e]) if length[e] else 0.0 for e, p in enumerate(points)]
    best = max(range(count), key=lambda e: (scores[e], -e))
    holder = best
    while holder >= 0:  # the page itself may say where its article begins and ends
        if page.tags[holder] == "article" or page.tags[holder] == "main" and page.tags[best] != "article":
            best = holder
        holder = page.parents[holder]
    kept = [False] * count
    kept[best] = True
    if page.tags[best] not in TRUSTED:
        _keep_around(page, best, kept, scores, length, linked)
    for e in range(1, count):
        kept[e] = kept[e] or kept[page.parents[e]]
    return " ".join(text for element, text, _ in page.blocks if kept[element])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("_html")]
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.record_batch([*columns, pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], "text"])


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of each page: the ``keep`` columns and ``text``, one row per row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space. Whole pages are read. A NULL or
    empty page, or one without an article, gives an empty text; markup that
    is cut off or never closed is read as browsers do.
    """
    rows = pages.select(*keep, F.col(html_column).alias("_html"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_extract, f"{kinds}, text string")
