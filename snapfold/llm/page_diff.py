"""Main text of web pages by differencing with the nearest pages of the same site.

Pages are sorted by host and URL path, so a page's neighbours are the pages whose
addresses are most like its own; pages with the same lines count as one. The text
lines are aligned by longest common subsequence, and lines shared with every
nearest neighbour are deleted: a site repeats its furniture, not its articles.

Two facts of the markup sharpen this. Lines of a menu, footer, advert or the
like are compared by their place in the page, so a menu counts as shared even
if its links differ. What markup declares to be furniture is dropped even where
no neighbour shares it. An article is compared as a whole: its paragraphs stay
even if a neighbour repeats some of them, and only an article that the neighbours
share entirely, such as a teaser, goes where longer text of the page's own stands
outside.

A form, or a box whose name only sounds like furniture, often wraps a whole page.
Such a wrapper is told by what it holds: the page's articles or, on a page
without any, all of its text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapfold.llm.common import map_arrow

ARTICLE, FREE, FURNITURE, HIDING = "article", "free", "furniture", "hidden"

#: Elements whose text is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "select", "textarea", "button"}
#: Elements that hold a page's furniture.
FURNISHING = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Elements that stand in a line of text. All others begin a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in a class, id or role that mark furniture.
_FURNITURE_NAME = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|nav|navbar|navigation|menu|breadcrumbs?|footer|"
    r"masthead|sidebar|complementary|contentinfo|comments?|disqus|share|sharing|social|related|newsletter|subscribe|popup|modal|toolbar|"
    r"pagination|pager)(?:$|[\s_-])", re.I)

#: Those of them that hold other people's text, and so never the page itself.
_NEVER_WRAPS = re.compile(r"\b(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|comments?|disqus|related)\b", re.I)


class Mark:
    """An open element that sets the place of its text."""

    __slots__ = ("tag", "place", "open_inside", "may_wrap", "wraps")

    def __init__(self, tag: str, place: str, may_wrap: bool = False):
        self.tag, self.place, self.may_wrap = tag, place, may_wrap
        self.open_inside = 0  # elements of the same tag that are open inside
        self.wraps = False


class Line(NamedTuple):
    text: str
    place: str
    key: str
    article: int = 0  # tells the articles of a page apart


class _Reader(HTMLParser):
    """Turns a page into blocks of text, each with the marks around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[Mark, ...]]] = []
        self.words: list[str] = []
        self.marks: list[Mark] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text and not any(m.place == HIDING for m in self.marks):
            self.blocks.append((text, tuple(self.marks)))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.words.append(" ")
        for mark in self.marks:
            mark.open_inside += mark.tag == tag
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in HIDDEN:
            mark = Mark(tag, HIDING)
        elif tag in ("article", "main") or dict(attrs).get("role") in ("main", "article"):
            mark = Mark(tag, ARTICLE)
        elif tag in FURNISHING or tag == "header" and not any(m.place == ARTICLE for m in self.marks):
            mark = Mark(tag, FURNITURE, may_wrap=tag == "form")
        elif tag not in ("html", "body") and _FURNITURE_NAME.search(names):
            mark = Mark(tag, FURNITURE, may_wrap=not _NEVER_WRAPS.search(names.replace("_", "-")))
        else:
            return
        if tag in INLINE:
            self.end_block()
        self.marks.append(mark)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "body" or tag == "html":
            self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.marks) - 1, -1, -1):
            if self.marks[i].tag == tag:
                if not self.marks[i].open_inside:
                    self.end_block()
                    del self.marks[i:]
                for outer in self.marks[:i + 1]:
                    outer.open_inside -= outer.tag == tag and outer.open_inside > 0
                return

    def handle_data(self, data):
        self.words.append(data)


def _boxes(marks: tuple[Mark, ...]) -> list[Mark]:
    """The furniture around a block; a menu around an article doesn't count."""
    return [m for i, m in enumerate(marks) if m.place == FURNITURE and not m.wraps
            and not (m.tag == "nav" and any(n.place == ARTICLE for n in marks[i:]))]


def _find_wrappers(blocks: list[tuple[str, tuple[Mark, ...]]]) -> None:
    """Find the boxes that hold the page itself.

    Where every article stands in boxes, those around the least enclosed one are
    wrappers. Where a page has no article and all its text stands in boxes, the
    outermost box around most of the text is one.
    """
    articles = [marks[:max(i for i, m in enumerate(marks) if m.place == ARTICLE) + 1] for _, marks in blocks if any(m.place == ARTICLE for m in marks)]
    if articles:
        around = min((_boxes(marks) for marks in articles), key=len)
        if all(m.may_wrap for m in around):
            for mark in around:
                mark.wraps = True
        return
    while blocks and all(_boxes(marks) for _, marks in blocks):
        sizes: dict[Mark, int] = defaultdict(int)
        for text, marks in blocks:
            if _boxes(marks)[0].may_wrap:
                sizes[_boxes(marks)[0]] += len(text)
        if not sizes:
            return
        max(sizes, key=sizes.get).wraps = True


def page_lines(html: str | None) -> list[Line]:
    """The lines of text of a page, without what is never shown."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    _find_wrappers(reader.blocks)
    lines, numbers = [], {}
    for text, marks in reader.blocks:
        if _boxes(marks):
            lines.append(Line(text, FURNITURE, "/".join(m.tag for m in marks)))
            continue
        article = next((m for m in marks if m.place == ARTICLE), None)
        lines.append(Line(text, ARTICLE if article else FREE, text, numbers.setdefault(article, len(numbers) + 1) if article else 0))
    return lines


def shared_lines(mine: list[str], theirs: list[str]) -> set[int]:
    """Positions in ``mine`` of a longest common subsequence with ``theirs``.

    Matching pairs are listed with falling positions in ``theirs``; a longest
    rising run over them is a longest common subsequence.
    """
    at = defaultdict(list)
    for j in range(len(theirs) - 1, -1, -1):
        at[theirs[j]].append(j)
    ends: list[int] = []
    links: list[tuple] = []
    for i, key in enumerate(mine):
        for j in at.get(key, ()):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """The page's own text: lines that not every neighbour has, blocks joined by an empty line."""
    shared = set(range(len(lines))) if neighbours else set()
    for neighbour in neighbours:
        shared &= shared_lines([line.key for line in lines], [n.key for n in neighbour])
    own_articles = {line.article for i, line in enumerate(lines) if i not in shared}
    free = [line for i, line in enumerate(lines) if line.place == FREE and i not in shared]
    repeated = [line for line in lines if line.place == ARTICLE and line.article not in own_articles]
    drop = sum(len(line.text) for line in free) > sum(len(line.text) for line in repeated)
    return "\n\n".join(line.text for i, line in enumerate(lines) if line.place == FREE and i not in shared
                       or line.place == ARTICLE and not (drop and line.article not in own_articles))


def _neighbours(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Each page with the lines of its nearest neighbours in sort order: one, or two that are equally near, of the same host.

    A run of pages with the same lines is held as one page and its ids.
    """

    def likeness(a: tuple, b: tuple | None) -> int:
        if b is None or a[0] != b[0]:
            return -1
        return next((i for i, (x, y) in enumerate(zip(a[1], b[1])) if x != y), min(len(a[1]), len(b[1])))

    def runs() -> Iterator[tuple]:
        run = None
        for host, path, ids, lines in pages:
            if run and run[0] == host and run[3] == lines:
                run[2].append(ids)
                continue
            if run:
                yield run
            run = (host, path, [ids], lines)
        if run:
            yield run

    grouped = runs()
    before, page = None, next(grouped, None)
    while page is not None:
        after = next(grouped, None)
        near = {id(other): likeness(page, other) for other in (before, after)}
        nearest = [other[3] for other in (before, after) if other and near[id(other)] == max(near.values()) >= 0]
        for ids in page[2]:
            yield ids, page[3], nearest
        before, page = page, after


def extract_main_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and text of every page.

    Range partitioning by host and path keeps neighbours together and splits a
    site of any size; only the pages at a partition's edge see one neighbour
    instead of two, so a line outside articles that just one of the two repeats
    can depend on the partitioning. Pages without text, and NULL pages, give the empty text. A
    NULL or odd URL counts as a host of its own. Of a repeated page all copies
    are returned. Other columns are ignored.
    """
    host = F.coalesce(F.regexp_extract(F.col(url_col), r"^\w+://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(F.col(url_col), r"^\w+://[^/?#]*([^?#]*)", 1), F.lit(""))
    pages = df.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"), host.alias("_host"), path.alias("_path"))
    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, `{url_col}` string, text string"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        rows = ((r["_host"], r["_path"], (r["_id"], r["_url"]), page_lines(r["_html"])) for b in batches for r in b.to_pylist())
        out = []
        for ids, lines, neighbours in _neighbours(rows):
            out.append((*ids, main_text(lines, neighbours)))
            if len(out) == 500:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), target)], schema=target)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), target)], schema=target)

    order = ["_host", "_path", "_id"]
    return map_arrow(pages.repartitionByRange(*order).sortWithinPartitions(*order), run, schema)
