"""The main text of web pages, by the density of text among tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that start a new line of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of the main text.
ASIDE = set("aside button dialog footer head iframe menu nav noscript object option script select style svg template textarea title".split())
#: Words in class, id and role attributes of menus, notices, adverts and the like, and of readers' comments.
ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|legal|masthead|menu|modal|nav\w*|newsletter|notice|pager|"
    r"pagination|popup|promo\w*|related|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget")
COMMENT_WORDS = re.compile(r"comments?|disqus|replies|respond")
#: At the start or end of a name these say how a page is laid out: has-sidebar, comments-open.
LAYOUT_WORDS = set("closed disabled enabled has hide is no not open show with without".split())
#: Elements that can hold an article.
HOLDERS = {"article", "main", "section", "div", "td", "body"}
#: Elements that close an open one of the same kind.
SIBLINGS = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Share of a page's dense text that its main region holds at least; the rest may be teasers, adverts and notices.
MAIN_SHARE = 0.8
#: Lines over which the text-to-tag ratio is smoothed (standard deviation).
SIGMA = 1.0
BLANK = re.compile(r"\s+")


@dataclass
class Line:
    """One block of text: the element around it, its pieces, the tags before and among them, and linked characters."""

    element: int
    text: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


@lru_cache(maxsize=10_000)
def named_aside(names: str) -> str:
    """What an element's names say: ``comments``, ``aside`` or nothing."""
    found = ""
    for name in names.lower().split():
        parts = re.split("[_-]+", name)
        if parts[0] in LAYOUT_WORDS or parts[-1] in LAYOUT_WORDS:
            continue
        if any(COMMENT_WORDS.fullmatch(p) for p in parts):
            return "comments"
        if any(ASIDE_WORDS.fullmatch(p) for p in parts):
            found = "aside"
    return found


class LineParser(HTMLParser):
    """Turns parser events into lines of text with their tag counts.

    Elements that can hold an article, or may stand aside, are numbered: ``kinds`` has the
    name of each, ``parents`` the number of the element around it, and ``asides`` what its
    names say. Text of elements that always stand aside is passed over.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # name, passed over, number of the innermost numbered element
        self.counts: Counter[str] = Counter()  # open elements by name
        self.lines: list[Line] = []
        self.kinds, self.parents, self.asides = ["document"], [0], [""]
        self.line: Line | None = None  # starts with its first text
        self.tags = 1

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers of the source aren't needed

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pages have no marked sections: whatever looks like one ends at the next bracket, like a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def _break(self) -> None:
        self.line, self.tags = None, 1

    def _tag(self) -> None:
        if self.line is None:
            self.tags += 1
        else:
            self.line.tags += 1

    def _close(self, at: int) -> bool:
        """Closes the open elements from a place on; true if one of them was a block."""
        closed = [name for name, _, _ in self.open[at:]]
        del self.open[at:]
        self.counts.subtract(closed)
        return any(name in BLOCKS for name in closed)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SIBLINGS and self.open and self.open[-1][0] in SIBLINGS[tag]:
            self._close(len(self.open) - 1)
        if tag in VOID:
            self._tag()
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._break()
            return
        _, passed, number = self.open[-1] if self.open else ("", False, 0)
        passed = passed or tag in ASIDE or tag == "header" and not self.counts["article"] and not self.counts["main"]
        aside = "aside" if tag == "form" else ""
        if attrs and not passed and tag not in ("html", "body", "article", "main"):
            aside = named_aside(" ".join(v for k, v in attrs if v and k in ("class", "id", "role"))) or aside
        if not passed and (tag in HOLDERS or aside):
            self.kinds.append(tag)
            self.parents.append(number)
            self.asides.append(aside)
            number = len(self.kinds) - 1
        self.open.append((tag, passed, number))
        self.counts[tag] += 1
        if tag in BLOCKS:
            self._break()
        self._tag()

    def handle_endtag(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == tag:
                if self._close(at):
                    self._break()
                return
            if name in HOLDERS and tag not in BLOCKS:
                return  # an inline end tag can't close what lies outside its block

    def handle_data(self, data: str) -> None:
        _, passed, number = self.open[-1] if self.open else ("", False, 0)
        if passed or self.line is None and not data.strip():
            return
        if self.line is None:
            self.line = Line(number, tags=self.tags)
            self.lines.append(self.line)
        self.line.text.append(data)
        if self.counts["a"]:
            self.line.linked += len(data)


def held(parents: list[int], own: dict[int, float]) -> list[float]:
    """The weight of each element with all that it holds; elements come after the one around them."""
    total = [own.get(k, 0.0) for k in range(len(parents))]
    for k in range(len(parents) - 1, 0, -1):
        total[parents[k]] += total[k]
    return total


def within(parents: list[int], chosen: set[int]) -> list[bool]:
    """Whether each element is one of the chosen or lies in one."""
    inside = [0 in chosen]
    for k in range(1, len(parents)):
        inside.append(k in chosen or inside[parents[k]])
    return inside


_REACH = int(np.ceil(3 * SIGMA))
_KERNEL = np.exp(-0.5 * (np.arange(-_REACH, _REACH + 1) / SIGMA) ** 2)
_KERNEL /= _KERNEL.sum()


def content_lines(ratios: list[float]) -> list[bool]:
    """Lines of content: those whose text-to-tag ratio, smoothed or their own, is nearer to the dense than to the sparse cluster.

    Ratios are compared by their logarithms, so one very long line doesn't make the others sparse.
    """
    smooth = np.log1p(np.convolve([ratios[0]] * _REACH + ratios + [ratios[-1]] * _REACH, _KERNEL, mode="valid")).tolist()
    threshold, before = sum(smooth) / len(smooth), None
    while threshold != before:  # two means: the threshold lies half-way between the clusters
        dense, sparse = [x for x in smooth if x >= threshold], [x for x in smooth if x < threshold]
        if not dense or not sparse:
            break
        before, threshold = threshold, (sum(dense) / len(dense) + sum(sparse) / len(sparse)) / 2
    nearest = np.maximum(smooth, np.log1p(ratios)).tolist()  # a paragraph beside a heading counts by its own ratio
    return [x >= threshold for x in nearest] if max(nearest) >= threshold else [True] * len(nearest)


def by_element(lines: list[tuple[Line, str]], weights: list[float]) -> dict[int, float]:
    """Weights of lines summed over the element right around them."""
    sums: dict[int, float] = {}
    for (line, _), weight in zip(lines, weights, strict=True):
        sums[line.element] = sums.get(line.element, 0) + weight
    return sums


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by an empty line; empty if the page has none.

    Forms and elements named like menus or adverts are left out, unless one holds nearly all
    of the page: then it is a wrapper. Comments always are. Dense regions say where the
    article is. Its text is then read from the smallest element that holds nearly all of
    them, so that short paragraphs and headings between or beside dense ones stay. If an
    ``<article>`` around that element holds as much, it is read instead. Several articles
    that share the text are read together.
    """
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parents = parser.parents
    lines = [(line, BLANK.sub(" ", "".join(line.text)).strip()) for line in parser.lines]
    out = within(parents, {k for k, kind in enumerate(parser.asides) if kind == "comments"})
    lines = [(line, text) for line, text in lines if not out[line.element]]
    plain = held(parents, by_element(lines, [max(0, len(text) - line.linked) for line, text in lines]))
    out = within(parents, {k for k, kind in enumerate(parser.asides) if kind == "aside" and plain[k] < MAIN_SHARE * max(plain[0], 1)})
    lines = [(line, text) for line, text in lines if not out[line.element]]
    if not lines:
        return ""
    dense = content_lines([max(0, len(text) - line.linked) / line.tags for line, text in lines])
    weight = held(parents, by_element(lines, [len(text) * chosen for (_, text), chosen in zip(lines, dense, strict=True)]))
    # Elements that hold so much lie inside each other; later ones are further in.
    regions = [k for k, w in enumerate(weight) if w >= MAIN_SHARE * weight[0]]
    holder = min((k for k in regions if parser.kinds[k] == "article"), default=max(regions))
    inside = within(parents, {holder})
    return "\n\n".join(text for line, text in lines if inside[line.element])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages (page_id, url, html)``.

    A null or empty page has an empty text. Broken markup is read as far as it makes sense.
    Repeated rows and nulls in other columns stay as they are; more columns are dropped.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py() or "") for html in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
