"""Rendering of HTML pages as plain text that keeps the layout.

A page is read into open elements, with the end tags that authors may leave out
put in. Everything a browser would show is written: blocks on lines of their
own, list items with their marks, and table cells side by side in aligned
columns, each with its own lines. Cells that hold whole articles, as in pages laid
out with tables, follow each other instead.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
# Parts of drawings and formulas that browsers don't show.
DRAWN_UNSEEN = frozenset("desc metadata defs symbol annotation annotation-xml".split())
# Any other start tag ends the head.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Blocks set off by a blank line, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset".split())
BLOCKS = SPACED | frozenset(
    "address article aside body center dd details dialog div dt figcaption footer form header hgroup hr html legend "
    "li main menu nav option section summary caption tr".split()
)
# A start tag ends these open elements, unless one of the limits lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
P_LIMITS = {"td", "th", "caption", "button", "table", "li", "dd"}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
# Cells wider than this don't widen their column: layout tables hold whole articles.
MAX_COLUMN = 40
# Browsers let no cell take more columns and rows.
MAX_ACROSS, MAX_DOWN = 1000, 65534


class Lines:
    """Text under construction: white space collapses, blocks ask for line breaks before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.gap = False
        self.prefix = ""
        self.held = 0  # line breaks of preformatted text that count if more of it follows

    def block(self, spaced: bool) -> None:
        self.breaks = max(self.breaks, 2 if spaced else 1)
        self.gap, self.held = False, 0

    def line_break(self) -> None:
        self.breaks = self.breaks + 1 if self.breaks else 1
        self.gap = False

    def put(self, text: str) -> None:
        if self.breaks:
            if self.parts:
                self.parts.append("\n" * self.breaks)
        elif self.gap and self.parts:
            self.parts.append(" ")
        self.breaks, self.gap = 0, False
        self.parts.append(self.prefix + text)
        self.prefix = ""

    def flow(self, text: str) -> None:
        words = SPACE.sub(" ", text)
        if words.startswith(" "):
            self.gap = True
        if words.strip(" "):
            self.put(words.strip(" "))
            self.gap = words.endswith(" ")

    def keep(self, text: str) -> None:
        """Preformatted text, but for line breaks at the beginning and end of its block."""
        body = text.rstrip("\n")
        if not body:
            self.held += len(text) if self.parts and not self.breaks else 0
            return
        if self.breaks or not self.parts:
            self.put(body.lstrip("\n"))
        else:
            self.parts.append("\n" * self.held + body)
        self.held, self.gap = len(text) - len(body), False

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Cell:
    """A table cell and how many columns and rows it takes."""

    text: str
    across: int
    down: int

    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip()]


def span(value: str | None, most: int) -> int:
    """An attribute as a number from 1 to most; 1 if it isn't one."""
    value = (value or "").strip()
    return min(max(int(value), 1), most) if value.isascii() and value.isdigit() and len(value) < 9 else 1


def in_columns(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Every cell with its first column, beside the cells that reach down from rows above."""
    placed, taken = [], {}
    for row in rows:
        at, cells, below = 0, [], {}
        for cell in row:
            while at in taken:
                at += 1
            cells.append((at, cell))
            if cell.down > 1:
                below |= dict.fromkeys(range(at, at + cell.across), cell.down - 1)
            at += cell.across
        taken = {column: left - 1 for column, left in taken.items() if left > 1} | below
        placed.append(cells)
    return placed


def aligned(rows: list[list[Cell]]) -> str:
    """A table as text: columns two spaces apart, as wide as their widest line."""
    placed = in_columns(rows)
    widths = [0] * max((at + cell.across for cells in placed for at, cell in cells), default=0)
    for at, cell in (x for cells in placed for x in cells):
        if cell.across == 1:
            widths[at] = max([widths[at], *(len(line) for line in cell.lines() if len(line) <= MAX_COLUMN)])
    starts = [0, *accumulate(w + 2 if w else 0 for w in widths)]
    out = []
    for cells in placed:
        blocks = [(at, cell.lines()) for at, cell in cells]
        if any(len(lines) > 1 and max(map(len, lines)) > MAX_COLUMN for _, lines in blocks):
            out += [cell.text for _, cell in cells if cell.text]
            continue
        for i in range(max((len(lines) for _, lines in blocks), default=0)):
            line = ""
            for at, lines in blocks:
                if i < len(lines):
                    line = (line + "  " if line else "").ljust(starts[at]) + lines[i]
            out.append(line.rstrip())
    return "\n".join(out)


class Renderer(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.inside: Counter[str] = Counter()  # how many elements of each kind are open
        self.unseen = 0  # depth at which the outermost unseen element stands, 0 if there is none
        self.out = [Lines()]  # the page, then one for each table cell that is open
        self.tables: list[list[list[Cell]]] = []
        self.spans: list[tuple[int, int]] = []  # of each open cell
        self.lists: list[int | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS:
            self.end_implied(*ENDS[tag])
        if tag in BLOCKS and self.inside["p"]:
            self.end_implied({"p"}, P_LIMITS)
        if tag in VOID:
            if not self.unseen and tag in ("br", "hr"):
                self.out[-1].line_break()
            return
        self.open.append(tag)
        self.inside[tag] += 1
        if self.unseen:
            return
        found = dict(attrs)
        if tag in UNSEEN or (tag in DRAWN_UNSEEN and self.drawn()) or "hidden" in found or HIDDEN.search(found.get("style") or ""):
            self.unseen = len(self.open)
            return
        if tag in BLOCKS or (tag == "text" and self.drawn()):
            self.out[-1].block(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol", "menu"):
            start = found.get("start") or ""
            self.lists.append((int(start) if start.isascii() and start.isdigit() and len(start) < 9 else 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            self.out[-1].prefix = "  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.out.append(Lines())
            self.spans.append((span(found.get("colspan"), MAX_ACROSS), span(found.get("rowspan"), MAX_DOWN)))

    def drawn(self) -> bool:
        return self.inside["svg"] > 0 or self.inside["math"] > 0

    def end_head(self) -> None:
        """End a head whose end tag was left out, when something comes that can't stand in it."""
        if self.open and self.open[-1] == "head":
            self.end_innermost()

    def end_innermost(self) -> None:
        tag = self.open.pop()
        self.inside[tag] -= 1
        self.leave(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or not self.inside[tag]:
            return
        limits = {"table"} if tag not in ("table", "body", "html") else set()
        self.end_implied({tag}, limits, first=True)

    def end_implied(self, tags: set[str], limits: set[str], first: bool = False) -> None:
        """End the outermost open element of tags inside the innermost limit (the innermost one if first)."""
        at = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] in tags:
                at = i
                if first:
                    break
            elif self.open[i] in limits:
                break
        while at is not None and len(self.open) > at:
            self.end_innermost()

    def leave(self, tag: str) -> None:
        if self.unseen:
            if len(self.open) < self.unseen:
                self.unseen = 0
            return
        if tag in ("td", "th") and self.tables and len(self.out) > 1:
            cell = Cell(self.out.pop().text(), *self.spans.pop())
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(cell)
            return
        if tag == "table" and self.tables:
            text = aligned(self.tables.pop())
            if text:
                self.out[-1].put(text)
        elif tag in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
        if tag in BLOCKS or (tag == "text" and self.drawn()):
            self.out[-1].block(tag in SPACED and not (tag in ("ul", "ol") and self.lists))

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        if self.unseen:
            return
        if self.inside["pre"] or self.inside["textarea"]:
            self.out[-1].keep(data.replace("\r\n", "\n"))
        else:
            self.out[-1].flow(data)


def render(html: str | None) -> str | None:
    """The visible text of one page; null for null, empty if nothing shows."""
    if html is None:
        return None
    page = Renderer()
    page.feed(html)
    page.close()
    while page.open:
        page.end_innermost()
    return page.out[0].text()


def render_all(html: pd.Series) -> pd.Series:
    return html.map(render)


def extract_text(pages: DataFrame) -> DataFrame:
    """pages with a column text, the visible text of html.

    Every row gives one row. Broken markup is read as far as it can be; an
    input column named text is replaced.
    """
    return pages.withColumn("text", F.pandas_udf(render_all, "string")("html"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page its address and its visible text."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text")
