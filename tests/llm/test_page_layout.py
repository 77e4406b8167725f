"""Rendering of preformatted text and tables, on made-up pages."""

from __future__ import annotations

import random

import pytest
from podium.llm import html


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<pre><span>x = 1</span>\n<span>y = 2</span></pre>", "x = 1\ny = 2"),
        ("a<pre>\n  if x:\n\n    y  z\n</pre>b", "a\n\n  if x:\n\n    y  z\n\nb"),
        ("<pre>a\r\n<b>b</b> c\n\n</pre><pre>\n</pre>", "a\nb c"),
        ("<table><tr><td><p>First para.<ul><li>one<li>two</ul><p>Second para.<td>side<br>by side<tr><td>x<td>y</table>",
         "First para.   side\n- one         by side\n- two\nSecond para.\nx             y"),
        ("<table><tr><td colspan=2>both columns<td>c<tr><td>a<td>b<td>d</table>", "both columns  c\na  b  d"),
        ("<table><tr><td rowspan=2>tall<td>a<tr><td>b<tr><td>c<td>d</table>", "tall  a\n      b\nc     d"),
        ("<table><tr><td>menu<td><p>" + "An article of many words. " * 3 + "<p>Its end.</table>", "menu\n" + ("An article of many words. " * 3).strip() + "\n\nIts end."),
        ("<table><tr><td><table><tr><td>in<td>side</table><td>out</table>", "in  side  out"),
        ("<table><tr><td colspan=x rowspan=-1>a<td colspan=999999999>b<td>c</table>", "a  b  c"),
    ],
)
def test_layout(page, text):
    assert html.render(page) == text


def test_tables_line_up_like_a_grid():
    """Random tables without spans: every cell stands where a plain padded grid has it."""
    rng = random.Random(4)
    for _ in range(50):
        rows = [["w" * rng.randint(1, 9) for _ in range(4)] for _ in range(rng.randint(1, 6))]
        widths = [max(map(len, column)) for column in zip(*rows)]
        want = "\n".join("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows)
        page = "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) for row in rows) + "</table>"
        assert html.render(page) == want
