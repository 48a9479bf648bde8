"""Main text of made-up web pages in several layouts, and odd rows."""

from __future__ import annotations

import pytest

from storeledger.llm.main_text import main_text, main_texts

LONG = "The river rose for three days and the lower town was under water by the evening of the fourth."
MENU = '<ul class="menu"><li><a href="/a">News</a></li><li><a href="/b">Sport and weather</a></li></ul>'

LAYOUTS = {
    "article with furniture inside": (
        f"<body><header><h2>The Paper</h2><p>{LONG}</p></header><nav>{MENU}</nav><article><header><h1>Flood &amp; rain</h1>"
        f"<p>By A. Writer</p></header><p>{LONG}<p>Yes.<aside>Read more</aside><div class='advert-box'>{LONG}</div>"
        f"<blockquote>It  came\n fast</blockquote><form><p>Your mail</p></form></article>"
        f"<section id='comments'><article><p>{LONG}</p></article></section><footer>(c)</footer></body>",
        ["Flood & rain", LONG, "Yes.", "It came fast"]),
    "plain divs": (
        f"<div id=top>{MENU}</div><div><a href=x>Home</a> <a href=y>Shop</a></div><h1>Flood</h1><div class=story><p>{LONG}</p><p>So.</p>"
        f"<p>{LONG}<br>End</p></div><div class=sidebar><p>{LONG}</p></div><div class='cookieNotice'>{LONG}</div>",
        ["Flood", LONG, "So.", LONG + " End"]),
    "two regions in main": (
        f"<main class='has-sidebar'><section><p>{LONG}</p></section><section><p>Short one</p></section></main><p>Outside</p>",
        [LONG, "Short one"]),
    "table and list items without end tags": (
        f"<article><p>{LONG}<ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>",
        [LONG, "one", "two", "a", "b"]),
    "script with markup": (
        f"<article><script>var t='</p><p>no';</script><p>{LONG}</p><!-- <p>no</p> --><style>p{{}}</style></article>", [LONG]),
    "text alone": ("  just &lt;text&gt; ", ["just <text>"]),
    "stray and unclosed tags": (f"</div></p><article><b><p>{LONG}<i>", [LONG]),
    "menu alone": (f"<nav>{MENU}</nav>", []),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    html, blocks = LAYOUTS[layout]
    assert main_text(html) == "\n".join(blocks)


def test_very_long_and_deeply_nested_pages():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>").count("\n") == 19_999
    assert main_text("<div>" * 20_000 + LONG) == LONG


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "", "y"), (2, f"<p>{LONG}", None), (2, f"<p>{LONG}", None), (None, "<p>a", "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    got = sorted(main_texts(pages).collect(), key=str)
    assert got == sorted([(1, ""), (2, ""), (2, LONG), (2, LONG), (None, "a")], key=str)
    empty = main_texts(pages.where("false"))
    assert empty.columns == ["page_id", "text"] and not empty.count()
