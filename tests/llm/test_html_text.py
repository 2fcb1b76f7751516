import time

import pytest

from cartlens.llm.html_text import extract_text, main_text

# Invented pages.
SHOP = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>The Daily</h1></header><div class="cookie-notice"><p>We use cookies, lots, of, them, everywhere, always.</p></div>
<ul class="main-menu"><li><a href=x>Home</a><li><a href=y>News</a></ul>
<div id=content>%s</div>
<div><a href=1>Read this</a> <a href=2>And this, too</a></div>
<section id="comments"><p>I, for one, do, not, agree, with, any, of, this.</p></section>
<form><p>Your mail</p><input name=q></form><script>document.write("<p>x</p>")</script><footer>&copy; 2025</footer></body></html>"""


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<h1>Head &amp; line</h1><p>First <b>bo</b>ld,<br>next\n\t &lt;line&gt;</p><p>Second.", "Head & line\n\nFirst bold, next <line>\n\nSecond."),
        ("<p>One<p><b>Two<p>Three</b> and on</p>Loose", "One\n\nTwo\n\nThree and on\n\nLoose"),
        ("<h2>Table</h2><table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul>", "Table\n\na\n\nb\n\nc\n\nx\n\ny"),
        ("<article><header><h1>Mine</h1></header><section><p>Short.</p></section><section><p>Long, long, long, long.</p></section></article>", "Mine\n\nShort.\n\nLong, long, long, long."),
        ("<p>Before</p><div class='ad'>Buy, buy, buy</div><aside>Also</aside><!-- <p>no</p> --><p>After</p>", "Before\n\nAfter"),
        ("<p>5 < 6 &#x2014; &eacute;&nbsp;!</p>", "5 < 6 — é !"),
        ("", ""),
    ],
)
def test_article_of_a_page(inside, text):
    assert main_text(SHOP % inside) == text


@pytest.mark.parametrize("page", [None, "", " \n", "<", "<p", "</p></p>", "<!--", "<script>x", "<div class='", "<nav>only a menu</nav>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<")


def test_broken_pages_take_no_longer():
    began = time.monotonic()
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<b><p>x" * 20_000).count("x") == 20_000
    assert len(main_text("<p>" + "word, " * 500_000)) == 2_999_999
    assert time.monotonic() - began < 60


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old", "u"), (1, "<p>a</p>", "old", "u"), (None, None, None, None)], "id long, html string, text string, url string")
    found = extract_text(pages)
    assert found.columns == ["id", "url", "text"]
    assert sorted(tuple(r) for r in found.filter("id = 1").collect()) == [(1, "u", "a")] * 2
    assert [r.text for r in found.filter("id IS NULL").collect()] == [""]
    assert extract_text(pages.filter("false")).count() == 0
    assert extract_text(pages.select("id", "text"), "text").first().text == "old"
