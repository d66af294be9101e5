"""Main text of pages, and tokens attributed to lines."""

from __future__ import annotations

import time

import numpy as np

from tessera.llm.page_text import main_text, page_texts
from tessera.llm.token_attribution import attribute, section_tokens

# A made-up page.
PAGE = """<!DOCTYPE html><title>T</title><body class="has-sidebar"><div id="header">Site</div><nav><a href=x>Home</a></nav>
<div class="widget wrap"><div class=content><h1>Fish &amp; chips</h1><div class=part><p>Some  long text<br>for the article,
really a long one.<p>More.</div><div class=part><p>The second part goes on &lt;here&gt;.</p></div></div>
<div class="comments"><p>I disagree with this text very much, it is long and dull.</p></div></div>
<form>Search</form><script>var t = "</p>";</script><footer>&copy; 2020</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == ("Fish & chips\n\nSome long text for the article, really a long one.\n\nMore.\n\n"
                               "The second part goes on <here>.")


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("no markup") == "no markup"
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_unclosed_tags_take_time_in_proportion():
    start = time.process_time()
    assert main_text("<div><i>" + "<b></i>" * 150_000 + "text") == "text"
    assert main_text("<i><div>" + "<b></i>" * 150_000 + "text") == "text"
    assert time.process_time() - start < 60


def test_formulas_stay():
    article = f"<article><p>{'The area of a circle of radius r is known. ' * 5}<math><mi>A</mi><mo>=</mo><mn>3</mn></math> it says.</p></article>"
    assert "A=3 it says." in main_text(f"<body><nav>menu</nav>{article}</body>")


def test_a_menu_of_dishes_stays_and_a_menu_of_links_goes():
    dishes = '<div class="menu"><p>Soup of the day, 4 euros</p><p>Bread with <a href="/oil">oil</a></p></div>'
    links = '<div class="menu"><a href="/">Home</a> <a href="/all">All places</a></div>'
    page = f"<body>{links}<article><p>We ate here twice, and it was good.</p>{dishes}{links}</article></body>"
    assert main_text(page) == "We ate here twice, and it was good.\n\nSoup of the day, 4 euros\n\nBread with oil"


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    rows = page_texts(pages).collect()
    assert [(r.page_id, r.n_chars) for r in rows] == [(1, len(main_text(PAGE))), (2, 0), (2, 0)]
    assert page_texts(pages.where("page_id < 0")).count() == 0


def test_tokens_over_a_border_follow_the_rule():
    ends, starts = np.array([2, 7, 9]), np.array([0, 4, 8])
    assert attribute(ends, starts, "first").tolist() == [2, 1, 0]
    assert attribute(ends, starts, "last").tolist() == [1, 1, 1]
    assert attribute(ends, starts, "most").tolist() == [1, 2, 0]


def test_line_tokens_add_up(spark):
    texts = ["one line", "zwei Zeilen für\nTokens\n\n  end", "", None, "\n", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = section_tokens(docs).collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert [r.n_chars for r in own] == [len(x) for x in (text or "").splitlines(keepends=True)] or [0]
    assert {r.doc_id for r in rows if r.n_tokens} == {0, 1, 4, 5}
