"""Parts of a page that are set aside by name, and the best stretch against all stretches."""

import random
from html import unescape

import pytest

from starmart.llm import webpage

COSTS = dict.fromkeys(("p", "/p", "div", "/div", "article", "/article", "header", "/header", "h1", "/h1"), 0.1)
BODY = "one two three four five six seven eight nine ten"


@pytest.mark.parametrize("name", ["header", "site-header", "masthead", "pagination", "alert", "sidebar-left", "ad-slot-1",
                                  "adsbygoogle", "replies", "comment-42"])
def test_page_furniture_before_the_article(name):
    page = f'<div class="{name}"><p>{BODY}</p></div><article><p>{BODY}</p></article>'
    assert webpage.main_text(page, COSTS) == BODY


def test_the_articles_own_header_holds_its_title():
    page = f"<header>Site</header><article><header><h1>Title</h1></header><div class=header>By me</div><p>{BODY}</p></article>"
    assert webpage.main_text(page, COSTS) == f"Title By me {BODY}"


def test_the_best_of_all_stretches():
    draw = random.Random(3)
    parts = ["<p>", "</p>", "<div>", "</div>", "<div class=ad>", "<nav>", "</nav>", "<b>", "</b>", "<br>", "a b", " c ", "d&amp;e f g", "<hr>", "<!-- x -->"]
    costs = {"p": 0.5, "/p": 0.5, "div": 2.0, "/div": 1.5, "b": 0.25, "/b": 0.25, "br": 1.0, "nav": 4.0}
    for _ in range(300):
        page = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        items = [(-costs.get(t, webpage.MOST), " " * (t.lstrip("/") not in webpage.INLINE)) if t else
                 (0, "") if aside else (len(text.split()), unescape(text)) for t, text, _, aside in webpage.tokens(page)]
        stretches = {(a, b): sum(n for n, _ in items[a:b]) for a in range(len(items)) for b in range(a + 1, len(items) + 1)}
        top = max(stretches.values(), default=0)
        texts = {" ".join("".join(t for _, t in items[a:b]).split()) for (a, b), n in stretches.items() if n == top} if top > 0 else {""}
        assert webpage.main_text(page, costs) in texts


def test_empty_table_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{BODY}</p>")] * 3 + [(2, None, None)], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in webpage.page_text_report(pages).collect()) == [(1, BODY, len(BODY))] * 3 + [(2, "", 0)]
    assert webpage.page_text_report(pages.limit(0)).collect() == []
