"""Which parts of a page belong to its article, by its markup."""

import pytest

from starmart.llm import webpage

COSTS = dict.fromkeys(("p", "/p", "div", "/div", "article", "/article", "main", "/main", "section", "/section"), 0.1)
BODY = "one two three four five six seven eight nine ten"


@pytest.mark.parametrize("before", [
    "<select>" + "<option>Land" * 300 + "</select>",
    "<nav><dl>" + "<dt>a<dd>b" * 300 + "</dl></nav>",
    "<table><tr><td class=ad>buy<td>" + "<b>" * 300 + "</table>"])
def test_elements_without_end_tags_end_with_their_parent(before):
    assert webpage.main_text(f"{before}<p>{BODY}</p>", COSTS) == BODY


def test_a_cell_ends_the_one_before():
    assert webpage.main_text(f"<table><tr><td class=ad><p>buy<td>{BODY}</table>", COSTS) == BODY


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar"><p>{BODY}</p></div>',
    f'<main class="no-sidebar"><p>{BODY}</p></main>',
    f'<div class="promo"><article><p>{BODY}</p></article></div>',
    f'<form><main><p>{BODY}</p></main></form>',
    f'<article><section id="related-work"><p>{BODY}</p></section></article>',
    f'<article><section id="search"><p>{BODY}</p></section></article>'])
def test_names_that_do_not_set_the_article_aside(page):
    assert webpage.main_text(page, COSTS) == BODY


@pytest.mark.parametrize("name", ['class="post ad"', 'class="comment-list"', "id=comments", 'role="search"', 'class="site-footer"'])
def test_names_that_set_their_element_aside(name):
    page = f"<article><p>{BODY}</p></article><div {name}><article><p>{BODY}</p></article></div>"
    assert webpage.main_text(page, COSTS) == BODY
