"""Tests for article extraction across page layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import queries
from muster.llm.main_text import extract_main_text, extract_page_text
from muster.runtime.frames import create_small_dataframe
from tests.llm.corpus import to_multiset, generate_text
from tests.support import get_physical_plan, read_pandas


def generate_sentences(count, seed):
    return " ".join(
        f"{generate_text(6, seed + n)}, {generate_text(7, -seed - n)}."
        for n in range(count)
    )


A, B, C = (generate_sentences(3, seed) for seed in (10, 20, 30))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}<p>Short.<ul><li>one<li>two</ul><p>{C}</p>"
EXPECTED_TEXT = f"Title {A} Part {B} Short. one two {C}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a></li>' for n in range(12))
    + "</ul>"
)
NOTICE = generate_sentences(1, 40)
CHATTER = generate_sentences(9, 50)
COMMENTS_HTML = "".join(
    f"<div><div>user{n}</div><p>{generate_sentences(2, 60 + n)}</p></div>"
    for n in range(9)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NOTICE}</header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article></main><aside><p>{CHATTER}</p></aside><footer>{NOTICE}</footer>",
    "named boxes": f'<div class="page has-sidebar"><div id="topMenu">{LINKS_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div id="comments"><p>{CHATTER}<p>{CHATTER}</div></div>',
    "meaningless classes": f'<div class="x1">{LINKS_HTML}</div><div class="x2">{NOTICE}</div>'
    f'<div class="x3">{ARTICLE_HTML}</div><div class="x4">{COMMENTS_HTML}</div><div class="x5">{NOTICE}</div>',
    "bare boxes": f"<div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div><p>{NOTICE}<p>{NOTICE}</div></div>",
    "table": f"<table><tr><td colspan=3>{NOTICE}<tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{NOTICE}</table>",
    "in a form": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div>{LINKS_HTML}</div></form>',
    "inserts": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f'<div class="q7">{NOTICE}</div><script>a="<p>x</p>"</script><h2>'
    )
    + f"<form><p>{NOTICE}</form><p hidden>{A}</p><div>{LINKS_HTML}</div><div>{COMMENTS_HTML}</div></article>",
    "sections": f"<div>{NOTICE}</div><article><header><h1>Title</h1></header><section><p>{A}</p>"
    f"</section><section><h2>Part</h2><p>{B}<p>Short.<ol><li>one<li>two</ol>"
    f"<p>{C}</section></article>",
    "title apart": f'<div class="a"><div class="b"><h1>Title</h1></div><div class="c">{ARTICLE_HTML[14:]}'
    f'</div></div><div class="d"><p>{NOTICE}</p></div>',
    "line breaks": f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{A}<br><br>Part<br>{B}<br>Short.<br>one"
    f"<br>two<hr>{C}</div><div>{NOTICE}</div>",
    "a box per paragraph": f'<div class="a">{NOTICE}</div><div class="b"><h1>Title</h1>'
    + "".join(
        f'<div class="c">{paragraph}</div>'
        for paragraph in (A, "Part", B, "Short. one two", C)
    )
    + f'</div><div class="d">{LINKS_HTML}</div>',
    "remarks as articles": f"<main><article>{ARTICLE_HTML}</article><section>"
    + f"<article><p>{CHATTER}</p></article>" * 4
    + "</section></main>",
    "split by an advert": "<main><div>"
    + ARTICLE_HTML.replace("<h2>", f"</div><div class=ad>{NOTICE}</div><div><h2>")
    + f"</div><div>{LINKS_HTML}</div></main><div><p>{NOTICE}<p>{NOTICE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style></head>"
    assert (
        extract_page_text(f"{head}<body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "outer, second_box, ending",
    [
        ("main", "div", (C, A)),
        ("main", "div", ("Short.", "End.")),
        ("main", "div class=x", (C, A)),
        ("div", "div", (C, A)),
    ],
)
def test_keeps_all_parts_of_split_article(outer, second_box, ending):
    page = (
        f"<{outer}><div><p>{A}<p>{B}</div><div class=ad>{NOTICE}</div>"
        f"<{second_box}><p>{ending[0]}<p>{ending[1]}</div></{outer}><div>{NOTICE}</div>"
    )
    assert extract_page_text(page) == " ".join([A, B, *ending])


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n\tch<b>ip</b>s,&#32;<a>caf&eacute;</a> &lt;b&gt;.<!-- no --></p>"
    assert extract_page_text(page) == "Fish & chips, café <b>."


def test_page_without_article_returns_empty_string():
    assert (
        extract_page_text(
            f"{LINKS_HTML}<div class=ad>{NOTICE}</div><article></article><footer>{A}"
        )
        == ""
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + A) == A
    assert extract_page_text(f"<p><b>{A}<br>" * 20_000) == " ".join([A] * 20_000)


HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <a> <li> <td> <h1> <![ <!-- <? &# & x , <svg/> <article>"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " ", "9" * 5_000])).map("".join)
)
def test_malformed_html_does_not_raise(page):
    assert extract_page_text(page) == " ".join(extract_page_text(page).split())


def test_page_articles_query_returns_article_element_text(spark, medium_tables):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    result_df = queries.page_articles(spark, medium_tables)
    pages = read_pandas(medium_tables, "pages").itertuples(index=False)
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, "old"),
        (1, "", None),
        (2, "plain", "old"),
        (2, "plain", "old"),
    ]
    pages = create_small_dataframe(
        spark, rows, "page_id BIGINT, html STRING, text STRING"
    )
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        [(None, ""), (1, ""), (2, "plain"), (2, "plain")]
    )
    assert extract_main_text(pages.limit(0)).collect() == []
