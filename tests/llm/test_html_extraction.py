"""Tests for HTML main-text extraction. All pages, notices and comments are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest

from tests.llm.corpora import to_multiset, create_df, generate_text, read_table_rows
from wattledger.llm.html_extraction import extract_main_text, main_text
from wattledger.llm.queries import page_texts

A = generate_text(1, 60)
B = generate_text(2, 45)
C = generate_text(3, 50)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">section {n}</a></li>' for n in range(8))
    + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
ARTICLE_TEXT = f"Title {A} Short. {B}"
COMMENT_HTML = f"<p>{generate_text(4, 150)}</p>"
COMMENT_ARTICLE_HTML = f"<article>{COMMENT_HTML}</article>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENT_HTML}</aside>",
    "unlabelled": f"<div>{LINKS}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>(c) Site {LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>(c) Site</table>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{COMMENT_HTML * 5}</div>',
    "comments as articles": f'<article>{ARTICLE_HTML}<div class="comments">{COMMENT_ARTICLE_HTML * 3}</div></article>',
    "one comment as article": f'<div>{ARTICLE_HTML}</div><div class="comments">{COMMENT_ARTICLE_HTML}</div>',
    "unlabelled comments": f"<div><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 3}</div></div>",
    "unlabelled notices": f"<div>{C[:200]}</div><div>{ARTICLE_HTML}</div><div>{C[:200]}</div><div>{C[:200]}</div>",
    "site title": f"<div><h1>Site</h1><p>All the news</p></div><div>{ARTICLE_HTML}</div>",
    "named wrapper": f'<div class="layout-sidebar"><main>{ARTICLE_HTML}</main><div class="sidebar">{COMMENT_HTML}</div></div>',
    "form wrapper": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
    "cluttered": f'<article>{ARTICLE_HTML}<div class="ad">Buy</div>{LINKS}<form>Join <input></form><p hidden>x</article>',
    "title in header": f"<article><header><h1>Title</h1></header><div><p>{A}<p>Short.<p>{B}</div></article>",
    "title beside": f"<nav>{LINKS}</nav><div><h1>Title</h1><div><p>{A}</p><p>Short.</p><p>{B}</p></div></div>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{A}<br>Short.<br>{B}</div>",
    "split": f'{LINKS}<div class="x"><h1>Title</h1><p>{A}<p>Short.</div><div>{LINKS}</div><div class="x"><p>{B}</div>',
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("plain &amp", "plain &"),
        (
            "<p>un<b>broken</b> <a href='/'>link</a>&nbsp;&lt;p&gt; &#228;\n x</p><p>y",
            "unbroken link <p> ä x y",
        ),
        (
            "<p>a<![bogus[ b ]]>c &#" + "9" * 5000 + ";</div></b><p>1 < 2 <a href='cut",
            "ac � 1 < 2",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<article>{f'<p>{C}</p>' * 5000}</article>", " ".join([C] * 5000)),
    ],
    ids=range(8),
)
def test_handles_edge_case_pages(page, text):
    assert main_text(page) == text


def test_malformed_html_always_returns_a_string():
    rng = random.Random(0)
    fragments = re.findall(r"<[^>]*>|[^<]{1,12}", "".join(LAYOUTS.values())) + [
        "<",
        "<!",
        "<!--",
        "&#",
        "</",
        "<?",
        "<![",
    ]
    for _ in range(300):
        assert isinstance(main_text("".join(rng.choices(fragments, k=60))), str)


def test_preserves_rows_and_overwrites_existing_text_column(spark):
    schema = "page_id bigint, html string, text int"
    pages_df = create_df(
        spark, [(1, ARTICLE_HTML, 5), (1, ARTICLE_HTML, 5), (None, None, None)], schema
    )
    assert to_multiset(
        extract_main_text(pages_df).drop("html").collect()
    ) == to_multiset([(1, ARTICLE_TEXT), (1, ARTICLE_TEXT), (None, "")])
    assert extract_main_text(create_df(spark, [], schema)).collect() == []


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, sample_dir).collect()) == to_multiset(expected)
