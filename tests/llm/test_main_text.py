"""Test main text extraction on synthetic HTML pages with known article content."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import queries
from tallymark.llm.main_text import extract, extract_main_text
from tests.llm.corpora import LONG_TEXT, documents, random_text
from tests.support import assert_same_rows, rows_of, read_table_rows

PARAGRAPHS = [
    f"{random_text(seed, 25)}, {random_text(50 + seed, 15)}." for seed in range(4)
] + ["Short."]
OTHER_PARAGRAPHS = [
    f"<p>{random_text(100 + seed, 30)}, {random_text(150 + seed, 20)}, more.</p>"
    for seed in range(12)
]
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{seed}">{random_text(seed, 3)}</a>' for seed in range(8))
    + "</ul>"
)

ARTICLE_TEMPLATES = {
    "article": "<article><h1>Title</h1>{0}{1}{inside}{2}{3}{4}</article>",
    "own header": "<main><article><header><h1>Title</h1><p>By me</header>{0}{1}{inside}{2}{3}{4}</article></main>",
    "sections": "<article><h1>Title</h1><section>{0}{1}{2}</section>{inside}<section>{3}{4}</section></article>",
    "named": '<div class="post has-comments"><h1>Title</h1><div class="post-body">{0}{1}{inside}{2}{3}{4}</div></div>',
    "nameless": "<div><h1>Title</h1>{0}{1}{inside}{2}{3}{4}</div>",
    "coded": '<b><div class="c2"><h1>Title</h1>{0}</b>{1}{inside}{2}{3}{4}</div>',
    "parts": '<div><h1>Title</h1><div class="part">{0}{1}{2}{3}</div>{inside}<div class="part">{4}</div></div>',
    "table": "<table><tr><td><h1>Title</h1>{0}{1}{inside}{2}{3}{4}<td class=sidebar>"
    + OTHER_PARAGRAPHS[0]
    + "</table>",
    "whole-page form": "<form><div id=content><h1>Title</h1>{0}{1}{inside}{2}{3}{4}</div></form>",
    "deep header": "<article><header><div><h1>Title</h1></div><p>By me</header>{0}{1}{inside}{2}{3}{4}</article>",
    "topics": '<article class="post tag-social comments-open"><h2>Title</h2>{0}{1}{inside}{2}{3}{4}</article>',
}
INLINE_BOILERPLATE = (
    '<div class="ad-slot">Buy this, and that</div><script>var end = "</p></article>";</script><!-- <p>gone</p> -->'
    f"<form><label>Mail</label><input><button>Send</button></form><aside>{OTHER_PARAGRAPHS[1]}</aside><p hidden>Unseen</p>{LINK_LIST_HTML}"
    "<div class=adbox>Buy</div><a class=ad href=/shop/>Shop</a><cookie-bar>Agree</cookie-bar><noframes>Old</noframes>"
)
PAGE_TEMPLATES = {
    "bare": "{}",
    "tags": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav>{{}}<aside>{OTHER_PARAGRAPHS[2]}</aside><footer>{OTHER_PARAGRAPHS[3]}</footer>",
    "names": f'<div id="cookieNotice">{OTHER_PARAGRAPHS[4]}</div>{{}}<section class="comments">{"".join(OTHER_PARAGRAPHS)}</section>',
    "no hints": f'<div class="c1">{OTHER_PARAGRAPHS[0]}</div>{{}}<div class="c3"><div>{"</div><div>".join(OTHER_PARAGRAPHS[:6])}</div></div>',
    "links": f"<div>{LINK_LIST_HTML}</div><div>{{}}</div><div>{LINK_LIST_HTML}</div><div>© Somebody</div>",
}


@pytest.mark.parametrize("article", ARTICLE_TEMPLATES)
@pytest.mark.parametrize("surrounding", PAGE_TEMPLATES)
def test_extracts_article_without_boilerplate(article, surrounding):
    body = ARTICLE_TEMPLATES[article].format(
        *(f"<p>{text}</p>" for text in PARAGRAPHS), inside=INLINE_BOILERPLATE
    )
    page = f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{PAGE_TEMPLATES[surrounding].format(body)}"
    assert extract(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        ('<h2 id="related-work">Related work</h2><p>a', ["Related work", "a"]),
        (
            '<section id="social-life"><h2>Social life</h2><p>a</section>',
            ["Social life", "a"],
        ),
        (
            '<section><header><h2 class="part-header">Part</h2><p>By me</header><p>a</section>',
            ["Part", "a"],
        ),
        (
            "<table><tr class=header><th>a<th>b<tr><td>1<td>2</table>",
            ["a", "b", "1", "2"],
        ),
        ("<p>Write <code>x <span class=comment># so</span></code>", ["Write x # so"]),
        (
            "<h2>Comments</h2><p>They start with a hash.",
            ["Comments", "They start with a hash."],
        ),
        (
            f"<section><h2>Comments</h2><article>{OTHER_PARAGRAPHS[0]}</article><article>{OTHER_PARAGRAPHS[1]}</article></section>",
            [],
        ),
        (
            f"<h2>2 replies to Title</h2>{OTHER_PARAGRAPHS[0]}<h3>Somebody</h3>{OTHER_PARAGRAPHS[1]}<h2>Notes</h2><p>a",
            ["Notes", "a"],
        ),
        (
            f"<ol class=commentlist><li>{OTHER_PARAGRAPHS[0]}</ol><div id=rightsidebar>{OTHER_PARAGRAPHS[1]}</div>",
            [],
        ),
        (
            '<section id="cookie-notice"><h2>Cookie notice</h2><p>Agree</section><p class=commentary>a',
            ["a"],
        ),
    ],
    ids=range(10),
)
def test_distinguishes_article_content_from_similar_boilerplate(part, blocks):
    page = f"<article><h1>Title</h1><p>{PARAGRAPHS[0]}</p>{part}</article>"
    assert extract(page).split("\n") == ["Title", PARAGRAPHS[0], *blocks]


def test_keeps_article_inside_wrapper_with_sidebar_class_name():
    article = (
        "<div><h2>Title</h2>" + "".join(f"<p>{text}" for text in PARAGRAPHS) + "</div>"
    )
    page = f'<div class="content-sidebar-wrap">{article}<div class="sidebar">{OTHER_PARAGRAPHS[0]}</div></div>'
    assert extract(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("Just  text", "Just text"),
        ("<p>a &amp; b &lt;i&gt; &#233;&#x20AC; &amp;amp;</p>", "a & b <i> é€ &amp;"),
        (
            "<P> one\n\t two <B>th</B>ree<p><b>open<br>next<p>last",
            "one two three\nopen\nnext\nlast",
        ),
        (
            "<article><p>See <a href=x>this</a>.<ul><li>a<li>b</ul><blockquote>c</article>",
            "See this.\na\nb\nc",
        ),
        (
            "<article><p>be<script>x</script>fore</i></span> <img alt='a > b'>after</article>",
            "before after",
        ),
        (
            "<article><p><a href=x>open link<p>Plain text follows it.</article>",
            "open link\nPlain text follows it.",
        ),
        ("<p>one</p><![if old]><![oddity]><p>two</p>", "one\ntwo"),
        (f"<nav>{LINK_LIST_HTML}</nav><div class=ad>Buy</div><footer>Bye</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<p>1 < 2 &#0000000065; &#" + "9" * 5000 + "; cut <a hre",
            "1 < 2 A \ufffd cut",
        ),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(page, text):
    assert extract(page) == text


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!--", '<a x="', "</", "<script>", "<i x= "]
)
def test_parses_pathological_html_within_time_limit(unfinished):
    start_time = time.process_time()
    assert extract("<p>Text" + unfinished * 50_000) == "Text"
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <h2> <b> </b> <td> <tr> <header> <!-- < & x".split()
        )
    )
)
def test_malformed_html_yields_non_empty_normalised_blocks(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, f"<p>{LONG_TEXT}"),
    ]
    pages = documents(spark, rows, "page_id long, html string")
    expected = [
        {"page_id": page_id, "text": (page or "")[3:]} for page_id, page in rows
    ]
    assert_same_rows(
        rows_of(pages.select("page_id", extract_main_text().alias("text"))), expected
    )
    assert not pages.filter("false").select(extract_main_text()).collect()


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    def build_expected_row(page):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", inner_html)
                ),
            )
        )
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    result = queries.html_extraction(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert_same_rows(
        rows_of(result), map(build_expected_row, read_table_rows(sample_dir, "pages"))
    )
