"""Test main-text extraction on synthetic HTML pages."""

import time

import pytest

from ledgerspark.llm.html_extraction import extract_main_text, extract_page_text
from ledgerspark.llm.outline import outline
from tests.support.frames import assert_same_rows, create_df

PAGE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "host": "int",
    "text": "int",
}
LONG_PARAGRAPH = "A sentence that goes on for a while. " * 8 + "End."


def pages(spark, rows):
    return create_df(spark, PAGE_COLUMNS, [(*row, 1, 1) for row in rows]).repartition(3)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just   text,\n1 < 2", "just text, 1 < 2"),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#xe9; &amp;amp; &nosuch;</p>",
            "a&b <i> éé &amp; &nosuch;",
        ),
        (
            "<p>in<b>li</b>ne<br>next<p> <p>open<li>item<li>item",
            "inline next\nopen\nitem\nitem",
        ),
        (
            '<P title="a>b">x<script>a="</p>"</script>y<!-- <p>z -->z</P><style>p{}</style>',
            "xyz",
        ),
        (
            "<title>t</title><nav>menu</nav><article><h1>H</h1>b</article><footer>f</footer>",
            "H\nb",
        ),
        (
            "<header>site</header><article><header><h1>H</h1></header><p>b</article>",
            "H\nb",
        ),
        (
            '<article>a<div class="ad-slot">buy</div><p hidden>no<p>b <span class=share>s</span>c'
            f'<form>f</form><section id="comments"><article>{LONG_PARAGRAPH}</article></section></article>',
            "a\nb c",
        ),
        (
            f"<article><h1>H</h1><div class=entry-content><p>{LONG_PARAGRAPH}</div></article>",
            f"H\n{LONG_PARAGRAPH}",
        ),
        (
            f"<div><a href=/>{LONG_PARAGRAPH}</a></div><div>short text</div>",
            "short text",
        ),
        (
            f"<form><div id=menu>m</div><div class=content>{LONG_PARAGRAPH}</div></form>",
            LONG_PARAGRAPH,
        ),
        (
            f'<div class="has-sidebar"><div>{LONG_PARAGRAPH}</div><div class=sideBar2 role=banner>s</div>',
            LONG_PARAGRAPH,
        ),
        (
            "<div class=part>one</div><aside>x</aside><div class=part>the rest</div>",
            "one\nthe rest",
        ),
        (
            f"<div class=col-8>{LONG_PARAGRAPH}</div><div class=col-4>at the side</div>",
            LONG_PARAGRAPH,
        ),
        (
            f"<main><div class=x>{LONG_PARAGRAPH}</div><div class=y>{LONG_PARAGRAPH[:150]}</div></main>",
            LONG_PARAGRAPH,
        ),
        (
            f'<h1>H</h1><div class="post comments-open">{LONG_PARAGRAPH}<div><a>more</a></div>',
            f"H\n{LONG_PARAGRAPH}",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table>d</i></div></article>",
            "a\nb\nc\nd",
        ),
        ("<nav>menu</nav><article></article><footer>only furniture</footer>", ""),
        ("<p>&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A�"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_page_text(outline(html), [])[0] == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a ", '<a b="', "<!--", "<script>", "</p>", "<"]
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(outline(f"{unit}x" * 50_000), [])
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("own", "other"),
    [('class="left n{}"', "class=b"), ("class=c1", "class=c2"), ("", "")],
)
def test_host_consensus_selects_short_article_over_longer_sidebar(
    spark, as_if_large, own, other
):
    def build_page(article, sidebar):
        return f"<div {own.format(len(article))}><p>{article}</div><div {other}><p>{sidebar}</div>"

    url = "https://News.example/"
    short_article_page = build_page("Brief.", LONG_PARAGRAPH)
    rows = [
        (i, f"{url}{i}", build_page(LONG_PARAGRAPH[i:], "tip")) for i in range(2, 8)
    ]
    rows += [
        (i, "//news.example/x", f"<section class=c>{LONG_PARAGRAPH}</section>")
        for i in (8, 9)
    ]
    rows += [
        (10, "http://me@news.example:80/", short_article_page),
        (11, None, short_article_page),
    ]
    rows += [
        (12, "http://other.example", short_article_page),
        (13, url, build_page("", LONG_PARAGRAPH)),
    ]
    result_df = extract_main_text(pages(spark, rows)).filter("page_id > 8")
    assert_same_rows(
        result_df.select("page_id", "text", "by_consensus"),
        [
            (9, LONG_PARAGRAPH, True),
            (10, "Brief.", True),
            (11, LONG_PARAGRAPH, False),
            (12, LONG_PARAGRAPH, False),
            (13, "", True),
        ],
    )


def test_handles_edge_case_rows(spark):
    url = "http://a.example/"
    long_page = "<article>" + "<p>😀 b" * 50_000
    rows = [(1, url, None), (2, url, ""), (None, "no url", "<p>x"), (3, url, long_page)]
    assert_same_rows(
        extract_main_text(pages(spark, rows + rows[2:3])).select(
            "page_id", "url", "text", "n_chars"
        ),
        [
            (1, url, "", 0),
            (2, url, "", 0),
            (3, url, "\n".join(["😀 b"] * 50_000), 199_999),
        ]
        + [(None, "no url", "x", 1)] * 2,
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).count() == 0
