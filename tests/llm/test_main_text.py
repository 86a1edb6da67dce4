"""Test main text extraction from HTML pages. Inline hosts and pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmix.llm import jobs
from gridmix.llm.html_page import Page
from gridmix.llm.main_text import extract_main_text
from tests.builders import create_dataframe
from tests.compare import physical_plan, rows
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE = prose(1, 40)
TWO = prose(2, 40)
NOISE = prose(3, 30)
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in NOISE.split())

ARTICLES = {
    "blocks, references and white space": (
        "<article><h1>A &amp; B</h1>lead<p>one\n  <b>t</b>wo&nbsp;&#x33;<p> </p><ul><li>x<li>y</ul>"
        "<pre>a\n b</pre>1 < 2<br>&lt;p&gt;</article>",
        "A & B\nlead\none two 3\nx\ny\na b\n1 < 2\n<p>",
    ),
    "what is never shown": (
        f"<title>T</title><STYLE>p{{}}</STYLE><p title='a>b'>{ONE}<script>'</p><p>no'</script>"
        '<!-- <p>no --><span hidden>no</span><svg><text>no</text></svg><i style="display: none">no',
        ONE,
    ),
    "furniture around and inside": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div id='cookieNotice'>{NOISE}</div>"
        f"<main><article><header><h1>Title</h1><p>By someone</header><p>{ONE}</p>"
        f"<div class='ad-slot'>{NOISE}</div><p>{TWO}<form><p>{NOISE}</form><ul>{LINKS}</ul>"
        f"<footer>Tags</footer></article><section class='comments'><article>{NOISE * 9}</article>"
        f"</section></main><aside>{NOISE * 9}</aside>",
        f"Title\n{ONE}\n{TWO}",
    ),
    "no telling names": (
        f"<div class=a>{LINKS}</div><div class=b><div class=c><h1>Title</h1><div class=d><p>{ONE}"
        f"<p>{TWO}</div></div><div class=e>{f'<div><p>{NOISE}</div>' * 4}</div></div>",
        f"Title\n{ONE}\n{TWO}",
    ),
    "a table for layout": (
        f"<table><tr><td>{LINKS}<td><p>{ONE}<table><tr><td>1<td>2</table><p>{TWO}<td>{NOISE}",
        f"{ONE}\n1\n2\n{TWO}",
    ),
    "a wrapper for every paragraph": (
        f"<div>{NOISE}</div><div>{f'<div class=text><p>{ONE}</p></div>' * 2}</div>",
        f"{ONE}\n{ONE}",
    ),
    "chapters, links and a misleading wrapper": (
        f"<form><div class='sidebar-layout'><div><h1>Title</h1><section>{ONE}</section>"
        f"<section><p><a href=x>source</a><p>{TWO}</section></div></div></form>",
        f"Title\n{ONE}\nsource\n{TWO}",
    ),
    "replies within the article, under a class that tells a state": (
        f"<div class=page-with-sidebar><article><p>{ONE}<article>{NOISE}</article></article></div>",
        ONE,
    ),
    "nothing but furniture": (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
    "endless nesting": ("<article>" + "<div><b>x" * 5000, "\n".join("x" * 5000)),
}


def extract_best_candidate_text(markup: str) -> str:
    page = Page(markup)
    container = page.best_container()
    return "" if container is None else page.text(container)


@pytest.mark.parametrize("name", ARTICLES)
def test_extracts_article_from_single_page(name):
    markup, expected = ARTICLES[name]
    assert extract_best_candidate_text(markup) == expected


HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<p>",
    "</p>",
    "<div ",
    "</div>",
    "<td>",
    "<a href=",
    '"',
    "<!--",
    "x ",
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(markup):
    text = extract_best_candidate_text(markup)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_per_host_vote_selects_article_over_longer_comments(spark):
    def make_page(post_id: int, article: str, comment: str) -> str:
        return f"<div class='post-{post_id}'><p>{article}</div><div class='x'><p>{comment}</div>"

    markups = [make_page(n, prose(n, 80), NOISE) for n in range(4)]
    markups += [
        make_page(4, "Short.", NOISE),
        make_page(5, "", NOISE),
        f"<section>{ONE}</section>",
    ]
    urls = [f"https://{prefix}Blog.invalid:80/a" for prefix in ["", "www.", "me@"] * 3]
    pages = [(n, url, markup) for n, (url, markup) in enumerate(zip(urls, markups))]
    pages.append((7, "https://other.invalid/", markups[4]))
    actual = extract_main_text(create_dataframe(spark, PAGES_SCHEMA, pages))
    expected = [*(prose(n, 80) for n in range(4)), "Short.", "", ONE, NOISE]
    assert [text for *_, text in rows(actual)] == expected
    assert "Exchange hashpartitioning" not in physical_plan(actual)


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose("long", 100_000)
    pages = [
        (1, None, "<p>a"),
        (2, "no url", None),
        (3, "//x", ""),
        *[(None, "//x", long_text)] * 2,
    ]
    actual = extract_main_text(
        with_conflicting_columns(create_dataframe(spark, PAGES_SCHEMA, pages))
    )
    assert rows(actual) == [(1, None, "a"), (2, "no url", ""), *pages[2:]]
    assert rows(extract_main_text(create_dataframe(spark, PAGES_SCHEMA, []))) == []


def test_page_texts_job_matches_article_element_text(spark, medium_data):
    expected = []
    for page_id, url, markup in rows(
        jobs.read_corpus_table(spark, medium_data, "pages")
    ):
        blocks = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(jobs.page_texts(spark, medium_data)) == expected
