"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import pages, generate_text, with_conflicting_columns
from tests.support.rows import read_table, values
from tillcast.llm import queries
from tillcast.llm.html_blocks import FURNITURE, parse_page
from tillcast.llm.main_text import TemplateConfig, extract_main_text
from tillcast.llm.suffix_array import find_repeated_substrings

NOTICE = generate_text("notice", 14)
LEGAL = generate_text("legal", 40)
QUOTE = generate_text("quote", 60)


def make_article_blocks(article_id):
    return [
        generate_text(f"{article_id} {i}", num_words)
        for i, num_words in enumerate((4, 50, 2, 30))
    ]


def make_page_without_semantic_markup(article_id):
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    teaser = generate_text(f"teaser {article_id % 3}", 12)
    blocks = [
        "Home",
        "About us",
        NOTICE,
        *make_article_blocks(article_id),
        teaser,
        f"Page {article_id} {LEGAL}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 6))
def test_suffix_array_matches_brute_force_search(texts, length):
    tokens = [
        token
        for page_id, text in enumerate(texts)
        for token in (*map(ord, text), ~page_id)
    ]
    page_ids = [page_id for page_id, text in enumerate(texts) for _ in f"{text}$"]
    concatenated = "".join(f"{text}$" for text in texts)
    windows = {
        concatenated[start : start + length] for start in range(len(concatenated))
    }
    expected = [
        window for window in windows if sum(window in text for text in texts) >= 2
    ]
    starts = find_repeated_substrings(
        np.array(tokens), np.array(page_ids), length, min_pages=2
    )
    assert sorted(concatenated[start : start + length] for start in starts) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt;\n &#233;&#x20AC;<P>w<b>ho</b>le",
            ["a &amp; <b> é€", "whole"],
        ),
        ("one<br>two<br> <br/>three < four", ["one two", "three < four"]),
        (
            '<script>x="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            ["yes"],
        ),
        (
            "<p class=ad>buy<p>go <span class='shareBar'>no <span>no</span></span>on",
            ["go on"],
        ),
        (
            "<div hidden>no</div><form><p>no</form><div class='has-sidebar head'>yes",
            ["yes"],
        ),
        (
            "<header>no</header><article><header><h1>yes</h1></header><footer>no",
            ["yes"],
        ),
        (
            "<div id=comments><article>no</article></div><h2 id=comments>yes</h2>",
            ["yes"],
        ),
        (
            "<ul><li><a>no</a><li><a>no</ul><p>a <a>link</a> in prose</div></b>",
            ["a link in prose"],
        ),
        (
            "<form><div class=sidebar-left><nav>no</nav><h1>all</h1><p>of it",
            ["all", "of it"],
        ),
        (f"a&#{'9' * 5000};", ["a\ufffd"]),
        ("<div>" * 5000 + "deep" + '<a href="' * 5000, ["deep"]),
    ],
    ids=range(11),
)
def test_parse_page_handles_edge_case_markup(page, expected):
    assert [
        block.text for block in parse_page(page)[1] if block.zone != FURNITURE
    ] == expected


def test_query_extracts_article_text(spark, sample_dir):
    expected = []
    for row in read_table(sample_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    result = queries.main_texts(spark, sample_dir)
    assert values(result, "page_id", "url", "text", "n_chars") == sorted(expected)


@pytest.mark.parametrize("part_pages", [1000, 50])
def test_removes_repeated_boilerplate_regardless_of_host_partitioning(
    spark, part_pages
):
    # Of the 200 articles, 6 contain the offer, just meeting the threshold, and 5 contain the quote.
    extra_blocks = {
        n: generate_text("offer", 20) if n < 6 else QUOTE for n in range(11)
    }

    def make_page(article_id):
        return f"{make_page_without_semantic_markup(article_id)}<div>{extra_blocks.get(article_id, '')}</div>"

    rows = [(n, f"http://Plain.test/{n}", make_page(n % 200)) for n in range(215)]
    rows.append((215, "http://other.test/", f"<div>{LEGAL}</div>"))
    result = extract_main_text(
        pages(spark, rows), TemplateConfig(part_pages=part_pages)
    )
    articles = [
        make_article_blocks(n % 200) + [QUOTE] * (extra_blocks.get(n % 200) == QUOTE)
        for n in range(215)
    ]
    expected_texts = [*map("\n\n".join, articles), LEGAL]
    assert values(result, "page_id", "text") == list(enumerate(expected_texts))


@pytest.mark.parametrize(
    ("copies", "template"),
    [(5000, TemplateConfig(part_pages=50)), (0, TemplateConfig(part_bytes=20))],
)
def test_detects_template_when_no_partition_has_two_distinct_articles(
    spark, copies, template
):
    article_ids = [0, 3, 6, *[0] * copies]
    rows = [
        (n, f"http://a.test/{n}", make_page_without_semantic_markup(article_id))
        for n, article_id in enumerate(article_ids)
    ]
    result = extract_main_text(pages(spark, rows), template)
    expected_texts = [
        "\n\n".join(make_article_blocks(article_id)) for article_id in article_ids
    ]
    assert values(result, "page_id", "text") == list(enumerate(expected_texts))


def test_distinguishes_pages_with_common_prefix_by_full_text(spark):
    bodies = [
        f"{generate_text('lead-in', 12)} {generate_text(seed, 120)}"
        for seed in range(4)
    ]
    bodies.append(f"{bodies[0]} updated")
    html_pages = [
        f"<title>News</title><h1>News</h1><p>{NOTICE}<p>{body}<p>{LEGAL}"
        for body in bodies
    ]
    result = extract_main_text(
        pages(spark, [(n, "http://a.test/", html_pages[n]) for n in range(5)])
    )
    assert values(result, "page_id", "text") == list(enumerate(bodies))


def test_keeps_shared_quotes_and_removes_sitewide_boilerplate(spark):
    def make_article(article_id):
        return [*make_article_blocks(article_id), *[QUOTE] * (article_id < 4)]

    def make_page(article_id):
        blocks = "".join(
            f"<p>{block}</p>" for block in (*make_article(article_id), NOTICE)
        )
        return f"<article>{blocks}</article><div class='comment-list'><p>{generate_text(article_id, 90)}</div>"

    rows = [(n, f"http://marked.test/{n}", make_page(n)) for n in range(10)]
    result = extract_main_text(pages(spark, rows))
    assert values(result, "page_id", "text") == [
        (n, "\n\n".join(make_article(n))) for n in range(10)
    ]


def test_removes_unmarked_comments_and_keeps_later_article_sections(spark):
    def make_page(article_id):
        title, first, _, second = make_article_blocks(article_id)
        sections = (
            f"<div class=a><p>{first}</div><p>{NOTICE}<div class=a><p>{second}</div>"
        )
        comment = f"<div class=b><p>{generate_text(f'reader {article_id}', 20)}</div>"
        return f"<h1>{title}</h1>{sections}<p>{LEGAL}{comment}"

    result = extract_main_text(
        pages(spark, [(n, "http://a.test/", make_page(n)) for n in range(3)])
    )
    expected = [
        (n, "\n\n".join(make_article_blocks(n)[:2] + make_article_blocks(n)[3:]))
        for n in range(3)
    ]
    assert values(result, "page_id", "text") == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "http://a.test/", "🙂 text"),
        (1, None, None),
        (2, "http://empty.test/", ""),
        *[(3, "no host", f"<p>{QUOTE}")] * 2,
        (4, "http://long.test/", f"<p>{long_text}"),
    ]
    result = extract_main_text(with_conflicting_columns(pages(spark, rows)))
    expected_texts = ["🙂 text", "", "", QUOTE, QUOTE, long_text]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert values(result, "page_id", "url", "text", "n_chars") == expected
    assert extract_main_text(pages(spark, [])).count() == 0
