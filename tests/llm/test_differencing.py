import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwright.llm.differencing import longest_common_subsequence, extract_main_text
from cartwright.llm.html_lines import FURNITURE, parse_page
from cartwright.llm.queries import page_texts
from cartwright.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.support import random_text, with_clashing_columns
from tests.support import collect_multiset, make_df


def make_pages_df(spark, rows):
    return with_clashing_columns(make_df(spark, SCHEMAS["pages"], rows))


def unmarked_page(section, paragraphs):
    """Build a synthetic page whose template can only be detected by diffing sibling pages."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    legal = random_text(f"legal {section}", 90)
    return f"<body><div>Welcome to {section}</div><div>Sign in</div>{body}<div>{legal}</div></body>"


def marked_page(page_id, paragraphs):
    """Build a synthetic page with boilerplate that is unique to that page."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"""<!DOCTYPE html><html><head><title>{paragraphs[-1]}</title><style>p {{}}</style>
        <script>var tag = "</p>";</script></head><body class="has-sidebar">
        <header>Site {page_id}</header><nav><ul><li><a href="/{page_id}">Menu {page_id}</a></ul></nav>
        <div class="cookie-notice">Cookies {page_id}</div><!-- <p>note</p> -->
        <div>Teaser {page_id}</div>
        <article>{body}<div class="ad">Buy {page_id}</div><div>Tell your friends</div></article>
        <section id="comments"><article><p>Comment {page_id}</p></article></section>
        <form><label>Search {page_id}</label></form><aside>More {page_id}</aside><footer>{page_id}"""


@pytest.mark.parametrize("partitions", [1, 7])
def test_differencing_removes_section_templates_without_markup_hints(
    spark, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    rows, expected = [], []
    for page_id in range(24):
        host = ["a.example", "b.example"][page_id % 2]
        section = ["news", "shop", "wiki"][page_id % 3]
        paragraphs = [
            random_text(page_id, 9),
            "A line that all of them quote.",
            random_text(-page_id - 1, 9),
        ]
        html = unmarked_page(host + section, paragraphs)
        rows.append((page_id, f"https://{host}/{section}/{page_id}", html))
        expected.append((page_id, "\n".join(paragraphs), 3))
    texts_df = extract_main_text(make_pages_df(spark, [*rows, rows[0], rows[0]]))
    expected += expected[:1] * 2
    assert collect_multiset(
        texts_df.select("page_id", "text", "n_shared_lines")
    ) == Counter(expected)


def test_removes_varying_boilerplate_and_keeps_shared_paragraphs(spark):
    articles = [["The same opening.", random_text(seed, 30)] for seed in range(3)]
    rows = [
        (n, f"http://site.example/{n}", marked_page(n, article))
        for n, article in enumerate(articles)
    ]
    texts_df = extract_main_text(make_pages_df(spark, rows)).select("page_id", "text")
    assert collect_multiset(texts_df) == Counter(enumerate(map("\n".join, articles)))


def test_handles_edge_case_pages(spark):
    duplicate_html = "<p>Copied &amp; kept 😀</p>"
    lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, "http://copies.example/a", duplicate_html, "Copied & kept 😀"),
        (2, "http://copies.example/b", duplicate_html, "Copied & kept 😀"),
        (None, None, "<p>Menu</p><p>one</p>", "Menu\none"),
        (3, "no scheme", "<p>Menu</p><p>two</p>", "Menu\ntwo"),
        (4, "http://empty.example/", None, ""),
        (4, "http://empty.example/", "", ""),
        (5, "http://menu.example", "<nav>Only a menu</nav>", ""),
        (
            7,
            "http://lone.example",
            'Hello<div id="content">The story</div>',
            "The story",
        ),
        (6, "http://long.example/é", "<br>".join(lines), "\n".join(lines)),
    ]
    texts_df = extract_main_text(make_pages_df(spark, [row[:3] for row in rows]))
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert (
        collect_multiset(texts_df.select("page_id", "url", "text", "n_chars"))
        == expected
    )


def test_sample_page_text_matches_article_elements(spark, sample_dir):
    def extract_article_text(markup):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", markup)[0])
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    expected = Counter(
        (page.page_id, extract_article_text(page.html)) for page in pages
    )
    assert (
        collect_multiset(page_texts(spark, sample_dir).select("page_id", "text"))
        == expected
    )


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a\n  <b>b</b>c&nbsp;&#233;&lt;p&gt;<br>d", ["a bc é<p>", "d"]),
        ('<P title="a > b"><b>one<p>two</i></P>1 < 2', ["one", "two", "1 < 2"]),
        (
            '<p>a <span class="ad">buy</span>b<p hidden>c<p style="display: none">d',
            ["a b"],
        ),
        (
            '<div><a href="/">Home</a> | <a>About</a></div><p>See <a>this</a>',
            ["See this"],
        ),
        (
            "<form><article><header><h1>Title</h1></header>Body</article></form>",
            ["Title", "Body"],
        ),
        ("<p>kept<svg/> too<script>never closed", ["kept too"]),
        ("<p>cut<!-- off", ["cut"]),
        ('<p class="ad">buy<br>now</p>text', ["text"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(10),
)
def test_parses_markup_into_lines(markup, lines):
    assert [
        line.text for line in parse_page(markup)[1] if line.zone != FURNITURE
    ] == lines


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for value in left:
        prev_row = lcs_lengths.copy()
        for i, other in enumerate(right):
            lcs_lengths[i + 1] = (
                prev_row[i] + 1
                if value == other
                else max(lcs_lengths[i], prev_row[i + 1])
            )

    indices = longest_common_subsequence(np.array(left), np.array(right))
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_lengths[-1]
    assert all(left[index] in right_iter for index in indices)
