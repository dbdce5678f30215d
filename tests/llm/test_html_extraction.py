"""Tests for HTML extraction. All pages, including their notices and comments, are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from phenorisk.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from phenorisk.llm.min_cut import min_cut_source_side
from phenorisk.llm.queries import main_texts, read_corpus_table
from tests.llm.corpus import PAGE_SCHEMA, create_test_df
from tests.tables import collect_sorted_tuples

FIRST_PARAGRAPH = "The orchard lies on a slope above the river, and its oldest pear trees were planted long before the road."
SECOND_PARAGRAPH = "Each spring the growers hang traps between the rows, and count the moths in them three times every week."
MENU_HTML = "<ul>" + "<li><a href='/'>Section</a>" * 4 + "</ul>"
HTML_FRAGMENTS = (
    "< > </ <![ <!-- <a href= ' p li div article script br & &# x ; \0".split() + [" "]
)
TAGS = [
    f"<{slash}{tag}>"
    for tag in "article button div form li nav p pre".split()
    for slash in ("", "/")
]


@given(st.data())
def test_min_cut_returns_smallest_optimal_source_side(data):
    gains = data.draw(st.lists(st.integers(-9, 9), min_size=2, max_size=7))
    node_ids = st.integers(0, len(gains) - 1)
    edges = [
        edge
        for edge in data.draw(
            st.lists(st.tuples(node_ids, node_ids, st.integers(0, 6)))
        )
        if edge[0] != edge[1]
    ]

    def score_labels(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return sum(
            gain * label for gain, label in zip(gains, labels)
        ) - cut_capacity, -sum(labels)

    assert tuple(min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=len(gains)), key=score_labels
    )


def test_removes_all_boilerplate_types():
    page = f"""<!DOCTYPE html><html><head><title>{FIRST_PARAGRAPH}</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div id="cookieNotice">{FIRST_PARAGRAPH}</div>
        <main><article><header><h1>Pears &amp; moths</h1></header><script>var end = "</p>";</script><!-- {FIRST_PARAGRAPH} -->
        <p>{FIRST_PARAGRAPH}<div class="ad-slot">{SECOND_PARAGRAPH}</div><p>It\n  <b>ra</b>ined<br>&#8220;a lot&rdquo; &lt;p&gt;
        <div class="ad">Buy.</div><ul><li>One<li>Two</ul><p hidden>{FIRST_PARAGRAPH}</p>{MENU_HTML}
        <form><p>{FIRST_PARAGRAPH}</p><button>Send</button></form></article>
        <section class="comments"><article><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p></article></section></main>
        <aside><p>{SECOND_PARAGRAPH}</p></aside><footer>&copy; Site</footer>"""
    assert extract_page_text(page).split("\n") == [
        "Pears & moths",
        FIRST_PARAGRAPH,
        "It rained “a lot” <p>",
        "One",
        "Two",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<form><nav>{MENU_HTML}</nav><article><h1>Pears</h1><p>{FIRST_PARAGRAPH}</article></form><form><p>{SECOND_PARAGRAPH}</form>",
        f"<form><div id='content'><h1>Pears</h1><p>{FIRST_PARAGRAPH}</div><nav>{MENU_HTML}</nav><footer>{SECOND_PARAGRAPH}</footer></form>",
        f"<article class='category-social tag-cookies'><h1>Pears</h1><p>{FIRST_PARAGRAPH}</article>",
        f"<div class='post category-ads'><h1>Pears</h1><p>{FIRST_PARAGRAPH}<div class='category-menu'>{SECOND_PARAGRAPH}</div></div>",
        f"<article><h1><a href='/pears'>Pears</a></h1><p>{FIRST_PARAGRAPH}</article><article><h1><a href='/'>Plums</a></h1>",
    ],
    ids=[
        "form around article",
        "form around content",
        "topics of article",
        "topics of post",
        "linked title",
    ],
)
def test_extracts_article_despite_misleading_markup(page):
    assert extract_page_text(page).split("\n") == ["Pears", FIRST_PARAGRAPH]


@pytest.mark.parametrize(
    "part, between",
    [
        ("<h2 id='side-effects'>Side effects</h2>", "\nSide effects\n"),
        (
            f"<section id='side-effects'><h2>Harms</h2><p>{FIRST_PARAGRAPH}</section>",
            f"\nHarms\n{FIRST_PARAGRAPH}\n",
        ),
        (
            f"<section id='related-work'><p>{FIRST_PARAGRAPH}</section>",
            f"\n{FIRST_PARAGRAPH}\n",
        ),
        (
            " See the <a class='related-link' href='/x'>earlier study</a> too. ",
            " See the earlier study too. ",
        ),
        (f"<p><span class='sponsored'>{FIRST_PARAGRAPH}</span></p>", "\n"),
        ("<h2 class='ad'>Buy now</h2>", "\n"),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "\nx = 1 # one\n"),
        ("<div>One</p>Two</div>", "\nOne\nTwo\n"),
        (
            " <noscript><p>Enable scripts to see the whole of this page.</p></noscript>",
            " ",
        ),
        (" <button><div>Send</div></button>", " "),
        (" <span aria-hidden='true'>arrow</span>", " "),
        (
            "<ol class='commentlist'><li>I liked these pears very much, and so did my neighbour.</ol>",
            "\n",
        ),
    ],
)
def test_keeps_content_and_drops_boilerplate_inside_article(part, between):
    assert (
        extract_page_text(
            f"<article><p>{FIRST_PARAGRAPH}{part}{SECOND_PARAGRAPH}</article>"
        )
        == FIRST_PARAGRAPH + between + SECOND_PARAGRAPH
    )


TITLE = "<h1>Pears</h1>"
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = "<p>I liked these pears very much, and so did my neighbour, who has grown them for over thirty years now.</p>"


@pytest.mark.parametrize(
    "after",
    [
        "",
        f"<div class='comment-list'>{COMMENT_HTML * 40}</div><div id='sidebar'>{COMMENT_HTML}",
    ],
)
@pytest.mark.parametrize(
    "page",
    [
        f"<div class='layout sidebar-left'><article>{TITLE}{PARAGRAPHS}</article></div>",
        f"<div class='sidebar-left'><div class='sidebar'>{COMMENT_HTML}</div>{TITLE}{PARAGRAPHS}</div>",
        f"<article class='post comments-open'>{TITLE}{PARAGRAPHS}</article>",
        f"<main><div class='widget Blog'><article>{TITLE}{PARAGRAPHS}</article></div><div class='widget'>{COMMENT_HTML}",
        f"<article>{TITLE}{PARAGRAPHS.replace('<p>', '<div class=x-widget-container><p>').replace('</p>', '</div>')}",
        f"<div id='main'><header><h1>Site</h1>{COMMENT_HTML}</header>{TITLE}{PARAGRAPHS}</div>",
        f"<div id='main'><header>{TITLE}</header>{PARAGRAPHS}</div>",
    ],
    ids=[
        "layout",
        "layout and sidebar",
        "state",
        "widget",
        "page builder",
        "site header",
        "title header",
    ],
)
def test_ignores_boilerplate_hints_on_article_wrappers(page, after):
    assert extract_page_text(page + after).split("\n") == [
        "Pears",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_boilerplate_hints_depend_on_wrapped_content_when_title_or_article_is_missing():
    assert (
        extract_page_text(f"<div class='sidebar-left'>{PARAGRAPHS * 25}</div>").split(
            "\n"
        )
        == [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 25
    )
    assert (
        extract_page_text(
            f"<main>{TITLE}<section id='comments'>{COMMENT_HTML * 3}</section></main>"
        )
        == "Pears"
    )


def test_classifies_ambiguous_block_by_neighbours_without_semantic_markup():
    ambiguous_block = "<div>Then it rained for days.</div>"
    links = "<div><a href='/'>More</a></div>" * 2
    page = f"<div>{links}{ambiguous_block}{links}</div><div><div>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</div>{ambiguous_block}<div>{SECOND_PARAGRAPH} {FIRST_PARAGRAPH}</div>"
    assert extract_page_text(ambiguous_block) == ""
    assert extract_page_text(page).split("\n") == [
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        "Then it rained for days.",
        f"{SECOND_PARAGRAPH} {FIRST_PARAGRAPH}",
    ]


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, *TAGS])))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert (
        extract_page_text("<article>" + "<div>Line." * 10_000).count("Line.") == 10_000
    )
    assert extract_page_text(f"<article>&#{'9' * 5000};") == "\N{REPLACEMENT CHARACTER}"


def test_edge_case_rows(spark):
    page = f"<p>{FIRST_PARAGRAPH}"
    rows = [
        (None, None, page),
        (1, "u", page),
        (1, "u", page),
        (2, "v", None),
        (3, "w", ""),
        (4, "x", MENU_HTML),
    ]
    extracted_df = extract_main_text(create_test_df(spark, PAGE_SCHEMA, rows))
    assert collect_sorted_tuples(extracted_df) == [
        (page_id, url, FIRST_PARAGRAPH if body == page else "")
        for page_id, url, body in rows
    ]


def test_empty_input(spark):
    assert extract_main_text(create_test_df(spark, PAGE_SCHEMA, [])).collect() == []
    assert fit_block_classifier(
        create_test_df(spark, PAGE_SCHEMA, [])
    ) == pytest.approx(PRIOR_WEIGHTS)


def extract_article_lines(page):
    blocks = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return [
        line
        for block in blocks
        if (line := " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split()))
    ]


def test_report_extracts_article_from_every_sample_page(spark, medium_dir):
    pages = collect_sorted_tuples(read_corpus_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, text := "\n".join(extract_article_lines(page)), len(text))
        for page_id, url, page in pages
    ]
    assert collect_sorted_tuples(main_texts(spark, medium_dir)) == expected


def test_fitted_classifier_generalizes_to_held_out_pages_without_semantic_markup(
    spark, medium_dir
):
    pages_df = read_corpus_table(spark, medium_dir, "pages")
    weights = fit_block_classifier(pages_df.filter("page_id % 2 = 0"))
    expected, actual = set(), set()
    for page_id, page in collect_sorted_tuples(
        pages_df.filter("page_id % 2 = 1"), "page_id", "html"
    ):
        generic_html = re.sub(
            r'(</?)(?:article|nav|footer|div class="ad")>', r"\1div>", page
        )
        expected.update((page_id, line) for line in extract_article_lines(page))
        actual.update(
            (page_id, line)
            for line in extract_page_text(generic_html, weights).splitlines()
        )
    assert weights != PRIOR_WEIGHTS and len(expected & actual) >= 0.85 * len(
        expected | actual
    )
