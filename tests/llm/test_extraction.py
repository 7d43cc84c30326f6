"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import generate_prose, with_conflicting_columns
from voltwarden.llm import queries
from voltwarden.llm.extraction import (
    ExtractionModel,
    find_max_subarray,
    extract_main_text,
    fit_extraction_model,
    label_by_markup,
    extract_page_text,
)
from voltwarden.llm.page_tokens import tokenize_page
from voltwarden.sources.inputs import create_small_df

PAGE_SCHEMA = "page_id long, url string, html string, text string"
ONE, TWO, ASIDE = (" ".join(generate_prose(seed, 60).split()) for seed in range(3))
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
MARKUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div",
    ">",
    "</div>",
    "<![x",
    "<!--",
    "&#",
    "<li>",
    "<td>",
    "w ",
    "</",
]
MARKUP_FRAGMENTS += ["9" * 5000]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_extraction_model(
        label_by_markup(spark.read.parquet(f"{small_dir}/pages.parquet"))
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    subarrays = [
        scores[start:stop]
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))


def test_query_extracts_article_from_each_sample_page(spark, medium_dir):
    expected = []
    for page_id, url, page_html in collect_rows(
        spark.read.parquet(f"{medium_dir}/pages.parquet")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "page",
    [
        f"<ul>{MENU_HTML}</ul><div><div><p>{ONE}<p>{TWO}</div></div><div><div>All rights</div></div>",
        f"<header>{ASIDE}</header><main><p>{ONE}</p><p>{TWO}</p></main><aside>{ASIDE * 9}</aside>",
        f'<div class="post"><p>{ONE}</p><div class="ad-slot">{ASIDE}</div><p>{TWO}</p></div>',
        f'<body class="has-sidebar"><p>{ONE}<p>{TWO}<div id="readerComments"><p>{ASIDE * 5}</div>',
        f"<article><header><h1>{ONE}</h1></header><form>{ASIDE}</form>{TWO}<footer>By</footer>",
        f'<script>"<p>{ASIDE}"</script><p>{ONE}<!-- {ASIDE} --><p hidden>{ASIDE}<p>{TWO}',
        f"<table><tr><td><ul>{MENU_HTML}</ul><td><p>{ONE}</p><p>{TWO}</p></table>",
        f'<p class="cookie-notice">{ASIDE}<p>{ONE}<ul>{MENU_HTML}</ul><p>{TWO}',
    ],
    ids=[
        "divs",
        "landmarks",
        "advert",
        "comments",
        "article",
        "unseen",
        "table",
        "notice",
    ],
)
def test_extracts_main_text_across_layouts(model, page):
    assert (
        extract_page_text(page, model)
        == extract_page_text(page, ExtractionModel())
        == f"{ONE}\n\n{TWO}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<form><nav>{MENU_HTML}</nav><article><p>{ONE}<p>{TWO}</article><p>{ASIDE}</form>",
        f'<div class="content-sidebar-wrap"><article><p>{ONE}<p>{TWO}</article><p>{ASIDE}</div>',
        f'<div class="widget"><div class="post-body"><p>{ONE}<p>{TWO}</div></div>',
        f'<article class="post comments-open"><p>{ONE}<p>{TWO}</article>',
        f'<div><p>{ONE}<p>{TWO}</div><div class="sidebar"><article>{ASIDE}</article></div>',
        f'<div><p>{ONE}<p>{TWO}</div><div id="comments"><article>{ASIDE * 9}</article></div>',
        f'<div><p>{ONE}</p><div class="related"><ul>{MENU_HTML * 5}</ul></div><p>{TWO}</p></div>',
    ],
    ids=["form", "layout", "widget", "state", "teaser", "comment", "inset"],
)
def test_preserves_main_text_with_wrappers_and_embedded_boilerplate(model, page):
    assert (
        extract_page_text(page, model)
        == extract_page_text(page, ExtractionModel())
        == f"{ONE}\n\n{TWO}"
    )


@pytest.mark.parametrize(
    ("opening", "kept"),
    [
        ("<h1>Short title</h1>", ["Short title"]),
        ('<div class="post-header"><h1>Short title</h1></div>', ["Short title"]),
        ("<header><h1>Site name</h1></header>", []),
        (f"<div><h1>Site name</h1></div><nav>{MENU_HTML}</nav>", []),
    ],
    ids=["plain", "named", "banner", "distant"],
)
def test_keeps_only_article_headline(model, opening, kept):
    assert extract_page_text(f"{opening}<div><p>{ONE}</div>", model) == "\n\n".join(
        [*kept, ONE]
    )


def test_anchors_and_syntax_classes_are_not_boilerplate(model):
    code_block = '<pre>x = 1 <span class="comment"># why</span></pre>'
    page = f'<article><h2 id="related-work">Related work</h2><p>{ONE}{code_block}</article>'
    assert extract_page_text(page, model) == f"Related work\n\n{ONE}\n\nx = 1 # why"


def test_handles_html_entities_inline_markup_and_whitespace(model):
    page = "<article><p> a&amp;lt;\n\t<b>b</b>c <a href=x>&#233;</a><br>d&nbsp;</p><p> </p><p>e</p>"
    assert extract_page_text(page, model) == "a&lt; bc é d\n\ne"


def test_words_score_positive_and_tags_negative(model):
    for token in tokenize_page(
        f"<nav>{MENU_HTML}</nav><article><p><b>{ONE}</b></p></article>"
    ):
        assert model.score(token) * (1 if token.text else -1) > 0


def test_learns_opaque_class_names_from_labels(spark):
    def make_page(seed):
        article, teaser = (
            " ".join(generate_prose((part, seed), 50).split()) for part in "st"
        )
        return (
            f'<div class="x1"><p>{article}</p></div><div class="x2"><p>{teaser}</p></div>',
            article,
        )

    train_df = create_small_df(
        spark, [make_page(seed) for seed in range(60)], "html string, main_text string"
    )
    unseen_page, article = make_page("unseen")
    assert extract_page_text(unseen_page, ExtractionModel()) != article
    assert extract_page_text(unseen_page, fit_extraction_model(train_df)) == article


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_handles_malformed_markup(page):
    assert (
        extract_page_text(page, ExtractionModel())
        == extract_page_text(page, ExtractionModel()).strip()
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav><footer>{ASIDE}</footer>", ""),
        (None, "u", "bare text", "bare text"),
        (5, "u", "<div>" * 5000 + f"<p><b>{ONE}" * 3000, "\n\n".join([ONE] * 3000)),
        *[(6, "u", f"<article>{TWO}</article>", TWO)] * 2,
    ]
    pages = with_conflicting_columns(
        create_small_df(spark, [(*case[:3], "old") for case in cases], PAGE_SCHEMA)
    )
    result_df = extract_main_text(pages, fit_extraction_model(label_by_markup(pages)))
    assert_same_rows(
        result_df.select("page_id", "text"), [(case[0], case[3]) for case in cases]
    )


def test_handles_empty_input(spark):
    pages = create_small_df(spark, [], PAGE_SCHEMA)
    assert (
        extract_main_text(pages, fit_extraction_model(label_by_markup(pages))).count()
        == 0
    )
