"""Tests for main-text extraction on synthetic HTML pages, some deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.samples import generate_text, add_conflicting_columns
from tickloom.llm.html_extraction import extract_main_text, extract_page_text

FIRST, SECOND, THIRD, OTHER = (generate_text(40, seed) for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{number}">Section number {number}</a>' for number in range(30)
)


def test_ratio_heuristics_find_article_without_semantic_markup():
    html = f"""<body><div class=a1><ul>{LINKS}</ul></div><div class=a2>Buy now and save</div>
        <div class=a3><h1>The title</h1>
          <div class=a4><p>{FIRST}<p>{SECOND}<h2>Next</h2><ul><li>one<li>two</ul><p>{THIRD}</div>
          <div class=a5><h3>Popular</h3><p>Ten tips</p><p>Five tricks</p></div></div>
        <div class=a6>Copyright 2024</div>"""
    expected_blocks = ["The title", FIRST, SECOND, "Next", "one", "two", THIRD]
    assert extract_page_text(html).split("\n\n") == expected_blocks


def test_unmarked_comments_and_text_heavy_sidebar_are_excluded_by_dom_path():
    comments = "".join(
        f"<div><div>Reader {n}, 3 May</div><p>{OTHER * 2}</div>" for n in range(9)
    )
    html = f"""<div><h1><a href=/>Site</a></h1></div>
        <div class=b1><h1>Title</h1><p>{FIRST}<p>{SECOND}<div class=b2>{comments}</div></div>
        <div class=b3><p>{OTHER}<p>{THIRD}</div>"""
    assert extract_page_text(html).split("\n\n") == ["Title", FIRST, SECOND]


def test_repeated_article_sections_are_not_treated_as_comments():
    sections = "".join(f"<div><h2>Part</h2><p>{text}</div>" for text in (SECOND, THIRD))
    html = f"<div><h1>Title</h1><p>{FIRST}</p>{sections}</div><article><p>A teaser.</article>"
    assert extract_page_text(html).split("\n\n") == [
        "Title",
        FIRST,
        "Part",
        SECOND,
        "Part",
        THIRD,
    ]


def test_marked_boilerplate_is_removed_even_if_it_resembles_prose():
    html = f"""<header><h1>Site</h1><p>{OTHER}</header><div class="cookie-notice">{OTHER}</div>
        <div class="page has-sidebar"><article><header><h1>Short</h1></header><p>Just this.</p>
          <div class=ad>{OTHER}</div><ul>{LINKS}</ul><form><p>{OTHER}<button>Send</button></form>
          <p hidden>{OTHER}</p><p style="display: none">{OTHER}</p>
          <section id=comments><article><p>{OTHER * 5}</article></section></article>
        <aside><p>{OTHER}</aside></div><footer>{OTHER}</footer>"""
    assert extract_page_text(html) == "Short\n\nJust this."


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><div>{}</div></form>",
        "<div class=content-sidebar-wrap><article>{}</article></div>",
        "<main><article class='post tag-social category-ads'>{}</article></main>",
    ],
)
def test_article_wrapper_is_not_boilerplate_regardless_of_name(layout):
    article_html = f"""<h1>Title</h1><p>{FIRST}<div class=ad>{OTHER}</div><p>{SECOND}
        <div id=comments><article><h1>Reply</h1><p>{OTHER * 5}</article></div>"""
    html = f"<a href=#top>Skip</a>{layout.format(article_html)}<div class=sidebar><p>{OTHER}</div>"
    assert extract_page_text(html).split("\n\n") == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "own, text",
    [
        (f"<div><p>{FIRST}<p>{SECOND}</div>", f"{FIRST}\n\n{SECOND}"),
        ("<article><p>Brief.</article>", "Brief."),
        ("<div><h1>Title</h1><p>Brief.</div>", "Title\n\nBrief."),
        ("<article></article>", ""),
    ],
    ids=range(4),
)
def test_sidebar_teaser_with_heading_does_not_replace_main_content(own, text):
    teaser = f"<div class=sidebar><article><h1>Teaser</h1><p>{OTHER}</article></div>"
    assert extract_page_text(teaser + own) == text


def test_form_with_heading_is_not_treated_as_article():
    assert (
        extract_page_text("<form><h1>Sign in</h1><p>Enter your name.</p><input></form>")
        == ""
    )


def test_preserves_comments_in_highlighted_code():
    code = "<pre><code>x = 1 <span class=comment># one</span></code><button>Copy</button></pre>"
    html = f"<article><p>{FIRST} <span class=comments>3 comments</span>{code}</article>"
    assert extract_page_text(html).split("\n\n") == [FIRST, "x = 1 # one"]


def test_preserves_article_sections_quotes_tables_and_captions():
    html = f"""<div class=post><h1>Title</h1><section><p>{FIRST}<blockquote><p>Quote</blockquote>
        </section><table><tr><td>a<td>b<tr><td>c</table><figure><figcaption>Figure</figure></div>"""
    assert extract_page_text(html).split("\n\n") == [
        "Title",
        FIRST,
        "Quote",
        "a",
        "b",
        "c",
        "Figure",
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a&amp;lt;b &eacute;&#233;&#xE9; 1 < 2 &bogus;",
            "a&lt;b ééé 1 < 2 &bogus;",
        ),
        (
            "<P> in<B>li</B>ne \n\t<a href='x>y'>link</a><br>next </P>",
            "inline link next",
        ),
        ('<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes', "yes"),
        ("<p><b>one<br><p>two</b> three</p>", "one\n\ntwo three"),
        ("<title>No</title>plain text", "plain text"),
        ("<p>cut <a href='", "cut"),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("<form><nav>no</nav><main><p>wrapped</main></form>", "wrapped"),
        (f"<nav><ul>{LINKS}</ul></nav><article></article><footer>{OTHER}", ""),
    ],
    ids=range(9),
)
def test_blocks_are_decoded_and_normalised(html, text):
    assert extract_page_text(html) == text


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;='\" x", *"<p>,</p>,<li>,<a href>,</a>,<!--".split(",")]
        )
    )
)
def test_arbitrary_markup_produces_non_empty_normalised_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n") if text
    )


def test_deep_nesting_takes_linear_time():
    start_time = time.process_time()
    assert (
        extract_page_text(
            "<div><b>" * 20_000 + FIRST + "</i>" * 20_000 + "<a " * 20_000
        )
        == FIRST
    )
    assert time.process_time() - start_time < 5


def test_extracts_non_null_text_for_every_row(spark):
    rows = [(1, None), (None, ""), *[(2, "<p>Twice.")] * 2, (3, f"<p>{FIRST}" * 10_000)]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    assert_rows(
        extract_main_text(pages_df.withColumn("text", pages_df.page_id)).select(
            "page_id", "text"
        ),
        [(1, ""), (None, ""), *[(2, "Twice.")] * 2, (3, "\n\n".join([FIRST] * 10_000))],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
