"""All pages in these tests are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries
from lotwise.llm.filtering.extraction import BlockRules, extract_main_text
from lotwise.plans.tables import read
from lotwise.runtime.literals import create_literal_df
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows

LONG_PARAGRAPH = " ".join(
    ["The river rose in the night, and by morning it had covered the lower road."] * 3
)
MEDIUM_PARAGRAPH = (
    "Nobody in the village could remember when the water had last been as high as this."
)
KEYWORD_SPAM = (
    "cheap flights hotels cars insurance loans mortgages phones laptops shoes watches"
)
NAV_LINKS_HTML = (
    '<ul><li><a href="/a">Home</a><li><a href="/b">News of the day</a></ul>'
)
COMMENT_SECTION_TITLES = "3 Comments", "Kommentare (2)", "Leave a Reply"

main_text = BlockRules().main_text


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<p>{LONG_PARAGRAPH}<div>So it goes.</div><p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH, "So it goes.", LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Welcome!</p>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}</p>{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}<p>{LONG_PARAGRAPH}",
            [MEDIUM_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<div>Log in</div><h1>Flood</h1><p>{LONG_PARAGRAPH}",
            ["Flood", LONG_PARAGRAPH],
        ),
        (
            f"<div><p>{LONG_PARAGRAPH}<p>The end.</div><h3>More</h3><p>Imprint{NAV_LINKS_HTML}",
            [LONG_PARAGRAPH, "The end."],
        ),
        (
            f"<p>{LONG_PARAGRAPH}<div>{KEYWORD_SPAM}</div><p>{LONG_PARAGRAPH}<p>© A company",
            [LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f'<p><a href="/">{LONG_PARAGRAPH}</a><p>{LONG_PARAGRAPH} <a href="/">See</a>.',
            [f"{LONG_PARAGRAPH} See."],
        ),
        (f"<p>{MEDIUM_PARAGRAPH}", [MEDIUM_PARAGRAPH]),
        (f"{NAV_LINKS_HTML}<p>Not found</p>", []),
    ],
)
def test_block_rules_without_semantic_markup(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "furniture",
    [
        *[
            f"<{tag}><p>{LONG_PARAGRAPH}</p></{tag}>"
            for tag in ("nav", "aside", "footer", "form", "header")
        ],
        *[
            f'<div class="x {name}"><p>{LONG_PARAGRAPH}</div>'
            for name in ("ad-slot", "cookieNotice")
        ],
        *[
            f'<div class="{name}"><p>{LONG_PARAGRAPH}</div>'
            for name in ("site-header", "commentlist")
        ],
        *[
            f"<div><h3>{title}</h3><div><p>{LONG_PARAGRAPH}</div></div>"
            for title in COMMENT_SECTION_TITLES
        ],
        f'<div class="sidebar"><form><article><p>{LONG_PARAGRAPH}</article></form></div>',
        '<div class="banner"><h1>The Daily River</h1></div>',
        f'<section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section>',
        f'<div role="navigation">{LONG_PARAGRAPH}</div><p style="display: none">{LONG_PARAGRAPH}</p>',
        f'<script>var s = "<p>{LONG_PARAGRAPH}</p>";</script><style>p {{}}</style><!-- {LONG_PARAGRAPH} -->',
    ],
)
def test_removes_boilerplate_that_resembles_prose(furniture):
    article = f"<article><header><h1>Flood</h1></header><p>Up.</p>{furniture}<p>Down.</article>"
    page = f'{furniture}<div class="has-sidebar">{article}</div>'
    assert main_text(page) == "Flood\n\nUp.\n\nDown."
    assert main_text(f"{furniture}<p>{LONG_PARAGRAPH}</p>{furniture}") == LONG_PARAGRAPH


def test_page_level_form_and_code_comments_are_not_boilerplate():
    code = '<pre>x = 1 <span class="comment"># one</span></pre>'
    assert main_text(f"<form>Search<article>{code}</article></form>") == "x = 1 # one"


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{}</article>{}</div>',
        '<div class="page menu-closed">{}{}</div>',
        '<article class="post comments-open">{}{}</article>',
        "<form><div>{}</div>{}</form>",
    ],
)
def test_wrapper_with_headline_and_most_text_is_not_boilerplate(layout):
    sidebar = f'<div class="sidebar"><p>{MEDIUM_PARAGRAPH} {LONG_PARAGRAPH}</div>'
    assert (
        main_text(layout.format(f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p>", sidebar))
        == f"Flood\n\n{LONG_PARAGRAPH}"
    )


def test_comment_section_ends_at_next_section_and_does_not_start_at_link():
    page = f'<article><h1>Flood</h1><h4><a href="#c">2 comments</a></h4><p>{LONG_PARAGRAPH}'
    page += f"<h2>Comments</h2><h3>A reader</h3><p>{MEDIUM_PARAGRAPH}<h2>Update</h2><p>It fell.</article>"
    assert main_text(page).split("\n\n") == [
        "Flood",
        "2 comments",
        LONG_PARAGRAPH,
        "Update",
        "It fell.",
    ]


def test_keeps_article_links_and_removes_teasers():
    main_article = f'<h1><a href="/">Flood</a></h1><p>{LONG_PARAGRAPH}<p><a href="/r">The full report</a>{NAV_LINKS_HTML}'
    teaser = f'<h3><a href="/other">Drought</a></h3><p>{MEDIUM_PARAGRAPH}'
    page = f"<main><article>{main_article}</article><article>{teaser}</article></main>"
    assert main_text(page) == f"Flood\n\n{LONG_PARAGRAPH}\n\nThe full report"


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<main><P>A&amp;B &lt;p&gt;\n\t caf&eacute;&#33;<b>bo<i>ld"
    page += "<br>on<br> <br>next<p>last<a hr"
    assert main_text(page) == "A&B <p> café!bold on\n\nnext\n\nlast"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <! <? <!-- &#x &#99999999999; <p> </p> <li> <td> <tr> <a <b> </b> <svg>"
            " <article> </article> <script> <br> <hr> <div/> <h1> class= ' x \x00".split()
            + [LONG_PARAGRAPH, MEDIUM_PARAGRAPH, " ", "&#" + "1" * 5_000]
        )
    )
)
def test_extraction_tolerates_malformed_markup(parts):
    blocks = main_text("".join(parts)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_extraction_handles_edge_case_pages(spark):
    nested_page = "<div>" * 3_000 + f"<p><b>{LONG_PARAGRAPH}" * 3_000
    rows = [
        (1, None),
        (None, ""),
        (2, f"<p>{LONG_PARAGRAPH}"),
        (2, f"<p>{LONG_PARAGRAPH}"),
        (3, nested_page),
    ]
    pages_df = create_literal_df(spark, rows, "page_id long, html string").selectExpr(
        "*", "0 AS text"
    )
    result_df = extract_main_text(pages_df).drop("html")
    expected_texts = [
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n\n".join([LONG_PARAGRAPH] * 3_000),
    ]
    assert_same_rows(
        result_df, [(page_id, text) for (page_id, _), text in zip(rows, expected_texts)]
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_returns_exact_article_text(spark, data):
    def extract_article_text(page):
        parts = re.split(
            "<p>|</p>|</h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text_parts = [
            re.sub("<[^>]*>", "", part.replace("<br>", " ")) for part in parts
        ]
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in text_parts))
        )

    articles = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in read(spark, data, "pages").collect()
    ]
    assert_same_rows(
        queries.page_texts(spark, data), [(*row, len(row[2])) for row in articles]
    )
