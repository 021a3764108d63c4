"""Tests for main text extraction on pages outside the decision tree's training set. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.html_blocks import page_blocks
from martwright.llm.main_text import (
    extract_block_features,
    extract_main_text,
    fit_block_tree,
    load_labelled_examples,
)
from tests.llm.plain import generate_text
from tests.support import column, final_plan, frame

LINES = [
    "A title",
    generate_text(1, 40),
    "No.",
    generate_text(2, 9),
    "A heading",
    generate_text(3, 120),
    "One item",
    "The end.",
]
ARTICLE = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}</ul><p>{}</p>".format(
    *LINES
)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{generate_text(seed, 1 + seed % 3)}</a></li>'
        for seed in range(6)
    )
    + "</ul>"
)
ASIDE = generate_text(4, 12)
REMARK = generate_text(5, 300)
TITLE = f"<h1>{LINES[0]}</h1>"
BODY = ARTICLE.removeprefix(TITLE)
DIVS = "".join(f"<div>{line}</div>" for line in LINES[1:])
TEASER = f'<article><h3><a href="/">Next</a></h3><p>{ASIDE}</p></article>'
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{REMARK}</p></aside></main><footer>{ASIDE}</footer>",
    "classes": f'<div class="top-menu">{MENU}</div><div id="cookieBanner"><p>{ASIDE}</p></div><div class="post-body">'
    f'{ARTICLE}</div><div id="comments"><div class="content"><p>{REMARK}</p></div></div><div>{ASIDE}</div>',
    "unmarked": f'<div class="a">{MENU}</div><div class="b">{ASIDE}</div><div class="c">{ARTICLE}</div>'
    f'<div class="d"><h3>More</h3>{MENU}</div><div class="e"><p>{ASIDE}</p></div>',
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}</table><p>{ASIDE}",
    "bare": ARTICLE,
    "inserts": "<article>"
    + ARTICLE.replace(
        "<h2>",
        f'<div class="advert"><p>{ASIDE}</p></div><form><p>{ASIDE}</p></form><h2>',
    )
    + f'<section class="comments"><article><p>{REMARK}</p></article></section></article>',
    "wrapped": f'<form><div class="page with-sidebar">{MENU}<article>{ARTICLE}</article><p>{REMARK}</p></div></form>',
    "divs for paragraphs": f'{MENU}<div class="content">{TITLE}{DIVS}</div><div>{ASIDE}</div>',
    "sections": f"{MENU}<div>{TITLE}<section>{BODY.replace('<h2>', '</section><section><h2>')}</section></div>{ASIDE}",
    "parts": f"<article>{TITLE}<div>{BODY.replace('<h2>', '</div><div><h2>')}</div></article>{ASIDE}",
    "teasers beside main": f"<main>{ARTICLE}</main><div>{TEASER * 2}</div>",
    "teasers beside the article": f"<article>{ARTICLE}</article><div>{TEASER * 2}</div>",
    "wrapper named sidebar": f'<div class="content-sidebar-wrap"><div class="post">{ARTICLE.replace("h1", "h2")}</div>'
    f'<div class="sidebar"><p>{ASIDE}</p></div></div>',
    "article named comments": f'<article class="post comments-open">{ARTICLE}</article><div id="comments"><p>{REMARK}',
    "form beside long comments": f'<form><article>{ARTICLE}</article></form><div id="comments"><p>{REMARK}</p></div>',
    "unmarked comments": f"<article>{ARTICLE}</article><section><h3>You</h3><div><b>Ann</b><p>{REMARK}</div></section>",
    "no names and long comments": f"<div>{MENU}</div><div>{ARTICLE}</div><div><h3>You</h3><div>Ann<p>{REMARK}</div>",
    "a box named content": f'<div><div class="content">{ASIDE}</div></div><div>{ARTICLE}</div>',
    "nested articles": f"<article>{ARTICLE}<section><article><p>{REMARK}</p></article></section></article>",
    "labels": f'<article>{ARTICLE}<p aria-label="Advertisement">{ASIDE}<p itemprop="comment">{REMARK}</article>',
    "inline advert": "<article>"
    + ARTICLE.replace("<h2>", f'<ins class="ad"><b>{ASIDE}</b></ins><h2>'),
    "links after the end": f"<article>{ARTICLE}<div>{MENU}</div></article>",
    "title in a header": f"<header>{MENU}</header><main><header>{TITLE}</header>{BODY}</main>",
    "title before the content": f'{MENU}<div>{TITLE}<div class="entry-content">{BODY}</div></div>',
    "linked headings": "<article>"
    + ARTICLE.replace("<h1>", '<h1><a href="/">').replace("<h2>", '<h2><a href="#a">'),
    "heading with an id": "<article>"
    + ARTICLE.replace("<h2>", '<h2 id="social-history">'),
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_labelled_examples(spark))


def extract_texts(spark, tree, pages):
    return column(
        extract_main_text(frame(spark, zip(pages), "html string"), tree), "text"
    )


def test_unseen_layouts(spark, tree):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, tree, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, "\n".join(LINES))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; \n\t c</p>", ["a &lt; b é😀 c"]),
        ("<p>un<b>bro</b>ken<br>next<p>last", ["unbroken", "next", "last"]),
        (
            '<title>t</title><p>a<script>x="</p>"</script><!-- <p>no --><style>p{}</style> b',
            ["a b"],
        ),
        ('<P title="a > b">1 < 2</P></div></span>stray', ["1 < 2", "stray"]),
        (
            '<p>a<span hidden>no</span><div style="display: none"><p>no</div>b',
            ["a", "b"],
        ),
        ("<![if x]><p>a</p><![odd]>b<a href='cut", ["a", "b"]),
        ('<script>x = "<!--"</script><p>a</p><!-- cut <p>off', ["a"]),
    ],
)
def test_parses_html_into_text_blocks(html, texts):
    assert [block[0] for block in page_blocks(html)] == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&#;'\"[]-= x",
                "<p>",
                "<a href>",
                "</a>",
                "<li>",
                "<td>",
                "</div>",
                "<svg>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    assert all(
        text == text.strip() != "" and 0 <= link_density <= 1
        for text, _, link_density, *_ in page_blocks("".join(fragments))
    )


def test_keeps_code_blocks_tables_and_link_heavy_paragraphs(spark, tree):
    extra_html = f'<pre><span class="comment"># one</span></pre><table><tr><th>a<td>1</table><p>See <a href="/">{ASIDE}</a>'
    expected = "\n".join([LINES[0], "# one", "a", "1", f"See {ASIDE}", *LINES[1:]])
    assert extract_texts(
        spark, tree, [f"<article>{TITLE}{extra_html}{BODY}</article>"]
    ) == [expected]


def test_keeps_content_sections_with_ids_derived_from_headings(spark, tree):
    def build_section(heading, text, attributes=""):
        return f'<section id="{heading.lower().replace(" ", "-")}" {attributes}><h2>{heading}</h2><p>{text}</section>'

    sections = {
        "Legal background": generate_text(6, 30),
        "Early years": generate_text(7, 30),
        "Search and navigation": generate_text(8, 30),
    }
    boilerplate = build_section("Comments", REMARK) + build_section(
        "Newsletter", ASIDE, 'class="signup"'
    )
    article = f"<article>{TITLE}{''.join(map(build_section, sections, sections.values()))}{boilerplate}</article>"
    single_section_article = (
        f"<article>{ARTICLE}{build_section('Share this', ASIDE)}</article>"
    )
    expected = [LINES[0], *(line for section in sections.items() for line in section)]
    assert extract_texts(spark, tree, [article, single_section_article]) == [
        "\n".join(expected),
        "\n".join(LINES),
    ]


def test_block_features_include_adjacent_blocks(spark):
    pages = frame(
        spark,
        [(1, '<p>aa <a href="/">bb</a></p><p>c d e</p>')],
        "page_id int, html string",
    )
    features = (
        "words",
        "link_density",
        "previous_words",
        "previous_link_density",
        "next_words",
    )
    assert extract_block_features(pages).select(*features).collect() == [
        (2, 0.5, 0, 0, 3),
        (3, 0, 2, 0.5, 0),
    ]


def test_empty_very_long_and_deeply_nested_pages(spark, tree):
    lines = [generate_text(seed, 12) for seed in range(20_000)]
    long_page, nested_page = (
        "<article><p>" + "<p><b>".join(lines),
        "<div>" * 20_000 + f"<article><p>{ASIDE}&#{'9' * 5000};",
    )
    assert extract_texts(spark, tree, [None, "", MENU, long_page, nested_page]) == [
        "",
        "",
        "",
        "\n".join(lines),
        f"{ASIDE}�",
    ]


def test_duplicate_rows_conflicting_columns_and_empty_input(spark, tree):
    pages = frame(
        spark,
        [("<article><p>😀 é</article>", 1, "mine")] * 2,
        "html string, text int, n_chars string",
    )
    result = extract_main_text(pages, tree)
    assert result.select("text", "n_chars").collect() == [("😀 é", 3)] * 2
    assert "Exchange" not in final_plan(result)
    assert extract_main_text(pages.limit(0), tree).collect() == []
    with pytest.raises(ValueError, match="no labelled"):
        fit_block_tree(load_labelled_examples(spark).limit(0))
