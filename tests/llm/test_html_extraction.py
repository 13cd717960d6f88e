"""Test leaf block parsing of malformed HTML and main text extraction from unseen layouts."""

import html
import re

import pytest

from stockflow.llm.dom_blocks import parse_page
from stockflow.llm.html_extraction import fit_block_model, extract_main_text
from stockflow.llm.page_examples import generate_synthetic_pages
from stockflow.llm.queries import read_table
from tests.llm.corpora import numbered, generate_prose

TITLE = "A headline"
FIRST = generate_prose(1, 40)
SECOND = generate_prose(2, 30)
NOISE = generate_prose(3, 16)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Section</a>' * 4 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</aside></main><footer>{NOISE}</footer>",
    "named": f'<div id="cookie-bar">{NOISE}</div><div class="topNav">{NAV_LINKS_HTML}</div>'
    f'<div class="post-body">{ARTICLE_HTML}</div><div class="site_footer"><p>{NOISE}</div>',
    "opaque": f'<div class="a1">{NAV_LINKS_HTML}</div><div class="b2">{ARTICLE_HTML}</div>'
    f'<div class="c3"><h3>More</h3>{NAV_LINKS_HTML}</div><div class="d4">{NOISE}</div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; {NOISE}</table>",
    "outweighed": f'<div>{ARTICLE_HTML}</div><section id="comments">'
    f"{f'<article><p>{generate_prose(4, 60)}</article>' * 9}</section>",
    "interrupted": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}"
    f'<div class="ad-slot">{NOISE}</div><p>Yes.<form><p>{NOISE}</form><p>{SECOND}'
    f'<div hidden>{NOISE}</div><div class="comment"><p>{NOISE}</div></article>',
    "wrapped": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{NOISE}</div></div></form>',
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def field(spark):
    return fit_block_model(generate_synthetic_pages(spark))


def collect_main_text(spark, crf, pages):
    return [
        row[0]
        for row in numbered(spark, pages)
        .select(extract_main_text("text", crf))
        .collect()
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n c<BR/>d<p>e", ["ab c d", "e"]),
        (
            "<title>t</title><script>x='</p><p>'</script><STYLE>p{}</style >a<!-- <p> -->b",
            ["ab"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#x41;&#0000000066;&nbsp;&eacute; &am",
            ["<p> &amp; AB é &am"],
        ),
        (
            '<div title="a>b" it\'s>1 < 2 <3</span></p></div>after',
            ["1 < 2 <3", "after"],
        ),
        ("text<script>never closed", ["text"]),
        ("&#" + "9" * 5_000 + ";<div", ["\N{REPLACEMENT CHARACTER}"]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
    ],
    ids=range(7),
)
def test_leaf_blocks(page, blocks):
    assert [text for _, text, _ in parse_page(page).blocks] == blocks


def test_extracts_main_text_from_every_layout(spark, field):
    text_by_layout = dict(
        zip(LAYOUTS, collect_main_text(spark, field, list(LAYOUTS.values())))
    )
    assert text_by_layout == dict.fromkeys(LAYOUTS, f"{TITLE} {FIRST} Yes. {SECOND}")


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize("heading", ["", "Next part"])
def test_keeps_article_sections_with_boilerplate_like_attributes(
    spark, field, tag, heading
):
    topics = "discussion related-work social-impact legal-background binary-search results".split()
    attributes = [
        *(f'id="{topic}"' for topic in topics),
        'class="w-full overflow-hidden"',
    ]
    section = f"<h2>{heading}</h2><p>{SECOND}</p></{tag}>"
    pages = [
        f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{FIRST}</p><{tag} {attribute}>{section}"
        f'<div class="related">{NAV_LINKS_HTML}</div></article><div id="discussion"><p>{NOISE}</p></div>'
        for attribute in attributes
    ]
    expected = " ".join(filter(None, [TITLE, FIRST, heading, SECOND]))
    assert dict(
        zip(attributes, collect_main_text(spark, field, pages))
    ) == dict.fromkeys(attributes, expected)


def test_removes_inline_boilerplate_and_keeps_surrounding_text(spark, field):
    attributes = ['class="advert"', "hidden", 'style="display: none"']
    inline_elements = [
        f"<span {attribute}>Buy <span>this</span> now</span>"
        for attribute in attributes
    ]
    inline_elements += ['<img class="ad">', '<span class="side-effect"></span>']
    pages = [
        f"<article><h1>{TITLE}</h1><p>{FIRST} {x} {SECOND}</article>"
        for x in inline_elements
    ]
    pages.append(
        f"<article><h1>{TITLE}</h1><p>{FIRST}<b hidden>never closed<p>{SECOND}"
    )
    assert collect_main_text(spark, field, pages) == [
        f"{TITLE} {FIRST} {SECOND}"
    ] * len(pages)


def test_handles_empty_deeply_nested_and_very_long_pages(spark, field):
    nested_page = "<div>" * 20_000 + ARTICLE_HTML + "</x>" * 20_000
    long_page = "<article>" + f"<p>{FIRST}" * 3_000
    extracted_texts = collect_main_text(
        spark, field, [None, "", f"<nav>{NAV_LINKS_HTML}</nav>", nested_page, long_page]
    )
    assert extracted_texts == [
        "",
        "",
        "",
        f"{TITLE} {FIRST} Yes. {SECOND}",
        " ".join([FIRST] * 3_000),
    ]


def test_held_out_layouts(spark, field):
    rows = (
        generate_synthetic_pages(spark, 300, seed=1)
        .select("content", extract_main_text("html", field))
        .collect()
    )
    assert sum(" ".join(content) == text for content, text in rows) > 0.75 * len(rows)
    matched_chars = sum(
        len(block) for content, text in rows for block in content if block in text
    )
    assert matched_chars > 0.97 * sum(
        len(block) for content, _ in rows for block in content
    )
    assert matched_chars > 0.93 * sum(len(text) for _, text in rows)


def test_extracts_articles_from_sample_pages(spark, field, sample_folder):
    pages_df = read_table(spark, sample_folder, "pages").select(
        "html", extract_main_text("html", field)
    )
    for page, text in pages_df.collect():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        assert text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
