"""The pages in this module, with their notices and reader comments, are made up for the tests."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import row_counter, make_paragraph, table, with_clashing_columns
from tillhouse.llm.corpus import read_table
from tillhouse.llm.html_text import extract_pages, extract_main_text
from tillhouse.llm.queries import page_texts


def make_passage(seed: object, num_sentences: int = 3) -> str:
    return " ".join(
        f"{make_paragraph(5, (seed, n))}, {make_paragraph(6, n)}."
        for n in range(num_sentences)
    )


LINES = [
    "The title",
    make_passage(1),
    "A heading",
    make_passage(2),
    "First",
    "Second",
    "Yes.",
    make_passage(3),
]
BODY = "<p>{1}<h2>{2}</h2><p>{3}</p><ul><li>{4}<li>{5}</ul><p>{6}<p>{7}</p>".format(
    *LINES
)
TITLE = f"<h1>{LINES[0]}</h1>"
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9)) + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{make_passage(n, 6)}</p></div>" for n in range(10, 20)
)
BLURB = f"<p>{make_passage('blurb', 2)}</p>"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style>
        <script>var t="</p>";</script></head><body><header><h1>Site</h1>{BLURB}</header>
        <nav>{MENU}</nav><main><article><header>{TITLE}</header>{BODY}<aside>{BLURB}</aside>
        <form><label>Mail</label><input><button>Go</button></form><!-- <p>note</p> --></article>
        <section id="comments"><article>{COMMENTS}</article></section></main><footer>{BLURB}""",
    "named": f"""<body class="single sidebar-left"><div class="cookieNotice">{BLURB}</div>
        <div class="wrap has-sidebar"><div id="menu">{MENU}</div><div class="post">{TITLE}
        <div class="ad-slot">{BLURB}</div>{BODY}<div class="comment-list">{COMMENTS}</div></div>
        <div class="sidebar">{BLURB * 9}</div></div><div style="display: none">{BLURB}</div>""",
    "unnamed": f"""<body><div>{MENU}</div><div><div>{TITLE}{BODY}</div><div>{BLURB * 2}</div>
        <div>{COMMENTS}</div></div><div>All rights reserved, 2020.</div>""",
    "title apart": f"""<body><div>{MENU}</div><div><div><div class="top">{TITLE}</div>
        <div class="x1">{BODY}</div></div><div class="x2">{BLURB}</div></div><p>Contact us.</p>""",
    "table": f"""<table><tr><td colspan=3>Welcome<tr><td>{MENU}<td>{TITLE}{BODY}<td>{BLURB}
        <tr><td>Imprint, terms.</table>""",
    "misleading names": f"""<div class="page sidebar-right"><div><div class="post-header">{TITLE}
        </div><font>{BODY.replace("<h2>", "<h2></font>")}</div></div><div id=footer>{BLURB}""",
    "site name on top": f"""<div><h1>Site</h1>{MENU}</div><div>We use cookies, sorry.</div>
        <div><div><h2>{LINES[0]}</h2>{BODY}</div></div><div>Imprint.</div>""",
    "page in a form": f"<form><div>{MENU}</div><main>{TITLE}{BODY}</main><div>{BLURB}</div></form>",
    "linked heading": f"<div>{TITLE}{BODY.replace('A heading', '<a href=#a>A heading</a>')}</div>",
    "announced comments": f"<div>{TITLE}{BODY}<div><h3>10 Comments</h3>{COMMENTS}</div></div>",
    "headed links": f"<article>{TITLE}{BODY}<div><h3>Read on</h3>{MENU}</div></article>",
    "labelled advert": f"<article>{TITLE}<div>Advertisement<iframe></iframe></div>{BODY}</article>",
    "unnamed notice": f"<body><div>{make_passage('notice')}</div><div>{MENU}</div>{TITLE}{BODY}</body>",
    "german comments": f"<div>{TITLE}{BODY}<div><h3>10 Kommentare</h3>{COMMENTS}</div></div>",
    "unwrapped comments": f"<div>{TITLE}{BODY}<h3>Comments</h3>{COMMENTS}</div>",
    "nested articles": f"<article>{TITLE}{BODY}<div><article>{BLURB}</article></div></article>",
    "microdata comment": f"<div>{TITLE}{BODY}<div itemprop=comment>{BLURB}</div></div>",
    "spoken label": f"<article>{TITLE}<div aria-label=Advertisement>{BLURB}</div>{BODY}</article>",
    "open anchor": f"<article>{TITLE}<a name=top>{BODY}</article>",
    "state class": f"<div class='post comments-open'>{TITLE}{BODY}</div><div id=comments>{COMMENTS}",
    "header in a div": f"<div><header>{TITLE}</header>{BODY}</div><footer>{BLURB}</footer>",
    "site name and motto": f"""<div><h1>Site</h1><p>Our motto.</p></div><div>{MENU}</div>
        <main><h2>{LINES[0]}</h2>{BODY}</main><div>{BLURB}</div>""",
    "weak column": f"<div>{TITLE}<div>{BODY}</div><div class=x><p>About us.</p></div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == LINES


def test_falls_back_to_text_ratios_without_headline_or_class_names():
    page = f"<div>{MENU}</div><div>{BLURB}</div><div><div>{BODY}</div></div><div>Call us.</div>"
    assert extract_main_text(page).split("\n") == LINES[1:]


def test_short_line_near_headline_does_not_outrank_distant_body():
    page = f"<div><div><div><div>{TITLE}<p>In brief.</div></div></div><div>{BODY}</div></div>"
    assert extract_main_text(page + BLURB).split("\n") == [
        LINES[0],
        "In brief.",
        *LINES[1:],
    ]


def test_unlabelled_comments_do_not_outrank_short_article():
    page = f"<div>{MENU}</div><div><div>{TITLE}<p>Just one line.</p></div><div>{COMMENTS}</div></div>"
    assert extract_main_text(page).split("\n") == [LINES[0], "Just one line."]


@pytest.mark.parametrize(
    "parts",
    [
        "<section><p>{}</p></section><section><h2>{}</h2><div><p>{}</p></div></section>",
        "<div class=a><p>{}</p></div><div class=b><h2>{}</h2><p>{}</p></div>",
        "<div class=a>{}</div><div class=b>{}</div><div class=c>{}</div>",
    ],
)
def test_keeps_short_final_section_with_low_scoring_tag_path(parts):
    lines = [make_passage(1, 12), "A heading", make_passage(2, 1)]
    page = (
        f"<div>{MENU}</div><div>{TITLE}{parts.format(*lines)}</div><div>{BLURB}</div>"
    )
    assert extract_main_text(page).split("\n") == [LINES[0], *lines]


@pytest.mark.parametrize(
    "markup, lines",
    [
        ("<pre>x = 1 <span class='comment'># one</span></pre>", ["x = 1 # one"]),
        (
            "<blockquote><p>Quoted.</p><footer>Someone</footer></blockquote>",
            ["Quoted.", "Someone"],
        ),
        ("<table><tr class=header><th>Name<tr><td>Ada</table>", ["Name", "Ada"]),
        (
            "<p>See <a class=related href=x>this study</a>, too.",
            ["See this study, too."],
        ),
        (
            f"<h2>Related posts</h2>{BLURB}<h2>Last</h2><p>The end.",
            ["Last", "The end."],
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(markup, lines):
    assert (
        extract_main_text(f"<article>{TITLE}{BODY}{markup}</article>").split("\n")
        == LINES + lines
    )


def test_decodes_entities_and_does_not_split_blocks_on_inline_markup():
    page = "<article><p> Fish&nbsp;&amp;\n <i>chi</i>ps, <a href=x>&lt;b&gt;</a> &#233;&#x1F642;"
    assert (
        extract_main_text(f"{page}<b>!<br>Next<p>Last")
        == "Fish & chips, <b> é🙂!\nNext\nLast"
    )


MARKUP = (
    "<p> </p> <a> </a> <h1> <div> </div> <article> <li> <svg> <script> <!-- <![ < &# x."
)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from(MARKUP.split()) | st.text(max_size=3), max_size=30).map(
        "".join
    )
)
def test_malformed_html_yields_trimmed_lines(markup):
    text = extract_main_text(markup)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark, small_extract):
    expected = []
    for page in read_table(spark, small_extract, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = filter(
            None, (" ".join(html.unescape(block).split()) for block in blocks)
        )
        text = "\n".join(lines)
        expected.append((page.page_id, page.url, text, len(text)))
    assert row_counter(page_texts(spark, small_extract)) == row_counter(expected)


def test_handles_edge_case_pages(spark):
    paragraphs = [make_passage(n, 1) for n in range(10_000)]
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", f"<nav>{MENU}</nav>{MENU}", ""),
    ]
    cases += [(None, "u", "bare 🙂 text", "bare 🙂 text")] * 2
    cases += [(4, "u", "<p>".join(["", *paragraphs]), "\n".join(paragraphs))]
    cases += [(5, "u", "<div><b>" * 30_000 + "Deep." + "</i>" * 30_000, "Deep.")]
    schema = "page_id long, url string, html string, text string"
    actual = extract_pages(with_clashing_columns(table(spark, cases, schema)))
    assert row_counter(actual) == row_counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_pages(table(spark, [], schema)).isEmpty()
