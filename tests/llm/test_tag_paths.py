"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanscope.llm.queries import page_texts, read_corpus_table
from loanscope.llm.tag_paths import extract_main_text, main_text
from loanscope.sources.tables import small_table
from tests.llm.corpora import random_prose, with_clashing_columns

RNG = random.Random(0)
FIRST, SECOND, THIRD = (random_prose(RNG, n) for n in (70, 50, 90))
BLURB = random_prose(RNG, 14)
RANT = random_prose(RNG, 200)
ARTICLE_HTML = f"<p>{FIRST}<p>{SECOND}</p><h2>Part two</h2><ul><li>one<li>two</ul><p>So.</p><p>{THIRD}</p>"
EXPECTED_TEXT = "\n".join(
    ["Title", FIRST, SECOND, "Part two", "one", "two", "So.", THIRD]
)
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(30))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article><header><h1>Title</h1>
        <p>By A. Writer</p></header>{ARTICLE_HTML}<aside>{BLURB}</aside></article><section id="comments"><article><p>{RANT}
        </article></section></main><form><label>Mail</label><p>{BLURB}</form><footer><p>{BLURB}</footer>""",
    "named": f"""<div class="page has-sidebar"><div class="cookieNotice">{BLURB}</div><div class="post"><h1>Title</h1>
        <div class="post-body">{ARTICLE_HTML}<div class="ad-slot">{BLURB}</div></div></div>
        <div class="side_bar sidebar"><p>{RANT}</div></div>""",
    "unnamed": f"""<div class="qx"><ul>{NAV_LINKS_HTML}</ul></div><div class="zt">{BLURB}</div><div class="w"><div class="k">
        <h1>Title</h1>{ARTICLE_HTML}<div class="j">{BLURB}</div></div><div class="r"><h3>More</h3><p>{BLURB}<p>{BLURB}</div>
        <div class="u">{f"<div class='v'><b>someone</b><p>{BLURB}</div>" * 6}</div></div><div>© 2020, Site.</div>""",
    "wrapped": f"""<form id="page"><div class="content-sidebar-wrap"><article class="comments-open"><h1>Title</h1>
        {ARTICLE_HTML}</article><div class="sidebar"><p>{BLURB}</div></div><div id="footer">{BLURB}</div></form>""",
    "talkative": f"""<div class="a"><h1>Title</h1>{ARTICLE_HTML}</div><div class="b">{f"<div><p>{THIRD}</div>" * 4}</div>""",
    "divs": f"""<div class="x">{BLURB}</div><div class="y"><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div>
        <h2>Part two</h2><ul><li>one<li>two</ul><div>So.</div><div>{THIRD}</div></div><p>{BLURB}""",
    "header in main": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{ARTICLE_HTML}</main>",
    "named header": f"""<article><div class="entry-header"><div><div><h1>Title</h1></div></div><p>By A. Writer</div>
        <div class="entry-content">{ARTICLE_HTML}</div></article>""",
    "lesser title": f"<article><header><h2>Title</h2></header>{ARTICLE_HTML}<aside><header><h2>Also</h2></header></aside>",
    "nested comments": f"""<article><h1>Title</h1>{ARTICLE_HTML}<section><h2>Readers say</h2>
        {f"<article><header><h3>Someone</h3></header><p>{RANT}</article>" * 3}</section></article>""",
    "teasers": f"""<main><article><h1>Title</h1>{ARTICLE_HTML}</article><div><h2>Read on</h2>
        {f"<article><p>{RANT}</article>" * 9}</div></main>""",
    "roles": f"""<div role="main"><h2>Title</h2>{ARTICLE_HTML}<div role="search"><p>{BLURB}</div></div>
        <div class="z"><p>{THIRD}<p>{THIRD}</div>""",
    "box of links": f'<div><h1>Title</h1>{ARTICLE_HTML}<div class="k"><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div></div>',
    "table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td class="a"><h1>Title</h1>{ARTICLE_HTML}<td class="b"><p>{BLURB}
        <tr><td>{BLURB}</table>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>x="</p><p>no"</script></head><body>'
    assert main_text(head + LAYOUTS[layout]) == EXPECTED_TEXT


def test_prefers_short_article_over_long_surrounding_text():
    assert (
        main_text(
            f"<div>{FIRST}</div><article><h1>Title</h1><p>Yes</article><div><p>{RANT}</div>"
        )
        == "Title\nYes"
    )


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = f'<p>{FIRST}<h2 id="social-history">Past</h2><pre>x = 1 <span class="comment"># one</span></pre>'
    assert main_text(page) == f"{FIRST}\nPast\nx = 1 # one"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b\n\t<b>bo</b>ld &lt;p&gt;&#x1F600;&nbsp;x <!-- no --><i hidden>no</i><a href=x>link</a> <br>next"
    assert main_text(page + '<a href="cut of') == "a&b bold <p>😀 x link\nnext"


def test_page_texts_job_returns_only_article_text(spark, medium_dir):
    pages = {
        row.page_id: row.html
        for row in read_corpus_table(spark, medium_dir, "pages").collect()
    }
    extracted = page_texts(spark, medium_dir).collect()
    assert len(extracted) == len(pages)
    for row in extracted:
        blocks = re.split(
            "<[^>]+>",
            re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1],
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <td> <li> </div> <div <h1> <header> <a> <![ <!-- &#9 x. > <svg/>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "Deep."
    long_html = "<p>Again and again.</p>" * 50_000
    htmls = [
        None,
        "",
        "<nav>Home</nav>",
        "bare 😀",
        "bare 😀",
        f"&#{'9' * 5000};",
        nested_html,
        long_html,
    ]
    pages = small_table(
        spark,
        [(None, None, page) for page in htmls],
        "page_id long, url string, html string",
    )
    extracted = extract_main_text(with_clashing_columns(pages, "text", "n_chars"))
    assert [row.n_chars for row in extracted.collect()] == [
        0,
        0,
        0,
        6,
        6,
        1,
        5,
        17 * 50_000 - 1,
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
