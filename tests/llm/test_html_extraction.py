"""Main-text extraction from pages that are made up for the tests."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_extraction import extract_main_text, main_text
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

LONG = generate_text(1, 120)
OTHER = generate_text(2, 90)
BLURB = generate_text(3, 14)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BODY = f"<h1>Title</h1><p>{LONG}</p><h2>Part</h2><p>Short.</p><p>{OTHER}</p><p>End.</p>"
ARTICLE = f"Title\n{LONG}\nPart\nShort.\n{OTHER}\nEnd."
LINK_ROW = '<p><a href="/">Home</a> | <a href="/terms">Terms</a></p>'
USER_COMMENTS = "".join(
    f'<div><a href="/u">user</a><div>{generate_text(n, 30)}</div></div>'
    for n in range(9)
)

PAGES = {
    "marked by elements": f"""<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style>
        <script>var t="</p>";</script></head><body><header><h1>Site</h1>{BLURB}</header>
        <nav>{MENU}</nav><!-- note --><article>{BODY}<footer>{BLURB}</footer></article>
        <aside><p>{generate_text(4, 400)}</p></aside><footer>{BLURB}</footer></body></html>""",
    "marked by names": f"""<body class="has-sidebar"><div id="cookieNotice">{BLURB}</div>
        <div class="layout with-sidebar"><div class="post tag-ads">{BODY}<div class="ad-slot">
        {BLURB}</div></div><div class="sidebar">{OTHER}</div></div>
        <section id="comments"><p>{generate_text(5, 900)}</p></section>""",
    "not marked at all": f"""<div class="x1">{MENU}</div><div class="x2">{BLURB}</div>
        <div class="x3">{BODY}</div><div class="x4">{USER_COMMENTS}</div><div class="x5">{BLURB}</div>""",
    "without layout": f"{MENU}{BODY}{MENU}",
    "laid out as a table": f"<table><tr><td>{MENU}<td>{BODY}<td>{BLURB}</table>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><main>{BODY}<button>Send</button></main></form>",
    "in sections": f"""{MENU}<div><h1>Title</h1><section><p>{LONG}</p></section><section>
        <h2>Part</h2><p>Short.</p><p>{OTHER}</p></section><section>End.</section></div>""",
    "with comments as articles": f"""<article><header><h1>Title</h1><p>By a writer</p></header>
        {BODY.removeprefix("<h1>Title</h1>")}{MENU}<article>{generate_text(6, 500)}</article>
        <form><label>Name</label><textarea>Write here</textarea></form></article>""",
    "between unmarked boxes": f"""<div><div>{MENU}</div><div>{BLURB}</div>{BODY}
        <div>{USER_COMMENTS}</div><div>{BLURB}</div></div>""",
    "with boxes for paragraphs": f"""<div>{BLURB}</div><div class="a">{BODY.replace("p>", "div>")}
        </div><div class="b">{f"<div>{OTHER}</div>" * 4}</div>""",
    "in a misleading frame": f"""<div class="page sidebar-left"><div class="text"><header>
        {BODY.replace("</h1>", "</h1>By a writer</header>").replace("<h2", '<h2 id="related"')}""",
    "below a site header": f"<header><h1>Site</h1>{MENU}</header>{BODY}<footer>{BLURB}</footer>",
    "with comments under a heading": f"""<article>{BODY}<section><div><h2>2 Comments</h2></div>
        <p>{generate_text(7, 600)}</p></section></article>""",
    "marked by other attributes": f"""<article>{BODY}<div aria-label="Advertisement">{BLURB}</div>
        <div itemprop="comment"><p>{generate_text(8, 300)}</p></div></article>""",
    "between menus on one line": f"<div>{LINK_ROW}{BODY}{LINK_ROW}</div>",
    "broken off in a tag": f'<article>{BODY}<a href="/next',
    "after a comment that never ends": f"<nav>{MENU}</nav><article><!-- note >{BODY}</article>",
    "never closed": f"{MENU}<article>{BODY.replace('</p>', '').replace('<p>', '<p><b>')}",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(PAGES[layout]) == ARTICLE


def test_decodes_entities_and_collapses_whitespace():
    page = """<article><p> Fish &amp;\n\t<b>ch</b>ips&nbsp;&#8364;5 &lt;p&gt; <a href="/">here</a>
        <span hidden>no</span><span class="ad">no</span></p>one<br>two<ul><li>a<li>b</ul>"""
    assert main_text(page) == "Fish & chips €5 <p> here\none\ntwo\na\nb"


def test_prefers_short_article_element_over_longer_plain_div():
    assert (
        main_text(f"<div>{LONG}</div><article><h1>Hi</h1><p>Yes.</p></article>")
        == "Hi\nYes."
    )


def test_preserves_lead_paragraph_between_headline_and_body():
    page = f"{MENU}<main><h1>Title</h1><p>{BLURB}</p><div><p>{LONG}</p><p>{OTHER}</p></div></main>"
    assert main_text(page) == f"Title\n{BLURB}\n{LONG}\n{OTHER}"


def test_treats_page_level_form_as_wrapper():
    assert (
        main_text(f"<form>{MENU}<div><h2>Part</h2><p>{LONG}</p></div></form>")
        == f"Part\n{LONG}"
    )
    assert main_text(f"{MENU}<form><h2>Sign in</h2><p>{BLURB}</p></form>") == ""


def test_preserves_comments_in_code_blocks():
    code = '<pre>x = 1 <span class="comment"># one</span></pre>'
    assert main_text(f"<article>{BODY}{code}</article>") == f"{ARTICLE}\nx = 1 # one"


@pytest.mark.parametrize("opening", ["<a ", "</a", "<!--", "<!-- >", "<?", "<!["])
def test_unterminated_markup_does_not_stall_parser(opening):
    start = time.process_time()
    assert main_text(f"<article>{BODY}{opening * 100_000}") == ARTICLE
    assert time.process_time() - start < 5


FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <nav> <main> <a href> <svg/> <![x <!-- &# text"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS.split()) | st.text(max_size=3), max_size=25))
def test_malformed_markup_produces_trimmed_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(n, 1 + n % 70) for n in range(3000)]
    large_page = "<div>" * 5000 + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    expected = {None: "", "": "", f"<nav>{MENU}</nav>": "", "plain": "plain"}
    expected[large_page] = "\n".join(paragraphs)
    duplicated_rows = [(None, html) for html in expected] * 2
    pages_df = spark.createDataFrame(duplicated_rows, "url string, html string")
    rows = extract_main_text(
        with_conflicting_columns(pages_df.withColumn("text", pages_df.url))
    ).collect()
    assert [row.text for row in rows] == list(expected.values()) * 2
    assert_columns_preserved(rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []
