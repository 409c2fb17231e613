"""Article extraction on made-up pages of several layouts."""
import pytest

from marketspark.llm.page_text import extract_pages, main_text

LONG = "This is a sentence of the article, and it goes on for a while. So does the next one, with a comma."
BODY = f"<h1>The title</h1><p>{LONG}</p><h2>Part</h2><p>Short.</p><p>{LONG}</p>"
TEXT = f"The title\n\n{LONG}\n\nPart\n\nShort.\n\n{LONG}"
MENU = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(12))

LAYOUTS = {
    "declared": f"<nav><ul>{MENU}</ul></nav><article>{BODY}</article><footer>&copy; A long notice, with points. And more.</footer>",
    "article with its own header": f"<header><p>Site, since 1999.</p></header><main><article><header><h1>The title</h1></header>"
                                   f"{BODY.removeprefix('<h1>The title</h1>')}<footer>Tags: a, b.</footer></article></main>",
    "named parts": f'<div id="header"><p>Site, since 1999.</p></div><div class="site-nav"><ul>{MENU}</ul></div>'
                   f'<div class="content">{BODY}<div class="share"><p>Share, like, post.</p></div></div>'
                   f'<div id="cookie-notice"><p>{LONG}</p></div><div class="sidebar"><p>{LONG}</p></div>',
    "reader comments": f'<div class="post">{BODY}</div><section id="comments"><h3>3 comments</h3><article class="comment"><p>{LONG}</p>'
                       f'</article></section><form><p>Write, please.</p><textarea>{LONG}</textarea></form>',
    "unnamed list of links": f"<div><ul>{MENU}</ul></div><div><div>{BODY}</div></div>",
    "page inside a form": f'<form id="page"><div class="menu">{MENU}</div><div class="wrap with-sidebar">{BODY}</div></form>',
    "teasers beside it": f'<article>{BODY}</article><aside><article><p>Another story, in short.</p></article></aside>'
                         f'<article><p>One more, elsewhere.</p></article>',
    "scripts and comments": f'<style>p{{}}</style><script>var x = "</p><p>no</p>";</script><!-- <p>{LONG}</p> --><article>{BODY}</article>'
                            f'<noscript><p>{LONG}</p></noscript><div hidden><p>{LONG}</p></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_only_the_article_stays(layout):
    page = f"<!DOCTYPE html><html><head><title>T &amp; t</title></head><body class='has-sidebar'>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == TEXT


def test_text_inside_blocks():
    cases = {
        "": "", "plain text\n only": "plain text only", "<p>a &lt;b&gt; &amp;amp; &#233;&nbsp;x</p>": "a <b> &amp; é x",
        "<p><b>one<br>two<br><p>three": "one two\n\nthree", "<p>a < b and c > d</p>": "a < b and c > d",
        "<p>un<i>brok</i>en</p>": "unbroken", "<p title='a > b'>x</p>": "x", "<p>x<!-- never closed": "x", "<p>x <a href='": "x",
        "<P>UPPER</P ><script>never closed": "UPPER", "<ul><li>a<ul><li>b</ul><li>c</ul>": "a\n\nb\n\nc",
    }
    assert {page: main_text(page) for page in cases} == cases


def test_long_and_broken_pages_end_soon():
    assert main_text("<div>" * 100_000 + "deep, but there.") == "deep, but there."
    assert len(main_text("<p>A sentence, again. " * 20_000).split("\n\n")) == 20_000
    assert main_text("<button>" * 20_000 + "x") == "x"
    assert main_text('<a href="' * 20_000) == ""


def test_extract_pages_keeps_every_row(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, f"<article>{BODY}</article>"), (3, None, f"<article>{BODY}</article>"), (None, "v", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "5 AS n_chars")
    found = sorted((tuple(r) for r in extract_pages(pages).collect()), key=repr)
    assert found == sorted([(1, "u", "", 0), (2, "u", "", 0), (3, None, TEXT, len(TEXT)), (3, None, TEXT, len(TEXT)),
                            (None, "v", "é", 1)], key=repr)
    assert extract_pages(pages.limit(0)).count() == 0
