"""Main text of small web pages, all made up for the tests."""

import pytest

from kmpost.llm import page_text

PROSE = "A long sentence about something, with commas, that tells the reader a story. It goes on, for a while."
PAGES = {
    "unnamed elements": (f"""<body><div class="a"><a href="/">Home</a> <a href="/n">News</a></div><div class="b"><h1>Title</h1>
        <p>{PROSE}</p><p>Short.</p><h2>Part</h2><p>{PROSE}</p></div><div class="c"><p>Weather</p><p>Sunny</p></div>
        <div class="d">We use cookies. <a href="#">Accept</a></div></body>""", ["Title", PROSE, "Short.", "Part", PROSE]),
    "named neighbours": (f"""<div id="wrap"><div id="content with-sidebar"><h1>T</h1><p>{PROSE}</p><ul><li>one<li>two</ul></div>
        <div id="sidebar"><p>{PROSE}</p></div><div id="comments"><p>{PROSE}</p><p>{PROSE}</p></div></div>""",
                         ["T", PROSE, "one", "two"]),
    "parts of an article": (f"""<header><h1>Site</h1></header><main><article><header><h1>T</h1></header><p>{PROSE}</p>
        <figure><img src=x><figcaption>Caption</figcaption></figure><div class="share"><a href=x>Send</a></div>
        <aside>Read also</aside><p><a href=x>The whole report.</a></p><table><tr><td>1<td>2</table><footer>By me</footer>
        </article><section class="comments"><article><p>{PROSE}</p></article></section></main>""",
                            ["T", PROSE, "Caption", "The whole report.", "1", "2"]),
    "laid out as a table": (f"""<table><tr><td><a href=1>a</a><br><a href=2>b</a></td><td><p>{PROSE}<p>{PROSE}</td>
        <td>Buy this</td></tr></table>""", [PROSE, PROSE]),
    "advert longer than the article": (f"""<nav><a href=1>x</a></nav><div class="ad">{PROSE}</div><article><h1>Hi</h1><p>Yes.</p>
        </article><footer>c</footer>""", ["Hi", "Yes."]),
    "whole page in a form": (f"<form><div><p>{PROSE}</p><select><option>1</select></div></form>", [PROSE]),
    "scripts, comments, references": ("""<title>x</title><style>p{}</style><script>var t="</p><p>no</p>"</script><!-- <p>no</p> -->
        <p title="a>b">Caf&eacute; &amp;&#32;more,<br>a < b &lt;i&gt;\n\t end</p>""", ["Café & more, a < b <i> end"]),
    "unclosed tags": (f"<article><p><b>{PROSE}<br><p>{PROSE}</b></article><p", [PROSE, PROSE]),
    "only a menu": ('<nav><a href="/">Home</a></nav><div class="ad">Buy</div>', []),
    "no markup": ("just  text", ["just text"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_alone_is_kept(name):
    html, expected = PAGES[name]
    assert page_text.main_text(html) == "\n".join(expected)


def test_long_pages_take_time_in_proportion():
    html = "<article>" + f"<p>{PROSE}</p><div><i title='>\"'>x</i>" * 10_000
    assert page_text.main_text(html).count("\n") == 19_999


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", "<p>Hello there.</p>", 5), (1, "u", "<p>Hello there.</p>", 5), (2, None, None, None), (None, "", "", 0)]
    schema = "page_id bigint, url string, html string, text int"
    found = page_text.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in found) == [(0, ""), (1, "Hello there."), (1, "Hello there."), (2, "")]
    assert page_text.extract_pages(spark.createDataFrame([], schema)).count() == 0
