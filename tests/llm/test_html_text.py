"""Main text of pages made for the test, whose articles are known."""

from __future__ import annotations

from voltgrid.llm.html_text import Page, main_texts

FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar"><nav><a href=/>Home</a></nav>
<div id="cookie-notice">We use cookies.</div><div class="wrap"><div class="story-{n}">{article}</div>
<div class="box"><p>{other}</p></div><div class="comments"><p>First!</p></div></div><footer>&copy; us</footer></body></html>"""


def texts_of(spark, pages):
    rows = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text int")).collect()
    return sorted(((r["page_id"], r["text"]) for r in rows), key=str)


def test_pages_follow_the_paths_of_their_host(spark):
    long, short = "<p>Long and <b>winding</b> story.</p>" * 20, "<p>A brief one.</p>"
    other = "An unmarked box that holds more words than the brief story."
    pages = [(i, f"http://a.example/{i}", FRAME.format(n=i, article=long, other="Box."), 1) for i in range(5)]
    pages.append((9, "http://A.example:80/9", FRAME.format(n=9, article=short, other=other), 1))
    found = dict(texts_of(spark, pages))
    assert found[0] == " ".join(["Long and winding story."] * 20)
    assert found[9] == "A brief one."
    # Alone, the short page is read by its own best container.
    assert dict(texts_of(spark, pages[-1:]))[9] == other


def test_odd_pages(spark):
    pages = [(None, None, None, 1), (1, "", "", 1), (2, "x", "no &amp; markup &lt;b&gt;", 1), (2, "x", "no &amp; markup &lt;b&gt;", 1),
             (3, "http://b.example", "<p>never <i>closed <!-- gone", 1), (4, "http://b.example", "<div>" * 30_000 + "deep", 1)]
    assert texts_of(spark, pages) == sorted([(None, ""), (1, ""), (2, "no & markup <b>"), (2, "no & markup <b>"), (3, "never closed"), (4, "deep")], key=str)
    assert texts_of(spark, []) == []


def text(source):
    page = Page(source)
    return page.text(page.best_path()[0])


def test_markup():
    assert text('<article><h1>Ti&shy;tle</h1><div><p>One<br>two <a href="/">th</a>ree</p>four</div></article>') == "Ti\xadtle One two three four"
    assert text('<p title="a > b">x<script>var t="</p><p>no";</script>y</p>') == "xy"
    assert text("<article><ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table></article>") == "a b 1 2 3"
    assert text('<main><div class="post-header">Menu</div><form>Mail <input></form><p hidden>h</p>body<div class="no-comments">text</div></main>') == "body text"
    assert text("<aside>s</aside><p>a</span></div></p>b < c & d") == "a b < c & d"
