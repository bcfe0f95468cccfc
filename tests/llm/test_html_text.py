"""Main text of small pages written here, and templates deduced from them."""

import time

from errorlens.llm.html_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">buy</div>
<article><h1>A &amp; B&#33;</h1><p><b>one
 two</b>x<br>three<p>four&nbsp;five <i>s</i>ix</p><div id="comments"><p>hello</p></div><form>f</form>
<ul><li>a<li>b</ul></article><footer>&copy; x</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "A & B!\n\none twox three\n\nfour five six\n\na\n\nb"
    assert main_text(None) == main_text("") == main_text("<article></article><p>x</p>") == ""
    assert main_text("a < b <p>c<d") == "a < b\n\nc<d"
    assert main_text("<article>é<article class='comment'>no</article>yes") == "é\n\nyes"


def test_what_holds_the_main_element_is_no_side():
    article = "<article class='post comments-open'><p>text</p><div class='comments'>no</div></article>"
    for page in (article, f"<body class='has-sidebar'>{article}", f"<body class=no-sidebar>{article}",
                 f"<form><nav>menu</nav>{article}<aside><article>teaser</article></aside></form>",
                 f"<html><head><title>t</title><body><div class='page search'>{article}</div>",
                 f"<div id=share-prices aria-label='Search results'>{article}</div><aside><article>teaser</article></aside>"):
        assert main_text(page) == "text", page
    assert main_text("<p>a</p><div class='wide sidebar'>b</div><div class='sidebar-left-open'>c</div>") == "a\n\nc"


def test_odd_pages_take_linear_time():
    start = time.time()
    for page in ("<div>" * 20_000 + "x", "<a '" * 3_000, "</p>" * 50_000, "<p>x" * 50_000, "&" * 100_000, "<" * 100_000):
        main_text(page)
    assert time.time() - start < 20


def test_template_texts_are_left_out(spark):
    frame = "<html><body><div class=top>Welcome to the site</div><div class=text><p>{}</p></div></body></html>"
    rows = [(i, f"http://a.example/{i}", frame.format(f"text {i}"), "k") for i in range(12)]
    rows += [(20, "http://b.example/", frame.format("alone"), "k"), (21, None, None, None), (22, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = {r["record"]["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert [out[i] for i in range(12)] == [f"text {i}" for i in range(12)]
    assert out[20] == "Welcome to the site\n\nalone" and out[21] == out[22] == ""
    assert extract_text(pages.filter("false")).count() == 0


def test_template_decides_inside_of_articles(spark):
    """Repeated headings and table heads stay, repeated boxes go, and teasers outside go on hosts of any size."""
    frame = ("<html><body><div class=lead><p>teaser {0}</p></div><article><h2>Ingredients</h2><p>flour {0}</p>"
             "<table><tr><th>Step<th>Time<tr><td>mix {0}<td>5</table><div class=hd><h3>Method</h3></div><p>stir {0}</p>"
             "<div class=box><p>Read us every day</p><p>Join now</p></div></article><p>more {0}</p></body></html>")
    rows = [(i, f"http://a.example/{i}", frame.format(i)) for i in range(12)]
    rows += [(100 + i, f"http://few.example/{i}", frame.format(i)) for i in range(3)]
    rows += [(200 + i, f"http://copies.example/{i}", frame.format(0)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r["record"]["page_id"]: r["text"].split("\n\n") for r in extract_text(pages).collect()}
    text = lambda i: ["Ingredients", f"flour {i}", "Step", "Time", f"mix {i}", "5", "Method", f"stir {i}"]
    assert all(out[i] == text(i) for i in range(12))
    assert all(out[100 + i] == [*text(i), "Read us every day", "Join now"] for i in range(3))
    assert all(out[200 + i] == out[100] for i in range(12))  # copies of one page tell nothing about a template


def test_main_element_is_found_by_its_own_text(spark):
    frame = ("<html><body><div class=top>Welcome <b>all</b></div><div class=day><p>{0}</p></div><div class=text>"
             "<h2>Summary</h2><p>a long text of its own, number {0}</p><p>and another long one, {0}</p></div></body></html>")
    rows = [(i, f"http://a.example/{i}", frame.format(i)) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r["record"]["page_id"]: r["text"].split("\n\n") for r in extract_text(pages).collect()}
    assert all(out[i] == [str(i), "Summary", f"a long text of its own, number {i}", f"and another long one, {i}"]
               for i in range(8))
