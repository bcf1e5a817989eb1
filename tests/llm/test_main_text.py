"""Main text of web pages. All pages here are made up for the tests."""

from tillroll.llm.main_text import extract, main_text

NOISE = """<header><a href="/">Site</a> News of the day</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies, please agree.</div><aside>Sidebar, with words</aside>"""
END = """<form>Subscribe <input name=q> now, please</form><section id="comments"><p>Great article, thanks, really!</p>
<p>I disagree, with all of it, and more.</p></section><footer>&copy; Site</footer>"""


def test_article_without_the_page_around_it():
    html = f"""<html><head><title>T</title><style>p{{}}</style></head><body>{NOISE}
      <article><h1>A &amp; B</h1><p>First,   paragraph\n with <b>bold</b> text.<p>Second&nbsp;one<br>continues.
      <script>var t = "</p>";</script><ul><li>one<li>two</ul><div class="ad">Buy, buy, buy!</div></article>{END}</body></html>"""
    assert main_text(html) == "A & B\n\nFirst, paragraph with bold text.\n\nSecond one continues.\n\none\n\ntwo"


def test_container_without_semantic_tags_and_its_siblings():
    body = "".join(f"<div class='part'><p>Part {i}, some words, and more words here.</p></div>" for i in range(4))
    html = f"<body>{NOISE}<div id='content'><h2>Title</h2>{body}<p>End.</p></div><div class='links'>" \
           f"<a href=1>Another story, with a long title, and commas</a></div>{END}</body>"
    assert main_text(html).split("\n\n") == [
        "Title", *[f"Part {i}, some words, and more words here." for i in range(4)], "End."]


def test_sections_named_like_parts_of_the_page_stay():
    html = f"""<body>{NOISE}<article><h1>Study</h1><p>It began, as ever, with words.</p>
      <section id="related-work"><h2 id="related">Related work</h2><p>Others did this, and that.</p></section>
      <section id="discussion"><h2>Discussion</h2><p>We saw <math><mi>x</mi></math>, <span aria-hidden="true">plainly</span>.</p></section>
      <div class="related"><h3>Related</h3><ul><li><a href=1>One more, with commas</a><li><a href=2>Two more</a></ul></div>
      <ul><li><a href=3>Third story, and more</a></ul><div class="notice">Prices may change, at any time.</div></article>{END}</body>"""
    assert main_text(html).split("\n\n") == [
        "Study", "It began, as ever, with words.", "Related work", "Others did this, and that.", "Discussion", "We saw x, plainly."]


def test_points_choose_the_container():
    short = "".join(f"<div><div><p>Box {i}.</p></div></div>" for i in range(20))
    long = "".join(f"<p>Paragraph {i}, which is long, has commas, and goes on for a while, as articles do.</p>" for i in range(9))
    assert main_text(f"<body>{short}<div>{long}</div>{short}</body>").count("Paragraph") == 9
    assert "Box" not in main_text(f"<body>{short}<div>{long}</div>{short}</body>")
    assert main_text(f"<body><article><p>Teaser.</p></article><article>{long}</article></body>").startswith("Paragraph 0")


def test_short_text_and_broken_markup():
    assert main_text("<article><p><b>It.<br></article>") == "It."
    assert main_text("plain text") == "plain text"
    assert main_text("<p>a < b &lt; c</p></div></p><p>d") == "a < b < c\n\nd"
    assert main_text("<nav>Menu</nav><script>x</script>") == ""
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_null_and_empty_pages(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x</p>")], "id int, html string")
    assert [r[0] for r in rows.orderBy("id").select(extract("html")).collect()] == ["", "", "x"]
