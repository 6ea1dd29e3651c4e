import time

from touchcredit.llm.pages import extract, extract_pages, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu entry</a></li></ul></nav><!-- ad <p>x</p> --><div class="ad">Buy this now, it is a very good offer.</div>
<article><h1>Head &amp; line</h1><p><b>First   para<br>goes on.<br><p>Second&nbsp;<i>para</i>graph &lt;here&gt;.</p><form><input><p>Fill in</p></form>
<div class="comments-12"><p>I do not agree with any of this at all.</p></div></article><footer>&copy; host</footer></body></html>"""


def test_article_without_furniture():
    assert extract(PAGE, None) == "Head & line\nFirst para goes on.\nSecond paragraph <here>."


def test_text_far_below_the_chosen_container():
    page = "<body><article><p>" + "Much text. " * 9 + "</p>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>End</p></article>aside</body>"
    assert extract(page, None).split("\n")[1:] == ["deep", "End"]


def test_host_consensus_overrules_a_misleading_page(spark):
    usual = "<body><div class='post-{0}'><p>{1}</p></div><div class=extra><p>Side text.</p></div></body>"
    rows = [(i, f"http://www.a.example/{i}", usual.format(i, "Some long text of this post. " * 5), "x") for i in range(9)]
    rows.append((9, "http://a.example/9", usual.format(9, "Short.").replace("Side text.", "Side text that is long. " * 9), "x"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_pages(df).collect()}
    assert got[9] == "Short." and got[3] == ("Some long text of this post. " * 5).strip()


def test_odd_rows(spark):
    rows = [
        (1, None, None, "x"), (2, "http://b.example", "", "x"), (3, "no url", "bare text", None), (None, None, "<p>one<p>two", "x"),
        (5, "http://c.example", "<div>" * 3000 + "deep" + "</div>" * 10, "x"), (6, "http://c.example", "<body><a title='unclosed>text</body>", "x"),
        (7, "http://d.example", "<body>" + "<p>word</p>" * 50000, "x"), (7, "http://d.example", "<body>" + "<p>word</p>" * 50000, "x"), (8, "x", "<script>never closed", "x"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    got = [(r.page_id, r.text) for r in extract_pages(df).collect()]
    assert len(got) == 9 and got.count((7, "\n".join(["word"] * 50000))) == 2
    assert dict(got)[1] == dict(got)[2] == dict(got)[8] == ""
    assert dict(got)[3] == "bare text" and dict(got)[None] == "one\ntwo" and dict(got)[5] == "deep"
    assert extract_pages(df.limit(0)).count() == 0


def test_nested_and_split_articles_stay_whole(spark):
    long, side = "Some long text of this story. " * 9, "<div class=extra><p>Side text.</p></div>"
    pages = {
        "nested": f"<body><article><h1>Head</h1><p>Lead</p><div class=entry><p>{long}</p></div></article>{side}</body>",
        "titled": f"<body><div class=post><h1>Head</h1><p>Lead</p><div class=entry><p>{long}</p></div></div>{side}</body>",
        "split": f"<body><article><section class=a><p>Head</p></section><section class=b><p>Lead</p></section><section class=c><p>{long}</p></section></article>{side}</body>",
        "loose": f"<body><div class=a><p>Head</p><p>Lead</p></div><div class=b><p>{long}</p></div>{side}</body>".replace("Lead", "Lead " * 40),
    }
    df = spark.createDataFrame([(f"http://{k}.example/{i}", v) for k, v in pages.items() for i in range(3)], "url string, html string")
    for r in extract_pages(df).collect():
        assert " ".join(r.text.replace("Lead " * 39 + "Lead", "Lead").split("\n")) == f"Head Lead {long.strip()}", r.url


def test_furniture_words_on_wrappers_of_the_article():
    story = "Some long text of this story. " * 9
    page = "<body><div class='{0}'><div class='{1}'><h1>Head</h1><p>{2}</p></div><div class=sidebar><p>Side text.</p></div></div><div class=comments><p>{3}</p></div></body>"
    for names in (("content has-sidebar", "entry"), ("site", "elementor-widget"), ("no-sidebar", "widget"), ("page", "entry")):
        assert extract(page.format(*names, story, "I do not agree."), None) == f"Head\n{story.strip()}", names
    assert extract(page.format("has-sidebar", "entry", "Short text.", "I do not agree. " * 3), None) == "Head\nShort text."


def test_form_around_the_whole_page():
    story = "Some long text of this story. " * 9
    page = f"<body><form id=main action=/><nav>Menu</nav><div class=entry><h1>Head</h1><p>{story}</p></div><div class=search>Find it</div></form></body>"
    assert extract(page, None) == f"Head\n{story.strip()}"


def test_headline_in_the_header_of_an_article():
    story = "Some long text of this story. " * 9
    for header in ("<header>", "<header class=entry-header>", "<div class=post-header>"):
        end = header[1:].split()[0].rstrip(">")
        page = f"<body><header><h1>Site name</h1></header><article>{header}<h1>Head</h1></{end}><p>{story}</p><form><p>Your name</p></form></article></body>"
        assert extract(page, None) == f"Head\n{story.strip()}", header


def test_time_grows_with_the_length_of_damaged_pages():
    # Made up for the test: tags that are never closed, and end tags of elements that were never opened.
    n, start = 100_000, time.monotonic()
    assert extract("<body><article>" + "<span>" * n + "deep" + "</b>" * n + "</article>", None) == "deep"
    assert extract("<body><article>" + "<span><b>x</i>" * n + "</article>", None) == "x" * n
    assert time.monotonic() - start < 30


def test_page_table(spark, tmp_path):
    rows = [(1, "http://a.example/1", "<body><article><p>caf&eacute;  au\nlait</p></article></body>"), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = page_texts(spark, str(tmp_path))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect())) == [(1, "http://a.example/1", "caf\u00e9 au lait", 12), (2, None, "", 0)]
