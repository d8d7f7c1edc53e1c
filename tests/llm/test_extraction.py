"""Main text of made-up web pages."""

import random

from pyspark.sql import functions as F

from pregao.llm import extraction


def page(draw, host, number):
    """One page in the host's layout, and its main text."""
    blocks = [f"Title {number} of <em>{host}</em>"] + [f"Para {number} {draw.randrange(10**6)} &amp; more&nbsp;text &lt;ok&gt;" for _ in range(draw.randrange(1, 6))]
    texts = [" ".join(b.replace("<em>", "").replace("</em>", "").replace("&amp;", "&").replace("&nbsp;", "\xa0").replace("&lt;", "<").replace("&gt;", ">").split()) for b in blocks]
    body = f"<h1>{blocks[0]}</h1>" + "\n".join(f"<p>{b}</p>" for b in blocks[1:])
    nav = "<ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(draw.randrange(2, 6))) + "</ul>"
    comments = "".join(f"<div class=comment><p>Reader {draw.randrange(99)} says no</p></div>" for _ in range(draw.randrange(3)))
    if host == "a.example":
        html = f"<html><head><title>T</title><script>var x='<p>no</p>';</script></head><body><nav>{nav}</nav><article>{body}</article><section id='comments'>{comments}</section><footer>(c) {number}</footer></body></html>"
    else:
        html = f"<html><body><div class='menu top'>{nav}</div><!-- <p>no</p> --><div class='content'>{body}<div class=\"ad-box\">Buy {number}</div></div><div id=sidebar>See {number}</div><form>Mail <input name=q></form></body></html>"
    return html, " ".join(texts)


def test_articles_without_their_surroundings(spark):
    draw = random.Random(12)
    rows, expected = [], {}
    for i in range(80):
        host = draw.choice(["a.example", "a.example", "a.example", "b.example"])
        html, text = page(draw, host, i)
        rows.append((i, f"https://{host}/p/{i}", html, "clash"))
        expected[i] = text
    rows += [(100, None, None, None), (101, "https://a.example/x", "", None), (102, "not a url", "plain words", None), (103, "https://a.example/y", "<article><p>open <b>end", None),
             (104, "https://a.example/long", "<article>" + "<p>long</p>" * 50_000, None)]
    expected |= {100: "", 101: "", 102: "plain words", 103: "open end", 104: " ".join(["long"] * 50_000)}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").withColumn("places", F.lit("clash"))
    found = {r["page_id"]: r["text"] for r in extraction.extract(pages, ["page_id", "host"]).collect()}
    assert found == expected
    assert extraction.extract(pages.limit(0), ["page_id"]).count() == 0


def test_rare_parts_stay_and_fixed_text_goes(spark):
    """Of 600 pages three have a table; every page ends with the same notice, and one article is copied often."""
    rows, expected = [], {}
    for i in range(600):
        text = "copied story" if i % 3 == 0 else f"story {i}"
        extra = f"<table class=results><tr><td>cell {i}</td></tr></table>" if i % 200 == 1 else ""
        rows.append((i, f"https://c.example/{i}", f"<body><article><p>{text}</p>{extra}<p>Write to our desk</p></article><p>visit {i}</p></body>"))
        expected[i] = f"{text} cell {i}" if extra else text
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extraction.extract(pages, ["page_id"]).collect()} == expected


def test_names_around_the_article_exclude_nothing():
    side = "<div class=sidebar><article>teaser</article></div><nav>menu</nav>"
    article = "<article><h1>Title</h1><p>a story of some length</p><div class=share>share it</div></article>"
    for page in (
        f"<html class=has-menu><body class='single right-sidebar'>{article}{side}</body></html>",
        f"<body><div class='sidebar-layout'><div>{article}</div>{side}</div></body>",
        f"<form id=page>{article}{side}</form>",
    ):
        assert extraction.main_text(page, set()) == "Title a story of some length"
    assert extraction.main_text("<body class=post><div>words</div><aside>more</aside></body>", set()) == "words"


def test_names_count_for_what_they_say():
    cases = {
        "<body><div class='content no-sidebar'><p>Text.</p></div></body>": "Text.",
        "<main><div class='social-policy'><p>Text.</p></div></main>": "Text.",
        "<header class=site-header>Site</header><header class='entry-header'><h1>Title</h1></header><div class='entry-content'><p>Text.</p></div>": "Title Text.",
        "<article><p>Start.</p><p class='advert'>Buy</p><p>End.</p><ul><li>one</li><li class=comment>Nice<li>two</ul></article>": "Start. End. one two",
        "<article><p class=ad>Buy<p>Text.</article><div class='left-sidebar'>x</div>": "Text.",
    }
    for page, text in cases.items():
        assert extraction.main_text(page, set()) == text


def test_broken_markup_is_read_once():
    """A megabyte of tags that never end takes well under a second each."""
    from time import perf_counter

    start = perf_counter()
    for junk in ("<a ", "<script ", "<!", "<a '", '</a "x'):
        list(extraction.page_blocks(junk * (1_000_000 // len(junk))))
    assert perf_counter() - start < 10
