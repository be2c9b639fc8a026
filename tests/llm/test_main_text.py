"""Main text of made-up pages in several layouts, and the cut against all labellings."""

import html
import itertools
import os
import random
import re

import numpy as np
import pytest

from revtrend.llm.main_text import content_side, extract_main_text, fit_weights, main_text, run_main_text
from revtrend.llm.page_blocks import FEATURES

# Made-up sentences for the pages below.
ONE = "The ferry to the northern islands will run twice a day from the first of May, the harbour office said."
TWO = "Tickets can be bought on board, and bicycles travel free of charge outside the summer weeks."
THREE = "Older residents remember when the crossing took most of a day."
UNTRAINED = fit_weights(np.zeros((0, len(FEATURES))), np.zeros(0, dtype=bool))

PAGES = {
    "blog": f"""<html><head><title>Ferry</title><style>p {{}}</style></head><body class="has-sidebar">
        <div id="masthead"><a href="/">Harbour News</a></div>
        <ul class="main-menu"><li><a href="/a">Boats</a><li><a href="/b">Weather</a></ul>
        <div class="cookie-notice">We use cookies to make this site work. By reading on you agree to all of them.</div>
        <div class="post"><h2>Ferry returns</h2><p>{ONE}<p>{TWO}<div class="share-buttons"><a href="#">Share this</a></div>
        <blockquote>{THREE}</blockquote></div>
        <section id="comments"><h3>2 comments</h3><article class="comment"><p>I am so glad that the ferry is back, it was about time.</p></article></section>
        <div class="sidebar"><h3>Related</h3><p>The lighthouse was painted again this week, in its old colours.</p></div>
        <footer>&copy; Harbour News</footer></body></html>""",
    "plain table": f"""<body><table><tr><td><a href=/1>Home</a><td><a href=/2>Archive</a><td><a href=/3>Contact us</a></table>
        <h1>Ferry returns</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>
        <p><a href=/p>Previous</a> <a href=/n>Next</a></p></body>""",
    "one form": f"""<form id="aspnetForm"><input name=q><header><h1>Harbour News</h1><nav><a href=/>Home</a></nav></header>
        <main><article><header><h1>Ferry returns</h1></header><p>{ONE}</p><script>var a = "<p>no</p>";</script><p>{TWO}</p>
        <form action=/s><label>Your e-mail address</label><input><button>Subscribe</button></form>
        <p>{THREE}</p></article></main><aside><p>An advert for a very good boat, which you should buy today.</p></aside></form>""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_articles_of_other_layouts(layout):
    assert main_text(PAGES[layout], UNTRAINED) == "\n\n".join(["Ferry returns", ONE, TWO, THREE])


def test_text_of_a_block():
    page = "<article><p>a&amp;b &lt;c&gt;\n\t d<br>e<b>f</b><!-- no --> g&#8364;<p>&nbsp;</p>h<div>i"
    assert main_text(page, UNTRAINED) == "a&b <c> d ef g€\n\nh\n\ni"


@pytest.mark.parametrize("page", [None, "", " ", "<", "<p", "<!--", "<script>x", "</p></div>", "<nav>a</nav>", "<a" * 1000])
def test_pages_without_an_article(page):
    assert main_text(page, UNTRAINED) == ""


def test_the_cut_is_the_cheapest():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randrange(1, 8)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return sum(max(g, 0) if not s else max(-g, 0) for g, s in zip(gains, side)) + sum(c for a, b, c in ties if side[a] != side[b])

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(content_side(gains, ties)) == pytest.approx(least)


def test_a_long_page_is_kept_whole():
    paragraphs = [f"{i}. {ONE}" for i in range(5_000)]
    page = "<nav><a href=/>Home</a></nav><article>" + "".join(f"<p>{p}" for p in paragraphs) + "</article><footer>end</footer>"
    assert main_text(page, UNTRAINED).split("\n\n") == paragraphs


def article_of(page):
    """The blocks between the article tags of the pages table, found by patterns."""
    inside = re.search(r"<article>(.*?)(?:</article>|$)", page or "", re.S)
    blocks = re.split(r"</?(?:p|h1)>", inside[1]) if inside else []
    blocks = [" ".join(html.unescape(re.sub("</?b>", "", b).replace("<br>", " ")).split()) for b in blocks]
    return "\n\n".join(b for b in blocks if b)


def test_all_pages_of_the_table(spark, odd_dir):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).collect()
    found = run_main_text(spark, odd_dir)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    want = sorted((p.page_id, p.url or "", article_of(p.html)) for p in pages)
    rows = found.collect()
    assert sorted((r.page_id, r.url or "", r.text) for r in rows) == want
    assert all(r.n_chars == len(r.text) for r in rows)


def test_clashing_columns_and_no_rows(spark):
    pages = spark.createDataFrame([("x", 1, PAGES["blog"]), ("y", None, None)], "Text string, `a b` int, HTML string")
    assert [(r["a b"], r.n_chars > 0) for r in extract_main_text(spark, pages).orderBy("n_chars").collect()] == [(None, False), (1, True)]
    assert extract_main_text(spark, pages.limit(0)).collect() == []
