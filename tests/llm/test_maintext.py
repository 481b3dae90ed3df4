"""Main text of pages: blocks of odd HTML, and the network on layouts it hasn't learnt from."""

from random import Random

import numpy as np
import pytest

from eventloom.llm.htmlblocks import Paths, blocks
from eventloom.llm.maintext import extract_main_text, main_texts, page_labeller
from eventloom.llm.pagelayouts import MARK, made_up_page
from eventloom.llm.recurrent import Labeller

ARTICLE = ["A title", "A first long paragraph, which says something about a town & its people. It goes on.", "Short.", "The last paragraph of the article ends here."]
BODY = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p>".format(*ARTICLE).replace(" & ", " &amp;\n ")
LAYOUTS = {
    "semantic": f"<nav><a>Home</a><a>News</a></nav><main><article>{BODY}</article><aside><ul><li><a>Other story</a></ul></aside></main><footer>&copy; Site</footer>",
    "divs": f'<div id="menu"><ul><li><a href=1>One</a></li></ul></div><div id="content"><div class="post">{BODY}</div></div><div id="sidebar"><p>About the author of this site and what they do.</p></div><div id="footer">Copyright</div>',
    "notice": f'<div class="cookie-notice"><p>We use cookies on this site.</p><button>OK</button></div><div class="main">{BODY}<div class="advert">Buy cheap shoes today!</div></div><form><label>Your name</label><input></form>',
    "comments": f'<article>{BODY}</article><section class="comments"><h2>2 comments</h2><div class=comment><p>I liked this article a lot, thank you.</p></div></section>',
}


def texts_of(html):
    return [text for text, *_ in blocks(html, Paths())]


@pytest.mark.parametrize(
    "html,want",
    [
        ("", []),
        ("just  text", ["just text"]),
        ("<p>a<b>b</b>c<br>d&nbsp;&amp;lt; &#233;</p>e", ["abc d &lt; é", "e"]),
        ("<p>a<p>b<li>c<li>d</div>e", ["a", "b", "c", "de"]),
        ('<script>var t="</p>";</script>a<!-- <p>no</p> --><style>p{}</style>b', ["ab"]),
        ("a<script>never ends", ["a"]),
        ("a<!-- never ends", ["a"]),
        ("1 < 2 <p title='a > b'>x</p><p title=don't>y</p>", ["1 < 2", "x", "y"]),
        ("<TD>x<td>y</TABLE><div", ["x", "y<div"]),
    ],
)
def test_blocks(html, want):
    assert texts_of(html) == want


def test_slopes_match_differences():
    """Learning one step moves each weight against the measured slope of the loss."""
    rng = np.random.default_rng(2)
    features, labels = rng.standard_normal((9, 5)).astype(np.float32), np.array([0, 1, 1, 0, 1, 0, 0, 1, 1], np.float32)
    first, sizes = np.array([0, 4, 4]), np.array([4, 0, 5])

    def loss(model):
        p = model.label(model.embed(features), first, sizes)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    start, moved = Labeller(5, 4, 3), Labeller(5, 4, 3)
    moved.learn(features, labels, first, sizes, rounds=1)
    agree = total = 0
    for name, weights in start.p.items():
        for i in np.ndindex(weights.shape):
            old = weights[i]
            weights[i] = old + 0.01
            high = loss(start)
            weights[i] = old - 0.01
            slope = (high - loss(start)) / 0.02
            weights[i] = old
            if abs(slope) > 1e-3:
                total += 1
                agree += (moved.p[name][i] - old) * slope < 0
    assert total > 50 and agree >= 0.98 * total


def test_known_layouts_and_new_pages():
    model = page_labeller()
    for name, html in LAYOUTS.items():
        assert main_texts([f"<html><body>{html}</body>"], model)[0].split("\n") == ARTICLE, name
    rng, right, found, wanted = Random(77), 0, 0, 0
    pages = [made_up_page(rng) for _ in range(200)]
    for page, text in zip(pages, main_texts([p.replace(MARK, "") for p in pages], model)):
        want = {t.replace(MARK, "") for t in texts_of(page) if MARK in t}
        got = set(text.split("\n"))
        right, found, wanted = right + len(want & got), found + len(got), wanted + len(want)
    assert right > 0.97 * found and right > 0.97 * wanted


def test_odd_rows(spark):
    long = "<article>" + "<p>One of very many paragraphs, as it were.</p>" * 30000 + "</article>"
    rows = [(1, None, "old"), (2, "", "old"), (3, "<nav><a>Home</a></nav>", "old"), (4, long, "old")]
    got = extract_main_text(spark.createDataFrame(rows * 2, "page_id int, html string, text string"))
    assert got.columns == ["page_id", "html", "text"]
    got = {r.page_id: r.text for r in got.collect()}
    assert (got[1], got[2], got[3]) == ("", "", "")
    assert got[4].count("\n") == 29999
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []
