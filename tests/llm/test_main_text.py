from itertools import product
from random import Random

from shiprisk.llm.main_text import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site work for all of our dear readers, please accept them.</div>
<main><article><header><h1>Title &amp; more</h1></header><p><b>First   paragraph<br>goes on.<p>Short.</p>
<div class="ad">Buy now</div><ul><li>One<li>Two</ul><p>Last &lt;one&gt; <a href="x">linked</a></p></article>
<section id="comments"><p>I liked this article very much, thank you for writing it up for all of us here.</p></section></main>
<form><p>Sign up</p></form><aside><p>Other long texts that somebody may want to read after this one.</p></aside><footer>(c)</footer>"""


def test_the_article_without_its_surroundings():
    assert main_text(PAGE) == "Title & more\nFirst paragraph goes on.\nShort.\nOne\nTwo\nLast <one> linked"


def test_odd_pages(spark):
    pages = [(1, None, "a"), (2, "", "a"), (3, "<<<", "a"), (4, "<p>unclosed <b>text of a page", "a"), (5, "<nav>x</nav>", "a")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert [r.text for r in rows] == ["", "", "<<<", "unclosed text of a page", ""]


def test_the_cut_has_the_lowest_cost():
    pick = Random(2)
    for _ in range(100):
        n = pick.randint(1, 7)
        costs = [pick.randint(-5, 5) for _ in range(n)]
        edges = [(i, pick.randrange(n), pick.randint(0, 4)) for i in range(n)]
        edges = [e for e in edges if e[0] != e[1]]

        def total(labels):
            own = sum(max(0, -c) if label else max(0, c) for c, label in zip(costs, labels, strict=True))
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert total(minimum_cut(costs, edges)) == min(map(total, product([False, True], repeat=n)))


def test_wrappers_of_the_whole_page_keep_its_text():
    story = "\n".join(f"Sentence {i} of a long story tells what happened on that day in the old town by the river." for i in range(6))
    body = "".join(f"<p>{line}</p>" for line in story.split("\n"))
    menu = "<nav><a href=/>Home</a> <a href=/a>About</a></nav>"
    for page in (f"<form id=aspnetForm>{menu}<div>{body}</div></form>", f"<div class='page has-sidebar'>{menu}{body}</div>",
                 f"<form>{menu}<article>{body}</article><div class=sidebar><p>Read more of this</p></div></form>"):
        assert main_text(f"<html><body>{page}<footer>All rights reserved</footer></body></html>") == story


def test_articles_with_odd_names_and_open_elements_keep_their_text():
    lines = [f"Sentence {i} of a long story tells what happened on that day in the old town by the river, and why it matters "
             "to the people there." for i in range(4)]
    body = "".join(f"<p>{line}</p>" for line in lines)
    share = "<div class=social-share><a href=/>Share</a> this</div>"
    page = f"<html><body><article>{body}<div class='social-media-history'>{body}</div>{share}</article></body></html>"
    assert main_text(page) == "\n".join(lines * 2)
    assert main_text(f"<html><body><aside><a href=/>Other pages</a>{body}</body></html>") == "\n".join(lines)
    assert main_text(f"<html><body><article>{body}</article><aside><p>Other pages</p><footer>(c)</body></html>") == "\n".join(lines)
