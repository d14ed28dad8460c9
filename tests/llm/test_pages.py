"""Archives and main texts of pages made up for the tests."""

import base64
import gzip
import hashlib
import itertools
import random
import time
from collections import defaultdict

from conftest import data_root

from marquee.llm import archives, main_text

PAGES = [(1, "http://a/", "<p>x"), (2, None, "<p>x"), (3, "http://c/\r\nX: y", None), (4, "http://d/", ""), (5, "é", "é" * 300_000), (None, "http://e/", "q"), (1, "http://a/", "<p>x")]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    whole = archives.write_archives(pages, str(tmp_path / "archives"))
    places = archives.normalise_archives(whole).collect()
    assert len(places) == len(PAGES)
    for p in places:
        with open(p.path, "rb") as f:
            f.seek(p.offset)
            assert gzip.decompress(f.read(p.length)).startswith(b"WARC/1.1\r\n")
    found = archives.read_archives(spark.createDataFrame(places)).collect()
    sizes = {1: 4, 2: 4, 3: 0, 4: 0, 5: 600_000, None: 1}
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h in PAGES}
    refers = {2: 1, 4: 3}
    want = [(i, sizes[i], digest[i], "revisit" if i in refers else "response", refers.get(i)) for i, _, _ in PAGES]
    want[-1] = (1, 4, digest[1], "revisit", 1)  # the page stored twice
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert archives.read_archives(archives.normalise_archives(archives.write_archives(pages.limit(0), str(tmp_path / "none")))).count() == 0


def test_one_response_for_each_payload(spark, tmp_path):
    """Pages without an id and pages stored twice; short payloads aren't shared when told so."""
    rows = [(None, "a", "same"), (3, "b", "same"), (3, "c", "same"), (None, "d", "other"), (None, "d", "other"), (4, "e", ""), (5, "e", None), (4, "e", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for least, short in ((0, [(4, "response", None), (4, "revisit", 4), (5, "revisit", 4)]), (1, [(4, "response", None)] * 2 + [(5, "response", None)])):
        places = archives.normalise_archives(archives.write_archives(pages, str(tmp_path / str(least)), least))
        found = [(r.page_id, r.record_type, r.refers_to) for r in archives.read_archives(places).collect()]
        long = [(3, "response", None), (3, "revisit", 3), (None, "revisit", 3), (None, "response", None), (None, "revisit", None)]
        assert sorted(found, key=str) == sorted(long + short, key=str)


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 8)
        costs, edges = [rng.uniform(-2, 2) for _ in range(n)], defaultdict(dict)
        for i, j in itertools.combinations(range(n), 2):
            if rng.random() < 0.5:
                edges[i][j] = edges[j][i] = rng.uniform(0, 2)
        value = lambda x: sum(c for c, y in zip(costs, x, strict=True) if y) - sum(w for i in edges for j, w in edges[i].items() if i < j and x[i] != x[j])
        best = max(map(value, itertools.product([False, True], repeat=n)))
        assert abs(value(main_text.min_cut(costs, edges)) - best) < 1e-6


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href="/">Home</a> Site name</header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for all of its many readers.</div>
<div class="content"><article><h1>Fish &amp;  chips</h1><script>var t="</p>";</script><p>First <b>bold<br>line</b>
 here.<p>Second.</p><form>Your mail <input name=m></form><ul><li>An <a href=z>item</a> of the list</li></ul></article></div>
<aside>Read also: some other long text that has nothing to do with this page and goes on for quite a while.</aside>
<div id="comments"><p>A reader wrote a long comment about this article, and it goes on and on for several lines.</p></div>
<footer>&copy; 2024</footer></body></html>"""


def test_main_text(spark):
    assert main_text.main_text(PAGE) == "Fish & chips\n\nFirst bold line here.\n\nSecond.\n\nAn item of the list"
    rows = spark.createDataFrame([(1, None, None), (None, "u", ""), (2, "u", "<")], "page_id long, url string, html string")
    assert [r.text for r in main_text.extract(rows).collect()][:2] == ["", ""]


def test_main_text_of_pages_that_leave_the_head_open():
    for page in (PAGE.replace("</head>", ""), PAGE.replace("</head><body>", ""), PAGE.replace("</head>", "<noscript><p>Turn on scripts.</p></noscript>")):
        assert main_text.main_text(page) == main_text.main_text(PAGE) != ""
    assert main_text.main_text("<head><title>T</title><meta name=a>" + "Plain text. " * 30) == ("Plain text. " * 30).strip()


def test_main_text_inside_wrappers():
    text, body = main_text.main_text(PAGE), PAGE.index("<header>")
    for opened in ('<div class="layout has-sidebar">', '<div class="sidebar-right">', '<div id="page" aria-hidden="true">', '<form id="f" action="/">', '<form><div class="menu-layout">'):
        closed = "</div></form>" if "form" in opened else "</div>"
        assert main_text.main_text(PAGE[:body] + opened + PAGE[body:].replace("</body>", closed + "</body>")) == text
    article = "<article><p>A short text.<p>And more of it.</article>"
    beside = "<article><p>Another text that a box beside the first one shows in part.</article>"
    for box in ("<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="comments">{}</div>', "<footer>{}</footer>"):
        for page in ("{}{}", '<div class="layout sidebar-left">{}{}</div>', '<div class="layout has-sidebar">{}{}</div>'):
            assert main_text.main_text(page.format(article, box.format(beside))) == "A short text.\n\nAnd more of it."


def test_main_text_of_short_plain_paragraphs():
    paragraphs = [f"Paragraph {i} is short." for i in range(6)]
    plain = "<h1>Title</h1>" + "".join(f"<p>{x}</p>" for x in paragraphs)
    rest = '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>{}<form><label>Mail</label> <input></form><div class="footer">The end of it.</div>'
    want = "\n\n".join(["Title", *paragraphs])
    assert main_text.main_text(plain) == main_text.main_text(rest.format(plain)) == want
    assert main_text.main_text(f"<form>{plain}</form>") == want
    assert main_text.main_text("<form><label>Mail</label> <input></form>") == ""


def test_main_text_with_long_menus_and_named_headings():
    article = "<article><p>First paragraph of the text.</p>{}<p>And the second one.</p></article>"
    want = "First paragraph of the text.\n\n{}And the second one."
    links = "".join(f'<a href="/{i}">Item {i} of the menu</a> ' for i in range(60))
    plain = "".join(f"<p>Plain paragraph {i} of this page.</p>" for i in range(6))
    assert main_text.main_text(f"<div>{links}</div>" + article.format("")) == want.format("")
    assert main_text.main_text(f"<div>{links}</div>" + plain) == main_text.main_text(plain) != ""
    for part in ('<h2 class="section-header">Part</h2>', '<p class="social-context">Part</p>', '<h2 id="related-work">Part</h2>'):
        assert main_text.main_text(article.format(part)) == want.format("Part\n\n")
    for part in ('<p class="ad">Buy</p>', '<div class="share">Share</div>'):
        assert main_text.main_text(article.format(part)) == want.format("")
    for control in ("<button>Menu", "<select><option>One", "<textarea>"):
        assert main_text.main_text(control + article.format("")) == want.format("")


def test_main_text_takes_time_in_proportion_to_unclosed_elements():
    for tag in ("div", "form", "li", "section"):
        start = time.process_time()
        main_text.main_text(f"<{tag}>Some text " * 50_000)
        assert time.process_time() - start < 10


def test_main_text_keeps_articles_whole(spark):
    import html
    import re

    for row in spark.read.parquet(f"{data_root('sf0.01')}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("<br>|</?(?:p|h1)>", article))
        assert main_text.main_text(row.html) == "\n\n".join(x for x in blocks if x)
