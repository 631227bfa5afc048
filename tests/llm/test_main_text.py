"""Main text of pages that are made up for the test, and shared lines against the plain dynamic programme."""

import random

from geoloom.llm.main_text import main_text, shared_lines


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(new[k], row[k + 1]))
        row = new
    return row[-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(1500):
        a, b = ([rng.randint(0, rng.choice((2, 5, 30))) for _ in range(rng.randint(0, 14))] for _ in range(2))
        got = shared_lines(a, b)
        rest = iter(b)
        assert len(got) == longest(a, b) and all(any(a[k] == y for y in rest) for k in got)


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="no-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We <b>use</b></div>
<article><header><h1>A &amp; B&nbsp;&#233;</h1></header><p>One<br>two <i>three</i>four <span class="ad">buy</span><p><b>Same line.<p>
 5 &lt; 6 <!-- hidden --> &am</p><aside>side</aside><form><p>mail</p></form><div id=comments><p>First!</p></div></article><footer>&copy; us</footer>"""
WANT = "A & B é\nOne two threefour\nSame line.\n5 < 6 &am"


def open_page(*own):
    return "<body><div>Our site</div><div>Same line.</div>" + "".join(f"<p>{t}</p>" for t in own) + "<div>Call us</div><ul class=menu><li>x</ul>"


def test_pages(spark):
    site = "http://a.example/"
    pages = [(0, site + "en/1", ARTICLE, WANT), (1, site + "en/2", ARTICLE.replace("One", "Two"), WANT.replace("One", "Two")),
             (2, site + "en/3?q=1", ARTICLE, WANT),  # a copy keeps its text
             (3, "http://b.example/x/1", open_page("first", "tale"), "first\ntale"), (4, "http://b.example/x/2", open_page("second"), "second"),
             (5, "http://b.example/x/2", open_page("second"), "second"), (5, "http://b.example/x/2", open_page("second"), "second"),
             (6, "http://c.example/x/2", open_page("alone"), "Our site\nSame line.\nalone\nCall us"),
             (7, None, open_page("no address"), "Our site\nSame line.\nno address\nCall us"), (8, site, None, ""), (9, site, "", ""),
             (10, site + "long", "<article>" + "<p>word " * 30_000, "\n".join(["word"] * 30_000)),
             (None, "no scheme", "plain <b>text</b> </p></div>", "plain text"),
             (11, "http://b.example/y", "<main><h2>Head</h2>in main</main><p>outside", "Head\nin main")]
    table = spark.createDataFrame([(i, u, h, "z") for i, u, h, _ in pages], "page_id long, url string, html string, host string")
    got = main_text(table).collect()
    key = lambda r: (str(r[0]), str(r[1]), r[2])
    assert sorted(((r.page_id, r.url, r.text) for r in got), key=key) == sorted(((i, u, t) for i, u, _, t in pages), key=key)
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_text(table.where("false")).count() == 0
