import random
import tracemalloc

import numpy as np

from linkloom.llm import embedding_duplicates, page_text, url_rules


def test_verdicts_equal_rule_by_rule_search(spark):
    rng = random.Random(2)
    labels = ["a", "b", "c", "net", "org"]
    host = lambda n: ".".join(rng.choice(labels) for _ in range(n))
    rules = {(host(rng.randint(1, 3)), rng.choice(["/", "/x", "/x/y", ""])): rng.choice(["allow", "block"]) for _ in range(40)}
    urls = [f"http{'s' * (i % 2)}://{host(rng.randint(1, 5)).upper()}{rng.choice(['', '/', '/x', '/x/y/z', '?x/', '#/x'])}" for i in range(400)]
    urls += [None, "", "no scheme/x", "://net/x", "http:///x", "http://b.net./x", "x://a://net/x", "http://net/x\ny"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_rules.judge_urls(table, spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = {r.page_id: r for r in got.collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        name, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [
            (len(h + p), len(h), h + p, p, v) for (h, p), v in rules.items() if (name == h or name.endswith("." + h)) and path.startswith(p)
        ]
        best = max(fits, default=(0, 0, None, "", "allow"))
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == (name, path, best[2], best[4]), url


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/">no</a></li></ul></nav><!-- <p>no</p> --><div class="ad top">no</div>
<article><h1>Tom &amp; Ann</h1><p><b>One  <i>t</i>wo<br>three<p>Four &lt;&#53;</p>
<form><p>no</p></form><div id="comments"><p>no</p></div> tail</article><footer>&copy; no</footer>{}"""


def read(page):
    return page_text.PageReader(page).text()


def test_main_text_of_one_page():
    wanted = "Tom & Ann\nOne two three\nFour <5\ntail"
    assert read(PAGE.format("</body></html>")) == wanted
    assert read(PAGE.format("")) == wanted
    assert read("") == read("<p>") == read("<p class='cut off") == ""
    assert read("1 < 2") == "1 < 2"
    assert read("plain & simple") == "plain & simple"
    assert read("<div>a<div>b</div>c</section></div>") == "a\nb\nc"
    assert read("<form><main><p>whole page in a form</p></main></form>") == "whole page in a form"


def test_names_of_article_parts_are_no_frames():
    assert read('<article><div class="article-header"><h1>Title</h1></div><p class="social-history">Text</p></article>') == "Title\nText"
    assert read("<header>no</header><article><header><h1>Title</h1></header><p>Text</p><footer>no</footer></article>") == "Title\nText"
    assert read('<div class="header">no</div><main><div class="header">Title</div>Text</main>') == "Title\nText"
    names = ["ad", "x ad-slot", "site-header", "cookie_banner", "Nav-Links", "sidebar", "comments"]
    assert read("".join(f'<div class="{name}">no</div>' for name in names) + "<p id=menu>no<p role='navigation'>no<p>yes") == "yes"


def test_deeply_nested_page_takes_little_memory():
    page = "<div>" * 50_000 + "in</i></b>" * 50_000 + "</div>" * 49_999 + "out"
    tracemalloc.start()
    reader = page_text.PageReader(page)
    assert reader.text() == "in" * 50_000 + "\nout"
    assert reader.text(frozenset(reader.subtrees[1:2])) == "out"
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_site_template_goes_and_shared_passages_stay(spark):
    banner = '<div class="top"><p>Call us</p></div>'
    rows = [(i, "https://Shop.example/p", f"<body>{banner}<div><p>Offer {i}</p><p>Same words</p></div></body>") for i in range(8)]
    rows += [(20, "https://other.example/p", f"<body>{banner}<p>Once</p></body>"), (21, None, None), (22, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert texts == {**{i: f"Offer {i}\nSame words" for i in range(8)}, 20: "Call us\nOnce", 21: "", 22: ""}
    assert page_text.main_texts(pages.limit(0)).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    story = '<body><div class="page"><div><p>Long story</p><table><tr><td>with a table</td></tr></table></div></div></body>'
    rows = [(i, f"http://a.example/{i}", story) for i in range(8)]
    rows += [(i, f"http://a.example/{i}", f"<div><p>Other {i}</p></div>") for i in range(8, 12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert texts == {i: "Long story\nwith a table" if i < 8 else f"Other {i}" for i in range(12)}


def test_template_of_one_section_of_a_large_site(spark):
    notice = '<div class="x"><p>Prix en euros</p></div>'
    rows = [(i, f"http://a.example/fr/{i}?x=/en/", f"{notice}<p>Page {i}</p>") for i in range(6)]
    rows += [(i, f"http://a.example/en/{i}", f"<p>Page {i}</p>") for i in range(6, 60)]
    rows += [(60, "http://a.example/en/60", f"{notice}<p>Page 60</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert texts == {**{i: f"Page {i}" for i in range(60)}, 60: "Prix en euros\nPage 60"}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 10))
    x[200:400] = x[100] + rng.normal(size=(200, 10)) * 0.12
    x[400:440] = x[5] * 3
    x[440:460] = x[6]
    label = [None if i % 97 == 96 else i % 2 for i in range(600)]
    rows = [(i, [float(v) for v in x[i]], label[i]) for i in range(600)]
    odd = [None, [], [0.0] * 10, [None] + [1.0] * 9, [float("nan")] * 10, [float("inf")] + [1.0] * 9]
    rows += [(700 + i, v, 0) for i, v in enumerate(odd)] + [(800, [1.0, 2.0], 0), (801, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.embedding_links(table).collect()}
    assert len(got) == len(rows)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & np.array([[a is not None and a == b for b in label] for a in label])
    np.fill_diagonal(near, False)
    reach = np.arange(600)
    for _ in range(600):
        reach = np.minimum(reach, np.where(near, reach, 600).min(axis=1))
    for i in range(600):
        assert got[i] == (near[i].sum(), reach[i], reach[i] == i)
    assert all(got[700 + i] == (0, 700 + i, True) for i in range(len(odd)))
    assert got[800] == (1, 800, True) and got[801] == (1, 800, False)
    assert embedding_duplicates.embedding_links(table.limit(0)).count() == 0
