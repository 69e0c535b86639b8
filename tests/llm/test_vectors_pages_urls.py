"""Vector search, page extraction and URL filtering, on rows made up for the tests."""
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlhouse.llm import pages, urls, vectors


def vector_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string, query string")


@pytest.fixture(scope="module")
def made_vectors():
    rng = np.random.default_rng(2)
    rows = [(i, v.astype(np.float32).tolist(), "own", "own") for i, v in enumerate(rng.standard_normal((900, 24)) / 5)]
    rows += [(900 + i, rows[50][1], "own", "own") for i in range(12)]
    rows += [(1000, None, "", ""), (1050, [], "", ""), (1100, [None] * 24, "", ""), (1150, [float("nan")] * 24, "", ""),
             (1200, [float("inf")] * 24, "", "")]
    return rows


def expected(rows, score, k=5):
    usable = [(i, np.array(v, float)) for i, v, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    result = {}
    for query, q in usable:
        if query % 50 == 0:
            result[query] = sorted((-score(q, v), i) for i, v in usable if i != query)[:k]
    return result


def test_integer_products_are_exact(spark, made_vectors):
    rows = [*made_vectors, (1250, [0.0] * 24, "", "")]
    found = vectors.top_by_product(vector_table(spark, rows), F.col("vec_id") % 50 == 0, row_block=200)
    whole = lambda v: np.floor(v * 256).astype(np.int64)
    want = {(q, rank, i, -s) for q, best in expected(rows, lambda a, b: int(whole(a) @ whole(b))).items()
            for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_cosine_neighbours_have_high_recall(spark, made_vectors):
    rows = [*made_vectors, (1250, [0.0] * 24, "", "")]
    found = vectors.nearest_by_cosine(vector_table(spark, rows), F.col("vec_id") % 50 == 0, row_block=500).collect()
    cosine = lambda a, b: float(a @ b / np.sqrt((a @ a) * (b @ b)))
    want = {(q, i) for q, best in expected(rows[:-1], lambda a, b: round(cosine(a, b), 12)).items() for _, i in best}
    assert len(found) == len(want) and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)
    copies = sorted((r.rank, r.vec_id) for r in found if r.query_id == 50)
    assert copies == [(1, 900), (2, 901), (3, 902), (4, 903), (5, 904)]


def test_few_and_no_vectors(spark):
    few = vector_table(spark, [(0, [1.0, 0.0], "", ""), (1, [1.0, 1.0], "", ""), (1, [1.0, 1.0], "", "")])
    for search in (vectors.nearest_by_cosine, vectors.top_by_product):
        assert [(r.query_id, r.rank, r.vec_id) for r in search(few, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 1)]
        assert search(few.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.fixture(scope="module")
def labeller():
    return pages.train_labeller()


def test_labels_of_unseen_layouts(labeller):
    rng, right, total = random.Random(77), 0, 0
    for _ in range(300):
        blocks = pages.blocks_of(pages.training_page(rng))
        wanted = np.array([text.startswith("@1") for _, text, _ in blocks])
        found = labeller.label([pages.block_vectors([(path, text[3:] or ".", n) for path, text, n in blocks])])[0]
        right, total = right + int((found == wanted).sum()), total + len(wanted)
    assert right / total > 0.98


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<div class="top-nav"><a href="/">Home</a> <a href="/n">News</a></div>
<div class="cookie-notice">We use cookies. <button>Accept</button></div>
<div class="article-content"><h1>A  great\n story</h1><p>First &amp; <b>best<br>part<p>Second&nbsp;part.</div>
<div class="sidebar"><h3>Popular</h3><p>Other</p></div>
<section class="comments"><div class="comment"><p>I agree with every word of this.</p></div></section>
<footer>&copy; example</footer>"""


def test_page_extraction_and_odd_pages(spark, labeller):
    rows = [(1, PAGE), (2, None), (3, ""), (4, PAGE), (5, "<script>x"), (6, "<!-- <p>open"),
            (7, f"<article>{'<p>Some words here.</p>' * 20_000}</article>"), (8, "</p></div>" * 500)]
    table = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("own"))
    found = {r.page_id: r for r in pages.extract(table, labeller=labeller).collect()}
    assert found[1].text == found[4].text == "A great story\nFirst & best part\nSecond part."
    assert found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 5, 6, 8)] == [""] * 5
    assert found[7].text.count("\n") == 19_999
    assert pages.extract(table.limit(0), labeller=labeller).count() == 0


def test_pages_without_a_closed_head_and_nested_hidden_elements(labeller):
    article = "<article><h1>A title</h1><p>The first words of it.<p>More words follow here.</article>"
    wanted = "A title\nThe first words of it.\nMore words follow here."
    heads = ["<html><head><title>No &amp; text</title>", "<title>No</title><meta charset=utf-8><style>p {}</style>",
             "<html><head><noscript><p>No</p></noscript></head><body>", "<html><head><body>",
             "<body><object><object>no</object>no</object>", "<svg><g/><svg>no</svg>no</svg>", "<body><svg/>"]
    assert pages.main_texts(labeller, [head + article for head in heads]) == [wanted] * len(heads)


def test_deeply_nested_pages_take_little_memory(labeller):
    html = "<article><p>The first words of it." + "<div>" * 50_000 + "<p>The last words of it."
    assert pages.main_texts(labeller, [html]) == ["The first words of it.\nThe last words of it."]
    blocks = pages.blocks_of("".join(f"<div class='b{'ox' * (i % 50)}'>words" for i in range(50_000)))
    assert len(blocks) == 50_000 and sum(len(path) for path, _, _ in blocks) < 5_000_000


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_url_parts_and_rules(spark):
    cases = {
        "https://WWW.Example.net/en/1?q=/x#t": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"), "http://a.net/": ("a.net", "/", "net/", "block"),
        "http://anet/": ("anet", "/", None, "allow"), "x://b.org/fr/?a://c": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://b.org/fr": ("b.org", "/fr", None, "allow"), "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://?a": ("", "", None, "allow"),
        "http://ÄB.net/é": ("Äb.net", "/é", "net/", "block"), "http://long.com/" + "a/" * 3_000: None,
    }
    table = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumns(
        {c: F.lit("own") for c in ("host", "template", "segment")})
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(table, RULES).collect()}
    assert len(found) == len(cases)
    for i, want in enumerate(cases.values()):
        assert want is None or found[i] == want
    assert urls.filter_urls(table.limit(0), RULES).count() == 0


def test_templates_of_bad_urls_are_blocked(spark):
    rules = {f"shop.example/ads/{i}/": "block" for i in range(10, 40)} | {"shop.example/news/": "allow"}
    rows = [f"http://shop.example/ads/{i}/x" for i in range(10, 60)] + [f"http://shop.example/news/{i}" for i in range(40)]
    rows += [f"http://other.example/ads/{i}/x" for i in range(9)]
    table = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = {r.path: r for r in urls.filter_urls(table.where("url NOT LIKE '%other%'"), rules).collect()}
    assert found["/ads/55/x"].rule is None and found["/ads/55/x"].verdict == "block"
    assert found["/news/3"].verdict == "allow" and found["/ads/55/x"].template == "/ads/*/x"
    other = urls.filter_urls(table, rules).where("host = 'other.example'")
    assert {r.verdict for r in other.collect()} == {"allow"}
