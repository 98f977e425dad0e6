"""Lexical search, page extraction and hard negatives against plain versions; all texts, pages and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.llm import hard_negatives, html_content, lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    """Every score by its formula, one document and term at a time."""
    counts = {d: Counter(terms(t)) for d, t in docs}
    total, length = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, d)] if score else []
        found |= {(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])}
    return found


def test_search_equals_scores_one_by_one(spark, monkeypatch):
    rng = random.Random(5)
    words = ["Straße", "ÉTÉ", "été", "x1", "don't", "a_b", "naïve", "数据", *(f"w{i}" for i in range(60))]
    docs = [(i, rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.choice([1, 5, 40, 900])))) for i in range(300)]
    docs += [(i + 300, docs[i][1]) for i in range(80)] + [(900, None), (901, ""), (902, "?! ."), (903, "w1 " * 400_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(70)] + [(70, None), (71, ""), (72, "unseen")]
    want = ranked(docs, items, 12)
    for at_once in (4096, 20):
        monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
        got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                    spark.createDataFrame(items, "item_id long, text string"), 12).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_item_tiles_keep_sums_exact():
    weights = np.full(9, 2 ** 53 // (lexical_search.IMPACT * 4))
    tiles = lexical_search._item_tiles([np.arange(9), np.array([2])], weights)
    assert len(tiles) == 3 and all(m.sum(1).max() * lexical_search.IMPACT < 2 ** 53 for _, _, m in tiles)
    assert sum(m.sum() for _, _, m in tiles) == 10 * weights[0]


LONG = "The river carries sand and stones down to the sea, year after year, and the delta grows. "

PAGES = {
    "article with everything around it": (
        f"<html><head><title>T</title><style>p{{}}</style><script>var a='</p><p>no</p>'</script></head><body class='has-sidebar'>"
        f"<header><a href=/>Home</a> Site</header><nav><ul><li><a href=1>One</a></ul></nav><div class=ad>{LONG}</div>"
        f"<article><header><h1>Sand &amp; sea</h1></header><p><b>{LONG}<br><p>Short.<p>caf&eacute;&nbsp;&#8211;  two\n words</p>"
        f"<form><input>{LONG}</form><section id='comments'><p>{LONG * 3}</p></section></article>"
        f"<aside>{LONG}</aside><div id=cookieNotice>{LONG}</div><footer>&copy; {LONG}",
        f"Sand & sea\n{LONG.strip()}\nShort.\ncafé – two words"),
    "no article element": (
        f"<body><div><a href=1>News</a></div><div><a href=2>Shop</a></div><div><a href=3>Help</a></div><div><a href=4>Jobs</a></div>"
        f"<div><a href=5>Press</a></div><div><a href=6>Contact</a></div><div id=main><h2>Delta</h2><p>{LONG * 2}</p><p>So it is.</p>"
        f"<table><tr><td>a<td>1<tr><td>b<td>2</table><p>{LONG}</p></div></body>",
        f"Delta\n{(LONG * 2).strip()}\nSo it is.\na 1\nb 2\n{LONG.strip()}"),
    "form around the whole page": (f"<form><div><p>{LONG}</p><p>End.</p></div></form>", f"{LONG.strip()}\nEnd."),
    "breaks off in a tag": ("<p>one</p><p>two <a href='x", "one\ntwo"),
    "breaks off in a comment": ("<p>one</p><!-- two <p>", "one"),
    "odd declaration": ("<![foo[x]]><p>one &amp two", "one & two"),
    "plain text": ("one\n two", "one two"),
    "empty": ("", ""),
    "null": (None, ""),
    "only a menu": ("<nav>one</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert html_content.main_text(html) == text


def test_long_and_nested_pages():
    many = "".join(f"<p>{LONG}{i}</p>" for i in range(20_000))
    assert html_content.main_text(f"<article>{many}</article>").count("\n") == 19_999
    assert html_content.main_text("<div>" * 20_000 + "deep") == "deep"


def test_page_table(spark):
    pages = spark.createDataFrame([(i, "u", h) for i, (h, _) in enumerate(PAGES.values())] * 2, "page_id long, url string, html string")
    got = sorted(tuple(r) for r in html_content.extract_text(pages.withColumn("text", F.lit("other"))).collect())
    assert got == sorted([(i, "u", t, len(t)) for i, (_, t) in enumerate(PAGES.values())] * 2)


def mined(rows, anchors, positives, negatives):
    """Every inner product with every anchor."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, label, v in whole:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in whole if i != a)
        for p, pid, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found += [(a, pid, r + 1, i, -p, -s) for r, (s, i, _) in enumerate(near)]
    return sorted(found)


def test_hard_negatives_equal_all_products(spark, monkeypatch):
    rng = np.random.RandomState(2)
    centres = rng.standard_normal((9, 12))
    rows = [(i, (centres[i % 9] + rng.standard_normal(12)).round(1).tolist(), int(rng.randint(4))) for i in range(900)]
    rows += [(i + 900, rows[i][1], rows[i][2]) for i in range(60)]
    rows += [(2000, None, 1), (2001, [math.nan] * 12, 1), (2002, [None] * 12, 1), (2003, [1.0] * 12, None), (2004, [0.0] * 12, 1),
             (2010, [math.inf] * 12, 2), (2020, [0.0] * 12, 2), (2030, [1.0] * 12, 77), (None, [1.0] * 12, 1)]
    anchors = {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0}
    want = mined(rows, anchors, 5, 10)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 1200)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 16)
    for at_once in (8192, 40):
        monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
        got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
        assert sorted(tuple(r) for r in got) == want
