from __future__ import annotations

import math
import re

import numpy as np

from pointflow.llm.top_products import top_products
from pointflow.llm.url_filter import PATTERNS, filter_urls

#: Made-up addresses.
URLS = [
    None, "", "no scheme", "http://", "https://A.Example.NET/en/1?x=/#", "http://example.net/EN/2", "http://net", "http://net/", "http://xnet/", "ftp://a.net#/x",
    "http://www.example.com/de/", "http://www.example.com/de", "http://notexample.com/de/1", "http://b.org/fr/x://y", "http://org/fr/", "http://c.org/en/",
    "http://m.ads-track.example.com/en/1", "http://free-bets.example.org/fr/2", "http://fine.example.com/casino", "http://casino.example.com?x", "://net/a\nb",
] * 2


def judged(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    verdict = rules[rule] if rule else "block" if any(re.search(p.pattern, host + path) for p in PATTERNS) else "allow"
    return host, path, rule, verdict


def test_urls_are_judged_as_by_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, RULE string")
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).fillna("-", "rule").collect()) == [
        (i, h, p, r or "-", v) for i, (h, p, r, v) in enumerate(map(judged, URLS))
    ]
    assert filter_urls(pages.limit(0)).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, (rng.normal(size=6) * rng.choice([0.01, 1, 30])).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[i % 3][1]) for i in range(30)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0, 2.0]), (906, [0.0] * 6), (None, [1.0] * 6)]
    rows = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<double>, score int").repartition(5)
    found = {}
    for r in top_products(rows.where("vec_id % 20 = 0 or vec_id in (905, 906)"), rows, k=7, scale=64).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in [*vectors, (905, [1.0, 2.0]), (906, [0.0] * 6)]}
    expected = {}
    for q in [i for i in whole if i % 20 == 0 or i > 904]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        if scores:
            expected[q] = [(n, i, -s) for n, (s, i) in enumerate(scores[:7], 1)]
    assert {q: sorted(r) for q, r in found.items()} == expected
