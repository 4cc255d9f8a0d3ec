"""The search between blocks gives what a comparison of all pairs gives."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from pointflow.operators import block_search
from pointflow.operators.block_search import Best, nearest
from pointflow.sources import sinks


def made_up(n: int, seed: int, spread: float = 1.0):
    rnd = random.Random(seed)
    centres = [[rnd.randint(-20000, 20000) for _ in range(3)] for _ in range(5)]
    rows = []
    for i in range(n):
        centre = rnd.choice(centres)
        vector = [float(c + rnd.randint(-4, 4) * spread) for c in centre]
        rows.append((i * 7, "hot" if i % 3 else f"s{i % 4}", vector, rnd.choice([1, 2, 3, None])))
    return rows


def distance(a, b):
    total = 0.0
    for x, y in zip(a, b):
        total += (x - y) * (x - y)
    return math.sqrt(total)


def plain(queries, train, k, own):
    found = {}
    for q, source, a, _ in queries:
        near = [(distance(a, b), t, label) for t, by, b, label in train if by == source and not (own and t == q)]
        found[q] = [(t, label, d, rank) for rank, (d, t, label) in enumerate(sorted(near, key=lambda x: x[:2])[:k], 1)]
    return found


SCHEMA = "point_id long, source string, features array<double>, label int"


@pytest.mark.parametrize("k, own, spread", [(1, False, 1.0), (4, True, 0.37), (60, False, 1.0)])
def test_neighbours_equal_all_pairs(spark, k, own, spread):
    rows = made_up(2600, k, spread)
    points = spark.createDataFrame(rows, SCHEMA)
    queries = points.where("point_id % 11 = 0").selectExpr("point_id as query_id", "source", "features", "label as actual")
    asked = [r for r in rows if r[0] % 11 == 0]
    expected = plain(asked, rows, k, own)
    found = nearest(queries, points, k, 3, ["query_id", "actual"], by="source", own="query_id" if own else None).collect()
    assert sorted((r.query_id, r.rank, r.point_id, r.label, r.distance) for r in found) == sorted((q, n, t, label, d) for q, near in expected.items() for t, label, d, n in near)
    votes = nearest(queries, points, k, 3, ["query_id", "actual"], by="source", own="query_id" if own else None, votes=True).collect()
    counted = {(q, label): (n, min(r for _, x, _, r in near if x == label)) for q, near in expected.items() for label, n in Counter(x for _, x, _, _ in near).items()}
    assert {(r.query_id, r.label): (r.votes, r.first_rank) for r in votes} == counted


def test_fewer_points_than_k_and_empty_tables(spark):
    points = spark.createDataFrame([(1, "a", [1.0], 5), (2, "a", [3.0], 6)], SCHEMA)
    found = nearest(points.withColumnRenamed("point_id", "q"), points, 9, 1, ["q"]).collect()
    assert sorted((r.q, r.rank, r.point_id, r.distance) for r in found) == [(1, 1, 1, 0.0), (1, 2, 2, 2.0), (2, 1, 2, 0.0), (2, 2, 1, 2.0)]
    for queries, train in ((points.limit(0), points), (points, points.limit(0))):
        assert nearest(queries.withColumnRenamed("point_id", "q"), train, 2, 1, ["q"]).count() == 0


def test_blocks_in_any_order_give_the_same_best():
    rng = np.random.default_rng(5)
    points, queries = rng.integers(0, 9, (900, 4)).astype(float), rng.integers(0, 9, (40, 4)).astype(float)
    ids, labels = rng.permutation(900), rng.integers(1, 4, 900)
    results = []
    for order in (range(9), reversed(range(9))):
        best = Best(queries, None, 7)
        for n in order:
            part = slice(100 * n, 100 * n + 100)
            best.compare(ids[part], labels[part], points[part])
        results.append((best.ids.tolist(), best.distances.tolist()))
    assert results[0] == results[1]


@pytest.mark.parametrize("k, own", [(4, True), (30, False)])
def test_searches_visit_few_of_many_cells(spark, monkeypatch, k, own):
    written = {}

    def write_table(rows, path):
        written[path.split("/")[-2]] = table = sinks.write_table(rows, path)
        return table

    monkeypatch.setattr(block_search, "CELL", 256)
    monkeypatch.setattr(block_search, "SAMPLED", 32)
    monkeypatch.setattr(block_search, "TOGETHER", 100)
    monkeypatch.setattr(block_search, "write_table", write_table)
    rnd = random.Random(k)
    rows = [(i, "a", [float(rnd.randint(0, 1000)), float(rnd.randint(0, 1000))], i % 5) for i in range(8000)]
    rows += [(9000 + i, "a", [500.0, 500.0], i % 3) for i in range(900)]  # many points share one vector
    rows += [(9900, "a", [1e6, -1e6], 1)]
    points = spark.createDataFrame(rows, SCHEMA)
    found = nearest(points.withColumnRenamed("point_id", "query_id"), points, k, 2, ["query_id"], by="source", own="query_id" if own else None)
    found = found.where("query_id % 90 = 0").collect()
    expected = plain([r for r in rows if r[0] % 90 == 0], rows, k, own)
    assert sorted((r.query_id, r.rank, r.point_id, r.label, r.distance) for r in found) == sorted((q, n, t, label, d) for q, near in expected.items() for t, label, d, n in near)
    cells = written["cells"].select("cell").distinct().count()
    visits = written["found"].selectExpr("avg(size(cells)) as visits").first().visits
    assert cells > 15 and visits < 3


def test_vectors_travel_compressed_and_only_while_needed(spark, monkeypatch):
    written = {}

    def write_table(rows, path):
        written[path.split("/")[-2]] = table = sinks.write_table(rows, path)
        return table

    monkeypatch.setattr(block_search, "write_table", write_table)
    rnd = random.Random(3)
    points = spark.createDataFrame([(i, "a", [float(rnd.randint(-99, 99)) for _ in range(9)], i % 5) for i in range(4000)], SCHEMA)
    assert nearest(points.withColumnRenamed("point_id", "query_id"), points, 4, 9, ["query_id"], own="query_id").count() == 16000
    size = written["cells"].selectExpr("sum(length(rows)) / sum(n) as size").first().size
    assert size < 44  # half of an id, a label and nine numbers
    assert written["found"].where("size(cells) = 0 and size(features) > 0").isEmpty()
