from __future__ import annotations

import random

import pytest

from pointflow.llm import ngram_join


def brute_force(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[a : a + n]) for a in range(max(1, len(words) - n + 1))} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((component[i], component[j]))
                component = {k: a if c == b else c for k, c in component.items()}
    return sorted((i, len(s), component[i]) for i, s in sets.items())


@pytest.mark.parametrize("n, percent, together", [(3, 90, 1_500_000), (5, 80, 1_500_000), (3, 90, 3000)])
def test_same_as_comparing_all_pairs(spark, monkeypatch, n, percent, together):
    """The last case cuts groups of candidates into blocks."""
    monkeypatch.setattr(ngram_join, "TOGETHER", together)
    rng = random.Random(n)
    texts = [None, "", " ", "a", "A", "a b", "a B", "a b c d e", *[" ".join(rng.choices("abcdefgh", k=rng.randint(5, 14))) for _ in range(40)]]
    for _ in range(12):
        base = [str(rng.randint(0, 300)) for _ in range(rng.choice([12, 40, 150, 400]))]
        for _ in range(rng.randint(2, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy[rng.randint(0, 2) :]))
    texts += ["x y z " * 2000, texts[60], texts[60]]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int").repartition(5)
    found = sorted(tuple(r) for r in ngram_join.similar_groups(docs, n, percent).collect())
    assert found == brute_force(rows, n, percent)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (5, None)], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect()), key=str) == [(4, 1, None), (5, 0, 5), (None, 1, None)]
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_quotes_of_one_passage_are_not_compared_with_each_other(spark, monkeypatch):
    """Near copies stay together when a large group is parted, texts that only quote the same passage do not."""
    monkeypatch.setattr(ngram_join, "MOST_COMPARED", 1000)
    own = [[f"own{d}x{i}" for i in range(60)] for d in range(20)]
    texts = [" ".join([f"quoted{i}" for i in range(30)] + words) for words in own]
    texts.append(texts[3] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "_key long, text string")
    members = spark.createDataFrame([(d, 0, 88) for d in range(21)], "node long, component long, n long")
    parts = {r.node: r.component for r in ngram_join._parted(docs, members, 3, 80).collect()}
    assert parts[3] == parts[20] and len(set(parts.values()) - {0}) >= 19


def test_parted_groups_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "MOST_COMPARED", 0)
    test_same_as_comparing_all_pairs(spark, monkeypatch, 3, 90, 1_500_000)
    test_same_as_comparing_all_pairs(spark, monkeypatch, 5, 80, 3000)
