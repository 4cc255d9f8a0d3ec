from __future__ import annotations

import random

from pointflow.llm.fingerprints import compare_with_next


def shingles(text, n=5):
    words = text.split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def test_edits_and_likeness(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyzé") * rng.randint(1, 6) for _ in range(rng.choice([3, 20, 300, 900]))) for _ in range(80)]
    texts += [None, "", "\n ", "\U0001f600 b c", texts[5], texts[5], "x " * 3000]
    rows = [(i * 5, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(6)
    found = {r.doc_id // 5: r for r in compare_with_next(docs).collect()}
    assert len(found) == len(rows)
    errors = []
    for i, text in enumerate(texts):
        text, after, r = text or "", texts[(i + 1) % len(texts)] or "", found[i]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert (r.n_chars, r.edited) == (len(text), edited)
        for near, other in ((r.near_edited, edited), (r.near_next, after)):
            a, b = shingles(text), shingles(other)
            errors.append(abs(near - len(a & b) / len(a | b)))
    assert max(errors) < 0.35 and sum(errors) / len(errors) < 0.03
    assert found[5].fingerprint == found[84].fingerprint == found[85].fingerprint and found[84].near_next == 1
    assert found[80].fingerprint == found[81].fingerprint == found[82].fingerprint


def test_one_and_no_document(spark):
    one = spark.createDataFrame([(None, "a b c d")], "doc_id long, text string")
    assert [(r.edited, r.near_next) for r in compare_with_next(one).collect()] == [("a b c a", 1.0)]
    assert compare_with_next(one.limit(0)).count() == 0
