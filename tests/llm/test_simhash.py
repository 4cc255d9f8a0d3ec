"""Fingerprint links against plain comparisons of all pairs."""

import random
import re
from itertools import combinations, product

import numpy as np
import xxhash

from pointflow.llm import simhash


def plain_fingerprint(text, n=4):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
    shingles = [" ".join(found[i : i + n]) for i in range(max(len(found) - n, 0) + 1)] if found else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_groups(prints):
    least = list(range(len(prints)))
    for _ in prints:
        for i, j in combinations(range(len(prints)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                least[i] = least[j] = min(least[i], least[j])
    return least


def test_every_pattern_of_four_errors_keeps_two_blocks_equal_and_two_nearly():
    for errors in (p for p in product(range(5), repeat=6) if sum(p) <= 4):
        assert any(errors[i] == errors[j] == 0 and errors[a] + errors[b] <= 2 for i, j, a, b in simhash.SEGMENTS)


def test_segments_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    segments = rng.integers(0, 1 << 23, 300)
    own = simhash.codewords(segments)
    for places in combinations(range(23), 2):
        other = simhash.codewords(segments ^ sum(1 << p for p in places))
        assert (own[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


def test_ties_name_the_smallest_of_each_part():
    rng = np.random.default_rng(4)
    for links in (1, 5, 60, 90, 200):
        a, b = rng.integers(0, 120, (2, links)).astype(np.uint64)
        least = list(range(120))
        for _ in range(120):
            for i, j in zip(a.tolist(), b.tolist()):
                least[i] = least[j] = min(least[i], least[j])
        found = dict(zip(*(x.tolist() for x in simhash.tie(a, b))))
        assert [found.get(i, i) for i in range(120)] == least


def test_links_of_a_large_group_connect_what_all_pairs_connect():
    rng = random.Random(2)
    middle = [rng.getrandbits(64) for _ in range(3)]
    prints = sorted({m ^ sum(1 << b for b in rng.sample(range(24), rng.randint(0, 7))) for m in middle for _ in range(90)})
    links = [np.concatenate(x) for x in zip(*simhash.link_many(np.array(prints, np.uint64)))]
    node, least = simhash.tie(*links)
    found = dict(zip(node.tolist(), least.tolist()))
    assert [found.get(p, p) for p in prints] == [prints[i] for i in plain_groups(prints)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    # Invented texts: near copies that differ in single words, repeats, and odd rows.
    rng = random.Random(3)
    long = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(150)) for _ in range(6)]
    texts = [None, "", " \n\t", "One", "one ", "two three", " ", "É a b c d", *long]
    for text in long:
        found = text.split(" ")
        for _ in range(5):
            found[rng.randrange(150)] = "new"
            texts.append("  ".join(found).upper() if rng.random() < 0.3 else " ".join(found))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, long[0], "x"), (6, long[1], "x")]
    result = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    ids = [-1 if i is None else i for i, _, _ in rows]
    root = plain_groups(prints)
    expected = [(i, f"{p:016x}", min(x for x, r in zip(ids, root) if r == own)) for i, p, own in zip(ids, prints, root)]
    known = lambda i: -1 if i is None else i
    assert sorted((known(r[0]), r[1], known(r[2])) for r in result) == sorted(expected)
    assert len({r for r in root}) < len(rows) - 10


def test_an_empty_table_gives_an_empty_one(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
