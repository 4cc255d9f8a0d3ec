from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pointflow.llm import mixing, packing, token_store
from pointflow.llm.tokens import tokenizer_path

#: Made up for the test: special tokens, marks that join letters, odd white space, long and empty texts, marks after other marks.
ODD_TEXTS = [None, "", " ", "<|ENDOFTEXT|> x<|endoftext|>y", "J\u030c \u0130 \u0391\u03a3", "x\x1fy \x85z\xa0q\n", "it's 's 'Some don't!!", "ab " * 3000, "Th\u00e0t, is. " * 40, "\u201cmot\u201d. \u00abmot\u00bb, (mot\u2026) \U0001f600! \u0915\u0940, caf\u00e9. x\u00b2; '...' don't.'"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i * 7 % 50, t, f"s{i % 3}" if i % 4 else None, i) for i, t in enumerate(ODD_TEXTS * 3)]
    return spark.createDataFrame([*rows, (None, "no id", "s1", 99)], "doc_id long, text string, source string, size int").repartition(4)


def expected_ids(text):
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_hold_every_id_once(odd_docs):
    pieces = packing.pack_documents(odd_docs, tokenizer_path(), size=64).collect()
    texts = defaultdict(list)
    for r in odd_docs.collect():
        texts[r.doc_id].append(expected_ids(r.text))
    expected = sorted((len(ids), at, len(ids[at : at + 64]), crc(ids[at : at + 64])) for own in texts.values() for ids in own for at in range(0, len(ids), 64))
    assert sorted((p.doc_tokens, p.start, p.length, p.ids_crc32) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(p.length for p in pieces) > 0.95 * 64 * len(sequences)


def test_patterns_place_every_length():
    histogram = {100: 7, 64: 3, 33: 50, 10: 4, 1: 500}
    patterns = packing.shortest_pack_first(histogram, 100)
    placed = defaultdict(int)
    for packs, inside in patterns:
        assert sum(length * n for length, n in inside) <= 100
        for length, n in inside:
            placed[length] += packs * n
    assert placed == histogram


def test_token_files_give_the_ids_back(spark, odd_docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(odd_docs, path, tokenizer_path())
    found = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    expected = sorted(((-1 if r.doc_id is None else r.doc_id), expected_ids(r.text)) for r in odd_docs.collect())
    assert [r.doc_id for r in found] == sorted([r.doc_id for r in found], key=lambda i: -1 if i is None else i)
    assert sorted(((-1 if r.doc_id is None else r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert all(r.ids_crc32 == crc(np.frombuffer(r.ids, "<u4")) for r in found)


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, "<u4"), np.ones(999, "<u4"), np.tile(rng.integers(0, 50_000, 700), 40).astype("<u4")):
        first, rules, symbols = token_store.compress(ids)
        assert token_store.expand(first, rules, symbols) == ids.tobytes()
        block = {"first_rule": first, "rules": rules.tobytes(), "symbols": symbols.tobytes(), "rule_lengths": token_store.rule_lengths(first, rules).tobytes()}
        for start, stop in ((0, len(ids)), (5, 700), (990, 999)):
            assert (token_store.read_ids(block, start, stop) == ids[start:stop]).all()
    assert len(symbols) + 2 * len(rules) < len(ids) / 5


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(8)
    names = [None, "b", "a", "\U0001f600", "\uffff", "c"]
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 9))), names[min(5, int(rng.exponential(1)))], "x") for i in range(6000)]
    docs = spark.createDataFrame([*rows, (None, None, "d", "x")], "doc_id long, text string, source string, copies string")
    mixed = mixing.mix_sources(docs)
    found = mixed.collect()
    assert len(found) == len(rows) + 1
    sizes = defaultdict(int)
    for r in found:
        assert r.size == len(re.findall(mixing.WORD, r.text or "")) and r.copies <= 3
        sizes[r.source] += r.size
    order = sorted((s for s in sizes if s is not None), key=str) + [None]
    weight, targets, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, sum(sizes.values())
    while True:  # share the rest again until no source is above its limit
        rest, weights = total - sum(targets.values()), sum(w for s, w in weight.items() if s not in targets)
        over = [s for s in order if s not in targets and rest * weight[s] / weights > 3 * sizes[s]]
        if not over:
            break
        targets.update({s: 3 * sizes[s] for s in over})
    targets.update({s: rest * weight[s] / weights for s in order if s not in targets})
    taken = defaultdict(int)
    for r in found:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - targets[s]) < 0.1 * targets[s] + 30 for s in order)
    assert sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=str) == sorted(found, key=str)
    assert mixing.emit_copies(mixed).count() == sum(r.copies for r in found)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() == 0
    assert packing.pack_documents(docs, tokenizer_path()).count() == 0
    token_store.write_tokens(docs, str(tmp_path / "none"), tokenizer_path())
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0
