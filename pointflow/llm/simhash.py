"""Link documents whose SimHash fingerprints differ in a few bits.

A fingerprint is cut into six blocks. If two fingerprints differ in at most four bits,
some two blocks are equal and two others hold at most two of the differences (see
:data:`SEGMENTS`). The two others form a segment for the binary Golay code: a segment is
decoded to the codewords near it, one or six, and segments that differ in at most two bits
always share one. The equal blocks and a codeword's index make a key of 33 or 34 bits;
fingerprints with a common key are compared.

Documents with one fingerprint count once. Of the pairs that share a key, each task only
reports enough links to keep together what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.llm import words
from pointflow.llm.common import order_key, saved
from pointflow.llm.components import components

DIFFER = 4
SEED = 42
#: First bit and width of each block.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Two blocks that must be equal, and the two free blocks after the first of them, which may differ in two bits.
SEGMENTS = tuple((i, j, *sorted(set(range(6)) - {i, j}, key=lambda b: (b - i) % 6)[:2]) for i, j in combinations(range(6), 2))
#: The generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
LENGTH, CHECKS = 23, 11
#: Up to so many fingerprints with one key are compared all at once.
FEW = 64


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """``syndromes`` of the low 12 and the high 11 bits of a segment, and ``near``: for each syndrome the six
    differences (repeated if fewer) between a segment and the codewords that it, or it with one bit changed, decodes to."""
    bit = []
    for i in range(LENGTH):
        rest = 1 << i
        for high in range(i, CHECKS - 1, -1):
            rest ^= (GOLAY << (high - CHECKS)) * (rest >> high & 1)
        bit.append(rest)
    leader = np.zeros(1 << CHECKS, np.int64)  # every syndrome has one pattern of at most three errors
    for n in range(1, 4):
        for places in combinations(range(LENGTH), n):
            leader[np.bitwise_xor.reduce([bit[p] for p in places])] = sum(1 << p for p in places)
    changed = [leader, *(leader[np.arange(1 << CHECKS) ^ bit[i]] ^ (1 << i) for i in range(LENGTH))]
    near = np.array([np.resize(np.unique(x), 6) for x in np.column_stack(changed)])
    halves = [[np.bitwise_xor.reduce([0, *(bit[low + i] for i in range(12) if v >> i & 1 and low + i < LENGTH)]) for v in range(1 << 12)] for low in (0, 12)]
    return np.array(halves), near


SYNDROMES, NEAR = _golay_tables()


def codewords(segment: np.ndarray) -> np.ndarray:
    """Six indices of codewords near each 23-bit segment, some of them repeated."""
    syndrome = SYNDROMES[0][segment & 0xFFF] ^ SYNDROMES[1][segment >> 12]
    return (segment[:, None] ^ NEAR[syndrome]) >> CHECKS


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``key, print``: all keys of each fingerprint."""
    blocks = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in BLOCKS]
    made, which = [], []
    for number, (i, j, a, b) in enumerate(SEGMENTS):
        index = np.sort(codewords(blocks[a] << 11 | blocks[b]), axis=1)
        new = np.column_stack([np.ones(len(prints), bool), index[:, 1:] != index[:, :-1]])
        row, column = np.nonzero(new)
        made.append(number << 34 | blocks[i][row] << 23 | blocks[j][row] << 12 | index[row, column])
        which.append(prints[row])
    return np.concatenate(made), np.concatenate(which)


def fingerprint(text: bytes | None, n: int) -> int:
    """The SimHash of a text's n-word shingles, repeats included; 0 without words."""
    found = (text or b"").lower().split()  # of bytes, so only A-Z and ASCII white space count
    if not found:
        return 0
    from xxhash import xxh64_intdigest

    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    begins = np.concatenate([[0], ends[:-1]])
    last = min(n, len(found)) - 1
    spans = zip(begins[: len(found) - last].tolist(), (ends[last:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = sum(np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def tie(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``node, least``: every node that links ``a - b`` connect with a smaller one, and the smallest of these."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while len(a):
        least = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], least)
        while np.any(label[label] != label):  # all labels are names of parts again before the next turn
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= DIFFER


def link_many(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what similar pairs of these distinct, ascending fingerprints connect.

    Those that differ in one bit are found by looking that bit's change up; in a large
    group this connects nearly all. What is left outside the largest part is compared
    with every other fingerprint.
    """
    left, right = [prints[:0]], [prints[:0]]
    for bit in range(64):
        other = prints ^ np.uint64(1 << bit)
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        found = prints[at] == other
        left.append(prints[found])
        right.append(other[found])
    node, least = tie(np.concatenate(left), np.concatenate(right))
    yield node, least
    part = prints.copy()
    part[np.searchsorted(prints, node)] = least
    names, sizes = np.unique(part, return_counts=True)
    for one in prints[part != names[sizes.argmax()]]:
        near = prints[_near(prints, one)]
        yield near, np.full(len(near), one)


def link_runs(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``node, least`` (see :func:`tie`) for fingerprints with equal keys; both arrays are sorted by key, then print."""
    edges = np.append(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), len(key))
    sizes = np.diff(edges)
    links = [x for n in np.flatnonzero(sizes > FEW) for x in link_many(prints[edges[n] : edges[n + 1]])]
    # How many fingerprints follow each one in its run.
    after = np.repeat(np.where(sizes > FEW, 0, edges[1:]), sizes) - np.arange(len(key)) - 1
    for step in range(1, FEW):
        at = np.flatnonzero(after >= step)
        if not len(at):
            break
        at = at[_near(prints[at], prints[at + step])]
        links.append((prints[at], prints[at + step]))
    links = [np.concatenate(x) for x in zip((prints[:0],) * 2, *links)]
    return tie(*links)


def similar_fingerprints(docs: DataFrame, n: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is the SimHash of the text's n-word shingles as 16 hexadecimal digits:
    a bit is set if it is in over half of the shingles' 64-bit hashes. A-Z are lower-cased, words
    end at ASCII white space, and a text of fewer words is one shingle. A text without
    words, or a null, has the fingerprint 0, which links like any other. Fingerprints link
    if they differ in at most four bits; ``component_id`` is the smallest id within reach,
    the row's own included. A null id comes before all others. Rows that share an id are
    documents of their own. An empty table gives an empty one; other columns are not read.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py(), n) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(prints.view(np.int64))], ["doc", "print"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, prints = keys(batch.column("print").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints.view(np.int64))], ["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            key, prints = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("key", "print"))
            order = np.lexsort((prints.view(np.uint64), key))
            node, least = link_runs(key[order], prints[order].view(np.uint64))
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (node, least)], ["a", "b"])

        waiting: list[pa.RecordBatch] = []  # those of the last key, which may go on
        for batch in batches:
            key = batch.column("key").to_numpy()
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if last or waiting and len(key) and waiting[0].column("key")[0].as_py() != key[0]:
                yield links([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield links(waiting)

    prints = saved(docs.select(order_key().alias("_key"), "text").mapInArrow(hashed, "doc long, print long"), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    by_key = distinct.select("print").mapInArrow(keyed, "key long, print long").repartition("key").sortWithinPartitions("key")
    found = components(by_key.mapInArrow(linked, "a long, b long"))
    group = distinct.join(found, distinct["print"] == found["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    least = group.groupBy("component").agg(F.min("first").alias("least"))
    named = group.join(least, "component").select("print", "least")
    id_of = lambda c: F.nullif(F.col(c), F.lit(-(2**63)).cast("long"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(named, "print").select(id_of("doc").alias("doc_id"), digits.alias("fingerprint"), id_of("least").alias("component_id"))
