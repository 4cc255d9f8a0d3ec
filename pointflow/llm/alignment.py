"""Align the tokens of two tokenizers, and count over a corpus which ids go together.

Every text is tokenised in full by both. Where both have a token's end, and a token marked
with a space follows, the text is cut into windows, mostly words. A window's ids decide
its alignment, so each distinct pair of id tuples is aligned once and then looked up.

Each piece of the corpus is written with its distinct id pairs and the documents that
link them. Spark counts the pairs over all pieces and brings each piece its own counts back.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.llm import words
from pointflow.llm.common import saved

#: How byte-level BPE of this family splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids in the known windows, above which these are forgotten before the next piece.
MOST_KNOWN = 2_000_000
_PIECE = "piece long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, pairs array<long>, pair_docs array<int>, docs array<int>, times array<int>"


class Tokenizers:
    """Both tokenizers with the bytes of every id: A from a file of byte ranks, B from a sentencepiece model."""

    def __init__(self, ranks: str, model: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        self.a_bytes = [t for t, _ in sorted(known.items(), key=lambda x: x[1])]
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.spaced = np.array([t[:1] == b" " for t in self.a_bytes])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of A and B for a space and the text; none if their bytes are not just that."""
        if not text:
            return [], []
        # A merges the bytes it is given and changes none; B may rewrite characters first.
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return [], []
        return self.a.encode_ordinary(" " + text), b


class Windows:
    """Alignments of all windows seen so far, by number."""

    def __init__(self, tokenizers: Tokenizers):
        self.sizes = tokenizers.a_sizes.tolist(), tokenizers.b_sizes.tolist()
        self.digits = [str(i) for i in range(max(map(len, self.sizes)))]
        self.forget()

    def forget(self) -> None:
        self.number: dict[tuple[bytes, bytes], int] = {}
        self.texts: list[str] = []
        self.groups, self.links, self.first, self.held = array("q"), array("q"), array("q", [0]), 0

    def align(self, a: list[int], b: list[int]) -> int:
        """Cut the window where tokens of both end; all of A's and B's tokens between two cuts are linked."""
        (a_sizes, b_sizes), digits = self.sizes, self.digits
        texts, i, j, ahead, n = [], 0, 0, 0, 0
        for m, token in enumerate(a, 1):
            ahead += a_sizes[token]  # bytes that A has and B does not have yet
            while ahead > 0:
                ahead -= b_sizes[b[n]]
                n += 1
            if ahead == 0:
                if m - i == 1 == n - j:
                    self.links.append(token << 32 | b[j])
                    texts.append(digits[token] + "|" + digits[b[j]])
                else:
                    left, right = a[i:m], b[j:n]
                    self.links.extend([x << 32 | y for x in left for y in right])
                    texts.append(",".join([digits[x] for x in left]) + "|" + ",".join([digits[y] for y in right]))
                i, j = m, n
        self.texts.append(";".join(texts))
        self.groups.append(len(texts))
        self.first.append(len(self.links))
        self.held += len(a) + len(b)
        return len(self.texts) - 1


def windows_of(tokenizers: Tokenizers, known: Windows, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``n_a, n_b`` of each text, its ``first`` window (and one entry more), and the number of each ``window``."""
    encoded = [[np.array(ids, "<u4") for ids in tokenizers.encode(t)] for t in texts]
    counts = [np.array([len(pair[side]) for pair in encoded], np.int64) for side in (0, 1)]
    a, b = (np.concatenate([np.zeros(0, "<u4"), *(pair[side] for pair in encoded)]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    # A window ends where both have an end and A goes on with a space, or a text is over.
    anchor = np.zeros(len(a), bool)
    anchor[:-1] = tokenizers.spaced[a[1:]]
    text_ends = np.cumsum(counts[0])
    anchor[text_ends[counts[0] > 0] - 1] = True
    both = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, bool)
    both[b_ends] = True
    a_cut = np.flatnonzero(anchor & both[a_ends]) + 1
    b_cut = np.searchsorted(b_ends, a_ends[a_cut - 1]) + 1
    # Equal windows of the piece are found by their hashes, so each distinct one is looked up once.
    _, pick, place = np.unique(_run_hashes(a, a_cut) ^ words.mix(_run_hashes(b, b_cut)), return_index=True, return_inverse=True)
    distinct, number = [], known.number
    a_ids, b_ids = a.tobytes(), b.tobytes()
    begins = [np.concatenate([[0], cut])[pick].tolist() for cut in (a_cut, b_cut)]
    for i, k, j, m in zip(begins[0], a_cut[pick].tolist(), begins[1], b_cut[pick].tolist()):
        key = a_ids[4 * i : 4 * k], b_ids[4 * j : 4 * m]
        found = number.get(key)
        if found is None:
            found = number[key] = known.align(a[i:k].tolist(), b[j:m].tolist())
        distinct.append(found)
    return *counts, np.searchsorted(a_cut, np.concatenate([[0], text_ends]), "right"), np.array(distinct, np.int64)[place]


def _run_hashes(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A hash of the ids up to each cut, from the one before."""
    begins = np.concatenate([[0], cuts])[:-1]
    place = np.arange(len(ids)) - np.repeat(begins, cuts - begins)
    return np.add.reduceat(words.mix(words.mix(ids + np.uint64(1)) + place.astype(np.uint64)), begins) if len(cuts) else np.zeros(0, np.uint64)


def document_pairs(known: Windows, first: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``pairs, pair_docs, docs, times``: the distinct id pairs (A's id in the high half), how many documents link
    each, and, pair by pair, which documents these are and how often each links it."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    held = np.flatnonzero(np.bincount(window, minlength=1))
    place = np.zeros(len(known.texts) + 1, np.int64)
    place[held] = np.arange(len(held))
    at = place[window]
    begins = np.array(known.first)
    begin, size = begins[held], begins[held + 1] - begins[held]
    # The links of the windows that occur here, and then those of every document's windows.
    own = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
    pairs, index = np.unique(np.frombuffer(known.links or array("q", [0]), np.int64)[own], return_inverse=True)
    seen, count = np.unique(doc * len(held) + at, return_counts=True)
    doc, at = seen // max(len(held), 1), seen % max(len(held), 1)
    link = np.arange(size[at].sum()) + np.repeat((np.cumsum(size) - size)[at] - (np.cumsum(size[at]) - size[at]), size[at])
    code = index[link] * (len(first) - 1) + np.repeat(doc, size[at])
    order = np.argsort(code, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(code[order]) > 0])[: len(code)])
    times = np.add.reduceat(np.repeat(count, size[at])[order], new) if len(new) else new
    code = code[order][new]
    return pairs, np.bincount(code // (len(first) - 1), minlength=len(pairs)), code % (len(first) - 1), times


def align_documents(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Align every text's tokens of two tokenizers: one row for each document.

    ``ranks`` is a tokenizer's file of byte ranks (A), ``model`` a sentencepiece model (B).
    Both encode a space and the text, without special tokens. Tokens are cut into groups
    where both tokenizers end one, and all pairs in a group are linked. Returns ``doc_id,
    n_a, n_b`` (tokens), ``n_groups, n_links``, ``n_best`` (links to an id that more
    documents link with that id of A than any other, or as many), ``count_sum`` (over
    the links, how many documents link the two ids) and ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2,b3``).

    A null or empty text, or one that a tokenizer changes, has no tokens: all its numbers are 0
    and the digest is empty. Each row is a document, repeated ids and texts included.
    An empty table gives an empty one; other columns are not read.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(ranks, model)
        known, task = Windows(tokenizers), TaskContext.get().partitionId()
        for number, batch in enumerate(words.pieces(batches)):
            if known.held > MOST_KNOWN:
                known.forget()
            n_a, n_b, first, window = windows_of(tokenizers, known, batch.column("text").to_pylist())
            groups = np.concatenate([[0], np.cumsum(np.array(known.groups, np.int64)[window])])
            text, edges = [known.texts[w] for w in window.tolist()], first.tolist()
            digests = [hashlib.sha256(";".join(text[i:j]).encode()).hexdigest() if j > i else "" for i, j in zip(edges, edges[1:])]
            pairs, pair_docs, own, times = document_pairs(known, first, window)
            row = [task << 32 | number, batch.column("doc_id").cast(pa.int64()), n_a, n_b, np.diff(groups[first]), pa.array(digests, pa.string()), pairs, pair_docs.astype(np.int32), own.astype(np.int32), times.astype(np.int32)]
            lists = [pa.array([row[0]])] + [pa.ListArray.from_arrays([0, len(x)], x if isinstance(x, pa.Array) else pa.array(x)) for x in row[1:]]
            yield pa.RecordBatch.from_arrays(lists, [field.split()[0] for field in _PIECE.split(", ")])

    pieces = saved(docs.select("doc_id", "text").mapInArrow(aligned, _PIECE), "aligned")
    counts = pieces.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.pair_docs").alias("n"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", 32)), "pairs")
    best = counts.groupBy("a").agg(F.max("n").alias("best"))  # one row for each id of A at most
    counts = counts.join(F.broadcast(best), "a").select("pair", "n", (F.col("n") == F.col("best")).alias("best"))
    wanted = pieces.select("piece", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").select(F.col("piece").alias("of"), "at", "n", "best")

    def summed(piece: pa.Table, counted: pa.Table) -> pa.Table:
        column = {name: piece.column(name).combine_chunks().flatten() for name in piece.column_names if name != "piece"}
        number = lambda name: column[name].to_numpy(zero_copy_only=False)
        docs, times, ids, order = number("docs"), number("times").astype(np.int64), column["doc_id"], np.argsort(counted.column("at").to_numpy())
        count, best = (np.repeat(counted.column(name).to_numpy()[order], number("pair_docs")) for name in ("n", "best"))
        sums = [np.zeros(len(ids), np.int64) for _ in range(3)]
        for total, value in zip(sums, (times, times * best, times * count)):
            np.add.at(total, docs, value)
        made = [ids, *(column[name] for name in ("n_a", "n_b", "n_groups")), *map(pa.array, sums), column["groups_sha256"]]
        return pa.table(made, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    out = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    # A task holds one piece at a time, however many it is dealt.
    return pieces.drop("pairs").groupBy("piece").cogroup(wanted.groupBy("of")).applyInArrow(summed, out)
