"""Find and remove passages that already occur earlier in a corpus.

Every window of ``width`` consecutive units (words or lines) is hashed. A window is
*later* if an equal one starts earlier: in a document with a smaller id, or further up
in the same document. Units that a later window covers are removed.

Hashes travel as packed arrays, one row for each (block of documents, hash bucket), and
a block sends equal windows once, so a passage found in a third of all documents adds
one entry per block. Each bucket finds the later windows and sends their positions to
their documents' group, which merges them into maximal intervals. Windows are compared
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.llm import words
from pointflow.llm.common import order_key, shuffle_partitions, without

_ENTRIES = "part int, known boolean, keys binary, tags binary, counts binary, positions binary, hashes binary"
_INTERVALS = "_key long, _tag long, _from array<int>, _to array<int>"


def _planes(values: np.ndarray) -> bytes:
    """32-bit values as four byte planes, which compress well when values are small."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unplaned(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _entries(part: np.ndarray, parts: int, known: bool, key: np.ndarray, tag: np.ndarray, position: np.ndarray, hashes: np.ndarray | None) -> Iterator[dict]:
    """One row for each part that has entries; a document's consecutive entries share its key and tag."""
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(edges)):
        chosen = order[edges[p] : edges[p + 1]]
        k, t = key[chosen], tag[chosen]
        run = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (t[1:] != t[:-1])]))
        yield {
            "part": int(p), "known": known, "keys": k[run].tobytes(), "tags": t[run].tobytes(),
            "counts": _planes(np.diff(np.append(run, len(k)))), "positions": _planes(position[chosen]),
            "hashes": b"" if hashes is None else hashes[chosen].tobytes(),
        }


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``key, tag, position, hash`` of all entries in the rows."""
    column = lambda name: table.column(name).to_pylist()
    joined = lambda name, kind: np.frombuffer(b"".join(column(name)), kind)
    counts = np.concatenate([_unplaned(x) for x in column("counts")] or [np.zeros(0, np.int64)])
    position = np.concatenate([_unplaned(x) for x in column("positions")] or [np.zeros(0, np.int64)])
    return np.repeat(joined("keys", np.int64), counts), np.repeat(joined("tags", np.int64), counts), position, joined("hashes", np.uint64)


def _batch(rows: Iterator[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema)


_ENTRY_SCHEMA = pa.schema([("part", pa.int32()), ("known", pa.bool_())] + [(n, pa.binary()) for n in ("keys", "tags", "counts", "positions", "hashes")])


def _group(key: np.ndarray, tag: np.ndarray, parts: int) -> np.ndarray:
    return (words.mix((key ^ tag).view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def later_intervals(docs: DataFrame, width: int, between: bytes) -> DataFrame:
    """Intervals of units to remove: ``_key, _tag, _from, _to`` for each document that has any.

    ``docs`` holds ``_key`` (its order), ``_tag`` (tells rows of one key apart) and ``text``.
    """
    parts = shuffle_partitions(docs)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            batch = batch.take(pc.sort_indices(batch, [("_key", "ascending"), ("_tag", "ascending")]))
            data, offsets = words.text_bytes(batch.column("text"))
            starts, ends, first = words.find_spans(data, offsets, between)
            at, doc = words.window_starts(first, width)
            if not len(at):
                continue
            window = words.rolling_hashes(words.span_hashes(data, starts, ends), width)[at]
            key = batch.column("_key").to_numpy()[doc]
            tag = batch.column("_tag").to_numpy()[doc]
            position = at - first[doc]
            order = np.argsort(window, kind="stable")
            new = np.concatenate([[True], window[order[1:]] != window[order[:-1]]])
            leader = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            same_doc = np.concatenate([[False], doc[order[1:]] == doc[order[:-1]]])
            later = np.empty(len(order), bool)
            later[order] = (key[order] > key[order[leader]]) | (~new & same_doc)
            for chosen, known in ((~later, False), (later, True)):
                k, t, h = key[chosen], tag[chosen], window[chosen]
                part = _group(k, t, parts) if known else (h % np.uint64(parts)).astype(np.int64)
                yield from _batch(_entries(part, parts, known, k, t, position[chosen], None if known else h), _ENTRY_SCHEMA).to_batches()

    def compared(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("known"))
        key, tag, position, window = _read(table.filter(pc.invert(table.column("known"))))
        order = np.lexsort((key, window))
        if not len(order):
            return known
        new = np.concatenate([[True], window[order[1:]] != window[order[:-1]]])
        leader = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        later = np.zeros(len(order), bool)
        later[order] = key[order] > key[order[leader]]
        k, t = key[later], tag[later]
        return pa.concat_tables([known, _batch(_entries(_group(k, t, parts), parts, True, k, t, position[later], None), _ENTRY_SCHEMA)])

    def merged(table: pa.Table) -> pa.Table:
        key, tag, position, _ = _read(table)
        order = np.lexsort((position, tag, key))
        key, tag, position = key[order], tag[order], position[order]
        doc = np.concatenate([[True], (key[1:] != key[:-1]) | (tag[1:] != tag[:-1])])
        begin = np.flatnonzero(doc | np.concatenate([[True], position[1:] > position[:-1] + width]))
        end = np.append(begin[1:], len(key)) - 1
        docs_at = np.flatnonzero(doc)
        edges = pa.array(np.searchsorted(begin, np.append(docs_at, len(key))), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (position[begin], position[end] + width)]
        return pa.table([pa.array(key[docs_at]), pa.array(tag[docs_at]), *lists], ["_key", "_tag", "_from", "_to"])

    entries = docs.select("_key", "_tag", "text").mapInArrow(hashed, _ENTRIES)
    later = entries.groupBy("part").applyInArrow(compared, _ENTRIES)
    return later.groupBy("part").applyInArrow(merged, _INTERVALS)


def remove_later(docs: DataFrame, width: int, between: bytes, split: Callable[[bytes], list[bytes]], joiner: bytes, rewrite: bool) -> DataFrame:
    """``docs`` with ``text`` cut, and ``n_units`` and ``n_removed`` (long) added.

    ``split`` gives a text's units, the same ones as ``between``. Kept units are put
    together with ``joiner``; with ``rewrite`` false a text that loses nothing stays as it is.
    """
    docs = without(docs, "n_units", "n_removed")
    keyed = docs.withColumn("_key", order_key()).withColumn("_tag", F.xxhash64("text"))
    intervals = later_intervals(keyed, width, between)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            texts, counts, removed = [], [], []
            column = batch.column("text")
            for text, begin, end in zip(column.cast(pa.large_binary()).to_pylist(), batch.column("_from").to_pylist(), batch.column("_to").to_pylist()):
                units = split(text or b"")
                counts.append(len(units))
                if begin:
                    kept = [u for a, b in zip([0, *end], [*begin, len(units)]) for u in units[a:b]]
                    removed.append(len(units) - len(kept))
                    texts.append(joiner.join(kept))
                else:
                    removed.append(0)
                    texts.append(joiner.join(units) if rewrite and text is not None else text)
            made = {"text": pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(column.type), "n_units": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([made[f.name] if f.name in made else batch.column(f.name) for f in out.fields], out.names)

    out = docs.withColumn("n_units", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema
    return keyed.join(intervals, ["_key", "_tag"], "left").mapInArrow(cut, out)
