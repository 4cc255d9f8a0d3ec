"""Link documents whose sets of word n-grams are nearly the same.

PartEnum signatures: sets of similar size form a band. In a band, similar sets differ in
a bounded number ``k`` of n-grams. The n-grams are dealt to groups of four parts; with
more than ``k / 2`` groups, some group holds at most one difference, so three of its four
parts agree. Each set therefore emits, for each group, one signature for every three
parts, and similar sets always share one. Sets that share a signature are candidates, and
candidates are compared exactly.

A document is left out first if so many of its n-grams stand in no other document that no
set can be similar to its own; that needs a share of all n-grams only. It keeps texts
that merely quote the same passage from becoming candidates.

Where a few common n-grams tie very many documents into one group of candidates, the group
is parted first: of two similar sets, the rarest n-grams of each have one in common.

Documents with equal sets count once in the comparison. Within a block of documents, and
then over all, those that share a signature are tied to one of them only, so large
groups of copies never become all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointflow.llm import words
from pointflow.llm.common import order_key, saved, saved_by_key
from pointflow.llm.components import components

#: N-grams that are compared in one task; a larger group of candidates is cut into blocks of about half of it.
TOGETHER = 1_500_000
#: Documents times n-grams of a group of candidates, above which it is parted by rare n-grams before it is compared.
MOST_COMPARED = 200_000_000
HUBS = 8
PARTS = 4
#: A signature of fewer n-grams is left out where others must agree too; it may come from a passage that many texts quote.
LEAST = 3
_ROWS = "signature long, doc long, other long, same boolean"
_ARROW = pa.schema([("signature", pa.int64()), ("doc", pa.int64()), ("other", pa.int64()), ("same", pa.bool_())])


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text: ``hashes, first``; text d has first[d] to first[d + 1], sorted.

    A-Z are lower-cased. A text of fewer than n words has its whole sequence as one n-gram.
    """
    data, offsets = words.text_bytes(texts)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, first = words.find_spans(data, offsets)
    word = words.span_hashes(data, starts, ends)
    at, text = words.window_starts(first, n)
    grams = words.rolling_hashes(word, n)[at] if len(at) else np.zeros(0, np.uint64)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [words.rolling_hashes(word[first[d] : first[d + 1]], int(counts[d]))[0] + np.uint64(counts[d]) for d in short]
        grams, text = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])])[: len(grams)]
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(counts) + 1))


def bands(most: int, percent: int) -> np.ndarray:
    """Smallest size of each band up to size ``most``. Similar sets lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= most:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def signatures(grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``signature, set`` for each set: those of its own band, and of the next if a similar set may lie there."""
    sizes = np.diff(first)
    edges = bands(int(sizes.max(initial=1)) * 2 + 2, percent)
    own = np.searchsorted(edges, sizes, "right") - 1
    up = np.flatnonzero((sizes > 0) & (sizes * 100 // percent >= edges[own + 1]))
    which = np.concatenate([np.flatnonzero(sizes > 0), up])
    band = np.concatenate([own[sizes > 0], own[up] + 1])
    differ = 2 * (edges[band + 1] - 1) * (100 - percent) // (100 + percent)
    which, band, differ = which[differ > 0], band[differ > 0], differ[differ > 0]  # the others are equal or not similar
    # At most half as many groups as differences hold two or more, so one group more than the spare ones agrees.
    spare = differ // 12
    groups = differ // 2 + 1 + spare
    base = np.concatenate([[0], np.cumsum(PARTS * groups)])
    lengths = sizes[which]
    item = np.repeat(np.arange(len(which)), lengths)
    gram = grams[np.arange(len(item)) + np.repeat(first[which] - (np.cumsum(lengths) - lengths), lengths)]
    part = base[item] + (words.mix(gram) % (PARTS * groups[item]).astype(np.uint64)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(gram[order] + np.uint64(1)))])
    edge = np.searchsorted(part[order], np.arange(base[-1] + 1))
    sums, counts = (total[edge[1:]] - total[edge[:-1]]).reshape(-1, PARTS), np.diff(edge).reshape(-1, PARTS)
    item = np.repeat(np.arange(len(which)), groups)
    place = ((np.arange(len(item)) - base[item] // PARTS) * 1024 + band[item]).astype(np.uint64)
    without = place[:, None] * np.uint64(PARTS) + np.arange(PARTS, dtype=np.uint64)
    made = words.mix(words.mix(without) + sums.sum(axis=1, keepdims=True) - sums)
    held = counts.sum(axis=1, keepdims=True) - counts
    # If no more groups than the spare ones have a signature of fewer than ``least`` n-grams, a similar set also shares
    # one that has as many. That also holds for two sets with different limits, by the higher one.
    limit = np.zeros(len(which), np.int64)
    for least in range(1, LEAST + 1):
        limit[np.bincount(item[(held < least).any(axis=1)], minlength=len(which)) <= spare] = least
    emitted = held >= limit[item][:, None]
    return made[emitted], np.repeat(which[item], PARTS).reshape(-1, PARTS)[emitted]


def _sizes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc, n, alone``: each document's set size, and whether no other set can be similar.

    At most ``100 - percent`` per cent of a set's n-grams can be missing in a similar one.
    So half as many again are looked up, chosen by their hashes, and the set is alone if
    more than that limit are in no other document.
    """
    chosen = np.uint64(min(2**64 - 1, 2**64 * (100 - percent) * 3 // 200))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            key = batch.column("_key").to_numpy()
            grams, first = ngram_sets(batch.column("text"), n)
            sizes = np.diff(first)
            doc, low = np.repeat(key, sizes), words.mix(grams) <= chosen
            columns = [pa.array(grams[low].view(np.int64)), pa.array(doc[low]), pa.nulls(int(low.sum()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "doc", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(words.mix(key.view(np.uint64)).view(np.int64)), pa.array(key), pa.array(sizes, pa.int64())], ["gram", "doc", "n"])

    grams = docs.select("_key", "text").mapInArrow(sampled, "gram long, doc long, n long")
    grams = grams.groupBy("gram").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"), F.max("n").alias("n"))
    own = F.count_if((F.col("doc") == F.col("last")) & F.col("n").isNull())
    sizes = grams.groupBy("doc").agg(F.max("n").alias("n"), own.alias("_own"))
    return saved(sizes.select("doc", "n", (F.col("_own") * 100 > F.col("n") * (100 - percent)).alias("alone")), "sizes")


def _candidates(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc, other, same``: a candidate of a smaller id, or one with the same set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(signature, doc, other, same):
            other = pa.nulls(len(doc), pa.int64()) if other is None else pa.array(other)
            return pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(doc), other, pa.array(np.full(len(doc), same))], schema=_ARROW)

        def tied(signature, key, same):
            """One row for each signature, and the other documents that have it here tied to its first."""
            order = np.lexsort((key, signature))
            signature, key = signature[order], key[order]
            new = np.concatenate([[True], signature[1:] != signature[:-1]])[: len(key)]
            leader = key[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            links = np.unique(np.column_stack([key, leader])[key != leader], axis=0)
            yield rows(signature[new], key[new], None, same)
            doc, other = np.ascontiguousarray(links.T)
            yield rows(words.mix(doc.view(np.uint64)), doc, other, same)

        for batch in words.pieces(batches):
            key = batch.column("_key").to_numpy()
            grams, first = ngram_sets(batch.column("text"), n)
            sizes = np.diff(first).astype(np.int64)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(grams))])
            whole = words.mix(total[first[1:]] - total[first[:-1]] + sizes.view(np.uint64))
            full = np.flatnonzero(sizes)
            yield from tied(whole[full], key[full], True)
            _, distinct = np.unique(whole[full[np.argsort(key[full], kind="stable")]], return_index=True)
            chosen = np.sort(full[np.argsort(key[full], kind="stable")][distinct])
            lengths = sizes[chosen]
            kept = np.arange(lengths.sum()) + np.repeat(first[chosen] - (np.cumsum(lengths) - lengths), lengths)
            signature, which = signatures(grams[kept], np.concatenate([[0], np.cumsum(lengths)]), percent)
            yield from tied(signature, key[chosen][which], False)

    found = docs.select("_key", "text").mapInArrow(signed, _ROWS)
    plain = F.col("other").isNull()
    leader = F.min(F.when(plain, F.col("doc"))).over(Window.partitionBy("signature"))
    found = found.withColumn("other", F.when(plain, leader).otherwise(F.col("other")))
    return saved(found.where("doc != other").select("doc", "other", "same"), "candidates")


def link_similar(grams: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect exactly those that similar pairs connect.

    One set at a time is compared with all. Pairs are left out only where both sets are
    connected already: once all sets not yet compared are in one component, it is done.
    """
    count, sizes = len(first) - 1, np.diff(first)
    if count < 2:
        return []
    _, code = np.unique(grams, return_inverse=True)
    marked = np.zeros(int(code.max()) + 1, np.int64)
    label, todo, links = np.arange(count), np.ones(count, bool), []
    for turn in range(count):
        rest = np.flatnonzero(todo)
        members = np.bincount(label[rest], minlength=count)
        if np.count_nonzero(members) < 2:
            break
        members[members == 0] = count + 1 if turn >= HUBS else 0
        pick = int(members.argmax() if turn < HUBS else members.argmin())
        one = int(rest[label[rest] == pick][0])
        todo[one] = False
        marked[code[first[one] : first[one + 1]]] = 1
        both = np.add.reduceat(marked[code], first[:-1])
        marked[code[first[one] : first[one + 1]]] = 0
        near = np.flatnonzero(100 * both >= percent * (sizes + sizes[one] - both))
        joined, at = np.unique(label[near], return_index=True)
        links += [(one, int(near[i])) for c, i in zip(joined, at) if c != label[one]]
        label[np.isin(label, joined)] = label[one]
    return links


def _parted(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """``members`` (``node, component, n``) with large components cut into smaller ones that keep all similar pairs together.

    With the n-grams of all sets in one order, the rarest first, two similar sets share one among the
    first ``100 - percent`` per cent of each, and one more. Passages that many documents quote come last, so they tie nothing.
    """
    large = members.groupBy("component").agg(F.sum("n").alias("_all"), F.count("*").alias("_docs"))
    large = saved(large.where(F.col("_docs").cast("double") * F.col("_all") > MOST_COMPARED).select("component"), "large-components")
    if large.isEmpty():
        return members
    busy = members.join(large, "component", "left_semi").select(F.col("node").alias("_key"), "component")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            grams, first = ngram_sets(batch.column("text"), n)
            sizes = np.diff(first)
            rows = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("component", "_key", "_row")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*rows, grams.view(np.int64), np.repeat(sizes, sizes))], ["component", "doc", "row", "gram", "size"])

    # Rows that share an id have sets of their own, told apart by their texts.
    texts = docs.join(busy.hint("shuffle_hash"), "_key").select("_key", "component", F.xxhash64("text").alias("_row"), "text")
    grams = texts.mapInArrow(listed, "component long, doc long, row long, gram long, size long")
    grams = grams.withColumn("held", F.count("*").over(Window.partitionBy("component", "gram")))
    # Rows that are there twice have equal places.
    place = F.dense_rank().over(Window.partitionBy("component", "doc", "row").orderBy("held", "gram"))
    rare = grams.withColumn("place", place).where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    leader = F.min("doc").over(Window.partitionBy("component", "gram"))
    ties = rare.where("held > 1").withColumn("a", leader).where("a != doc").select("a", F.col("doc").alias("b"))
    near = components(ties).select("node", F.col("component").alias("_part"))
    parts = busy.select(F.col("_key").alias("node")).join(near, "node", "left").select("node", F.coalesce("_part", "node").alias("_part"))
    return saved(members.join(parts, "node", "left").select("node", F.coalesce("_part", "component").alias("component"), "n"), "parted")


def _verified(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Exact links ``a, b`` among ``members`` (``node, component, n``); only members of one component are compared."""
    sizes = members.groupBy("component").agg(F.sum("n").alias("_all"), F.count("*").alias("_docs")).where("_docs > 1")
    blocks = F.ceil(F.col("_all") / (TOGETHER / 2)).cast("int")
    members = members.join(sizes, "component").withColumn("_blocks", F.when(F.col("_all") <= TOGETHER, 1).otherwise(blocks))
    members = members.withColumn("_block", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    # A large component is compared block by block: a block meets each other one in a task of its own.
    cells = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda j: F.xxhash64("component", F.least(j, "_block"), F.greatest(j, "_block")))
    total = members.agg(F.sum("n")).first()[0] or 0
    small = F.array(F.pmod(F.xxhash64("component"), F.lit(max(1, 2 * total // TOGETHER))))
    members = members.select(F.col("node").alias("_key"), "component", F.explode(F.when(F.col("_blocks") == 1, small).otherwise(cells)).alias("cell"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("_key", "ascending")])
        component, key = table.column("component").to_numpy(), table.column("_key").to_numpy()
        grams, first = ngram_sets(table.column("text").combine_chunks(), n)
        edges = np.append(np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1]])), len(key))
        links = [
            (int(key[a + i]), int(key[a + j]))
            for a, b in zip(edges[:-1], edges[1:])
            for i, j in link_similar(grams[first[a] : first[b]], first[a : b + 1] - first[a], percent)
        ]
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return docs.select("_key", "text").join(members.hint("shuffle_hash"), "_key").groupBy("cell").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if their sets of distinct n-grams share at least ``percent``
    per cent of their union; ``component_id`` is the smallest id within reach, the
    document's own included. A text of fewer than n words is one n-gram; a null text, or
    one without words, has an empty set and no links. A null id comes before all others.
    Rows that share an id are one document, with the links of each and the size of the
    largest set. An empty table gives an empty one; other columns are not read. N-grams are compared by 64-bit hashes.
    """
    # Texts are sent by id once; the two joins that pick documents then send ids only.
    docs = saved_by_key(docs.select(order_key().alias("_key"), "text"), "_key", "texts")
    sizes = _sizes(docs, n, percent)
    in_company = sizes.where("n > 0 and not alone").select(F.col("doc").alias("_key"))
    links = _candidates(docs.join(in_company.hint("shuffle_hash"), "_key", "left_semi"), n, percent).select(F.col("other").alias("a"), F.col("doc").alias("b"), "same")
    same = links.where("same").select("a", "b")
    near = components(links.select("a", "b"))
    group = sizes.where("n > 0 and not alone").select(F.col("doc").alias("node"), "n").join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
    compared = group.join(same.select(F.col("b").alias("node")).distinct(), "node", "left_anti")
    exact = components(_verified(docs, _parted(docs, saved(compared, "compared"), n, percent), n, percent).union(same))
    id_of = lambda c: F.nullif(F.col(c), F.lit(-(2**63)).cast("long"))
    return (
        sizes.select(F.col("doc").alias("node"), F.col("n").alias("n_shingles")).join(exact, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .select(id_of("node").alias("doc_id"), "n_shingles", id_of("component").alias("component_id"))
    )
