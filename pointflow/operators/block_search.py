"""Exact nearest neighbours within cells of nearby points.

A k-d tree of a small sample cuts the points into cells of about ``CELL`` rows. Every query
is first compared with the points of the cell it lies in. Its k-th nearest point there
bounds how far the search has to go, so the query then visits only those other cells whose
bounding box lies within that distance, mostly a few or none. Vectors travel once for each cell
visited, whatever the number of points, and the k best of all visits are merged. Rows
travel in compressed blocks, one for each cell, which takes a fraction of their size.

Inside a cell, a second tree of its points leaves out most of them in the same way. Products
of matrices tell which pairs are worth a look, and the distances of these are computed term
by term. A vector that very many points share is kept with its first ids only, as no other
can be among the k nearest, and many queries in one cell are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointflow.functions.hashing import hash_uniform
from pointflow.session import run_folder
from pointflow.sources.sinks import write_table

#: Points of a cell, about, and how many of them are in the sample that the cells are cut by.
CELL = 16_384
SAMPLED = 64
#: Points of a leaf inside a cell.
LEAF = 256
#: Queries that one task compares with a cell, about.
TOGETHER = 4 * CELL
#: Neighbours that are held at once while a cell is searched; with more, memory is slower than the search.
MOST_HELD = 200_000
#: Rows that a task puts into blocks together.
GATHERED = 262_144
NO_LABEL = -(2**63)


class Tree:
    """A k-d tree. Leaves are named by their node; ``low`` and ``high`` bound the points below each node."""

    def __init__(self, points: np.ndarray, size: int):
        """Cut ``points`` at medians until a leaf has ``size`` of them at most, or only equal ones."""
        self.axis, self.cut, self.below = [], [], []
        self._grow(points, size)
        self.axis, self.cut, self.below = np.array(self.axis), np.array(self.cut), np.array(self.below)

    def _grow(self, points: np.ndarray, size: int) -> int:
        node = len(self.axis)
        self.axis.append(-1), self.cut.append(0.0), self.below.append((node, node))
        if len(points) > size:
            some = np.sort(points[:: len(points) // 512 + 1], axis=0)
            with np.errstate(invalid="ignore"):
                spread = np.nan_to_num(some[-1 - len(some) // 20] - some[len(some) // 20])
                if not spread.max() > 0:
                    spread = np.nan_to_num(points.max(axis=0) - points.min(axis=0))
            axis = int(spread.argmax())
            values = points[:, axis]
            cut = np.partition(values, len(values) // 2)[len(values) // 2]
            if cut == values.max():
                cut = values[values < cut].max(initial=-np.inf)
            left = values <= cut
            if left.any() and not left.all():
                self.axis[node], self.cut[node] = axis, cut
                self.below[node] = self._grow(points[left], size), self._grow(points[~left], size)
        return node

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(rows := rows[self.axis[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = self.below[at, (points[rows, self.axis[at]] > self.cut[at]).astype(np.int64)]
        return node

    def bound(self, leaves: Sequence[int], low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounds of all nodes from those of the leaves that have points."""
        self.low, self.high = np.full((len(self.axis), low.shape[1]), np.inf), np.full((len(self.axis), low.shape[1]), -np.inf)
        self.low[leaves], self.high[leaves] = low, high
        for node in np.flatnonzero(self.axis >= 0)[::-1]:  # a node's number is lower than those below it
            self.low[node], self.high[node] = self.low[self.below[node]].min(axis=0), self.high[self.below[node]].max(axis=0)

    def reached(self, points: np.ndarray, distances: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``leaf, rows``: the points that have the leaf's bounds within their distance, which may shrink meanwhile."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            with np.errstate(invalid="ignore"):
                outside = np.maximum(0, np.maximum(self.low[node] - points[rows], points[rows] - self.high[node]))
            rows = rows[(outside * outside).sum(axis=1) <= distances[rows] ** 2 * (1 + 1e-9)]
            if len(rows) and self.axis[node] < 0:
                yield node, rows
            elif len(rows):
                waiting += [(int(n), rows) for n in self.below[node]]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs, up to rounding."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


class Best:
    """The k nearest points so far of each query, within ``reach`` if that is given."""

    def __init__(self, points: np.ndarray, own: np.ndarray | None, k: int, reach: np.ndarray | None = None):
        self.points, self.own, self.k = points, own, k
        self.ids, self.labels = np.full((len(points), k), np.iinfo(np.int64).max), np.zeros((len(points), k), np.int64)
        self.distances = np.full((len(points), k), np.inf)
        self.reach = np.full(len(points), np.inf) if reach is None else reach.copy()

    def merge(self, query: np.ndarray, ids: np.ndarray, labels: np.ndarray, distances: np.ndarray) -> None:
        """Take in further points, given with the numbers of their queries."""
        touched, k = np.unique(query), self.k
        held = np.repeat(touched, k)
        query, ids, labels, distances = (np.concatenate(x) for x in ((held, query), (self.ids[touched].ravel(), ids), (self.labels[touched].ravel(), labels), (self.distances[touched].ravel(), distances)))
        order = np.lexsort((ids, distances, query))
        first = np.searchsorted(query[order], touched)
        order = order[first[:, None] + np.arange(k)]
        self.ids[touched], self.labels[touched], self.distances[touched] = ids[order], labels[order], distances[order]
        self.reach[touched] = np.minimum(self.reach[touched], self.distances[touched, -1])

    def compare(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, query: np.ndarray | None = None) -> None:
        """Take in some points, for all queries or those of the given numbers."""
        query = np.arange(len(self.points)) if query is None else query
        square = _squares(self.points[query], points)
        # Products of large values round off; so much more than the limit is let through.
        slack = 1e-12 * ((self.points[query] ** 2).sum(axis=1) + (points**2).sum(axis=1).max())
        limit = self.reach[query] ** 2 * (1 + 1e-9) + slack
        k = self.k + (self.own is not None)
        many = np.flatnonzero(np.count_nonzero(square <= limit[:, None], axis=1) > 2 * k)
        if len(many) and k < len(points):
            limit[many] = np.minimum(limit[many], np.partition(square[many], k - 1, axis=1)[:, k - 1] * (1 + 1e-9) + 2 * slack[many])
        row, column = np.nonzero(square <= limit[:, None])
        if self.own is not None:
            other = self.own[query[row]] != ids[column]
            row, column = row[other], column[other]
        if not len(row):
            return
        apart = self.points[query[row]] - points[column]
        distance = np.sqrt(reduce(lambda total, d: total + d * d, apart.T[1:], apart.T[0] * apart.T[0]))
        near = distance <= self.reach[query[row]]
        self.merge(query[row[near]], ids[column[near]], labels[column[near]], distance[near])


class Cell:
    """The points of one cell, in a tree of their own."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, k: int):
        self.tree = Tree(points, max(LEAF, min(CELL // 2, 8 * k)))  # with a large k, merging costs more than comparing
        leaf = self.tree.locate(points)
        order = np.argsort(leaf, kind="stable")
        self.leaves, first = np.unique(leaf[order], return_index=True)
        parts = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
        self.held = {int(n): (ids[p], labels[p], points[p]) for n, p in zip(self.leaves, parts)}
        self.tree.bound(self.leaves, np.array([points[p].min(axis=0) for p in parts]), np.array([points[p].max(axis=0) for p in parts]))

    def search(self, best: Best) -> None:
        """Compare each query with its own leaf first, then with all leaves that can hold nearer points."""
        home = self.tree.locate(best.points)
        for leaf in np.unique(home).tolist():
            if leaf in self.held:
                best.compare(*self.held[leaf], np.flatnonzero(home == leaf))
        for leaf, rows in self.tree.reached(best.points, best.reach):
            if len(rows := rows[home[rows] != leaf]):
                best.compare(*self.held[leaf], rows)


def _first_copies(ids: np.ndarray, points: np.ndarray, most: int) -> np.ndarray:
    """Rows without copies that cannot be among the nearest: of equal vectors, those with the ``most`` lowest ids stay."""
    bits = np.ascontiguousarray(points + 0.0).view(np.uint64)
    mixed = reduce(lambda h, x: (h ^ (h >> np.uint64(32)) ^ x) * np.uint64(0x9E3779B97F4A7C15), bits.T, np.zeros(len(points), np.uint64))
    order = np.lexsort((ids, mixed))
    new = np.concatenate([[True], (points[order[1:]] != points[order[:-1]]).any(axis=1)])[: len(order)]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return np.sort(order[place < most])


def _vectors(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dim)


def _lists(values: np.ndarray, kept: np.ndarray) -> pa.Array:
    """One list for each row of ``values``, with those that are ``kept``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]), pa.int32()), pa.array(values[kept]))


def _grouped(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """A list for each of ``n`` rows, of the values given with its number."""
    edges = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values[np.argsort(rows, kind="stable")]))


def _runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """``begin, end`` of each run of rows that are equal in all columns."""
    new = reduce(np.logical_or, [c[1:] != c[:-1] for c in columns])
    edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(columns[0])]
    return zip(edges, edges[1:])


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches put together until they have ``GATHERED`` rows."""
    waiting, n = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            n += batch.num_rows
        if n >= GATHERED:
            yield _joined(waiting)
            waiting, n = [], 0
    if n:
        yield _joined(waiting)


def _tally(query: np.ndarray, rank: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``query, label, votes, first_rank`` of neighbours that are given by query and rank."""
    kinds, kind = np.unique(label, return_inverse=True)
    code, first, votes = np.unique(query * max(len(kinds), 1) + kind, return_index=True, return_counts=True)
    return query[first], kinds[code % max(len(kinds), 1)], votes, (rank[first] + 1).astype(np.int32)


def _blocks(rows: DataFrame, trees: dict[int, Tree], dim: int, size: int, copies: int | None = None) -> DataFrame:
    """``rows`` as compressed Arrow blocks of ``size`` rows at most, each of one cell: ``group, cell, n, low, high, rows``.

    A row's cell is the leaf of its group's tree that it lies in, or each of its ``cells`` if it has such a column;
    a group without a tree is one cell. ``low`` and ``high`` bound a block's vectors. With ``copies``, only so many rows
    of equal vectors stay.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in _gathered(batches):
            points, made = _vectors(batch.column("features"), dim), []
            if "cells" in batch.schema.names:
                cell, row = batch.column("cells").flatten().to_numpy(), np.repeat(np.arange(len(points)), batch.column("cells").value_lengths().to_numpy())
                group = batch.column("group").to_numpy()[row]
            else:
                group, cell, row = batch.column("group").to_numpy(), np.zeros(len(points), np.int64), np.arange(len(points))
                for one in np.unique(group).tolist():
                    if one in trees:
                        cell[group == one] = trees[one].locate(points[group == one])
            order = np.lexsort((cell, group))
            group, cell, row = group[order], cell[order], row[order]
            names = [n for n in batch.schema.names if n not in ("group", "cells", "features")]
            columns = [batch.column(n).take(pa.array(row)) for n in names] + [pa.FixedSizeListArray.from_arrays(pa.array(points[row].ravel()), dim)]
            whole = pa.RecordBatch.from_arrays(columns, [*names, "features"])
            for begin, end in _runs(group, cell):
                part, here = whole.slice(begin, end - begin), points[row[begin:end]]
                if copies and end - begin > copies:
                    stay = _first_copies(part.column("id").to_numpy(), here, copies)
                    if len(stay) < len(here):
                        part, here = part.take(pa.array(stay)), here[stay]
                for at in range(0, len(here), size):
                    sink, some = pa.BufferOutputStream(), here[at : at + size]
                    with pa.ipc.new_stream(sink, whole.schema, options=options) as stream:
                        stream.write_batch(part.slice(at, size))
                    made.append((int(group[begin]), int(cell[begin]), len(some), some.min(axis=0), some.max(axis=0), sink.getvalue().to_pybytes()))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(zip(*made), types)], names_out)

    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.binary()]
    names_out = ["group", "cell", "n", "low", "high", "rows"]
    return rows.mapInArrow(packed, "group long, cell long, n long, low array<double>, high array<double>, rows binary")


def _searched(asked: DataFrame, sizes: DataFrame, held: DataFrame, trees: dict[int, Tree], k: int, dim: int, own: bool, row: T.StructType | None = None, votes: bool = False) -> DataFrame:
    """The k best of ``held`` in the cell of each row of ``asked``: ``number, ids, labels, distances``.

    Both are blocks; ``sizes`` has the number ``n`` of queries for each ``group, cell``. The first search, of queries that
    have a ``row`` of that type, numbers them and returns every one. Those with ``cells`` to visit next keep what that takes.
    The others are done, so with ``votes`` their neighbours are counted at once.
    """
    spark, first = asked.sparkSession, row is not None
    # A fixed number of tasks: comparing takes far longer than the size of the rows suggests.
    tasks = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    total = sizes.agg(F.sum("n")).first()[0] or 0
    most = min(TOGETHER, max(total // tasks, TOGETHER // k, 512))
    busy = F.broadcast(sizes.where(F.col("n") > most).select("group", "cell", F.ceil(F.col("n") / most).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    queries = asked.select("group", "cell", "rows").join(busy, ["group", "cell"], "left").withColumn("part", F.pmod(F.xxhash64("rows"), parts)).drop("parts")
    points = held.select("group", "cell", "rows").join(busy, ["group", "cell"], "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    both = points.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    key = ["group", "cell", "part"]
    both = both.repartition(tasks, *key).sortWithinPartitions(*key, "asks")
    out = T.StructType.fromDDL("number long, ids array<long>, labels array<long>, distances array<double>")
    if first:
        out = T.StructType([*out.fields, T.StructField("row", row), *T.StructType.fromDDL("group long, id long, features array<double>, reach double, cells array<long>, votes array<long>, first_ranks array<int>").fields])
    at_once = max(1, min(CELL // 2, MOST_HELD // k))

    def visits(group: int, cell: int, best: Best) -> pa.Array:
        """The other cells within reach of each query."""
        reached = [(rows, np.full(len(rows), leaf)) for leaf, rows in trees[group].reached(best.points, best.reach) if leaf != cell] if group in trees else []
        rows, leaf = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*reached)) if reached else (np.zeros(0, np.int64),) * 2
        return _grouped(rows, leaf, len(best.points))

    def answer(place: tuple[int, int, int], cell: Cell | None, asking: pa.RecordBatch, number: int) -> pa.RecordBatch:
        n, reach = asking.num_rows, None if first else asking.column("reach").to_numpy()
        best = Best(_vectors(asking.column("features"), dim), asking.column("id").to_numpy() if own else None, k, reach)
        if cell:
            cell.search(best)
        near = np.isfinite(best.distances)
        if not first:
            made = [asking.column("number")] + [_lists(x, near) for x in (best.ids, best.labels, best.distances)]
            return pa.RecordBatch.from_arrays(made, out.names).filter(pa.array(near.any(axis=1)))
        cells = visits(place[0], place[1], best)
        goes_on = cells.value_lengths().to_numpy() > 0
        kept = near & goes_on[:, None] if votes else near
        labels, counts, ranks = _lists(best.labels, kept), _lists(best.ids, near & False), _lists(best.ids.astype(np.int32), near & False)
        if votes:
            query, rank = np.nonzero(near & ~goes_on[:, None])
            query, label, count, rank = _tally(query, rank, best.labels[query, rank])
            still, at = np.nonzero(kept)
            labels = _grouped(np.concatenate([still, query]), np.concatenate([best.labels[still, at], label]), n)
            counts, ranks = _grouped(query, count, n), _grouped(query, rank, n)
        features = _lists(best.points, np.repeat(goes_on[:, None], dim, axis=1))
        return pa.RecordBatch.from_arrays([
            pa.array(np.arange(number, number + n)), _lists(best.ids, kept), labels, _lists(best.distances, kept), asking.column("row"),
            pa.array(np.full(n, place[0])), asking.column("id"), features, pa.array(best.reach), cells, counts, ranks,
        ], out.names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place, points, waiting, cell = TaskContext.get().partitionId() << 40, None, [], [], None

        def answers() -> Iterator[pa.RecordBatch]:
            nonlocal number
            asking = _joined(waiting)
            waiting.clear()
            for at in range(0, asking.num_rows, at_once):
                some = asking.slice(at, at_once)
                yield answer(place, cell, some, number)
                number += some.num_rows

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in key))
            for now, asks, rows in zip(keys, batch.column("asks").to_pylist(), batch.column("rows")):
                if now != place:
                    if waiting:
                        yield from answers()
                    place, points, cell = now, [], None
                block = _joined(pa.ipc.open_stream(rows.as_buffer()).read_all().to_batches())
                if not asks:
                    points.append((block.column("id").to_numpy(), block.column("label").to_numpy(), _vectors(block.column("features"), dim)))
                    continue
                if points:
                    held_here = [np.concatenate(x) for x in zip(*points)]
                    stay = _first_copies(held_here[0], held_here[2], k + own)
                    cell, points = Cell(*(x[stay] for x in held_here), k), []
                waiting.append(block)
                if sum(x.num_rows for x in waiting) >= at_once:
                    yield from answers()
        if waiting:
            yield from answers()

    return both.mapInArrow(search, out)


def nearest(
    queries: DataFrame, train: DataFrame, k: int, dim: int, query_cols: Sequence[str], train_id: str = "point_id",
    label: str = "label", by: str | None = None, own: str | None = None, votes: bool = False,
) -> DataFrame:
    """The k nearest rows of ``train`` for every query (all if there are fewer), by distance, then ``train_id``.

    Both tables have ``features``, clean vectors of ``dim`` elements. With ``by``, only
    rows with the same value there are neighbours (told apart by 64-bit hashes); with ``own``, the query column that
    holds a query's id in ``train``, a point is not its own neighbour. Returns
    ``query_cols``, ``train_id, label, distance, rank``, or with ``votes`` one row for each
    query and label among its neighbours: ``query_cols``, ``label, votes, first_rank``.
    Ids are integers and labels integers or null.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = train.sparkSession
    if by:
        queries, train = queries.where(F.col(by).isNotNull()), train.where(F.col(by).isNotNull())
    group = (F.xxhash64(by) if by else F.lit(0).cast("long")).alias("group")
    tie = F.coalesce(F.col(label).cast("long"), F.lit(NO_LABEL).cast("long")).alias("label")
    held = train.select(group, F.col(train_id).cast("long").alias("id"), tie, "features")
    sample = held.where(hash_uniform(7, "id") < SAMPLED / CELL).select("group", "features").toArrow().combine_chunks()
    groups, points = sample.column("group").to_numpy(), np.array(sample.column("features").to_pylist(), float).reshape(-1, dim)
    # With very many points cells are larger, so that queries visit no more of them.
    leaf = SAMPLED * min(8, max(1, len(groups) // (128 * SAMPLED)))
    trees = {one: Tree(points[groups == one], leaf) for one in np.unique(groups).tolist()}
    trees = {one: tree for one, tree in trees.items() if len(tree.axis) > 1}
    held = write_table(_blocks(held, trees, dim, CELL, copies=k + (own is not None)), run_folder(spark, "neighbours", "cells"))
    if trees:
        ends = [F.array(*[end(F.get(name, i)) for i in range(dim)]).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
        boxes = held.where(F.col("group").isin(list(trees))).groupBy("group", "cell").agg(*ends).toArrow().combine_chunks()
        groups, cells, low, high = (boxes.column(c).to_pylist() for c in ("group", "cell", "low", "high"))
        for one, tree in trees.items():
            here = [i for i, group in enumerate(groups) if group == one]
            tree.bound([cells[i] for i in here], np.array([low[i] for i in here]), np.array([high[i] for i in here]))

    row = F.struct(*query_cols).alias("row")
    asked = queries.select(group, (F.col(own) if own else F.lit(0)).cast("long").alias("id"), row, "features")
    row = asked.schema["row"].dataType
    size = max(256, TOGETHER // (4 * k))
    asked = write_table(_blocks(asked, trees, dim, size), run_folder(spark, "neighbours", "queries"))
    sizes = asked.groupBy("group", "cell").agg(F.sum("n").alias("n"))
    found = write_table(_searched(asked, sizes, held, trees, k, dim, own is not None, row, votes), run_folder(spark, "neighbours", "found"))
    ready, open_ones = found.where(F.size("cells") == 0), found.where(F.size("cells") > 0)
    sizes = open_ones.select("group", F.explode("cells").alias("cell")).groupBy("group", "cell").agg(F.count(F.lit(1)).alias("n"))
    visits = _blocks(open_ones.select("number", "group", "id", "features", "reach", "cells"), trees, dim, size)
    visited = held.join(F.broadcast(sizes), ["group", "cell"], "left_semi")  # cells of trees, so there are few
    visits = _searched(visits, sizes, visited, trees, k, dim, own is not None)
    found = open_ones.select("number", F.lit(False).alias("later"), "row", "ids", "labels", "distances").unionByName(visits.withColumn("later", F.lit(True)), allowMissingColumns=True)

    added = "label int, votes long, first_rank int" if votes else f"`{train_id}` long, label int, distance double, rank int"
    out = T.StructType([*queries.select(*query_cols).schema.fields, *T.StructType.fromDDL(added).fields])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_back = None
        for batch in batches:
            # The last query of a batch may go on in the next one.
            rows = pa.Table.from_batches([batch] if held_back is None else [held_back, batch]).combine_chunks().to_batches()[0]
            number = rows.column("number").to_numpy()
            whole = int(np.searchsorted(number, number[-1]))
            held_back = rows.slice(whole)
            if whole:
                yield merged(rows.slice(0, whole))
        if held_back is not None:
            yield merged(held_back)

    def merged(rows: pa.RecordBatch) -> pa.RecordBatch:
        number = rows.column("number").to_numpy()
        begins = np.array([a for a, _ in _runs(number)])
        found = rows.column("ids")
        query = np.repeat(np.searchsorted(begins, np.arange(len(number)), "right") - 1, found.value_lengths().to_numpy())
        ids, value, distance = (rows.column(c).flatten().to_numpy() for c in ("ids", "labels", "distances"))
        order = np.lexsort((ids, distance, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < k], rank[rank < k]
        query, ids, value, distance = query[order], ids[order], value[order], distance[order]
        if votes:
            query, value, count, first = _tally(query, rank, value)
            made = [pa.array(count), pa.array(first)]
        else:
            made = [pa.array(distance), pa.array(rank + 1, pa.int32())]
        none = value == NO_LABEL
        columns = rows.column("row").take(pa.array(begins[query])).flatten() + ([] if votes else [pa.array(ids)])
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.where(none, 0, value), mask=none).cast(pa.int32()), *made], out.names)

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    found = found.repartition(tasks, "number").sortWithinPartitions("number", "later").mapInArrow(finished, out)
    # Queries that had no other cell to visit are done where they are.
    label = F.when(F.col("x.labels") != NO_LABEL, F.col("x.labels")).cast("int").alias("label")
    if votes:
        ready = ready.select("row", F.explode(F.arrays_zip("labels", "votes", "first_ranks")).alias("x")).select("row.*", label, "x.votes", F.col("x.first_ranks").alias("first_rank"))
    else:
        ready = ready.select("row", F.posexplode(F.arrays_zip("ids", "labels", "distances")).alias("at", "x"))
        ready = ready.select("row.*", F.col("x.ids").alias(train_id), label, F.col("x.distances").alias("distance"), (F.col("at") + 1).alias("rank"))
    return ready.union(found)
