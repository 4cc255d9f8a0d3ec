"""Which beginnings do conversations share? A trie of their turns, with counts for every node.

Conversations are sorted by their turns, so those with a common beginning stand together,
and are cut into shards of a few thousand. Within a shard each (position, turn) has a
bitmap of the conversations that hold it there. Walking down from the root, a node's
members and the bitmap of a next turn give that child's members: its size, its smallest
conversation and the list of those that end there are read off the bits.

A node that lies in several shards is added up afterwards. Neighbouring shards share just
the common beginning of the last conversation of one and the first of the next, so what
was counted in both is known from these two (see :func:`seam`).
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointflow.llm import words
from pointflow.llm.common import order_key, saved

#: Conversations in one shard, and so bits in a bitmap.
SHARD = 4096
#: A node is known by its depth, the hash of all its turns, and that of its last turn.
_NODE = "depth int, node long, turn long, above long, above_turn long"
_COUNTS = "n_convs long, n_children long, n_leaves long, saved long"
_PARTS = f"{_NODE}, conv_id long, {_COUNTS}, ends binary, first_end long"
_EDGES = "task int, first array<long>, last array<long>, sizes array<long>"


def prefix_hashes(path: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The hash of each conversation's beginning up to every turn; conversation c has turns first[c] to first[c + 1]."""
    place = np.arange(len(path)) - np.repeat(first[:-1], np.diff(first))
    placed = words.mix(path.view(np.uint64) ^ words.mix(place.astype(np.uint64) + np.uint64(1)))
    total = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(placed)])
    return (total[1:] ^ np.repeat(total[first[:-1]], np.diff(first))).view(np.int64)


def shard_nodes(convs: list[int], paths: list[list[int]], prefixes: list[list[int]], sizes: list[list[int]]) -> Iterator[tuple]:
    """The nodes of one shard's trie as rows of :data:`_PARTS`. ``convs`` ascend, so a lower bit is a smaller id."""
    holds, length = defaultdict(int), defaultdict(int)
    for i, path in enumerate(paths):
        length[len(path)] |= 1 << i
        for place in enumerate(path):
            holds[place] |= 1 << i
    nodes, above, todo = [], [], [((1 << len(convs)) - 1, 0, 0, -1)]
    while todo:
        members, depth, one, parent = todo.pop()
        ends = members & length.get(depth, 0)
        rest, children = members ^ ends, 0
        while rest:
            i = (rest & -rest).bit_length() - 1
            child = rest & holds[depth, paths[i][depth]]
            rest ^= child
            todo.append((child, depth + 1, i, len(nodes)))
            children += 1
        ending = []
        while ends:
            i = (ends & -ends).bit_length() - 1
            ending.append(convs[i])
            ends &= ends - 1
        count = members.bit_count()
        saves = (count - 1) * sizes[one][depth - 1] if depth else 0
        nodes.append([depth, one, convs[(members & -members).bit_length() - 1], count, children, int(not children), saves, ending])
        above.append(parent)
    for at in range(len(nodes) - 1, 0, -1):  # a parent comes before its children
        nodes[above[at]][5] += nodes[at][5]
        nodes[above[at]][6] += nodes[at][6]
    for depth, one, conv, *counts, ending in nodes:
        packed = np.array(ending, np.int64).tobytes() if ending else None
        yield *_name(depth, paths[one], prefixes[one]), conv, *counts, packed, ending[0] if ending else None


def _name(depth: int, path: list[int], prefixes: list[int]) -> tuple:
    own = (depth, prefixes[depth - 1], path[depth - 1]) if depth else (0, 0, 0)
    return *own, *((prefixes[depth - 2], path[depth - 2]) if depth > 1 else (0, 0) if depth else (None, None))


def seam(last: list[int], sizes: list[int], first: list[int]) -> Iterator[tuple]:
    """Corrections for the nodes that two neighbouring shards share, as rows of :data:`_PARTS`.

    ``last`` and ``first`` are the conversations on either side. Each shared node was
    counted in both shards: once too often as its parent's child, and with its text
    taken off twice. If the last conversation ends in a shared node, that was taken for a leaf.
    """
    common = next((i for i, (a, b) in enumerate(zip(last, first)) if a != b), min(len(last), len(first)))
    path = np.array(last[:common], np.int64)
    prefixes = prefix_hashes(path, np.array([0, common])).tolist()
    saves = 0
    for depth in range(common, -1, -1):
        saves += sizes[depth - 1] if depth else 0
        yield *_name(depth, last, prefixes), None, 0, -int(depth < common), -int(common == len(last)), saves, None, None


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, 20_000)):
        columns = [pa.array(c, kind) for c, kind in zip(zip(*part), schema.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _schema(text: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in text.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _task_nodes(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """All nodes and seams of a task's sorted conversations, and one row with the task's first and last conversation."""
    begin, last, last_sizes = None, None, None
    schema, nothing = _schema(f"{_PARTS}, {_EDGES}"), (None,) * 4
    for shard in (b.slice(i, most) for b in batches for i in range(0, b.num_rows, most)):
        paths, sizes = shard.column("path").to_pylist(), shard.column("sizes").to_pylist()
        if last is None:
            begin = paths[0]
        else:
            yield from _batches(((*row, *nothing) for row in seam(last, last_sizes, paths[0])), schema)
        last, last_sizes = paths[-1], sizes[-1]
        first = np.concatenate([[0], np.cumsum([len(p) for p in paths])])
        hashes = prefix_hashes(np.array([h for p in paths for h in p], np.int64), first).tolist()
        convs = shard.column("conv").to_pylist()
        order = sorted(range(len(convs)), key=convs.__getitem__)
        pick = lambda rows: [rows[i] for i in order]
        prefixes = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        yield from _batches(((*row, *nothing) for row in shard_nodes(*map(pick, (convs, paths, prefixes, sizes)))), schema)
    if last is not None:
        yield from _batches([(*(None,) * len(_schema(_PARTS)), TaskContext.get().partitionId(), begin, last, last_sizes)], schema)


def _task_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches((row for edge in _rows(batches) for row in seam(*edge)), _schema(_PARTS))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its parts, which stand together; its lists of ends come in ascending order."""

    def nodes() -> Iterator[tuple]:
        for name, parts in groupby(_rows(batches), itemgetter(0, 1, 2, 3, 4)):
            digest, begun, conv, counts = hashlib.sha256(), False, None, [0, 0, 0, 0]
            for _, _, _, _, _, own, *more, ends, _ in parts:
                conv = own if conv is None or own is not None and own < conv else conv
                counts = [a + b for a, b in zip(counts, more)]
                if ends:
                    digest.update(b"," * begun + ",".join(map(str, np.frombuffer(ends, np.int64).tolist())).encode())
                    begun = True
            yield *name, conv, *counts, digest.hexdigest()

    yield from _batches(nodes(), _schema(f"{_NODE}, conv_id long, {_COUNTS}, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further
    ``conv_id``, which have no turns. A beginning is the (role, text) of its turns in the
    order of ``turn``, null first. Returns ``conv_id`` (the smallest conversation that
    begins so), ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (longest beginnings below it, or itself), ``saved_tokens`` (UTF-8 bytes
    that need no second processing if every beginning at and below it is kept) and
    ``ends_sha256`` (of the comma-joined, ascending ids of conversations that end there).

    A null role or text counts as empty. Turns of one number are ordered by their hashes,
    and repeated ones stay. A null ``conv_id`` counts as the smallest long. Without
    conversations there is no row. Other columns are not read. Turns are compared by
    64-bit hashes; the hashes of a single conversation's turns must fit into a task.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turn = F.struct(F.col("turn"), F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(order_key("conv_id").alias("conv"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(order_key("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType)))
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv", F.col("turns.hash").alias("path"), F.col("turns.size").alias("sizes"))
    ordered = whole.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    parts = saved(ordered.mapInArrow(lambda batches: _task_nodes(batches, shard), f"{_PARTS}, {_EDGES}"), "trie-parts")
    names = _schema(_PARTS).names

    following = F.lead("first").over(Window.orderBy("task"))  # one row for each task
    edges = parts.where("task is not null").select("last", "sizes", following.alias("following")).where("following is not null")
    parts = parts.where("task is null").select(names).union(edges.mapInArrow(_task_seams, _PARTS))
    key = ["node", "depth", "turn"]
    nodes = saved(parts.repartition(*key).sortWithinPartitions(*key, "first_end").mapInArrow(_merged, f"{_NODE}, conv_id long, {_COUNTS}, ends_sha256 string"), "trie")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("above"), F.col("turn").alias("above_turn"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["depth", "above", "above_turn"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256"
    )
