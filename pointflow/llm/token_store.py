"""Keep a corpus as token ids, compressed by a grammar for each block of documents.

The files are Parquet, so any store that Spark writes to can hold them and a lost task
leaves no half-written block. A row is a block of consecutive documents:

* ``shard, block``: the block's place; shards and their blocks follow the document ids;
* ``doc_ids`` (64-bit), ``doc_lengths``: its documents and their numbers of ids;
* ``first_rule``: the lowest nonterminal; rule i is the symbol ``first_rule + i``;
* ``rules``: two symbols for each rule, terminals or earlier rules;
* ``rule_lengths``: how many ids each rule stands for, to find a place without decoding;
* ``symbols``: the block's ids after all replacements; ``n_ids``: how many ids these are.

Arrays are little-endian, of unsigned 32-bit values unless stated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointflow.llm import tokens, words
from pointflow.llm.common import order_key, shuffle_partitions

#: A round replaces pairs that occur this often for each million ids; the last also rarer ones.
ROUNDS = (2000, 250, 60, 15)
SLOTS = 1 << 18
LEAST_USES = 8
SCHEMA = "shard int, block int, doc_ids binary, no_id binary, doc_lengths binary, first_rule long, rules binary, rule_lengths binary, symbols binary, n_ids long"


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """``first_rule, rules, symbols`` of a Re-Pair grammar for ``ids``.

    Each round counts all neighbouring pairs and replaces the frequent ones at once, the
    most frequent in the first rounds. Where two such pairs overlap, the left one counts.
    """
    first = next_rule = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.int64), []
    for rate in ROUNDS:
        least = max(LEAST_USES, rate * len(ids) // 1_000_000)
        pairs = symbols[:-1] << 32 | symbols[1:]
        # Pairs are counted in slots. One pair stands for each slot; another one there waits for the next round.
        slots = (words.mix(pairs.view(np.uint64) + np.uint64(rate)) >> np.uint64(46)).astype(np.int64)
        at = np.flatnonzero((np.bincount(slots, minlength=SLOTS) >= least)[slots])
        pair, slot, stands = pairs[at], slots[at], np.zeros(SLOTS, np.int64)
        stands[slot] = pair
        same = stands[slot] == pair
        at, slot = at[same], slot[same]
        frequent = (np.bincount(slot, minlength=SLOTS) >= least)[slot]
        at, slot = at[frequent], slot[frequent]
        run = np.concatenate([[True], np.diff(at) > 1])[: len(at)]
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at, slot = at[since % 2 == 0], slot[since % 2 == 0]
        used = np.flatnonzero(np.bincount(slot, minlength=SLOTS))
        rules.append(np.column_stack([stands[used] >> 32, stands[used] & 0xFFFFFFFF]))
        number = np.zeros(SLOTS, np.int64)
        number[used] = np.arange(len(used))
        symbols[at] = next_rule + number[slot]
        next_rule += len(used)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
    return first, np.concatenate(rules).astype("<u4"), symbols.astype("<u4")


def rule_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """Number of ids that each rule stands for."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append((1 if left < first else lengths[left - first]) + (1 if right < first else lengths[right - first]))
    return np.array(lengths, "<u4")


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> bytes:
    """The ids that ``symbols`` stand for, as little-endian 32-bit values."""
    terminals = np.unique(np.concatenate([rules.ravel(), symbols]))
    terminals = terminals[terminals < first]
    meaning = np.empty(first + len(rules), object)
    meaning[terminals] = [t.tobytes() for t in terminals]
    for rule, (left, right) in enumerate(rules.tolist(), first):
        meaning[rule] = meaning[left] + meaning[right]
    return b"".join(meaning[symbols].tolist())


def read_ids(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block (a row of the files), expanding only what covers them."""
    first, array = block["first_rule"], lambda name: np.frombuffer(block[name], "<u4")
    symbols, lengths = array("symbols"), array("rule_lengths")
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first] = lengths[symbols[symbols >= first] - first]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    ids = np.frombuffer(expand(first, array("rules").reshape(-1, 2), symbols[a:b]), "<u4")
    skipped = int(ends[a - 1]) if a else 0
    return ids[start - skipped : stop - skipped]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text has ``end_id`` alone. Null ids come first, rows with one id are all
    written, an empty table gives empty files, other columns are not read. ``path`` must
    not exist.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for number, batch in enumerate(words.pieces(batches)):
            texts = tokens.encode(batch.column("text"), tokenizer, end_id)
            ids = np.frombuffer(b"".join(texts), "<u4")
            first, rules, symbols = compress(ids)
            row = {
                "shard": shard, "block": number, "doc_ids": batch.column("_key").to_numpy().tobytes(),
                "no_id": batch.column("_none").to_numpy(zero_copy_only=False).tobytes(),
                "doc_lengths": np.array([len(t) // 4 for t in texts], "<u4").tobytes(),
                "first_rule": first, "rules": rules.tobytes(), "rule_lengths": rule_lengths(first, rules).tobytes(),
                "symbols": symbols.tobytes(), "n_ids": len(ids),
            }
            yield pa.RecordBatch.from_pylist([row], pa.schema([(n, _ARROW[k]) for n, k in (x.split() for x in SCHEMA.split(", "))]))

    keyed = docs.select(order_key().alias("_key"), F.col("doc_id").isNull().alias("_none"), "text")
    ordered = keyed.repartitionByRange(shuffle_partitions(docs), "_key").sortWithinPartitions("_key")
    ordered.mapInArrow(encoded, SCHEMA).write.option("compression", "zstd").parquet(path)


_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before it. ``ids`` is binary.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard", "block").agg(F.sum("n_ids").alias("_n"))
    # One row for each block of several million ids, added up within shards and then across them.
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("_n").alias("_n")).select("shard", earlier(Window.orderBy("shard")).alias("_shard"))
    starts = sizes.withColumn("_block", earlier(Window.partitionBy("shard").orderBy("block"))).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("_shard") + F.col("_block")).alias("_start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = expand(row["first_rule"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["symbols"], "<u4"))
                lengths = np.frombuffer(row["doc_lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                texts = [ids[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["no_id"], bool)),
                    pa.array(row["_start"] + ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(t) for t in texts], pa.int64()), pa.array(texts, pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return blocks.join(starts, ["shard", "block"]).mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
