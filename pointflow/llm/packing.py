"""Pack token sequences of any length into training sequences of one length.

Documents longer than a sequence are cut into full pieces and one rest. Pieces are packed
by their length histogram: the plan depends on how many pieces have each length, so it
stays small for any number of documents, and pieces then take their places by rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointflow.llm import tokens, words
from pointflow.llm.common import saved

RANKED_TOGETHER = 5_000


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns ``(packs, [(length, pieces of it in each pack), ...])``.

    Lengths are placed from longest to shortest, each into the packs that are filled
    least; new packs open when none has room. Packs filled alike are kept as one pattern
    with a count, so a step places many pieces at once.
    """
    open_packs: list[tuple[int, int, int, tuple]] = []
    made = 0
    for length, left in sorted(histogram.items(), reverse=True):
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                filled, _, packs, inside = heapq.heappop(open_packs)
                used = min(packs, left)
                if used < packs:
                    made += 1
                    heapq.heappush(open_packs, (filled, made, packs - used, inside))
            else:
                filled, used, inside = 0, left, ()
            if inside and inside[-1][0] == length:
                inside = (*inside[:-1], (length, inside[-1][1] + 1))
            else:
                inside = (*inside, (length, 1))
            made += 1
            heapq.heappush(open_packs, (filled + length, made, used, inside))
            left -= used
    return [(packs, list(inside)) for _, _, packs, inside in sorted(open_packs)]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """``length, first rank, rank after the last, first sequence, packs, offset`` of each pattern's slots."""
    places, taken, sequence = [], {}, 0
    for packs, inside in patterns:
        offset = 0
        for length, times in inside:
            rank = taken.get(length, 0)
            places.append((length, rank, rank + packs * times, sequence, packs, offset))
            taken[length] = rank + packs * times
            offset += length * times
        sequence += packs
    return places


def _with_rank(pieces: DataFrame, rows: int) -> DataFrame:
    """``rank`` from 0 among the pieces of one length, counted in shares so that no length meets in one task."""
    shares = max(1, rows // RANKED_TOGETHER)
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shares)))
    counts = pieces.groupBy("length", "_share").count()
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_share").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("_at", F.row_number().over(inside) - 1).join(counts, ["length", "_share"])
    return ranked.withColumn("rank", F.col("_before") + F.col("_at")).drop("_before", "_at", "_share")


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``start``, ``length`` up to ``size`` and ``ids_crc32``) with ``sequence_id`` and ``offset`` added.

    A sequence's pieces follow each other without gaps from offset 0. ``pieces`` is read
    more than once and should be a written table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    places = pieces.sparkSession.createDataFrame(
        _places(shortest_pack_first(histogram, size)) , "_length long, _first long, _end long, _sequence long, _packs long, _offset long"
    )
    ranked = _with_rank(pieces, sum(histogram.values()))
    # The places depend on ``size`` alone, not on the number of documents.
    here = (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("_first")) & (F.col("rank") < F.col("_end"))
    at = F.col("rank") - F.col("_first")
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns,
        (F.col("_sequence") + at % F.col("_packs")).alias("sequence_id"),
        (F.col("_offset") + F.floor(at / F.col("_packs")) * F.col("length")).alias("offset"),
    )


def cut_documents(docs: DataFrame, size: int, tokenizer: str, end_id: int) -> DataFrame:
    """Token pieces of at most ``size`` ids: ``doc_id, start, length, ids_crc32, doc_tokens``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text"), tokenizer, end_id)):
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of ``size`` tokens; one row for each piece.

    A document is its ids followed by ``end_id``, so a null or empty text still has one
    token. Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``:
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's. A
    null id stays null; rows that are equal are packed each; an empty table gives an
    empty one; other columns of the input are not read.
    """
    return pack(saved(cut_documents(docs, size, tokenizer, end_id), "pieces"), size)
