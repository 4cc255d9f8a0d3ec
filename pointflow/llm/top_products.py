"""Exact search for the largest inner products between vectors.

Vectors are grouped into buckets of similar length. For each query and bucket, the score
that the query is already sure to reach, divided by both lengths, is the cosine that a
vector must have there: a high one prunes by single coordinates, a low one by length.
What is left is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 4096
QUERIES = 1024
#: From this cosine on, a query's largest coordinates leave few vectors to multiply.
BY_COORDINATE = 0.8
_BLOCK = "dim int, longest double, ids binary, vectors binary"


def usable_vectors(rows: DataFrame, vec_id: str, vector: str, scale: float) -> DataFrame:
    """``vec_id, dim, vector`` with each component x as floor(scale * x), without unusable rows."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = rows.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).where(finite & (F.size(vector) > 0))
    scaled = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("double"))
    return kept.select(F.col(vec_id).cast("long").alias("vec_id"), F.size(vector).alias("dim"), scaled.alias("vector"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Runs of at most ``size`` rows as matrices, longest vectors first within each task's rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (pa.Table.from_batches([b.slice(i, size)]) for b in batches for i in range(0, b.num_rows, size)):
            dims = table.column("dim").to_numpy()
            for dim in np.unique(dims):
                own = table.filter(pa.array(dims == dim))
                matrix = own.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dim)
                lengths = np.linalg.norm(matrix, axis=1)
                order = np.argsort(-lengths, kind="stable")
                block = [int(dim)], [float(lengths.max())], [own.column("vec_id").to_numpy()[order].tobytes()], [matrix[order].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(block, (pa.int32(), pa.float64(), pa.binary(), pa.binary()))], ["dim", "longest", "ids", "vectors"])

    return rows.mapInArrow(gather, _BLOCK)


def _arrays(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[prefix + "ids"], np.int64)
    return ids, np.frombuffer(row[prefix + "vectors"], np.float64).reshape(len(ids), -1)


def _search(own: np.ndarray, query: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ``ids, scores`` of its k best vectors of the block, found bucket by bucket."""
    lengths, sizes = np.linalg.norm(matrix, axis=1), np.linalg.norm(query, axis=1)
    unit = np.ascontiguousarray((matrix / np.maximum(lengths, 1e-300)[:, None]).T)
    found_ids, found = [np.zeros(0, np.int64)] * len(own), [np.zeros(0)] * len(own)
    step = max(k, 1024)
    for begin in range(0, len(ids), step):
        part = slice(begin, begin + step)
        sure = np.array([f[-1] if len(f) >= k else -np.inf for f in found])
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(sure / (sizes * lengths[begin]), nan=-1.0, posinf=2.0, neginf=-1.0) - 1e-9
        todo = np.flatnonzero((cosine <= 1) | (sure <= 0))
        products = {}
        by_length = todo[cosine[todo] < BY_COORDINATE]
        if len(by_length):
            products.update(zip(by_length.tolist(), query[by_length] @ matrix[part].T))
        for q in todo.tolist():
            if q in products:
                near = np.flatnonzero(products[q] >= sure[q])
                scores = products[q][near]
            else:
                # A unit vector with this cosine to the query's direction is within a fixed distance of it in every coordinate.
                direction, within = query[q] / sizes[q], np.sqrt(max(0.0, 2 - 2 * cosine[q]))
                focus = np.argsort(-np.abs(direction))[:3]
                near = np.flatnonzero(np.all(np.abs(unit[focus, part] - direction[focus, None]) <= within + 1e-9, axis=0))
                scores = matrix[part][near] @ query[q]
            other = ids[part][near] != own[q]
            all_ids = np.concatenate([found_ids[q], ids[part][near][other]])
            scores = np.concatenate([found[q], scores[other]])
            best = np.lexsort((all_ids, -scores))[:k]
            found_ids[q], found[q] = all_ids[best], scores[best]
    return zip(found_ids, found)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", scale: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Components are floor(scale * x). Ties go to the smaller id; a vector is no result for
    the query of the same id; fewer than ``k`` candidates are all returned. Rows with a
    null id, a null or empty vector, or a null or non-finite component take no part, and
    vectors of different dimension are not compared. Scores are exact while the product
    of two vectors' lengths is below 2**53. Repeated rows are candidates each; other
    columns are not read.
    """
    # Sorting by length over all tasks makes the buckets; a block of queries meets each of them.
    candidates = usable_vectors(vectors, vec_id, vector, scale)
    length = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    buckets = _blocks(candidates.withColumn("_length", length).repartitionByRange(F.desc("_length"), "vec_id").sortWithinPartitions(F.desc("_length")).drop("_length"), BUCKET)
    asked = _blocks(usable_vectors(queries, vec_id, vector, scale), QUERIES).select(*[F.col(c).alias("q_" + c) for c in ("dim", "ids", "vectors")])
    out = "query_id long, vec_id long, score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["dim"] != row["q_dim"]:
                    continue
                own, query = _arrays(row, "q_")
                ids, matrix = _arrays(row, "")
                best, scores = zip(*_search(own, query, ids, matrix, k))
                columns = np.repeat(own, [len(b) for b in best]), np.concatenate(best), np.concatenate(scores).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    pairs = buckets.crossJoin(asked)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, out).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
