"""Tell good documents from bad ones with two classifiers that teach each other.

One classifier sees a document's text: which words and beginnings of words it holds, and
how much of it is capitals, marks or a word said again. The other sees its metadata: source, language and
length. Both learn from labelled documents, then label those of an unlabelled pool that
they are sure of for the other one, over several rounds. On labelled documents that
neither has learned from, each score is calibrated and the two are combined.

The models are fitted on the driver from a sample of bounded size; all documents are
scored by their executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.llm import words
from pointflow.llm.common import without

SPACE = 1 << 20
#: Bytes of text whose features are found at a time; they take about forty times as much memory.
PIECE = 1 << 20
LEVELS = 12
SAMPLE = 12_000
MOST_FEATURES = 512
#: Bytes of a word's beginning, which is a feature besides the whole word, so that forms of one word count together.
BEGINNING = 4
ROUNDS = 3
SURE = 0.97
#: From this probability of being bad on, a document is rejected.
MOST_BAD = 0.5


def _shares(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Share of true flags between each two edges."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return (total[edges[1:]] - total[edges[:-1]]) / np.maximum(np.diff(edges), 1)


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``text, feature``: the distinct features of each text, of those in the mask ``wanted`` if given."""
    data, offsets = words.text_bytes(texts)
    capital = (data >= 65) & (data <= 90)
    small = data + np.uint8(32) * capital
    starts, ends, first = words.find_spans(data, offsets)
    # A word's marks count apart from its letters, so "bad," and "bad." are one word.
    letter = (small >= 97) | ((small >= 48) & (small <= 57))
    last = np.maximum.accumulate(np.where(letter, np.arange(1, len(data) + 1), 0)) if len(data) else np.zeros(0, np.int64)
    core = np.maximum(np.minimum(ends, last[ends - 1]), starts)
    hashes = words.span_hashes(small, starts, core)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    marks = ~letter & (data > 32)
    levels = [np.minimum((4 * LEVELS * s).astype(np.int64), LEVELS - 1) for s in (_shares(capital, offsets), _shares(marks, offsets), _shares(again, first))]
    shape = np.concatenate([SPACE + i * LEVELS + level for i, level in enumerate(levels)])
    found = [np.tile(np.arange(len(texts)), 3) << 32 | shape]
    longer = core - starts > BEGINNING
    begins = words.span_hashes(small, starts[longer], starts[longer] + BEGINNING)
    for text, hashes in ((text, hashes), (text[longer], begins)):
        word = (hashes % np.uint64(SPACE)).astype(np.int64)
        known = slice(None) if wanted is None else wanted[word]
        found.append(text[known] << 32 | word[known])
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


TEXT_SPACE = SPACE + 3 * LEVELS
META_SPACE = 1 << 16


def _metadata(docs: DataFrame):
    """Hashed features of what is known about a document besides its text."""
    length = F.floor(F.log2(F.coalesce(F.char_length("text"), F.lit(0)) + 1)).cast("string")
    parts = [F.concat(F.lit(c + "="), F.coalesce(F.col(c).cast("string"), F.lit("\0"))) for c in ("source", "lang") if c in docs.columns]
    parts.append(F.concat(F.lit("length="), length))
    return F.array(*[F.pmod(F.xxhash64(p), F.lit(META_SPACE)).cast("int") for p in parts])


@dataclass
class View:
    """A logistic model over chosen features; ``weights`` has 0 for all others."""

    weights: np.ndarray
    bias: float

    def logits(self, row: np.ndarray, feature: np.ndarray, count: int) -> np.ndarray:
        return self.bias + np.bincount(row, self.weights[feature], count)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 12) -> np.ndarray:
    """Weights with the bias last, by Newton's method with a penalty on all but the bias."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
    return w


def _comparisons(label: np.ndarray, language: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``bad, good, both_ways``: the documents whose features are compared, and whether those of good ones count too."""
    good = label == 0
    yield label > 0, good, True
    for inside in [np.ones(len(label), bool), *([] if language is None else (language == x for x in np.unique(language)))]:
        for kind in np.unique(label[label > 0]):
            yield inside & (label == kind), inside & good, False


def _telling(row: np.ndarray, feature: np.ndarray, label: np.ndarray, language: np.ndarray | None, space: int, least_z: float) -> np.ndarray:
    """The features that differ clearly between bad documents and good ones.

    Each kind of bad document is also compared by itself, and within each language if
    ``language`` is given, so that the words of a rare one are not judged by how rare they
    are among all. The best features of every comparison come before the next best of any.
    """
    place = np.full(space, MOST_FEATURES)
    for bad, good, both_ways in _comparisons(label, language):
        n_bad, n_good = np.count_nonzero(bad), np.count_nonzero(good)
        if not n_bad or not n_good:
            continue
        in_bad, in_good = np.bincount(feature[bad[row]], minlength=space), np.bincount(feature[good[row]], minlength=space)
        n, share = n_bad + n_good, (in_bad + in_good) / (n_bad + n_good)
        z = (in_bad / n_bad - in_good / n_good) / np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / n_bad + 1 / n_good))
        z = np.abs(z) if both_ways else z
        clear = np.flatnonzero((z >= least_z) & (in_bad + in_good >= 4))
        clear = clear[np.argsort(-z[clear], kind="stable")[:MOST_FEATURES]]
        place[clear] = np.minimum(place[clear], np.arange(len(clear)))
    chosen = np.flatnonzero(place < MOST_FEATURES)
    return chosen[np.argsort(place[chosen], kind="stable")[:MOST_FEATURES]]


def fit_view(row: np.ndarray, feature: np.ndarray, label: np.ndarray, language: np.ndarray | None, space: int, least_z: float) -> View:
    """Learn from the rows with a label: 0 for good documents, above it for each kind of bad ones.

    Only features that differ clearly between bad and good documents take part, so chance
    words of a long text cannot add up against it.
    """
    use, y = label >= 0, (label > 0).astype(float)
    chosen = _telling(row, feature, label, language, space, least_z)
    place = np.full(space, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(use), len(chosen)), np.float32)
    held = place[feature] >= 0
    x[row[held], place[feature[held]]] = 1
    w = _logistic(x[use], y[use], ridge=0.5)
    weights = np.zeros(space)
    weights[chosen] = w[:-1]
    return View(weights, float(w[-1]))


@dataclass
class QualityModel:
    text: View
    metadata: View
    combine: np.ndarray

    def bad(self, text_logits: np.ndarray, metadata_logits: np.ndarray) -> np.ndarray:
        """Probability that a document is bad."""
        x = np.column_stack([np.clip(text_logits, -15, 15), np.clip(metadata_logits, -15, 15), np.ones(len(text_logits))])
        return 1 / (1 + np.exp(-x @ self.combine))


def co_train(text: tuple[np.ndarray, np.ndarray], metadata: tuple[np.ndarray, np.ndarray], label: np.ndarray, language: np.ndarray) -> QualityModel:
    """Fit both views; ``label`` is 2 for toxic, 1 for other bad, 0 for good and -1 for unlabelled documents."""
    count, views = len(label), ((*text, language, TEXT_SPACE, 5.0), (*metadata, None, META_SPACE, 3.0))
    held_out = (label >= 0) & (np.arange(count) % 5 == 0)
    if len(np.unique(label[held_out] > 0)) < 2:  # too few labels to set some aside
        held_out = np.zeros(count, bool)
    learned = [np.where(held_out, -1, label) for _ in views]
    for turn in range(ROUNDS + 1):
        models = [fit_view(row, feature, y, by, space, z) for (row, feature, by, space, z), y in zip(views, learned)]
        if turn == ROUNDS:
            break
        for i, (model, (row, feature, *_)) in enumerate(zip(models, views)):
            p = 1 / (1 + np.exp(-np.clip(model.logits(row, feature, count), -30, 30)))
            other = learned[1 - i]
            sure = (label < 0) & (other < 0) & (np.abs(p - 0.5) > SURE - 0.5)
            other[sure] = p[sure] > 0.5
    if not np.any(label > 0):
        return QualityModel(*models, np.array([0.0, 0.0, -15.0]))
    held_out = held_out if held_out.any() else label >= 0
    logits = [m.logits(row, feature, count)[held_out] for m, (row, feature, *_) in zip(models, views)]
    # Each view's score is scaled to a log-odds by itself, then both scaled scores are weighed together.
    y = (label[held_out] > 0).astype(float)
    scaled = [_logistic(np.clip(x, -15, 15)[:, None], y, 0.1) for x in logits]
    both = _logistic(np.column_stack([np.clip(x, -15, 15) * a + b for x, (a, b) in zip(logits, scaled)]), y, 0.1)
    return QualityModel(*models, np.array([both[0] * scaled[0][0], both[1] * scaled[1][0], both[2] + both[0] * scaled[0][1] + both[1] * scaled[1][1]]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on about ``sample`` labelled documents, and half as many unlabelled ones.

    A document is bad if its ``quality`` is 0 or ``toxic`` is 1, and good if its quality
    is 1 otherwise. Labels without a quality and toxicity, or of no document, are left
    out. Both samples are drawn by a hash of the id, so a rerun fits the same model.
    """
    known = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    labels = labels.select("doc_id", known.alias("_bad")).where("_bad is not null and doc_id is not null").groupBy("doc_id").agg(F.max("_bad").alias("_bad"))
    n_labels, n_docs = labels.count(), docs.count()
    draw = lambda share: F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, share) * (1 << 30)))
    chosen = labels.where(draw(sample / max(n_labels, 1))).limit(2 * sample)
    pool = docs.where(draw(sample / 2 / max(n_docs, 1))).select("doc_id").join(labels, "doc_id", "left_anti").limit(sample).withColumn("_bad", F.lit(-1))
    chosen = F.broadcast(chosen.union(pool))  # at most three times ``sample`` ids
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select("doc_id", "text", F.coalesce(language, F.lit("")).alias("_language"), _metadata(docs).alias("_metadata")).join(chosen, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, size=PIECE):
            row, feature = text_features(batch.column("text"))
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            packed = [feature[a:b].astype("<u4").tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_bad"), pa.array(packed, pa.binary()), batch.column("_metadata"), batch.column("_language")], ["doc_id", "bad", "text", "metadata", "language"])

    found = rows.mapInArrow(features, "doc_id long, bad int, text binary, metadata array<int>, language string").toArrow().sort_by("doc_id")
    packed = found.column("text").to_pylist()
    text = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed]), np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
    metadata = found.column("metadata").to_pylist()
    metadata = np.repeat(np.arange(len(packed)), [len(m) for m in metadata]), np.array([f for m in metadata for f in m], np.int64)
    language = found.column("language").combine_chunks().dictionary_encode().indices.to_numpy()
    return co_train(text, metadata, found.column("bad").to_numpy().astype(np.int64), language)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``bad`` added: the probability, from 0 to 1, that a document is bad.

    A null text is scored as an empty one, and a null source or language as a value of its
    own. Every row gets a score. An input column named ``bad`` is replaced.
    """
    docs = without(docs, "bad", "_metadata")
    out = docs.withColumn("bad", F.lit(0.0)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        wanted = model.text.weights[:SPACE] != 0
        for batch in words.pieces(batches, size=PIECE):
            metadata = batch.column("_metadata")
            row = np.repeat(np.arange(batch.num_rows), np.diff(metadata.offsets.to_numpy()))
            by_metadata = model.metadata.logits(row, metadata.flatten().to_numpy(), batch.num_rows)
            by_text = model.text.logits(*text_features(batch.column("text"), wanted), batch.num_rows)
            bad = pa.array(model.bad(by_text, by_metadata))
            yield pa.RecordBatch.from_arrays([bad if n == "bad" else batch.column(n) for n in out.names], out.names)

    return docs.withColumn("_metadata", _metadata(docs)).mapInArrow(judge, out)


def keep_good(docs: DataFrame, labels: DataFrame, most: float = MOST_BAD) -> DataFrame:
    """The documents whose probability of being bad is below ``most``, with that probability as ``bad``.

    Without any bad document among the labels nothing is known against one, and all stay.
    """
    return score(docs, train(docs, labels)).where(F.col("bad") < most)
