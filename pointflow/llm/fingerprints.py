"""Fixed-size fingerprints of texts that tell how alike two texts are.

One-permutation MinHash: the hash of each shingle of words falls into one of ``BINS``
bins, and each bin keeps its smallest hash. An empty bin borrows from a filled one that
is found by hashing the bin's number again and again, so equal texts borrow alike. The
fingerprint holds the low ``8`` bits of every bin. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointflow.llm.common import order_key, shuffle_partitions

BINS = 128
PROBES = 4
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _bin(x: Column) -> Column:
    """The top seven bits as 0 to 127; a larger hash never has a smaller bin."""
    return F.shiftright(x, 57) + 64


def with_fingerprint(rows: DataFrame, text: str, name: str, words: int = 5) -> DataFrame:
    """``rows`` with the fingerprint of column ``text`` added as 256 hexadecimal digits.

    Shingles are ``words`` consecutive words; a text with fewer words is one shingle. A
    null text counts as empty, and all texts without words are equal.
    """
    own = lambda step: f"_{name}_{step}"
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_WHITE_SPACE))
    rows = rows.withColumn(own("words"), F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    word = lambda i: F.get(F.col(own("words")), i)
    begins = F.sequence(F.lit(0), F.greatest(F.size(own("words")) - words, F.lit(0)))
    rows = rows.withColumn(own("sorted"), F.sort_array(F.transform(begins, lambda i: F.xxhash64(*[word(i + n) for n in range(words)]))))
    # Sorted hashes lie bin by bin, so a bin's smallest is the one after another bin's.
    before = lambda i: F.get(F.col(own("sorted")), i - 1)
    rows = rows.withColumn(own("least"), F.filter(own("sorted"), lambda x, i: (i == 0) | (_bin(x) != _bin(before(i)))))
    rows = rows.withColumn(own("bins"), F.transform(own("least"), _bin))
    least, bins = F.col(own("least")), F.col(own("bins"))

    def value(b: Column) -> Column:
        held = lambda at: F.get(least, F.nullif(F.array_position(bins, at), F.lit(0)).cast("int") - 1)
        probe = lambda n: F.pmod(F.xxhash64(b, F.lit(n)), F.lit(BINS)).cast("int")
        nearest = F.array_min(F.transform(least, lambda x: F.struct(F.xxhash64(b, _bin(x)).alias("order"), x.alias("x"))))["x"]
        return F.coalesce(held(b), *[held(probe(n)) for n in range(PROBES)], nearest)

    filled = F.when(F.size(least) == BINS, least).otherwise(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value))
    digits = F.array_join(F.transform(filled, lambda x: F.substring(F.hex(x.bitwiseAND(255) + 256), 2, 2)), "")
    return rows.withColumn(name, digits).drop(*[own(s) for s in ("words", "sorted", "least", "bins")])


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingles, from 0 to 1.

    Different bins agree in their 8 bits once in 256 times; the estimate takes that off.
    """
    digits = lambda c, i: F.substring(F.col(c), i, F.lit(2))
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2)), lambda i: digits(a, i) == digits(b, i))) / BINS
    return F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))


def compare_with_next(docs: DataFrame, words: int = 5) -> DataFrame:
    """Fingerprint every text, and an edited text that ends like the next document begins.

    The last quarter of a text's characters (rounded down) is replaced by as many first
    characters of the next document in ``doc_id`` order, or all it has; the last document
    is followed by the first. Returns ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``, where the last two say how like the
    text's fingerprint is to the edited text's and to the next document's. A null text
    counts as empty; a null id comes first; rows that share an id follow each other by
    text; a single document is its own next; an empty table gives an empty one; other
    columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", order_key().alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    # Texts are shuffled once, by ranges of ids. Only the first document of each range is sent to the range before.
    share = 4 * shuffle_partitions(docs)
    edges = sorted({int(x) for x in docs.approxQuantile("_key", [n / share for n in range(1, share)], 0.1 / share)})
    edges = F.lit(edges) if edges else F.array().cast("array<long>")
    ranged = docs.withColumn("_range", F.size(F.filter(edges, lambda e: e <= F.col("_key"))))
    heads = [tuple(r) for r in ranged.groupBy("_range").agg(F.min("_key")).orderBy("_range").collect()]
    follows = [(part, heads[(n + 1) % len(heads)][1]) for n, (part, _) in enumerate(heads)]
    follows = F.broadcast(spark.createDataFrame(follows, "_range int, _key long"))  # one row for each range
    first = docs.join(follows, "_key").groupBy("_range").agg(F.min("text").alias("_head"))
    first = with_fingerprint(first, "_head", "_head_print", words)

    order = Window.partitionBy("_range").orderBy("_key", "text")
    rows = with_fingerprint(ranged, "text", "fingerprint", words)
    rows = rows.withColumns({"_next": F.lead("text").over(order), "_next_print": F.lead("fingerprint").over(order)}).join(first, "_range", "left")
    rows = rows.withColumns({"_next": F.coalesce("_next", "_head"), "_next_print": F.coalesce("_next_print", "_head_print"), "n_chars": F.char_length("text").cast("long")})
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - quarter), F.left("_next", quarter))
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_fingerprint", words)
    return rows.select(
        "doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "_next_print").alias("near_next"),
    )
