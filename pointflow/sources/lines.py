"""Readers for point files delivered as text lines (``file_name, line_no, line``).

Row ids follow file order: the id of a line is its 0-based position among all lines
ordered by ``(file_name, line_no)``. They are computed without a global sort or a
window over all rows: lines are cut into chunks of at most ``CHUNK_LINES`` consecutive
line numbers per file; a small per-chunk count table gives every chunk its offset, and
a row number inside the chunk completes the id. A file holding a third of all lines is
therefore spread over many chunks and tasks.

Validity rules:

* labelled lines: strip space/tab/CR at both ends, split on runs of them; valid with
  exactly 10 integer tokens (9 features, then a label of at most 32 bits);
* matrix lines: remove one trailing CR, split on single tabs keeping empty fields; valid
  with exactly 13 integer fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointflow.functions.text import all_integer_tokens, is_blank, strip_one_cr, tab_fields, tokens
from pointflow.functions.vectors import without_negative_zero

CHUNK_LINES = 1_000_000
BROADCAST_GROUPS = 200_000
LABELED_WIDTH = 10
MATRIX_WIDTH = 13


def read_text_files(spark: SparkSession, path: str | list[str], named_by: str | None = None) -> DataFrame:
    """Text files as ``file_name, line_no, line``, the input of the other readers here.

    ``line_no`` counts from 1 in each file. Lines end with LF, CR or CR LF; a byte order
    mark at a file's beginning is no text. ``file_name`` is the full path, or with ``named_by``
    the value in the name of the file's folder, ``<named_by>=<value>``, which holds that file alone.
    Spark cuts large files into blocks: lines are numbered in each block, after the lines
    of the blocks before it, so no task sees a whole large file.
    """
    schema = "value string" if named_by is None else f"value string, `{named_by}` string"
    lines = spark.read.schema(schema).text(path).select(
        F.col("_metadata.file_path" if named_by is None else named_by).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    blocks = blocks.select("file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_order"))
    numbered = lines.withColumn("_place", place).join(blocks, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_before") + F.col("_place")).alias("line_no"), "line")


def with_line_ids(lines: DataFrame, file_col: str = "file_name", line_col: str = "line_no", id_col: str = "id", chunk: int = CHUNK_LINES) -> DataFrame:
    """Add ``id``: 0-based position of each row in ``(file_col, line_col)`` order.

    Independent of partitioning; ids are 0..count-1 without gaps when the
    ``(file, line)`` pairs are unique.
    """
    chunked = lines.withColumn("_chunk", F.floor(F.col(line_col) / F.lit(chunk)))
    counts = chunked.groupBy(file_col, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(file_col), F.col("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if counts.count() <= BROADCAST_GROUPS:
        offsets = F.broadcast(offsets)
    inner = Window.partitionBy(file_col, "_chunk").orderBy(F.col(line_col))
    ranked = chunked.withColumn("_pos", F.row_number().over(inner))
    return ranked.join(offsets, [file_col, "_chunk"]).withColumn(
        id_col, (F.col("_off") + F.col("_pos") - 1).cast("long")
    ).drop("_chunk", "_off", "_pos")


def scan_text_lines(lines: DataFrame) -> DataFrame:
    """``id, file_name, line_no, value``: every line with one trailing CR removed."""
    return with_line_ids(lines).select("id", "file_name", "line_no", strip_one_cr("line").alias("value"))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, tokens`` split on runs of space, tab and CR."""
    return lines.select("file_name", "line_no", tokens("line").alias("tokens"))


def labeled_line_status(lines: DataFrame) -> DataFrame:
    """Adds ``tokens``, ``n_tokens`` and ``status`` (blank, wrong_width, bad_token, valid)."""
    t = lines.withColumn("tokens", tokens("line")).withColumn("n_tokens", F.size("tokens").cast("int"))
    status = (
        F.when(F.col("n_tokens") == 0, F.lit("blank"))
        .when(F.col("n_tokens") != LABELED_WIDTH, F.lit("wrong_width"))
        .when(~all_integer_tokens("tokens", LABELED_WIDTH), F.lit("bad_token"))
        .otherwise(F.lit("valid"))
    )
    return t.withColumn("status", status)


def matrix_line_status(lines: DataFrame) -> DataFrame:
    """Adds ``fields``, ``n_fields`` and ``status`` (preamble, blank, wrong_width,
    bad_token, valid); lines 1 and 2 of a file are its preamble."""
    t = lines.withColumn("fields", tab_fields("line")).withColumn("n_fields", F.size("fields").cast("int"))
    status = (
        F.when(F.col("line_no").isin(1, 2), F.lit("preamble"))
        .when(is_blank(strip_one_cr("line")), F.lit("blank"))
        .when(F.col("n_fields") != MATRIX_WIDTH, F.lit("wrong_width"))
        .when(~all_integer_tokens("fields", MATRIX_WIDTH), F.lit("bad_token"))
        .otherwise(F.lit("valid"))
    )
    return t.withColumn("status", status)


def _labeled_valid(lines: DataFrame) -> DataFrame:
    t = lines.withColumn("tokens", tokens("line"))
    label = F.get(F.col("tokens"), LABELED_WIDTH - 1).try_cast("int")
    return t.where((F.size("tokens") == LABELED_WIDTH) & all_integer_tokens("tokens", LABELED_WIDTH) & label.isNotNull())


def _matrix_valid(lines: DataFrame) -> DataFrame:
    t = lines.withColumn("fields", tab_fields("line"))
    return t.where((F.size("fields") == MATRIX_WIDTH) & all_integer_tokens("fields", MATRIX_WIDTH))


def read_labeled_points(lines: DataFrame, with_ids: bool = True) -> DataFrame:
    """Valid labelled lines as ``[id,] file_name, line_no, features, label``.

    ``id`` counts every line (invalid ones keep their positions, so ids have gaps).
    """
    src = with_line_ids(lines) if with_ids else lines
    valid = _labeled_valid(src)
    cols = (["id"] if with_ids else []) + [
        "file_name",
        "line_no",
        F.array(*[F.get(F.col("tokens"), i).cast("double") for i in range(LABELED_WIDTH - 1)]).alias("features"),
        F.get(F.col("tokens"), LABELED_WIDTH - 1).try_cast("int").alias("label"),
    ]
    return valid.select(*cols)


def read_point_matrix(lines: DataFrame, with_ids: bool = True) -> DataFrame:
    """Valid matrix lines as ``[id,] file_name, line_no, features`` (13 doubles)."""
    src = with_line_ids(lines) if with_ids else lines
    valid = _matrix_valid(src)
    cols = (["id"] if with_ids else []) + [
        "file_name",
        "line_no",
        F.array(*[F.get(F.col("fields"), i).cast("double") for i in range(MATRIX_WIDTH)]).alias("features"),
    ]
    return valid.select(*cols)


def load_points(labeled: DataFrame, matrix: DataFrame) -> DataFrame:
    """The valid lines of both kinds of point file in one table: ``kind, file_name, line_no, id, features, label``.

    ``kind`` is ``labeled`` or ``matrix``; ids count all lines of a kind, in file order. Matrix points have no label.
    """
    columns = ["kind", "file_name", "line_no", "id", "features", "label"]
    with_label = read_labeled_points(labeled).withColumn("kind", F.lit("labeled"))
    without_label = read_point_matrix(matrix).withColumn("kind", F.lit("matrix")).withColumn("label", F.lit(None).cast("int"))
    return with_label.select(columns).unionByName(without_label.select(columns))


def split_seen(lines: DataFrame, train_suffix: str = ".trn", test_suffix: str = ".tst") -> tuple[DataFrame, DataFrame]:
    """The valid labelled lines of test files as ``unseen, seen``: seen ones have the features of a training line.

    Features are compared as numbers and labels are not compared. Other files are left out.
    Both tables have ``file_name, line_no, features, label``. Equal training vectors are
    reduced to one before they meet the test lines.
    """
    points = read_labeled_points(lines, with_ids=False).withColumn("_vector", without_negative_zero("features"))
    known = points.where(F.col("file_name").endswith(train_suffix)).select("_vector").distinct()
    tests = points.where(F.col("file_name").endswith(test_suffix))
    return tests.join(known, "_vector", "left_anti").drop("_vector"), tests.join(known, "_vector", "left_semi").drop("_vector")


def filter_by_width(lines: DataFrame, width: int = MATRIX_WIDTH) -> DataFrame:
    """Rows whose tab-separated field count (one trailing CR removed) equals ``width``."""
    return lines.where(F.size(tab_fields("line")) == width).select("file_name", "line_no", "line")


def cast_features(lines: DataFrame, width: int = MATRIX_WIDTH, on_error: str = "fail") -> DataFrame:
    """Width-checked lines with their fields as ``array<bigint>``.

    ``on_error='drop'`` drops lines with a field that is no integer or does not fit in 64
    bits; ``'fail'`` (the default) fails the job on the first such line.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error is 'fail' or 'drop'")
    t = lines.withColumn("fields", tab_fields("line")).where(F.size("fields") == width)
    fits = F.forall("fields", lambda x: x.try_cast("long").isNotNull())
    ok = all_integer_tokens("fields", width) & fits
    values = F.array(*[F.get(F.col("fields"), i).try_cast("long") for i in range(width)])
    if on_error == "drop":
        return t.where(ok).select("file_name", "line_no", values.alias("features"))
    bad = F.raise_error(F.concat(F.lit("non-integer field in "), F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string")))
    return t.select("file_name", "line_no", F.when(ok, values).otherwise(bad.cast("array<bigint>")).alias("features"))


def count_lines(lines: DataFrame) -> DataFrame:
    """``n_lines, n_valid`` of point-matrix lines."""
    valid = (F.size(tab_fields("line")) == MATRIX_WIDTH) & all_integer_tokens(tab_fields("line"), MATRIX_WIDTH)
    return lines.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(valid).alias("n_valid"))
