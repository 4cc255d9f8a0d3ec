"""Text files are read with line numbers in file order, however Spark cuts them."""

from __future__ import annotations

import pytest

from pointflow.sources.lines import load_points, read_labeled_points, read_text_files, split_seen


def test_lines_keep_their_order_across_blocks(spark, tmp_path):
    first = [f"{i} 0 0 0 0 0 0 0 0 {i % 7 + 1}" for i in range(3000)]
    second = ["", "1 2 3 4 5 6 7 8 9 1\r", "broken", "", "-1 2 3 4 5 6 7 8 9 2"]
    (tmp_path / "a.trn").write_bytes("\n".join(first).encode())
    (tmp_path / "b.tst").write_bytes(("\n".join(second) + "\n").encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_files(spark, str(tmp_path))
        rows = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect())
        points = read_labeled_points(lines).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [("a.trn", i + 1, x) for i, x in enumerate(first)] + [("b.tst", i + 1, x.rstrip("\r")) for i, x in enumerate(second)]
    assert [p.id for p in points] == [*range(3000), 3001, 3004]
    assert points[-1].features == [-1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0] and points[-1].label == 2


@pytest.mark.parametrize("block", ["7", "134217728"])
def test_all_line_ends_and_byte_order_marks(spark, tmp_path, block):
    # made-up file with every kind of line end, a mark at its beginning and one inside
    content = "\ufeff1 2\r3\n\r\n4 5\r\n\r\r6\n\ufeff7\r\n"
    (tmp_path / "name=05%2Fa").mkdir()
    (tmp_path / "name=05%2Fa" / "x.txt").write_bytes(content.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = sorted(map(tuple, read_text_files(spark, str(tmp_path), named_by="name").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [("05/a", i + 1, x) for i, x in enumerate(["1 2", "3", "", "4 5", "", "", "6", "\ufeff7"])]


def test_both_kinds_load_into_one_table(spark):
    numbers = "\t".join(map(str, range(13)))
    labeled = [("b.trn", 1, " 1 2 3 4 5 6 7 8 9 2\r"), ("a.trn", 1, "x"), ("a.trn", 2, "1 2 3 4 5 6 7 8 9 3000000000")]
    matrix = [("m", 1, "1"), ("m", 2, numbers), ("m", 3, numbers)]
    schema = "file_name string, line_no bigint, line string"
    rows = load_points(spark.createDataFrame(labeled, schema), spark.createDataFrame(matrix, schema)).collect()
    found = sorted((r.kind, r.file_name, r.line_no, r.id, len(r.features), r.label) for r in rows)
    assert found == [("labeled", "b.trn", 1, 2, 9, 2), ("matrix", "m", 2, 1, 13, None), ("matrix", "m", 3, 2, 13, None)]


def test_points_of_training_files_leave_the_test_files(spark):
    lines = [
        ("a.trn", 1, "7 0 3 4 5 6 7 8 9 1"), ("a.trn", 2, "7 0 3 4 5 6 7 8 9 2"), ("a.trn", 3, "1 1 1 1 1 1 1 1 x 1"),
        ("b.tst", 1, "+7\t-0 3 4 5 6 07 8 9 5"), ("b.tst", 2, "1 1 1 1 1 1 1 1 1 1"), ("b.tst", 3, "1 1 1 1 1 1 1 1 1 1"),
        ("b.TST", 1, "2 1 1 1 1 1 1 1 1 1"),
    ]
    table = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    unseen, seen = split_seen(table)
    assert sorted((r.file_name, r.line_no) for r in unseen.collect()) == [("b.tst", 2), ("b.tst", 3)]
    assert [(r.file_name, r.line_no, r.label) for r in seen.collect()] == [("b.tst", 1, 5)]
    unseen, seen = split_seen(table.where("file_name != 'a.trn'"))
    assert unseen.count() == 3 and seen.count() == 0
