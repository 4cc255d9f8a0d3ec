from __future__ import annotations

import os
import random

import corpus_pipeline
from pointflow.llm import quality


def made_up_corpus(spark, rows=1500):
    """Texts made up for the test: one in five is bad, by a rude word, by capitals or by one word said again and again."""
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(rows):
        text, bad = [rng.choice("abcdefghijklm") * rng.randint(1, 9) for _ in range(rng.randint(20, 200))], i % 5 == 0
        if bad:
            kind = rng.randint(0, 2)
            text = [*text[:10], "Nitwit,", *text[10:]] if kind == 0 else [w.upper() + "!!" for w in text] if kind == 1 else text[:1] * 50
        docs.append((i, " ".join(text), "en", f"s{rng.randint(0, 4)}", "x"))
        if i % 3:
            labels.append((i, int(not bad or kind == 0), int(bad and kind == 0)))
    docs += [(rows, None, None, None, None), (rows + 1, "", "en", "s1", None), (None, "a b", None, "s1", None)]
    labels += [(None, 0, 0), (rows + 5, None, None), (1, 1, None)]
    return spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, bad string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_unlabelled_documents_are_told_apart(spark):
    docs, labels = made_up_corpus(spark)
    found = {r.doc_id: r.bad for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(found) == docs.count()
    unseen = [i for i in found if i is not None and i < 1500 and i % 3 == 0]
    right = sum((found[i] >= 0.5) == (i % 5 == 0) for i in unseen)
    assert right / len(unseen) > 0.97


def test_toxic_words_of_a_rare_language_are_found(spark):
    """Texts made up for the test: in the rare language each toxic document has other forms of one rude word."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(3000):
        rare, toxic = rng.random() < 0.1, rng.random() < 0.15
        text = [("z" if rare else "") + rng.choice("abcdefghijklm") * rng.randint(1, 9) for _ in range(rng.randint(40, 120))]
        if toxic:
            text[5:5] = ["grobl" + "".join(rng.choices("aeiourst", k=4)) for _ in range(3)] if rare else ["nitwit"]
        docs.append((i, " ".join(text), "xx" if rare else "en", "s", toxic))
        if rng.random() < 0.75:
            labels.append((i, 1, int(toxic)))
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, toxic boolean")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = quality.score(docs, quality.train(docs, labels)).where("lang = 'xx'").collect()
    toxic = [r.bad >= 0.5 for r in found if r.toxic]
    assert len(toxic) > 20 and sum(toxic) > 0.9 * len(toxic)
    assert sum(r.bad >= 0.5 for r in found if not r.toxic) < 0.05 * len(found)


def test_without_labels_all_documents_stay(spark):
    docs, labels = made_up_corpus(spark, 60)
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_stages_follow_each_other(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, small_dir).count() > 50


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(3, text), (5, text + " x"), (None, "a"), (7, None), (8, "b c d e f g")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 7, 8, None]


def test_equal_rows_stay_once_and_other_columns_keep_their_values(spark, small_dir):
    """Texts made up for the test; the columns are named like those that the operators add."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefghijkl") * rng.randint(1, 9) for _ in range(40)) for _ in range(30)]
    names = ["bad", "n_units", "n_removed", "size", "source_size", "target", "copies", "_id"]
    rows = [(i, t, "s", *[7777] * len(names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_dir)
        assert result.columns == docs.columns
        assert {tuple(r) for r in result.select(names).collect()} <= {(7777,) * len(names)}
        if name == "n-gram Jaccard join":
            assert sorted(r.doc_id for r in result.collect()) == list(range(30))


def test_an_empty_corpus_gives_no_piece(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (rows.limit(0) if name == "documents" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
