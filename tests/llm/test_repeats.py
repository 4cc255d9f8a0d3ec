from __future__ import annotations

import random

import pytest

from pointflow.llm.line_dedup import remove_repeated_lines
from pointflow.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, split, width):
    """Kept units per row, comparing whole windows."""
    units = [split(text) if text else [] for _, text in rows]
    order = [(-1 if i is None else i) for i, _ in rows]
    first = {}
    for key, own in zip(order, units):
        for at in range(len(own) - width + 1):
            window = tuple(own[at : at + width])
            first[window] = min(first.get(window, (key, at)), (key, at))
    kept = []
    for key, own in zip(order, units):
        gone, seen = set(), set()
        for at in range(len(own) - width + 1):
            window = tuple(own[at : at + width])
            if first[window][0] < key or window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        kept.append([u for n, u in enumerate(own) if n not in gone])
    return units, kept


def made_up_rows(joiner):
    """Random texts for the test that share passages, with odd rows among them."""
    rng = random.Random(5)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 20) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(60):
        own = [f"é{rng.randint(0, 50)}" for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(own))
            own[at:at] = rng.choice(shared)[rng.randint(0, 3) :]
        rows.append((i * 3 % 60 + i // 20, joiner.join(own)))
    rows += [(100, None), (101, ""), (102, rows[0][1]), (102, rows[0][1]), (103, joiner.join(["x"] * 5000)), (None, rows[1][1])]
    return rows


@pytest.mark.parametrize("remove, joiner, width", [(remove_repeated_passages, " ", 6), (remove_repeated_lines, "\n", 3)])
def test_same_as_comparing_whole_windows(spark, remove, joiner, width):
    rows = made_up_rows(joiner)
    docs = spark.createDataFrame([(i, t, n, "x") for n, (i, t) in enumerate(rows)], "doc_id long, text string, row int, N_UNITS string").repartition(5)
    found = {r.row: r for r in remove(docs, width).collect()}
    units, kept = brute_force(rows, lambda t: t.split(joiner) if t else [], width)
    assert len(found) == len(rows)
    for n, (own, left) in enumerate(zip(units, kept)):
        assert (found[n].n_units, found[n].n_removed) == (len(own), len(own) - len(left))
        assert found[n].text == (joiner.join(left) if rows[n][1] is not None else None)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
