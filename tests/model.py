"""A small single-machine model of the clustering rules, used to check the Spark plans.

It follows the stated rules directly (nearest centroid with its tie rules, means with
empty clusters kept, hash-ordered seeds, the split criterion) with NumPy on a handful of
rows; distances are added dimension by dimension like the Spark expressions.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np


def u(seed, key) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def distances(X: np.ndarray, c, truncate: bool = False) -> np.ndarray:
    if truncate:
        X = np.trunc(X)
        c = np.trunc(np.asarray(c, dtype=float))
    acc = np.zeros(len(X))
    for i in range(X.shape[1]):
        d = X[:, i] - c[i]
        acc = acc + d * d
    return np.sqrt(acc)


def nearest(X, cents: list[tuple[int, tuple]], prefer=None, truncate=False) -> np.ndarray:
    """Cluster id per row: least distance, then the preferred id, then the lowest id."""
    D = np.stack([distances(X, v, truncate) for _, v in cents], axis=1)
    ids = np.array([c for c, _ in cents])
    tie = np.array([0 if prefer is not None and c == prefer else 1 for c, _ in cents])
    order = np.lexsort((ids, tie))
    D, ids = D[:, order], ids[order]
    return ids[np.argmin(D, axis=1)]


def means(X, labels, cents):
    out = []
    for cid, v in cents:
        m = labels == cid
        out.append((cid, tuple(X[m].sum(axis=0) / m.sum()) if m.any() else tuple(v)))
    return out


def shift(a, b) -> float:
    acc = 0.0
    for x, y in zip(a, b):
        acc += (x - y) * (x - y)
    return math.sqrt(acc)


def kmeans_until_stable(X, cents, max_iters=100):
    labels = nearest(X, cents)
    for _ in range(max_iters):
        cents = means(X, labels, cents)
        new = nearest(X, cents)
        if (new == labels).all():
            labels = new
            break
        labels = new
    return labels


def seed_pair(ids, X, seed):
    order = sorted(range(len(ids)), key=lambda i: (u(seed, int(ids[i])), int(ids[i])))
    if not order:
        return []
    first = order[0]
    for j in order[1:]:
        if not np.array_equal(X[j] + 0.0, X[first] + 0.0):
            return [first, j]
    return [first]


def two_means(X, a, b, eps, max_iters, prefer=None, truncate=False):
    cents = [a, b]
    labels = nearest(X, cents, prefer=prefer, truncate=truncate)
    new = means(X, labels, cents)
    move = max(shift(x[1], y[1]) for x, y in zip(cents, new))
    cents, rounds = new, 0
    while move > eps and rounds < max_iters:
        labels = nearest(X, cents, truncate=truncate)
        new = means(X, labels, cents)
        move = max(shift(x[1], y[1]) for x, y in zip(cents, new))
        cents, rounds = new, rounds + 1
    return cents


def bisecting(ids, X, k, eps=200.0, max_iters=3, seed=4096, split_seed=2, mode="refine", truncate=False):
    ids = np.asarray(ids)
    pair = seed_pair(ids, X, seed)
    labels = np.ones(len(ids), dtype=int)
    if len(pair) < 2 or k == 1:
        return labels
    iters = max_iters if mode == "refine" else 0
    cents = two_means(X, (1, tuple(X[pair[0]])), (2, tuple(X[pair[1]])), eps, iters, truncate=truncate)
    labels = nearest(X, cents, truncate=truncate)
    cents = dict(cents)
    while len(cents) < k:
        best = None
        for cid in sorted(cents):
            m = labels == cid
            rows = X[m]
            if len(rows) < 2 or len({tuple(r + 0.0) for r in rows}) < 2:
                continue
            d = distances(rows, cents[cid], truncate)
            key = int(np.floor(d * 1e6).sum())
            if best is None or key > best[0]:
                best = (key, cid)
        if best is None:
            break
        parent, new_id = best[1], len(cents) + 1
        m = labels == parent
        sub_ids, sub_X = ids[m], X[m]
        p = seed_pair(sub_ids, sub_X, split_seed)
        keep, new = (parent, tuple(sub_X[p[0]])), (new_id, tuple(sub_X[p[1]]))
        if mode == "refine":
            pair_c = two_means(sub_X, keep, new, eps, max_iters, prefer=new_id, truncate=truncate)
            labels[m] = nearest(sub_X, pair_c, truncate=truncate)
            cents.update(dict(pair_c))
        else:
            labels[m] = nearest(sub_X, [keep, new], prefer=new_id, truncate=truncate)
            ordered = [(c, keep[1] if c == parent else v) for c, v in sorted(cents.items())] + [new]
            cents = dict(means(X, labels, ordered))
            moved = (labels == parent) | (labels == new_id)
            labels[moved] = nearest(X[moved], sorted(cents.items()), truncate=truncate)
    return labels
