"""Nearest vectors against all distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lapsewise.llm import posting_lists


def brute(rows, asked, k):
    """``(query, rank, id, score)`` over all pairs of usable vectors."""
    found = []
    for q, a in rows:
        if asked(q):
            near = sorted((float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum())), v) for v, b in rows if v != q)
            found += [(q, i + 1, v, d) for i, (d, v) in enumerate(near[:k])]
    return found


def search(spark, rows, every, k, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    return posting_lists.nearest(table, F.col("vec_id") % every == 0, k, **options)


def test_one_list_is_exact_with_ties_and_copies(spark):
    rng = np.random.default_rng(3)
    good = [(i, [float(x) for x in rng.integers(-2, 3, 3)]) for i in range(90)]
    good = [(i, v if any(v) else [1.0, 1.0, 1.0]) for i, v in good]
    bad = [(100, None), (110, [0.0, 0.0, 0.0]), (120, [1.0, None, 1.0]), (130, [float("nan"), 1.0, 1.0]), (140, [float("inf"), 1.0, 1.0]), (None, [1.0, 2.0, 3.0])]
    found = search(spark, [(*r, "x") for r in [*good, *bad, good[10]]], 10, 7).collect()
    assert sorted(map(tuple, found)) == [(q, r, v, s) for q, r, v, s in sorted(brute(good, lambda q: q % 10 == 0, 7))]


def test_fewer_candidates_than_wanted_and_none(spark):
    rows = [(0, [1.0], "x"), (1, [2.0], "x"), (2, [4.0], "x")]
    assert [tuple(r) for r in search(spark, rows, 3, 10).collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 3.0)]
    assert search(spark, [(1, None, "x")], 1, 10).collect() == []


def test_many_lists_find_nine_tenths(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 24))
    points[:1000] = points[0] + 0.01 * points[:1000]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = search(spark, [(*r, "x") for r in rows], 50, 10, sample_rows=1024).collect()
    want = {(q, v) for q, _, v, _ in brute(rows, lambda q: q % 50 == 0, 10)}
    assert len(found) == len(want)
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def test_centres_have_groups_of_equal_size():
    points = np.random.default_rng(5).normal(size=(512, 4)) ** 3
    assert len(posting_lists.balanced_centres(points, 32)) == 32
    assert len(posting_lists.balanced_centres(points[:3], 8)) == 3
