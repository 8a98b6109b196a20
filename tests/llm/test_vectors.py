"""Exact scores, hard negatives and clusters of vectors against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartrank.llm import hard_negatives, tournament_kmeans

VECTORS = "vec_id long, embedding array<double>, label int, x int, y string, packed string, is_anchor string"


def made_up_vectors(n: int, size: int):
    """Vectors with ties, copies and unusable ones, and clashing column names."""
    rng = random.Random(n)
    rows = [(i, [rng.randrange(-9, 9) / 8 for _ in range(size)], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, rows[5][1], i % 3) for i in range(40)]
    rows += [rows[7], (None, rows[1][1], 1), (9000, None, 1), (9010, [None] * size, 1), (9020, [math.nan] * size, 0),
             (9030, [math.inf] * size, 0), (9040, rows[2][1], None), (9050, [0.0] * size, 0), (9060, [1e30] * size, 0)]
    return rows, [(*r, 1, "y", "p", "a") for r in rows]


def test_look_ups_give_inner_products():
    rng = np.random.default_rng(0)
    anchors, rows = rng.integers(-300, 300, (5, 24)), rng.integers(-512, 512, (5000, 24))
    packed = hard_negatives.bit_planes(rows, 10)
    assert (hard_negatives.from_bit_planes(packed) == rows).all()
    assert (hard_negatives.table_scores(hard_negatives.subset_sums(anchors, np.int64), packed) == rows @ anchors.T).all()


@pytest.mark.parametrize("cell_anchors", [1 << 13, 3])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, cell_anchors):
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell_anchors)
    rows, full = made_up_vectors(300, 11)
    table = spark.createDataFrame(full, VECTORS)
    found = {tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 256, 3, 4).collect()}
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v and None not in v and all(abs(x) < 1e9 for x in v)]
    expected = set()
    for anchor, v, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, w, other in usable if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:3]:
            near = [x for x in scored if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:4]
            expected |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    assert expected and found == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(None)).count() == 0


def test_clusters_equal_brute_force(spark):
    rows, full = made_up_vectors(200, 6)
    table = spark.createDataFrame(full, VECTORS)
    assigned, _ = tournament_kmeans.cluster(table, k=7, size=6, scale=64, rounds=3)
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if v and None not in v and all(abs(x) < 1e9 for x in v)]
    named = [x for x in kept if x[0] is not None]
    centroids = [v for _, v in sorted(named, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:7]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(3):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[i])] if groups[i] else c for i, c in enumerate(centroids)]
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r) for r in assigned.collect()), key=key) == sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), key=key)
    assert tournament_kmeans.cluster(table.limit(0))[0].count() == 0


def test_equally_near_centroids_go_to_the_first():
    tournament = tournament_kmeans.Tournament(np.array([[4, 0], [0, 0], [2, 2], [0, 0]]))
    assert tournament.nearest(np.array([[2, 0], [0, 0], [1, 1]]))[0].tolist() == [0, 1, 1]
