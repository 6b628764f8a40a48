"""Hard negatives against plain Python, on small vectors made up for these tests."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlferry.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, number string"


def expected(rows, positives=5, negatives=3):
    def valid(r):
        return r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])

    rows = [(r[0], [math.floor(256 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows if valid(r)]
    out = []
    for i, (anchor, own, label) in enumerate(rows):
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), vec_id, j, at) for j, (vec_id, v, at) in enumerate(rows) if j != i)
        for score, positive, _, _ in [s for s in scored if s[3] == label][:positives]:
            fit = [s for s in scored if s[3] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, k + 1, s[1], -score, -s[0]) for k, s in enumerate(fit[:negatives])]
    return collections.Counter(out)


def test_inner_products_are_exact():
    rng = np.random.default_rng(1)
    for largest, bits in ((200, 9), (60000, 17), (2**23, 25)):
        anchors, rows = (rng.integers(-largest, largest, (n, 24)) for n in (5, 70))
        got = H.inner_products(H.subset_sums(anchors), H.bit_planes(rows, bits))
        assert (got == rows @ anchors.T).all()


@pytest.mark.parametrize("lane", [H.LANE, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, lane):
    monkeypatch.setattr(H, "LANE", lane)
    monkeypatch.setattr(H, "ROWS", 16)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 0.75, rng.random()]) for _ in range(11)], i % 3, "x") for i in range(90)]
    rows += [(100 + i, rows[10][1], i % 2, None) for i in range(20)]  # one vector, many times
    rows += [rows[15], (7, rows[20][1], 1, "x")]  # a repeated row and a repeated id
    rows += [(200, None, 1, "x"), (205, [0.5, None], 1, "x"), (210, [float("nan")], 1, "x"), (215, [float("inf")], 2, "x"), (220, [0.5], None, "x"), (225, [], 1, "x"), (230, [0.9, 0.8], 2, "x")]
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert collections.Counter(tuple(r) for r in got.collect()) == expected(rows)


def test_no_rows_without_anchors_or_vectors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
    assert H.hard_negatives(spark.createDataFrame([(1, [0.5], 1, "x"), (2, [0.5], 2, "x")], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
