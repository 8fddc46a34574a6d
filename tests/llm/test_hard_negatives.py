"""Hard negatives of vectors made up here, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<int>, rank int, score string"


def brute_force(rows, anchors, positives=5, negatives=5, percent=80):
    rows = sorted({(i, y, tuple(v)) for i, y, v in rows})
    width = max(len(v) for _, _, v in rows)
    points = np.array([[*v, *[0] * (width - len(v))] for _, _, v in rows], dtype=object)
    out = set()
    for a, (anchor, label, _) in enumerate(rows):
        if anchor not in anchors:
            continue
        scored = sorted((-int(s), i, y) for s, (i, y, _) in zip(points @ points[a], rows) if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and percent * -minus <= 100 * -s[0] <= 100 * -minus]
            out |= {(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(near[:negatives], 1)}
    return out


def mined(spark, rows, step=1):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % step == 0).collect()
    assert len({tuple(r) for r in found}) == len(found)
    return {tuple(r) for r in found}


@pytest.mark.parametrize("block", [20_000, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "QUERIES", block)
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (12, 6))
    rows = [(i, int(rng.integers(4)), (centres[i % 12] + rng.integers(-3, 4, 6)).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 2, [50, 0, 0, 1, 2, 3]) for i in range(300)]         # many copies, all ties
    rows += [(2000, 1, [1, 2]), (2010, 2, []), (2020, 1, [0] * 6), (2020, 1, [0] * 6)]
    got = mined(spark, rows, 10)
    assert got == brute_force(rows, {i for i, _, _ in rows if i % 10 == 0})
    assert len({r[0] for r in got}) > 60


def test_rows_without_values_take_no_part(spark):
    good = [(i, i % 2, [i, 5]) for i in range(1, 9)]
    bad = [(None, 1, [9, 9]), (20, None, [9, 9]), (21, 1, None), (22, 1, [None, 9]), (23, 1, [1 << 30, 0])]
    assert mined(spark, good + bad) == brute_force(good, {i for i, _, _ in good})
    assert mined(spark, bad) == set() and mined(spark, []) == set()


def test_boxes_bound_every_score():
    rng = np.random.default_rng(1)
    points = rng.integers(-100, 100, (1000, 5)).astype(float)
    leaves = hard_negatives._leaves(points)
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= hard_negatives.LEAF
