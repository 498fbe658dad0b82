"""Packed products and mined negatives against plain integer arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from terralens.llm import negatives


@pytest.mark.parametrize("size, top", [(64, 150), (3, 2), (5, 1 << 12), (16, 1 << 24), (1, 0), (0, 1)])
def test_packed_products_are_exact(size, top):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-top, top + 1, (7, size)), rng.integers(-top, top // 2 + 1, (10, size))
    assert (negatives.packed_products(anchors, rows) == anchors @ rows.T).all()


def mined(rows, is_anchor, positives=5, k=3):
    """The definition, row by row."""
    usable = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v):
            usable[i] = min((label, [math.floor(256 * x) for x in v]), usable.get(i, (label + 1, [])))
    for a, (label, v) in usable.items():
        if is_anchor(a):
            others = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, (m, w) in usable.items()
                            if i != a and len(v) == len(w))
            for p, i, _ in [o for o in others if o[2] == label][:positives]:
                fit = [o for o in others if o[2] != label and -50 * p <= -100 * o[0] <= -95 * p][:k]
                yield from ((a, i, rank, n[1], -p, -n[0]) for rank, n in enumerate(fit, 1))


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_mined_negatives_follow_the_definition(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "TILE", 100)
    rng = np.random.default_rng(2)
    rows = [(int(i), int(rng.integers(3)), v.tolist()) for i, v in enumerate(rng.normal(0.1, 0.3, (150, 8)).round(1))]
    rows += [(2 ** 62 + i, label, v) for i, (_, label, v) in enumerate(rows[:30])]  # ties
    rows += [(500, 0, [1.0, 2.0]), (510, 1, [1.0, 1.0]), (520, 0, [1.0, 1.5]), (530, 0, []), (540, 1, []), (550, 0, [])]
    rows += [(600, None, [0.1] * 8), (610, 1, None), (None, 1, [0.1] * 8), (620, 1, [0.1] * 7 + [None]),
             (630, 1, [math.nan] * 8), (640, 1, [math.inf] * 8), (650, 1, [1e30] * 8), *rows[:5]]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, RANK string")
    got = negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = sorted(mined(rows, lambda i: i % 10 == 0))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want
    assert negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_anchors_meet_all_rows_in_many_partitions(spark, monkeypatch):
    """Small tables come together in one partition, which hides blocks that are dealt to different ones."""
    monkeypatch.setattr(negatives, "BLOCK", 40)
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(rng.normal(0.1, 0.3, (150, 8)).round(1))]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = negatives.mine_hard_negatives(frame, F.col("vec_id") % 3 == 0).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, got)) == sorted(mined(rows, lambda i: i % 3 == 0))
