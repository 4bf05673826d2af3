"""Hard negatives against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrec.llm import negatives
from clickrec.llm.negatives import Anchors, encode, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, score string"


def brute_force(rows: list[tuple]) -> set[tuple]:
    rows = {(i, tuple(np.floor(np.float64(np.float32(v)) * 256).astype(int).tolist()), label)
            for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all()}
    result = set()
    for anchor, q, own in rows:
        if anchor % 10:
            continue
        scores = sorted((-int(np.dot(q, v)), i, label) for i, v, label in rows
                        if len(v) == len(q) and i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            fitting = [(-n, i) for n, i, label in scores if label != own and 80 * -p <= 100 * -n <= 100 * -p]
            result |= {(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fitting[:5], 1)}
    return result


@pytest.mark.parametrize("size, block", [(12, 16_384), (70, 40)])
def test_negatives_equal_brute_force(spark, size, block, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    random = np.random.default_rng(size)
    centres = random.normal(size=(6, size))
    x = centres[random.integers(0, 6, 600)] + random.normal(scale=1.5, size=(600, size))
    rows = [(i, v.tolist(), int(random.integers(0, 4))) for i, v in enumerate((x / 8).round(2))]
    rows += [(1000 + i, rows[i][1], 9) for i in range(50)] + [(2000, [0.5] * 5, 1), (2001, [0.25] * 5, 1)]
    odd = [(3000, None, 1), (3010, [], 1), (3020, [None] * size, 1), (3030, [float("inf")] * size, 1),
           (3040, [1.0] * size, None), (3050, [0.0] * size, 1), rows[10]]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], SCHEMA)
    found = mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows + odd)


def test_bounds_hold_every_score():
    random = np.random.default_rng(1)
    for size in (3, 64, 100):
        x = random.integers(-300, 300, (200, size)) * random.integers(0, 2, (200, 1))
        anchors = Anchors(np.arange(200), np.zeros(200), x)
        low, high = anchors.bounds(slice(0, 200), *encode(x.astype(float)))
        assert ((low <= x @ x.T) & (x @ x.T <= high)).all()


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
