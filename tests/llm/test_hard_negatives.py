"""Hard-negative mining against a comparison of every anchor with every row."""

import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, weights array<long>, rank int"


def mined_plainly(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    rows = list({(i, label, tuple(w)) for i, label, w, _ in rows if label is not None and w is not None})
    result = set()
    for anchor, own, vector in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(vector, w)), i, label) for i, label, w in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [s for s in scored if s[2] != own and low * -score <= 100 * -s[0] <= high * -score]
            result |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits[:negatives])}
    return result


@pytest.mark.parametrize("spread", [3, 200, 2**29])
def test_equals_comparison_with_every_row(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    rng = random.Random(spread)
    rows = [(i, rng.randrange(4), [rng.randint(-spread, spread) for _ in range(5)], 0) for i in range(500)]
    rows += [(1000 + i, i % 4, rows[3][2], 0) for i in range(60)]  # copies under all labels
    rows += [rows[10], rows[20], (2000, None, [1] * 5, 0), (2010, 1, None, 0), (2020, 9, [1, 2], 0), (2030, 2, [], 0)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == mined_plainly(rows, lambda i: i % 10 == 0)


def test_boxes_outside_the_window_stay_closed():
    """Two tight clusters far apart: a search for the near one never scores the far one."""
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(90, 100, (2000, 3)), rng.integers(-100, -90, (2000, 3))]).astype(float)
    trees = hard_negatives.LabelTrees(np.arange(4000), np.zeros(4000, int), vectors)
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return super().__getitem__(key)

    trees.vectors = trees.vectors.view(Watched)
    best = trees.search(-1, np.ones(3), [trees.roots[0]], 5)[0]
    assert [s for s, _ in best] == sorted((v.sum() for v in vectors), reverse=True)[:5]
    assert len([k for k in opened if isinstance(k, slice)]) <= 9


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
