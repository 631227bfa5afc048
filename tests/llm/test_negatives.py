"""Hard negatives against plain sorting of all scores; bounds against the exact inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoloom.llm import negatives


def expected(rows, anchors, n_positives, n_negatives, low, high):
    size, out = max(len(v) for _, _, v in rows), []
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.array([np.pad(np.floor(256 * np.array(v, float)), (0, size - len(v))) for _, _, v in rows]).astype(int)
    for a in np.flatnonzero(np.isin(ids, anchors)):
        s = x @ x[a]
        order = np.lexsort((ids, -s))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:n_positives]:
            fit = [j for j in order if labels[j] != labels[a] and low * s[p] <= 100 * s[j] <= high * s[p]][:n_negatives]
            out += [(ids[a], ids[p], k + 1, ids[j], s[p], s[j]) for k, j in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("numbers, group", [(negatives.BLOCK_NUMBERS, negatives.ANCHORS), (70 * 50, 3)])
def test_plain_sorting(spark, monkeypatch, numbers, group):
    monkeypatch.setattr(negatives, "BLOCK_NUMBERS", numbers)
    monkeypatch.setattr(negatives, "ANCHORS", group)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 70))
    rows = [(i, int(i % 3), (centres[i % 4] + rng.standard_normal(70)).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[i][2]) for i in range(40)]  # ties
    rows += [(400, 1, [0.0] * 70), (401, 2, [1.5, -2.0])]
    odd = [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None] + rows[0][2][1:]), (503, 1, [float("nan")] * 70), (None, 1, rows[0][2]),
           (504, 2, [float("inf")] * 70), rows[5]]
    table = spark.createDataFrame(rows + odd, "id long, label int, v array<double>").withColumn("vector", negatives.integer_vector(F.col("v")))
    got = negatives.hard_negatives(table, F.col("id") % 20 == 0, 4, 3, (50, 95))
    want = expected(rows, range(0, 500, 20), 4, 3, 50, 95)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50
    assert negatives.hard_negatives(table.where("false"), F.col("id") % 20 == 0).count() == 0


def test_intervals_hold_the_score():
    rng = np.random.default_rng(5)
    for size in (1, 3, 64, 130):
        x = np.vstack([rng.standard_normal((200, size)) * 300, np.zeros((1, size)), np.ones((1, size))]).round()
        turned = x @ negatives.rotation(size)
        low, high = negatives.intervals(turned, negatives.encode(turned))
        assert ((low <= x @ x.T) & (x @ x.T <= high)).all()


def test_huge_components_are_refused(spark):
    rows = spark.createDataFrame([(0, 1, [1 << 40])], "id long, label int, vector array<long>")
    with pytest.raises(ValueError):
        negatives.hard_negatives(rows, F.col("id") == 0)
