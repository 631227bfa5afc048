"""Nearest search without a distance limit against plain arithmetic."""

import numpy as np
import pandas as pd

from geoloom.operators.spatial_join import nearest


def test_crowds_remote_points_and_ties(spark):
    rng = np.random.default_rng(3)
    a = np.vstack([rng.normal(0, 0.01, (1500, 2)), rng.uniform(-50, 50, (300, 2)), np.tile([[3.0, 3.0]], (200, 1))])
    b = a + np.where(np.arange(len(a)) % 3 == 0, 0, 1)[:, None] * rng.normal(0, 2, a.shape)
    b[-200:] = a[-200:]
    segs = pd.DataFrame({"owner": rng.permutation(len(a)), "__ax": a[:, 0], "__ay": a[:, 1], "__bx": b[:, 0], "__by": b[:, 1]})
    at = np.vstack([rng.normal(0, 0.02, (100, 2)), rng.uniform(-60, 60, (100, 2)), [(5000.0, -3000.0), (3.0, 3.0)]])
    points = pd.DataFrame({"id": range(len(at)), "x": at[:, 0], "y": at[:, 1]})
    got = {r.id: (r.owner, r["__d"]) for r in nearest(spark.createDataFrame(points), ["id"], "x", "y", spark.createDataFrame(segs), ["owner"], []).collect()}
    assert len(got) == len(points)
    d = b - a
    long = np.maximum((d ** 2).sum(axis=1), 1e-300)
    for k, p in enumerate(at):
        t = np.clip(((p - a) * d).sum(axis=1) / long, 0, 1)
        dist = np.hypot(*(a + t[:, None] * d - p).T)
        assert abs(got[k][1] - dist.min()) < 1e-9
        assert got[k][0] in set(segs.owner[dist <= dist.min() + 1e-9])
    assert got[len(at) - 1][0] == segs.owner[-200:].min()


def test_no_segments(spark):
    none = spark.createDataFrame([], "owner int, __ax double, __ay double, __bx double, __by double")
    assert nearest(spark.createDataFrame([(1, 0.0, 0.0)], "id int, x double, y double"), ["id"], "x", "y", none, ["owner"], []) is None
