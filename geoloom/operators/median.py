"""Geometric median per group (the point minimising the sum of distances), by Weiszfeld's
iteration with the Vardi-Zhang step for estimates that land on a data point.

Groups small enough for one task are solved in numpy inside ``applyInPandas``; larger groups run
the same iteration as distributed passes, each a join with the (small) table of current
estimates and a grouped sum, so no task ever holds a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.operators.sizing import broadcast_if_small
from pyspark.sql import types as T

from geoloom.session import cut_lineage

LOCAL_GROUP_LIMIT = 200_000
MAX_ITER = 10_000
TOL = 1e-13


def weiszfeld(xs: np.ndarray, ys: np.ndarray, tol: float = TOL, max_iter: int = MAX_ITER) -> tuple[float, float]:
    """Geometric median of points (repeats counted) by Weiszfeld with the Vardi-Zhang fix."""
    if len(xs) == 1:
        return float(xs[0]), float(ys[0])
    mx, my = float(xs.mean()), float(ys.mean())
    for _ in range(max_iter):
        dx, dy = xs - mx, ys - my
        d = np.hypot(dx, dy)
        at = d == 0
        eta = int(at.sum())
        w = np.where(at, 0.0, 1.0 / np.where(at, 1.0, d))
        sw = w.sum()
        if sw == 0:
            break
        tx, ty = (w * xs).sum() / sw, (w * ys).sum() / sw
        if eta:
            rx, ry = (w * dx).sum(), (w * dy).sum()
            r = float(np.hypot(rx, ry))
            if r <= eta:
                break
            k = min(1.0, eta / r)
            nx, ny = (1 - k) * tx + k * mx, (1 - k) * ty + k * my
        else:
            nx, ny = tx, ty
        step = np.hypot(nx - mx, ny - my)
        mx, my = nx, ny
        if step <= tol * max(1.0, abs(mx), abs(my)):
            break
    return mx, my


def geometric_median(points: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Columns: ``by``, n (points in the group), mx, my."""
    by = list(by)
    keyed = cut_lineage(points.withColumn("__g", F.to_json(F.struct(*by))))
    sizes = keyed.groupBy("__g", *by).agg(F.count(F.lit(1)).alias("n"))
    small = sizes.where(F.col("n") <= LOCAL_GROUP_LIMIT).select("__g")
    large = sizes.where(F.col("n") > LOCAL_GROUP_LIMIT).select("__g")

    schema = T.StructType([T.StructField("__g", T.StringType()), T.StructField("mx", T.DoubleType()),
                           T.StructField("my", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        mx, my = weiszfeld(pdf[x].to_numpy(dtype=float), pdf[y].to_numpy(dtype=float))
        return pd.DataFrame({"__g": [pdf["__g"].iloc[0]], "mx": [mx], "my": [my]})

    from geoloom.session import ship_package
    ship_package(points.sparkSession)
    local = keyed.join(broadcast_if_small(small), "__g", "left_semi").select("__g", x, y) \
        .groupBy("__g").applyInPandas(solve, schema)
    dist = _distributed(keyed.join(large, "__g", "left_semi").select("__g", x, y), x, y)
    meds = local.unionByName(dist)
    return sizes.join(meds, "__g").drop("__g")


def _distributed(pts: DataFrame, x: str, y: str, max_iter: int = 500) -> DataFrame:
    """Weiszfeld passes over large groups; the estimate table has one row per large group."""
    pts = cut_lineage(pts)
    est = cut_lineage(pts.groupBy("__g").agg(F.avg(x).alias("mx"), F.avg(y).alias("my")))
    if est.isEmpty():
        return est
    for _ in range(max_iter):
        j = pts.join(broadcast_if_small(est), "__g")
        dx, dy = F.col(x) - F.col("mx"), F.col(y) - F.col("my")
        d = F.hypot(dx, dy)
        w = F.when(d > 0, 1.0 / d).otherwise(0.0)
        s = j.groupBy("__g").agg(
            F.sum(w).alias("sw"), F.sum(w * F.col(x)).alias("swx"), F.sum(w * F.col(y)).alias("swy"),
            F.sum(w * dx).alias("rx"), F.sum(w * dy).alias("ry"), F.sum(F.when(d == 0, 1).otherwise(0)).alias("eta"),
            F.first("mx").alias("mx"), F.first("my").alias("my"))
        r = F.hypot("rx", "ry")
        k = F.when(F.col("eta") > 0, F.least(F.lit(1.0), F.col("eta") / r)).otherwise(F.lit(0.0))
        tx, ty = F.col("swx") / F.col("sw"), F.col("swy") / F.col("sw")
        stay = (F.col("eta") > 0) & (r <= F.col("eta"))
        nx = F.when(stay, F.col("mx")).otherwise((1 - k) * tx + k * F.col("mx"))
        ny = F.when(stay, F.col("my")).otherwise((1 - k) * ty + k * F.col("my"))
        nxt = cut_lineage(s.select("__g", nx.alias("mx"), ny.alias("my"),
                                   F.hypot(nx - F.col("mx"), ny - F.col("my")).alias("step")))
        big_step = nxt.where(F.col("step") > TOL * F.greatest(F.lit(1.0), F.abs("mx"), F.abs("my"))).limit(1).count()
        est = nxt.drop("step")
        if big_step == 0:
            break
    return est
