"""Line simplification steps that need a priority queue, run per Arrow batch.

Visvalingam-Whyatt removes the vertex whose triangle with its current neighbours is smallest,
recomputing the neighbours after each removal; that sequential process is a heap walk per line
and runs inside a pandas UDF over the batch's lines.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _num(v: float) -> str:
    s = repr(float(v))
    return s[:-2] if s.endswith(".0") else s


def visvalingam(xs, ys, threshold: float) -> list[int]:
    """Indices of the vertices kept by Visvalingam-Whyatt with an effective-area threshold.
    Ties go to the earliest vertex; end vertices always stay."""
    n = len(xs)
    if n <= 2:
        return list(range(n))
    prev = list(range(-1, n - 1))
    nxt = list(range(1, n + 1))
    alive = [True] * n

    def area(i):
        a, c = prev[i], nxt[i]
        return abs((xs[a] - xs[i]) * (ys[c] - ys[i]) - (xs[c] - xs[i]) * (ys[a] - ys[i])) / 2.0

    cur = [0.0] * n
    heap = []
    for i in range(1, n - 1):
        cur[i] = area(i)
        heap.append((cur[i], i))
    heapq.heapify(heap)
    while heap:
        a, i = heapq.heappop(heap)
        if not alive[i] or a != cur[i]:
            continue
        if a >= threshold:
            break
        alive[i] = False
        p, q = prev[i], nxt[i]
        nxt[p], prev[q] = q, p
        for j in (p, q):
            if 0 < j < n - 1 and alive[j]:
                cur[j] = area(j)
                heapq.heappush(heap, (cur[j], j))
    return [i for i in range(n) if alive[i]]


@pandas_udf(T.StructType([T.StructField("n_points", T.IntegerType()), T.StructField("geom_wkt", T.StringType())]))
def _vw(xs: pd.Series, ys: pd.Series, threshold: pd.Series) -> pd.DataFrame:
    counts, wkts = [], []
    for px, py, t in zip(xs, ys, threshold):
        parts = []
        total = 0
        for lx, ly in zip(px, py):
            keep = visvalingam(list(lx), list(ly), float(t))
            total += len(keep)
            parts.append("(" + ",".join(f"{_num(lx[i])} {_num(ly[i])}" for i in keep) + ")")
        counts.append(total)
        wkts.append("MULTILINESTRING(" + ",".join(parts) + ")")
    return pd.DataFrame({"n_points": counts, "geom_wkt": wkts})


def visvalingam_wkt(xs: Column, ys: Column, threshold: float) -> Column:
    """struct(n_points, geom_wkt) of multi-part lines (x and y arrays per part) after
    Visvalingam-Whyatt simplification."""
    from pyspark.sql import functions as F
    from geoloom.session import ship_package
    ship_package(SparkSession.active())
    return _vw(xs, ys, F.lit(float(threshold)))


def douglas_peucker(xs, ys, tol: float) -> list[int]:
    """Indices kept by Douglas-Peucker (iterative, end points always kept)."""
    n = len(xs)
    if n <= 2:
        return list(range(n))
    keep = [False] * n
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        ax, ay, bx, by = xs[i], ys[i], xs[j], ys[j]
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        best, bk = -1.0, -1
        for k in range(i + 1, j):
            if l2 == 0:
                d = ((xs[k] - ax) ** 2 + (ys[k] - ay) ** 2) ** 0.5
            else:
                t = max(0.0, min(1.0, ((xs[k] - ax) * dx + (ys[k] - ay) * dy) / l2))
                d = ((xs[k] - ax - t * dx) ** 2 + (ys[k] - ay - t * dy) ** 2) ** 0.5
            if d > best:
                best, bk = d, k
        if best > tol:
            keep[bk] = True
            stack.append((i, bk))
            stack.append((bk, j))
    return [k for k in range(n) if keep[k]]


def _self_intersects(xs, ys) -> bool:
    import numpy as np
    from geoloom.functions import planar as P
    if len(xs) < 4:
        return False
    s = np.column_stack([xs[:-1], ys[:-1], xs[1:], ys[1:]]).astype(float)
    closed = xs[0] == xs[-1] and ys[0] == ys[-1]
    for i in range(len(s)):
        hit = P.meets(s, i)
        for j in np.nonzero(hit)[0]:
            if abs(int(j) - i) <= 1 or (closed and {i, int(j)} == {0, len(s) - 1}):
                continue
            return True
    return False


def simplify_keep_valid(xs, ys, tol: float) -> list[int]:
    """Douglas-Peucker that never creates a self-intersection the input did not have: the
    tolerance is halved until the simplified line is as simple as the original."""
    orig_bad = _self_intersects(list(xs), list(ys))
    t = tol
    for _ in range(20):
        keep = douglas_peucker(xs, ys, t)
        if orig_bad or not _self_intersects([xs[k] for k in keep], [ys[k] for k in keep]):
            return keep
        t /= 2
    return list(range(len(xs)))


@pandas_udf(T.StructType([T.StructField("n_points", T.IntegerType()), T.StructField("geom_wkt", T.StringType())]))
def _dp(xs: pd.Series, ys: pd.Series, tol: pd.Series) -> pd.DataFrame:
    counts, wkts = [], []
    for px, py, t in zip(xs, ys, tol):
        parts, total = [], 0
        for lx, ly in zip(px, py):
            lx, ly = list(lx), list(ly)
            keep = simplify_keep_valid(lx, ly, float(t))
            total += len(keep)
            parts.append("(" + ",".join(f"{_num(lx[i])} {_num(ly[i])}" for i in keep) + ")")
        counts.append(total)
        wkts.append("MULTILINESTRING(" + ",".join(parts) + ")")
    return pd.DataFrame({"n_points": counts, "geom_wkt": wkts})


def topology_preserving_wkt(xs: Column, ys: Column, tol: float) -> Column:
    """struct(n_points, geom_wkt) after validity-keeping Douglas-Peucker of each line part."""
    from pyspark.sql import functions as F
    from geoloom.session import ship_package
    ship_package(SparkSession.active())
    return _dp(xs, ys, F.lit(float(tol)))
