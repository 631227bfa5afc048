"""Spatial joins planned as equi-joins on grid cells.

Each side is keyed by the grid cells it covers: a point by the one cell holding it, a polygon or
segment by every cell its (grown) bounding box overlaps. The join is then an ordinary hash or
sort-merge equi-join on ``(ci, cj)`` that Catalyst and adaptive execution plan freely (broadcast
when a side is measured small, skew splitting for hot cells), followed by a bounding-box test and
the exact test as column expressions. Because a point lies in exactly one cell, a point/feature
pair meets in one cell only and no ``distinct`` is needed.

Nearest-neighbour search narrows down squares of the target layer, from
coarse to fine. Each round is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.session import cut_lineage

FEW_SEGMENTS = 64  # squares with at most so many segments are searched segment by segment
FINEST_LEVEL = 20  # squares of a 4 ** 20th of the layer's extent are not cut further


def _cells(lo: Column, hi: Column, cell: float) -> Column:
    return F.sequence(F.floor(lo / F.lit(cell)), F.floor(hi / F.lit(cell)))


def with_bbox(df: DataFrame, geom: str, prefix: str = "__b") -> DataFrame:
    b = G.bbox(geom)
    return df.select("*", *[v.alias(f"{prefix}{k}") for k, v in b.items()])


def explode_box_cells(df: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str, cell: float,
                      grow: float = 0.0) -> DataFrame:
    """One row per grid cell overlapped by the box grown by ``grow``; adds ``__ci``, ``__cj``."""
    return (df.withColumn("__ci", F.explode(_cells(F.col(xmin) - grow, F.col(xmax) + grow, cell)))
              .withColumn("__cj", F.explode(_cells(F.col(ymin) - grow, F.col(ymax) + grow, cell))))


def point_cell(df: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    return df.withColumn("__ci", F.floor(F.col(x) / F.lit(cell))).withColumn("__cj", F.floor(F.col(y) / F.lit(cell)))


def auto_cell_size(boxes: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str, floor_size: float) -> float:
    """A cell size near the median box extent, so a typical feature covers a few cells."""
    r = boxes.select(F.percentile_approx(F.greatest(F.col(xmax) - F.col(xmin), F.col(ymax) - F.col(ymin)),
                                         0.5, 1000).alias("m")).first()
    m = r["m"] if r is not None and r["m"] is not None else None
    return max(float(m), floor_size) if m else floor_size


def points_in_polygons(points: DataFrame, x: str, y: str, polys: DataFrame, geom: str,
                       cell: float | None = None) -> DataFrame:
    """All (point, polygon) pairs where the point intersects the polygon (boundary counts, holes do
    not). Returns the columns of both sides (names must not clash)."""
    pb = with_bbox(polys.where(F.col(geom).isNotNull() & (F.size(F.col(geom)["parts"]) > 0)), geom)
    if cell is None:
        cell = auto_cell_size(pb, "__bxmin", "__bymin", "__bxmax", "__bymax", 1e-9)
    pc = explode_box_cells(pb, "__bxmin", "__bymin", "__bxmax", "__bymax", cell)
    pts = point_cell(points.where(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y, cell)
    j = pts.join(pc, ["__ci", "__cj"])
    px, py = F.col(x), F.col(y)
    j = j.where(px.between(F.col("__bxmin"), F.col("__bxmax")) & py.between(F.col("__bymin"), F.col("__bymax")))
    j = j.where(G.point_intersects_polygon(px, py, F.col(geom)))
    return j.drop("__ci", "__cj", "__bxmin", "__bymin", "__bxmax", "__bymax")


def segments_of(df: DataFrame, key_cols: list[str], geom: str, rings: str = "all") -> DataFrame:
    """Explode a layer into one row per segment: key columns, ``__part`` (1-based), ``__ring``
    (0-based), ``__seq`` (0-based), and ``__ax, __ay, __bx, __by``. A point part becomes one
    zero-length segment, so points and lines share the nearest-neighbour path."""
    g = F.col(geom)
    parts = df.select(*key_cols, F.posexplode(g["parts"]).alias("__p0", "__rings"))
    if rings == "shell":
        parts = parts.withColumn("__rings", F.slice("__rings", 1, 1))
    rs = parts.select(*key_cols, (F.col("__p0") + 1).alias("__part"),
                      F.posexplode("__rings").alias("__ring", "__r"))
    segs = F.when(F.size("__r") == 1, F.array(F.struct(F.col("__r")[0].alias("a"), F.col("__r")[0].alias("b")))) \
        .otherwise(G.segments(F.col("__r")))
    s = rs.select(*key_cols, "__part", "__ring", F.posexplode(segs).alias("__seq", "__s"))
    return s.select(*key_cols, "__part", "__ring", "__seq",
                    F.col("__s.a.x").alias("__ax"), F.col("__s.a.y").alias("__ay"),
                    F.col("__s.b.x").alias("__bx"), F.col("__s.b.y").alias("__by"))


def _segment_box(segs: DataFrame) -> DataFrame:
    return segs.select("*", F.least("__ax", "__bx").alias("__sxmin"), F.least("__ay", "__by").alias("__symin"),
                       F.greatest("__ax", "__bx").alias("__sxmax"), F.greatest("__ay", "__by").alias("__symax"))


def _closest(x: str, y: str) -> Column:
    s = F.struct(F.struct(F.col("__ax").alias("x"), F.col("__ay").alias("y")).alias("a"),
                 F.struct(F.col("__bx").alias("x"), F.col("__by").alias("y")).alias("b"))
    return G.point_segment_closest(F.col(x), F.col(y), s)


def within_distance(points: DataFrame, pkey: list[str], x: str, y: str, segs: DataFrame, r: float,
                    cell: float | None = None) -> DataFrame:
    """Every (point, segment) pair at distance <= r with ``__d``, ``__qx``, ``__qy`` (closest point)."""
    cell = cell or r
    sb = explode_box_cells(_segment_box(segs), "__sxmin", "__symin", "__sxmax", "__symax", cell, r)
    pts = point_cell(points.select(*pkey, x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y, cell)
    j = pts.join(sb, ["__ci", "__cj"])
    j = j.where((F.col(x) >= F.col("__sxmin") - r) & (F.col(x) <= F.col("__sxmax") + r)
                & (F.col(y) >= F.col("__symin") - r) & (F.col(y) <= F.col("__symax") + r))
    c = _closest(x, y)
    j = j.withColumn("__c", c).withColumn("__d", F.col("__c.d")).withColumn("__qx", F.col("__c.qx")) \
        .withColumn("__qy", F.col("__c.qy")).drop("__c")
    return j.where(F.col("__d") <= r).drop("__ci", "__cj", "__sxmin", "__symin", "__sxmax", "__symax")


def _best(pairs: DataFrame, pkey: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per point, the pair with the smallest (__d, *order) and its ``carry`` columns."""
    s = F.struct(F.col("__d").alias("__d"), *[F.col(c).alias(c) for c in order],
                 *[F.col(c).alias(c) for c in carry if c not in order], F.col("__qx"), F.col("__qy"))
    best = pairs.groupBy(*pkey).agg(F.min(s).alias("__best"))
    return best.select(*pkey, "__best.*")


def nearest_within(points: DataFrame, pkey: list[str], x: str, y: str, segs: DataFrame, r: float,
                   order: list[str], carry: list[str]) -> DataFrame:
    """Per point, the nearest segment owner within r (ties broken by ``order``); points with
    nothing in range are absent. Columns: pkey, __d, order, carry, __qx, __qy.

    Pairs of points and segments within ``r`` are not listed: their number grows with both layers."""
    found = nearest(points, pkey, x, y, segs, order, carry, r)
    return _best(within_distance(points, pkey, x, y, segs, r), pkey, order, carry) if found is None else found


def nearest(points: DataFrame, pkey: list[str], x: str, y: str, segs: DataFrame,
            order: list[str], carry: list[str], most: float = math.inf) -> DataFrame | None:
    """Per point, the nearest segment owner at most ``most`` away (exact); None when there are no segments.
    Columns: pkey, __d, order, carry, __qx, __qy; ties are broken by ``order``.

    Segments are sorted into squares, each cut into sixteen smaller ones where it is crowded. From round to round a
    point keeps only squares whose box may hold something as near as the nearest segment it knows of, so neither
    a remote point nor a crowded place meets a large share of the layer."""
    ends = ["__ax", "__ay", "__bx", "__by"]
    # of equal segments, only the first in order can be an answer
    segs = segs.groupBy(*ends).agg(F.min(F.struct(*order, *[c for c in carry if c not in order])).alias("__o")).select(*ends, "__o.*")
    segs = cut_lineage(_segment_box(segs).withColumns({"__mx": (F.col("__ax") + F.col("__bx")) / 2, "__my": (F.col("__ay") + F.col("__by")) / 2}))
    ext = segs.agg(F.min("__mx").alias("x0"), F.max("__mx").alias("x1"), F.min("__my").alias("y0"), F.max("__my").alias("y1")).first()
    if ext["x0"] is None:
        return None
    side = max(ext["x1"] - ext["x0"], ext["y1"] - ext["y0"], 1e-9) * 1.001
    todo = points.select(*pkey, x, y, F.lit(0).cast("bigint").alias("__pi"), F.lit(0).cast("bigint").alias("__pj"), F.lit(float(most)).alias("__most")) \
        .where(F.col(x).isNotNull() & F.col(y).isNotNull())
    found = []
    for level in range(1, FINEST_LEVEL + 1):
        side /= 4
        placed = segs.withColumns({"__ci": F.floor((F.col("__mx") - ext["x0"]) / side), "__cj": F.floor((F.col("__my") - ext["y0"]) / side)})
        boxes = placed.groupBy("__ci", "__cj").agg(
            F.count(F.lit(1)).alias("__n"), F.min("__sxmin").alias("__x0"), F.max("__sxmax").alias("__x1"), F.min("__symin").alias("__y0"),
            F.max("__symax").alias("__y1"), F.min(F.struct("__ax", "__ay")).alias("__one")) \
            .withColumns({"__pi": F.shiftright("__ci", 2), "__pj": F.shiftright("__cj", 2)})
        if level <= 4:  # at most 4 ** 8 squares
            boxes = F.broadcast(boxes)
        least = F.hypot(*[F.greatest(F.col(f"__{c}0") - F.col(v), F.col(v) - F.col(f"__{c}1"), F.lit(0.0)) for c, v in (("x", x), ("y", y))])
        met = todo.join(boxes, ["__pi", "__pj"]).where(least <= F.col("__most") * (1 + 1e-9)).withColumns({
            "__least": least, "__most": F.least("__most", F.hypot(F.col(x) - F.col("__one.__ax"), F.col(y) - F.col("__one.__ay")))})
        met = met.withColumn("__most", F.min("__most").over(Window.partitionBy(*pkey))) \
            .where(F.col("__least") <= F.col("__most") * (1 + 1e-9)).select(*pkey, x, y, "__ci", "__cj", "__most", "__n")
        if level % 2:  # cut once more before anything is stored
            todo = met.select(*pkey, x, y, F.col("__ci").alias("__pi"), F.col("__cj").alias("__pj"), "__most")
            continue
        met = cut_lineage(met)
        last = F.lit(level == FINEST_LEVEL) | (F.col("__n") <= FEW_SEGMENTS)
        gap = F.hypot(*[F.greatest(F.col(f"__s{c}min") - F.col(v), F.col(v) - F.col(f"__s{c}max"), F.lit(0.0)) for c, v in (("x", x), ("y", y))])
        pairs = met.where(last).join(placed, ["__ci", "__cj"]).where(gap <= F.col("__most") * (1 + 1e-9)).withColumn("__c", _closest(x, y)).select(
            *pkey, *order, *[k for k in carry if k not in order], F.col("__c.d").alias("__d"), F.col("__c.qx").alias("__qx"), F.col("__c.qy").alias("__qy"))
        found.append(_best(pairs, pkey, order, carry))
        todo = met.where(~last).select(*pkey, x, y, F.col("__ci").alias("__pi"), F.col("__cj").alias("__pj"), "__most")
        if todo.isEmpty():
            break
    return _best(reduce(DataFrame.unionByName, found), pkey, order, carry).where(F.col("__d") <= most)


def box_pairs(left: DataFrame, right: DataFrame, lbox: Sequence[str], rbox: Sequence[str], cell: float,
              strict: bool = False) -> DataFrame:
    """All (left, right) row pairs whose bounding boxes meet (overlap with positive area when
    ``strict``). Both sides are keyed by the cells their boxes cover; a pair is kept only in the
    cell holding the lower-left corner of the two boxes' overlap, so each pair appears once."""
    l0, l1, l2, l3 = lbox
    r0, r1, r2, r3 = rbox
    lc = explode_box_cells(left, l0, l1, l2, l3, cell)
    rc = explode_box_cells(right, r0, r1, r2, r3, cell)
    j = lc.join(rc, ["__ci", "__cj"])
    if strict:
        meet = (F.col(l0) < F.col(r2)) & (F.col(r0) < F.col(l2)) & (F.col(l1) < F.col(r3)) & (F.col(r1) < F.col(l3))
    else:
        meet = (F.col(l0) <= F.col(r2)) & (F.col(r0) <= F.col(l2)) & (F.col(l1) <= F.col(r3)) & (F.col(r1) <= F.col(l3))
    cx = F.floor(F.greatest(F.col(l0), F.col(r0)) / F.lit(cell))
    cy = F.floor(F.greatest(F.col(l1), F.col(r1)) / F.lit(cell))
    return j.where(meet & (F.col("__ci") == cx) & (F.col("__cj") == cy)).drop("__ci", "__cj")
