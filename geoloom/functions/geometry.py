"""Geometry as a Spark struct, and the column expressions that work on it.

A geometry column is ``STRUCT<type STRING, parts ARRAY<ARRAY<ARRAY<STRUCT<x DOUBLE, y DOUBLE>>>>>``:

* ``type`` is the upper-case WKT type word (``POINT``, ``LINESTRING``, ``MULTIPOLYGON`` ...).
* ``parts`` holds one entry per part; a part is a list of rings and a ring a list of vertices.
  A point part is ``[[p]]``, a line part ``[[v1, v2, ...]]``, a polygon part ``[shell, hole, ...]``.
  An EMPTY geometry has no parts; it differs from a NULL geometry.

Every function here returns a ``Column`` built from Spark built-ins and higher-order functions
(``transform``, ``aggregate``, ``zip_with``, ``filter``, ``exists``), so the work stays in the JVM
and Catalyst can prune the struct fields it does not need.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WKT grammar pieces used to accept or reject geometry text (after blank normalisation).
_NUM = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_C = rf"{_NUM} {_NUM}(?: {_NUM}){{0,2}}+"
_L = rf"\({_C}(?:,{_C})*+\)"
_P = rf"\({_L}(?:,{_L})*+\)"
_WKT_PATTERNS = {
    "POINT": rf"^POINT\({_C}\)$",
    "LINESTRING": rf"^LINESTRING{_L}$",
    "POLYGON": rf"^POLYGON{_P}$",
    "MULTIPOINT": rf"^MULTIPOINT\((?:\({_C}\)|{_C})(?:,(?:\({_C}\)|{_C}))*+\)$",
    "MULTILINESTRING": rf"^MULTILINESTRING{_P}$",
    "MULTIPOLYGON": rf"^MULTIPOLYGON\({_P}(?:,{_P})*+\)$",
}
POLYGONAL = ("POLYGON", "MULTIPOLYGON")
LINEAR = ("LINESTRING", "MULTILINESTRING")
PUNTAL = ("POINT", "MULTIPOINT")


def pt(x, y) -> Column:
    """A vertex struct from two numeric columns."""
    return F.struct(F.col(x).cast("double").alias("x") if isinstance(x, str) else x.cast("double").alias("x"),
                    F.col(y).cast("double").alias("y") if isinstance(y, str) else y.cast("double").alias("y"))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------------------------
# WKT decode / encode
# ---------------------------------------------------------------------------------------------

def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def normalize_wkt(wkt) -> Column:
    """Upper-cases nothing but collapses blanks: ``'MULTIPOLYGON (((1 2, 3 4)))'`` becomes
    ``'MULTIPOLYGON(((1 2,3 4)))'``."""
    s = F.regexp_replace(F.trim(_c(wkt)), r"\s+", " ")
    s = F.regexp_replace(s, r" ?([(),]) ?", "$1")
    return F.concat(F.upper(F.regexp_extract(s, r"^([A-Za-z]+)", 1)),
                    F.regexp_replace(s, r"^[A-Za-z]+", ""))


def _vertices(text: Column) -> Column:
    def vert(v):
        xy = F.split(v, " ")
        return F.struct(F.try_element_at(xy, F.lit(1)).try_cast("double").alias("x"),
                        F.try_element_at(xy, F.lit(2)).try_cast("double").alias("y"))
    return F.transform(F.split(text, ","), vert)


def _inner(body: Column, n: int) -> Column:
    """Text inside the first ``n`` opening and last ``n`` closing parentheses."""
    return body.substr(F.lit(n + 1), F.length(body) - 2 * n)


def wkt_type(norm: Column) -> Column:
    return F.regexp_extract(norm, r"^([A-Z]+)", 1)


def wkt_is_empty(norm: Column) -> Column:
    return norm.rlike(r"^[A-Z]+ EMPTY$")


def wkt_is_wellformed(norm: Column) -> Column:
    """True when the normalised text is valid WKT of one of the six simple types, or EMPTY."""
    t = wkt_type(norm)
    cond = F.lit(False)
    for name, pat in _WKT_PATTERNS.items():
        cond = F.when(t == name, norm.rlike(pat)).otherwise(cond)
    return wkt_is_empty(norm) & t.isin(*_WKT_PATTERNS) | cond


def parse_wkt(wkt) -> Column:
    """WKT text to the geometry struct; NULL when the text is NULL or not well-formed."""
    return once(normalize_wkt(wkt), _parse_normalized)


def decoded_once(df: DataFrame, wkt: str) -> DataFrame:
    """``df`` with the geometry ``g`` of its text column ``wkt``.

    As a generated column it is not copied into the filters that use it, where each copy would read the text again."""
    return df.select("*", F.explode(F.array(parse_wkt(wkt))).alias("g"))


def _parse_normalized(norm: Column) -> Column:
    t = wkt_type(norm)
    body = F.regexp_replace(norm, r"^[A-Z]+", "")

    def rings(s):
        return F.transform(F.split(s, r"\),\("), _vertices)

    parts = (
        F.when(wkt_is_empty(norm), F.array().cast("array<array<array<struct<x:double,y:double>>>>"))
        .when(t == "POINT", F.array(F.array(_vertices(_inner(body, 1)))))
        .when(t == "LINESTRING", F.array(F.array(_vertices(_inner(body, 1)))))
        .when(t == "POLYGON", F.array(rings(_inner(body, 2))))
        .when(t == "MULTIPOINT", F.transform(
            F.split(F.regexp_replace(body, r"[()]", ""), ","), lambda p: F.array(_vertices(p))))
        .when(t == "MULTILINESTRING", F.transform(
            F.split(_inner(body, 2), r"\),\("), lambda l: F.array(_vertices(l))))
        .when(t == "MULTIPOLYGON", F.transform(
            F.split(_inner(body, 3), r"\)\),\(\("), lambda p: rings(p)))
    )
    return F.when(wkt_is_wellformed(norm), F.struct(t.alias("type"), parts.alias("parts")))


def polygons_in(wkt) -> Column:
    """All polygons that stand in a geometry text, collections included, as one MULTIPOLYGON; the rest is dropped.
    EMPTY if there is none, NULL if the text is."""
    ring = r"\([^()]*\)"
    rings = rf"\({ring}(?:,{ring})*\)"
    # lines and points of several parts are written like the rings of a polygon
    text = F.regexp_replace(normalize_wkt(wkt), rf"MULTI(?:LINESTRING|POINT){rings}", "")
    bodies = F.regexp_extract_all(text, F.lit(rf"({rings})"), 1)
    return F.when(_c(wkt).isNotNull(), make_geom("MULTIPOLYGON", F.transform(
        bodies, lambda b: F.transform(F.split(_inner(b, 2), r"\),\("), _vertices))))


def reject_reason(wkt, geom) -> Column:
    """Why a row's geometry cannot be used, or NULL when it can."""
    return F.when(_c(wkt).isNull(), F.lit("null geometry")).otherwise(once(_c(geom), _unusable))


def _unusable(g: Column) -> Column:
    unclosed = F.exists(g["parts"], lambda p: F.exists(
        p, lambda r: (F.size(r) > 0) & ((F.element_at(r, 1)["x"] != F.element_at(r, -1)["x"])
                                        | (F.element_at(r, 1)["y"] != F.element_at(r, -1)["y"]))))
    return (F.when(g.isNull(), F.lit("unparsable geometry"))
            .when(g["type"].isin(*POLYGONAL) & unclosed, F.lit("unclosed ring")))


def fmt_num(c: Column, digits: int | None = None) -> Column:
    """Plain decimal text for a double (never exponent notation).

    Without ``digits`` the shortest text that reads back as the same double is used when it has no
    exponent; otherwise a fixed 17-significant-digit decimal trimmed of trailing zeros."""
    if digits is not None:
        return F.format_string(f"%.{digits}f", c)
    s = c.cast("string")
    fixed = F.regexp_replace(F.regexp_replace(F.format_string("%.17f", c), r"0+$", ""), r"\.$", "")
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(s.rlike("[eE]"), fixed).otherwise(plain)


def to_wkt(geom, digits: int | None = None) -> Column:
    """Geometry struct back to WKT text."""
    g = _c(geom)

    def v(p):
        return F.concat_ws(" ", fmt_num(p["x"], digits), fmt_num(p["y"], digits))

    def ring(r):
        return F.concat(F.lit("("), F.array_join(F.transform(r, v), ","), F.lit(")"))

    def poly(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring), ","), F.lit(")"))

    t = g["type"]
    body = (F.when(t.isin("POINT", "LINESTRING"), ring(F.element_at(g["parts"], 1)[0]))
            .when(t == "POLYGON", poly(F.element_at(g["parts"], 1)))
            .when(t == "MULTIPOINT", F.concat(F.lit("("), F.array_join(
                F.transform(g["parts"], lambda p: ring(p[0])), ","), F.lit(")")))
            .when(t == "MULTILINESTRING", F.concat(F.lit("("), F.array_join(
                F.transform(g["parts"], lambda p: ring(p[0])), ","), F.lit(")")))
            .when(t == "MULTIPOLYGON", F.concat(F.lit("("), F.array_join(
                F.transform(g["parts"], poly), ","), F.lit(")"))))
    return F.when(g.isNull(), F.lit(None).cast("string")) \
        .when(F.size(g["parts"]) == 0, F.concat(t, F.lit(" EMPTY"))) \
        .otherwise(F.concat(t, body))


def make_geom(type_: str, parts: Column) -> Column:
    return F.struct(F.lit(type_).alias("type"), parts.alias("parts"))


def point_geom(x, y) -> Column:
    return make_geom("POINT", F.array(F.array(F.array(pt(x, y)))))


def line_geom(vertices: Column) -> Column:
    return make_geom("LINESTRING", F.array(F.array(vertices)))


def box_polygon(xmin, ymin, xmax, ymax) -> Column:
    """Closed counter-clockwise rectangle as a POLYGON."""
    xmin, ymin, xmax, ymax = (_c(v) for v in (xmin, ymin, xmax, ymax))
    ring = F.array(pt(xmin, ymin), pt(xmax, ymin), pt(xmax, ymax), pt(xmin, ymax), pt(xmin, ymin))
    return make_geom("POLYGON", F.array(F.array(ring)))


# ---------------------------------------------------------------------------------------------
# Measures
# ---------------------------------------------------------------------------------------------

def all_vertices(geom) -> Column:
    return F.flatten(F.flatten(_c(geom)["parts"]))


def n_points(geom) -> Column:
    return F.aggregate(_c(geom)["parts"], F.lit(0), lambda a, p: a + F.aggregate(
        p, F.lit(0), lambda b, r: b + F.size(r)))


def bbox(geom) -> dict[str, Column]:
    v = all_vertices(geom)
    return {"xmin": F.array_min(F.transform(v, lambda p: p["x"])),
            "ymin": F.array_min(F.transform(v, lambda p: p["y"])),
            "xmax": F.array_max(F.transform(v, lambda p: p["x"])),
            "ymax": F.array_max(F.transform(v, lambda p: p["y"]))}


def segments(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring or line as ``struct(a, b)``."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda a, v: a + v)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area, positive for counter-clockwise rings; coordinates are taken from the first vertex."""
    o = F.get(ring, F.lit(0))
    return _sum(F.transform(segments(ring), lambda s: (s["a"]["x"] - o["x"]) * (s["b"]["y"] - o["y"])
                            - (s["b"]["x"] - o["x"]) * (s["a"]["y"] - o["y"]))) / 2


def wound(parts: Column) -> Column:
    """Polygon parts with the polygon on the left of every ring: shells counter-clockwise, holes clockwise."""
    return F.transform(parts, lambda p: F.transform(p, lambda r, i: F.when(
        (ring_signed_area(r) > 0) == (i == 0), r).otherwise(F.reverse(r))))


def ring_length(ring: Column) -> Column:
    return _sum(F.transform(segments(ring), lambda s: F.hypot(s["b"]["x"] - s["a"]["x"], s["b"]["y"] - s["a"]["y"])))


def polygon_area(poly: Column) -> Column:
    """|shell| minus the |holes| of one polygon part."""
    holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
    return F.abs(ring_signed_area(poly[0])) - F.aggregate(
        holes, F.lit(0.0).cast("double"), lambda a, r: a + F.abs(ring_signed_area(r)))


def area(geom) -> Column:
    g = _c(geom)
    return F.when(g["type"].isin(*POLYGONAL),
                  F.aggregate(g["parts"], F.lit(0.0).cast("double"), lambda a, p: a + polygon_area(p))) \
        .otherwise(F.lit(0.0))


def length(geom) -> Column:
    g = _c(geom)
    return F.when(g["type"].isin(*LINEAR),
                  F.aggregate(g["parts"], F.lit(0.0).cast("double"), lambda a, p: a + ring_length(p[0]))) \
        .otherwise(F.lit(0.0))


def perimeter(geom) -> Column:
    g = _c(geom)
    return F.aggregate(g["parts"], F.lit(0.0).cast("double"), lambda a, p: a + F.aggregate(
        p, F.lit(0.0).cast("double"), lambda b, r: b + ring_length(r)))


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """struct(a2 = twice the signed area, mx6, my6 = first moments) of one ring by the shoelace formula.

    Coordinates are taken from (ox, oy), near the ring, so that small rings far from zero keep their digits."""
    def term(s):
        ax, ay, bx, by = s["a"]["x"] - ox, s["a"]["y"] - oy, s["b"]["x"] - ox, s["b"]["y"] - oy
        return F.struct((ax * by - bx * ay).alias("c"), (ax + bx).alias("sx"), (ay + by).alias("sy"))
    cr = F.transform(segments(ring), term)
    return F.struct(_sum(F.transform(cr, lambda e: e["c"])).alias("a2"),
                    _sum(F.transform(cr, lambda e: e["c"] * e["sx"])).alias("mx6"),
                    _sum(F.transform(cr, lambda e: e["c"] * e["sy"])).alias("my6"))


def centroid(geom) -> dict[str, Column]:
    """Centroid of the geometry's highest dimension: area-weighted for polygons (holes subtract),
    length-weighted segment midpoints for lines, the mean vertex for points."""
    g = _c(geom)
    origin = F.get(F.get(F.get(g["parts"], F.lit(0)), F.lit(0)), F.lit(0))
    # polygons: orient each ring's contribution so shells add and holes subtract
    ring_terms = F.flatten(F.transform(g["parts"], lambda p: F.transform(p, lambda r, i: F.struct(
        _ring_moments(r, origin["x"], origin["y"]).alias("m"), i.alias("i")))))
    oriented = F.transform(ring_terms, lambda t: F.struct(
        (F.when(t["i"] == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum(t["m"]["a2"])).alias("s"),
        t["m"].alias("m")))
    a6 = _sum(F.transform(oriented, lambda t: t["s"] * t["m"]["a2"])) * 3
    px = F.try_divide(_sum(F.transform(oriented, lambda t: t["s"] * t["m"]["mx6"])), a6) + origin["x"]
    py = F.try_divide(_sum(F.transform(oriented, lambda t: t["s"] * t["m"]["my6"])), a6) + origin["y"]
    segs = F.flatten(F.transform(g["parts"], lambda p: segments(p[0])))
    seg_l = F.transform(segs, lambda s: F.struct(
        F.hypot(s["b"]["x"] - s["a"]["x"], s["b"]["y"] - s["a"]["y"]).alias("l"),
        ((s["a"]["x"] + s["b"]["x"]) / 2).alias("mx"), ((s["a"]["y"] + s["b"]["y"]) / 2).alias("my")))
    tot = _sum(F.transform(seg_l, lambda s: s["l"]))
    lx = F.try_divide(_sum(F.transform(seg_l, lambda s: s["l"] * s["mx"])), tot)
    ly = F.try_divide(_sum(F.transform(seg_l, lambda s: s["l"] * s["my"])), tot)
    verts = all_vertices(g)
    nv = F.size(verts)
    vx = F.try_divide(_sum(F.transform(verts, lambda p: p["x"])), nv)
    vy = F.try_divide(_sum(F.transform(verts, lambda p: p["y"])), nv)
    t = g["type"]
    return {"cx": F.when(F.size(g["parts"]) == 0, F.lit(None).cast("double"))
            .when(t.isin(*POLYGONAL), px).when(t.isin(*LINEAR), lx).otherwise(vx),
            "cy": F.when(F.size(g["parts"]) == 0, F.lit(None).cast("double"))
            .when(t.isin(*POLYGONAL), py).when(t.isin(*LINEAR), ly).otherwise(vy)}


# ---------------------------------------------------------------------------------------------
# Predicates and distances against a point (px, py)
# ---------------------------------------------------------------------------------------------

def _on_segment(px: Column, py: Column, s: Column) -> Column:
    ax, ay, bx, by = s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return (cross == 0) & px.between(F.least(ax, bx), F.greatest(ax, bx)) \
        & py.between(F.least(ay, by), F.greatest(ay, by))


def _crosses_ray(px: Column, py: Column, s: Column) -> Column:
    ax, ay, bx, by = s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]
    return ((ay > py) != (by > py)) & (px < (bx - ax) * (py - ay) / (by - ay) + ax)


def point_in_polygon_part(px: Column, py: Column, poly: Column) -> Column:
    """Point intersects one polygon part (shell minus holes): inside by the even-odd rule, or on
    any ring's boundary."""
    on_edge = F.exists(poly, lambda r: F.exists(segments(r), lambda s: _on_segment(px, py, s)))
    crossings = F.aggregate(poly, F.lit(0), lambda a, r: a + F.size(
        F.filter(segments(r), lambda s: _crosses_ray(px, py, s))))
    return on_edge | (crossings % 2 == 1)


def point_intersects_polygon(px, py, geom) -> Column:
    """True when the point lies inside or on the boundary of any polygon part (holes excluded)."""
    px, py = _c(px), _c(py)
    return F.exists(_c(geom)["parts"], lambda p: point_in_polygon_part(px, py, p))


def point_segment_distance(px: Column, py: Column, s: Column) -> Column:
    return point_segment_closest(px, py, s)["d"]


def point_segment_closest(px: Column, py: Column, s: Column) -> Column:
    """struct(d, qx, qy): distance from the point to the segment and the closest point on it."""
    ax, ay, bx, by = s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = F.when(l2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - ax) * dx + (py - ay) * dy) / l2)))
    qx = F.when(t == 0, ax).when(t == 1, bx).otherwise(ax + t * dx)
    qy = F.when(t == 0, ay).when(t == 1, by).otherwise(ay + t * dy)
    return F.struct(F.hypot(px - qx, py - qy).alias("d"), qx.alias("qx"), qy.alias("qy"))


def bearing(x1, y1, x2, y2) -> Column:
    """Degrees clockwise from grid north from (x1, y1) to (x2, y2), in [0, 360); NULL if equal."""
    x1, y1, x2, y2 = (_c(v) for v in (x1, y1, x2, y2))
    b = F.degrees(F.atan2(x2 - x1, y2 - y1))
    b = F.when(b < 0, b + 360).otherwise(b)
    return F.when((x1 == x2) & (y1 == y2), F.lit(None).cast("double")).otherwise(
        F.when(b >= 360, b - 360).otherwise(b))


MERCATOR_R = 6378137.0


def mercator_to_lonlat(p: Column) -> Column:
    """Inverse spherical web Mercator (EPSG:3857 to 4326) of a vertex struct."""
    return F.struct(F.degrees(p["x"] / F.lit(MERCATOR_R)).alias("x"),
                    F.degrees(2 * F.atan(F.exp(p["y"] / F.lit(MERCATOR_R))) - F.lit(math.pi / 2)).alias("y"))


def lonlat_to_mercator(p: Column) -> Column:
    """Spherical web Mercator (EPSG:4326 to 3857) of a vertex struct."""
    return F.struct((F.lit(MERCATOR_R) * F.radians(p["x"])).alias("x"),
                    (F.lit(MERCATOR_R) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(p["y"]) / 2))).alias("y"))


def map_vertices(geom, fn) -> Column:
    """Apply a vertex-to-vertex function to every vertex, keeping structure and type."""
    g = _c(geom)
    return F.when(g.isNull(), g).otherwise(F.struct(
        g["type"].alias("type"),
        F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, fn))).alias("parts")))
