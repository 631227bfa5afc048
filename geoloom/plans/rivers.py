"""River network jobs: parts, vertices, label points, smoothing, clipping, geodesics,
simplification and nearest-river lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators import spatial_join as SJ
from geoloom.session import spread_out
from geoloom.sources.tables import read_table


def rivers(spark: SparkSession, folder: str) -> DataFrame:
    # few bytes make long work here, so the shapes are read in more tasks than the files would give
    return G.decoded_once(spread_out(read_table(spark, folder, "rivers"), "hyriv_id"), "shape_wkt")


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line part: hyriv_id, part (1-based), line (vertex array)."""
    r = rivers(spark, folder)
    return r.select("hyriv_id", F.posexplode("g.parts").alias("p0", "rings")) \
        .select("hyriv_id", (F.col("p0") + 1).cast("int").alias("part"), F.col("rings")[0].alias("line"))


def river_parts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line part with its vertex count, planar length and end points."""
    p = _parts(spark, folder)
    s, e = F.element_at("line", 1), F.element_at("line", -1)
    return p.select("hyriv_id", "part", F.size("line").alias("n_points"), G.ring_length(F.col("line")).alias("length"),
                    s["x"].alias("x_start"), s["y"].alias("y_start"), e["x"].alias("x_end"), e["y"].alias("y_end"))


def river_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vertex with part, position and start/end flags."""
    p = _parts(spark, folder)
    v = p.select("hyriv_id", "part", F.size("line").alias("n"), F.posexplode("line").alias("i", "v"))
    return v.select("hyriv_id", "part", (F.col("i") + 1).cast("int").alias("seq"), F.col("v.x").alias("x"),
                    F.col("v.y").alias("y"), (F.col("i") == 0).alias("is_start"),
                    (F.col("i") == F.col("n") - 1).alias("is_end"))


def point_at_fraction(line: Column, fraction: float) -> Column:
    """Point at ``fraction`` of the planar length of a line (first vertex for a zero-length line)."""
    segs = G.segments(line)
    lens = F.transform(segs, lambda s: F.hypot(s["b"]["x"] - s["a"]["x"], s["b"]["y"] - s["a"]["y"]))
    total = F.aggregate(lens, F.lit(0.0), lambda t, ln: t + ln)
    target = total * fraction
    # number of whole segments before the point, and their length
    passed = F.aggregate(lens, F.struct(F.lit(0).alias("k"), F.lit(0.0).alias("t")), lambda acc, ln: F.when(
        (acc["t"] + ln < target) & (acc["k"] >= 0), F.struct((acc["k"] + 1).alias("k"), (acc["t"] + ln).alias("t")))
        .otherwise(F.struct(F.when(acc["k"] >= 0, -acc["k"] - 1).otherwise(acc["k"]).alias("k"), acc["t"].alias("t"))))
    k = F.greatest(-passed["k"], F.lit(1))
    s, ln = F.element_at(segs, k), F.element_at(lens, k)
    t = F.when(ln > 0, (target - passed["t"]) / ln).otherwise(0.0)
    interp = G.pt(s["a"]["x"] + t * (s["b"]["x"] - s["a"]["x"]), s["a"]["y"] + t * (s["b"]["y"] - s["a"]["y"]))
    return F.when(total == 0, F.element_at(line, 1)).otherwise(interp)


def river_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Label point halfway along each river part."""
    p = _parts(spark, folder).withColumn("m", point_at_fraction(F.col("line"), 0.5))
    return p.select("hyriv_id", "part", F.col("m.x").alias("x"), F.col("m.y").alias("y"))


def chaikin(line: Column) -> Column:
    """One round of corner cutting: keeps the end points, two new points per segment."""
    inner = F.flatten(F.transform(G.segments(line), lambda s: F.array(
        G.pt(s["a"]["x"] * 0.75 + s["b"]["x"] * 0.25, s["a"]["y"] * 0.75 + s["b"]["y"] * 0.25),
        G.pt(s["a"]["x"] * 0.25 + s["b"]["x"] * 0.75, s["a"]["y"] * 0.25 + s["b"]["y"] * 0.75))))
    return F.concat(F.slice(line, 1, 1), inner, F.slice(line, -1, 1))


def river_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Rivers after one round of corner cutting: vertex count and planar length."""
    r = rivers(spark, folder).select("hyriv_id", F.transform("g.parts", lambda p: chaikin(p[0])).alias("lines"))
    return r.select("hyriv_id", F.aggregate("lines", F.lit(0), lambda a, l: a + F.size(l)).alias("n_points"),
                    F.aggregate("lines", F.lit(0.0), lambda a, l: a + G.ring_length(l)).alias("length"))


def clipped_length_in_box(line: Column, xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Planar length of a line inside a closed box (Liang-Barsky clipping of each segment)."""
    def seg_in(s):
        ax, ay, bx, by = s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]
        dx, dy = bx - ax, by - ay
        pq = [(-dx, ax - F.lit(xmin)), (dx, F.lit(xmax) - ax), (-dy, ay - F.lit(ymin)), (dy, F.lit(ymax) - ay)]
        t0, t1, out = F.lit(0.0), F.lit(1.0), F.lit(False)
        for p, q in pq:
            t0 = F.when(p < 0, F.greatest(t0, q / p)).otherwise(t0)
            t1 = F.when(p > 0, F.least(t1, q / p)).otherwise(t1)
            out = out | ((p == 0) & (q < 0))
        return F.when(out | (t1 <= t0), F.lit(0.0)).otherwise((t1 - t0) * F.hypot(dx, dy))
    return F.aggregate(F.transform(G.segments(line), seg_in), F.lit(0.0), lambda a, v: a + v)


CLIP_WINDOW = (0.0, 0.0, 30.0, 30.0)


def rivers_clip_to_box(spark: SparkSession, folder: str) -> DataFrame:
    """Rivers cut to a rectangular window: length kept inside and total length."""
    xmin, ymin, xmax, ymax = CLIP_WINDOW
    r = rivers(spark, folder)
    b = G.bbox("g")
    r = r.where((b["xmax"] >= xmin) & (b["xmin"] <= xmax) & (b["ymax"] >= ymin) & (b["ymin"] <= ymax))
    kept = F.aggregate("g.parts", F.lit(0.0), lambda a, p: a + clipped_length_in_box(p[0], xmin, ymin, xmax, ymax))
    return r.select("hyriv_id", kept.alias("kept_length"), G.length("g").alias("total_length")) \
        .where("kept_length > 0")


def river_geodesic_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Ellipsoidal start-to-end distance and azimuth of each river, and the point reached by
    travelling twice that distance along the same azimuth."""
    from geoloom.functions.geodesy import vincenty_extend
    r = rivers(spark, folder)
    v = G.all_vertices("g")
    s, e = F.element_at(v, 1), F.element_at(v, -1)
    res = vincenty_extend(s["x"], s["y"], e["x"], e["y"], F.lit(2.0))
    same = (s["x"] == e["x"]) & (s["y"] == e["y"])
    return r.select("hyriv_id", res.alias("r"), same.alias("same")).select(
        "hyriv_id", F.col("r.distance_m").alias("distance_m"), F.col("r.azimuth").alias("azimuth"),
        F.when(~F.col("same"), F.col("r.end_lon")).alias("end_lon"),
        F.when(~F.col("same"), F.col("r.end_lat")).alias("end_lat"))


def river_simplify_area(spark: SparkSession, folder: str, threshold: float = 1e-5) -> DataFrame:
    """Visvalingam-Whyatt simplification of every river part by effective area."""
    from geoloom.functions.simplify import visvalingam_wkt
    r = rivers(spark, folder)
    xs = F.transform("g.parts", lambda p: F.transform(p[0], lambda v: v["x"]))
    ys = F.transform("g.parts", lambda p: F.transform(p[0], lambda v: v["y"]))
    out = r.select("hyriv_id", visvalingam_wkt(xs, ys, threshold).alias("s"))
    return out.select("hyriv_id", F.col("s.n_points").alias("n_points"), F.col("s.geom_wkt").alias("geom_wkt"))


def river_segments(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.segments_of(rivers(spark, folder).select("hyriv_id", "g"), ["hyriv_id"], "g")


def occurrence_nearest_river(spark: SparkSession, folder: str, max_dist: float = 1.0) -> DataFrame:
    """Each record with the nearest river within ``max_dist`` degrees (NULL when none)."""
    from geoloom.plans.occurrences import valid_records
    recs = valid_records(spark, folder).select("gbifid", "lon", "lat")
    best = SJ.nearest_within(recs, ["gbifid"], "lon", "lat", river_segments(spark, folder), max_dist,
                             ["hyriv_id"], [])
    return recs.join(best, "gbifid", "left").select("gbifid", "hyriv_id", F.col("__d").alias("distance"))


def species_nearest_river(spark: SparkSession, folder: str) -> DataFrame:
    """Each species placed on the river nearest its first (lowest gbifid) record, no limit."""
    from geoloom.plans.occurrences import valid_records
    recs = valid_records(spark, folder)
    anchor = recs.groupBy("taxonkey").agg(F.count(F.lit(1)).alias("n_records"),
                                         F.min(F.struct("gbifid", "lon", "lat")).alias("a")) \
        .select("taxonkey", "n_records", F.col("a.gbifid").alias("anchor_gbifid"), F.col("a.lon").alias("lon"),
                F.col("a.lat").alias("lat"))
    best = SJ.nearest(anchor, ["taxonkey"], "lon", "lat", river_segments(spark, folder), ["hyriv_id"], [])
    if best is None:
        return anchor.select("taxonkey", "anchor_gbifid", "n_records", F.lit(None).cast("bigint").alias("hyriv_id"),
                             F.lit(None).cast("double").alias("distance"))
    return anchor.join(best, "taxonkey", "left").select("taxonkey", "anchor_gbifid", "n_records", "hyriv_id",
                                                        F.col("__d").alias("distance"))


def place_snap_to_rivers(spark: SparkSession, folder: str, tol: float = 0.05) -> DataFrame:
    """Water-feature places moved onto the nearest river vertex within ``tol`` degrees."""
    from geoloom.plans.gazetteer import places
    p = places(spark, folder, F.col("featureclass") == "H").select("geonameid", "lon", "lat")
    v = river_vertices(spark, folder).select(
        "hyriv_id", F.col("part").alias("__part"), F.lit(0).alias("__ring"), F.col("seq").alias("__seq"),
        F.col("x").alias("__ax"), F.col("y").alias("__ay"), F.col("x").alias("__bx"), F.col("y").alias("__by"))
    best = SJ.nearest_within(p, ["geonameid"], "lon", "lat", v, tol, ["hyriv_id", "__part", "__seq"], [])
    j = p.join(best, "geonameid", "left")
    snapped = F.col("hyriv_id").isNotNull()
    return j.select("geonameid", F.when(snapped, F.col("__qx")).otherwise(F.col("lon")).alias("x"),
                    F.when(snapped, F.col("__qy")).otherwise(F.col("lat")).alias("y"),
                    snapped.alias("snapped"), "hyriv_id")


def river_dissolve_by_basin(spark: SparkSession, folder: str) -> DataFrame:
    """River network of each level-12 basin merged into connected lines: rivers, networks and the
    length of the union (overlapping stretches once). Written as a table with the merged lines."""
    import numpy as np
    import pandas as pd
    from geoloom.functions import planar as P
    from geoloom.functions.rings import join_lines
    from geoloom.session import ship_package, write_table

    ship_package(spark)
    parts = _parts(spark, folder).select("hyriv_id", "part", F.transform("line", lambda v: v["x"]).alias("vx"),
                                         F.transform("line", lambda v: v["y"]).alias("vy"))
    r = read_table(spark, folder, "rivers").select("hyriv_id", "hybas_l12")
    # few bytes make long work here, so partitions are not left to be merged by size
    j = spread_out(parts.join(r, "hyriv_id"), "hybas_l12")

    def dissolve(pdf: pd.DataFrame) -> pd.DataFrame:
        lines = [np.column_stack([np.asarray(x, float), np.asarray(y, float)]) for x, y in zip(pdf["vx"], pdf["vy"])]
        pieces, nets = P.line_union(lines)
        merged = join_lines(list(pieces.reshape(-1, 2, 2)))
        return pd.DataFrame({"hybas_l12": [int(pdf["hybas_l12"].iloc[0])], "n_rivers": [int(pdf["hyriv_id"].nunique())],
                             "n_networks": [int(nets)], "total_length": [float(np.hypot(*(pieces[:, 2:] - pieces[:, :2]).T).sum())],
                             "xs": [[m[:, 0].tolist() for m in merged]], "ys": [[m[:, 1].tolist() for m in merged]]})
    out = j.groupBy("hybas_l12").applyInPandas(dissolve, "hybas_l12 bigint, n_rivers bigint, n_networks bigint, total_length double, "
                                                         "xs array<array<double>>, ys array<array<double>>")
    lines = F.zip_with("xs", "ys", lambda x, y: F.array(F.zip_with(x, y, G.pt)))
    return write_table(out.withColumn("g", G.make_geom("MULTILINESTRING", lines)).drop("xs", "ys"), spark, "river_networks").drop("g")


def river_simplify_topology(spark: SparkSession, folder: str, tol: float = 0.01) -> DataFrame:
    """Rivers simplified by a distance tolerance (degrees) without creating self-crossings."""
    from geoloom.functions.simplify import topology_preserving_wkt
    r = rivers(spark, folder)
    xs = F.transform("g.parts", lambda p: F.transform(p[0], lambda v: v["x"]))
    ys = F.transform("g.parts", lambda p: F.transform(p[0], lambda v: v["y"]))
    out = r.select("hyriv_id", G.n_points("g").alias("n_points_before"), topology_preserving_wkt(xs, ys, tol).alias("s"))
    return out.select("hyriv_id", "n_points_before", F.col("s.n_points").alias("n_points"),
                      F.col("s.geom_wkt").alias("geom_wkt"))


def _segment_distance(a: dict, b: dict) -> Column:
    """Planar distance between two segments given as column dicts with ax, ay, bx, by."""
    def seg(d):
        return F.struct(F.struct(d["ax"].alias("x"), d["ay"].alias("y")).alias("a"),
                        F.struct(d["bx"].alias("x"), d["by"].alias("y")).alias("b"))

    def cross(o, p, q):
        return (p[0] - o[0]) * (q[1] - o[1]) - (p[1] - o[1]) * (q[0] - o[0])
    pa = (a["ax"], a["ay"]), (a["bx"], a["by"])
    pb = (b["ax"], b["ay"]), (b["bx"], b["by"])
    d1, d2 = cross(pb[0], pb[1], pa[0]), cross(pb[0], pb[1], pa[1])
    d3, d4 = cross(pa[0], pa[1], pb[0]), cross(pa[0], pa[1], pb[1])
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    ends = F.least(G.point_segment_distance(a["ax"], a["ay"], seg(b)), G.point_segment_distance(a["bx"], a["by"], seg(b)),
                   G.point_segment_distance(b["ax"], b["ay"], seg(a)), G.point_segment_distance(b["bx"], b["by"], seg(a)))
    return F.when(proper, F.lit(0.0)).otherwise(ends)


def corridor_segments(spark: SparkSession, folder: str, min_upland: float = 500.0, unit: float = 0.005) -> tuple[DataFrame, DataFrame]:
    """Line parts of large rivers (hyriv_id, radius, node, line), and their segments with the radius by which they are
    widened and the box of the widened segment. The radius is a class of the upstream area times ``unit``."""
    from geoloom.session import cut_lineage
    r = rivers(spark, folder).where(F.col("upland_skm") >= min_upland).withColumn(
        "radius", F.width_bucket(F.col("upland_skm"), F.lit(0.0), F.lit(1000.0), F.lit(10)) * F.lit(unit))
    parts = r.select("hyriv_id", "radius", F.posexplode("g.parts").alias("p0", "rings")).select(
        "hyriv_id", "radius", (F.shiftleft(F.col("hyriv_id").cast("bigint"), 31) + F.col("p0")).alias("node"), F.col("rings")[0].alias("line"))
    lone = F.array(F.struct(F.col("line")[0].alias("a"), F.col("line")[0].alias("b")))
    segs = parts.select("node", "radius", F.explode(F.when(F.size("line") == 1, lone).otherwise(G.segments(F.col("line")))).alias("s")).select(
        "node", "radius", F.col("s.a.x").alias("ax"), F.col("s.a.y").alias("ay"), F.col("s.b.x").alias("bx"),
        F.col("s.b.y").alias("by"))
    boxed = cut_lineage(segs.select(
        "*", (F.least("ax", "bx") - F.col("radius")).alias("x0"), (F.least("ay", "by") - F.col("radius")).alias("y0"),
        (F.greatest("ax", "bx") + F.col("radius")).alias("x1"), (F.greatest("ay", "by") + F.col("radius")).alias("y1")))
    return parts, boxed


def graduated_river_buffers(spark: SparkSession, folder: str, min_upland: float = 500.0, unit: float = 0.005,
                            tile: float = 0.25) -> DataFrame:
    """Large rivers buffered by a width class of their upstream area (radius = class * unit
    degrees, round caps and joins); the buffers are united and each resulting polygon is
    written with its outline, its area and the number of rivers whose buffer touches it.

    Buffers are united tile by tile. Where two tiles meet, their outlines run in opposite directions
    and cancel, so no task holds more than the segments of one tile."""
    import numpy as np
    import pandas as pd
    from geoloom.functions import planar as P
    from geoloom.functions.rings import polygon_parts
    from geoloom.operators.components import connected_components
    from geoloom.session import cut_lineage, ship_package, write_table

    ship_package(spark)
    parts, boxed = corridor_segments(spark, folder, min_upland, unit)
    a = boxed.select(*[F.col(c).alias(f"a_{c}") for c in boxed.columns])
    b = boxed.select(*[F.col(c).alias(f"b_{c}") for c in boxed.columns])
    pairs = SJ.box_pairs(a, b, ["a_x0", "a_y0", "a_x1", "a_y1"], ["b_x0", "b_y0", "b_x1", "b_y1"], tile) \
        .where(F.col("a_node") < F.col("b_node"))
    dist = _segment_distance({k: F.col(f"a_{k}") for k in ("ax", "ay", "bx", "by")},
                             {k: F.col(f"b_{k}") for k in ("ax", "ay", "bx", "by")})
    edges = pairs.where(dist <= F.col("a_radius") + F.col("b_radius")).select(
        F.col("a_node").alias("u"), F.col("b_node").alias("v")).distinct()
    comp = cut_lineage(connected_components(edges, parts.select(F.col("node").alias("u"))))

    def unite(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        component, i, j = key
        x0, y0, x1, y1 = i * tile, j * tile, (i + 1) * tile, (j + 1) * tile
        box = np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]])
        p = P.united_capsules(pdf[["ax", "ay"]].to_numpy(), pdf[["bx", "by"]].to_numpy(), pdf["radius"].to_numpy(), box)
        return pd.DataFrame({"component": [component], "area": [P.pieces_area(p)],
                             **{c: [p[:, k].tolist()] for k, c in enumerate(("x1", "y1", "x2", "y2"))}})
    # few bytes make long work here, so partitions are not left to be merged by size
    tiled = spread_out(SJ.explode_box_cells(boxed.join(comp, "node"), "x0", "y0", "x1", "y1", tile), "component", "__ci", "__cj")
    pieces = tiled.groupBy("component", "__ci", "__cj").applyInPandas(unite, "component bigint, area double, " + ", ".join(
        f"{c} array<double>" for c in ("x1", "y1", "x2", "y2")))
    united = pieces.groupBy("component").agg(F.sum("area").alias("area"), *[
        F.flatten(F.collect_list(c)).alias(c) for c in ("x1", "y1", "x2", "y2")])
    counted = parts.join(comp, "node").groupBy("component").agg(F.countDistinct("hyriv_id").alias("n_rivers"))
    out = united.join(counted, "component").select(
        F.col("component").alias("polygon_id"), "area", "n_rivers", G.make_geom("MULTIPOLYGON", polygon_parts("x1", "y1", "x2", "y2")).alias("g"))
    return write_table(out, spark, "river_corridors").drop("g")


def river_drainage_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Each river's outlet and the steps down to it, with the number and length of all rivers that drain
    through it, itself included. Rivers that run into a loop have no outlet."""
    from geoloom.operators.tree import path_totals
    r = read_table(spark, folder, "rivers").select("hyriv_id", "next_down", "length_km")
    links = r.select(F.col("hyriv_id").alias("id"), F.when(F.col("next_down") != 0, F.col("next_down")).alias("to"), F.col("length_km").alias("amount"))
    return path_totals(links).select(F.col("id").alias("hyriv_id"), F.col("last").alias("outlet_id"), F.col("steps").alias("n_down"),
                                     F.col("n").alias("n_up"), F.col("amount").alias("up_length_km"))
