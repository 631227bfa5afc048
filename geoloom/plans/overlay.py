"""Polygon validity and overlay jobs: repairs, overlaps, differences, level overlays and
clipping lines to polygons.

Candidate pairs come from the cell join on bounding boxes (``spatial_join.box_pairs``); the
exact area or length of each pair is measured by the planar kernel (``functions.planar``) in
pandas UDFs that receive only the coordinates they need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from geoloom.functions import geometry as G
from geoloom.functions import planar as P
from geoloom.functions.cells import points_held, spread
from geoloom.functions.clip import PIECES, lines_within, outside_stretches, polygons_within, stretch_in_corridor, turned_within
from geoloom.functions.rings import PARTS, PARTS_ARROW, as_points, polygon_parts, polygons_from_pieces
from geoloom.operators import spatial_join as SJ
from geoloom.operators.faces import line_faces
from geoloom.session import cut_lineage, ship_package, spread_out, write_table


def xs_of(geom: str) -> Column:
    return F.transform(F.col(geom)["parts"], lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["x"])))


def ys_of(geom: str) -> Column:
    return F.transform(F.col(geom)["parts"], lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["y"])))


_VALID_T = T.StructType([T.StructField("is_valid", T.BooleanType()), T.StructField("repaired_area", T.DoubleType())])


@arrow_udf(PARTS)
def _repaired(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """Parts of each polygon's even-odd repair: what its rings enclose an odd number of times."""
    out = []
    for px, py in zip(xs.to_pylist(), ys.to_pylist()):
        repaired = [q for p in P.to_polygons(px or [], py or []) for q in polygons_from_pieces(P.region_pieces([p], lambda m: m[0]))]
        out.append([[as_points(r) for r in polygon] for polygon in repaired])
    return pa.array(out, PARTS_ARROW)


@pandas_udf(_VALID_T)
def _validity(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
    valid, areas = [], []
    for px, py in zip(xs, ys):
        polys = P.to_polygons(px, py)
        valid.append(P.is_valid_multipolygon(polys))
        areas.append(float(sum(P.even_odd_area(p) for p in polys)))
    return pd.DataFrame({"is_valid": valid, "repaired_area": areas})


@pandas_udf(T.BooleanType())
def _is_valid(xs: pd.Series, ys: pd.Series) -> pd.Series:
    return pd.Series([P.is_valid_multipolygon(P.to_polygons(px, py)) for px, py in zip(xs, ys)], dtype=bool)


@pandas_udf(T.DoubleType())
def _intersection_area(xa: pd.Series, ya: pd.Series, xb: pd.Series, yb: pd.Series) -> pd.Series:
    return pd.Series([P.intersection_area(P.to_polygons(a, b), P.to_polygons(c, d))
                      for a, b, c, d in zip(xa, ya, xb, yb)], dtype=float)


@pandas_udf(T.DoubleType())
def _covered_area(zx: pd.Series, zy: pd.Series, cxs: pd.Series, cys: pd.Series, tile: pd.Series) -> pd.Series:
    """Area of zone & tile covered by the union of the cover polygons (a list per row)."""
    out = []
    for a, b, cx, cy, t in zip(zx, zy, cxs, cys, tile):
        zone = P.to_polygons(a, b)
        covers = [] if cx is None else [poly for gx, gy in zip(cx, cy) for poly in P.to_polygons(gx, gy)]
        if not covers:
            out.append(0.0)
            continue
        x0, y0, x1, y1 = (float(v) for v in t)
        box = [np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]])]
        n = len(zone)
        polys = zone + [box] + covers
        out.append(P.region_area(polys, lambda m: m[:n].any(axis=0) & m[n] & m[n + 1:].any(axis=0)))
    return pd.Series(out, dtype=float)


def validity(df: DataFrame, geom: str = "g") -> Column:
    ship_package(df.sparkSession)
    return _validity(xs_of(geom), ys_of(geom))


def polygon_validation_repair(spark: SparkSession, folder: str) -> DataFrame:
    """OGC validity of every polygon feature and its area after an even-odd repair; invalid rows
    are flagged. Written with the repaired polygons; valid ones keep their outline."""
    from geoloom.plans.streetmap import accepted
    a = accepted(spark, folder, F.col("layer") == "multipolygons")
    judged = cut_lineage(a.select("osm_id", "layer", "g", validity(a).alias("v")))
    good = judged.where("v.is_valid").select("osm_id", "layer", "v.*", "g")
    mended = judged.where("NOT v.is_valid").select("osm_id", "layer", "v.*", G.make_geom("MULTIPOLYGON", _repaired(xs_of("g"), ys_of("g"))).alias("g"))
    return write_table(good.unionByName(mended), spark, "polygon_repairs").drop("g")


def valid_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, non-empty, valid building outlines."""
    from geoloom.plans.streetmap import buildings
    ship_package(spark)
    return buildings(spark, folder).where(_is_valid(xs_of("g"), ys_of("g")))


def _boxed(df: DataFrame, geom: str, prefix: str) -> DataFrame:
    b = G.bbox(geom)
    return df.select("*", *[v.alias(f"{prefix}{k}") for k, v in b.items()])


def building_overlaps(spark: SparkSession, folder: str, cell: float = 500.0) -> DataFrame:
    """Pairs of overlapping valid buildings with their shared area (square metres)."""
    # outlines are read and judged once for both sides
    b = cut_lineage(valid_buildings(spark, folder).select(F.col("osm_id"), F.col("osm_id").try_cast("bigint").alias("k"), "g"))
    a = _boxed(b.select(F.col("osm_id").alias("osm_id_a"), F.col("k").alias("ka"), F.col("g").alias("ga")), "ga", "a")
    c = _boxed(b.select(F.col("osm_id").alias("osm_id_b"), F.col("k").alias("kb"), F.col("g").alias("gb")), "gb", "b")
    pairs = SJ.box_pairs(a, c, ["axmin", "aymin", "axmax", "aymax"], ["bxmin", "bymin", "bxmax", "bymax"], cell,
                         strict=True).where(F.col("ka") < F.col("kb"))
    ship_package(spark)
    area = _intersection_area(xs_of("ga"), ys_of("ga"), xs_of("gb"), ys_of("gb"))
    return pairs.select("osm_id_a", "osm_id_b", area.alias("shared_area")).where("shared_area > 0")


def zones_minus_buildings(spark: SparkSession, folder: str, tile: float = 500.0) -> DataFrame:
    """Open ground of each neighbourhood: its area minus the union of buildings inside it.

    Work is tiled: each (zone, tile) pair gathers only the buildings overlapping that tile and
    measures zone & tile & union(buildings), so no group grows with the size of a zone."""
    from geoloom.plans.streetmap import zones
    z = _boxed(zones(spark, folder, ["10"]).select("osm_id", "g"), "g", "z")
    b = _boxed(valid_buildings(spark, folder).select(F.col("g").alias("bg")), "bg", "b")
    bt = SJ.explode_box_cells(b, "bxmin", "bymin", "bxmax", "bymax", tile)
    zt = SJ.explode_box_cells(z.select("osm_id", "zxmin", "zymin", "zxmax", "zymax"),
                              "zxmin", "zymin", "zxmax", "zymax", tile)
    per_tile = bt.join(zt, ["__ci", "__cj"]).where(
        (F.col("bxmin") <= F.col("zxmax")) & (F.col("zxmin") <= F.col("bxmax"))
        & (F.col("bymin") <= F.col("zymax")) & (F.col("zymin") <= F.col("bymax"))) \
        .groupBy("osm_id", "__ci", "__cj").agg(F.collect_list(xs_of("bg")).alias("cx"), F.collect_list(ys_of("bg")).alias("cy"))
    ship_package(spark)
    tile_box = F.array((F.col("__ci") * tile).cast("double"), (F.col("__cj") * tile).cast("double"),
                       ((F.col("__ci") + 1) * tile).cast("double"), ((F.col("__cj") + 1) * tile).cast("double"))
    covered = per_tile.join(z.select("osm_id", "g"), "osm_id").select(
        "osm_id", _covered_area(xs_of("g"), ys_of("g"), F.col("cx"), F.col("cy"), tile_box).alias("a")) \
        .groupBy("osm_id").agg(F.sum("a").alias("built_area"))
    out = z.select("osm_id", G.area("g").alias("zone_area")).join(covered, "osm_id", "left") \
        .withColumn("built_area", F.coalesce("built_area", F.lit(0.0)))
    return out.select("osm_id", "zone_area", "built_area", (F.col("zone_area") - F.col("built_area")).alias("open_area"))


def basin_level_overlay(spark: SparkSession, folder: str, cell: float = 5.0) -> DataFrame:
    """Pieces of level-4 and level-6 basins that overlap, with the area of each piece."""
    from geoloom.plans.basins import basins
    b4 = _boxed(basins(spark, folder, 4).select(F.col("hybas_id").alias("hybas_id_4"), F.col("g").alias("g4")), "g4", "a")
    b6 = _boxed(basins(spark, folder, 6).select(F.col("hybas_id").alias("hybas_id_6"), F.col("g").alias("g6")), "g6", "b")
    pairs = SJ.box_pairs(b4, b6, ["axmin", "aymin", "axmax", "aymax"], ["bxmin", "bymin", "bxmax", "bymax"], cell,
                         strict=True)
    ship_package(spark)
    area = _intersection_area(xs_of("g4"), ys_of("g4"), xs_of("g6"), ys_of("g6"))
    return pairs.select("hybas_id_4", "hybas_id_6", area.alias("area")).where("area > 1e-12")


_CLIP_T = T.StructType([T.StructField("kept_length", T.DoubleType()), T.StructField("kept_parts", T.IntegerType())])


@pandas_udf(_CLIP_T)
def _clip_lines(lx: pd.Series, ly: pd.Series, mx: pd.Series, my: pd.Series) -> pd.DataFrame:
    lens, parts = [], []
    for a, b, c, d in zip(lx, ly, mx, my):
        mask = P.to_polygons(c, d)
        total, runs = 0.0, 0
        for x, y in zip(a, b):
            ln, r = P.clip_line_length(np.column_stack([np.asarray(x, float), np.asarray(y, float)]), mask)
            total += ln
            runs += r
        lens.append(total)
        parts.append(runs)
    return pd.DataFrame({"kept_length": lens, "kept_parts": parts})


def rivers_clip_to_basin(spark: SparkSession, folder: str) -> DataFrame:
    """Rivers inside the largest level-4 basin: length kept and number of separate pieces."""
    from geoloom.plans.raster import largest_level4_basin
    from geoloom.plans.rivers import rivers
    mask = _boxed(largest_level4_basin(spark, folder).select(F.col("g").alias("mg")), "mg", "m")
    r = _boxed(rivers(spark, folder).select("hyriv_id", "g"), "g", "r")
    # the mask is one polygon (a one-row table), so it is broadcast to the river rows
    j = r.crossJoin(F.broadcast(mask)).where(
        (F.col("rxmin") <= F.col("mxmax")) & (F.col("mxmin") <= F.col("rxmax"))
        & (F.col("rymin") <= F.col("mymax")) & (F.col("mymin") <= F.col("rymax")))
    lx = F.transform(F.col("g")["parts"], lambda p: F.transform(p[0], lambda v: v["x"]))
    ly = F.transform(F.col("g")["parts"], lambda p: F.transform(p[0], lambda v: v["y"]))
    ship_package(spark)
    out = j.select("hyriv_id", _clip_lines(lx, ly, xs_of("mg"), ys_of("mg")).alias("c"))
    return out.select("hyriv_id", "c.kept_length", "c.kept_parts").where("kept_length > 0")


@pandas_udf(T.DoubleType())
def _length_within(lx: pd.Series, ly: pd.Series, zx: pd.Series, zy: pd.Series, r: pd.Series) -> pd.Series:
    out = []
    for a, b, c, d, rr in zip(lx, ly, zx, zy, r):
        polys = P.to_polygons(c, d)
        out.append(sum(P.line_length_within(np.column_stack([np.asarray(x, float), np.asarray(y, float)]),
                                            polys, float(rr)) for x, y in zip(a, b)))
    return pd.Series(out, dtype=float)


def roads_by_zone(spark: SparkSession, folder: str, margin: float = 100.0, cell: float = 5000.0) -> DataFrame:
    """Length of each road inside each neighbourhood grown by ``margin`` metres (round corners)."""
    from geoloom.plans.streetmap import roads, zones
    z = _boxed(zones(spark, folder, ["10"]).select(F.col("osm_id").alias("zone_osm_id"), F.col("g").alias("zg")),
               "zg", "z")
    for k in ("zxmin", "zymin"):
        z = z.withColumn(k, F.col(k) - margin)
    for k in ("zxmax", "zymax"):
        z = z.withColumn(k, F.col(k) + margin)
    r = _boxed(roads(spark, folder).select(F.col("osm_id").alias("road_osm_id"), F.col("g").alias("rg")), "rg", "r")
    pairs = SJ.box_pairs(z, r, ["zxmin", "zymin", "zxmax", "zymax"], ["rxmin", "rymin", "rxmax", "rymax"], cell)
    lx = F.transform(F.col("rg")["parts"], lambda p: F.transform(p[0], lambda v: v["x"]))
    ly = F.transform(F.col("rg")["parts"], lambda p: F.transform(p[0], lambda v: v["y"]))
    ship_package(spark)
    kept = _length_within(lx, ly, xs_of("zg"), ys_of("zg"), F.lit(float(margin)))
    return pairs.select("zone_osm_id", "road_osm_id", kept.alias("kept_length")).where("kept_length > 0")


def road_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """City blocks: bounded faces of the noded road network, with area (enclosed islands
    excluded) and the number of edges on the outer ring."""
    from geoloom.plans.streetmap import roads
    segs = SJ.segments_of(roads(spark, folder).select(F.lit(0).alias("network"), "g"), ["network"], "g")
    return line_faces(segs, "network").select("area", "n_edges")


def split_extent_by_roads(spark: SparkSession, folder: str, cell: float = 5000.0) -> DataFrame:
    """Each neighbourhood (admin level 10) cut into faces along the roads crossing it: one row
    per face inside the zone with its area and edge count, numbered from the smallest."""
    from geoloom.plans.streetmap import roads, zones
    z = cut_lineage(_boxed(zones(spark, folder, ["10"]).select(F.col("osm_id").alias("zone_osm_id"), F.col("g").alias("zg")), "zg", "z"))
    r = _boxed(roads(spark, folder).select(F.col("g").alias("rg")), "rg", "r")
    pairs = SJ.box_pairs(z.drop("zg"), r, ["zxmin", "zymin", "zxmax", "zymax"], ["rxmin", "rymin", "rxmax", "rymax"], cell)
    segs = SJ.segments_of(z, ["zone_osm_id"], "zg").unionByName(SJ.segments_of(pairs, ["zone_osm_id"], "rg"))
    f = line_faces(segs, "zone_osm_id").join(z.select("zone_osm_id", "zg"), "zone_osm_id") \
        .where(G.point_intersects_polygon(F.col("cx"), F.col("cy"), F.col("zg")))
    number = F.row_number().over(Window.partitionBy("zone_osm_id").orderBy("area", "cx", "cy"))
    return f.select("zone_osm_id", number.alias("face"), "area", "n_edges")


def building_close_gaps(spark: SparkSession, folder: str, d: float = 6.0, cell: float = 2.0, tile: int = 128) -> DataFrame:
    """Buildings merged into smooth blocks by a morphological closing (grow by ``d`` metres, then
    shrink by ``d``) on a ``cell``-metre grid: one row per block with its cells, area and the
    buildings it holds.

    The grid is closed in tiles of ``tile`` cells a side, each with a margin wide enough for the same result as on the
    whole grid. A cell is labelled with the lowest building id that reaches it. Only what the tiles say about labels
    leaves them: how many cells each has, which of them touch, and which buildings they cover. Blocks are then found
    on the small graph of labels."""
    from geoloom.operators.components import connected_components
    ship_package(spark)
    r = int(d / cell)
    disc = [(i, j) for i in range(-r, r + 1) for j in range(-r, r + 1) if i * i + j * j <= (d / cell) ** 2]
    margin, none = 2 * r + 2, np.iinfo(np.int64).max

    def close(key: tuple, rows: pa.Table) -> pa.Table:
        i0, j0 = (k.as_py() * tile - margin for k in key)
        n = tile + 2 * margin
        own = np.full((n, n), none)
        for b in rows.to_pylist():
            lo = [max(int(np.floor(b[f"b{c}min"] / cell)) - o, 0) for c, o in (("x", i0), ("y", j0))]
            hi = [min(int(np.floor(b[f"b{c}max"] / cell)) - o + 1, n) for c, o in (("x", i0), ("y", j0))]
            if lo[0] < hi[0] and lo[1] < hi[1]:
                held = points_held(b["parts"], *((np.arange(lo[k], hi[k]) + o + 0.5) * cell for k, o in ((0, i0), (1, j0))))
                part = own[lo[1]:hi[1], lo[0]:hi[0]]
                part[held] = np.minimum(part[held], b["bid"])
        grown = spread(own, disc, np.minimum)
        ring = spread(grown < none, [(1, 0), (-1, 0), (0, 1), (0, -1)], np.logical_or) & (grown == none)
        closed = np.minimum(np.where(spread(ring, disc, np.logical_or), none, grown), own)
        inner = slice(margin, margin + tile)
        at, mine = closed[inner, inner], own[inner, inner]
        labels, counts = np.unique(at[at < none], return_counts=True)
        beside = np.hstack([np.stack([at, closed[inner, margin + 1:margin + tile + 1]]).reshape(2, -1), np.stack([at, closed[margin + 1:margin + tile + 1, inner]]).reshape(2, -1)])
        touch = np.unique(beside[:, (beside < none).all(axis=0) & (beside[0] != beside[1])], axis=1)
        covered = np.unique(np.stack([mine, at])[:, mine < none], axis=1)
        return pa.table({"kind": pa.array(["cells"] * len(labels) + ["touch"] * touch.shape[1] + ["covers"] * covered.shape[1], pa.string()),
                         "u": np.concatenate([labels, touch[0], covered[0]]), "v": np.concatenate([labels, touch[1], covered[1]]),
                         "n": np.concatenate([counts, np.zeros(touch.shape[1] + covered.shape[1], np.int64)])})
    b = _boxed(valid_buildings(spark, folder).select(F.col("osm_id").try_cast("bigint").alias("bid"), "g"), "g", "b").where("bid IS NOT NULL")
    tiles = SJ.explode_box_cells(b.select("bid", "g.parts", "bxmin", "bymin", "bxmax", "bymax"), "bxmin", "bymin", "bxmax", "bymax", tile * cell, margin * cell)
    # few bytes make long work here, so partitions are not left to be merged by size
    found = cut_lineage(tiles.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "__ci", "__cj").groupBy("__ci", "__cj")
                        .applyInArrow(close, "kind string, u long, v long, n long"))
    labels = found.where("kind = 'cells'").groupBy("u").agg(F.sum("n").alias("n"))
    blocks = cut_lineage(connected_components(found.where("kind = 'touch'").select("u", "v").distinct(), labels.select("u")))
    members = found.where("kind = 'covers'").join(blocks, F.col("v") == F.col("node")).groupBy("component").agg(F.countDistinct("u").alias("n_buildings"))
    out = labels.join(blocks, F.col("u") == F.col("node")).groupBy("component").agg(F.sum("n").alias("n_cells")).join(members, "component", "left").select(
        F.col("component").alias("block_id"), "n_cells", (F.col("n_cells") * cell * cell).alias("area"),
        F.coalesce("n_buildings", F.lit(0)).alias("n_buildings"))
    return write_table(out, spark, "building_blocks")


def clipped_to_zones(zones: DataFrame, features: DataFrame, cell: float = 5000.0) -> DataFrame:
    """Features (any columns and ``g``) with each zone (``zone_osm_id``, ``g``) that holds a part of them of their own
    dimension: ``g`` becomes that part, and ``size`` its number of points, length or area in metres."""
    ship_package(zones.sparkSession)
    z = zones.where(F.size("g.parts") > 0).select("zone_osm_id", F.col("g.parts").alias("mask"), "g")
    f = features.where(F.size("g.parts") > 0)
    # few bytes make long work here, so pairs are dealt over all tasks
    pairs = cut_lineage(spread_out(SJ.box_pairs(_boxed(z, "g", "z").drop("g"), _boxed(f, "g", "f"), ["zxmin", "zymin", "zxmax", "zymax"],
                                                ["fxmin", "fymin", "fxmax", "fymax"], cell)))
    held = lambda p: F.exists("mask", lambda m: G.point_in_polygon_part(p[0][0]["x"], p[0][0]["y"], m))
    kinds = [(G.PUNTAL, "MULTIPOINT", F.filter("g.parts", held), lambda g: F.size(g["parts"]).cast("double"), 0.0),
             (G.LINEAR, "MULTILINESTRING", lines_within("g.parts", "mask"), G.length, 1e-3),
             (G.POLYGONAL, "MULTIPOLYGON", polygons_within("g.parts", "mask"), G.area, 1e-2)]
    cut = None
    for types, name, parts, size, least in kinds:
        one = pairs.where(F.col("g.type").isin(*types)).withColumn("g", G.make_geom(name, parts)).withColumn("size", size(F.col("g"))) \
            .where(F.col("size") > least).select("zone_osm_id", *f.columns, "size")
        cut = one if cut is None else cut.unionByName(one)
    return cut


def district_map_extracts(spark: SparkSession, folder: str, level: str = "8") -> DataFrame:
    """The street map cut to each district: every point, line and polygon with the part of it that lies in the
    district and that part's size. One extract is written per district."""
    from geoloom.plans.streetmap import accepted, zones
    cut = clipped_to_zones(zones(spark, folder, [level]).select(F.col("osm_id").alias("zone_osm_id"), "g"),
                           accepted(spark, folder).select("osm_id", "layer", "name", "other_tags", "g")) \
        .select("zone_osm_id", "osm_id", "layer", "name", "other_tags", "size", G.to_wkt("g").alias("geom_wkt"))
    # a folder per district; adaptive execution writes a large one in several tasks
    return write_table(cut.withColumn("district", F.col("zone_osm_id")).hint("rebalance", "district"), spark, "district_extracts",
                       partition_by=["district"]).drop("district")


def basins_minus_river_corridors(spark: SparkSession, folder: str, tile: float = 0.25) -> DataFrame:
    """The land of every basin that no corridor of a large river covers, written as polygons with the area removed.

    What bounds the rest is put together from two sides: stretches of the basin's outline outside all corridors,
    and stretches of the corridors' outline inside the basin. Corridors are united tile by tile, so no step holds
    all that cross a basin."""
    from geoloom.plans.basins import basins
    from geoloom.plans.rivers import corridor_segments
    ship_package(spark)
    corridors = corridor_segments(spark, folder)[1].drop("node").distinct()

    def unite(key: tuple, rows: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        x, y = np.array([i, i + 1]) * tile, np.array([j, j + 1]) * tile
        ax, ay, bx, by, radius = (rows[c].to_numpy() for c in ("ax", "ay", "bx", "by", "radius"))
        pieces = P.united_capsules(np.column_stack([ax, ay]), np.column_stack([bx, by]), radius, np.column_stack([x[[0, 1, 1, 0, 0]], y[[0, 0, 1, 1, 0]]]))
        return pa.table({"i": [i], "j": [j], **{c: [pieces[:, k]] for k, c in enumerate(PIECES.names)}})
    # few bytes make long work here, so partitions are not left to be merged by size
    united = spread_out(SJ.explode_box_cells(corridors, "x0", "y0", "x1", "y1", tile), "__ci", "__cj").groupBy("__ci", "__cj").applyInArrow(
        unite, "i long, j long, " + ", ".join(f"{c} array<double>" for c in PIECES.names)).where(F.size("x1") > 0)
    united = cut_lineage(united.select(*PIECES.names, *[((F.col(c) + d) * tile).alias(f"t{c}{d}") for c in "ij" for d in (0, 1)]))
    b = cut_lineage(_boxed(basins(spark, folder).select("hybas_id", "level", "g"), "g", "b"))
    box = ["bxmin", "bymin", "bxmax", "bymax"]
    inner = SJ.box_pairs(b, united, box, ["ti0", "tj0", "ti1", "tj1"], 5.0) \
        .select("hybas_id", turned_within(*PIECES.names, "g.parts").alias("p"))
    near = cut_lineage(inner)
    reached = near.select("hybas_id").distinct()

    sides = SJ.segments_of(b.join(reached, "hybas_id").select("hybas_id", F.struct(G.wound(F.col("g.parts")).alias("parts")).alias("g")), ["hybas_id"], "g")
    own = F.struct(*[F.col(f"__{c}").alias(c) for c in ("ax", "ay", "bx", "by")])
    sides = cut_lineage(sides.select("hybas_id", own.alias("side"), *[f(f"__a{a}", f"__b{a}").alias(f"s{a}{n}") for n, f in ((0, F.least), (1, F.greatest)) for a in "xy"]))
    # few bytes make long work here, so pairs are dealt over all tasks
    met = spread_out(SJ.box_pairs(sides, corridors, ["sx0", "sy0", "sx1", "sy1"], ["x0", "y0", "x1", "y1"], 1.0), "hybas_id", "side")
    beside = cut_lineage(met.select("hybas_id", "side", stretch_in_corridor("side", F.struct("ax", "ay", "bx", "by", "radius")).alias("s"))
                         .where("s.first < s.last").groupBy("hybas_id", "side").agg(F.collect_list("s").alias("taken")))
    whole = F.struct(*[F.array(f"side.{c}").alias(n) for c, n in zip(("ax", "ay", "bx", "by"), PIECES.names)])
    outer = beside.select("hybas_id", outside_stretches("side", "taken").alias("p")) \
        .unionByName(sides.join(beside, ["hybas_id", "side"], "left_anti").select("hybas_id", whole.alias("p")))
    rest = near.unionByName(outer).select("hybas_id", "p.*").groupBy("hybas_id").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in PIECES.names]) \
        .select("hybas_id", G.make_geom("MULTIPOLYGON", polygon_parts(*PIECES.names)).alias("rest"))
    area = G.area("g")
    removed = F.when(F.col("rest").isNotNull(), area - G.area("rest"))
    out = b.join(rest, "hybas_id", "left").select(
        "hybas_id", "level", area.alias("area"), F.when(removed > 1e-12, removed).otherwise(0.0).alias("removed_area"),
        G.to_wkt(F.coalesce("rest", G.make_geom("MULTIPOLYGON", F.col("g.parts")))).alias("geom_wkt"))
    return write_table(out, spark, "basins_without_corridors")
