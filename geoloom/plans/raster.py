"""Terrain raster jobs: tile loading, point sampling, cell means, masking and zonal statistics.

A raster is a table of pixels keyed by integer (px, py) plus a grid description (origin X0, Y0
and pixel size). Pixel lookups are equi-joins on those keys; zonal statistics join every zone
to the tiles its bounding box meets and test each of their pixel squares exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import geometry as G
from geoloom.functions.cells import squares_met
from geoloom.operators import spatial_join as SJ
from geoloom.sources.tables import read_table
from geoloom.session import cut_lineage, ship_package, spread_out, write_table


def grid_of(tiles: DataFrame) -> DataFrame:
    """One-row grid description: origin (X0 = min upper-left x, Y0 = max upper-left y) and scale."""
    return tiles.agg(F.min("upperleft_x").alias("x0"), F.max("upperleft_y").alias("y0"),
                     F.first("scale_x").alias("sx"), F.first("scale_y").alias("sy"))


def placed_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles with the raster's grid and the column and row (px0, py0) of their upper left pixel in it."""
    tiles = read_table(spark, folder, "dem_tiles")
    at = lambda axis: F.round((F.col(f"upperleft_{axis}") - F.col(f"{axis}0")) / F.col(f"scale_{axis}")).cast("int")
    return tiles.crossJoin(F.broadcast(grid_of(tiles))).withColumns({"px0": at("x"), "py0": at("y")})  # grid is a single row


def pixels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(pixel table, grid): pixels with a value as px, py, x, y (centre), value, filename."""
    tiles = read_table(spark, folder, "dem_tiles")
    grid = grid_of(tiles)
    t = tiles.crossJoin(F.broadcast(grid))  # grid is a single row
    e = t.select("*", F.posexplode("pixels").alias("k", "v")).where(F.col("v") != F.col("nodata"))
    c = F.col("k") % F.col("width")
    r = F.floor(F.col("k") / F.col("width"))
    px = (F.round((F.col("upperleft_x") - F.col("x0")) / F.col("scale_x")) + c).cast("int")
    py = (F.round((F.col("upperleft_y") - F.col("y0")) / F.col("scale_y")) + r).cast("int")
    out = e.select(px.alias("px"), py.alias("py"),
                   (F.col("upperleft_x") + (c + 0.5) * F.col("scale_x")).alias("x"),
                   (F.col("upperleft_y") + (r + 0.5) * F.col("scale_y")).alias("y"),
                   F.col("v").cast("double").alias("value"), "filename")
    return out, grid


def raster_tile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered tiles as a written pixel table (one row per pixel with a value) plus its grid."""
    px, grid = pixels(spark, folder)
    write_table(grid, spark, "dem_grid")
    return write_table(px, spark, "dem_pixels")


def place_elevation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The raster value under every place (NULL for nodata or outside the raster)."""
    from geoloom.plans.gazetteer import places
    px, grid = pixels(spark, folder)
    p = places(spark, folder).select("geonameid", "lon", "lat").crossJoin(F.broadcast(grid))
    p = p.select("geonameid", F.floor((F.col("lon") - F.col("x0")) / F.col("sx")).cast("int").alias("px"),
                 F.floor((F.col("lat") - F.col("y0")) / F.col("sy")).cast("int").alias("py"))
    return p.join(px.select("px", "py", "value"), ["px", "py"], "left").select("geonameid", "px", "py", "value")


def raster_cell_grid(spark: SparkSession, folder: str) -> DataFrame:
    """1-degree cells aligned to the raster corner, each with the mean of the pixels it holds."""
    px, grid = pixels(spark, folder)
    g = px.crossJoin(F.broadcast(grid))
    cells = g.select(F.floor(F.col("x") - F.col("x0")).cast("int").alias("i"),
                     F.floor(F.col("y0") - F.col("y")).cast("int").alias("j"), "value")
    agg = cells.groupBy("i", "j").agg(F.count(F.lit(1)).alias("n_pixels"), F.avg("value").alias("mean_value"))
    all_cells = spark.range(360 * 180).select((F.col("id") % 360).cast("int").alias("i"),
                                              F.floor(F.col("id") / 360).cast("int").alias("j"))
    return all_cells.join(agg, ["i", "j"], "left").select(
        "i", "j", F.coalesce("n_pixels", F.lit(0)).cast("bigint").alias("n_pixels"), "mean_value")


def largest_level4_basin(spark: SparkSession, folder: str) -> DataFrame:
    from geoloom.plans.basins import basins
    b = basins(spark, folder, 4)
    return b.orderBy(F.col("up_area").desc(), F.col("hybas_id")).limit(1)


def raster_mask_by_basin(spark: SparkSession, folder: str) -> DataFrame:
    """Pixels whose centre lies in the largest level-4 basin, with the cropped grid extent."""
    px, grid = pixels(spark, folder)
    cut = largest_level4_basin(spark, folder).select("g", *[v.alias(k) for k, v in G.bbox("g").items()])
    in_box = F.col("x").between(F.col("xmin"), F.col("xmax")) & F.col("y").between(F.col("ymin"), F.col("ymax"))
    inside = px.crossJoin(F.broadcast(cut)).where(F.when(in_box, G.point_intersects_polygon("x", "y", F.col("g")))) \
        .crossJoin(F.broadcast(grid))
    half_x, half_y = F.abs(F.col("sx")) / 2, F.abs(F.col("sy")) / 2
    kept = inside.select("px", "py", "value", (F.col("x") - half_x).alias("a"), (F.col("y") - half_y).alias("b"),
                         (F.col("x") + half_x).alias("c"), (F.col("y") + half_y).alias("d"))
    ext = kept.agg(F.min("a").alias("crop_xmin"), F.min("b").alias("crop_ymin"), F.max("c").alias("crop_xmax"),
                   F.max("d").alias("crop_ymax"))
    return kept.drop("a", "b", "c", "d").crossJoin(F.broadcast(ext))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _values_under(parts: pa.Array, filled: pa.Array, values: pa.Array, width: pa.Array, px0: pa.Array, py0: pa.Array,
                  x0: pa.Array, y0: pa.Array, ax: pa.Array, ay: pa.Array) -> pa.Array:
    """Values of a tile's pixels whose closed squares meet the shape."""
    out = []
    for shape, area, v, w, i, j, left, top, dx, dy in zip(parts.to_pylist(), filled.to_pylist(), values, *(c.to_pylist() for c in (width, px0, py0, x0, y0, ax, ay))):
        tile = v.values.to_numpy(zero_copy_only=False).astype(float).reshape(-1, w)
        x, y = left + np.arange(i, i + w) * dx, top - np.arange(j, j + len(tile)) * dy
        under = tile[squares_met(shape, area, x, x + dx, y - dy, y)]
        out.append(under[~np.isnan(under)])
    return pa.array(out, pa.list_(pa.float64()))


def terrain_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The terrain as whole tiles: px0, py0, width, and ``values`` row by row, NULL where there is none."""
    return placed_tiles(spark, folder).select("px0", "py0", "width", F.transform(
        "pixels", lambda v: F.when(v != F.col("nodata"), v.cast("double"))).alias("values"))


def zonal_stats(spark: SparkSession, folder: str, zones: DataFrame, key: str, tiles: DataFrame | None = None) -> DataFrame:
    """Per zone (``key``, geometry ``g``): pixel_count, mean, min, max, population std of the
    pixels whose closed square meets the zone. Zones with no pixel keep a row with count 0.

    ``tiles`` (px0, py0, width, values), a stored table, replace the terrain's own. Zones meet tiles first and only then pixels, so
    the work follows the pixels that exist, not those that a zone's bounding box could hold."""
    ship_package(spark)
    grid = grid_of(read_table(spark, folder, "dem_tiles")).select("x0", "y0", F.abs("sx").alias("ax"), F.abs("sy").alias("ay"))
    tiles = cut_lineage(terrain_tiles(spark, folder)) if tiles is None else tiles
    tiles = tiles.where("width > 0 AND size(values) > 0").withColumn("tile", F.monotonically_increasing_id()).crossJoin(F.broadcast(grid))  # grid is a single row
    edge = lambda c, n, step: F.col(c) + n * F.col(step)
    rows = F.size("values") / F.col("width")
    # a little wider than the tile, so that rounding hides no pixel that a zone only touches
    boxes = tiles.select("tile", edge("x0", F.col("px0") - 0.01, "ax").alias("tx0"), edge("x0", F.col("px0") + F.col("width") + 0.01, "ax").alias("tx1"),
                         edge("y0", -F.col("py0") - rows - 0.01, "ay").alias("ty0"), edge("y0", 0.01 - F.col("py0"), "ay").alias("ty1"))
    zones = cut_lineage(SJ.with_bbox(zones.select(key, "g"), "g"))  # shapes are read from text once
    z = zones.where("__bxmin IS NOT NULL")
    box = [f"__b{k}" for k in ("xmin", "ymin", "xmax", "ymax")]
    side = boxes.agg(F.max(F.greatest(F.col("tx1") - F.col("tx0"), F.col("ty1") - F.col("ty0")))).first()[0] or 1.0
    pairs = SJ.box_pairs(z, boxes, box, ["tx0", "ty0", "tx1", "ty1"], SJ.auto_cell_size(z, *box, side)) \
        .select(key, "tile", F.col("g.parts").alias("parts"), F.col("g.type").isin(*G.POLYGONAL).alias("filled"))
    # few bytes make long work here, so partitions are not left to be merged by size
    met = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tile").join(tiles, "tile")
    stats = met.select(key, F.explode(_values_under("parts", "filled", "values", "width", "px0", "py0", "x0", "y0", "ax", "ay")).alias("value")) \
        .groupBy(key).agg(F.count(F.lit(1)).alias("pixel_count"), F.avg("value").alias("mean"),
                          F.min("value").alias("dem_min"), F.max("value").alias("dem_max"), F.stddev_pop("value").alias("dem_std"))
    return zones.select(key).join(stats, key, "left").select(
        key, F.coalesce("pixel_count", F.lit(0)).alias("pixel_count"),
        F.bround("mean", 0).cast("int").alias("dem_mean"), "dem_min", "dem_max", "dem_std")


def basin_terrain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Terrain statistics under every basin, written back as basin columns."""
    from geoloom.plans.basins import basins
    b = basins(spark, folder)
    st = zonal_stats(spark, folder, b.select("hybas_id", "g"), "hybas_id")
    out = b.drop("g").join(st, "hybas_id", "left")
    stored = write_table(out, spark, "basins_with_terrain")
    return stored.select("hybas_id", "level", "pixel_count", "dem_mean", "dem_min", "dem_max", "dem_std")


def river_terrain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Terrain statistics under every river line, written back as river columns."""
    from geoloom.plans.rivers import rivers
    st = zonal_stats(spark, folder, rivers(spark, folder).select("hyriv_id", "g"), "hyriv_id")
    stored = write_table(read_table(spark, folder, "rivers").join(st, "hyriv_id", "left"), spark, "rivers_with_terrain")
    return stored.select("hyriv_id", "pixel_count", "dem_mean", "dem_min", "dem_max")


#: a pixel's neighbours as (column, row) steps, and their weights in the west-east and north-south slope
_SLOPE = [(-1, -1, -1, -1), (0, -1, 0, -2), (1, -1, 1, -1), (-1, 0, -2, 0), (1, 0, 2, 0), (-1, 1, -1, 1), (0, 1, 0, 2), (1, 1, 1, 1)]


def _facing(framed: np.ndarray) -> np.ndarray:
    """Compass direction that each inner pixel's slope faces; NaN if flat or if a pixel of the nine has no value."""
    h, w = framed.shape[0] - 2, framed.shape[1] - 2
    east, south = np.zeros((h, w)), np.zeros((h, w))
    for i, j, x, y in _SLOPE:
        v = framed[1 + j:1 + j + h, 1 + i:1 + i + w]
        east, south = east + x * v, south + y * v
    angle = np.degrees(np.arctan2(-east, south)) % 360
    known = ~np.isnan(framed[1:-1, 1:-1]) & ~np.isnan(east + south) & ((east != 0) | (south != 0))
    return np.where(known, np.where(angle == 360, 0.0, angle), np.nan)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _aspects(pixels: pa.Array, width: pa.Array, nodata: pa.Array, border: pa.Array) -> pa.Array:
    """Aspects of a tile's pixels, given the pixels around it as (a, b, v): a row, column or corner of the tile that is
    a columns and b rows of tiles before it."""
    at = {0: slice(1, -1), 1: slice(0, 1), -1: slice(-1, None)}
    out = []
    for values, w, none, around in zip(pixels, width.to_pylist(), nodata.to_pylist(), border.to_pylist()):
        tile = values.values.to_numpy(zero_copy_only=False).astype(float).reshape(-1, w)
        framed = np.full((tile.shape[0] + 2, w + 2), np.nan)
        framed[1:-1, 1:-1] = np.where(tile == none, np.nan, tile)
        for p in around or []:
            side, v = framed[at[p["b"]], at[p["a"]]], np.array(p["v"], float)
            side[:] = np.where(v == none, np.nan, v).reshape(side.shape)
        out.append(_facing(framed).ravel())
    return pa.array(out, pa.list_(pa.float64()), from_pandas=True)


def aspect_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The compass direction that the slope at each terrain pixel faces, NULL where flat or unknown, as whole tiles
    (px0, py0, width, values).

    Tiles stay whole: each sends only its outer pixels to the tiles beside it, which must have its size and
    stand on a common grid."""
    ship_package(spark)
    t = placed_tiles(spark, folder)
    w, h, tx, ty = F.col("width"), F.col("height"), F.floor(F.col("px0") / F.col("width")), F.floor(F.col("py0") / F.col("height"))
    own = F.struct("px0", "py0", "width", "nodata", "pixels")

    def sent(a: int, b: int) -> Column:
        """What the tile that is a columns and b rows of tiles further gets to see."""
        column, row = w - 1 if a > 0 else F.lit(0), h - 1 if b > 0 else F.lit(0)
        v = F.transform(F.sequence(F.lit(0), h - 1), lambda j: F.get("pixels", j * w + column)) if a and not b \
            else F.slice("pixels", row * w + (column if a else 0) + 1, F.lit(1) if a else w)
        return F.struct((tx + a).alias("tx"), (ty + b).alias("ty"), F.lit(None).alias("own"), F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), v.alias("v")).alias("side"))
    kept = F.struct(tx.alias("tx"), ty.alias("ty"), own.alias("own"), F.lit(None).alias("side"))
    met = t.select(F.inline(F.array(kept, *[sent(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b])))
    # few bytes make long work here, so partitions are not left to be merged by size
    framed = spread_out(met, "tx", "ty").groupBy("tx", "ty").agg(F.first("own", ignorenulls=True).alias("own"), F.collect_list("side").alias("border"))
    return framed.where("own IS NOT NULL").select("own.px0", "own.py0", "own.width", _aspects("own.pixels", "own.width", "own.nodata", "border").alias("values"))


def terrain_aspect(spark: SparkSession, folder: str, tiles: DataFrame | None = None) -> DataFrame:
    """(px, py, value): the aspects of ``aspect_tiles`` with a row for each pixel."""
    w = F.col("width")
    tiles = aspect_tiles(spark, folder) if tiles is None else tiles
    return tiles.select("px0", "py0", "width", F.posexplode("values").alias("k", "value")) \
        .select((F.col("px0") + F.col("k") % w).cast("int").alias("px"), (F.col("py0") + F.floor(F.col("k") / w)).cast("int").alias("py"), "value")


def basin_terrain_aspect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean direction that the slopes under every basin face, written back as a basin column.

    The aspect of each pixel is written as a raster of its own."""
    from geoloom.plans.basins import basins
    tiles = cut_lineage(aspect_tiles(spark, folder))
    write_table(terrain_aspect(spark, folder, tiles), spark, "terrain_aspect")
    b = basins(spark, folder)
    mean = zonal_stats(spark, folder, b.select("hybas_id", "g"), "hybas_id", tiles) \
        .select("hybas_id", "pixel_count", F.col("dem_mean").alias("aspect_mean"))
    return write_table(b.drop("g").join(mean, "hybas_id"), spark, "basins_with_aspect").select("hybas_id", "level", "pixel_count", "aspect_mean")


def _bspline(t: Column) -> Column:
    """Cubic B-spline kernel (support |t| < 2)."""
    a = F.abs(t)
    return (F.when(a < 1, (F.lit(4.0) - 6 * a * a + 3 * a * a * a) / 6)
            .when(a < 2, F.pow(2 - a, 3) / 6).otherwise(F.lit(0.0)))


def _resample(px: DataFrame, factor: float) -> DataFrame:
    """Weighted cubic B-spline resampling of (px, py, value) onto a grid ``factor`` times coarser
    (factor > 1) or finer (factor < 1). Every source pixel spreads to the target pixels within
    two kernel widths; each target is the normalised weighted sum."""
    width = max(1.0, factor)

    def taps(c: str):
        centre = (F.col(c) + 0.5) / factor - 0.5
        return F.sequence(F.floor(centre - 2 * width / factor - 1).cast("int"),
                          F.ceil(centre + 2 * width / factor + 1).cast("int"))
    e = px.select(F.col("px").alias("sx"), F.col("py").alias("sy"), "value") \
        .withColumn("tx", F.explode(taps("sx"))).withColumn("ty", F.explode(taps("sy")))
    # distance in target pixel units between source and target centres, scaled by the kernel width
    dx = ((F.col("sx") + 0.5) / factor - (F.col("tx") + 0.5)) * (factor / width)
    dy = ((F.col("sy") + 0.5) / factor - (F.col("ty") + 0.5)) * (factor / width)
    w = _bspline(dx) * _bspline(dy)
    return e.withColumn("w", w).where("w > 0").groupBy(F.col("tx").alias("px"), F.col("ty").alias("py")) \
        .agg((F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("value"))


def raster_resample_smooth(spark: SparkSession, folder: str, factor: int = 2) -> DataFrame:
    """Terrain smoothed by cubic-spline resampling to a grid ``factor`` times coarser and back;
    one row per original pixel with its value and the smoothed value."""
    px, _ = pixels(spark, folder)
    src = px.select("px", "py", "value")
    coarse = _resample(src, float(factor))
    back = _resample(coarse, 1.0 / factor).withColumnRenamed("value", "smoothed")
    return src.join(back, ["px", "py"], "left")


CONTOUR_LEVELS = [-500.0, 0.0, 250.0, 500.0, 1000.0, 1500.0, 2000.0, 3000.0, 4000.0, 6000.0, 9000.0]


def terrain_contour_bands(spark: SparkSession, folder: str, levels=None) -> DataFrame:
    """Terrain cut into bands between fixed levels, each band split into edge-connected blocks of pixels: one row
    per block with its bounds, pixel count, area, bounding box and outline.

    A side that two pixels of a block share counts twice and drops out, so only outlines are gathered."""
    from geoloom.functions.rings import polygon_parts
    from geoloom.operators.components import connected_components
    ship_package(spark)
    levels = levels or CONTOUR_LEVELS
    px, grid = pixels(spark, folder)
    lv = F.array(*[F.lit(v) for v in levels])
    band = F.size(F.filter(lv, lambda v: v <= F.col("value")))
    p = px.select("px", "py", "x", "y", "value", band.alias("band")).withColumn(
        "u", F.shiftleft(F.col("px").cast("bigint"), 31) + F.col("py"))
    right = p.select((F.col("px") - 1).alias("px"), "py", "band", F.col("u").alias("v"))
    down = p.select("px", (F.col("py") - 1).alias("py"), "band", F.col("u").alias("v"))
    edges = p.join(right, ["px", "py", "band"]).select("u", "v").unionByName(
        p.join(down, ["px", "py", "band"]).select("u", "v"))
    comp = connected_components(edges, p.select("u"))
    lab = cut_lineage(p.join(comp.withColumnRenamed("node", "u"), "u").crossJoin(F.broadcast(grid)))
    x, y = (lambda i: F.col("x0") + i * F.col("sx")), (lambda j: F.col("y0") + j * F.col("sy"))
    # a pixel's corners counter-clockwise from the upper left one, as column and row of the grid
    corners = [(F.col("px") + i, F.col("py") + j) for i, j in ((0, 0), (0, 1), (1, 1), (1, 0), (0, 0))]
    sides = F.array(*[F.struct(F.least(F.struct(*a), F.struct(*b)).alias("from"), F.greatest(F.struct(*a), F.struct(*b)).alias("to"), F.struct(
        x(a[0]).alias("x1"), y(a[1]).alias("y1"), x(b[0]).alias("x2"), y(b[1]).alias("y2")).alias("s")) for a, b in zip(corners, corners[1:])])
    ends = ("x1", "y1", "x2", "y2")
    outline = lab.select("component", F.explode(sides).alias("e")).groupBy("component", "e.from", "e.to") \
        .agg(F.count(F.lit(1)).alias("n"), F.first("e.s").alias("s")).where("n = 1") \
        .groupBy("component").agg(*[F.collect_list(F.col("s").getField(c)).alias(c) for c in ends]) \
        .select("component", G.to_wkt(G.make_geom("MULTIPOLYGON", polygon_parts(*ends))).alias("geom_wkt"))
    pa = F.abs(F.col("sx") * F.col("sy"))
    lo = F.element_at(F.array(F.lit(None).cast("double"), *[F.lit(v) for v in levels]), F.col("band") + 1)
    hi = F.element_at(F.array(*[F.lit(v) for v in levels], F.lit(None).cast("double")), F.col("band") + 1)
    blocks = lab.groupBy("band", "component").agg(
        F.first(lo).alias("lower"), F.first(hi).alias("upper"), F.count(F.lit(1)).alias("n_pixels"),
        F.sum(pa).alias("area"), F.min("x").alias("cx_min"), F.max("x").alias("cx_max"),
        F.min("y").alias("cy_min"), F.max("y").alias("cy_max"))
    return write_table(blocks.join(outline, "component").select(
        F.col("component").alias("block_id"), "lower", "upper", "n_pixels", "area", "cx_min", "cy_min", "cx_max", "cy_max", "geom_wkt"), spark, "contour_bands")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what two raster jobs return.
# ---------------------------------------------------------------------------------------------

_PIXELS_SQL = """
WITH o AS (SELECT min(upperleft_x) AS x0, max(upperleft_y) AS y0 FROM dem_tiles),
e AS (SELECT t.*, o.x0, o.y0, unnest(range(0, width * height)) AS k FROM dem_tiles t, o),
v AS (SELECT *, pixels[k + 1] AS v FROM e)
SELECT CAST(round((upperleft_x - x0) / scale_x) + k % width AS INTEGER) AS px,
       CAST(round((upperleft_y - y0) / scale_y) + k // width AS INTEGER) AS py,
       upperleft_x + (k % width + 0.5) * scale_x AS x, upperleft_y + (k // width + 0.5) * scale_y AS y,
       CAST(v AS DOUBLE) AS value, filename
FROM v WHERE v <> nodata
"""

RASTER_TILE_LOAD_SQL = _PIXELS_SQL

PLACE_ELEVATION_SAMPLE_SQL = f"""
WITH px AS ({_PIXELS_SQL}),
o AS (SELECT min(upperleft_x) AS x0, max(upperleft_y) AS y0, any_value(scale_x) AS sx, any_value(scale_y) AS sy
      FROM dem_tiles),
p AS (SELECT DISTINCT geonameid, CAST(floor((lon - x0) / sx) AS INTEGER) AS px,
             CAST(floor((lat - y0) / sy) AS INTEGER) AS py FROM gazetteer, o)
SELECT p.geonameid, p.px, p.py, px.value FROM p LEFT JOIN px USING (px, py)
"""
