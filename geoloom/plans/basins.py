"""Drainage-basin jobs: tagging places and records with basins, peaks per basin, and basin
redrawing (densify, snap to a lattice)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.sizing import broadcast_if_small
from geoloom.operators import spatial_join as SJ
from geoloom.plans.gazetteer import places
from geoloom.sources.tables import read_table

BASIN_CELL = 2.0  # degrees; basins span a few degrees, so each covers a handful of cells


def basins(spark: SparkSession, folder: str, level: int | None = None) -> DataFrame:
    b = read_table(spark, folder, "basins")
    if level is not None:
        b = b.where(F.col("level") == level)
    return b.withColumn("g", G.parse_wkt("shape_wkt"))


def place_basin_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every place with the attributes of the lowest-id level-4 basin its point intersects."""
    p = places(spark, folder).select("geonameid", "lon", "lat")
    b = basins(spark, folder, 4).select("hybas_id", "up_area", "pfaf_id", "g")
    pairs = SJ.points_in_polygons(p, "lon", "lat", b, "g", BASIN_CELL)
    best = pairs.groupBy("geonameid").agg(F.min(F.struct("hybas_id", "up_area", "pfaf_id")).alias("b"))
    return p.join(best, "geonameid", "left").select("geonameid", "b.hybas_id", "b.up_area", "b.pfaf_id")


def places_outside_basins(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose point intersects no level-6 basin."""
    p = places(spark, folder).select("geonameid", "lon", "lat")
    b = basins(spark, folder, 6).select("hybas_id", "g")
    inside = SJ.points_in_polygons(p, "lon", "lat", b, "g", BASIN_CELL).select("geonameid")
    return p.join(inside, "geonameid", "left_anti")


def occurrence_basin_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable record paired with each basin (both levels) its point intersects."""
    from geoloom.plans.occurrences import valid_records
    r = valid_records(spark, folder).select("gbifid", "lon", "lat")
    b = basins(spark, folder).select("hybas_id", "level", "g")
    return SJ.points_in_polygons(r, "lon", "lat", b, "g", BASIN_CELL).select("gbifid", "hybas_id", "level")


def basin_top_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest peaks inside each level-6 basin."""
    p = places(spark, folder, F.col("featurecode").isin("MT", "PK")).select("geonameid", "name", "dem",
                                                                                   "lon", "lat")
    b = basins(spark, folder, 6).select("hybas_id", "g")
    pairs = SJ.points_in_polygons(p, "lon", "lat", b, "g", BASIN_CELL)
    w = Window.partitionBy("hybas_id").orderBy(F.col("dem").desc(), F.col("geonameid"))
    return pairs.withColumn("rn", F.row_number().over(w).cast("int")).where("rn <= 3") \
        .select("hybas_id", "rn", "geonameid", "name", "dem")


def place_enrichment(spark: SparkSession, folder: str, max_dist: float = 1.0) -> DataFrame:
    """Continent and FIPS code from the country table, and the level-6 basin holding each place,
    falling back to the nearest basin within ``max_dist`` degrees."""
    p = places(spark, folder).select("geonameid", "countrycode", "lon", "lat")
    ci = read_table(spark, folder, "country_info").select(F.col("iso").alias("countrycode"), "continent", "fips") \
        .dropDuplicates(["countrycode"])
    b = basins(spark, folder, 6).select("hybas_id", "g")
    inside = SJ.points_in_polygons(p.select("geonameid", "lon", "lat"), "lon", "lat", b, "g", BASIN_CELL) \
        .groupBy("geonameid").agg(F.min("hybas_id").alias("hybas_id")).withColumn("basin_distance", F.lit(0.0))
    rest = p.select("geonameid", "lon", "lat").join(inside.select("geonameid"), "geonameid", "left_anti")
    segs = SJ.segments_of(b, ["hybas_id"], "g")
    near = SJ.nearest_within(rest, ["geonameid"], "lon", "lat", segs, max_dist, ["hybas_id"], []) \
        .select("geonameid", "hybas_id", F.col("__d").alias("basin_distance"))
    tagged = inside.unionByName(near)
    return p.join(broadcast_if_small(ci), "countrycode", "left").join(tagged, "geonameid", "left") \
        .select("geonameid", "continent", "fips", "hybas_id", "basin_distance")


def densify_ring(r: Column, max_len: float) -> Column:
    """Split each segment of length L into ceil(L / max_len) equal pieces, keeping the vertices."""
    def pieces(s):
        ln = F.hypot(s["b"]["x"] - s["a"]["x"], s["b"]["y"] - s["a"]["y"])
        n = F.greatest(F.ceil(ln / F.lit(max_len)), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), n - 1), lambda k: G.pt(
            s["a"]["x"] + (s["b"]["x"] - s["a"]["x"]) * k / n, s["a"]["y"] + (s["b"]["y"] - s["a"]["y"]) * k / n))
    body = F.flatten(F.transform(G.segments(r), pieces))
    return F.when(F.size(r) < 2, r).otherwise(F.concat(body, F.slice(r, -1, 1)))


def densify(geom: Column, max_len: float) -> Column:
    return F.struct(geom["type"].alias("type"), F.transform(
        geom["parts"], lambda p: F.transform(p, lambda r: densify_ring(r, max_len))).alias("parts"))


def _max_segment(geom: Column) -> Column:
    segs = F.flatten(F.flatten(F.transform(geom["parts"], lambda p: F.transform(p, G.segments))))
    return F.array_max(F.transform(segs, lambda s: F.hypot(s["b"]["x"] - s["a"]["x"], s["b"]["y"] - s["a"]["y"])))


def basin_densify(spark: SparkSession, folder: str, max_len: float = 0.8) -> DataFrame:
    """Basins with long edges split so no segment exceeds ``max_len`` degrees."""
    b = basins(spark, folder).select("hybas_id", "g").withColumn("d", densify(F.col("g"), max_len))
    return b.select("hybas_id", G.n_points("d").alias("n_points"), _max_segment(F.col("d")).alias("max_segment"),
                    G.area("g").alias("area"))


def snap_ring(r: Column, size: float) -> Column:
    """Round vertices to the lattice (half to even) and drop vertices equal to their predecessor."""
    snapped = F.transform(r, lambda p: G.pt(F.lit(size) * F.bround(p["x"] / F.lit(size), 0),
                                            F.lit(size) * F.bround(p["y"] / F.lit(size), 0)))
    return F.filter(snapped, lambda p, i: (i == 0) | (p != snapped[F.greatest(i - 1, F.lit(0))]))


def snap_to_grid(geom: Column, size: float) -> Column:
    """Snap polygons to a lattice; rings left with < 4 vertices are dropped, and a polygon whose
    shell is dropped disappears."""
    polys = F.transform(geom["parts"], lambda p: F.transform(p, lambda r: snap_ring(r, size)))
    kept = F.filter(polys, lambda p: F.size(p[0]) >= 4)
    kept = F.transform(kept, lambda p: F.filter(p, lambda r: F.size(r) >= 4))
    return F.struct(geom["type"].alias("type"), kept.alias("parts"))


def basin_snap_to_grid(spark: SparkSession, folder: str, max_len: float = 0.8, size: float = 0.4) -> DataFrame:
    """Basins densified, then snapped to a lattice, with polygon count, vertex count and area."""
    b = basins(spark, folder).select("hybas_id", "g")
    s = b.withColumn("s", snap_to_grid(densify(F.col("g"), max_len), size))
    return s.select("hybas_id", F.size("s.parts").cast("int").alias("n_polygons"),
                    G.n_points("s").alias("n_points"), G.area("s").alias("area"))
