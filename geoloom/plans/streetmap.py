"""Street-map jobs: decoding the stacked layers, tags, measures, projections and exports.

The delivered table stacks three layers (``points``, ``lines``, ``multipolygons``) with geometry
as WKT in web Mercator metres and tags as tag-store text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions import tags as TG
from geoloom.operators import spatial_join as SJ
from geoloom.sources.tables import read_table
from geoloom.session import cut_lineage, spread_out, write_table

ATTRS = ["name", "highway", "building", "admin_level"]
ZONE_CELL = 5000.0  # metres; administrative areas span a few kilometres, so each covers a few cells


def _distinct_rows(spark: SparkSession, folder: str, where: Column | None) -> DataFrame:
    raw = read_table(spark, folder, "map_features")
    # few bytes make long work here, so partitions are not left to be merged by size
    return spread_out(raw if where is None else raw.where(where), "osm_id", "layer").dropDuplicates(["osm_id", "layer"])


def _described(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", G.reject_reason("geom_wkt", "g")).withColumn("tags", TG.parse_tags("other_tags"))


def features(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """Distinct features (one per osm_id and layer) with ``g`` (geometry), ``reason`` and ``tags``.

    ``where`` may use the table's own columns; it is applied in the scan."""
    return _described(_distinct_rows(spark, folder, where).withColumn("g", G.parse_wkt("geom_wkt")))


def accepted(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """Features whose geometry can be used; it is decoded once, whatever filters follow."""
    return _described(G.decoded_once(_distinct_rows(spark, folder, where), "geom_wkt")).where(F.col("reason").isNull())


def _osm_int(c="osm_id"):
    return F.col(c).try_cast("bigint")


def map_layer_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded layers with tag maps and SRID 3857; unusable geometries go to a reject table."""
    f = features(spark, folder)
    write_table(f.where(F.col("reason").isNotNull()).select("osm_id", "layer", "geom_wkt", "reason"),
                spark, "map_rejects")
    b = G.bbox("g")
    out = f.where(F.col("reason").isNull()).select(
        "osm_id", "layer", F.col("g.type").alias("geom_type"), G.n_points("g").alias("n_points"),
        *[v.alias(k) for k, v in b.items()], "tags", *ATTRS, F.lit(3857).alias("srid"), "g")
    stored = write_table(out, spark, "map_layers", partition_by=["layer"])
    return stored.select("osm_id", "layer", "geom_type", "n_points", "xmin", "ymin", "xmax", "ymax", "tags", *ATTRS)


def layer_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box and feature count of each layer (accepted, non-empty geometries); a layer without any keeps
    its row."""
    a = features(spark, folder).withColumn("g", F.when(F.col("reason").isNull() & (F.size("g.parts") > 0), F.col("g")))
    b = G.bbox("g")
    per = a.select("layer", "g.type", *[v.alias(k) for k, v in b.items()])
    return per.groupBy("layer").agg(F.count("type").alias("n_features"), F.min("xmin").alias("xmin"),
                                    F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"),
                                    F.max("ymax").alias("ymax"))


def map_feature_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked layers as one relation with repeated rows removed."""
    return read_table(spark, folder, "map_features").distinct()


def tag_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag key with the number of features carrying it."""
    f = features(spark, folder)
    return f.select(F.explode(F.map_keys("tags")).alias("tag_key")).groupBy("tag_key") \
        .agg(F.count(F.lit(1)).alias("n_features"))


TAG_VALUE_KEYS = ["amenity", "brand", "building:levels", "maxspeed"]


def tag_value_counts(spark: SparkSession, folder: str, keys=None) -> DataFrame:
    """Value counts for chosen tag keys."""
    keys = keys or TAG_VALUE_KEYS
    f = features(spark, folder)
    kv = f.select(F.explode(F.map_filter("tags", lambda k, v: k.isin(*keys))).alias("tag_key", "tag_value"))
    return kv.groupBy("tag_key", "tag_value").agg(F.count(F.lit(1)).alias("n_features"))


def building_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number building height from 'height', else from 'building:levels'."""
    f = features(spark, folder, (F.col("layer") == "multipolygons") & F.col("building").isNotNull())
    h = F.coalesce(TG.whole_number(F.col("tags")["height"]), TG.whole_number(F.col("tags")["building:levels"]))
    return f.select("osm_id", h.alias("height_m"))


def feature_tags_json(spark: SparkSession, folder: str) -> DataFrame:
    """Tags as a JSON object and as canonical tag text."""
    f = features(spark, folder, F.col("other_tags").isNotNull())
    return f.select("osm_id", "layer", TG.tags_json("tags").alias("tags_json"),
                    TG.format_tags("tags").alias("tags_text"))


def feature_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Area, length, centroid, vertex count, type and closure of every non-empty feature."""
    a = accepted(spark, folder).where(F.size("g.parts") > 0)
    c = G.centroid("g")
    first = F.element_at(F.element_at(F.col("g.parts"), 1), 1)
    closed = F.col("g.type").isin(*G.LINEAR) & (F.element_at(first, 1) == F.element_at(first, -1))
    return a.select("osm_id", "layer", F.col("g.type").alias("geom_type"), G.n_points("g").alias("n_points"),
                    G.area("g").alias("area"), G.length("g").alias("length"), c["cx"].alias("cx"),
                    c["cy"].alias("cy"), closed.alias("is_closed"))


def lonlat_features(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted features with ``g`` reprojected to longitude/latitude (SRID 4326)."""
    return accepted(spark, folder).withColumn("g", G.map_vertices("g", G.mercator_to_lonlat))


def reproject_map_features(spark: SparkSession, folder: str) -> DataFrame:
    """Geometries reprojected from web Mercator to longitude/latitude, written with SRID 4326."""
    a = lonlat_features(spark, folder)
    b = G.bbox("g")
    out = a.select("osm_id", "layer", G.n_points("g").alias("n_points"), b["xmin"].alias("lon_min"),
                   b["ymin"].alias("lat_min"), b["xmax"].alias("lon_max"), b["ymax"].alias("lat_max"),
                   F.lit(4326).alias("srid"), "g")
    return write_table(out, spark, "map_layers_4326").drop("srid", "g")


def roads(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder, (F.col("layer") == "lines") & F.col("highway").isNotNull())


def road_bearings(spark: SparkSession, folder: str) -> DataFrame:
    """Compass direction of each road from its first to its last vertex."""
    r = roads(spark, folder)
    v = G.all_vertices("g")
    s, e = F.try_element_at(v, F.lit(1)), F.try_element_at(v, F.lit(-1))
    return r.select("osm_id", "highway", G.bearing(s["x"], s["y"], e["x"], e["y"]).alias("bearing"))


def zones(spark: SparkSession, folder: str, levels=None) -> DataFrame:
    z = accepted(spark, folder, (F.col("layer") == "multipolygons") & F.col("admin_level").isNotNull())
    return z.where(F.col("admin_level").isin(*levels)) if levels else z


def zone_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Shell of each administrative polygon as a closed line with its perimeter."""
    z = zones(spark, folder)
    p = z.select("osm_id", F.posexplode("g.parts").alias("i", "rings"))
    shell = F.col("rings")[0]
    return p.select("osm_id", (F.col("i") + 1).cast("int").alias("polygon"), F.size(shell).alias("n_points"),
                    G.ring_length(shell).alias("perimeter"))


def _svg_num(c):
    return F.format_string("%.2f", c)


def zone_svg_export(spark: SparkSession, folder: str) -> DataFrame:
    """One SVG drawing per administrative zone, sized to its bounds, y negated; one file per zone."""
    z = zones(spark, folder).where(F.size("g.parts") > 0)
    b = G.bbox("g")

    def ring_path(r):
        pts = F.transform(r, lambda p: F.concat(_svg_num(p["x"]), F.lit(" "), _svg_num(-p["y"])))
        return F.concat(F.lit("M "), F.array_join(F.slice(pts, 1, 1), ""), F.lit(" L "),
                        F.array_join(F.slice(pts, 2, F.size(pts) - 1), " L "), F.lit(" Z"))
    path = F.array_join(F.flatten(F.transform("g.parts", lambda p: F.transform(p, ring_path))), " ")
    vb = F.concat_ws(" ", _svg_num(b["xmin"]), _svg_num(-b["ymax"]), _svg_num(b["xmax"] - b["xmin"]),
                     _svg_num(b["ymax"] - b["ymin"]))
    out = z.select("osm_id", vb.alias("view_box"), path.alias("path"))
    svg = F.concat(F.lit('<svg xmlns="http://www.w3.org/2000/svg" viewBox="'), F.col("view_box"),
                   F.lit('"><path d="'), F.col("path"), F.lit('" fill-rule="evenodd"/></svg>'))
    out = out.withColumn("svg", svg)
    from geoloom.sources.jsonout import write_json_lines
    write_json_lines(out.withColumn("zone", F.regexp_replace("osm_id", r"[^A-Za-z0-9_-]", "_")), spark,
                     "zone_svg", "svg", partition_by=["zone"])
    return out


def amenities(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder, F.col("layer") == "points").where(
        F.map_contains_key("tags", "amenity") & (F.size("g.parts") > 0))


MAP_WINDOW = (-20.0, 30.0, 40.0, 70.0)


def amenity_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Amenity points inside a lon/lat window as GeoJSON features, written one per line."""
    xmin, ymin, xmax, ymax = MAP_WINDOW
    a = amenities(spark, folder).withColumn("g", G.map_vertices("g", G.mercator_to_lonlat))
    p = F.col("g.parts")[0][0][0]
    a = a.withColumn("lon", p["x"]).withColumn("lat", p["y"]) \
        .where(F.col("lon").between(xmin, xmax) & F.col("lat").between(ymin, ymax))
    feat = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col("osm_id").alias("id"),
        F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")).alias("geometry"),
        F.struct(F.col("name").alias("name"), F.col("tags").alias("tags")).alias("properties")),
        {"ignoreNullFields": "false"})
    out = a.select("osm_id", feat.alias("feature"))
    from geoloom.sources.jsonout import write_json_lines
    write_json_lines(out, spark, "amenities_geojson", "feature")
    return out


def amenity_marker_sizes(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Repeatable random marker size in [0.1, 1.0] and colour in [0, 1] per amenity point."""
    from geoloom.plans.occurrences import hash_uniform
    a = features(spark, folder).where((F.col("layer") == "points") & F.map_contains_key("tags", "amenity"))
    a = a.select("osm_id").distinct()
    return a.select("osm_id", F.round(F.lit(0.1) + hash_uniform("osm_id", seed) * 0.9, 2).alias("marker_size"),
                    F.round(hash_uniform("osm_id", seed + 1), 2).alias("marker_color"))


def _points_xy(df: DataFrame) -> DataFrame:
    p = F.col("g.parts")[0][0][0]
    return df.withColumn("px", p["x"]).withColumn("py", p["y"])


def zone_amenity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Amenities and places of worship inside each administrative zone, written as zone columns."""
    z = zones(spark, folder).select(F.col("osm_id").alias("zone_id"), "admin_level", "name", "g")
    a = _points_xy(amenities(spark, folder)).select(
        F.col("osm_id").alias("pid"), "px", "py", (F.col("tags")["amenity"] == "place_of_worship").alias("w"))
    pairs = SJ.points_in_polygons(a, "px", "py", z.select("zone_id", F.col("admin_level").alias("lvl"), "g"), "g",
                                  ZONE_CELL)
    counts = pairs.groupBy("zone_id", "lvl").agg(F.countDistinct("pid").alias("amenity_count"),
                                                 F.countDistinct(F.when(F.col("w"), F.col("pid"))).alias("worship_count"))
    counts = counts.withColumnRenamed("lvl", "admin_level")
    out = z.drop("g").join(counts, ["zone_id", "admin_level"], "left").select(
        F.col("zone_id").alias("osm_id"), "admin_level", "name",
        F.coalesce("amenity_count", F.lit(0)).alias("amenity_count"),
        F.coalesce("worship_count", F.lit(0)).alias("worship_count"))
    return write_table(out, spark, "zone_amenity_counts")


def zone_brand_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone, a JSON list of {brand: count} of points inside it, most frequent first."""
    z = zones(spark, folder).select(F.col("osm_id").alias("zone_id"), "admin_level", "g")
    pts = _points_xy(accepted(spark, folder).where((F.col("layer") == "points") & (F.size("g.parts") > 0)))
    pts = pts.select(F.col("osm_id").alias("pid"), "px", "py", F.col("tags")["brand"].alias("brand")) \
        .where(F.col("brand").isNotNull() & (F.col("brand") != ""))
    pairs = SJ.points_in_polygons(pts, "px", "py", z.withColumnRenamed("admin_level", "lvl"), "g", ZONE_CELL)
    counts = pairs.groupBy("zone_id", "lvl", "brand").agg(F.countDistinct("pid").alias("n"))
    entry = F.struct((-F.col("n")).alias("k"), F.col("brand").alias("b"),
                     F.to_json(F.create_map(F.col("brand"), F.col("n").cast("string"))).alias("j"))
    hist = counts.groupBy("zone_id", "lvl").agg(F.concat(F.lit("["), F.array_join(F.transform(
        F.array_sort(F.collect_list(entry)), lambda e: e["j"]), ","), F.lit("]")).alias("brands"))
    hist = hist.withColumnRenamed("lvl", "admin_level")
    return z.drop("g").join(hist, ["zone_id", "admin_level"], "left").select(
        F.col("zone_id").alias("osm_id"), "admin_level", "brands")


def zone_feature_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Per district (admin level 8), a GeoJSON FeatureCollection of its amenities carrying an
    encyclopedia tag, written as one file per zone under a file-system-safe name."""
    z = zones(spark, folder, ["8"]).select(F.col("osm_id").alias("zone_id"), "g")
    a = _points_xy(amenities(spark, folder).where(F.lower("other_tags").contains("wikipedia")))
    a = a.select(F.col("osm_id").alias("pid"), "px", "py", "name", "other_tags")
    pairs = SJ.points_in_polygons(a, "px", "py", z, "g", ZONE_CELL).dropDuplicates(["zone_id", "pid"])
    ll = G.mercator_to_lonlat(F.struct(F.col("px").alias("x"), F.col("py").alias("y")))
    feat = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col("pid").alias("id"),
        F.struct(F.lit("Point").alias("type"), F.array(ll["x"], ll["y"]).alias("coordinates")).alias("geometry"),
        F.struct("name", "other_tags").alias("properties")), {"ignoreNullFields": "false"})
    per = pairs.select("zone_id", "pid", feat.alias("f"))
    coll = per.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("feature_count"),
        F.concat(F.lit('{"type":"FeatureCollection","features":['),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pid", "f"))), lambda e: e["f"]), ","),
                 F.lit("]}")).alias("collection"))
    out = coll.select(F.col("zone_id").alias("osm_id"), "feature_count", "collection")
    from geoloom.sources.jsonout import write_json_lines
    write_json_lines(out.withColumn("zone", F.regexp_replace("osm_id", r"[^A-Za-z0-9_-]", "_")), spark,
                     "zone_collections", "collection", partition_by=["zone"])
    return out


def buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, non-empty building outlines (validity filtering is applied by callers that need it)."""
    return accepted(spark, folder, (F.col("layer") == "multipolygons") & F.col("building").isNotNull()) \
        .where(F.size("g.parts") > 0)


def building_zone_by_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Each building with the neighbourhood (admin level 10) containing its area centroid."""
    from geoloom.plans.overlay import valid_buildings
    b = valid_buildings(spark, folder)
    c = G.centroid("g")
    # stored, as the search and the last join both read it
    bc = cut_lineage(b.select(F.col("osm_id").alias("bid"), c["cx"].alias("cx"), c["cy"].alias("cy")))
    z = zones(spark, folder, ["10"]).select(F.col("osm_id").alias("zone_id"), "g")
    pairs = SJ.points_in_polygons(bc, "cx", "cy", z, "g", ZONE_CELL)
    best = pairs.groupBy("bid").agg(F.min(F.struct(F.col("zone_id").try_cast("bigint").alias("k"),
                                                   F.col("zone_id").alias("z"))).alias("b"))
    return bc.join(best, "bid", "left").select(F.col("bid").alias("osm_id"), F.col("b.z").alias("zone_osm_id"),
                                               "cx", "cy")


def bearing_to_nearest_road(spark: SparkSession, folder: str) -> DataFrame:
    """For each amenity: nearest road, closest point on it, and the bearing to that point."""
    a = _points_xy(amenities(spark, folder)).select("osm_id", "px", "py")
    r = roads(spark, folder).select(F.col("osm_id").alias("rid"), _osm_int().alias("rid_int"), "g")
    segs = SJ.segments_of(r, ["rid", "rid_int"], "g")
    best = SJ.nearest(a, ["osm_id"], "px", "py", segs, ["rid_int"], ["rid"])
    if best is None:
        return a.select("osm_id", F.lit(None).cast("string").alias("road_osm_id"),
                        F.lit(None).cast("double").alias("distance"), F.lit(None).cast("double").alias("qx"),
                        F.lit(None).cast("double").alias("qy"), F.lit(None).cast("double").alias("bearing"))
    j = a.join(best, "osm_id", "left")
    brg = F.when(F.col("__d") > 0, G.bearing(F.col("px"), F.col("py"), F.col("__qx"), F.col("__qy")))
    return j.select("osm_id", F.col("rid").alias("road_osm_id"), F.col("__d").alias("distance"),
                    F.col("__qx").alias("qx"), F.col("__qy").alias("qy"), brg.alias("bearing"))


def street_hulls_and_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per named street: convex hull area of all its vertices and the north-to-south span line.

    Hulls are computed per feature first, then only the hull vertices of a street's features are
    gathered and hulled again, so a street's group carries few points."""
    from geoloom.functions.hulls import hull_of_lists as hull
    from geoloom.session import ship_package
    ship_package(spark)
    r = roads(spark, folder).where(F.col("name").isNotNull())
    v = G.all_vertices("g")
    per = r.select("name", hull(F.array(F.transform(v, lambda p: p["x"])), F.array(F.transform(v, lambda p: p["y"])))
                   .alias("h"),
                   F.array_max(F.transform(v, lambda p: F.struct(p["y"].alias("y"), (-p["x"]).alias("nx")))).alias("n"),
                   F.array_min(F.transform(v, lambda p: F.struct(p["y"].alias("y"), p["x"].alias("x")))).alias("s"))
    g = per.groupBy("name").agg(F.count(F.lit(1)).alias("n_lines"), F.collect_list("h.hx").alias("hx"),
                                F.collect_list("h.hy").alias("hy"), F.max("n").alias("n"), F.min("s").alias("s"))
    out = g.select("name", "n_lines", hull(F.col("hx"), F.col("hy"))["area"].alias("hull_area"),
                   F.hypot(-F.col("n.nx") - F.col("s.x"), F.col("n.y") - F.col("s.y")).alias("span_length"))
    return out
