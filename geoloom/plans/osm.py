"""Street-map layers assembled from raw elements: nodes, ways and relations.

* points: tagged nodes;
* lines: ways that are open, or closed but tagged as a road; their vertices come from an ordered
  join of the way's node references with the nodes (``posexplode`` then ``collect_list`` sorted by
  position);
* multilines: relations of type ``route`` or ``multilinestring``, one line per member way;
* polygons: relations of type ``multipolygon`` (member ways are joined end to end into rings; outer
  rings start polygons, inner rings join the outer ring that contains them) and closed ways tagged
  with an area key. Rings that stay open, because a member is missing, are left out.

Common tags become columns; the rest stay in ``other_tags``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions.rings import closed_rings
from geoloom.session import cut_lineage, ship_package

COMMON_TAGS = ["name", "highway", "place", "building", "admin_level"]
AREA_KEYS = ["building", "landuse", "natural", "amenity", "leisure", "area"]


def way_lines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """(way_id, line) with the way's vertices in reference order; ways with a missing node drop."""
    refs = ways.select("way_id", F.posexplode("refs").alias("pos", "node_id"))
    j = refs.join(nodes.select("node_id", "lon", "lat"), "node_id")
    lines = j.groupBy("way_id").agg(F.count(F.lit(1)).alias("n"),
                                    F.array_sort(F.collect_list(F.struct("pos", G.pt("lon", "lat").alias("p")))).alias("v"))
    full = lines.join(ways.select("way_id", F.size("refs").alias("n_refs")), "way_id").where("n = n_refs")
    return full.select("way_id", F.transform("v", lambda e: e["p"]).alias("line"))


def _split_tags(df: DataFrame) -> DataFrame:
    cols = [F.col("tags")[k].alias(k) for k in COMMON_TAGS]
    rest = F.map_filter("tags", lambda k, v: ~k.isin(*COMMON_TAGS))
    return df.select("*", *cols, rest.alias("other_tags")).drop("tags")


def _closed(line):
    return (F.size(line) >= 4) & (F.element_at(line, 1) == F.element_at(line, -1))


def assemble_osm(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """One row per assembled feature: osm_id, layer, geometry ``g`` and tag columns."""
    ship_package(nodes.sparkSession)
    pts = nodes.where(F.size("tags") > 0).select(F.col("node_id").alias("osm_id"), F.lit("points").alias("layer"),
                                                 G.point_geom("lon", "lat").alias("g"), "tags")
    # lines of ways serve three layers
    wl = cut_lineage(way_lines(ways, nodes).join(ways.select("way_id", "tags"), "way_id"))
    is_area = F.exists(F.map_keys("tags"), lambda k: k.isin(*AREA_KEYS)) & ~F.map_contains_key("tags", "highway")
    tagged = wl.where(F.size("tags") > 0)
    lines = tagged.where(~(_closed(F.col("line")) & is_area)).select(
        F.col("way_id").alias("osm_id"), F.lit("lines").alias("layer"), G.line_geom(F.col("line")).alias("g"), "tags")
    way_polys = tagged.where(_closed(F.col("line")) & is_area).select(
        F.col("way_id").alias("osm_id"), F.lit("multipolygons").alias("layer"),
        G.make_geom("MULTIPOLYGON", F.array(F.array(F.col("line")))).alias("g"), "tags")
    members = relations.select("rel_id", "tags", F.col("tags")["type"].alias("rtype"),
                               F.posexplode("members").alias("mpos", "m"))
    mlines = members.join(wl.select(F.col("way_id").alias("ref"), "line"), F.col("m.ref") == F.col("ref"))
    per_rel = mlines.groupBy("rel_id", "rtype").agg(
        F.first("tags").alias("tags"),
        F.array_sort(F.collect_list(F.struct("mpos", F.col("m.role").alias("role"), "line"))).alias("ms"))
    per_rel = cut_lineage(per_rel)

    def member_rings(inner):
        # coalesce: a member without a role belongs to the outline
        own = F.filter("ms", lambda e: (F.coalesce(e["role"], F.lit("")) == "inner") == F.lit(inner))
        return closed_rings(F.transform(own, lambda e: e["line"]))

    def polygon(o):
        holes = F.filter("inners", lambda i: G.point_in_polygon_part(F.element_at(i, 1)["x"], F.element_at(i, 1)["y"], F.array(o)))
        return F.concat(F.array(o), holes)
    rel_polys = per_rel.where(F.col("rtype") == "multipolygon") \
        .withColumns({"outers": member_rings(False), "inners": member_rings(True)}).where(F.size("outers") > 0).select(
        F.col("rel_id").alias("osm_id"), F.lit("multipolygons").alias("layer"),
        G.make_geom("MULTIPOLYGON", F.transform("outers", polygon)).alias("g"), "tags")
    rel_lines = per_rel.where(F.col("rtype").isin("route", "multilinestring")).select(
        F.col("rel_id").alias("osm_id"), F.lit("multilinestrings").alias("layer"),
        G.make_geom("MULTILINESTRING", F.transform("ms", lambda e: F.array(e["line"]))).alias("g"), "tags")
    allf = pts.unionByName(lines).unionByName(way_polys).unionByName(rel_polys).unionByName(rel_lines)
    return _split_tags(allf)


def write_layers(features: DataFrame) -> DataFrame:
    """Write the assembled layers partitioned by layer and return the stored table."""
    from geoloom.session import write_table
    return write_table(features, features.sparkSession, "osm_layers", partition_by=["layer"])


def layer_summary(features: DataFrame) -> DataFrame:
    """One row per assembled feature with type, size, tags and WKT."""
    return features.select("osm_id", "layer", F.col("g.type").alias("geom_type"), G.n_points("g").alias("n_points"),
                           *COMMON_TAGS, "other_tags", G.to_wkt("g").alias("geom_wkt"))
