"""Shapes cut to other shapes: measures of the pieces against the measuring kernel and closed forms."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions import planar as P
from geoloom.plans import overlay, streetmap

SQUARE = [np.array([[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], float), np.array([[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]], float)]


def parts_of(geom):
    return [[np.array([(v.x, v.y) for v in ring]) for ring in part] for part in geom.parts]


def test_district_extracts(spark, small):
    got = overlay.district_map_extracts(spark, small)
    size = {(r.zone_osm_id, r.osm_id, r.layer): r["size"] for r in got.collect()}
    assert len(size) == got.count()
    features = streetmap.accepted(spark, small).where(F.size("g.parts") > 0).select("osm_id", "layer", "admin_level", "g").collect()
    zones = [(f.osm_id, parts_of(f.g)) for f in features if f.admin_level == "8" and f.layer == "multipolygons"]
    want = {}
    for f in features:
        parts = parts_of(f.g)
        for name, zone in zones:
            if "POLYGON" in f.g.type:
                v, least = sum(P.intersection_area([p], zone) for p in parts), 1e-2
            elif "LINE" in f.g.type:
                v, least = sum(P.clip_line_length(p[0], zone)[0] for p in parts), 1e-3
            else:
                v, least = sum(bool(P.parity(p[0][:, 0], p[0][:, 1], np.vstack([np.hstack([r[:-1], r[1:]]) for r in z]))[0]) for p in parts for z in zone), 0
            if v > least:
                want[name, f.osm_id, f.layer] = v
    assert size.keys() == want.keys() and all(math.isclose(size[k], want[k], rel_tol=1e-6) for k in want)
    g = got.withColumn("g", G.parse_wkt("geom_wkt"))
    measure = F.when(F.col("g.type") == "MULTIPOINT", F.size("g.parts")).when(F.col("g.type") == "MULTILINESTRING", G.length("g")).otherwise(G.area("g"))
    assert g.where(F.abs(measure - F.col("size")) > 1e-6 * F.col("size")).count() == 0


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def square(x, y, side):
    return f"(({x} {y},{x + side} {y},{x + side} {y + side},{x} {y + side},{x} {y}))"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = os.fspath(tmp_path_factory.mktemp("tables"))
    save(spark, folder, "basins", [(1, 4, f"MULTIPOLYGON({square(0, 0, 2)})"), (2, 4, f"POLYGON{square(2, 0, 2)}"), (3, 6, f"POLYGON{square(50, 0, 2)}"),
                                   (4, 6, "POLYGON((0.99 0.99,1.01 0.99,1.01 1.01,0.99 1.01,0.99 0.99))")], "hybas_id long, level int, shape_wkt string")
    save(spark, folder, "rivers", [(1, 5000.0, "MULTILINESTRING((-1 1,1 1),(1 1,3 1))"), (2, 5000.0, "MULTILINESTRING((1 1,3 1))"), (3, 499.0, "LINESTRING(50 1,52 1)")],
         "hyriv_id long, upland_skm double, shape_wkt string")
    save(spark, folder, "country_shapes", [
        (1, "whole", "AA", "-99", "-99", f"POLYGON{square(0, 0, 4)}"), (2, "split", "-99", "BBB", "fb", f"GEOMETRYCOLLECTION(POLYGON{square(170, 80, 20)},LINESTRING(0 0,1 1))"),
        (3, "NA", "NA", None, None, "MULTILINESTRING((0 0,1 1),(2 2,3 3))"), (4, "none", "-99", "-99", "-99", None)],
        "unit_id long, name string, iso_a2 string, adm0_a3 string, fips_10 string, shape_wkt string")
    save(spark, folder, "country_info", [("AA", "AAA", "fa", "EU"), ("BC", "BBB", "f2", "AS"), ("BB", "BBB", "f1", "AF"), ("NA", "NAM", None, "AF")],
         "iso string, iso3 string, fips string, continent string")
    pixels = [100 if k % 4 < 2 else 1500 if k // 4 < 2 else -5 if k % 4 == 2 else -9999 for k in range(16)]
    save(spark, folder, "dem_tiles", [(i, 4.0 * i, 4.0, 1.0, -1.0, 4, 4, -9999, pixels) for i in range(2)],
         "rid long, upperleft_x double, upperleft_y double, scale_x double, scale_y double, width int, height int, nodata int, pixels array<int>")
    return folder


def test_basins_without_corridors(spark, made_up):
    got = {r.hybas_id: r for r in overlay.basins_minus_river_corridors(spark, made_up).withColumn("left", G.area(G.parse_wkt("geom_wkt"))).collect()}
    r = 0.055
    for basin, removed in ((1, 2 * 2 * r), (2, 2 * r + math.pi * r * r / 2), (3, 0.0), (4, 0.0004)):
        assert math.isclose(got[basin].removed_area, removed, rel_tol=2e-3), basin
        assert math.isclose(got[basin].left, got[basin].area - got[basin].removed_area, abs_tol=1e-9)
    assert got[4].geom_wkt == "MULTIPOLYGON EMPTY"
