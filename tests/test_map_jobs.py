"""Map, language and climate jobs on small made-up tables, and against laws on the delivered ones."""

import os
import re

import pytest
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.plans import  countries, raster, streetmap
from helpers import duck

SQUARE = "((0 0,100 0,100 100,0 100,0 0))"
FEATURES = [("1", "points", None, None, None, "POINT(10 10)"), ("2", "points", None, None, None, "POINT(-10 10)"),
            ("3", "lines", "road", None, None, "MULTILINESTRING((-50 50,50 50),(50 50,50 50,50 -50))"), ("4", "lines", "road", None, None, "LINESTRING(-5 50,-5 105,50 105)"),
            ("5", "multipolygons", None, "8", None, f"POLYGON{SQUARE}"), ("6", "multipolygons", None, None, "yes", "POLYGON((90 90,120 90,120 120,90 90))"),
            ("7", "relations", None, None, None, "MULTIPOLYGON EMPTY"), ("8", "relations", None, None, None, None)]


@pytest.fixture(scope="module")
def street_map(spark, tmp_path_factory):
    folder = os.fspath(tmp_path_factory.mktemp("map"))
    rows = [(i, layer, None, highway, None, building, level, None, wkt) for i, layer, highway, level, building, wkt in FEATURES]
    spark.createDataFrame(rows, "osm_id string, layer string, name string, highway string, place string, building string, "
                          "admin_level string, other_tags string, geom_wkt string").write.parquet(f"{folder}/map_features.parquet")
    return folder


def test_extent_of_a_layer_without_shapes(spark, street_map):
    got = {r.layer: (r.n_features, r.xmin, r.ymax) for r in streetmap.layer_extent(spark, street_map).collect()}
    assert got == {"points": (2, -10, 10), "lines": (2, -50, 105), "multipolygons": (2, 0, 120), "relations": (0, None, None)}


def test_contour_blocks_have_outlines(spark, small):
    rows = raster.terrain_contour_bands(spark, small)
    off = rows.where(F.abs(G.area(G.parse_wkt("geom_wkt")) - F.col("area")) > 1e-6)
    assert off.count() == 0 and rows.agg(F.sum("n_pixels")).first()[0] == raster.pixels(spark, small)[0].count()


def test_language_names(spark, medium):
    got = {r.iso: r.names for r in countries.country_language_names(spark, medium).collect()}
    info = duck(medium, "SELECT iso, languages FROM country_info").set_index("iso").languages
    codes = duck(medium, "SELECT * FROM language_codes")
    names = {c: n for column in ("iso_639_3", "iso_639_1") for c, n in zip(codes[column], codes.languagename) if c}
    for iso, listed in info.items():
        want = [names.get(c.split("-")[0].strip()) for c in (listed or "").split(",")[:3]] if isinstance(listed, str) and listed.strip() else []
        assert got[iso] == [n and re.sub(r"^Modern |( \([^()]*\))+$", "", n) for n in want]
