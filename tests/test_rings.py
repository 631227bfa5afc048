"""Putting boundary pieces and lines together, on hand-made shapes."""

import numpy as np
import pytest
from geoloom.functions.faces import bounded_faces
from geoloom.functions import geometry as G
from geoloom.plans import osm, overlay, rivers


def square(x, y, size):
    return np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)


def sides(*rings):
    return np.vstack([np.column_stack([r[:-1], r[1:]]) for r in rings])


def test_connecting_road_is_no_block_edge():
    roads = np.vstack([sides(square(0, 0, 10), square(4, 4, 2)), [[0, 0, 4, 4]]])
    assert sorted((round(a, 9), n) for a, n, _ in bounded_faces(roads)) == [(4, 4), (96, 4)]


def test_nested_islands_count_once():
    got = bounded_faces(sides(square(0, 0, 10), square(2, 2, 6), square(4, 4, 2)))
    assert sorted(round(a, 9) for a, _, _ in got) == [4, 32, 64]


@pytest.mark.parametrize("job, table, size", [
                                              (rivers.graduated_river_buffers, "river_corridors", "area"),
                                              (rivers.river_dissolve_by_basin, "river_networks", "total_length"),
                                              (overlay.polygon_validation_repair, "polygon_repairs", "repaired_area")])
def test_written_shapes_have_the_reported_size(spark, small, tmp_path, job, table, size):
    spark.conf.set("geoloom.output.dir", str(tmp_path))
    n = job(spark, small).count()
    spark.conf.unset("geoloom.output.dir")
    rows = spark.read.parquet(f"{tmp_path}/{table}/*").select(size, (G.length("g") if size == "total_length" else G.area("g")).alias("drawn")).collect()
    assert len(rows) == n > 0
    assert all(r["drawn"] == pytest.approx(r[size], rel=1e-7, abs=1e-9) for r in rows)


def test_relation_outline_over_several_ways(spark):
    corner = [(0, 0), (4, 0), (4, 4), (0, 4), (1, 1), (2, 1), (1, 2)]
    nodes = spark.createDataFrame([(i, float(x), float(y), {}) for i, (x, y) in enumerate(corner)], "node_id long, lon double, lat double, tags map<string,string>")
    ways = spark.createDataFrame([(1, [0, 1, 2], {}), (2, [0, 3, 2], {}), (3, [4, 5, 6, 4], {})], "way_id long, refs array<long>, tags map<string,string>")
    members = [("way", 1, "outer"), ("way", 2, None), ("way", 3, "inner")]
    relations = spark.createDataFrame([(9, members, {"type": "multipolygon"}), (8, members[:1], {"type": "multipolygon"})],
                                      "rel_id long, members array<struct<type:string,ref:long,role:string>>, tags map<string,string>")
    got = osm.assemble_osm(nodes, ways, relations).where("layer = 'multipolygons'").select("osm_id", G.area("g").alias("area")).collect()
    assert [(r.osm_id, r.area) for r in got] == [(9, 15.5)]
