"""Work that follows what there is: stored tables of many rows, fine terrain, streams of many files."""

import math

import numpy as np
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators import spatial_join as SJ
from geoloom.plans import overlay, raster
from geoloom.session import cut_lineage, new_table_path
from geoloom.streaming import occurrence_stream as S


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_of_many_rows_are_not_broadcast(spark):
    few = spark.range(300).select("id")
    many = cut_lineage(few.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(1000)))))
    assert many.count() == 300_000
    assert "BroadcastHashJoin" not in plan(many.join(many.select("id", F.col("k").alias("n")), "id"))
    small = cut_lineage(few)
    assert "BroadcastHashJoin" in plan(small.join(small.select("id", F.lit(1).alias("n")), "id"))


def test_gaps_between_buildings_close(spark):
    # made-up outlines: two houses 8 m apart across the border of two tiles, and one far off
    square = lambda x: "MULTIPOLYGON(((" + ", ".join(f"{x + a} {b}" for a, b in ((0, 0), (20, 0), (20, 20), (0, 20), (0, 0))) + ")))"
    rows = [(str(k), "multipolygons", None, None, None, "yes", None, None, square(x)) for k, x in ((1, 488.0), (2, 516.0), (3, 900.0))]
    folder = new_table_path(spark, "houses")
    spark.createDataFrame(rows, "osm_id string, layer string, name string, highway string, place string, building string, admin_level string, "
                          "other_tags string, geom_wkt string").write.parquet(f"{folder}/map_features.parquet")
    got = {r.block_id: r for r in overlay.building_close_gaps(spark, folder).collect()}
    assert {k: r.n_buildings for k, r in got.items()} == {1: 2, 3: 1}
    assert got[3].n_cells == 100 and 200 < got[1].n_cells <= 240


def fine_terrain(spark, at, n, values):
    """A folder with square tiles of ``n`` made-up pixels a side, 0.00001 degrees wide, at places far from each other."""
    folder, step = new_table_path(spark, "fine_terrain"), 1e-5
    rows = [(k, "t", n, n, -1, x, y, step, -step, 4326, v) for k, ((x, y), v) in enumerate(zip(at, values))]
    spark.createDataFrame(rows, "rid int, filename string, width int, height int, nodata int, upperleft_x double, upperleft_y double, scale_x double, "
                          "scale_y double, srid int, pixels array<int>").write.parquet(f"{folder}/dem_tiles.parquet")
    return folder


def test_zones_over_fine_terrain_meet_only_its_tiles(spark):
    # between the two tiles, the zone's box could hold 10 ** 13 pixels
    folder = fine_terrain(spark, [(0.0, 0.0), (40.0, -40.0)], 2, [[1, 2, -1, 6], [5, 5, 5, 5]])
    zones = spark.createDataFrame([(1, "POLYGON((-50 -50, 50 -50, 50 50, -50 50, -50 -50))"), (2, "LINESTRING(-9 0, 0.000005 0)"), (3, "POINT(40 40)")], "k int, wkt string") \
        .select("k", G.parse_wkt("wkt").alias("g"))
    got = {r.k: (r.pixel_count, r.dem_mean, r.dem_min, r.dem_max) for r in raster.zonal_stats(spark, folder, zones, "k").collect()}
    assert got == {1: (7, 4, 1.0, 6.0), 2: (1, 1, 1.0, 1.0), 3: (0, None, None, None)}


def test_aspect_of_a_basin_over_fine_terrain(spark):
    folder = fine_terrain(spark, [(0.0, 0.0), (30.0, -30.0)], 3, [[1, 2, 3] * 3] * 2)
    spark.createDataFrame([(7, 4, "POLYGON((-50 -50, 50 -50, 50 50, -50 50, -50 -50))", 0, 1, 1.0, 1.0)], "hybas_id long, level int, shape_wkt string, next_down long, "
                          "pfaf_id long, sub_area double, up_area double").write.parquet(f"{folder}/basins.parquet")
    assert [tuple(r) for r in raster.basin_terrain_aspect(spark, folder).collect()] == [(7, 4, 2, 270)]


def test_aspects_are_found_in_many_tasks(spark, small):
    tiles = cut_lineage(raster.aspect_tiles(spark, small))
    assert tiles.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stream_takes_small_files_together(spark):
    folder = new_table_path(spark, "many_files")
    rows = spark.range(0, 600, 1, 6).select((F.col("id") % 100).alias("gbifid"), F.format_string("%03d", "id").alias("lastinterpreted"))
    rows.write.parquet(f"{folder}/records.parquet")
    for size, batches in ((1 << 30, 1), (1, 6)):
        seen = []
        S.run_upsert_stream(spark, f"{folder}/records.parquet", f"{folder}/{size}", f"{folder}/{size}_at", lambda s, b, k: seen.append(k), size)
        assert len(seen) == batches
        got = S.read_state(spark, f"{folder}/{size}", rows.schema).collect()
        assert sorted((r.gbifid, r.lastinterpreted) for r in got) == [(k, str(500 + k)) for k in range(100)]


def test_nearest_within_a_limit(spark):
    rng = np.random.default_rng(5)
    at, to = rng.uniform(0, 9, (60, 2)).round(1), rng.uniform(0, 9, (40, 2)).round(1)
    points = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in enumerate(at)], "id int, x double, y double")
    segs = spark.createDataFrame([(k, *map(float, (a, b, a, b))) for k, (a, b) in enumerate(to)], "k int, __ax double, __ay double, __bx double, __by double")
    got = {r.id: r.k for r in SJ.nearest_within(points, ["id"], "x", "y", segs, 0.5, ["k"], []).collect()}
    far = [[math.hypot(*(a - b)) for b in to] for a in at]
    assert got == {k: int(np.argmin(d)) for k, d in enumerate(far) if min(d) <= 0.5}
    assert SJ.nearest_within(points, ["id"], "x", "y", segs.where("false"), 0.5, ["k"], []).count() == 0


def test_basin_counts_take_small_files_together(spark, data_root, monkeypatch):
    folder, merged, merge = new_table_path(spark, "many_records"), [], S.merge_batch
    for name in ("occurrences", "basins"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    monkeypatch.setattr(S, "merge_batch", lambda df, k, to: (merged.append(k), merge(df, k, to)))
    got = S.occurrence_stream_basin_counts(spark, folder)
    assert len(merged) == 1 and got.count() > 0


def test_basin_counts_keep_only_what_they_depend_on(spark, small, monkeypatch):
    merged, merge = [], S.merge_batch
    monkeypatch.setattr(S, "merge_batch", lambda df, k, to: (merged.append(df.columns), merge(df, k, to)))
    assert S.occurrence_stream_basin_counts(spark, small).count() > 0
    assert merged == [["gbifid", "lastinterpreted", "taxonkey", "decimallatitude", "decimallongitude"]]
