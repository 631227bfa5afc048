"""Streaming jobs: the final state equals the batch answer over the whole table."""

import os

from pyspark.sql import functions as F

from geoloom.operators import spatial_join as SJ
from geoloom.plans.basins import BASIN_CELL, basins
from geoloom.plans.occurrences import valid_records
from geoloom.streaming import occurrence_stream as S


def test_upsert_keeps_newest_versions(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = S.occurrence_stream_upsert(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "occurrences.parquet"))
    want = raw.groupBy("gbifid").agg(F.max("lastinterpreted").alias("lastinterpreted"))
    assert got.count() == want.count()
    assert got.select("gbifid", "lastinterpreted").exceptAll(want).count() == 0


def test_basin_counts_match_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = S.occurrence_stream_basin_counts(spark, folder)
    r = valid_records(spark, folder).select("gbifid", "taxonkey", "lon", "lat")
    pairs = SJ.points_in_polygons(r, "lon", "lat", basins(spark, folder, 6).select("hybas_id", "g"), "g", BASIN_CELL)
    want = pairs.groupBy("hybas_id").agg(F.countDistinct("gbifid").alias("records"),
                                         F.countDistinct("taxonkey").alias("species"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
