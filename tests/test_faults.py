"""Inputs that once broke a job: tables of several files, small shapes far from zero, blanks in text."""

import numpy as np
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions import planar
from geoloom.operators.components import connected_components
from geoloom.session import new_table_path
from geoloom.sources.delimited import read_delimited, write_delimited
from geoloom.streaming import occurrence_stream as S


def test_stream_reads_a_table_of_several_files(spark, data_root):
    folder = new_table_path(spark, "several_files")
    raw = spark.read.parquet(f"{data_root}/odd/occurrences.parquet")
    raw.repartition(3).write.parquet(f"{folder}/occurrences.parquet")
    got = S.occurrence_stream_upsert(spark, folder).select("gbifid", "lastinterpreted")
    want = raw.groupBy("gbifid").agg(F.max("lastinterpreted").alias("lastinterpreted"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_centroid_and_area_far_from_zero(spark):
    x, y = 1.2e7 + 0.1, 6.1e6 + 0.3
    wkt = f"POLYGON(({x} {y}, {x + 8} {y}, {x + 8} {y + 6}, {x} {y + 6}, {x} {y}))"
    c = G.centroid(G.parse_wkt(F.lit(wkt)))
    got = spark.range(1).select(c["cx"].alias("cx"), c["cy"].alias("cy")).first()
    assert abs(got.cx - x - 4) < 1e-6 and abs(got.cy - y - 3) < 1e-6
    ring = np.array([[x, y], [x + 8, y], [x + 8, y + 6], [x, y + 6]])
    assert abs(planar.hull_area(ring) - 48) < 1e-6


def test_long_chain_is_one_component(spark):
    edges = spark.range(3000).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert connected_components(edges).select("component").distinct().collect() == [(0,)]


def test_delimited_text_keeps_blanks_empty_text_and_null(spark):
    df = spark.createDataFrame([(1, " a "), (2, ""), (3, None), (4, 'x\t"y"')], "id int, name string")
    back = read_delimited(spark, write_delimited(df, spark, "blanks"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
