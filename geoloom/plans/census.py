"""Census profile job: attribute rows from a Latin-1 text export joined to block outlines, then
points tagged with the block holding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators import ranking as R
from geoloom.operators import spatial_join as SJ


def read_as_text(spark: SparkSession, path: str, sep: str = ",", encoding: str = "ISO-8859-1") -> DataFrame:
    """All-string table named from the header line (nothing inferred), decoded from ``encoding``."""
    return spark.read.options(header="true", sep=sep, encoding=encoding, inferSchema="false",
                              quote='"', escape='"', multiLine="true").csv(path)


def census_block_profile(spark: SparkSession, attributes_path: str, blocks: DataFrame, points: DataFrame,
                         block_key: str = "dbuid_ididu", cell: float = 5000.0) -> DataFrame:
    """Blocks (``block_id``, ``g``) joined to one attribute row each (the first by text order of
    the whole row when the export repeats a block), and points (``pid``, ``px``, ``py``) tagged
    with the lowest-id block whose outline holds them."""
    attrs = read_as_text(spark, attributes_path)
    cols = [c for c in attrs.columns if c != block_key]
    one = R.first_per_key(attrs, [block_key], [F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("")) for c in cols])])
    profiled = blocks.join(one.withColumnRenamed(block_key, "block_id"), "block_id", "left")
    tagged = SJ.points_in_polygons(points, "px", "py", profiled.select("block_id", "g"), "g", cell) \
        .groupBy("pid").agg(F.min("block_id").alias("block_id"))
    out = points.select("pid").join(tagged, "pid", "left").join(profiled.drop("g"), "block_id", "left")
    return out.select("pid", "block_id", *cols)
