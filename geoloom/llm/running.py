"""Prefix sums over a global order, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.session import cut_lineage


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of the integer column ``value`` over the rows before this one.

    Rows are ordered by ``order`` within each ``by``. The table is cut into ranges of that order and
    stored; every range is summed in its own task and then shifted by the sums of the ranges before
    it, so one ``by`` may hold any share of the rows. Only one row per range and ``by`` meets in a
    window. With an ``order`` that tells all rows apart, the result is the same at every run."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(parts, *by, *order).withColumn("__part", F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*by, "__part").agg(F.sum(value).alias("__sum")) \
        .withColumn("__offset", F.coalesce(F.sum("__sum").over(before), F.lit(0)))
    own = Window.partitionBy("__part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in ["__part", *by]]
    offsets = offsets.select("__offset", *[F.col(c).alias(f"__{c}") for c in ["__part", *by]])
    condition = keys[0]
    for k in keys[1:]:
        condition = condition & k
    return ranged.withColumn("__own", F.coalesce(F.sum(value).over(own), F.lit(0))) \
        .join(offsets, condition) \
        .withColumn(out, (F.col("__own") + F.col("__offset")).cast("bigint")).select(*df.columns, out)
