"""Ranking, serial ids and first-per-key, planned so no single task sees a whole table.

* Competition ranks inside groups are computed on the table of distinct (group, value) counts,
  which collapses ties before the window sorts anything.
* Global serial ids use fixed value ranges: counts per range, prefix offsets over the small range
  table, then a row number inside each range.
* Top-k filters on ``rank``/``row_number`` are planned by Spark as ``WindowGroupLimit``, which keeps
  only the top rows of each group on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.operators.sizing import broadcast_if_small


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once, from ``left``."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def competition_rank_desc(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out`` = 1 + number of rows of the same group with a strictly greater ``value``.

    Ties share a rank and gaps follow. NULL groups form one group; NULL values rank after all
    others and share the last rank."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn(out, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int")).drop("__n")
    return null_safe_join(df, ranked, [*group, value], "left")


def dense_serial_ids(df: DataFrame, key: str, out: str, rows_per_range: int = 1_000_000) -> DataFrame:
    """Adds ``out`` = 1, 2, 3 ... in ascending order of the unique integer ``key``, with no gaps.

    Keys are cut into fixed value ranges; each range is numbered in its own task and shifted by
    the row counts of the ranges before it. A range of width ``w`` holds at most ``w`` unique keys,
    so no task is handed more than ``rows_per_range`` rows."""
    width = F.lit(rows_per_range)
    with_range = df.withColumn("__range", F.floor(F.col(key) / width))
    sizes = with_range.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(
            Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__n")
    w = Window.partitionBy("__range").orderBy(key)
    return (with_range.join(broadcast_if_small(offsets), "__range")
            .withColumn(out, (F.col("__offset") + F.row_number().over(w)).cast("bigint"))
            .drop("__range", "__offset"))


def top_distinct_values(df: DataFrame, value: str, n: int) -> DataFrame:
    """The ``n`` largest distinct values with their dense rank 1..n (a bounded, n-row table)."""
    top = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(F.col(value).desc()).limit(n)
    return top.withColumn("dense_rank", F.row_number().over(Window.orderBy(F.col(value).desc())).cast("int"))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``DISTINCT ON (key)``: the first row of each key by ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def ordered_join(values: Column, order: Sequence[Column], sep: str) -> Column:
    """Aggregate: ``values`` joined by ``sep`` in the order of the ``order`` columns (ascending)."""
    s = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], values.alias("v"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(s)), lambda e: e["v"]), sep)


def ordered_list(values: Column, order: Sequence[Column]) -> Column:
    """Aggregate: ``values`` as an array in the order of the ``order`` columns; NULLs are kept."""
    s = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], values.alias("v"))
    return F.transform(F.array_sort(F.collect_list(s)), lambda e: e["v"])
