"""Regular grids over degree coordinates: cell keys, world grids and z-order keys.

Cell boundaries are the doubles ``i / k`` for ``k`` cells per degree. Those are the doubles nearest
the decimal boundaries (0.2 * 3 would be 0.6000000000000001, 3 / 5.0 is 0.6), so a point given as
a decimal lands on a boundary exactly when its decimal value does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def clamp_cell(v: Column, maxv: int) -> Column:
    """floor(v) clamped to [0, maxv], as int."""
    return F.least(F.greatest(F.floor(v), F.lit(0)), F.lit(maxv)).cast("int")


def zorder_key(ci: Column, cj: Column, bits: int = 16) -> Column:
    """Interleave bits: bit k of ``ci`` goes to bit 2k and bit k of ``cj`` to bit 2k+1."""
    z = F.lit(0).cast("bigint")
    for k in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(ci.cast("bigint"), k).bitwiseAND(1), 2 * k))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(cj.cast("bigint"), k).bitwiseAND(1), 2 * k + 1))
    return z


def _half_open_cell(v: Column, k: int, lo: int, hi: int) -> Column:
    """Index of the half-open cell [i/k, (i+1)/k) holding v; the top cell also holds v = (hi+1)/k."""
    i0 = F.floor(v * k)
    i = (F.when(v < i0 / F.lit(float(k)), i0 - 1)
         .when(v >= (i0 + 1) / F.lit(float(k)), i0 + 1).otherwise(i0))
    return F.least(F.greatest(i, F.lit(lo)), F.lit(hi)).cast("int")


def fifth_degree_cell(df: DataFrame, x: str, y: str, k: int = 5) -> DataFrame:
    """Adds the (i, j) world-grid cell of each point (cells of 1/k degree, half-open)."""
    return df.withColumn("i", _half_open_cell(F.col(x), k, -180 * k, 180 * k - 1)) \
             .withColumn("j", _half_open_cell(F.col(y), k, -90 * k, 90 * k - 1))


def world_grid(spark: SparkSession, k: int = 5) -> DataFrame:
    """Every cell (i, j) of the 1/k-degree world grid with its lower corner (xmin, ymin)."""
    nx, ny = 360 * k, 180 * k
    cells = spark.range(nx * ny)
    return cells.select(
        (F.col("id") % nx - 180 * k).cast("int").alias("i"),
        (F.floor(F.col("id") / nx) - 90 * k).cast("int").alias("j")) \
        .withColumn("xmin", F.col("i") / F.lit(float(k))).withColumn("ymin", F.col("j") / F.lit(float(k)))


def touching_cells(df: DataFrame, x: str, y: str, k: int, reach: float) -> DataFrame:
    """One row per point and world-grid cell whose closed square lies within ``reach`` of the point,
    with ``d`` = distance from the point to the square (0 inside or on it)."""
    fk = float(k)
    px, py = F.col(x), F.col(y)
    ci = F.sequence(F.floor((px - reach) * k) - 1, F.floor((px + reach) * k) + 1)
    cj = F.sequence(F.floor((py - reach) * k) - 1, F.floor((py + reach) * k) + 1)
    out = df.withColumn("i", F.explode(ci)).withColumn("j", F.explode(cj)) \
        .where(F.col("i").between(-180 * k, 180 * k - 1) & F.col("j").between(-90 * k, 90 * k - 1))
    dx = F.greatest(F.col("i") / F.lit(fk) - px, F.lit(0.0), px - (F.col("i") + 1) / F.lit(fk))
    dy = F.greatest(F.col("j") / F.lit(fk) - py, F.lit(0.0), py - (F.col("j") + 1) / F.lit(fk))
    d = F.when((dx == 0) & (dy == 0), F.lit(0.0)).otherwise(F.hypot(dx, dy))
    return out.withColumn("d", d).where(F.col("d") <= reach) \
        .withColumn("i", F.col("i").cast("int")).withColumn("j", F.col("j").cast("int"))
