"""Session-level helpers: where jobs write tables and checkpoints.

Jobs never pick a machine-local folder themselves. Output tables and lineage cuts go under
the shared folder named by ``spark.checkpoint.dir`` (or ``geoloom.output.dir`` when set), so
they survive the loss of an executor.
"""

from __future__ import annotations

import os
import uuid
import zipfile
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.sizing import BROADCAST_MAX_ROWS

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``geoloom.output.dir`` or ``<checkpoint dir>/geoloom``."""
    d = spark.conf.get("geoloom.output.dir", None)
    return d.rstrip("/") if d else checkpoint_root(spark) + "/geoloom"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table; every run gets its own so runs never collide."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, spark: SparkSession, name: str, *, partition_by=None,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table and return the table read back.

    Reading back cuts the lineage, so later stages and retries start from stored files.
    """
    path = new_table_path(spark, name)
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return spark.read.format(fmt).load(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (used inside iterative jobs).

    Spark goes on judging the stored table by the size of its sources, which leaves out exploded rows. So the rows
    are counted as they are stored, and joins never broadcast a table of many, as that passes through the driver."""
    checkpoint_root(df.sparkSession)
    seen = Observation()
    stored = df.observe(seen, F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    return stored.hint("merge") if seen.get["n"] > BROADCAST_MAX_ROWS else stored


def spread_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many partitions as shuffles have, however few bytes it holds."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (needed before Arrow-batch steps)."""
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zdir = tempfile.mkdtemp(prefix="geoloom-pkg-")
    zpath = os.path.join(zdir, "geoloom.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zpath)
    _SHIPPED.add(key)
