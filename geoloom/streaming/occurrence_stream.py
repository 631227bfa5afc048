"""Streaming record re-deliveries into a keyed table of newest versions.

Records arrive as an append-only file stream. Each micro-batch is merged into a target table
keyed by gbifid with ``foreachBatch``:

* the target is split into hash buckets of gbifid, and each bucket is versioned:
  ``<target>/v=<batch id>/bucket=<b>/``. A batch rewrites only the buckets it touches;
* a bucket's current content is its highest version, so re-running a batch after a failure
  rewrites the same version folder from the same inputs (idempotent), and the stream checkpoint
  in the shared checkpoint folder makes a restart resume after the last committed batch;
* a row replaces the stored version only when its ``lastinterpreted`` is greater.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.session import checkpoint_root, new_table_path, spread_out

N_BUCKETS = 16
# Each batch rewrites the buckets it touches, so files are taken together up to this size.
BATCH_BYTES = 1 << 30


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def latest_bucket_paths(spark: SparkSession, target: str, before: int | None = None,
                        buckets: set[int] | None = None) -> list[str]:
    """Path of the newest version of every bucket (versions below ``before`` only)."""
    newest: dict[int, int] = {}
    for v in _list_dirs(spark, target):
        m = re.fullmatch(r"v=(\d+)", v)
        if not m or (before is not None and int(m.group(1)) >= before):
            continue
        for b in _list_dirs(spark, f"{target}/{v}"):
            mb = re.fullmatch(r"bucket=(\d+)", b)
            if mb and (buckets is None or int(mb.group(1)) in buckets):
                k = int(mb.group(1))
                newest[k] = max(newest.get(k, -1), int(m.group(1)))
    return [f"{target}/v={v}/bucket={b}" for b, v in sorted(newest.items())]


def read_state(spark: SparkSession, target: str, schema) -> DataFrame:
    paths = latest_bucket_paths(spark, target)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def newest_per_key(df: DataFrame, key: str = "gbifid", order: str = "lastinterpreted") -> DataFrame:
    cols = [c for c in df.columns if c not in (key, order)]
    return df.groupBy(key).agg(F.max(F.struct(order, *cols)).alias("__v")).select(key, "__v.*")


def merge_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge one micro-batch into the bucketed, versioned target table."""
    spark = batch.sparkSession
    b = newest_per_key(batch).withColumn("bucket", F.pmod(F.xxhash64("gbifid"), F.lit(N_BUCKETS)).cast("int"))
    b = b.persist()
    touched = {r["bucket"] for r in b.select("bucket").distinct().collect()}  # at most N_BUCKETS values
    if touched:
        prev_paths = latest_bucket_paths(spark, target, before=batch_id, buckets=touched)
        out = b
        if prev_paths:
            prev = spark.read.schema(b.drop("bucket").schema).parquet(*prev_paths)
            out = newest_per_key(prev.unionByName(b.drop("bucket"))) \
                .withColumn("bucket", F.pmod(F.xxhash64("gbifid"), F.lit(N_BUCKETS)).cast("int"))
        out.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/v={batch_id}")
    b.unpersist()


def run_upsert_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      on_batch=None, batch_bytes: int = BATCH_BYTES, columns: list[str] | None = None) -> None:
    """Process every file of the table ``source`` (a folder of files, or one file) into ``target``, files of
    up to ``batch_bytes`` per micro-batch, and stop when nothing is left. ``target`` keeps only ``columns``, if given."""
    schema = spark.read.parquet(source).schema
    # as a pattern, the path may name a file as well as a folder
    pattern = f"{source[:-1]}[{source[-1]}]"

    def handle(df: DataFrame, batch_id: int) -> None:
        merge_batch(df, batch_id, target)
        if on_batch is not None:
            on_batch(spark, df, batch_id)

    q = (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
         .parquet(pattern).select(*columns or schema.names)
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_table_path(spark, name)
    checkpoint_root(spark)
    return f"{root}/table", f"{root}/_checkpoint"


def occurrence_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Records read as a stream of re-deliveries and merged into a table of newest versions."""
    source = f"{folder.rstrip('/')}/occurrences.parquet"
    target, ckpt = _stream_paths(spark, "occurrence_latest")
    run_upsert_stream(spark, source, target, ckpt)
    schema = spark.read.parquet(source).schema
    state = read_state(spark, target, schema)
    return state.select("gbifid", "lastinterpreted", "taxonkey", "decimallatitude", "decimallongitude",
                        "coordinateuncertaintyinmeters", "eventdate")


#: What decides the basin and the species a record counts for.
COUNTED = ["gbifid", "lastinterpreted", "taxonkey", "decimallatitude", "decimallongitude"]


def _latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    versions = [int(v[2:]) for v in _list_dirs(spark, root) if re.fullmatch(r"v=\d+", v) and int(v[2:]) < before]
    return f"{root}/v={max(versions)}" if versions else None


def occurrence_stream_basin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running record and species counts per level-6 basin while records stream in.

    The counts live in a versioned table of (hybas_id, taxonkey, n). Each batch looks only at the
    records it delivers: their previous newest version (if valid) is subtracted from the basins it
    lay in, their new newest version added, and the new counts version is the previous one plus
    these deltas. A batch therefore costs the size of the batch plus the (basin, taxon) table, not
    the size of all records, and re-running it rewrites the same version. Of a record's columns, only
    those that the counts depend on are read and kept."""
    from geoloom.operators import spatial_join as SJ
    from geoloom.plans.basins import basins, BASIN_CELL
    from geoloom.plans.occurrences import coordinate_problem

    source = f"{folder.rstrip('/')}/occurrences.parquet"
    target, ckpt = _stream_paths(spark, "occurrence_latest_for_counts")
    counts_root = target + "_counts"
    schema = spark.read.parquet(source).select(*COUNTED).schema
    b6 = basins(spark, folder, 6).select("hybas_id", "g")
    empty = "hybas_id bigint, taxonkey bigint, n bigint"

    def basin_taxa(s: SparkSession, paths: list[str], keys: DataFrame | None, sign: int) -> DataFrame:
        if not paths:
            return s.createDataFrame([], empty)
        st = s.read.schema(schema).parquet(*paths)
        st = (st if keys is None else st.join(keys, "gbifid", "left_semi")).where(coordinate_problem().isNull()) \
            .select("gbifid", "taxonkey", F.col("decimallongitude").alias("lon"), F.col("decimallatitude").alias("lat"))
        # few bytes make long work here, so records are dealt evenly
        pairs = SJ.points_in_polygons(spread_out(st, "gbifid"), "lon", "lat", b6, "g", BASIN_CELL)
        return pairs.groupBy("hybas_id", "taxonkey").agg((F.count(F.lit(1)) * sign).alias("n"))

    def apply_delta(s: SparkSession, batch: DataFrame, batch_id: int) -> None:
        keys = batch.select("gbifid").distinct()
        touched = {r["b"] for r in keys.select(F.pmod(F.xxhash64("gbifid"), F.lit(N_BUCKETS)).cast("int").alias("b"))
                   .distinct().collect()}  # at most N_BUCKETS values
        before = latest_bucket_paths(s, target, before=batch_id, buckets=touched)
        old = basin_taxa(s, before, keys, -1)
        # without earlier records, all that are stored came with this batch
        new = basin_taxa(s, latest_bucket_paths(s, target, before=batch_id + 1, buckets=touched), keys if before else None, 1)
        delta = old.unionByName(new).groupBy("hybas_id", "taxonkey").agg(F.sum("n").alias("d")).where("d <> 0")
        prev_path = _latest_version(s, counts_root, batch_id)
        prev = s.read.schema(empty).parquet(prev_path) if prev_path else s.createDataFrame([], empty)
        merged = prev.join(delta, ["hybas_id", "taxonkey"], "full") \
            .select("hybas_id", "taxonkey", (F.coalesce("n", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("n")) \
            .where("n > 0")
        merged.write.mode("overwrite").parquet(f"{counts_root}/v={batch_id}")

    run_upsert_stream(spark, source, target, ckpt, on_batch=apply_delta, columns=COUNTED)
    latest = _latest_version(spark, counts_root, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "hybas_id bigint, records bigint, species bigint")
    c = spark.read.schema(empty).parquet(latest)
    return c.groupBy("hybas_id").agg(F.sum("n").cast("bigint").alias("records"),
                                     F.count(F.lit(1)).alias("species"))
