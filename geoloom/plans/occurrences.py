"""Species occurrence jobs: latest-version records, quarantine, samples, layouts and exports.

Records are re-delivered: a gbifid can appear several times, and the row with the greatest
``lastinterpreted`` (ISO text, so text order is time order) is the current version. Picking it is
a ``max(struct(lastinterpreted, ...))`` per gbifid, which Spark aggregates partially on the map
side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.sizing import broadcast_if_small
from geoloom.operators import grid as GR
from geoloom.operators import ranking as R
from geoloom.sources.tables import read_table
from geoloom.session import write_table


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered records with the reserved column name ``order`` renamed ``ordername``."""
    df = read_table(spark, folder, "occurrences")
    return df.withColumnRenamed("order", "ordername") if "order" in df.columns else df


def latest_versions(records: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per gbifid: the version with the greatest lastinterpreted."""
    cols = [c for c in (cols or records.columns) if c not in ("gbifid", "lastinterpreted")]
    best = records.groupBy("gbifid").agg(F.max(F.struct("lastinterpreted", *cols)).alias("__v"))
    return best.select("gbifid", "__v.*")


def coordinate_problem(lat: str = "decimallatitude", lon: str = "decimallongitude"):
    """Why a record's coordinates are unusable, or NULL when they are fine."""
    la, lo = F.col(lat), F.col(lon)
    return (F.when(la.isNull() | lo.isNull(), F.lit("missing coordinates"))
            .when(~la.between(-90, 90), F.lit("latitude out of range"))
            .when(~lo.between(-180, 180), F.lit("longitude out of range"))
            .when((la == 0) & (lo == 0), F.lit("zero coordinates")))


def clean_countrycode(c: str = "countrycode"):
    v = F.upper(F.trim(F.col(c)))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


RECORD_COLS = ["taxonkey", "species", "scientificname", "countrycode", "eventdate",
               "decimallatitude", "decimallongitude"]


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid version of every record: gbifid, taxonkey, species, scientificname,
    countrycode (cleaned), eventdate, lon, lat."""
    latest = latest_versions(raw_records(spark, folder).select("gbifid", "lastinterpreted", *RECORD_COLS))
    return latest.where(coordinate_problem().isNull()).select(
        "gbifid", "taxonkey", "species", "scientificname", clean_countrycode().alias("countrycode"),
        "eventdate", F.col("decimallongitude").alias("lon"), F.col("decimallatitude").alias("lat"))


def common_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxon: distinct non-empty trimmed vernacular names joined by ';' in code-point order."""
    v = read_table(spark, folder, "vernacular_names").select(
        "taxonid", F.trim("vernacularname").alias("n")).where("n <> ''")
    return v.groupBy("taxonid").agg(F.array_join(F.array_sort(F.collect_set("n")), ";").alias("vernacularname"))


def occurrence_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid records with common names, written keyed by gbifid with a 4326 point;
    invalid latest versions are written to a quarantine table with the reason."""
    latest = latest_versions(raw_records(spark, folder).select("gbifid", "lastinterpreted", "ordername", *RECORD_COLS))
    latest = latest.withColumn("reason", coordinate_problem())
    write_table(latest.where(F.col("reason").isNotNull()).select("gbifid", "reason"), spark,
                "occurrence_quarantine")
    ok = latest.where(F.col("reason").isNull()).select(
        "gbifid", "ordername", "taxonkey", "species", "scientificname", clean_countrycode().alias("countrycode"),
        "eventdate", F.col("decimallongitude").alias("lon"), F.col("decimallatitude").alias("lat"))
    out = ok.join(common_names(spark, folder).withColumnRenamed("taxonid", "taxonkey"), "taxonkey", "left") \
        .withColumn("srid", F.lit(4326)).withColumn("geom", G.point_geom("lon", "lat"))
    stored = write_table(out.repartition("gbifid"), spark, "occurrences")
    return stored.select("gbifid", "taxonkey", "species", "scientificname", "countrycode", "eventdate",
                         "lon", "lat", "vernacularname")


def record_basis_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (kingdom, basisofrecord) over the latest version of every gbifid."""
    latest = latest_versions(raw_records(spark, folder).select("gbifid", "lastinterpreted", "kingdom",
                                                               "basisofrecord"))
    return latest.groupBy("kingdom", "basisofrecord").agg(F.count(F.lit(1)).alias("n_records"))


def occurrence_sample_exact(spark: SparkSession, folder: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """Exactly n records: those with the smallest md5(gbifid || ':' || seed)."""
    h = F.md5(F.concat(F.col("gbifid").cast("string"), F.lit(f":{seed}")))
    top = valid_records(spark, folder).select("gbifid", h.alias("h")).orderBy("h").limit(n)
    return top.select(F.row_number().over(Window.orderBy("h")).cast("int").alias("rn"), "gbifid")


def hash_uniform(key, seed: int):
    """A repeatable uniform number in [0, 1) from a key and a seed (first 52 bits of md5)."""
    h = F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16 ** 13)


def occurrence_sample_fraction(spark: SparkSession, folder: str, target: int = 1000, seed: int = 42) -> DataFrame:
    """About ``target`` records, each kept independently with probability min(1, target / N)."""
    recs = valid_records(spark, folder).select("gbifid")
    n = recs.count()
    p = min(1.0, target / n) if n else 1.0
    return recs.where(hash_uniform("gbifid", seed) < p)


def species_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Each species' record points gathered into one MULTIPOINT (gbifid order, repeats kept)."""
    r = valid_records(spark, folder)
    pt_text = F.concat(F.lit("("), G.fmt_num(F.col("lon")), F.lit(" "), G.fmt_num(F.col("lat")), F.lit(")"))
    return r.groupBy("taxonkey").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("lon").alias("xmin"), F.min("lat").alias("ymin"),
        F.max("lon").alias("xmax"), F.max("lat").alias("ymax"),
        F.concat(F.lit("MULTIPOINT("), R.ordered_join(pt_text, [F.col("gbifid")], ","), F.lit(")")).alias("geom_wkt"))


def species_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean record point of each species (repeats counted)."""
    return valid_records(spark, folder).groupBy("taxonkey").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("lon").alias("cx"), F.avg("lat").alias("cy"))


STUDY_BOX = (-123.0, 41.0, -111.0, 51.0)
STUDY_TRIANGLE = "POLYGON((-123 41,-111 41,-117 51,-123 41))"


def occurrences_in_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Records inside the study box, flagged when they also intersect the study triangle."""
    xmin, ymin, xmax, ymax = STUDY_BOX
    r = valid_records(spark, folder).where(F.col("lon").between(xmin, xmax) & F.col("lat").between(ymin, ymax))
    tri = G.parse_wkt(F.lit(STUDY_TRIANGLE))
    return r.select("gbifid", "lon", "lat", G.point_intersects_polygon("lon", "lat", tri).alias("in_window"))


def occurrence_spatial_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Records written range-partitioned and sorted by the z-order key of their 1-degree cell."""
    r = valid_records(spark, folder).select("gbifid", "lon", "lat") \
        .withColumn("cell_i", GR.clamp_cell(F.col("lon") + 180, 359)) \
        .withColumn("cell_j", GR.clamp_cell(F.col("lat") + 90, 179))
    r = r.withColumn("zkey", GR.zorder_key(F.col("cell_i"), F.col("cell_j")))
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    laid = r.repartitionByRange(n, "zkey").sortWithinPartitions("zkey", "gbifid")
    return write_table(laid, spark, "occurrences_by_zkey")


def occurrence_layer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Records as a spatial Parquet dataset partitioned by country, with ISO WKB points and bounds."""
    from geoloom.functions.wkb import point_wkb
    r = valid_records(spark, folder)
    out = r.select("gbifid", "countrycode", point_wkb("lon", "lat").alias("geom_wkb"),
                   F.col("lon").alias("xmin"), F.col("lat").alias("ymin"),
                   F.col("lon").alias("xmax"), F.col("lat").alias("ymax"))
    back = write_table(out, spark, "occurrence_layer", partition_by=["countrycode"])
    return back.select("gbifid", "countrycode", "geom_wkb", "xmin", "ymin", "xmax", "ymax")


def country_record_growth(spark: SparkSession, folder: str, prev_year: int = 2024, curr_year: int = 2025) -> DataFrame:
    """Year-on-year change of records per country, ranked globally and within the continent."""
    latest = latest_versions(raw_records(spark, folder).select("gbifid", "lastinterpreted", "countrycode", "year"))
    latest = latest.withColumn("code", clean_countrycode()).where(F.col("code").isNotNull())
    counts = latest.groupBy("code").agg(
        F.count(F.when(F.col("year") == prev_year, 1)).alias("prev"),
        F.count(F.when(F.col("year") == curr_year, 1)).alias("curr")).where("prev + curr > 0")
    pct = F.when(F.col("prev") > 0, F.round((F.col("curr") - F.col("prev")) * 100.0 / F.col("prev"), 1))
    ci = read_table(spark, folder, "country_info").select(F.col("iso").alias("code"), "continent") \
        .dropDuplicates(["code"])
    # one row per country code: the ranking windows below work on a table bounded by the number of countries
    g = counts.withColumn("pct_change", pct).join(broadcast_if_small(ci), "code", "left")
    return g.select(
        "code", "continent", "prev", "curr", "pct_change",
        F.rank().over(Window.orderBy(F.col("pct_change").desc_nulls_last())).cast("int").alias("rank_global"),
        F.dense_rank().over(Window.partitionBy("continent").orderBy(F.col("pct_change").desc_nulls_last()))
        .cast("int").alias("rank_continent"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what several jobs return.
# ---------------------------------------------------------------------------------------------

LATEST_SQL = """(SELECT * FROM occurrences QUALIFY ROW_NUMBER() OVER (PARTITION BY gbifid ORDER BY lastinterpreted DESC) = 1)"""

RECORD_BASIS_COUNTS_SQL = f"""
SELECT kingdom, basisofrecord, count(*) AS n_records FROM {LATEST_SQL} GROUP BY kingdom, basisofrecord
"""

OCCURRENCE_INGEST_SQL = f"""
WITH l AS {LATEST_SQL},
v AS (SELECT taxonid, string_agg(n, ';' ORDER BY n) AS vernacularname
      FROM (SELECT DISTINCT taxonid, trim(vernacularname) AS n FROM vernacular_names WHERE trim(vernacularname) <> '')
      GROUP BY taxonid)
SELECT gbifid, taxonkey, species, scientificname, nullif(upper(trim(countrycode)), '') AS countrycode, eventdate,
       decimallongitude AS lon, decimallatitude AS lat, v.vernacularname
FROM l LEFT JOIN v ON v.taxonid = l.taxonkey
WHERE decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180
  AND NOT (decimallatitude = 0 AND decimallongitude = 0)
"""

COUNTRY_RECORD_GROWTH_SQL = f"""
WITH l AS (SELECT nullif(upper(trim(countrycode)), '') AS code, year FROM {LATEST_SQL}),
c AS (SELECT code, count(*) FILTER (WHERE year = 2024) AS prev, count(*) FILTER (WHERE year = 2025) AS curr
      FROM l WHERE code IS NOT NULL GROUP BY code HAVING prev + curr > 0),
g AS (SELECT c.*, ci.continent,
             CASE WHEN prev > 0 THEN round((curr - prev) * 100.0 / prev, 1) END AS pct_change
      FROM c LEFT JOIN (SELECT DISTINCT ON (iso) iso, continent FROM country_info) ci ON ci.iso = c.code)
SELECT code, continent, prev, curr, CAST(pct_change AS DOUBLE) AS pct_change,
       CAST(RANK() OVER (ORDER BY pct_change DESC NULLS LAST) AS INTEGER) AS rank_global,
       CAST(DENSE_RANK() OVER (PARTITION BY continent ORDER BY pct_change DESC NULLS LAST) AS INTEGER) AS rank_continent
FROM g
"""

SPECIES_CENTROIDS_SQL = f"""
SELECT taxonkey, count(*) AS n_points, avg(decimallongitude) AS cx, avg(decimallatitude) AS cy FROM {LATEST_SQL}
WHERE decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180
  AND NOT (decimallatitude = 0 AND decimallongitude = 0)
GROUP BY taxonkey
"""

OCCURRENCE_SAMPLE_EXACT_SQL = f"""
WITH r AS (SELECT gbifid FROM {LATEST_SQL}
           WHERE decimallatitude BETWEEN -90 AND 90 AND decimallongitude BETWEEN -180 AND 180
             AND NOT (decimallatitude = 0 AND decimallongitude = 0))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY md5(CAST(gbifid AS VARCHAR) || ':42')) AS INTEGER) AS rn, gbifid
FROM r ORDER BY md5(CAST(gbifid AS VARCHAR) || ':42') LIMIT 100000
"""
