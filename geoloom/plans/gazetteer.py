"""Gazetteer jobs: the place layer, its labels, ranks, top lists, grids and atlas pages.

All jobs start from the delivered ``gazetteer`` table, collapse repeated rows on ``geonameid``
(repeats are exact copies) and work on points (lon, lat) in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.sizing import broadcast_if_small
from geoloom.operators import ranking as R
from geoloom.operators import grid as GR
from geoloom.sources.tables import read_table
from geoloom.session import write_table


def places(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """Distinct places (one row per geonameid) that meet ``where``, which is applied in the scan."""
    raw = read_table(spark, folder, "gazetteer")
    return (raw if where is None else raw.where(where)).dropDuplicates(["geonameid"])


# Feature class letters and their readable labels.
FEATURE_CLASS_LABELS = {
    "A": "administrative", "H": "water", "L": "area", "P": "populated place", "R": "road",
    "S": "spot", "T": "terrain", "U": "undersea", "V": "vegetation",
}


def place_layer(raw: DataFrame, feature_codes: DataFrame) -> DataFrame:
    """Typed place layer from raw gazetteer rows: quotes cleaned, point geometry, feature labels."""
    fc = feature_codes.select(F.col("featurecode").alias("__fc"), F.col("name").alias("fcode_name"),
                              F.col("description").alias("fcode_desc")).dropDuplicates(["__fc"])
    p = raw.dropDuplicates(["geonameid"]).withColumn("__fc", F.concat(F.col("featureclass"), F.lit("."),
                                                                      F.col("featurecode")))
    return (p.join(broadcast_if_small(fc), "__fc", "left")
            .select("geonameid", F.translate("name", '"', "'").alias("name"), "asciiname", "countrycode",
                    "featureclass", "featurecode", "population", "elevation", "dem",
                    F.col("lon").alias("x"), F.col("lat").alias("y"), "fcode_name", "fcode_desc"))


def gazetteer_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Place layer from the gazetteer, written clustered by location (z-order of 1-degree cells)."""
    layer = place_layer(read_table(spark, folder, "gazetteer"), read_table(spark, folder, "feature_codes"))
    return write_spatially_clustered(spark, layer, "places", "x", "y")


def write_spatially_clustered(spark: SparkSession, df: DataFrame, name: str, x: str, y: str) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by the z-order key of its 1-degree cell, so files
    cover compact areas and bounding-box filters skip most of them via Parquet min/max stats."""
    z = GR.zorder_key(GR.clamp_cell(F.col(x) + 180, 359), GR.clamp_cell(F.col(y) + 90, 179))
    keyed = df.withColumn("__z", z)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    laid = keyed.repartitionByRange(n, "__z").sortWithinPartitions("__z").drop("__z")
    return write_table(laid, spark, name)


def feature_class_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Readable label for each place's one-letter feature class ('' when unknown)."""
    m = F.create_map(*[F.lit(v) for kv in FEATURE_CLASS_LABELS.items() for v in kv])
    return places(spark, folder).select(
        "geonameid", "featureclass", F.coalesce(m[F.col("featureclass")], F.lit("")).alias("class_label"))


def population_ranks(p: DataFrame) -> DataFrame:
    """Adds pop_rank (populated places by population) and mt_rank (mountains by dem) per country."""
    ppl = R.competition_rank_desc(p.where(F.col("featurecode").startswith("PPL")).select(
        "geonameid", "countrycode", "population"), ["countrycode"], "population", "pop_rank")
    mt = R.competition_rank_desc(p.where(F.col("featurecode") == "MT").select(
        "geonameid", "countrycode", "dem"), ["countrycode"], "dem", "mt_rank")
    return (p.join(ppl.select("geonameid", "pop_rank"), "geonameid", "left")
            .join(mt.select("geonameid", "mt_rank"), "geonameid", "left"))


def place_population_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each populated place by population and of each mountain by height, per country."""
    return population_ranks(places(spark, folder)).select(
        "geonameid", "countrycode", "featurecode", "pop_rank", "mt_rank")


def _height(c_elev="elevation", c_dem="dem"):
    return F.coalesce(F.col(c_elev), F.col(c_dem))


def country_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """The five most populous places of each country as one 'name.....1,234' list."""
    p = places(spark, folder, F.col("featurecode").startswith("PPL"))
    w = Window.partitionBy("countrycode").orderBy(F.col("population").desc())
    top = p.withColumn("pop_rank", F.rank().over(w)).where("pop_rank <= 5")
    entry = F.concat(F.col("name"), F.lit("....."), F.format_number(F.col("population"), 0))
    return top.groupBy("countrycode").agg(
        R.ordered_join(entry, [-F.col("population"), F.col("geonameid")], ";").alias("pop_ranks"))


def country_top_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest mountains of each country as one 'name.....1,234m' list."""
    p = places(spark, folder, F.col("featurecode") == "MT")
    w = Window.partitionBy("countrycode").orderBy(F.col("dem").desc())
    top = p.withColumn("mt_rank", F.rank().over(w)).where("mt_rank <= 3")
    entry = F.concat(F.col("name"), F.lit("....."), F.format_number(_height(), 0), F.lit("m"))
    return top.groupBy("countrycode").agg(
        R.ordered_join(entry, [-F.col("dem"), F.col("geonameid")], ";").alias("mt_ranks"))


def top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places maps label first: top-five towns, top-three mountains and capitals, with ranks."""
    ranked = population_ranks(places(spark, folder))
    return ranked.where((F.col("pop_rank") <= 5) | (F.col("mt_rank") <= 3) | (F.col("featurecode") == "PPLC")) \
        .select("geonameid", "name", "countrycode", "featurecode", "population", "dem", "pop_rank", "mt_rank")


def gazetteer_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Top places, written as a table."""
    return write_table(top_places(spark, folder), spark, "top_places")


def top_places_delimited_export(spark: SparkSession, folder: str) -> DataFrame:
    """Top places written as tab-separated text with a header, and read back by the same rules."""
    from geoloom.sources import delimited
    df = top_places(spark, folder)
    path = delimited.write_delimited(df, spark, "top_places_tsv", sep="\t")
    return delimited.read_delimited(spark, path, df.schema, sep="\t", header=True)


def top_places_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's top five places as a Markdown table."""
    p = places(spark, folder, F.col("featurecode").startswith("PPL"))
    w = Window.partitionBy("countrycode").orderBy(F.col("population").desc())
    top = p.withColumn("pop_rank", F.rank().over(w)).where("pop_rank <= 5")
    name = F.regexp_replace(F.regexp_replace(F.col("name"), r"\|", r"\\|"), r"\r\n|\n|\r", " ")
    line = F.concat(F.lit("| "), F.col("pop_rank").cast("string"), F.lit(" | "), name, F.lit(" | "),
                    F.format_number(F.col("population"), 0), F.lit(" |"))
    header = "| rank | name | population |\n| --- | --- | --- |\n"
    return top.groupBy("countrycode").agg(F.concat(F.lit(header), R.ordered_join(
        line, [F.col("pop_rank"), F.col("geonameid")], "\n")).alias("report"))


def top_population_dense_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Places holding the ten largest distinct population values, ties kept."""
    p = places(spark, folder)
    top = R.top_distinct_values(p, "population", 10)
    return p.join(F.broadcast(top), "population").select(
        "geonameid", "name", "countrycode", "population", "dense_rank")


def place_serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense serial ids 1..n in geonameid order."""
    ids = read_table(spark, folder, "gazetteer").select("geonameid").distinct()
    return R.dense_serial_ids(ids, "geonameid", "fid")


def population_quartile_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Four classes by interpolated population quartiles, with bounds and member ranges."""
    p = places(spark, folder, F.col("population") > 0).select("population")
    # Exact interpolated percentiles computed over the (much smaller) table of distinct values.
    counts = p.groupBy("population").agg(F.count(F.lit(1)).alias("n"))
    q = counts.agg(F.percentile(F.col("population"), F.array(*[F.lit(v) for v in (0.25, 0.5, 0.75)]),
                                F.col("n")).alias("q"),
                   F.min("population").cast("double").alias("q0"),
                   F.max("population").cast("double").alias("q4"))
    cls = (F.when(F.col("population") <= F.col("q")[0], 1).when(F.col("population") <= F.col("q")[1], 2)
           .when(F.col("population") <= F.col("q")[2], 3).otherwise(4))
    bounds = F.array(F.col("q0"), F.col("q")[0], F.col("q")[1], F.col("q")[2], F.col("q4"))
    # the quartile table has one row; crossing with it is a broadcast of a single row
    return (counts.crossJoin(F.broadcast(q)).withColumn("quartile_class", cls.cast("int"))
            .groupBy("quartile_class").agg(
                F.first(bounds[F.col("quartile_class") - 1]).alias("lower_bound"),
                F.first(bounds[F.col("quartile_class")]).alias("upper_bound"),
                F.sum("n").cast("bigint").alias("n_places"),
                F.min("population").alias("min_pop"), F.max("population").alias("max_pop")))


def nearest_places_to_point(spark: SparkSession, folder: str, lon: float = 10.0, lat: float = 45.0,
                            k: int = 10) -> DataFrame:
    """The k places nearest one location (planar degrees), ties by geonameid."""
    p = places(spark, folder).withColumn(
        "distance", F.hypot(F.col("lon") - F.lit(lon), F.col("lat") - F.lit(lat)))
    top = p.orderBy("distance", "geonameid").limit(k).select("geonameid", "name", "distance")
    return top.withColumn("rn", F.row_number().over(Window.orderBy("distance", "geonameid")).cast("int")) \
        .select("rn", "geonameid", "name", "distance")


def capital_row_labels(spark: SparkSession, folder: str, step: float = 5.0) -> DataFrame:
    """Capital names snapped to the same grid row merged into one label, anchored at the west end."""
    c = places(spark, folder, F.col("featurecode") == "PPLC")
    c = c.withColumn("sx", F.bround(F.col("lon") / step, 0) * step + 0.0) \
         .withColumn("sy", F.bround(F.col("lat") / step, 0) * step + 0.0)
    return c.groupBy("sy").agg(
        F.min("sx").alias("anchor_x"), F.count(F.lit(1)).alias("n"),
        R.ordered_join(F.col("name"), [F.col("sx"), F.col("lon"), F.col("geonameid")], " ").alias("label")) \
        .select("sy", "anchor_x", "n", "label")


def capital_buffers(spark: SparkSession, folder: str, radius: float = 1.0, quad_segs: int = 16) -> DataFrame:
    """A circle of ``radius`` degrees round every capital, as a polygon with 4*quad_segs segments."""
    from geoloom.operators import construct
    c = places(spark, folder, F.col("featurecode") == "PPLC")
    g = construct.point_buffer(F.col("lon"), F.col("lat"), radius, quad_segs)
    return c.select("geonameid", g.alias("g")).select(
        "geonameid", G.area("g").alias("area"), G.n_points("g").alias("n_points"),
        G.to_wkt("g").alias("geom_wkt"))


def atlas_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Main places and peaks of each page of a 10-degree world atlas (closed page boxes)."""
    p = places(spark, folder)
    a = (F.col("lon") + 180) / 10
    b = (F.col("lat") + 90) / 10
    cand = p.withColumn("i", F.explode(F.sequence(F.floor(a) - 1, F.floor(a) + 1))) \
            .withColumn("j", F.explode(F.sequence(F.floor(b) - 1, F.floor(b) + 1)))
    on_page = (F.col("i").between(0, 35) & F.col("j").between(0, 17)
               & (F.col("lon") >= -180 + 10 * F.col("i")) & (F.col("lon") <= -170 + 10 * F.col("i"))
               & (F.col("lat") >= -90 + 10 * F.col("j")) & (F.col("lat") <= -80 + 10 * F.col("j")))
    cand = cand.where(on_page).withColumn("page", (36 * F.col("j") + F.col("i") + 1).cast("int"))
    is_place = F.col("featurecode").isin("PPLC", "PPLA") | (F.col("population") >= 100000)
    is_peak = F.col("featurecode") == "MT"

    def coord(v, neg, pos):
        return F.concat(F.format_string("%.1f", F.round(F.abs(v), 1)), F.when(v < 0, F.lit(neg)).otherwise(F.lit(pos)))
    label = F.concat(F.col("name"), F.lit(" "), _height().cast("string"), F.lit("m ("),
                     coord(F.col("lon"), "W", "E"), F.lit("/"), coord(F.col("lat"), "S", "N"), F.lit(")"))
    cand = cand.where(is_place | is_peak).select(
        "page", F.when(is_place, F.struct((-F.col("population")).alias("k"), F.col("geonameid").alias("g"),
                                          F.col("name").alias("v"))).alias("pl"),
        F.when(is_peak, F.struct((-F.col("dem")).alias("k"), F.col("geonameid").alias("g"),
                                 label.alias("v"))).alias("pk"))
    return cand.groupBy("page").agg(
        F.transform(F.array_sort(F.collect_list("pl")), lambda e: e["v"]).alias("places"),
        F.transform(F.array_sort(F.collect_list("pk")), lambda e: e["v"]).alias("peaks"))


def world_square_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The 0.2-degree world grid (1,620,000 cells) with the number of places per cell."""
    p = places(spark, folder)
    cells = GR.fifth_degree_cell(p, "lon", "lat").groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"))
    grid = GR.world_grid(spark, 5)
    return grid.join(cells, ["i", "j"], "left").select(
        "i", "j", "xmin", "ymin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_places"))


def cell_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the places in every 0.2-degree cell (closed squares), most populous first."""
    p = places(spark, folder)
    cells = GR.touching_cells(p, "lon", "lat", 5, 0.0)
    return cells.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n_places"),
        R.ordered_join(F.col("name"), [-F.col("population"), F.col("geonameid")], ",").alias("places"))


def place_reach_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cells each place touches ('0') and reaches within 0.1 degree ('01'), as a distinct set."""
    p = places(spark, folder).select("name", "lon", "lat")
    near = GR.touching_cells(p, "lon", "lat", 5, 0.1)
    direct = near.where(F.col("d") == 0).select("name", F.lit("0").alias("buffer"), "i", "j")
    reach = near.select("name", F.lit("01").alias("buffer"), "i", "j")
    return direct.unionByName(reach).distinct()


def capital_leader_lines(spark: SparkSession, folder: str, radius: float = 10.0) -> DataFrame:
    """Leader line from each capital to a ring round its continent's mean capital point."""
    ci = read_table(spark, folder, "country_info").select("geonameid", "continent").dropDuplicates(["geonameid"])
    caps = places(spark, folder).join(broadcast_if_small(ci), "geonameid")
    centre = caps.groupBy("continent").agg(F.avg("lon").alias("cx"), F.avg("lat").alias("cy"))
    j = R.null_safe_join(caps, centre, ["continent"])
    d = F.hypot(F.col("lon") - F.col("cx"), F.col("lat") - F.col("cy"))
    ex = F.when(d > 0, F.col("cx") + (F.col("lon") - F.col("cx")) * radius / d)
    ey = F.when(d > 0, F.col("cy") + (F.col("lat") - F.col("cy")) * radius / d)
    return j.select("geonameid", "continent", ex.alias("end_x"), ey.alias("end_y"),
                    F.abs(d - radius).alias("length"))


def country_letter_points(spark: SparkSession, folder: str, step: float = 0.5) -> DataFrame:
    """Each country name spelled as one point per character eastward from its capital's rounded point."""
    ci = read_table(spark, folder, "country_info").select("iso", "country", "geonameid")
    p = places(spark, folder).select("geonameid", "lon", "lat")
    j = ci.join(p, "geonameid")
    chars = F.posexplode(F.regexp_extract_all(F.col("country"), F.lit("(?s)."), 0))
    return j.select("iso", "lon", "lat", chars).select(
        "iso", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("ch"),
        (F.round(F.col("lon"), 0) + step * F.col("pos")).alias("x"), F.round(F.col("lat"), 0).alias("y"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per delivered table) stating what several jobs return.
# ---------------------------------------------------------------------------------------------

FEATURE_CLASS_LABELS_SQL = """
SELECT geonameid, featureclass,
       CASE featureclass WHEN 'A' THEN 'administrative' WHEN 'H' THEN 'water' WHEN 'L' THEN 'area'
            WHEN 'P' THEN 'populated place' WHEN 'R' THEN 'road' WHEN 'S' THEN 'spot' WHEN 'T' THEN 'terrain'
            WHEN 'U' THEN 'undersea' WHEN 'V' THEN 'vegetation' ELSE '' END AS class_label
FROM (SELECT DISTINCT * FROM gazetteer)
"""

PLACE_POPULATION_RANKS_SQL = """
WITH p AS (SELECT DISTINCT * FROM gazetteer),
ppl AS (SELECT geonameid, CAST(RANK() OVER (PARTITION BY countrycode ORDER BY population DESC) AS INTEGER) AS pop_rank
        FROM p WHERE featurecode LIKE 'PPL%'),
mt AS (SELECT geonameid, CAST(RANK() OVER (PARTITION BY countrycode ORDER BY dem DESC) AS INTEGER) AS mt_rank
       FROM p WHERE featurecode = 'MT')
SELECT p.geonameid, countrycode, featurecode, pop_rank, mt_rank
FROM p LEFT JOIN ppl USING (geonameid) LEFT JOIN mt USING (geonameid)
"""

COUNTRY_TOP_PLACES_SQL = """
WITH r AS (SELECT *, RANK() OVER (PARTITION BY countrycode ORDER BY population DESC) AS rk
           FROM (SELECT DISTINCT * FROM gazetteer WHERE featurecode LIKE 'PPL%'))
SELECT countrycode, string_agg(name || '.....' || format('{:,}', population), ';'
                               ORDER BY population DESC, geonameid) AS pop_ranks
FROM r WHERE rk <= 5 GROUP BY countrycode
"""

COUNTRY_TOP_PEAKS_SQL = """
WITH r AS (SELECT *, RANK() OVER (PARTITION BY countrycode ORDER BY dem DESC) AS rk
           FROM (SELECT DISTINCT * FROM gazetteer WHERE featurecode = 'MT'))
SELECT countrycode, string_agg(name || '.....' || format('{:,}', coalesce(elevation, dem)) || 'm', ';'
                               ORDER BY dem DESC, geonameid) AS mt_ranks
FROM r WHERE rk <= 3 GROUP BY countrycode
"""

TOP_POPULATION_DENSE_RANKS_SQL = """
WITH r AS (SELECT *, DENSE_RANK() OVER (ORDER BY population DESC) AS dr FROM (SELECT DISTINCT * FROM gazetteer))
SELECT geonameid, name, countrycode, population, CAST(dr AS INTEGER) AS dense_rank FROM r WHERE dr <= 10
"""

PLACE_SERIAL_IDS_SQL = """
SELECT geonameid, CAST(ROW_NUMBER() OVER (ORDER BY geonameid) AS BIGINT) AS fid
FROM (SELECT DISTINCT geonameid FROM gazetteer)
"""

POPULATION_QUARTILE_CLASSES_SQL = """
WITH p AS (SELECT DISTINCT geonameid, population FROM gazetteer WHERE population > 0),
q AS (SELECT quantile_cont(population, 0.25) AS q1, quantile_cont(population, 0.5) AS q2,
             quantile_cont(population, 0.75) AS q3, CAST(min(population) AS DOUBLE) AS q0,
             CAST(max(population) AS DOUBLE) AS q4 FROM p),
c AS (SELECT p.population, q.*, CASE WHEN population <= q1 THEN 1 WHEN population <= q2 THEN 2
                                     WHEN population <= q3 THEN 3 ELSE 4 END AS k FROM p, q)
SELECT CAST(k AS INTEGER) AS quartile_class,
       any_value(CASE k WHEN 1 THEN q0 WHEN 2 THEN q1 WHEN 3 THEN q2 ELSE q3 END) AS lower_bound,
       any_value(CASE k WHEN 1 THEN q1 WHEN 2 THEN q2 WHEN 3 THEN q3 ELSE q4 END) AS upper_bound,
       count(*) AS n_places, min(population) AS min_pop, max(population) AS max_pop
FROM c GROUP BY k
"""

NEAREST_PLACES_TO_POINT_SQL = """
WITH p AS (SELECT DISTINCT geonameid, name, sqrt((lon - 10.0) * (lon - 10.0) + (lat - 45.0) * (lat - 45.0)) AS d
           FROM gazetteer)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY d, geonameid) AS INTEGER) AS rn, geonameid, name, d AS distance
FROM p ORDER BY d, geonameid LIMIT 10
"""

CAPITAL_ROW_LABELS_SQL = """
WITH s AS (SELECT *, 5 * round_even(lon / 5, 0) AS sx, 5 * round_even(lat / 5, 0) AS sy
           FROM (SELECT DISTINCT geonameid, name, lon, lat FROM gazetteer WHERE featurecode = 'PPLC'))
SELECT sy + 0.0 AS sy, min(sx) + 0.0 AS anchor_x, count(*) AS n,
       string_agg(name, ' ' ORDER BY sx, lon, geonameid) AS label
FROM s GROUP BY sy
"""

WORLD_SQUARE_GRID_SQL = """
WITH p AS (SELECT DISTINCT geonameid, CAST(lon AS DECIMAL(18, 8)) AS x, CAST(lat AS DECIMAL(18, 8)) AS y FROM gazetteer),
c AS (SELECT LEAST(CAST(floor(x * 5) AS INTEGER), 899) AS i, LEAST(CAST(floor(y * 5) AS INTEGER), 449) AS j FROM p),
n AS (SELECT i, j, count(*) AS n FROM c GROUP BY i, j),
g AS (SELECT CAST(a.i AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j FROM range(-900, 900) a(i), range(-450, 450) b(j))
SELECT g.i, g.j, g.i / 5.0 AS xmin, g.j / 5.0 AS ymin, CAST(coalesce(n.n, 0) AS BIGINT) AS n_places
FROM g LEFT JOIN n USING (i, j)
"""

CELL_PLACE_NAMES_SQL = """
WITH p AS (SELECT DISTINCT geonameid, name, population, CAST(lon AS DECIMAL(18, 8)) AS x,
                  CAST(lat AS DECIMAL(18, 8)) AS y FROM gazetteer),
ci AS (SELECT *, unnest(CASE WHEN x * 5 = floor(x * 5) THEN [floor(x * 5) - 1, floor(x * 5)]
                             ELSE [floor(x * 5)] END) AS i FROM p),
cj AS (SELECT *, unnest(CASE WHEN y * 5 = floor(y * 5) THEN [floor(y * 5) - 1, floor(y * 5)]
                             ELSE [floor(y * 5)] END) AS j FROM ci)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, count(*) AS n_places,
       string_agg(name, ',' ORDER BY population DESC, geonameid) AS places
FROM cj WHERE i BETWEEN -900 AND 899 AND j BETWEEN -450 AND 449 GROUP BY i, j
"""

GAZETTEER_INGEST_SQL = """
SELECT DISTINCT g.geonameid, replace(g.name, '"', '''') AS name, g.asciiname, g.countrycode, g.featureclass,
       g.featurecode, g.population, g.elevation, g.dem, g.lon AS x, g.lat AS y,
       f.name AS fcode_name, f.description AS fcode_desc
FROM gazetteer g LEFT JOIN feature_codes f ON f.featurecode = g.featureclass || '.' || g.featurecode
"""

TOP_PLACES_REPORT_SQL = """
WITH r AS (SELECT *, RANK() OVER (PARTITION BY countrycode ORDER BY population DESC) AS rk
           FROM (SELECT DISTINCT * FROM gazetteer WHERE featurecode LIKE 'PPL%'))
SELECT countrycode,
       '| rank | name | population |' || chr(10) || '| --- | --- | --- |' || chr(10) ||
       string_agg('| ' || rk || ' | ' || regexp_replace(replace(name, '|', '\\|'), '\\r\\n|\\n|\\r', ' ', 'g') || ' | '
                  || format('{:,}', population) || ' |', chr(10) ORDER BY rk, geonameid) AS report
FROM r WHERE rk <= 5 GROUP BY countrycode
"""

ATLAS_PAGE_INDEX_SQL = """
WITH p AS (SELECT DISTINCT * FROM gazetteer),
pg AS (SELECT CAST(j * 36 + i + 1 AS INTEGER) AS page, -180 + 10 * i AS x0, -170 + 10 * i AS x1,
              -90 + 10 * j AS y0, -80 + 10 * j AS y1 FROM range(0, 36) a(i), range(0, 18) b(j)),
m AS (SELECT pg.page, p.* FROM pg JOIN p ON p.lon BETWEEN pg.x0 AND pg.x1 AND p.lat BETWEEN pg.y0 AND pg.y1),
pl AS (SELECT page, list(name ORDER BY population DESC, geonameid) AS places FROM m
       WHERE featurecode IN ('PPLC', 'PPLA') OR population >= 100000 GROUP BY page),
pk AS (SELECT page, list(name || ' ' || CAST(coalesce(elevation, dem) AS VARCHAR) || 'm (' ||
                         printf('%.1f', round(abs(lon), 1)) || CASE WHEN lon < 0 THEN 'W' ELSE 'E' END || '/' ||
                         printf('%.1f', round(abs(lat), 1)) || CASE WHEN lat < 0 THEN 'S' ELSE 'N' END || ')'
                         ORDER BY dem DESC, geonameid) AS peaks FROM m WHERE featurecode = 'MT' GROUP BY page)
SELECT page, coalesce(pl.places, []) AS places, coalesce(pk.peaks, []) AS peaks
FROM pl FULL JOIN pk USING (page)
"""
