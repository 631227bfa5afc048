"""Country table and alternate-name jobs: local names, language matches, ranks and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.operators.sizing import broadcast_if_small
from geoloom.operators import ranking as R
from geoloom.plans.gazetteer import places
from geoloom.sources.tables import read_table
from geoloom.session import new_table_path


# alternate-name language codes that are not languages (links, postal codes, airport codes ...)
PSEUDO_LANGUAGES = ["", "link", "post", "iata", "wkdt", "unlc"]


def alt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Alternate names with repeated rows collapsed (rows equal in alternatenameid are copies)."""
    return read_table(spark, folder, "alt_names").dropDuplicates(["alternatenameid"])


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_info")


def _double_text(c):
    """Shortest round-trip text of a double, written without exponent for large magnitudes."""
    s = c.cast("string")
    plain = F.regexp_replace(c.cast("decimal(38,10)").cast("string"), r"(\.\d*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when(s.rlike("E") & (F.abs(c) >= 1), plain).otherwise(s)


def country_columns_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the country table as (iso, column_name, value as text) rows."""
    ci = countries(spark, folder)
    as_text = [(_double_text(F.col(f.name)) if f.dataType.typeName() in ("double", "float")
                else F.col(f.name).cast("string")).alias(f.name) for f in ci.schema.fields]
    t = ci.select(F.col("iso").alias("__iso"), *as_text)
    return t.unpivot("__iso", [f.name for f in ci.schema.fields], "column_name", "value") \
        .withColumnRenamed("__iso", "iso")


def country_indicator_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Area, population and density ranks of every country, exported as one JSON array."""
    ci = countries(spark, folder).select("iso", "country", "area", "population")
    ci = ci.withColumn("density", F.when(F.col("area") != 0, F.col("population") / F.col("area")))

    def rank(c):
        # the country table is small and fixed; one ordered window over it is cheap
        return F.rank().over(Window.orderBy(F.col(c).desc_nulls_last())).cast("int")
    out = ci.select("iso", "country", "area", rank("area").alias("area_rank"), "population",
                    rank("population").alias("population_rank"), "density", rank("density").alias("density_rank"))
    from geoloom.sources.jsonout import write_json_array
    write_json_array(out, spark, "country_indicator_ranks")
    return out


def first_language(languages):
    """First listed language code: text before the first ',' then before the first '-'."""
    lang = F.split(F.split(languages, ",").getItem(0), "-").getItem(0)
    return F.when(lang != "", lang)


def place_local_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's name in its country's first language (lowest alternatenameid wins)."""
    p = places(spark, folder).select("geonameid", "countrycode")
    ci = countries(spark, folder).select(F.col("iso").alias("countrycode"),
                                         first_language(F.col("languages")).alias("language"))
    pl = p.join(broadcast_if_small(ci.dropDuplicates(["countrycode"])), "countrycode", "left")
    an = alt_names(spark, folder).select("geonameid", F.col("isolanguage").alias("language"),
                                         "alternatenameid", "alternatename")
    best = pl.join(an, ["geonameid", "language"]).groupBy("geonameid").agg(
        F.min(F.struct("alternatenameid", "alternatename")).alias("b"))
    return pl.join(best, "geonameid", "left").select(
        "geonameid", "countrycode", "language", F.col("b.alternatename").alias("localname"))


def country_language_codes(ci: DataFrame) -> DataFrame:
    """(countrycode, code): each listed language cut before '-', trimmed, empty items dropped."""
    codes = ci.select(F.col("iso").alias("countrycode"), F.explode(F.split("languages", ",")).alias("c"))
    return codes.select("countrycode", F.trim(F.split("c", "-").getItem(0)).alias("code")) \
        .where("code <> ''").distinct()


def place_names_in_country_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Alternate names of each place in any language its country lists (2- or 3-letter codes)."""
    codes = country_language_codes(countries(spark, folder))
    p = places(spark, folder).select("geonameid", "countrycode").join(broadcast_if_small(codes), "countrycode")
    an = alt_names(spark, folder)
    return p.join(an, (p.geonameid == an.geonameid) & (p.code == an.isolanguage)).select(
        p.geonameid, "alternatenameid", "isolanguage", "alternatename")


def preferred_alt_names(spark: SparkSession, folder: str) -> DataFrame:
    """One alternate name per place from real languages: preferred, then short, then not
    historic, then lowest id."""
    an = alt_names(spark, folder).where(~F.col("isolanguage").isin(*PSEUDO_LANGUAGES))
    key = F.struct((F.col("ispreferredname") != "1").alias("a"), (F.col("isshortname") != "1").alias("b"),
                   (F.col("ishistoric") == "1").alias("c"), F.col("alternatenameid").alias("d"),
                   F.col("isolanguage").alias("isolanguage"), F.col("alternatename").alias("alternatename"))
    return an.groupBy("geonameid").agg(F.min(key).alias("k")).select(
        "geonameid", F.col("k.d").alias("alternatenameid"), "k.isolanguage", "k.alternatename")


def _violations(df: DataFrame, table: str, key) -> DataFrame:
    cols = [c for c in df.columns]
    keyed = df.withColumn("__key", key)
    totals = keyed.groupBy("__key").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = totals.where(F.col("__key").isNull() | (F.col("n_rows") > 1))
    distinct_rows = keyed.join(bad.select("__key"), keyed["__key"].eqNullSafe(bad["__key"]), "left_semi") \
        .dropDuplicates(cols).groupBy("__key").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return R.null_safe_join(bad, distinct_rows, ["__key"]).select(
        F.lit(table).alias("table_name"), F.col("__key").cast("string").alias("key_value"),
        "n_rows", "n_distinct_rows")


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated primary keys of the source tables, with counts of rows and distinct rows."""
    from geoloom.plans.climate import station_id
    return (_violations(read_table(spark, folder, "gazetteer"), "gazetteer", F.col("geonameid"))
            .unionByName(_violations(read_table(spark, folder, "occurrences"), "occurrences", F.col("gbifid")))
            .unionByName(_violations(read_table(spark, folder, "alt_names"), "alt_names",
                                     F.col("alternatenameid")))
            .unionByName(_violations(read_table(spark, folder, "station_lines"), "station_lines",
                                     station_id(F.col("line")))))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what several jobs return.
# ---------------------------------------------------------------------------------------------

PLACE_LOCAL_NAMES_SQL = """
WITH p AS (SELECT DISTINCT geonameid, countrycode FROM gazetteer),
c AS (SELECT DISTINCT ON (iso) iso, nullif(split_part(split_part(languages, ',', 1), '-', 1), '') AS language
      FROM country_info),
pl AS (SELECT p.geonameid, p.countrycode, c.language FROM p LEFT JOIN c ON c.iso = p.countrycode),
a AS (SELECT DISTINCT alternatenameid, geonameid, isolanguage, alternatename FROM alt_names)
SELECT pl.geonameid, pl.countrycode, pl.language,
       (SELECT alternatename FROM a WHERE a.geonameid = pl.geonameid AND a.isolanguage = pl.language
        ORDER BY alternatenameid LIMIT 1) AS localname
FROM pl
"""

PREFERRED_ALT_NAMES_SQL = """
SELECT geonameid, alternatenameid, isolanguage, alternatename
FROM (SELECT DISTINCT * FROM alt_names WHERE isolanguage NOT IN ('', 'link', 'post', 'iata', 'wkdt', 'unlc'))
QUALIFY ROW_NUMBER() OVER (PARTITION BY geonameid ORDER BY ispreferredname <> '1', isshortname <> '1',
                                   ishistoric = '1', alternatenameid) = 1
"""

PLACE_NAMES_IN_COUNTRY_LANGUAGES_SQL = """
WITH codes AS (SELECT DISTINCT iso, trim(split_part(c, '-', 1)) AS code
               FROM (SELECT iso, unnest(string_split(languages, ',')) AS c FROM country_info)
               WHERE trim(split_part(c, '-', 1)) <> ''),
p AS (SELECT DISTINCT geonameid, countrycode FROM gazetteer)
SELECT DISTINCT p.geonameid, a.alternatenameid, a.isolanguage, a.alternatename
FROM p JOIN codes ON codes.iso = p.countrycode
JOIN alt_names a ON a.geonameid = p.geonameid AND a.isolanguage = codes.code
"""

KEY_VIOLATIONS_SQL = """
WITH s AS (SELECT line, nullif(trim(substr(line, 1, 11)), '') AS k FROM station_lines),
t AS (
  SELECT 'gazetteer' AS table_name, CAST(geonameid AS VARCHAR) AS key_value, count(*) AS n_rows,
         count(DISTINCT g) AS n_distinct_rows FROM (SELECT geonameid, g FROM gazetteer g) GROUP BY geonameid
  UNION ALL
  SELECT 'occurrences', CAST(gbifid AS VARCHAR), count(*), count(DISTINCT o) FROM (SELECT gbifid, o FROM occurrences o) GROUP BY gbifid
  UNION ALL
  SELECT 'alt_names', CAST(alternatenameid AS VARCHAR), count(*), count(DISTINCT a) FROM (SELECT alternatenameid, a FROM alt_names a) GROUP BY alternatenameid
  UNION ALL
  SELECT 'station_lines', k, count(*), count(DISTINCT line) FROM s GROUP BY k)
SELECT table_name, key_value, n_rows, n_distinct_rows FROM t WHERE key_value IS NULL OR n_rows > 1
"""


def document_keys(docs: DataFrame) -> DataFrame:
    """Distinct top-level keys of JSON object documents, with the number of documents having each."""
    keys = docs.where(F.col("doc").isNotNull()).select(F.explode(F.json_object_keys(F.col("text"))).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_documents"))


def country_factbook_keys(spark: SparkSession, path: str) -> DataFrame:
    """Top-level keys of a country factbook held as one JSON document per line under ``path``."""
    from geoloom.sources.documents import read_documents
    return document_keys(read_documents(spark, path))

COUNTRY_INDICATOR_RANKS_SQL = """
WITH c AS (SELECT iso, country, area, population,
                  CASE WHEN area <> 0 THEN population / area END AS density FROM country_info)
SELECT iso, country, area, CAST(RANK() OVER (ORDER BY area DESC NULLS LAST) AS INTEGER) AS area_rank,
       population, CAST(RANK() OVER (ORDER BY population DESC NULLS LAST) AS INTEGER) AS population_rank,
       density, CAST(RANK() OVER (ORDER BY density DESC NULLS LAST) AS INTEGER) AS density_rank
FROM c
"""


def resolve_list(df: DataFrame, key: str, col: str, lookup: DataFrame, n: int = 3) -> DataFrame:
    """First ``n`` codes of a comma list, each cut before '-' and trimmed, resolved through
    ``lookup`` (``code2``, ``code3``, ``name``: a code matches either column) to names with
    blanks collapsed, kept in list order; an unresolved code leaves a NULL slot."""
    items = df.select(key, F.posexplode(F.slice(F.split(col, ","), 1, n)).alias("pos", "raw")) \
        .select(key, "pos", F.trim(F.split("raw", "-").getItem(0)).alias("code"))
    lk = lookup.select("code2", "code3", F.trim(F.regexp_replace("name", r"\s+", " ")).alias("name"))
    two = items.join(lk.select(F.col("code2").alias("code"), "name").dropDuplicates(["code"]), "code", "left") \
        .withColumnRenamed("name", "n2")
    both = two.join(lk.select(F.col("code3").alias("code"), F.col("name").alias("n3")).dropDuplicates(["code"]),
                    "code", "left")
    named = both.select(key, "pos", F.coalesce("n2", "n3").alias("name"))
    return named.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))),
                                              lambda e: e["name"]).alias("names"))


def country_language_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the first three languages of each country, without 'Modern' and notes in brackets.

    A code that the language list lacks leaves a NULL in its place; a country without languages has an empty list."""
    info = read_table(spark, folder, "country_info").select("iso", "country", "languages")
    name = F.regexp_replace(F.regexp_replace("languagename", r"(\s*\([^()]*\))+\s*$", ""), r"^Modern\s+", "")
    codes = read_table(spark, folder, "language_codes").select(
        F.nullif("iso_639_1", F.lit("")).alias("code2"), F.nullif("iso_639_3", F.lit("")).alias("code3"), name.alias("name"))
    names = resolve_list(info.where(F.trim("languages") != ""), "iso", "languages", codes)
    return info.join(names, "iso", "left").select("iso", "country", F.coalesce("names", F.array().cast("array<string>")).alias("names"))
