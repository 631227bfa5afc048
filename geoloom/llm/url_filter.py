"""URL filter: hand-written rules, and gradient-boosted trees where no rule fits.

Rules name a host and the beginning of a path, such as ``example.org/en/``. A rule fits its host and
all subdomains; of several that fit, the longest decides. The trees judge every other URL by its
length, depth, share of digits, entropy, number of parameters and how often labelled URLs with the same
host ending or the same first folder were blocked. They are trained on labelled URLs, of which at most
``SAMPLE`` are used, picked by a hash. URLs that a rule decides can serve as labelled ones.

Defined results: a null URL or one without ``://`` has an empty host and path, fits no rule and is
judged by the trees; with labels of one kind only, that kind is the verdict for every other URL; an
empty table gives an empty result; repeated rows get equal verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.session import cut_lineage

SAMPLE = 20_000
#: what the verdicts for a site's own lists are based on: (host and path, verdict)
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "ending_rate", "folder_rate"]


def host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def deciding_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), or null. Needs columns ``host`` and ``path``."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, folder = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + folder)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical(df: DataFrame) -> DataFrame:
    """Adds the features that need no labels, and the ``ending`` and ``folder`` whose rates are learnt."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    return df.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&#=]+=")).cast("double"),
        "ending": F.regexp_extract("host", r"([^.]*\.?[^.]*)$", 1), "folder": F.regexp_extract("path", r"^/([^/]*)/", 1)})


@dataclass
class UrlModel:
    """Trees and the block rates of host endings and first folders; ``trees`` is None if one verdict holds for all."""
    trees: GBTClassificationModel | None
    rates: dict[str, DataFrame]
    base: float

    def with_rates(self, df: DataFrame) -> DataFrame:
        for name, rates in self.rates.items():
            df = df.join(F.broadcast(rates), name, "left").withColumn(f"{name}_rate", F.coalesce(f"{name}_rate", F.lit(self.base)))
        return df

    def probability(self, df: DataFrame) -> DataFrame:
        """Adds ``blocked``, the probability that a URL is to be blocked."""
        if self.trees is None:
            return df.withColumn("blocked", F.lit(self.base))
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(self.with_rates(df))
        return self.trees.transform(ready).withColumn("blocked", vector_to_array("probability")[1])


def train(labelled: DataFrame, trees: int = 20, depth: int = 4, most: int = SAMPLE) -> UrlModel:
    """Fits the trees to ``labelled``: columns ``url``, ``host``, ``path`` and ``label`` (1 to block).

    The rates have at most ``most`` rows each, as they come from the sample."""
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(most)
    sample = cut_lineage(lexical(sample.withColumn("label", F.col("label").cast("double"))))
    n, blocked = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    base = blocked / n if n else 0.0
    if blocked in (0, n):
        return UrlModel(None, {}, base)
    rates = {name: cut_lineage(sample.groupBy(name).agg(((F.sum("label") + 10 * base) / (F.count("label") + 10)).alias(f"{name}_rate")))
             for name in ("ending", "folder")}
    model = UrlModel(None, rates, base)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(model.with_rates(sample)).select("features", "label")
    model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=42).fit(cut_lineage(rows.coalesce(4)))
    return model


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None,
          page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked) of every page.

    ``labelled`` has columns ``url`` and ``label``; without it, the URLs that ``rules`` decide are learnt from."""
    parts = lambda df, u: df.withColumns({"host": F.coalesce(host(u), F.lit("")), "path": F.coalesce(path(u), F.lit(""))})
    named = parts(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")), F.col("url")) \
        .withColumn("decided", deciding_rule(rules))
    if labelled is None:
        known = named.where("decided IS NOT NULL").withColumn("label", (F.col("decided.verdict") == "block").cast("int"))
    else:
        known = parts(labelled.where("label IS NOT NULL"), F.col("url"))
    model = train(known.select("url", "host", "path", "label"))
    scored = model.probability(lexical(named))
    return scored.select("page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce(
        "decided.verdict", F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")).alias("verdict"), "blocked")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by rule where one fits."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
