"""Readers for text deliveries: fixed-width records and delimited files with stray quotes,
comment lines and reserved header names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_fixed_width(spark: SparkSession, path: str, fields: Sequence[tuple[str, int, int, str]]) -> DataFrame:
    """Typed fields cut from each line by (name, 1-based start, width, Spark type). Fields are
    trimmed; empty text, text past the end of a short line, or text not of the type is NULL."""
    lines = spark.read.text(path)
    cols = []
    for name, start, width, typ in fields:
        v = F.trim(F.substring("value", start, width))
        v = F.when(v != "", v)
        cols.append((v if typ == "string" else v.try_cast(typ)).alias(name))
    return lines.select(*cols)


def read_dirty(spark: SparkSession, path: str, sep: str = "\t", comment: str | None = "#",
               quote_to: str = "'", rename: dict[str, str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """All-string table from delimited text with a header line: comment lines are dropped, double
    quotes inside fields become ``quote_to`` (so they cannot open quoted fields), and reserved
    header names are renamed."""
    raw = spark.read.option("encoding", encoding).text(path)
    if comment:
        raw = raw.where(~F.col("value").startswith(comment))
    cleaned = raw.select(F.translate("value", '"', quote_to).alias("value"))
    header = cleaned.limit(1).first()
    if header is None:
        return spark.createDataFrame([], "value string")
    names = header["value"].split(sep)
    body = cleaned.where(F.col("value") != header["value"])
    parts = F.split("value", re.escape(sep), -1)
    rename = rename or {}
    return body.select(*[F.try_element_at(parts, F.lit(i + 1)).alias(rename.get(n, n)) for i, n in enumerate(names)])
