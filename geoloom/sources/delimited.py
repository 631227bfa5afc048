"""Delimited text: typed loads and exports (tab- or comma-separated, header optional).

NULL is written as an empty field; fields holding the separator, a newline or a double quote are
quoted, with inner quotes doubled. Reading uses the same rules and an explicit schema, so nothing
is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoloom.session import new_table_path


def _options(sep: str, header: bool) -> dict:
    return {"sep": sep, "header": str(header).lower(), "quote": '"', "escape": '"',
            "multiLine": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "FAILFAST"}


def write_delimited(df: DataFrame, spark: SparkSession, name: str, sep: str = "\t", header: bool = True) -> str:
    """Write ``df`` as delimited UTF-8 text files; returns the folder."""
    path = new_table_path(spark, name)
    opts = _options(sep, header) | {"nullValue": "", "emptyValue": '""'}
    opts.pop("mode")
    opts.pop("multiLine")
    df.write.options(**opts).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t", header: bool = True,
                   encoding: str = "UTF-8", mode: str = "FAILFAST") -> DataFrame:
    """Typed load of delimited text with an explicit schema."""
    opts = _options(sep, header)
    # an empty field is NULL, a quoted empty one is empty text: the parser must name them differently
    opts.update(encoding=encoding, mode=mode, nullValue="\0", emptyValue="")
    return spark.read.schema(schema).options(**opts).csv(path)
