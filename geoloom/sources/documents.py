"""JSON documents: one document per line (or per file) read as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Rows ``(doc_path, doc)``: ``doc`` is the parsed document (VARIANT; NULL when the text is not
    JSON), ``text`` the raw text."""
    t = spark.read.option("wholetext", str(whole_files).lower()).text(path)
    return t.select(F.col("_metadata.file_path").alias("doc_path"), F.col("value").alias("text"),
                    F.try_parse_json("value").alias("doc"))
