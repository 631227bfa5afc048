"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes inserts, deletes or recounts documents. It is summed to one signed row for each
source, language and version before anything is stored, and these rows are added to the table. Totals
are sums of the stored rows, so a batch costs what it changes and never a recount.

A batch may be committed again after a failure or a repeated delivery. Every attempt is stored under
its own name with the number of rows that it has; totals use the first whole attempt of each batch.

Defined results: null keys form groups of their own; a null count adds no tokens; a change of unknown
kind adds nothing; an empty batch leaves the totals as they are; groups that reach no documents and no
tokens stay listed with zeros.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.session import cut_lineage

KEYS = ["source", "lang", "version"]
#: how rank files expect a text to be split before pairs are merged
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict = {}


def token_count(text: Column, version: str, folder: str | None = None) -> Column:
    """Tokens of a text under the byte-pair ranks in ``<folder>/<version>.tiktoken``; 0 for null.

    ``folder`` defaults to the environment variable TOKENIZER_DIR. The driver reads the file, which
    holds about a megabyte, and sends it along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"), "rb") as f:
        ranks = f.read()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if version not in _encodings:
            import tiktoken
            pairs = (line.split() for line in ranks.splitlines())
            _encodings[version] = tiktoken.Encoding(version, pat_str=SPLIT, special_tokens={},
                                                    mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        encode = _encodings[version].encode_ordinary
        return pa.array([len(encode(t)) if t else 0 for t in texts.to_pylist()], pa.int64())
    return count(text)


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sums ``changes`` (keys, ``kind``, ``tokens``, ``old_tokens``) to signed documents and tokens.

    ``insert`` adds a document with ``tokens``, ``delete`` takes one away, and ``revise`` puts ``tokens``
    in place of ``old_tokens``."""
    kind, new, old = F.col("kind"), F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    return changes.groupBy(*KEYS).agg(
        F.sum(F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)).cast("bigint").alias("documents"),
        F.sum(F.when(kind == "insert", new).when(kind == "delete", -new).when(kind == "revise", new - old).otherwise(0))
        .cast("bigint").alias("tokens"))


def commit(changes: DataFrame, table: str, batch: int, attempt: str) -> None:
    """Adds a batch to the table at path ``table``. Give each try of a batch another ``attempt``."""
    rows = cut_lineage(signed_totals(changes))
    rows.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt), "rows": F.lit(rows.count()).cast("bigint")}) \
        .coalesce(1).write.mode("append").parquet(table)


def totals(spark: SparkSession, table: str) -> DataFrame:
    """(source, lang, version, documents, tokens) after all committed batches."""
    stored = spark.read.parquet(table)
    whole = stored.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("found"), F.max("rows").alias("rows")) \
        .where("found = rows").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return stored.join(whole, ["batch", "attempt"]).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
