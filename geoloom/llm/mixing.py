"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / size of the source`` times. The expected
copies are summed along the source's documents, one offset is added, and a document is emitted once
for each whole number that its stretch of the sum crosses. Documents are ordered by size, so each
part of the size range is drawn at the same rate and the words taken come close to the target. A few
offsets are drawn, and each source uses the one whose words come closest to its target.

Defined results: a null text has size 0 and is taken as often as its neighbours in the order; a null
source is a source of its own, ordered last; an empty table gives an empty result; rows that share
an id and a size are interchangeable.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.llm.running import running_total
from geoloom.session import cut_lineage

#: expected copies are whole multiples of 1 / UNIT, so their sums are exact in any order of addition
UNIT = 1 << 24


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for a table of (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn. Together the targets make
    ``share`` of all sizes. A target stops at ``most`` times its source's size, and what is cut off
    goes to the others by weight until none is above. With sources sorted by size per weight, those
    stopped come first, so one pass of prefix sums finds the level at which all others stand."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    fill = F.col("source_size") / F.col("weight")
    order = Window.orderBy(fill, F.col("source").asc_nulls_last())
    upto, onwards, every = (order.rowsBetween(Window.unboundedPreceding, -1),
                            order.rowsBetween(0, Window.unboundedFollowing),
                            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(upto), F.lit(0))) \
        / F.sum("weight").over(onwards)
    # the first source that the level does not fill sets the level of all after it
    ranked = weighted.withColumn("level", level).withColumn("open", F.col("level") <= most * fill)
    common = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(every)
    return ranked.withColumn("common", common).select(
        "source", "source_size",
        F.least(most * F.col("source_size"), F.coalesce(F.col("common") * F.col("weight"), most * F.col("source_size")))
        .cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 42, draws: int = 16, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document; see the module's notes.

    ``seed`` draws the ``draws`` offsets to choose from; the same seed gives the same mix."""
    sized = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size")))
    targets = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    named = targets.withColumnRenamed("source", "__source")
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    expected = sized.join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source") \
        .withColumn("expected", rate.cast("bigint")).withColumn("tie", F.xxhash64("doc_id"))
    summed = cut_lineage(running_total(expected, ["source"], ["size", "tie", "doc_id"], "expected", "before"))
    offsets = F.array(*[F.lit(x) for x in random.Random(seed).choices(range(UNIT), k=draws)])
    copies = lambda offset: (F.floor((F.col("before") + F.col("expected") + offset) / UNIT)
                             - F.floor((F.col("before") + offset) / UNIT)).cast("int")
    tried = summed.select("source", "target", "size", "before", "expected", F.explode(offsets).alias("offset")) \
        .groupBy("source", "target", "offset").agg(F.sum(F.col("size") * copies(F.col("offset"))).alias("words"))
    chosen = tried.groupBy(F.col("source").alias("__source")).agg(
        F.min_by("offset", F.struct(F.abs(F.col("words") - F.col("target")), "offset")).alias("offset"))
    return summed.join(chosen, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` (from ``mix_sources``) says; rows of one id alike."""
    copies = mixed.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__id"))) \
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 150 % mix with weights 5, 2, 1 takes from each document."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
