"""Balanced shards that keep linked documents together, by label propagation under quotas.

Documents start in shards picked by a hash of their id. In each round a document looks at the shards
of the documents that it is linked to and asks to move to the one with room that holds most of them. A shard
accepts the requests with the largest gain as far as its room goes. In one round the documents that come
before all their neighbours stay where they are, in the next those that come after them, so that two
linked documents don't change places for ever.

At the end all documents are laid out by shard and group and dealt into equal stretches, which levels
what the quotas have left, so that counts differ by one at most. Documents without links lie at both
ends of each shard, where the borders move, and groups between them.

Documents with equal texts are linked to the first of them, not to each other, so a group of any size
has as many links as members. A group that is large for a shard is linked in parts of about half a shard,
and what finds no room with the first of its own part goes to the next one. Requests are ranked in bounded slices of each shard, with a part of its
room each.

Defined results: a null text counts as empty; rows that repeat an id are placed one by one; fewer
documents than shards leave shards empty; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.llm.running import running_total
from geoloom.session import cut_lineage


def equal_text_links(rows: DataFrame, most: int) -> DataFrame:
    """(a, b): each row of a group to the group's first row. Needs columns ``row`` and ``same``.

    Groups of over ``most`` rows fall into parts of about that size, each with a first row of its own;
    their rows are linked to the first row of the next part too."""
    groups = cut_lineage(rows.groupBy("same").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select("same", F.ceil(F.col("n") / most).alias("parts")))
    members = cut_lineage(rows.join(groups, "same").select("row", "same", "parts", F.pmod(F.xxhash64("row"), F.col("parts")).alias("part")))
    first = cut_lineage(members.groupBy("same", "part").agg(F.min("row").alias("b")))
    own = members.join(first, ["same", "part"]).where("row != b")
    following = own.where("parts > 1").drop("b").withColumn("part", F.pmod(F.col("part") + 1, F.col("parts"))).join(first, ["same", "part"])
    return own.unionByName(following).select(F.col("row").alias("a"), "b")


def propagate(rows: DataFrame, links: DataFrame, shards: int, rounds: int, slack: float = 1.0,
              slice_rows: int = 100_000) -> DataFrame:
    """(row, shard): ``rounds`` rounds of label propagation over ``links`` from hashed shards.

    No shard is given more than ``1 + slack`` times its even share of the rows by a move."""
    labels = cut_lineage(rows.select("row", F.pmod(F.xxhash64("tie"), F.lit(shards)).cast("int").alias("shard")))
    both = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    n = labels.count()
    slices = -(-n // (shards * slice_rows)) or 1
    most = int((1 + slack) * n / shards) + 1
    for i in range(rounds):
        outermost = F.max("b") if i % 2 else F.min("b")
        near = both.join(labels.withColumnRenamed("row", "b"), "b").groupBy("a", "shard") \
            .agg(F.count(F.lit(1)).alias("votes"), outermost.alias("other"))
        room = cut_lineage(labels.groupBy("shard").agg((F.lit(most) - F.count(F.lit(1))).alias("room")))
        # the best shard of each document, and the votes for the one that it is in
        own = near.join(labels.select(F.col("row").alias("a"), F.col("shard").alias("now")), "a") \
            .join(F.broadcast(room), "shard").where((F.col("room") > 0) | (F.col("shard") == F.col("now")))
        best = own.groupBy("a", "now").agg(
            F.max(F.struct("votes", F.xxhash64("shard", F.lit(i)).alias("tie"), "shard")).alias("best"),
            F.coalesce(F.max(F.when(F.col("shard") == F.col("now"), F.col("votes"))), F.lit(0)).alias("kept"),
            (F.max("other") if i % 2 else F.min("other")).alias("other"))
        free = F.col("other") > F.col("a") if i % 2 else F.col("other") < F.col("a")
        wishes = best.where((F.col("best.votes") > F.col("kept")) & free) \
            .select(F.col("a").alias("row"), F.col("best.shard").alias("to"), (F.col("best.votes") - F.col("kept")).alias("gain"))
        ranked = wishes.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices))).withColumn(
            "rank", F.row_number().over(Window.partitionBy("to", "slice").orderBy(F.col("gain").desc(), "row")))
        moves = ranked.join(F.broadcast(room.withColumnRenamed("shard", "to")), "to").where(F.col("rank") <= F.col("room") / slices) \
            .select("row", "to")
        labels = cut_lineage(labels.join(moves, "row", "left").select("row", F.coalesce("to", "shard").alias("shard")))
    return labels


def assign_shards(docs: DataFrame, shards: int, rounds: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; see the module's notes.

    ``size`` is the text's UTF-8 bytes plus 16. ``slot`` numbers the rows of a shard from 0."""
    t = F.coalesce(F.col(text), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(t) + 16).cast("bigint").alias("size"), F.crc32(t).alias("text_crc32"),
        F.struct(F.xxhash64(t).alias("h"), F.crc32(t).alias("c"), F.octet_length(t).alias("l")).alias("same"))
        .withColumn("row", F.monotonically_increasing_id()).withColumn("tie", F.xxhash64("doc_id", "same.h")))
    n = rows.count()
    links = cut_lineage(equal_text_links(rows, max(n // (2 * shards), 2)))
    linked = links.select(F.explode(F.array("a", "b")).alias("row")).distinct().withColumn("linked", F.lit(True))
    place = F.when(F.col("linked"), 1).otherwise(F.pmod(F.col("same.h"), F.lit(2)) * 2)
    placed = rows.join(propagate(rows, links, shards, rounds), "row").join(linked, "row", "left").select(
        "doc_id", "size", "text_crc32", "shard", place.cast("int").alias("place"), F.col("same.h").alias("h"),
        F.col("same.c").alias("c"), F.lit(1).alias("one"))
    ranked = running_total(placed, [], ["shard", "place", "h", "c", "doc_id"], "one", "rank")
    shard = F.expr(f"CAST((rank * {shards}) DIV {max(n, 1)} AS INT)")
    return ranked.withColumn("shard", shard) \
        .withColumn("slot", F.expr(f"rank - (shard * {max(n, 1)}L + {shards - 1}) DIV {shards}")) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
