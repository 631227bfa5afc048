"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has one bit per position of a 64-bit shingle hash: 1 where over half of the document's
shingle hashes have a 1. Fingerprints are cut into blocks. Two fingerprints that differ in at most
``max_distance`` bits leave at least ``blocks - max_distance`` blocks untouched, so they share the
value of one such combination of blocks and meet when rows are joined on it.

A large group of near copies would meet in every pair. The join is therefore run in two steps:

1. every fingerprint is linked to the smallest one that shares its blocks, if that one is near
   enough, and the linked ones are gathered into provisional groups;
2. rows that share blocks are compared in full, but only where provisional groups differ, and
   block values whose rows all lie in one group are left out.

A link inside a provisional group could not change any group, so the result equals that of all pairs.

Defined results: a null or empty text has the fingerprint zero and links like any other; repeated
ids count as one document; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.text import LOWER, VISIBLE, blocks, word_spans
from geoloom.operators.components import connected_components
from geoloom.session import cut_lineage, ship_package

SEED = 42


def _fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for b in blocks(texts, 1 << 18):
        data = LOWER[b.data]
        start, end, row = word_spans(b, VISIBLE)
        if not len(start):
            continue
        # the words of the block, each followed by one blank
        length = end - start
        to = np.zeros(len(start) + 1, np.int64)
        np.cumsum(length + 1, out=to[1:])
        joined = np.full(to[-1], 32, np.uint8)
        target = np.arange(int(length.sum())) + np.repeat(np.arange(len(start)), length)
        joined[target] = data[VISIBLE[data]]
        text = joined.tobytes()
        words = np.bincount(row, minlength=b.last - b.first)
        first = np.concatenate(([0], np.cumsum(words)))
        count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)  # shingles of each row
        owner = np.repeat(np.arange(len(count)), count)
        n_before = np.concatenate(([0], np.cumsum(count)))
        head = first[owner] + np.arange(n_before[-1]) - n_before[owner]
        tail = np.minimum(head + size, first[owner + 1])
        hashes = np.fromiter((digest(text[s:e], SEED) for s, e in zip(to[head].tolist(), (to[tail] - 1).tolist())),
                             np.uint64, len(head))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = np.flatnonzero(count)
        ones = np.add.reduceat(bits, n_before[full], axis=0, dtype=np.int32)
        majority = 2 * ones > count[full][:, None]
        out[b.first + full] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text as a BIGINT, over shingles of ``shingle`` words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; a text without words has the fingerprint zero."""
    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(texts, shingle).view(np.int64), pa.int64())
    return compute(text)


def _block_keys(max_distance: int, blocks_: int) -> Column:
    """Array of (combination, shared bits) keys of column ``fp``."""
    edges = [round(i * 64 / blocks_) for i in range(blocks_ + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks_ - max_distance)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(signed).cast("bigint")).alias("bits")))
    return F.array(*keys)


def block_count(n: int, max_distance: int) -> int:
    """Blocks to cut 64 bits into so that shared blocks hold at least log2(n) + 2 bits."""
    b = max_distance + 2
    while b < 3 * max_distance and (b - max_distance) * 64 / b < np.log2(max(n, 2)) + 2:
        b += 1
    return b


def near_groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fp, root) for each fingerprint of ``prints`` (columns ``fp``, ``id``) that has near ones.

    ``root`` is the smallest ``id`` among all fingerprints reachable over links of at most
    ``max_distance`` bits."""
    each = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("id")))
    keyed = each.select("fp", F.explode(_block_keys(max_distance, block_count(each.count(), max_distance))).alias("k")) \
        .select("k.part", "k.bits", "fp")
    shared = keyed.groupBy("part", "bits").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    meeting = cut_lineage(keyed.join(shared.drop("high"), ["part", "bits"]))
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance
    stars = meeting.where((F.col("fp") != F.col("low")) & near("fp", "low")) \
        .select(F.col("fp").alias("u"), F.col("low").alias("v")).distinct()
    first = cut_lineage(connected_components(stars).select(F.col("node").alias("fp"), F.col("component").alias("grp")))
    labelled = meeting.drop("low").join(first, "fp", "left").withColumn("grp", F.coalesce("grp", "fp"))
    mixed = labelled.groupBy("part", "bits").agg(F.min("grp").alias("a"), F.max("grp").alias("b")).where("a < b")
    left = cut_lineage(labelled.join(mixed.select("part", "bits"), ["part", "bits"]))
    right = left.select(*[F.col(c).alias(f"{c}2") for c in left.columns])
    links = left.join(right, (F.col("part") == F.col("part2")) & (F.col("bits") == F.col("bits2"))
                      & (F.col("grp") < F.col("grp2")) & near("fp", "fp2")) \
        .select(F.col("grp").alias("u"), F.col("grp2").alias("v")).distinct()
    second = connected_components(links).select(F.col("node").alias("grp"), F.col("component").alias("whole"))
    groups = first.unionByName(links.select(F.explode(F.array("u", "v")).alias("fp")).distinct()
                               .join(first, "fp", "left_anti").withColumn("grp", F.col("fp")))
    member = groups.join(second, "grp", "left").select("fp", F.coalesce("whole", "grp").alias("whole"))
    member = cut_lineage(member.join(each, "fp"))
    return member.join(member.groupBy("whole").agg(F.min("id").alias("root")), "whole").select("fp", "root")


def near_duplicates(docs: DataFrame, shingle: int, max_distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document; see the module's notes.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest id reachable."""
    ship_package(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle).alias("fp")))
    lone = prints.groupBy("fp").agg(F.min("id").alias("own"))
    roots = lone.join(near_groups(prints, max_distance), "fp", "left") \
        .select("fp", F.coalesce("root", "own").alias("component_id"))
    # stored first, so that the join has plain exchanges on both sides and Spark can split a hot fingerprint
    return prints.join(cut_lineage(roots), "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: shingles of four words, at most four differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, max_distance=4)


def first_of_each_group(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each class; rows without an id stay."""
    copies = near_duplicates(docs, shingle, max_distance).where("doc_id != component_id") \
        .select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("__id"), "left_anti")
