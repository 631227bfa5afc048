"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, each with an index from segment value to codes. The search looks
up, segment by segment, the values that differ from the query's in 0, then 1, then 2 bits and so on.
After radius r in the first j segments and r - 1 in the others, every code within
``segments * r + j - 1`` bits has turned up, for a code further off in all segments differs in more.
The search of a query ends when its k-th verified distance lies within that bound, so the answer is
exact. (Norouzi, Punjani, Fleet: "Fast exact search in Hamming space with multi-index hashing", 2014.)

Codes and queries are dealt into blocks of bounded size; each pair of blocks is searched in a task,
and the best k of all blocks are kept. Equal codes are stored once, with their k smallest ids.

Defined results: ties in distance go to the smaller id; a row finds itself at distance 0; null or
empty vectors are left out of both sides; fewer than k rows give fewer results.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.session import cut_lineage, ship_package

SEGMENTS = 4
CODES_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 14, 1 << 10
_WIDTH = 64 // SEGMENTS


def sign_code(vector: Column) -> Column:
    """A BIGINT whose bit i is 1 where component i is positive. Vectors of over 64 components raise an error."""
    code = F.aggregate(F.reverse(vector), F.lit(0).cast("bigint"),
                       lambda a, x: F.shiftleft(a, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("bigint")))
    return F.when(F.size(vector) > 64, F.raise_error(F.lit("a code holds at most 64 components"))).otherwise(code)


class SegmentIndex:
    """The codes of a block, ordered by the value of one segment."""

    def __init__(self, codes: np.ndarray, segment: int):
        value = self.part(codes, segment)
        self.segment, self.order = segment, np.argsort(value, kind="stable")
        self.values, first, count = np.unique(value[self.order], return_index=True, return_counts=True)
        self.first, self.count = first, count
        self.place = np.full(1 << _WIDTH, -1, np.int64)
        self.place[self.values] = np.arange(len(self.values))

    @staticmethod
    def part(codes: np.ndarray, segment: int) -> np.ndarray:
        return ((codes >> np.uint64(segment * _WIDTH)) & np.uint64((1 << _WIDTH) - 1)).astype(np.int64)

    def at_radius(self, queries: np.ndarray, radius: int, flips: list[np.ndarray | None]) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) places whose segments differ in exactly ``radius`` bits."""
        own = self.part(queries, self.segment)
        if flips[radius] is not None and len(flips[radius]) < len(self.values):
            place = self.place[own[:, None] ^ flips[radius]]
            q, column = np.nonzero(place >= 0)
            place = place[q, column]
        else:  # fewer values are in use than there are ways to flip so many bits
            q, place = np.nonzero(np.bitwise_count(own[:, None] ^ self.values) == radius)
        n = self.count[place]
        total = np.cumsum(n)
        inner = np.arange(total[-1] if len(total) else 0) - np.repeat(total - n, n)
        return np.repeat(q, n), self.order[np.repeat(self.first[place], n) + inner]


def nearest_in_block(codes: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, code, distance) places of the ``k`` nearest codes of each query; ties go to the first code."""
    index = [SegmentIndex(codes, j) for j in range(SEGMENTS)]
    flips = [np.array([sum(1 << b for b in bits) for bits in combinations(range(_WIDTH), r)]) if r <= 4 else None
             for r in range(_WIDTH + 1)]
    done = []
    for at in range(0, len(queries), 64):
        active = np.arange(at, min(at + 64, len(queries)))
        best = [np.zeros(0, np.int64)] * 3
        for step in range(SEGMENTS * (_WIDTH + 1)):
            radius, segment = divmod(step, SEGMENTS)
            q, c = index[segment].at_radius(queries[active], radius, flips)
            q = active[q]
            # a code counts at the first step that reaches it
            apart = queries[q] ^ codes[c]
            reached = np.min([np.bitwise_count(SegmentIndex.part(apart, j)).astype(np.int64) * SEGMENTS + j
                              for j in range(SEGMENTS)], axis=0) if len(q) else np.zeros(0, np.int64)
            new = reached == step
            found = [q[new], c[new], np.bitwise_count(apart[new]).astype(np.int64)]
            q, c, d = (np.concatenate(x) for x in zip(best, found))
            order = np.lexsort((c, d, q))
            q, c, d = q[order], c[order], d[order]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            q, c, d, rank = (x[rank < k] for x in (q, c, d, rank))
            full = q[(rank == min(k, len(codes)) - 1) & (d <= step)]
            ready = np.isin(q, full)
            done.append((q[ready], c[ready], d[ready]))
            best = [q[~ready], c[~ready], d[~ready]]
            active = np.setdiff1d(active, full)
            if not len(active):
                break
    return tuple(np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 3


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, id, distance, rank) of the ``k`` rows nearest to each query. Both need ``id`` and ``code``."""
    spark = rows.sparkSession
    ship_package(spark)
    first = Window.partitionBy("code").orderBy("id")
    codes = cut_lineage(rows.where("code IS NOT NULL").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
                        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = cut_lineage(queries.where("code IS NOT NULL").select("id", "code"))
    wanted = asked.select("code").distinct()
    blocks = max(1, -(-codes.count() // CODES_PER_BLOCK))
    groups = max(1, -(-wanted.count() // QUERIES_PER_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = codes.select(own(blocks).alias("block"), every(groups).alias("part"), "code", F.col("ids")[0].alias("least"))
    right = wanted.select(every(blocks).alias("block"), own(groups).alias("part"), "code")

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        a = a.sort_by("least")
        x, y = (t["code"].to_numpy().view(np.uint64) for t in (a, b))
        q, c, d = nearest_in_block(x, y, k) if len(x) and len(y) else (np.zeros(0, np.int64),) * 3
        return pa.table({"query": y[q].view(np.int64), "code": x[c].view(np.int64), "distance": d.astype(np.int32)})

    near = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")) \
        .applyInArrow(search, "query bigint, code bigint, distance int")
    order = Window.partitionBy("query").orderBy("distance", "id")
    best = near.join(codes, "code").select("query", "distance", F.explode("ids").alias("id")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return asked.withColumnRenamed("id", "query_id").join(best, F.col("code") == F.col("query")) \
        .select("query_id", "id", "distance", "rank")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten codes nearest to every twentieth vector's, among the sign codes of all vectors."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.size("embedding") > 0) \
        .select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(rows, rows.where("id % 20 = 0"), k=10)
