"""Mines hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Scores are integer inner products, which are costly over all rows. So each vector is rotated and kept as a
few one-bit codes: a code holds the signs of what the codes before it leave over, with its alignment, the
mean length of the vector along those signs. An anchor's inner product with the coded part of a row then
comes from popcounts, and the Cauchy-Schwarz inequality bounds what the rest can add:

    |score - estimate| <= |anchor| * |row's rest| + |anchor's rounding| * |row's coded part|

The interval always holds the score, so a row whose interval misses the wanted range, or lies below enough
other intervals, can't be in the result. Only the remaining rows are scored. (After Gao, Long: "RaBitQ:
Quantizing High-Dimensional Vectors with a Theoretical Error Bound for Approximate Nearest Neighbor Search",
2024, whose error bound holds with high probability; this one always does.)

Rows and anchors are dealt into blocks of bounded size. Every pair of blocks is searched in a task and keeps
its best rows, which are merged, so no anchor, label or block grows with the table.

Defined results: rows with a null id, label or vector, or with a null or non-finite component, take no
part; equal scores go to the smaller id; missing components of shorter vectors count as 0; of rows that
share an id, the one with the smallest label and vector counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.session import cut_lineage, ship_package

CODES = 5
#: bits of an anchor's rotated components
PLANES = 6
#: components of the rows in a block, and anchors in a block
BLOCK_NUMBERS, ANCHORS = 1 << 20, 1 << 9
#: components beyond this could make a score too large for 64 bits
LARGEST = float(1 << 24)


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, rounded down after scaling; null if a component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(wide, lambda x: F.floor(x * scale)))


@dataclass
class Coded:
    """Vectors as rows: signs of each code as packed bits, alignments, and lengths of the coded part and the rest."""
    bits: np.ndarray
    alignment: np.ndarray
    coded: np.ndarray
    rest: np.ndarray


def rotation(size: int) -> np.ndarray:
    """An orthogonal matrix, the same at every call."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as 64-bit words, filled up with zeros."""
    spare = -bits.shape[-1] % 64
    return np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)]), axis=-1).view(np.uint64)


def encode(rotated: np.ndarray, codes: int = CODES) -> Coded:
    rest, bits, alignment = rotated.copy(), [], []
    for _ in range(codes):
        positive = rest > 0
        along = np.abs(rest).mean(axis=1)
        rest -= np.where(positive, along[:, None], -along[:, None])
        bits.append(packed(positive))
        alignment.append(along)
    return Coded(np.stack(bits), np.stack(alignment), np.linalg.norm(rotated - rest, axis=1), np.linalg.norm(rest, axis=1))


def intervals(anchors: np.ndarray, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of rotated ``anchors`` (first axis) with coded ``rows``."""
    size = anchors.shape[1]
    low = anchors.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(anchors, axis=1, keepdims=True) / ((1 << PLANES) - 1), 1e-12)
    level = np.rint((anchors - low) / step).astype(np.int64)
    planes = [packed((level >> p) & 1 == 1) for p in range(PLANES)]
    estimate = np.zeros((len(anchors), len(rows.rest)))
    for bits, along in zip(rows.bits, rows.alignment):
        # sum of level * sign = 2 * (sum of levels at positive signs) - sum of levels
        at_positive = np.zeros(estimate.shape, np.int32)
        for word in range(bits.shape[1]):
            for p, plane in enumerate(planes):
                at_positive += np.bitwise_count(plane[:, word, None] & bits[:, word]).astype(np.int32) << p
        signs = 2 * np.bitwise_count(bits).sum(axis=1, dtype=np.int64) - size
        estimate += along * (step * (2 * at_positive - level.sum(axis=1, keepdims=True)) + low * signs)
    length, rounding = np.linalg.norm(anchors, axis=1), np.linalg.norm(anchors - low - step * level, axis=1)
    width = np.outer(length, rows.rest) + np.outer(rounding, rows.coded)
    width += 1e-9 * np.outer(length, rows.rest + rows.coded) + 1e-6  # what floating-point sums may lose
    return estimate - width, estimate + width


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """Integer vectors as rows of ``size`` numbers; shorter ones end in zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return out


def _pairs_of_blocks(rows: DataFrame, anchors: DataFrame, size: int, by: list[str]):
    """Rows and anchors dealt into blocks, grouped so that each pair of blocks meets once (within equal ``by``)."""
    per_block = max(1, BLOCK_NUMBERS // size)
    blocks, groups = (max(1, -(-t.select("id").distinct().count() // n)) for t, n in ((rows, per_block), (anchors, ANCHORS)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = [*by, "block", "part"]
    anchors = anchors.toDF(*anchors.columns)  # columns of their own, as anchors are rows too
    return rows.withColumns({"block": own(blocks)}).withColumn("part", every(groups)).groupBy(*keys) \
        .cogroup(anchors.withColumns({"part": own(groups)}).withColumn("block", every(blocks)).groupBy(*keys))


def positives(rows: DataFrame, anchors: DataFrame, size: int, k: int) -> DataFrame:
    """(anchor, positive, positive_score): for each anchor, the ``k`` other rows of its label that score highest."""
    turn = rotation(size)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            x, y, ids = matrix(left["vector"], size), matrix(right["vector"], size), left["id"].to_numpy()
            coded, turned, out = encode(x @ turn), y @ turn, []
            for at in range(0, len(y), 32):
                lower, upper = intervals(turned[at:at + 32], coded)
                for anchor, own, lo, hi in zip(right["id"].to_numpy()[at:at + 32], y[at:at + 32], lower, upper):
                    lo[ids == anchor] = hi[ids == anchor] = -np.inf
                    open_ = np.flatnonzero((hi >= kth_largest(lo, k)) & (ids != anchor))
                    scores = x[open_] @ own
                    top = best(scores, ids[open_], k)
                    out.append((np.full(len(top), anchor), ids[open_][top], scores[top]))
            found = [np.concatenate(c) for c in zip(*out)]
        return pa.table(dict(zip(("anchor", "positive", "positive_score"), found)))

    order = Window.partitionBy("anchor").orderBy(F.col("positive_score").desc(), "positive")
    near = _pairs_of_blocks(rows, anchors, size, ["label"]).applyInArrow(search, "anchor long, positive long, positive_score long")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3,
                   band: tuple[int, int] = (50, 95)) -> DataFrame:
    """Negatives of the rows of ``vectors`` (id, label, vector of whole numbers) for which ``anchors`` holds.

    For each anchor and each of its ``n_positives`` best rows of the same label, the ``n_negatives`` best rows of
    other labels whose score lies between ``band`` percent of the positive's:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score)."""
    ship_package(vectors.sparkSession)
    whole = vectors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL") \
        .groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.struct("label", F.col("vector").cast("array<long>").alias("vector"))).alias("r"))
    rows = cut_lineage(whole.select("id", "r.label", "r.vector"))
    shape = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    if (shape[1] or 0) > LARGEST:
        raise ValueError(f"a scaled component of {shape[1]} is over {LARGEST:.0f}: its scores may not fit into 64 bits")
    size, (least, most) = max(shape[0] or 0, 1), band
    asked = rows.where(anchors)
    liked = cut_lineage(positives(rows, asked, size, n_positives))
    goals = liked.groupBy("anchor").agg(F.collect_list(F.struct("positive", "positive_score")).alias("goals"))
    turn = rotation(size)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 5
        if len(left) and len(right):
            x, y, ids, labels = matrix(left["vector"], size), matrix(right["vector"], size), left["id"].to_numpy(), left["label"].to_numpy()
            coded, turned, out = encode(x @ turn), y @ turn, []
            for at in range(0, len(y), 32):
                lower, upper = intervals(turned[at:at + 32], coded)
                for k, row in enumerate(right.slice(at, 32).select(["id", "label", "goals"]).to_pylist()):
                    other = labels != row["label"]
                    for goal in row["goals"]:
                        # whole numbers s with least * score <= 100 * s <= most * score
                        score = goal["positive_score"]
                        low, high = -(-least * score // 100), most * score // 100
                        inside = other & (lower[k] >= low) & (upper[k] <= high)
                        enough = max(low, kth_largest(lower[k][inside], n_negatives))
                        open_ = np.flatnonzero(other & (upper[k] >= enough) & (lower[k] <= high))
                        scores = x[open_] @ y[at + k]
                        fits = (scores >= low) & (scores <= high)
                        open_, scores = open_[fits], scores[fits]
                        top = best(scores, ids[open_], n_negatives)
                        out.append([np.full(len(top), v) for v in (row["id"], goal["positive"], score)] + [ids[open_][top], scores[top]])
            found = [np.concatenate(c).astype(np.int64) for c in zip(*out)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), found)))

    near = _pairs_of_blocks(rows, asked.join(goals, F.col("id") == F.col("anchor")).drop("anchor"), size, []) \
        .applyInArrow(search, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
