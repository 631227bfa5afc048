"""Removes long byte strings that stand anywhere else in the corpus, by suffix sorting in shards.

Every string of ``LENGTH`` bytes is assigned to an anchor: the 32-byte piece in it with the least hash.
Equal strings have equal anchors, so they meet in one shard, whatever documents they come from. The
steps are:

1. count the anchors of all texts; strings whose anchor stands in one place only cannot repeat;
2. cut out the regions round the other anchors and send them to shards by anchor. A task sends equal
   regions twice at most, which is enough to know that they repeat;
3. in each shard, sort the suffixes of the regions by induction; strings that repeat are neighbours and
   share ``LENGTH`` bytes, which is verified on the bytes themselves;
4. bring the repeated places back to the texts and cut them out.

A shard is read in order of its anchors and sorted a few megabytes at a time, while Spark's shuffle
keeps the rest on disk, so neither the corpus nor a shard has to fit in memory.

A short phrase that stands in very many different surroundings would bring them all to one shard. Such
crowded anchors are told by a sketch in step 1. Each string that has one is then its own anchor, and the
anchors are counted again.

Defined results: a null text is empty; texts shorter than ``LENGTH`` keep every byte; overlapping and
repeated strings within a text count; all copies are removed, the first one too; repeated rows are
copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.decontaminate import text_key
from geoloom.llm.suffixes import suffix_order
from geoloom.llm.text import Block, blocks, piece_hashes, span_hashes
from geoloom.session import cut_lineage, ship_package

LENGTH = 200
PIECE = 32
#: bits of the table of repeated anchors (16 MB); a fuller table lets more regions through, never fewer
TABLE_BITS = 27
SORTED_AT_ONCE = 4 << 20
#: bytes hashed at once; small enough for the arrays to stay in a core's cache
BLOCK = 1 << 16
#: an anchor is crowded from about 2^13 different regions
CROWDED_BITS = 13


def in_table(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which of the anchors are in a bit table; some others may seem to be."""
    place = anchor & np.uint64((1 << TABLE_BITS) - 1)
    return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def regions(b: Block, crowded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last, anchor) of each run of string starts with one anchor; places are in the block.

    A string whose anchor is in the table ``crowded`` is a region of its own."""
    data, n = b.data, len(b.data)
    starts = n - LENGTH + 1
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64)
    hashes = piece_hashes(data, PIECE)
    # the least hash among the pieces of each string; the leftmost one of equals
    least = (hashes >> np.uint64(30) << np.uint64(30)) | np.arange(len(hashes), dtype=np.uint64)
    width, covered = LENGTH - PIECE + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    least &= np.uint64((1 << 30) - 1)
    # strings that reach into the next text don't count
    valid = np.zeros(starts + 1, np.int32)
    size = np.maximum(np.diff(b.bounds) - LENGTH + 1, 0)
    np.add.at(valid, b.bounds[:-1][size > 0], 1)
    np.add.at(valid, (b.bounds[:-1] + size)[size > 0], -1)
    valid = np.cumsum(valid[:-1]) > 0
    same = (least[1:] == least[:-1]) & valid[1:] & valid[:-1]
    first = np.flatnonzero(valid & np.concatenate(([True], ~same)))
    last = np.flatnonzero(valid & np.concatenate((~same, [True])))
    anchor = hashes[least[first].astype(np.int64)]
    if crowded is not None:
        alone = in_table(crowded, anchor)
        count = np.where(alone, last - first + 1, 1)
        begin = np.repeat(np.cumsum(count) - count, count)
        first, last, anchor, alone = (np.repeat(x, count) for x in (first, last, anchor, alone))
        first = np.where(alone, first + np.arange(len(first)) - begin, first)
        last = np.where(alone, first, last)
        anchor[alone] = span_hashes(data, first[alone], first[alone] + LENGTH)
    return np.searchsorted(b.bounds, first, "right") - 1, first, last, anchor


def anchor_tables(docs: DataFrame, crowded: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the anchors that stand in two places or more, and of the crowded ones among them.

    Their size does not depend on the input. The number of different regions of an anchor is told from
    the longest run of zeros that their hashes end in."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, hashes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for b in blocks(batch.column(0), BLOCK):
                _, first, last, anchor = regions(b, crowded)
                if len(anchor):
                    anchors.append(anchor)
                    hashes.append(span_hashes(b.data, first, last + LENGTH))
            anchor, hashes = np.concatenate(anchors), np.concatenate(hashes)
            zeros = np.bitwise_count((hashes & (~hashes + np.uint64(1))) - np.uint64(1)).astype(np.int8)
            order = np.argsort(anchor)
            anchor, zeros = anchor[order], zeros[order]
            own = np.flatnonzero(np.concatenate((np.ones(min(1, len(anchor)), bool), anchor[1:] != anchor[:-1])))
            if len(own):
                n = np.diff(np.append(own, len(anchor)))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[own].view(np.int64)), pa.array(n),
                                                  pa.array(np.maximum.reduceat(zeros, own))], ["anchor", "n", "zeros"])
    counts = docs.select("text").mapInArrow(count, "anchor bigint, n bigint, zeros tinyint") \
        .groupBy("anchor").agg(F.sum("n").alias("n"), F.max("zeros").alias("zeros"))
    place = F.col("anchor").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    is_crowded = (F.col("n") > 1 << CROWDED_BITS) & (F.col("zeros") >= CROWDED_BITS)
    words = counts.where("n > 1").select(F.shiftright(place, 6).alias("word"), is_crowded.alias("crowded"),
                                         F.expr("shiftleft(1L, CAST(anchor & 63 AS INT))").alias("bit")) \
        .groupBy("word").agg(F.expr("bit_or(bit)").alias("repeated"), F.expr("bit_or(IF(crowded, bit, 0L))").alias("crowded")).toArrow()
    tables = []
    for name in ("repeated", "crowded"):
        table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
        table[words["word"].to_numpy()] = words[name].to_numpy()
        tables.append(table.view(np.uint64))
    return tables[0], tables[1]


def _suspects(b: Block, table: np.ndarray, crowded: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The regions whose anchor is in ``table``, each with a hash of its bytes."""
    row, first, last, anchor = regions(b, crowded)
    known = in_table(table, anchor)
    row, first, last, anchor = row[known], first[known], last[known], anchor[known]
    return row, first, last, anchor, span_hashes(b.data, first, last + LENGTH) if len(row) else anchor


def cut_regions(docs: DataFrame, table: np.ndarray, crowded: np.ndarray | None) -> DataFrame:
    """(anchor, hash, bytes) of the regions that may hold repeated strings."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for batch in batches:
            for b in blocks(batch.column(0), BLOCK):
                _, first, last, anchor, hashes = _suspects(b, table, crowded)
                fresh = []
                for i, h in enumerate(hashes.tolist()):
                    if (n := sent.get(h, 0)) < 2:
                        sent[h] = n + 1
                        fresh.append(i)
                raw = b.data.tobytes()
                pieces = [raw[s:e] for s, e in zip(first[fresh].tolist(), (last[fresh] + LENGTH).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(anchor[fresh].view(np.int64)), pa.array(hashes[fresh].view(np.int64)),
                                                  pa.array(pieces, pa.binary())], ["anchor", "hash", "bytes"])
            if len(sent) > 1_000_000:
                sent.clear()
    return docs.select("text").mapInArrow(cut, "anchor bigint, hash bigint, bytes binary")


def repeated_starts(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, whether the string at each start stands anywhere else in ``pieces``."""
    size = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0" * 8, np.uint8)
    begin = np.concatenate(([0], np.cumsum(size + 1)[:-1]))
    x = text[:-7].astype(np.int16) + 2
    x[begin[1:] - 1] = 1  # between pieces
    x[-1] = 0
    whole = np.zeros(len(x), dtype=bool)
    for a, n in zip(begin.tolist(), size.tolist()):
        whole[a:a + n - LENGTH + 1] = True
    order = suffix_order(x, 258, depth=LENGTH)
    order = order[whole[order]].astype(np.int64)
    eight = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1)).view(np.uint64)[:, 0]
    pair = np.arange(len(order) - 1)
    for step in range(0, LENGTH, 8):
        pair = pair[eight[order[pair] + step] == eight[order[pair + 1] + step]]
    found = np.zeros(len(x), dtype=bool)
    found[order[pair]] = found[order[pair + 1]] = True
    return [found[a:a + n - LENGTH + 1] for a, n in zip(begin.tolist(), size.tolist())]


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return [{"first": a, "last": b - 1} for a, b in zip(edge[::2].tolist(), edge[1::2].tolist())]


def repeated_in_regions(cut: DataFrame) -> DataFrame:
    """(anchor, hash, runs): the starts of repeated strings, counted from the beginning of the region."""
    runs_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def judge(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        copies: dict[tuple[int, int], list] = {}
        for anchor, h, data in rows:
            copies.setdefault((anchor, h), [0, data])[0] += 1
        kinds: dict[int, int] = {}
        for anchor, _ in copies:
            kinds[anchor] = kinds.get(anchor, 0) + 1
        compared = [k for k in copies if kinds[k[0]] > 1]
        found = dict(zip(compared, repeated_starts([copies[k][1] for k in compared]))) if compared else {}
        out = []
        for k, (n, data) in copies.items():
            runs = [{"first": 0, "last": len(data) - LENGTH}] if n > 1 else _runs(found[k]) if k in found else []
            if runs:
                out.append((*k, runs))
        anchor, h, runs = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(h, pa.int64()), pa.array(runs, runs_type)],
                                          ["anchor", "hash", "runs"])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if size >= SORTED_AT_ONCE and row[0] != waiting[-1][0]:
                    yield judge(waiting)
                    waiting, size = [], 0
                if len(waiting) > 1 and waiting[-2][:2] == row[:2]:
                    continue  # the third copy and more
                waiting.append(row)
                size += len(row[2])
        if waiting:
            yield judge(waiting)

    return cut.repartition("anchor").sortWithinPartitions("anchor", "hash") \
        .mapInArrow(shard, "anchor bigint, hash bigint, runs array<struct<first:int,last:int>>")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row; see the module's notes.

    ``kept`` holds the remaining bytes of the text, which may begin or end within a character."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    table, crowded = anchor_tables(docs)
    if crowded.any():
        table, _ = anchor_tables(docs, crowded)
    else:
        crowded = None
    found = repeated_in_regions(cut_regions(docs, table, crowded))
    place = pa.struct([("at", pa.int32()), ("anchor", pa.int64()), ("hash", pa.int64())])

    @F.arrow_udf("array<struct<at:int,anchor:bigint,hash:bigint>>")
    def places(texts: pa.Array) -> pa.Array:
        count, parts = np.zeros(len(texts), np.int64), [(np.zeros(0, np.int64),) * 3]
        for b in blocks(texts, BLOCK):
            row, first, _, anchor, hashes = _suspects(b, table, crowded)
            count[b.first:b.last] = np.bincount(row, minlength=b.last - b.first)
            parts.append((first - b.bounds[row], anchor.view(np.int64), hashes.view(np.int64)))
        at, anchor, hashes = (np.concatenate(x) for x in zip(*parts))
        flat = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(anchor), pa.array(hashes)], fields=list(place))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(count))).astype(np.int32)), flat)

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), runs.to_pylist()):
            data, kept, end, removed, spans = text.encode(), [], 0, 0, 0
            for r in sorted(own or [], key=lambda r: r["first"]):
                a, b = r["first"], r["last"] + LENGTH
                if a > end or not spans:
                    kept.append(data[end:a])
                    spans += 1
                    end = a
                removed += max(0, b - end)
                end = max(end, b)
            out.append({"n_removed": removed, "n_spans": spans, "kept": b"".join(kept) + data[end:]})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    shift = lambda r: F.struct((r["first"] + F.col("at")).alias("first"), (r["last"] + F.col("at")).alias("last"))
    runs = docs.select(text_key(F.col("text")).alias("same"), F.explode(places("text")).alias("p")).select("same", "p.*") \
        .join(cut_lineage(found), ["anchor", "hash"]).select("same", F.explode(F.transform("runs", shift)).alias("run")) \
        .groupBy("same").agg(F.collect_set("run").alias("runs"))
    joined = docs.withColumn("same", text_key(F.col("text"))).join(cut_lineage(runs), "same", "left")
    return joined.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), remove("text", "runs").alias("r")) \
        .select("doc_id", "n_bytes", "r.n_removed", "r.n_spans", "r.kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that stand anywhere else."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
