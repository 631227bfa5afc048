"""Benchmark decontamination: a prefix-filtered join of item windows with whole documents.

Each benchmark item is cut into windows of ``window`` consecutive words (a shorter item is one
window), and each window into shingles of five words. A document contains a window only if it
contains all of its shingles, so one of them is enough to find it: the prefix to join is the window's
rarest shingle, counted over all documents. Its place in the window and in the document fix where the
window would begin and end there; places that do not fit are left out, and the words in between are
compared one by one.

Documents are read twice, once to count benchmark shingles and once to find the rarest ones. Both
times a bit table of fixed size passes over shingles that no benchmark item has.

Defined results: null or empty texts have no words, no hits and are clean; items without words have
no window; equal windows of several items count for each of them; repeated rows get equal results;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.llm.text import LOWER, WORD, Block, blocks, mix, shingle_hashes, span_hashes, word_spans
from geoloom.session import cut_lineage, ship_package

SHINGLE = 5
#: bits of the table that passes over most other shingles; 2 MB
TABLE_BITS = 1 << 24


class ShingleTable:
    """A bit table of shingle hashes: knows every hash put in, and rarely takes another for one."""

    def __init__(self, places: np.ndarray, lengths: list[int]):
        marks = np.zeros(TABLE_BITS, dtype=bool)
        marks[places] = True
        self.bits, self.lengths = np.packbits(marks, bitorder="little"), lengths

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for shift in (0, 24):
            at = (hashes >> np.uint64(shift)) & np.uint64(TABLE_BITS - 1)
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def shingle_table(shingles: DataFrame) -> ShingleTable:
    """From (length, hash). What reaches the driver is at most the places of the bit table."""
    places = shingles.select(F.explode(F.array(*[
        F.shiftrightunsigned("hash", s).bitwiseAND(F.lit(TABLE_BITS - 1)) for s in (0, 24)])).alias("p")).distinct().toPandas()
    lengths = [r[0] for r in shingles.select("length").distinct().collect()]
    return ShingleTable(places["p"].to_numpy(np.int64), lengths)


def _words(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = LOWER[b.data]
    start, end, row = word_spans(b, WORD)
    return data, start, end, row, span_hashes(data, start, end)


def _shingles(words: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    at, h = shingle_hashes(words, row, length)
    return at, mix(h + np.uint64(length))


def benchmark_windows(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, words, size, length, offset, hash): each window's words and each of its shingles."""
    @F.arrow_udf("array<struct<words:string,size:int,length:int,offset:int,hash:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for b in blocks(texts):
            data, start, end, row, hashes = _words(b)
            for r in range(b.last - b.first):
                own = np.flatnonzero(row == r)
                words = [data[start[i]:end[i]].tobytes().decode() for i in own]
                size = min(window, len(words))
                length = min(SHINGLE, size)
                grams = _shingles(hashes[own], row[own], length)[1].view(np.int64).tolist() if words else []
                out.append([{"words": " ".join(words[i:i + size]), "size": size, "length": length, "offset": k, "hash": grams[i + k]}
                            for i in range(len(words) - size + 1 if words else 0) for k in range(size - length + 1)])
        return pa.array(out, pa.list_(pa.struct([("words", pa.string()), ("size", pa.int32()), ("length", pa.int32()),
                                                 ("offset", pa.int32()), ("hash", pa.int64())])))
    return items.select(F.col(item_id).alias("item_id"), F.explode(cut(F.col(text))).alias("w")).select("item_id", "w.*")


def count_shingles(docs: DataFrame, table: ShingleTable, text: str = "text") -> DataFrame:
    """(hash, n): how often the shingles of ``table`` stand in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(0)):
                _, _, _, row, words = _words(b)
                found = [h[table.has(h)] for h in (_shingles(words, row, n)[1] for n in table.lengths)]
                hashes, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
                if len(hashes):
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], ["hash", "n"])
    return docs.select(text).mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _probe(text: Column, table: ShingleTable, window: int) -> Column:
    """Number of words, and the places where a shingle of ``table`` stands with the words round it."""
    place = pa.struct([("at", pa.int32()), ("hash", pa.int64()), ("before", pa.int32()), ("context", pa.string())])

    @F.arrow_udf("struct<n_words:bigint,places:array<struct<at:int,hash:bigint,before:int,context:string>>>")
    def probe(texts: pa.Array) -> pa.Array:
        counts, places = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
        for b in blocks(texts):
            data, start, end, row, words = _words(b)
            n = np.bincount(row, minlength=b.last - b.first)
            counts[b.first:b.last] = n
            first = np.concatenate(([0], np.cumsum(n)))
            for length in table.lengths:
                at, hashes = _shingles(words, row, length)
                for i in np.flatnonzero(table.has(hashes)):
                    w, r = int(at[i]), int(row[at[i]])
                    lo, hi = max(int(first[r]), w - window + 1), min(int(first[r + 1]), w + window)
                    context = " ".join(data[s:e].tobytes().decode() for s, e in zip(start[lo:hi], end[lo:hi]))
                    places[b.first + r].append({"at": w - int(first[r]), "hash": int(hashes[i:i + 1].view(np.int64)[0]),
                                                "before": w - lo, "context": context})
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(places, pa.list_(place))], ["n_words", "places"])
    return probe(text)


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, same, n_words, n_hit, items) of every row; see the module's notes.

    A word is hit if it lies in any occurrence of a window. ``items`` lists the items with such
    windows, sorted as text. ``same`` identifies the text, on which alone the result depends."""
    ship_package(docs.sparkSession)
    windows = cut_lineage(benchmark_windows(items, window, text="text"))
    frequency = count_shingles(docs, shingle_table(windows), text)
    rarest = Window.partitionBy("words").orderBy(F.coalesce("n", F.lit(0)), "hash", "offset")
    distinct = windows.select("words", "size", "length", "offset", "hash").distinct()
    prefix = cut_lineage(distinct.join(frequency, "hash", "left").withColumn("rank", F.row_number().over(rarest))
                         .where("rank = 1").drop("rank", "n"))
    probed = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("same"),
                                     _probe(F.col(text), shingle_table(prefix), window).alias("p"))
                         .select("doc_id", "same", "p.n_words", "p.places"))
    places = probed.where(F.size("places") > 0).select("same", "n_words", F.explode("places").alias("p")) \
        .select("same", "n_words", "p.*").distinct()
    begin = F.col("at") - F.col("offset")
    here = F.array_join(F.slice(F.split("context", " "), F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1, F.col("size")), " ")
    found = places.join(prefix, "hash").where((begin >= 0) & (begin + F.col("size") <= F.col("n_words")) & (here == F.col("words"))) \
        .select("same", begin.alias("begin"), (begin + F.col("size")).alias("end"), "words").distinct()
    found = cut_lineage(found)
    reached = F.max("end").over(Window.partitionBy("same").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(reached, F.lit(0))))
    hits = found.select("same", "begin", "end").distinct().withColumn("fresh", fresh).groupBy("same") \
        .agg(F.sum("fresh").cast("bigint").alias("n_hit"))
    names = found.select("same", "words").distinct().join(windows.select("words", F.col("item_id").cast("string").alias("item_id")).distinct(), "words") \
        .groupBy("same").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    # stored first, so that Spark can split the texts of a hot group in the join
    return probed.drop("places").join(cut_lineage(hits.join(names, "same", "left")), "same", "left").select(
        "doc_id", "same", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def text_key(text: Column) -> Column:
    """Identifies a text by its length and 96 bits of hashes; null counts as empty."""
    t = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(t).alias("h"), F.crc32(t).alias("c"), F.octet_length(t).alias("l"))


def is_contaminated() -> Column:
    """True where at least a twentieth of a document's words is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    dirty = contamination(docs, items).where(is_contaminated()).select("same").distinct()
    return docs.withColumn("__same", text_key(F.col("text"))).join(dirty.withColumnRenamed("same", "__same"), "__same", "left_anti") \
        .select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in 13-word passages of benchmark items."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
