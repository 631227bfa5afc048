"""Groups the spelling variants of a corpus: words one edit apart, each led to its commonest form.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Rather than
compare words with each other, every word generates its edits and looks them up in Bloom filters of the
vocabulary. Only the edits that a filter lets through are joined with the vocabulary, which removes the
false positives, so the result is exact.

* The filters are sharded by word length, as an edit's length says where it can be. Each keeps a word's
  bits in one 64-bit block, so a lookup reads one number. Their total size is bounded by
  ``MOST_BLOCKS``, whatever the vocabulary: a fuller filter lets more edits through to the join.
* A near pair is generated once: an insertion is the other word's deletion, and a replacement is made
  only towards the later letter.

Defined results: null texts have no words; repeated rows count each time; words count in every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.text import mix, powers
from geoloom.session import cut_lineage, ship_package

#: runs of Latin letters; only A-Z are lower-cased, so accented capitals stay letters of their own
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint64)
BLOCKS_PER_WORD, BITS_PER_WORD, MOST_BLOCKS = 0.4, 5, 1 << 22
#: words of this length or more share a shard
LONGEST_SHARD = 64
#: edits looked up at once; a task holds several numbers for each
_CELLS = 1 << 17
_DISTINCT = 1 << 17


def _letter_values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def words_of(text: str | None) -> list[str]:
    """The words of a text, lower-cased in A-Z only, as ``bytes.lower`` does."""
    return WORD.findall((text or "").encode().lower().decode())


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """(word, n) of all words with ``shortest`` letters and ``least`` uses or more.

    Each task counts its words before the shuffle, so a common word is a few rows there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})
            total.clear()
            return out
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(w for w in words_of(text.as_py()) if len(w) >= shortest)
                if len(total) > _DISTINCT:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Words:
    """Words of one length as a table of letters, with hashes of all their beginnings."""

    def __init__(self, words: list[str]):
        self.words, self.length = words, len(words[0])
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), self.length)
        self.up, self.down = (p.copy() for p in powers(self.length + 1))
        self.terms = _letter_values(self.codes) * self.up[:-1]
        self.starts = np.zeros((len(words), self.length + 1), np.uint64)
        np.cumsum(self.terms, axis=1, out=self.starts[:, 1:])
        self.hashes = self.starts[:, -1]

    def deletions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, place, hash) of every different word that lacks one letter."""
        once = np.ones(self.codes.shape, bool)
        once[:, 1:] = self.codes[:, 1:] != self.codes[:, :-1]  # in a run of equal letters, any deletion gives the same word
        k, at = np.nonzero(once)
        rest = (self.hashes[k] - self.starts[k, at + 1]) * self.down[1]
        return k, at, self.starts[k, at] + rest

    def replacements(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, letter, hash) of the words with a later letter at place ``at``."""
        k, letter = np.nonzero(LETTERS > self.codes[:, at, None])
        return k, letter, self.hashes[k] - self.terms[k, at] + _LETTER_VALUES[letter] * self.up[at]


_LETTER_VALUES = _letter_values(LETTERS)


def by_length(words: list[str]) -> Iterator[Words]:
    """The words in groups of one length, each of bounded size."""
    groups: dict[int, list[str]] = {}
    for w in words:
        if w:
            groups.setdefault(len(w), []).append(w)
    for length, group in groups.items():
        step = max(1, _CELLS // (length + len(LETTERS)))
        for i in range(0, len(group), step):
            yield Words(group[i:i + step])


def shard_of(length: int) -> int:
    return min(length, LONGEST_SHARD)


def filter_place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and the bits that stand for it there."""
    h = mix(hashes)
    bits = np.zeros(len(h), np.uint64)
    for i in range(BITS_PER_WORD):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits


def bloom_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each shard of word lengths; together at most ``MOST_BLOCKS`` blocks of 8 bytes
    and one for each shard. Spark unites the bits of a block, so what reaches the driver has that bound too."""
    length = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(length).count().collect()}
    share = min(BLOCKS_PER_WORD, MOST_BLOCKS / max(1, sum(sizes.values())))
    blocks = {s: 1 + int(n * share) for s, n in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in by_length(batch.column(0).to_pylist()):
                shard = shard_of(group.length)
                block, bits = filter_place(group.hashes, blocks[shard])
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(block), shard, np.int32), "block": block, "bits": bits.view(np.int64)})

    filled = vocabulary.select("word").mapInArrow(place, "shard int, block long, bits long") \
        .groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters = {s: np.zeros(n, np.uint64) for s, n in blocks.items()}
    shard, block, bits = (filled[c].to_numpy() for c in ("shard", "block", "bits"))
    for s, f in filters.items():
        f[block[shard == s]] = bits[shard == s].view(np.uint64)
    return filters


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): each pair of words of ``vocabulary`` that are one edit apart, once."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(bloom_filters(vocabulary))

    def held(hashes: np.ndarray, length: int) -> np.ndarray:
        found = filters.value.get(shard_of(length))
        if found is None:
            return np.zeros(0, np.int64)
        block, bits = filter_place(hashes, len(found))
        return np.flatnonzero(found[block] & bits == bits)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in by_length(batch.column(0).to_pylist()):
                k, at, hashes = group.deletions()
                hit = held(hashes, group.length - 1)
                yield from edits(group, k[hit], [group.words[i][:j] + group.words[i][j + 1:] for i, j in zip(k[hit], at[hit])])
                for j in range(group.length):
                    k, letter, hashes = group.replacements(j)
                    hit = held(hashes, group.length)
                    yield from edits(group, k[hit], [group.words[i][:j] + chr(c) + group.words[i][j + 1:]
                                                     for i, c in zip(k[hit], LETTERS[letter[hit]])])

    def edits(group: Words, k: np.ndarray, other: list[str]) -> Iterator[pa.RecordBatch]:
        if other:
            yield pa.RecordBatch.from_pydict({"word": pa.array([group.words[i] for i in k], pa.string()), "other": pa.array(other, pa.string())})

    other = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return vocabulary.select("word").mapInArrow(probe, "word string, other string") \
        .join(other, "other").join(vocabulary, "word").select("word", "n", "other", "other_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of every word that has a form: the last word that its forms lead to.

    ``forms`` (word, form) must be free of loops. Each round doubles the steps taken, and words that have
    arrived take no further part."""
    more = forms.select(F.col("word").alias("form"), F.lit(True).alias("more"))
    reached = cut_lineage(forms.join(more, "form", "left").select("word", F.col("form").alias("root"), F.col("more").isNull().alias("last")))
    while not reached.where("NOT last").isEmpty():
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("last").alias("next_last"))
        moved = reached.where("NOT last").drop("last").join(ahead, "root").select("word", F.col("next").alias("root"), F.col("next_last").alias("last"))
        reached = cut_lineage(reached.where("last").unionByName(moved))
    return reached.select("word", "root")


def spelling_variants(vocabulary: DataFrame, ratio: int = 2) -> DataFrame:
    """For each (word, n) of ``vocabulary``: the near word used most (``form``, ties to the first in code-point
    order) if that has ``ratio`` times its uses, the ``root`` that forms lead to, and the number of near words."""
    if ratio <= 1:
        raise ValueError("a form must be commoner than the word: ratio has to be over 1")
    pairs = near_pairs(vocabulary)
    both = pairs.select("word", "other", "other_n").unionByName(
        pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    leads = -F.col("best.n") >= ratio * F.col("n")
    judged = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.n")).alias("form_n")))
    return judged.join(roots(judged.where("form IS NOT NULL")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spellings(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Spelling variants among all words of ``shortest`` letters and ``least`` uses or more in ``docs`` (text)."""
    ship_package(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # spread over all tasks: words are few bytes, but each looks up hundreds of edits
    return spelling_variants(cut_lineage(word_counts(docs, shortest, least).repartition(parts, "word")))
