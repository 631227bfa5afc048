"""Text quality by a naive Bayes support vector machine over n-gram indicators.

A text is described by which n-grams it holds: single words and pairs of words, pairs that repeat one
word, and runs of three to five characters with letters, capitals and digits reduced to one sign each,
which show layout and punctuation. Each indicator is scaled by the logarithm of how much likelier it
is in good texts than in others; on these scaled indicators a linear hinge-loss model is fitted by
dual coordinate descent. The margin becomes a probability by a logistic curve, fitted to margins of
training texts that the model has not seen.

The model is fitted on at most ``SAMPLE`` labelled texts of each class, picked by a hash of their ids.

Defined results: null and empty texts have no indicators and score by the intercept alone; rows
without a label are not learnt from; with labels of one class only, every score is that class's share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.llm.learning import labelled_sample, logistic_curve
from geoloom.llm.text import LOWER, VISIBLE, blocks, mix, shingle_hashes, span_hashes, word_spans
from geoloom.session import ship_package

SAMPLE = 4000
BITS = 18

#: lower-case and non-ASCII letters, capitals, digits; every other byte stays
_SIGN = np.arange(256, dtype=np.uint64)
_SIGN[97:123] = _SIGN[128:] = 97
_SIGN[65:91] = 65
_SIGN[48:58] = 48


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, indicator) of each distinct n-gram of each text, sorted by row."""
    out = [np.zeros(0, np.int64)]
    for b in blocks(texts):
        if not len(b.data):
            continue
        start, end, row = word_spans(b, VISIBLE)
        words = span_hashes(LOWER[b.data], start, end)
        found = [(row, words)]
        at, pairs = shingle_hashes(words, row, 2)
        found.append((row[at], np.where(words[at] == words[at + 1], np.uint64(1), pairs)))
        owner = np.repeat(np.arange(b.last - b.first), np.diff(b.bounds))
        sign = _SIGN[b.data]
        gram = sign[:-1] * np.uint64(256) + sign[1:] if len(sign) > 1 else np.zeros(0, np.uint64)
        for n in (3, 4, 5):
            if len(sign) < n:
                break
            gram = gram[:len(sign) - n + 1] * np.uint64(256) + sign[n - 1:]
            changed = np.ones(len(gram), dtype=bool)  # plain letters through and through say nothing
            changed &= gram != np.uint64(int.from_bytes(b"a" * n, "big"))
            changed &= owner[:len(gram)] == owner[n - 1:]
            found.append((owner[:len(gram)][changed], mix(gram[changed] + np.uint64(n << 48))))
        keys = np.concatenate([((b.first + r) << BITS) + (h >> np.uint64(64 - BITS)).astype(np.int64) for r, h in found])
        keys.sort()
        out.append(keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys)
    keys = np.concatenate(out)
    return keys >> BITS, keys & ((1 << BITS) - 1)


def dual_coordinate_descent(row: np.ndarray, column: np.ndarray, scale: np.ndarray, y: np.ndarray, cost: float,
                            passes: int = 15) -> tuple[np.ndarray, float]:
    """Weights and intercept of the L2-regularised squared-hinge-loss model over rows scaled to unit length.

    After Hsieh et al., "A dual coordinate descent method for large-scale linear SVM" (2008)."""
    n = len(y)
    first = np.searchsorted(row, np.arange(n + 1))
    norm = np.sqrt(np.bincount(row, scale[column] ** 2, minlength=n))
    norm[norm == 0] = 1
    rows = [(column[a:b], scale[column[a:b]] / norm[i]) for i, (a, b) in enumerate(zip(first, first[1:]))]
    weight, intercept, alpha = np.zeros(len(scale)), 0.0, np.zeros(n)
    order, diagonal = np.random.default_rng(3), 0.5 / cost
    square = np.array([(x * x).sum() + 1 + diagonal for _, x in rows])
    for _ in range(passes):
        for i in order.permutation(n):
            at, x = rows[i]
            gradient = y[i] * (weight[at] @ x + intercept) - 1 + diagonal * alpha[i]
            step = max(alpha[i] - gradient / square[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                weight[at] += step * y[i] * x
                intercept += step * y[i]
    return weight, intercept


@dataclass
class QualityModel:
    scale: np.ndarray
    weight: np.ndarray
    intercept: float
    slope: float
    shift: float

    def margins(self, row: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
        length = np.sqrt(np.bincount(row, self.scale[column] ** 2, minlength=n))
        total = np.bincount(row, (self.scale * self.weight)[column], minlength=n)
        return total / np.where(length == 0, 1, length) + self.intercept

    def scores(self, texts: pa.Array) -> np.ndarray:
        margin = self.margins(*features(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _fit_part(row: np.ndarray, column: np.ndarray, y: np.ndarray, cost: float) -> tuple[np.ndarray, np.ndarray, float]:
    good = y[row] == 1
    ratio = [np.bincount(column[m], minlength=1 << BITS) + 1.0 for m in (good, ~good)]
    scale = np.log(ratio[0] / ratio[0].sum()) - np.log(ratio[1] / ratio[1].sum())
    weight, intercept = dual_coordinate_descent(row, column, scale, 2.0 * y - 1, cost)
    return scale, weight, intercept


def fit(texts: pa.Array, y: np.ndarray, cost: float = 1.0) -> QualityModel:
    """A model of ``y`` (1 good, 0 not). Margins for the logistic curve come from two half fits."""
    y = np.asarray(y, np.int64)
    if len(np.unique(y)) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6))
        return QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    row, column = features(texts)
    half = np.random.default_rng(5).permutation(len(y)) % 2
    margin = np.zeros(len(y))
    for h in (0, 1):
        chosen = half == h
        number = np.cumsum(chosen) - 1
        mine = chosen[row]
        part = QualityModel(*_fit_part(number[row[mine]], column[mine], y[chosen], cost), 1.0, 0.0)
        margin[~chosen] = part.margins(row, column, len(y))[~chosen]
    return QualityModel(*_fit_part(row, column, y, cost), *logistic_curve(margin, y))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> QualityModel:
    """Fits a model on the labelled documents; at most ``2 * most`` texts reach the driver."""
    rows = labelled_sample(docs, labels, label, most).toArrow().combine_chunks()
    return fit(rows["text"], rows["label"].to_numpy())


def score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good."""
    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))
    return compute(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from three of four labelled ones; the others are held out."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
