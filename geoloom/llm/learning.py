"""Shared steps of the text classifiers: a bounded labelled sample and a probability curve."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents of each class, picked by a hash of their ids."""
    known = labels.select("doc_id", F.col(label).alias("label")).distinct()
    # each task keeps its own first rows, so no class is ever sorted as a whole
    good, bad = (known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (1, 0))
    chosen = good.unionByName(bad)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def logistic_curve(margin: np.ndarray, y: np.ndarray, passes: int = 50) -> tuple[float, float]:
    """(slope, shift) of the probability of ``y`` = 1 given a margin, by Newton's method with smoothed targets."""
    positive = y.sum()
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (len(y) - positive + 2))
    x, theta = np.column_stack([margin, np.ones(len(y))]), np.zeros(2)
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta += np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta), -5, 5)
    return float(theta[0]), float(theta[1])
