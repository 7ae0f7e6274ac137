"""Bounded training samples of labelled documents, and probabilities from scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Sample:
    """Texts (UTF-8) with their 0/1 label and the number of labelled rows that each stands for."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int], id_column: str = "doc_id",
                    text: str = "text") -> Sample:
    """Up to ``most[y]`` documents of each label ``y``, picked by a hash of their id.

    The pick covers all of ``labels``; only rows with a label of 0 or 1 count,
    and an id that repeats counts once. Null texts are empty.
    """
    known = labels.select(id_column, F.col(label).cast("int").alias("__label")).filter("__label in (0, 1)")
    known = known.groupBy(id_column).agg(F.max("__label").alias("__label"))
    size = {r["__label"]: r["count"] for r in known.groupBy("__label").count().collect()}
    picks = [known.filter(F.col("__label") == y).orderBy(F.xxhash64(id_column), id_column).limit(n) for y, n in most.items()]
    picked = picks[0].unionAll(picks[1])
    rows = docs.select(id_column, F.col(text).cast("binary").alias("__text")).join(F.broadcast(picked), id_column).select(
        "__text", "__label", id_column).collect()
    rows.sort(key=lambda r: (str(r[id_column]), r["__text"] or b""))
    y = np.array([r["__label"] for r in rows], np.int64)
    taken = np.maximum(np.bincount(y, minlength=2), 1)
    return Sample([bytes(r["__text"] or b"") for r in rows], y, np.array([size.get(k, 0) / taken[k] for k in (0, 1)])[y])


def fit_sigmoid(x: np.ndarray, y: np.ndarray, weights: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Slopes and intercept of a logistic fit of 0/1 labels to the columns of ``x``, by Newton's method."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 1e-5 * max(weights.sum(), 1)
        w += np.clip(np.linalg.solve(curve, x.T @ (weights * (y - p)) - 1e-5 * max(weights.sum(), 1) * w), -5, 5)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
