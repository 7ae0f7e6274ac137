"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. A word's vector is its own
index vector and the sum of those of its neighbours everywhere in the corpus.
The vectors of a document's words are pooled and a two-layer network turns
them into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.labelled import Sample, labelled_sample, sigmoid
from tradelake.llm.text import filter_texts, map_texts, text_batches, texts

#: Words and runs of punctuation, over UTF-8 bytes.
TOKENS = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")
#: Words share so many vectors by hash, each of so many dimensions.
VOCABULARY, DIMENSIONS = 1 << 14, 32


class WordNumbers(dict):
    """The vocabulary number of each word, remembered up to ``most`` words."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = number = crc32(word) % VOCABULARY
        return number

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words in a row, and where each text begins (and the last one ends)."""
        found, bounds = [], [0]
        for t in texts:
            found += map(self.__getitem__, TOKENS.findall(t))
            bounds.append(len(found))
        return np.array(found, np.int64), np.array(bounds)


def index_places() -> tuple[np.ndarray, np.ndarray]:
    """The dimensions where each word's index vector is +1 and -1."""
    rng = np.random.default_rng(20)
    plus = rng.integers(0, DIMENSIONS, VOCABULARY)
    return plus, (plus + rng.integers(1, DIMENSIONS, VOCABULARY)) % DIMENSIONS


def context_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The sum of the neighbours' index vectors of every word, over all documents.

    Each task sends at most one row for each vocabulary number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, (plus, minus) = WordNumbers(), index_places()
        total = np.zeros(VOCABULARY * DIMENSIONS, np.int64)
        for batch in text_batches(batches, "__text"):
            ids, bounds = numbers.of(texts(batch, "__text"))
            joined = np.ones(max(len(ids) - 1, 0), bool)
            ends = bounds[1:-1]
            joined[ends[(ends > 0) & (ends < len(ids))] - 1] = False
            left, right = ids[:-1][joined], ids[1:][joined]
            for word, other in ((left, right), (right, left)):
                total += np.bincount(word * DIMENSIONS + plus[other], minlength=len(total))
                total -= np.bincount(word * DIMENSIONS + minus[other], minlength=len(total))
        total = total.reshape(VOCABULARY, DIMENSIONS)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)],
                                         names=["word", *(f"d{k}" for k in range(DIMENSIONS))])

    columns = [f"d{k}" for k in range(DIMENSIONS)]
    sums = docs.select(docs[text].alias("__text")).mapInArrow(run, ", ".join(f"{c} long" for c in ["word", *columns]))
    rows = sums.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    out = np.zeros((VOCABULARY, DIMENSIONS))
    out[rows["word"].to_numpy(np.int64)] = rows[columns].to_numpy(float)
    return out


def word_vectors(context: np.ndarray) -> np.ndarray:
    """Index vectors beside context vectors of unit length."""
    plus, minus = index_places()
    own, row = np.zeros(context.shape), np.arange(len(context))
    own[row, plus], own[row, minus] = 1, -1
    return np.hstack([own, context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)]).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    offset: float = 0.0

    def pooled(self, texts: list[bytes], numbers: WordNumbers) -> np.ndarray:
        """The mean vector of each text's words; zeros without words."""
        ids, bounds = numbers.of(texts)
        out = np.zeros((len(texts), self.vectors.shape[1]))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if b > a:
                out[i] = np.bincount(ids[a:b], minlength=0)[u := np.unique(ids[a:b])] @ self.vectors[u] / (b - a)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.shift) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def scorer(self) -> Callable[[list[bytes]], np.ndarray]:
        numbers = WordNumbers()
        return lambda texts: sigmoid(self.logits(self.pooled(texts, numbers)) / self.temperature + self.offset)


def train(sample: Sample, vectors: np.ndarray, hidden: int = 32, rounds: int = 60, seed: int = 0) -> QualityModel:
    """Fit the network by Adam on four fifths of the sample, then the temperature and offset on the rest."""
    rng, size = np.random.default_rng(seed), vectors.shape[1]
    layers = [rng.normal(0, (2 / size) ** 0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    layers[2] = rng.normal(0, (1 / hidden) ** 0.5, hidden)
    model = QualityModel(vectors, np.zeros(size), np.ones(size), layers)
    if len(set(sample.labels)) < 2:
        layers[2][:] = 0
        model.offset = 3.0 if sample.labels.sum() else 0.0
        return model
    x = model.pooled(sample.texts, WordNumbers())
    model.shift, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    order = rng.permutation(len(x))
    rest, fit = order[:len(x) // 5], order[len(x) // 5:]
    z, y = (x - model.shift) / model.scale, sample.labels
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)):
            w1, b1, w2, b2 = layers
            inner = np.maximum(z[rows] @ w1 + b1, 0)
            error = balance[rows] * (sigmoid(inner @ w2 + b2[0]) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [z[rows].T @ back + 1e-3 * w1, back.sum(axis=0), inner.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(layers, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 3e-3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logits, weights = model.logits(x[rest]), sample.weights[rest]

    def loss(temperature: float, offset: float) -> float:
        p = np.clip(sigmoid(logits / temperature + offset), 1e-6, 1 - 1e-6)
        return -float(weights @ np.where(y[rest] == 1, np.log(p), np.log(1 - p)))

    # The offset returns from the balanced classes of the fit to their true shares.
    model.temperature, model.offset = min(
        ((t, o) for t in np.geomspace(0.25, 8, 21) for o in np.linspace(-3, 3, 25)), key=lambda c: loss(*c))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 3_000, id_column: str = "doc_id",
                  text: str = "text") -> QualityModel:
    """Word vectors from all ``docs``, and a network from at most ``most`` documents of each ``labels.quality``."""
    sample = labelled_sample(docs, labels, "quality", {0: most, 1: most}, id_column, text)
    return train(sample, word_vectors(context_vectors(docs, text)))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, score`` (0 to 1, higher is better) of every document, over its whole text.

    Null and empty texts are pooled as zeros. Repeated rows are scored alike.
    Columns other than the id and the text are not read; an empty table gives
    no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list[bytes]], list]:
        score = shared.value.scorer()
        return lambda texts: [score(texts)]

    return map_texts(docs, [id_column], text, "score:double", start)


def drop_low_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that score ``threshold`` or more, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list[bytes]], np.ndarray]:
        score = shared.value.scorer()
        return lambda texts: score(texts) >= threshold

    return filter_texts(docs, text, start)
