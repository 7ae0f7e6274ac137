"""Toxic spans tagged by a linear-chain conditional random field.

Every sentence is a chain of words in one of two states, clean or toxic. A
word's weight is the sum over its features (the word and its first bytes);
forward-backward gives each word's chance to be toxic, and a document's score
and offending offsets follow from those chances.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradelake.llm.labelled import Sample, fit_sigmoid, labelled_sample, sigmoid
from tradelake.llm.text import WORDS, filter_texts, map_texts

#: Sentence ends become full stops; a full stop is a word of its own.
SENTENCES = bytes(0x2E if chr(b) in ".!?\n" else c for b, c in enumerate(WORDS))
PREFIXES = (4, 5, 6)
#: Longer sentences are tagged one by one, not side by side.
LONG = 256
#: Words with a smaller chance to be toxic don't count; more expected toxic words than ``ENOUGH`` add nothing.
LIKELY, ENOUGH = 0.5, 3.0


def sentence_words(text: bytes) -> list[bytes]:
    return text.translate(SENTENCES).replace(b".", b" . ").split()


def features(word: bytes) -> list[bytes]:
    """The whole word, told apart by a space, and its first bytes."""
    return [b" " + word, *(word[:n] for n in PREFIXES if len(word) >= n)]


class Emissions(dict):
    """The weight of each word for the toxic state; a sentence end has infinity."""

    def __init__(self, weights: dict[bytes, float], bias: float, most: int = 500_000):
        super().__init__({b".": np.inf})
        self.weights, self.bias, self.most = weights, bias, most

    def __missing__(self, word: bytes) -> float:
        value = sum(self.weights.get(f, 0.0) for f in features(word)) + self.bias
        if len(self) >= self.most:
            self.clear()
            self[b"."] = np.inf
        self[word] = value
        return value


def chains(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths, the longest first, of the runs between the ``True`` places of ``ends``."""
    inside = np.flatnonzero(~ends)
    if not len(inside):
        return inside, inside
    new = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    start, length = inside[new], np.diff(new, append=len(inside))
    order = np.argsort(-length, kind="stable")
    return start[order], length[order]


def forward_backward(weight: np.ndarray, start: np.ndarray, length: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's chance to be toxic, the messages up to it, and those from it on.

    Chains stand in order of length, the longest first. Those of up to ``LONG``
    words advance together, one word a step. Messages are kept as the ratio of
    the toxic to the clean state.
    """
    odds = np.exp(np.clip(weight, -15, 15))
    ahead, back = np.zeros(len(weight)), np.ones(len(weight))
    (stay, enter), (leave, remain) = np.exp(moves).tolist()
    long = int(np.searchsorted(-length, -LONG, side="left"))
    for first, n in zip(start[:long].tolist(), length[:long].tolist(), strict=True):
        own, message = odds[first:first + n].tolist(), odds[first]
        forward, backward = [message], [1.0]
        for o in own[1:]:
            message = o * (enter + message * remain) / (stay + message * leave)
            forward.append(message)
        message = 1.0
        for o in own[:0:-1]:
            after = o * message
            message = (leave + remain * after) / (stay + enter * after)
            backward.append(message)
        ahead[first:first + n], back[first:first + n] = forward, backward[::-1]
    start, length = start[long:], length[long:]
    active = [start[:np.searchsorted(-length, -t, side="left")] + t for t in range(length[0] if len(length) else 0)]
    for t, at in enumerate(active):
        before = ahead[at - 1]
        ahead[at] = odds[at] * ((enter + before * remain) / (stay + before * leave) if t else 1.0)
    for at in reversed(active[1:]):
        after = odds[at] * back[at]
        back[at - 1] = (leave + remain * after) / (stay + enter * after)
    both = ahead * back
    return both / (1 + both), ahead, odds * back


def expected_moves(ahead: np.ndarray, after: np.ndarray, inner: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often the chains are expected to move from each state to each, between the ``inner`` words and those before them."""
    before, after, ((stay, enter), (leave, remain)) = ahead[inner - 1], after[inner], np.exp(moves)
    pair = np.array([[np.full(len(inner), stay), enter * after], [before * leave, before * remain * after]])
    return (pair / pair.sum(axis=(0, 1))).sum(axis=2)


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float
    moves: np.ndarray
    scale: np.ndarray

    def tagger(self) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """A function from texts to each word's chance, the words before each text, and the texts' scores."""
        emission = Emissions(self.weights, self.bias)

        def tag(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            values, first = [], [0]
            for t in texts:
                values += map(emission.__getitem__, sentence_words(t))
                values.append(np.inf)
                first.append(len(values))
            weight = np.array(values)
            chance, *_ = forward_backward(weight, *chains(np.isinf(weight)), self.moves)
            bounds = np.array(first)
            summary = document_summary(chance, bounds)
            return chance, bounds, sigmoid(np.column_stack([summary, np.ones(len(texts))]) @ self.scale)

        return tag


def document_summary(chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The expected number of toxic words among the likely ones of each document, up to ``ENOUGH``."""
    return np.minimum(np.add.reduceat(np.where(chance > LIKELY, chance, 0), bounds[:-1]), ENOUGH)[:, None]


@dataclass
class Tokens:
    """All words of a sample in a row, by number; 0 ends a sentence, and every document."""

    ids: np.ndarray
    document: np.ndarray
    names: list[bytes]
    #: The features of every word by number, filled up with -1.
    table: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        numbers, names, ids, sizes = {b".": 0}, {}, [], []
        for t in texts:
            before = len(ids)
            ids += [numbers.setdefault(w, len(numbers)) for w in sentence_words(t)]
            ids.append(0)
            sizes.append(len(ids) - before)
        table = np.full((len(numbers), 1 + len(PREFIXES)), -1)
        for word, n in numbers.items():
            own = [names.setdefault(f, len(names)) for f in features(word)] if n else []
            table[n, :len(own)] = own
        return cls(np.array(ids, np.int64), np.repeat(np.arange(len(texts)), sizes), list(names), table)


def toxic_words(tokens: Tokens, labels: np.ndarray, least: int = 3) -> np.ndarray:
    """Whether each word in the row counts as toxic.

    A word of a toxic document is toxic if one of its features is found in
    toxic documents far more often than chance allows, in at least ``least`` of
    them, and hardly elsewhere. The number is fixed, so that words of a language
    with a small share of the toxic documents count too. A word after the same
    neighbour counts once in the sample, so that passages that documents copy
    from each other are no evidence.
    """
    size = max(len(tokens.names), 1)
    pairs = np.append(0, tokens.ids[:-1])[:len(tokens.ids)] * len(tokens.table) + tokens.ids
    new = np.unique(pairs, return_index=True)[1]
    own = tokens.table[tokens.ids[new]]
    seen = np.unique((tokens.document[new][:, None] * size + own)[own >= 0])
    found = [np.bincount(seen[labels[seen // size] == y] % size, minlength=size) for y in (0, 1)]
    n = np.maximum(found[0] + found[1], 1)
    share = np.clip(found[1].sum() / n.sum(), 1e-6, 1 - 1e-6)
    rate = np.clip(found[1] / n, 1e-9, 1 - 1e-9)
    evidence = n * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    toxic = (rate > 0.5) & (found[1] >= least) & (evidence > np.log(size + 1) - 1)
    marked = np.append(toxic, False)[tokens.table].any(axis=1)
    return marked[tokens.ids] & (labels == 1)[tokens.document]


def train(sample: Sample, rounds: int = 30, sentences: int = 20_000, step: float = 1.0) -> ToxicityModel:
    """Fit the field to the labelled words of at most ``sentences`` sentences, then the score to whole documents."""
    tokens = Tokens.of(sample.texts)
    names, y = tokens.names, toxic_words(tokens, sample.labels).astype(float)
    model = ToxicityModel({}, -3.0, np.zeros((2, 2)), np.zeros(2))
    start, length = chains(tokens.ids == 0)
    # Sentences with toxic words first, then others spread over the sample.
    before = np.append(0, np.cumsum(y))
    chosen = np.lexsort((np.random.default_rng(0).random(len(start)), before[start + length] == before[start]))[:sentences]
    chosen.sort()
    start, length = start[chosen], length[chosen]
    used = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    y, own = y[used], tokens.table[tokens.ids[used]]
    row, column = np.nonzero(own >= 0)[0], own[own >= 0]
    weights, start = np.zeros(len(names)), np.cumsum(length) - length
    inner = np.ones(len(used), bool)
    inner[start] = False
    inner = np.flatnonzero(inner)
    last, here = y[inner - 1].astype(int), y[inner].astype(int)
    seen = np.bincount(2 * last + here, minlength=4).reshape(2, 2)
    square, square_bias, square_moves = np.full(len(names), 1e-3), 1e-3, np.full((2, 2), 1e-3)
    for _ in range(rounds if len(used) else 0):
        weight = np.bincount(row, weights[column], len(used)) + model.bias
        chance, ahead, after = forward_backward(weight, start, length, model.moves)
        error = y - chance
        slope = np.bincount(column, error[row], len(names)) - 0.001 * weights
        square += slope**2
        weights += step * slope / np.sqrt(square)
        square_bias += error.sum() ** 2
        model.bias += step * error.sum() / np.sqrt(square_bias)
        slope = seen - expected_moves(ahead, after, inner, model.moves) - 0.01 * model.moves
        square_moves += slope**2
        model.moves = model.moves + step * slope / np.sqrt(square_moves)
    model.weights = {f: w for f, w in zip(names, weights.tolist(), strict=True) if abs(w) > 0.1}
    if len(set(sample.labels)) == 2:
        tag, size = model.tagger(), 500
        parts = [tag(sample.texts[i:i + size])[:2] for i in range(0, len(sample.texts), size)]
        model.scale = fit_sigmoid(np.vstack([document_summary(*p) for p in parts]), sample.labels, sample.weights)
    else:
        model.scale = np.array([0.0, -5.0])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = 800, clean: int = 2_400,
                   id_column: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A model from at most ``toxic`` and ``clean`` documents that ``labels.toxic`` marks."""
    return train(labelled_sample(docs, labels, "toxic", {1: toxic, 0: clean}, id_column, text))


def offending_spans(text: bytes, chance: np.ndarray, least: float = LIKELY) -> list[tuple[int, int]]:
    """Character offsets (start, end) of neighbouring words whose chance is over ``least``."""
    places = re.finditer(rb"\.|[^ .]+", text.translate(SENTENCES))
    spans: list[list[int]] = []
    last = -2
    for i, place in enumerate(places):
        if i < len(chance) and chance[i] > least:
            if i == last + 1:
                spans[-1][1] = place.end()
            else:
                spans.append([*place.span()])
            last = i
    return [(len(text[:a].decode()), len(text[:b].decode())) for a, b in spans]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, score`` (0 to 1) and ``spans``, the character offsets of offending words, of every document.

    Null and empty texts have no words: their score is that of a text without
    toxic words. Repeated rows are scored alike. Columns other than the id and
    the text are not read; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list[bytes]], list]:
        tag = shared.value.tagger()

        def run(texts: list[bytes]) -> list:
            chance, bounds, score = tag(texts)
            spans = [offending_spans(t, chance[a:b]) if (chance[a:b] > LIKELY).any() else []
                     for t, a, b in zip(texts, bounds, bounds[1:], strict=False)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return [score, pa.array([[{"start": a, "end": b} for a, b in own] for own in spans], kind)]

        return run

    return map_texts(docs, [id_column], text, "score:double,spans:array<struct<start:int,end:int>>", start)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The documents that score under ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list[bytes]], np.ndarray]:
        tag = shared.value.tagger()
        return lambda texts: tag(texts)[2] < threshold

    return filter_texts(docs, text, start)
