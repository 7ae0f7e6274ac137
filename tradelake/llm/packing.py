"""Best-fit packing of tokenised documents into training sequences.

Bins have three capacities: tokens, documents and attention cost (the sum of
squared lengths). Only how many pieces have each length matters for the
packing, so the bins are planned from that histogram, which has at most as
many entries as a sequence has tokens, and Spark then deals every piece to its
place in the plan.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.text import save, text_batches

PIECES = "piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most. ``documents`` and ``attention`` default to what ``tokens`` implies."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    For byte-level BPE tokenizers that split normalised text by a pattern:
    each word is encoded once by the tokenizer's model and remembered, up to
    ``most`` words.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        steps = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.normalize, self.encode = self.tokenizer.normalizer.normalize_str, self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        shown = word if word.isascii() and word.isprintable() else self.visible(word)[0][0]
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.encode(shown)])
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        plain = text.lower() if text.isascii() else self.normalize(text)
        return b"".join(map(self.__getitem__, self.split(plain)))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One memory of words for each worker process, kept from task to task."""
    return WordIds(tokenizer_json)


def tokenized_pieces(docs: DataFrame, tokenizer: str, tokens: int, end_id: int = 0, id_column: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Pieces of at most ``tokens`` ids of every document, each document ending in ``end_id``.

    ``block`` and ``place`` number the pieces of each length within a task.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = word_ids(shared.value), np.zeros(tokens + 1, np.int64)
        block = TaskContext.get().partitionId()
        for batch in text_batches(batches, "__text"):
            row, piece, start, length, crc, place = [], [], [], [], [], []
            for i, t in enumerate(batch.column("__text").to_pylist()):
                ids = words.ids(t or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * tokens)):
                    own = ids[at:at + 4 * tokens]
                    n = len(own) // 4
                    row.append(i), piece.append(k), start.append(at // 4), length.append(n)
                    crc.append(zlib.crc32(own)), place.append(seen[n])
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                 pa.array(np.full(len(row), block, np.int32)), pa.array(place, pa.int64())],
                names=[id_column, "piece", "start", "length", "ids_crc32", "block", "place"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, docs[text].alias("__text")).mapInArrow(
        run, f"`{id_column}` {kind}, {PIECES}, block int, place long")


def plan_bins(counts: dict[int, int], capacity: Capacity, rule: str = "norm",
              weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> tuple[np.ndarray, int]:
    """Places for ``counts[length]`` pieces of each length, the longest first, and the number of bins.

    Among the bins where a piece fits in every dimension, it goes to the one
    with the least weighted dot product of its needs and the bin's residual
    capacities (``rule="dot"``), or the least weighted norm of what would be
    left (``"norm"``). Bins in the same state are handled together as a run of
    consecutive numbers. Each row of the result places pieces
    ``first, first + 1, ...`` of a length into bins ``bin, bin + 1, ...`` at
    ``offset``.
    """
    full, w = capacity.vector(), np.array(weights)
    rest, first, size = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)
    rows, bins = [], 0
    for length in sorted(counts, reverse=True):
        need, done, count = np.array([length, 1.0, length**2]), 0, counts[length]
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        while done < count:
            fits = np.flatnonzero((rest >= need).all(axis=1))
            if not len(fits):
                new = math.ceil((count - done) / int((full // need).min()))
                rest, first, size = np.vstack([rest, full]), np.append(first, bins), np.append(size, new)
                bins += new
                continue
            open_rest = rest[fits]
            left = (open_rest - need) / full
            score = (open_rest / full * (need / full)) @ w if rule == "dot" else (left * left) @ w
            i = fits[np.argmin(score)]
            take = min(count - done, int(size[i]))
            rows.append((length, done, first[i], full[0] - rest[i, 0]))
            if take < size[i]:
                rest = np.vstack([rest, rest[i]])
                first, size = np.append(first, first[i] + take), np.append(size, size[i] - take)
                size[i] = take
            rest[i] -= need
            done += take
        usable = (rest >= 1).all(axis=1)
        rest, first, size = rest[usable], first[usable], size[usable]
    return np.array(rows, np.int64).reshape(-1, 4), bins


def pack_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), id_column: str = "doc_id",
                   text: str = "text", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> DataFrame:
    """Pack every document into as few sequences as best-fit finds.

    One row for each piece: the id, ``piece``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Only
    documents longer than a sequence are cut. Null and empty texts are one end
    id; repeated rows are packed as documents of their own; an empty table
    gives no rows. Columns other than the id and the text are not read.

    Both selection rules are planned and the one with fewer sequences is used.
    The driver sees one count for each length, never the pieces.
    """
    spark = docs.sparkSession
    most = int((capacity.vector()[[0, 2]] ** [1, 0.5]).min())
    pieces = save(tokenized_pieces(docs, tokenizer, most, id_column=id_column, text=text), "pieces")
    sizes = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, _ = min((plan_bins(counts, capacity, rule, weights) for rule in ("norm", "dot")), key=lambda p: p[1])
    plan = spark.sparkContext.broadcast(places[np.lexsort((places[:, 1], places[:, 0]))])
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            place = batch.column("place").to_numpy()
            row = table[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + place, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + place - row[:, 1]), pa.array(row[:, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kind = docs.schema[id_column].dataType.simpleString()
    return pieces.join(before, ["length", "block"]).select(
        id_column, "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("place"),
    ).mapInArrow(deal, f"`{id_column}` {kind}, {PIECES}, sequence_id long, offset long")
