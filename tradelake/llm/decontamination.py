"""Benchmark passages found in documents with a generalised suffix automaton over words.

The automaton accepts every run of words of the benchmark items. A document
streams through it; at each word the automaton knows the longest run that ends
there and is also in an item. Spark deals the items to blocks of bounded size
and builds the automaton of each in a task; the tasks that scan documents fetch
these files and let their texts pass through one after the other.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text import WORDS, map_texts, text_batches, texts
from tradelake.session import new_work_dir
from tradelake.sources.fs import data_files

SPANS = "array<struct<start:long,end:long>>"
HITS = f"n_words:long,spans:{SPANS},items:array<string>"


@dataclass
class ItemAutomaton:
    """Runs of words of a set of items; windows of ``window`` words, or a whole shorter item, count as found."""

    window: int
    numbers: dict[bytes, int] = field(default_factory=dict)
    edges: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    owners: list[set[str]] = field(default_factory=lambda: [set()])
    shorts: dict[int, list[tuple[int, str]]] = field(default_factory=dict)

    def _state(self, length: int, edges: dict[int, int], link: int, owners: set[str]) -> int:
        self.length.append(length), self.edges.append(edges), self.link.append(link), self.owners.append(owners)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the runs that end where ``state`` continues with ``word``."""
        copy = self._state(self.length[state] + 1, dict(self.edges[target]), self.link[target], set())
        self.link[target] = copy
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, item: str, words: list[bytes]) -> None:
        last = 0
        for word in words:
            w = self.numbers.setdefault(word, len(self.numbers))
            target = self.edges[last].get(w)
            if target is not None:
                if self.length[target] != self.length[last] + 1:
                    target = self._split(last, w, target)
                last = target
            else:
                new, state = self._state(self.length[last] + 1, {}, 0, set()), last
                while state >= 0 and w not in self.edges[state]:
                    self.edges[state][w] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.edges[state][w]
                    self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, w, target)
                last = new
            self.owners[last].add(item)

    def close(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Tell every state which items have its window, after all items were added."""
        for s in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[s]] >= self.window:
                self.owners[self.link[s]] |= self.owners[s]
        #: The state of the last ``window`` words, and the nearest one that ends a short item.
        self.windows, self.ending = [0] * len(self.length), [0] * len(self.length)
        for item, words in items:
            if 0 < len(words) < self.window:
                state = 0
                for w in words:
                    state = self.edges[state][self.numbers[w]]
                self.shorts.setdefault(state, []).append((len(words), item))
        for s in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            up = self.link[s]
            self.windows[s] = self.windows[up] if self.length[up] >= self.window else s
            self.ending[s] = s if s in self.shorts else self.ending[up]

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans ``[start, end)`` of words inside found windows, joined where they touch, and the items found."""
        number, edges, link, length = self.numbers.get, self.edges, self.link, self.length
        spans, items, state, run, window = [], set(), 0, 0, self.window
        for at, word in enumerate(words):
            w = number(word)
            if w is None:
                state = run = 0
                continue
            while (target := edges[state].get(w)) is None and state:
                state = link[state]
                run = length[state]
            if target is None:
                continue
            state, run = target, run + 1
            start = at + 1
            if run >= window:
                items |= self.owners[self.windows[state]]
                start = at + 1 - run
            end = self.ending[state]
            while end:
                for n, item in self.shorts[end]:
                    if n <= run:
                        items.add(item)
                        start = min(start, at + 1 - n)
                end = self.ending[link[end]]
            if start <= at:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at + 1])
        return spans, items


def build_automata(items: DataFrame, window: int, block_words: int, id_column: str, text: str) -> list[str]:
    """Build an automaton for each block of about ``block_words`` words and send the files to all executors; their names."""
    spark = items.sparkSession
    rows = items.select(F.col(id_column).cast("string").alias("item"), F.col(text).alias("text")).filter("text <> ''").distinct()
    counted = map_texts(rows, ["item"], "text", "size:long", lambda: lambda texts: [[len(t.translate(WORDS).split()) for t in texts]])
    blocks = max(1, -(-(counted.agg(F.sum("size")).first()[0] or 0) // block_words))

    def build(group: pa.Table) -> pa.Table:
        own = sorted(zip(group["item"].to_pylist(), group["text"].to_pylist(), strict=True), key=lambda r: (r[0] or "", r[1]))
        automaton = ItemAutomaton(window)
        words = [(str(item), t.encode().translate(WORDS).split()) for item, t in own]
        for item, w in words:
            automaton.add(item, w)
        automaton.close(words)
        return pa.table({"automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    path = new_work_dir(spark, "automata")
    rows.groupBy(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)).alias("block")).applyInArrow(build, "automaton binary").select(
        F.col("automaton").cast("string")).write.option("maxRecordsPerFile", 1).text(path)
    files = [f for f in data_files(spark, path) if f.size]
    for f in files:
        spark.sparkContext.addFile(f.path)
    return [f.name for f in files]


@lru_cache(maxsize=1)
def _automaton(name: str) -> ItemAutomaton:
    """One automaton for each worker process, kept until another is asked for."""
    with open(SparkFiles.get(name), "rb") as f:
        return pickle.load(f)


def _scan(texts: list[bytes], files: list[str]) -> list[tuple[int, list[list[int]], list[str]]]:
    """The number of words, the spans and the items of each text, by all automata."""
    found = [(len(t.translate(WORDS).split()) if not files else 0, [], []) for t in texts]
    for name in files:
        automaton = _automaton(name)
        for i, t in enumerate(texts):
            words = t.translate(WORDS).split()
            spans, items = automaton.scan(words)
            found[i] = (len(words), _joined(found[i][1], spans), sorted({*found[i][2], *items}))
    return found


def _joined(spans: list[list[int]], new: list[list[int]]) -> list[list[int]]:
    """Both lists of spans in order, joined where they touch."""
    joined: list[list[int]] = []
    for a, b in sorted([*spans, *new]) if spans else new:
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    return joined


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id", text: str = "text",
               item_column: str = "item_id", item_text: str = "text", block_words: int = 300_000) -> DataFrame:
    """``id, n_words, spans`` (in words) and ``items`` (their ids as strings, sorted) of every document.

    A word is in a span if it lies in a run of ``window`` words that is also in
    an item, or in a whole shorter item. Null texts and items without words
    have no words and are never found; repeated items are found together;
    repeated documents are judged alike; an empty table gives no rows.
    A task holds one automaton, of about ``block_words`` words, and the texts of
    one portion at a time.
    """
    files = build_automata(items, window, block_words, item_column, item_text)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def start() -> Callable[[list[bytes]], list]:
        def run(texts: list[bytes]) -> list:
            rows = _scan(texts, files)
            return [pa.array([r[0] for r in rows], pa.int64()), pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in rows], kind),
                    pa.array([r[2] for r in rows], pa.list_(pa.string()))]

        return run

    return map_texts(docs, [id_column], text, HITS, start, _portion(files))


def _portion(files: list[str]) -> int:
    """Bytes of text that wait while the automata pass by: many, if there are several to load."""
    return 4_000_000 if len(files) < 2 else 64_000_000


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5, text: str = "text",
                 item_column: str = "item_id", item_text: str = "text", block_words: int = 300_000,
                 length_column: str | None = "n_chars") -> DataFrame:
    """The documents without benchmark passages, all columns kept.

    Every span that :func:`find_items` would report is cut out of its text, and
    again what the words around a cut then form, until nothing is found. A
    document goes altogether if more than the share ``most`` of its words is in
    spans. ``length_column``, where the table has it, follows the new text.
    Null and empty texts and repeated rows stay as they are; an empty table
    gives no rows.
    """
    columns, files = docs.columns, build_automata(items, window, block_words, item_column, item_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, text, _portion(files)):
            left = dict(enumerate(texts(batch, text)))
            keep, changed, size, gone = np.ones(len(left), bool), {}, {}, {}
            while left:
                found = dict(zip(left, _scan(list(left.values()), files), strict=True))
                for i, (n, spans, _) in found.items():
                    size.setdefault(i, n)
                    gone[i] = gone.get(i, 0) + sum(b - a for a, b in spans)
                    keep[i] = gone[i] <= most * size[i]
                left = {i: _without(left[i], spans) for i, (_, spans, _) in found.items() if spans and keep[i]}
                changed |= left
            if changed:
                whole = batch.column(text).to_pylist()
                for i, t in changed.items():
                    whole[i] = changed[i] = t.decode()
                arrays = dict(zip(batch.schema.names, batch.columns, strict=True))
                arrays[text] = pa.array(whole, arrays[text].type)
                if length_column in columns:
                    sizes = arrays[length_column].to_pylist()
                    for i, t in changed.items():
                        sizes[i] = len(t)
                    arrays[length_column] = pa.array(sizes, arrays[length_column].type)
                batch = pa.RecordBatch.from_arrays(list(arrays.values()), schema=batch.schema)
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    """The text less these spans of words; what stood around a span is parted by a line break."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORDS))]
    parts, last = [], 0
    for a, b in spans:
        parts.append(text[last:places[a][0]])
        last = places[b - 1][1]
    return b"\n".join([*parts, text[last:]])
