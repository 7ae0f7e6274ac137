"""Runs of words that repeat themselves, found by catching squares as words are appended.

A square is a stretch of words followed by itself. For every power of two
``m``, each completed block of ``m`` words is a catcher: it waits for its own
copy at a distance of ``2m`` up to ``4m`` words. An appended word ends one
window of ``m`` words, which is compared with the two blocks that wait for it.
When successive blocks meet their copies at one distance, the words between
repeat with that period; these squares merge into one run, which grows as long
as appended words agree with those a period before.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text import map_texts

RUNS = "array<struct<start:long,length:long,period:long>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """Runs of at least ``repeats`` periods, in a sequence of numbers that is appended to in portions of any size.

    Periods up to ``longest`` are found. The state besides the sequence grows
    with ``longest`` alone.
    """

    def __init__(self, longest: int, repeats: int = 4):
        self.words, self.repeats = np.empty(0, np.int64), repeats
        #: ``[start, end, period]``; those that reach the last word still grow.
        self._runs: list[list[int]] = []
        self._open: list[int] = []
        #: The last run found over each word.
        self._over = np.empty(0, np.int32)
        #: For each block size: the least distances to a copy, with the copies in a row that a long enough run must show.
        self._sizes: list[tuple[int, list[tuple[int, int]]]] = [(1, [(q, q * (repeats - 1)) for q in (1, 2, 3) if q <= longest])]
        while (m := 2 ** len(self._sizes)) * 2 <= longest:
            self._sizes.append((m, [(base * m, base * (repeats - 1) - 1) for base in (2, 3)]))
        #: For each size: hashes of the latest windows, and whether they met a block at each distance.
        self._hashes = [np.zeros(self._memory(k), np.uint64) for k in range(len(self._sizes))]
        self._met = [[np.zeros(self._memory(k), bool) for _ in waits] for k, (_, waits) in enumerate(self._sizes)]

    def _memory(self, k: int) -> int:
        m, waits = self._sizes[k]
        return m * max([4, *(copies for _, copies in waits)])

    def append(self, words: np.ndarray) -> None:
        old, n = len(self.words), len(words)
        self.words = np.append(self.words, words)
        self._over = np.append(self._over, np.full(n, -1, np.int32))
        for i in self._open:
            self._grow(i, old)
        new, at = (words.astype(np.uint64) + np.uint64(1)) * _FACTOR, np.arange(old, old + n)
        for k, (m, waits) in enumerate(self._sizes):
            known = self._memory(k)
            hashes = np.append(self._hashes[k], new)
            past = (at + 1) % m
            for j, (base, copies) in enumerate(waits):
                block = at - past - base
                met = np.append(self._met[k][j], (new == hashes[block - old + known]) & (block >= m - 1))
                self._met[k][j] = met[n:]
                if met[known:].any():
                    # The copies in a row are complete with this word, and the one before them was none.
                    row = met[known:].copy()
                    for back in range(1, copies):
                        row &= met[known - back * m:known - back * m + n]
                    row &= ~met[known - copies * m:known - copies * m + n]
                    for i in np.flatnonzero(row):
                        self._catch(old + int(i), base + int(past[i]), m, copies)
            self._hashes[k] = hashes[n:]
            half = hashes[known - m:known - m + n]
            new = (half ^ half >> np.uint64(29)) * _FACTOR + new
        self._open = [i for i in self._open if self._runs[i][1] == old + n]

    def _grow(self, i: int, start: int) -> None:
        """Extend a run over the appended words that agree with those one period before."""
        run = self._runs[i]
        run[1] = _agreeing(self.words, run[2], start)
        self._over[start:run[1]] = i

    def _catch(self, at: int, period: int, m: int, copies: int) -> None:
        """Merge the squares that the word ``at`` completed into a run, unless it is part of one with a shorter period."""
        first = at + 1 - copies * m - period
        if self._over[at] >= 0:
            start, _, shorter = self._runs[self._over[at]]
            if period % shorter == 0 and start <= first:
                return
        end = _agreeing(self.words, period, first + period)
        start = _agreeing_before(self.words, period, first)
        grows = end == len(self.words)
        if end <= at or (not grows and end - start < self.repeats * period) or not _is_shortest(self.words[start:end], period):
            return
        self._over[start:end] = len(self._runs)
        if grows:
            self._open.append(len(self._runs))
        self._runs.append([start, end, period])

    def runs(self) -> np.ndarray:
        """``start, length, period`` of every run so far, each with its smallest period, by start and period."""
        found = np.array(self._runs, np.int64).reshape(-1, 3)
        found[:, 1] -= found[:, 0]
        found = found[found[:, 1] >= self.repeats * found[:, 2]]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def _agreeing(words: np.ndarray, period: int, start: int) -> int:
    """The first word from ``start`` on that differs from the one ``period`` before."""
    size = 64
    while start < len(words):
        end = min(start + size, len(words))
        other = np.flatnonzero(words[start:end] != words[start - period:end - period])
        if len(other):
            return start + int(other[0])
        start, size = end, 2 * size
    return start


def _agreeing_before(words: np.ndarray, period: int, end: int) -> int:
    """The first of the words right before ``end`` that all equal the one ``period`` after."""
    size = 64
    while end > 0:
        first = max(end - size, 0)
        other = np.flatnonzero(words[first:end] != words[first + period:end + period])
        if len(other):
            return first + int(other[-1]) + 1
        end, size = first, 2 * size
    return end


def _is_shortest(words: np.ndarray, period: int) -> bool:
    """Whether words that repeat with ``period`` do so with no part of it; a shorter period would divide it."""
    words, left, factor = words[:2 * period], period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            part = period // factor
            if (words[part:] == words[:-part]).all():
                return False
            while left % factor == 0:
                left //= factor
        factor += 1
    return True


def find_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, runs`` and ``collapsed`` of every document, over its whole text.

    Words are what white space parts. A run is a stretch of at least
    ``repeats`` periods and ``shortest`` words that no neighbouring word
    continues; ``runs`` has the ``start``, ``length`` and smallest ``period`` of
    each, by start and period. ``collapsed`` is the text with one period left
    of every run, its words joined by single spaces.

    Null and empty texts have no words and no runs. Repeated rows are treated
    alike; other columns are not read; an empty table gives no rows. The texts
    of a batch are appended to one sequence, parted by numbers that no word has,
    so a run never reaches over two of them.
    """
    def start() -> Callable[[list[bytes]], list]:
        return lambda texts: _found(texts, repeats, shortest)

    return map_texts(docs, [id_column], text, f"n_words:long,runs:{RUNS},collapsed:string", start)


def _found(texts: list[bytes], repeats: int, shortest: int) -> list:
    words = [t.split() for t in texts]
    numbers: dict[bytes, int] = {}
    ids: list[int] = []
    for i, own in enumerate(words):
        ids += [numbers.setdefault(w, len(numbers)) for w in own]
        ids.append(-1 - i)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    bounds = np.append(0, np.cumsum(sizes + 1))
    catcher = SquareCatcher(int(sizes.max(initial=0)) // repeats, repeats)
    catcher.append(np.array(ids, np.int64))
    runs = catcher.runs()
    runs = runs[runs[:, 1] >= shortest]
    document = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    first = np.searchsorted(document, np.arange(len(words) + 1))
    found, collapsed = [], []
    for i, own in enumerate(words):
        mine = runs[first[i]:first[i + 1]] - [bounds[i], 0, 0]
        found.append([{"start": s, "length": n, "period": p} for s, n, p in mine.tolist()])
        if len(mine):
            keep = np.ones(len(own), bool)
            for s, n, p in mine:
                keep[s + p:s + n] = False
            own = [own[k] for k in np.flatnonzero(keep)]
        collapsed.append(b" ".join(own).decode())
    kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
    return [pa.array(sizes), pa.array(found, kind), pa.array(collapsed, pa.string())]


def summarise_runs(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row for each row of :func:`find_runs`: how many runs, the most repeated one, and checksums.

    ``start, length, period`` and ``exponent_milli`` (thousandths of
    length/period, rounded down) are those of the run with the greatest
    length/period, then the smallest start and period; null without a run.
    ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the collapsed text.
    """
    # a / b is compared as a * d > c * b, exactly.
    more = lambda a, b: a["length"].cast("decimal(19,0)") * b["period"] > b["length"].cast("decimal(19,0)") * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("__best", best).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "__best.start", "__best.length", "__best.period",
        F.expr("1000 * __best.length div __best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
