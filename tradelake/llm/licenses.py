"""License notices found in documents by diagonal voting.

The hashes of all runs of ``GRAM`` words of a document are joined with those of
known notices. Matches of one notice with the same offset between document and
notice lie on one diagonal; those of an edited notice lie on a few neighbouring
ones, which are merged. What the merged diagonals hold is then verified: only
words that stand in the order of the notice count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradelake.llm.license_texts import NOTICES, PHRASES
from tradelake.llm.text import WORDS, map_texts, repeated

GRAM = 3
#: Runs of words in all notices up to which they are sent to every task; more are joined by a shuffle.
MOST_SHARED = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
FOUND = ("n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
         "spans array<struct<label:string,start:long,end:long,score:double>>")


class WordHashes(dict):
    """A 64-bit hash of each word, remembered up to ``most`` words."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def gram_hashes(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    """The hash of every run of ``GRAM`` words, rolled over the words' hashes."""
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(len(own) - GRAM + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out = (out ^ (out >> np.uint64(29))) * _FACTOR + own[k:k + n]
    return out.view(np.int64)


def _grams(df: DataFrame, keep: list[str], text: str) -> DataFrame:
    """``n_words``, a ``key`` that tells different texts apart, and ``grams`` of every text."""

    def start() -> Callable[[list[bytes]], list]:
        memory = WordHashes()

        def run(texts: list[bytes]) -> list:
            words = [t.translate(WORDS).split() for t in texts]
            grams = [gram_hashes(w, memory) for w in words]
            bounds = np.cumsum([0, *map(len, grams)], dtype=np.int64)
            whole = pa.LargeListArray.from_arrays(bounds, pa.array(np.concatenate(grams))).cast(pa.list_(pa.int64()))
            return [pa.array(list(map(len, words)), pa.int64()), pa.array([blake2b(t, digest_size=16).digest() for t in texts]), whole]

        return run

    return map_texts(df, keep, text, "n_words:long,key:binary,grams:array<long>", start)


def candidates(at: np.ndarray, place: np.ndarray, notice: np.ndarray, drift: int) -> Iterator[np.ndarray]:
    """Matches in groups: those of one notice whose diagonals are up to ``drift`` apart from the next."""
    diagonal = at - place
    order = np.lexsort((at, diagonal, notice))
    new = (np.diff(notice[order]) != 0) | (np.diff(diagonal[order]) > drift)
    yield from np.split(order, np.flatnonzero(new) + 1)


def longest_chain(at: list[int], place: list[int], drift: int) -> tuple[int, int, int]:
    """The most matches that follow each other in document and notice alike, with the places of the first and last.

    From one to the next, the diagonal moves by at most ``drift``.
    """
    best: dict[int, list[tuple[int, int, int]]] = {}
    top = (0, 0, 0)
    for a, p in sorted(zip(at, place, strict=True), key=lambda m: (m[0], -m[1])):
        size, first = 1, a
        for other in range(a - p - drift, a - p + drift + 1):
            # An earlier match on this diagonal must come before both a and p.
            earlier = best.get(other, ())
            i = bisect_left(earlier, (min(a, p + other),))
            if i and earlier[i - 1][1] >= size:
                size, first = earlier[i - 1][1] + 1, earlier[i - 1][2]
        own = best.setdefault(a - p, [])
        if not own or size > own[-1][1]:
            own.append((a, size, first))
        if size > top[0]:
            top = (size, first, a)
    return top


def find_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  coverage: float = 0.7, drift: int = 4, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses named in every document, over its whole text.

    ``phrases`` and ``notices`` are pairs of a label and a text of at least
    ``GRAM`` words, of any length. ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``: how often, and where first and last, all words of a phrase
    stand together; ``base_labels``; ``labels``, which adds those of notices of
    which a span has at least the share ``coverage`` of all runs of ``GRAM``
    words, in order and with shifts of up to ``drift`` words; ``score``, the
    largest share of any phrase or notice; ``spans`` in words, with the share,
    of all that gave a label. Labels are distinct, sorted and joined by commas.

    Every row gives one row; those with one id and text are searched once. Null
    and empty texts have no words and no labels. Other columns are not read; an
    empty table gives no rows.
    """
    known = [(label, words, k < len(phrases)) for k, (label, words) in enumerate([*phrases, *notices])]
    sizes = [len(words.lower().encode().translate(WORDS).split()) - GRAM + 1 for _, words, _ in known]
    if min(sizes, default=1) < 1:
        raise ValueError(f"a phrase or notice has fewer than {GRAM} words")
    labels, is_phrase = [k[0] for k in known], [k[2] for k in known]
    table = docs.sparkSession.createDataFrame([(i, k[1]) for i, k in enumerate(known)], "notice int, words string")
    # One row for each run of words, so that the join never adds rows.
    table = _grams(table, ["notice"], "words").select("notice", F.posexplode("grams").alias("place", "gram")).groupBy("gram").agg(
        F.collect_list(F.struct("notice", "place")).alias("hits"))
    # The notices come as arguments, so their size is known: up to some 50 MB every task gets them all.
    if sum(sizes) <= MOST_SHARED:
        table = F.broadcast(table)

    placed = _grams(docs, [id_column], text).select(id_column, "n_words", "key", F.posexplode_outer("grams").alias("at", "gram"))
    # The first place of a text stays without a match, so that every text has a row; it also counts the copies.
    first = F.coalesce("at", F.lit(0)) == 0
    met = placed.join(table, "gram", "left").filter(F.col("hits").isNotNull() | first).groupBy(id_column, "n_words", "key").agg(
        F.count_if(first).alias("__rows"), F.collect_set(F.when(F.col("hits").isNotNull(), F.struct("at", "hits"))).alias("met"))

    def judge(met: list[dict]) -> dict:
        at, notice, place = np.array([(m["at"], h["notice"], h["place"]) for m in met for h in m["hits"]], np.int64).T
        spans, base, score = [], [], 0.0
        for group in candidates(at, place, notice, drift):
            which = int(notice[group[0]])
            if is_phrase[which]:
                starts, found = np.unique(at[group] - place[group], return_counts=True)
                score = max(score, found.max() / sizes[which])
                for s in starts[found == sizes[which]].tolist():
                    base.append((s, labels[which]))
                    spans.append({"label": labels[which], "start": s, "end": s + sizes[which] + GRAM - 1, "score": 1.0})
                continue
            # Fewer different places than needed can't hold a long enough chain.
            share = len(np.unique(place[group])) / sizes[which]
            if share > min(score, coverage):
                size, start, end = longest_chain(at[group].tolist(), place[group].tolist(), drift)
                share = size / sizes[which]
                score = max(score, share)
                if share >= coverage:
                    spans.append({"label": labels[which], "start": start, "end": end + GRAM, "score": share})
        names = [",".join(sorted(set(n))) for n in ([b[1] for b in base], [s["label"] for s in spans])]
        return {"n_base": len(base), "first_word": min(base)[0] if base else None, "last_word": max(base)[0] if base else None,
                "base_labels": names[0], "labels": names[1], "score": float(score),
                "spans": sorted(spans, key=lambda s: (s["start"], s["end"], s["label"]))}

    none = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "spans": []}
    kinds = pa.schema([("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                       ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
                           [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.RecordBatch.from_pylist([judge(m) if m else none for m in batch.column("met").to_pylist()], kinds)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made.columns], names=[*batch.schema.names[:3], *kinds.names])

    kind = docs.schema[id_column].dataType.simpleString()
    found = met.select(id_column, "n_words", "__rows", "met").mapInArrow(run, f"`{id_column}` {kind}, n_words long, __rows long, {FOUND}")
    return repeated(found, "__rows")
