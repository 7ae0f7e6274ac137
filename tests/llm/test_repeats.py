"""Repeated runs against a brute-force search. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradelake.llm.repeats import SquareCatcher, find_runs, summarise_runs


def brute_force(words, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        i = period
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            run = (start - period, i - start + period, period)
            if run[1] >= repeats * period and not any(
                    period % p == 0 and a <= run[0] and a + n >= i for a, n, p in found):
                found.append(run)
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=12)


@settings(max_examples=300, deadline=None)
@given(pieces, st.integers(2, 5), st.randoms())
def test_runs_are_the_same_whole_or_word_by_word(parts, repeats, chance):
    words = np.array([w for part, times in parts for w in part * times], np.int64)
    want = brute_force(words.tolist(), repeats)
    whole, portions, at = SquareCatcher(len(words) // repeats, repeats), SquareCatcher(len(words) // repeats, repeats), 0
    whole.append(words)
    while at < len(words):
        size = chance.choice([1, 1, 2, 7, 40])
        portions.append(words[at:at + size])
        at += size
    assert [tuple(r) for r in whole.runs().tolist()] == want == [tuple(r) for r in portions.runs().tolist()]


def test_long_texts_of_one_word_and_nested_runs():
    catcher = SquareCatcher(50_000)
    catcher.append(np.zeros(200_000, np.int64))
    assert catcher.runs().tolist() == [[0, 200_000, 1]]
    catcher = SquareCatcher(30_000)
    catcher.append(np.tile(np.append(np.zeros(20_000, np.int64), 1), 5))
    assert [r for r in catcher.runs().tolist() if r[2] > 1] == [[0, 100_005, 20_001]]


def test_find_runs_on_odd_rows(spark):
    chance = random.Random(3)
    texts = [None, "", " \n", "a", "one two " * 4, "one two " * 4, "x " * 5, "x " * 6, "    é " * 20,
             " ".join(chance.choice("ab") for _ in range(400)), "start " + "a long line\tagain\n" * 900 + "end"]
    rows = [(i if i != 3 else None, t, "mine", -1) for i, t in enumerate(texts)] + [(1, "again " * 9, "mine", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, __best int")
    found = find_runs(docs)
    got = sorted((r["doc_id"] is None, r["doc_id"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found.collect())
    want, summary = [], {}
    for i, t, *_ in rows:
        words = (t or "").encode().split()
        runs = [r for r in brute_force(words, 4) if r[1] >= 6]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        text = b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
        want.append((i is None, i, text, runs))
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        digest = hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        summary.setdefault(i, []).append(
            (i, len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2], digest, hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(want)
    for r in summarise_runs(found).collect():
        assert tuple(r) in summary[r["doc_id"]]
    assert find_runs(docs.filter("false")).count() == 0
